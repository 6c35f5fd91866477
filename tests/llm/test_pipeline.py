"""Test that each corpus pipeline stage removes only the bad data injected for that stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from shoptrail.sources.datasets import write_dataset
from shoptrail.sources.scratch import store
from tests.support import assert_same_rows, collect_sorted_rows, table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def line(seed):
    """Generate a 40-word line in a synthetic language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiklmnost", k=5)) for _ in range(40))


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {n: f"{line(n)}\n{line(100 + n)}" for n in range(20)}
    texts |= {20: None, 21: "12 + 34", 22: texts[0], 23: f"{line(1)}\n{line(23)}"}
    texts |= {24: texts[2].replace("\n", " "), 25: f"{line(25)} {line(999)}"}
    rows = [
        (n, text, "xx" if n % 5 else None, "ab"[n % 2] if n else None, 0, "own")
        for n, text in texts.items()
    ]
    write_dataset(
        table(spark, BENCHMARK_SCHEMA, [(1, line(999)), (2, None)]),
        str(tmp_path),
        "benchmark",
    )
    docs, remaining_ids = table(spark, DOCUMENT_SCHEMA, rows), set(texts)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [{20, 21}, {22}, {24}, {25}], strict=True
    ):
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, str(tmp_path)))
        remaining_ids -= dropped_ids
        assert docs.dtypes == input_dtypes
        assert_same_rows(
            docs.select("doc_id", "score"), [(n, "own") for n in remaining_ids]
        )
    texts[23] = line(23)
    assert_same_rows(
        docs.select("doc_id", "text", "n_chars"),
        [(n, texts[n], len(texts[n])) for n in remaining_ids],
    )
    packed_df = (
        pack(spark, docs, str(tmp_path))
        .groupBy("doc_id")
        .agg(F.sum("length") == F.max("doc_tokens"))
    )
    assert dict(collect_sorted_rows(packed_df)) == dict.fromkeys(remaining_ids, True)


def test_duplicate_rows_are_packed_once(spark, tmp_path):
    rows = [(n, line(n), "xx", "a", 0, "own") for n in (1, 2, 2, 2)]
    write_dataset(table(spark, DOCUMENT_SCHEMA, rows), str(tmp_path), "documents")
    write_dataset(
        table(spark, BENCHMARK_SCHEMA, [(1, line(999))]), str(tmp_path), "benchmark"
    )
    packed_df = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .agg(F.sum("length") == F.max("doc_tokens"))
    )
    assert dict(collect_sorted_rows(packed_df)) == {1: True, 2: True}


def test_cli_writes_no_sequences_for_empty_corpus(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        write_dataset(table(spark, schema, []), str(tmp_path), name)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences"))
    assert "input_ids" in sequences.columns and sequences.isEmpty()
