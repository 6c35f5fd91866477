"""Test the executor-side array helpers against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from shoptrail.llm import frequencies
from shoptrail.llm.hash_arrays import ShardedHashTable
from shoptrail.llm.hashing import mix64, stable_argsort
from shoptrail.llm.shards import map_shards, row_schema, to_rows
from shoptrail.llm.task_files import SharedFolder
from shoptrail.llm.words import iter_text_chunks, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_ascii_words,
)
from tests.support import physical_plan

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)
PROPERTY_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@PROPERTY_SETTINGS
@given(st.lists(INTEGERS))
def test_argsort_matches_stable_unsigned_order(keys):
    expected = sorted(range(len(keys)), key=lambda index: keys[index] % 2**64)
    assert stable_argsort(np.array(keys, np.int64)).tolist() == expected


@PROPERTY_SETTINGS
@given(st.lists(st.text("aA\x00é \n\t", max_size=40) | st.text(), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts))
    expected = [split_ascii_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_chunks_respect_size_limit_without_splitting_texts():
    chunks = [
        texts.to_pylist()
        for (texts,) in iter_text_chunks(pa.array(EDGE_CASE_TEXTS), size=50)
    ]
    assert sum(chunks, []) == [text or "" for text in EDGE_CASE_TEXTS]
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= 50 for chunk in chunks
    )


@pytest.mark.parametrize("shard_count", [1, 9])
def test_map_shards_routes_records_unchanged_and_includes_empty_shards(
    spark, shard_count
):
    def collect_shard(shard, chunks):
        records = pa.array(
            [sorted(np.hstack(list(chunks)).T.tolist())], pa.list_(pa.list_(pa.int64()))
        )
        yield pa.record_batch({"shard": [shard], "records": records})

    values = [-(2**63), -1, 0, 0, 1, 2**40, 2**63 - 1]
    records = np.array([np.repeat(values, 7), np.tile(values, 7)])
    shards = np.arange(49) * 3 % shard_count
    fields = ["one", "other"]
    df = spark.createDataFrame(
        pa.Table.from_batches(to_rows(records, shards, fields)), row_schema(fields)
    )
    actual = map_shards(
        df, shard_count, collect_shard, "shard bigint, records array<array<bigint>>"
    ).collect()
    assert sorted(actual) == [
        (n, sorted(records[:, shards == n].T.tolist())) for n in range(shard_count)
    ]


def test_count_words_uses_hash_aggregate_with_one_shuffle(spark, tmp_path, monkeypatch):
    texts = [generate_text(seed, 200) for seed in range(9)]
    plans = []
    original_store = frequencies.store
    monkeypatch.setattr(
        frequencies,
        "store",
        lambda rows, folder: plans.append(physical_plan(rows))
        or original_store(rows, folder),
    )
    vocabulary = frequencies.count_words(
        original_store(documents(spark, texts)), tmp_path.as_uri()
    )
    expected = Counter(" ".join(texts).split())
    assert vocabulary.find(split_words(pa.array(list(expected))).hashes())[
        1
    ].tolist() == list(expected.values())
    assert "HashAggregate" in plans[0] and plans[0].count("- Exchange") == 1


@pytest.mark.parametrize("shard_count", [1, 7, 64])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, shard_count
):
    hash_table = ShardedHashTable(
        f"file:{tmp_path}/with space é%20", shard_count, fields=2
    )
    hashes = mix64(np.arange(400))
    values = np.stack([np.arange(400) % 3, np.arange(400) * 2**40])
    values[:, 100:] = 0
    for shard in range(shard_count):
        indices = np.flatnonzero(hash_table.shard_of(hashes[:100]) == shard)
        hash_table.write_shard(shard, hashes[indices], values[:, indices])
    np.testing.assert_array_equal(
        hash_table.find(np.tile(hashes, 2)), np.tile(values, 2)
    )


def test_file_writes_are_atomic(tmp_path):
    folder = SharedFolder(tmp_path.as_uri())
    with pytest.raises(ZeroDivisionError):
        folder.write("file", (bytes(1 // divisor) for divisor in (1, 0)))
    assert not (tmp_path / "file").exists()
    folder.write("file", [b"ab", b"c"])
    assert folder.open("file").read_at(2, 1) == b"bc"


def test_memory_map_of_remote_file_returns_latest_content(spark, tmp_path):
    folder = SharedFolder(tmp_path.as_uri())
    folder.file_system, folder.path = (
        fs.SubTreeFileSystem(str(tmp_path.parent), folder.file_system),
        tmp_path.name,
    )
    for content in (b"abc", b"replaced"):
        folder.write("file", [content])
        assert (
            folder.memory_map("file").to_pybytes()
            == folder.memory_map("file").to_pybytes()
            == content
        )
