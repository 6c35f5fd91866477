"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns. ``sf_dir`` is the directory containing ``documents`` and ``benchmark``.

Empty input produces empty output, and extra columns pass through the filters unchanged. Texts that are
null or contain no letters are dropped in the first stage; later stages treat them as empty. A null
``lang`` means unlabelled, null sources share one queue, and a null ``doc_id`` sorts last. Rows with the
same ``doc_id`` and ``text`` are kept or dropped together until near dedup, which keeps one of them.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.language import filter_by_language, train_language_model
from shoptrail.llm.line_dedup import drop_repeated_lines
from shoptrail.llm.packing import assemble_sequences, pack_documents
from shoptrail.llm.queries import read_table
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.llm.tokens import Tokenizer
from shoptrail.operators.skew import ensure_min_parallelism
from shoptrail.session import build_session
from shoptrail.sources.scratch import store, workspace


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no confident prediction."""
    return filter_by_language(ensure_min_parallelism(docs), train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents left empty and update ``n_chars`` if present."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequence segments, preserving the source mix in each sequence."""
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the cluster's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir), scratch_dir)
        return store(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Turn the documents in a folder into a new Parquet table of training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_path")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
