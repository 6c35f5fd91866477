"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length

from shoptrail.llm.decontamination import find_leaks
from shoptrail.llm.kneser_ney import score_documents, train_kneser_ney
from shoptrail.llm.language import identify_languages, train_language_model
from shoptrail.llm.line_dedup import remove_repeated_lines
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.quality_rules import evaluate_quality
from shoptrail.llm.simhash import near_duplicate_groups
from shoptrail.llm.tokens import Tokenizer
from shoptrail.llm.warc import write_archive
from shoptrail.operators.skew import ensure_min_parallelism
from shoptrail.sources.datasets import dataset_path
from shoptrail.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``conversations`` or ``benchmark`` table."""
    return spark.read.parquet(dataset_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum doc_id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on all but the 25% ``held_out`` split."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all but the 20% ``held_out`` split."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(1, folds=5)
    )
    model = train_kneser_ney(documents.filter(~col("held_out")))
    scored_df = score_documents(documents, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("bigint")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexity, per-language perplexity band and quality filter flags."""
    quality_df = evaluate_quality(
        _read_documents(spark, data_dir).select("doc_id", "lang", "text")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences, and count the lines removed per document."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select("doc_id", "contaminated", "leaks")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token ID checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), Tokenizer())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, look up each URL in the capture index, and return metadata for the records read back."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages, folder or new_scratch_path(spark, "archive"))
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    records = archive.read(archive.captures_of(pages))
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


# Equivalent DuckDB query that reads the pages table directly. Tests compare it with archived_pages.
ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND page_id > min(page_id) OVER equal, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', min(page_id) OVER equal, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages) WINDOW equal AS (PARTITION BY payload)"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
