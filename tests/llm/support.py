"""Small test corpora with edge cases, and pure Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases: null and blank texts, unusual whitespace and characters, repetition, very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two\n",
    "Élan élan\xa0ÉLAN   ミ😀 \x00 \x1f a\x00",
    "#1 <b> 100% & | $ *",
    "again and again and again and again\n\nsame\nsame\n same\n\n",
    "x" * 5000 + " " + "x" * 5001,
    " ".join(f"w{n * n % 997}" for n in range(30_000)),
]


def split_ascii_words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing A-Z by default."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def generate_text(seed: int, word_count: int, vocabulary: int = 400) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    ranks = range(1, vocabulary + 1)
    return " ".join(
        f"w{rank}"
        for rank in random.Random(seed).choices(
            ranks, [1 / rank for rank in ranks], k=word_count
        )
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(3)


def load_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    """Load all rows of a sample table."""
    return pq.read_table(Path(data_dir(scale)) / f"{name}.parquet").to_pylist()
