"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shoptrail.llm.components import connected_components
from shoptrail.llm.gray_index import BITS, find_spanning_edges
from shoptrail.llm.words import with_text_metrics
from shoptrail.operators.skew import Lookup
from shoptrail.sources.scratch import store, workspace

# Matches the seed of Spark's built-in xxhash64, so shingle hashes can be reproduced in SQL.
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle; null or blank text has fingerprint zero.
    """
    return with_text_metrics(
        documents, partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    minimum doc_id in the connected component. Blank texts are grouped like any others.
    Duplicate rows are preserved. If all IDs in a group are null, its ``component_id`` is null.
    """
    return _assign_components(
        documents.select("doc_id", "text"), shingle_words, max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the lowest doc_id, nulls last.

    Ties are broken by a hash of the text and then of the whole row, so identical rows are deduplicated
    and the result is independent of row order.
    """
    rank = struct(
        isnull("doc_id").alias("is_null"), "doc_id", xxhash64("text").alias("digest")
    )
    groups = _assign_components(
        documents.select(rank.alias("doc_id"), "text"), shingle_words, max_distance
    )
    rank_counts = groups.groupBy(
        col("doc_id").alias("rank"), expr("doc_id = component_id AS is_first")
    ).count()
    duplicate_ranks = store(rank_counts.filter(~col("is_first") | (col("count") > 1)))

    # Aggregate full documents only when they tie for first in their group. All others are just filtered.
    ranked = documents.select(struct("*").alias("document"), rank.alias("rank"))
    deduplicated = Lookup(duplicate_ranks.select("rank"), "rank").join(
        ranked, "left_anti"
    )
    tied_ranks = Lookup(duplicate_ranks.filter("is_first").select("rank"), "rank")
    if tied_ranks.size:
        representative = min_by("document", xxhash64(to_json("document"))).alias(
            "document"
        )
        deduplicated = deduplicated.unionByName(
            tied_ranks.join(ranked).groupBy("rank").agg(representative)
        )
    return deduplicated.select("document.*")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``component_id``, indexing each distinct fingerprint once."""
    fingerprinted = store(with_fingerprints(documents, shingle_words).drop("text"))
    with workspace(documents.sparkSession) as scratch_dir:
        aggregations = F.min("doc_id").alias("first_id"), count("*").alias("copies")
        fingerprint_stats = store(
            fingerprinted.groupBy("fingerprint").agg(*aggregations), scratch_dir
        )
        roots = connected_components(
            find_spanning_edges(fingerprint_stats, max_distance, scratch_dir),
            scratch_dir,
        )
        members = fingerprint_stats.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        members = store(
            members.withColumn("root", coalesce("root", "fingerprint")), scratch_dir
        )
        groups = members.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
        )
        duplicate_groups = Lookup(
            store(groups.filter("size > 1").drop("size"), scratch_dir), "root"
        )
        component_ids = store(
            duplicate_groups.join(members).select("fingerprint", "component_id")
        )
    labeled = Lookup(component_ids, "fingerprint").join(fingerprinted, "left")
    return labeled.select(
        *fingerprinted.columns, coalesce("component_id", "doc_id").alias("component_id")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return [np.packbits(fingerprint_bits).view(np.int64)]
