"""Corpus-wide removal of exact and near-duplicate lines."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from shoptrail.llm.frequencies import Frequencies, count_words
from shoptrail.llm.hashing import distinct
from shoptrail.llm.ragged import owners, concat_ranges, run_offsets, to_binary
from shoptrail.llm.set_join import COUNTED_TOKENS, SLICE_POSTINGS, SetSimilarityJoin
from shoptrail.llm.words import Words, iter_text_chunks, split_words
from shoptrail.sources import files
from shoptrail.sources.scratch import store, unique_name, workspace

SIMILARITY_THRESHOLD = 0.8
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
# Out-of-vocabulary words use their hash as an id, with this bit set to keep it above all vocabulary ids.
OOV_ID_BASE = 2**62
LINE_SCHEMA = "doc_id bigint, digest bigint, line int, tokens binary"


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    slice_postings: int = SLICE_POSTINGS,
    max_ranked_words: int = COUNTED_TOKENS,
) -> DataFrame:
    """Remove lines that duplicate an earlier line from ``text``, keeping every row of ``documents``.

    Lines are compared as sets of words, split on ASCII whitespace with A-Z lowercased. A line is removed
    if its Jaccard similarity to any earlier line, retained or not, is at least ``threshold``. Lines are
    ordered by doc_id (nulls last), then by position in the text. Adds ``n_lines`` (the number of
    non-blank lines), ``n_removed`` and ``removed_lines`` (the zero-based indices of the removed lines).

    Blank lines and null texts are preserved. Different texts with the same doc_id are ordered by hash;
    rows with the same doc_id and text are treated as one document and get the same result.

    ``slice_postings`` limits how much of a word's posting list a task holds. ``max_ranked_words`` limits how
    many words are ranked by frequency; the rest sort first, as the rarest. Neither affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with workspace(documents.sparkSession) as folder:
        vocabulary = count_words(
            documents, files.join(folder, "words"), max_ranked_words
        )
        token_type = np.min_scalar_type(
            vocabulary.greatest_id if vocabulary.complete else OOV_ID_BASE
        )
        join = SetSimilarityJoin(
            Fraction(threshold).limit_denominator(),
            token_type,
            slice_postings,
            max_ranked_words,
        )
        lines = documents.select(*_document_key_columns(), "text").mapInArrow(
            partial(_build_token_sets, vocabulary, join), LINE_SCHEMA
        )
        # Deduplicate identical token sets before the join, since only the first occurrence can be retained.
        first_occurrences = lines.groupBy("tokens").agg(
            F.min(struct("doc_id", "digest", "line")).alias("position")
        )
        unmatched = join.unmatched(
            first_occurrences.select("*", "position.doc_id"), folder
        ).select("position.*")
        retained_lines = store(
            unmatched.groupBy("doc_id", "digest").agg(
                collect_list("line").alias("lines")
            )
        )
    return _rebuild_texts(documents, retained_lines)


def drop_repeated_lines(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Like ``remove_repeated_lines``, but keep only the input columns and drop documents that lose every line."""
    document_struct = struct("*").withField("text", lit(""))
    deduplicated = remove_repeated_lines(
        documents.select(document_struct.alias("document"), "doc_id", "text"), threshold
    )
    remaining = deduplicated.filter("n_removed = 0 OR n_removed < n_lines")
    return remaining.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def _document_key_columns() -> list[Column]:
    """Return the non-null key columns that identify and order documents."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return [doc_id.alias("doc_id"), xxhash64("text").alias("digest")]


def _build_token_sets(
    vocabulary: Frequencies, join: SetSimilarityJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one token set row per non-blank line."""
    for batch in batches:
        for texts, doc_keys in iter_text_chunks(
            batch["text"], batch.drop_columns("text")
        ):
            lines = pc.split_pattern(texts, "\n")
            words = split_words(lines.flatten())
            line_counts = lines.value_lengths().to_numpy()
            non_blank, (tokens, offsets) = np.flatnonzero(
                words.counts
            ), _sort_ids_by_rarity(vocabulary, words)
            line_rows = doc_keys.take(owners(line_counts)[non_blank]).append_column(
                "line", concat_ranges(0, line_counts)[non_blank].astype("i4")
            )
            yield line_rows.append_column(
                "tokens", to_binary(tokens.astype(join.token_type), offsets)
            )


def _sort_ids_by_rarity(
    vocabulary: Frequencies, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's distinct word ids in descending order, and the offsets of those lines."""
    hashes = words.hashes()
    ranks = ids = vocabulary.find(hashes)[0]
    if not vocabulary.complete:
        ids, ranks = distinct(
            np.where(ids > 0, ids, (hashes >> 2 | OOV_ID_BASE).view(np.int64))
        )
    rank_bits = int(ranks.max(initial=0)).bit_length()
    keys = np.sort(
        owners(words.counts[words.counts > 0]) << rank_bits | 2**rank_bits - 1 - ranks
    )
    keys = keys[run_offsets(keys)[:-1]]
    ranks = ~keys & 2**rank_bits - 1
    return ranks if vocabulary.complete else ids[ranks], run_offsets(keys >> rank_bits)


def _rebuild_texts(documents: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``retained_lines``."""
    *join_keys, retained_col, lines_col, removed_col = (
        unique_name(name) for name in ("id", "digest", "listed", "lines", "removed")
    )
    keyed = documents.withColumns(dict(zip(join_keys, _document_key_columns())))
    joined = keyed.join(
        retained_lines.toDF(*join_keys, retained_col), join_keys, "left"
    )
    joined = joined.withColumn(
        retained_col, coalesce(retained_col, array())
    ).withColumn(lines_col, _once(split("text", "\n")))
    indices = sequence(lit(0), array_size(lines_col) - 1)
    duplicates = F.filter(
        array_except(indices, retained_col),
        lambda i: col(lines_col)[i].rlike(WORD_CHARACTER),
    )
    output_columns = {
        "text": array_join(
            transform(array_except(indices, removed_col), lambda i: col(lines_col)[i]),
            "\n",
        ),
        "n_lines": (array_size(retained_col) + array_size(removed_col)).cast("bigint"),
        "n_removed": array_size(removed_col).cast("bigint"),
        "removed_lines": col(removed_col),
    }
    rebuilt = joined.withColumn(
        removed_col, _once(coalesce(duplicates, array()))
    ).withColumns(output_columns)
    return rebuilt.drop(*join_keys, retained_col, lines_col, removed_col)


def _once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark evaluates it once instead of inlining it into filters and lambdas."""
    return explode(array(value))
