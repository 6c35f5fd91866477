"""Evaluate document quality using count-based heuristics and per-language perplexity thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log10, percentile, struct

from shoptrail.llm.hashing import hash_spans, hash_windows, mix64, stable_argsort
from shoptrail.llm.kneser_ney import SCORE_SCHEMA, KneserNeyModel, train_kneser_ney
from shoptrail.llm.ragged import from_binary, row_sums
from shoptrail.llm.words import (
    CASED_WHITESPACE_TABLE,
    Words,
    split_words,
    with_text_metrics,
)
from shoptrail.operators.skew import Lookup
from shoptrail.sources.scratch import store, unique_name, workspace

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
# A word containing none of these bytes is a separator, such as | or ---.
IS_CONTENT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
REPEAT_NGRAM_SIZE = 3
# Medians are computed from a histogram of log10 perplexity rounded to this many decimal places.
HISTOGRAM_DECIMALS = 3
# Without this cap, the perplexity of a long separator-only text would overflow a double.
MAX_LOG_PERPLEXITY = 100

COUNT_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    A document passes if it has at least ``min_words`` words, at most ``max_repeat_percent`` percent
    repeated words, and a perplexity within its language's band. The band ranges from
    ``median ** lower_power`` to ``median ** upper_power``. The defaults allow 30% to 115% of the
    median bits per word: lower values indicate templates or heavy duplication, and higher values
    indicate noise. ``order`` is the n-gram order of the language model.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    lower_power: float = 0.3
    upper_power: float = 1.15
    order: int = 2


def with_counts(documents: DataFrame) -> DataFrame:
    """Add the ``COUNT_SCHEMA`` columns, computed over the full text. All counts are zero for null text.

    Words are case-sensitive and split on ASCII whitespace; ``word_chars`` counts their code points.
    A duplicate line is a non-blank line equal to an earlier one. A repeated word is part of a trigram
    that occurs more than once in the text.
    """
    return with_text_metrics(
        documents,
        lambda texts: _compute_text_counts(
            texts, split_words(texts, CASED_WHITESPACE_TABLE)
        ),
        COUNT_SCHEMA,
    )


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return each row of ``documents`` (lang, text) with the text replaced by quality metrics and flags.

    Adds the columns from ``with_counts`` and ``score_documents``, plus ``base_failed`` (count-based
    rules only), the language's ``min_perplexity`` and ``max_perplexity``, and ``kept``.

    One Kneser-Ney model is trained per language, on ``trusted`` if given. Otherwise it is trained on
    all documents, which are scored leave-one-out so that a text cannot inflate its own score. Words
    made up only of ASCII punctuation add to the loss but not to the length that normalizes
    ``perplexity``; otherwise predictable separators would make navigation menus score as fluent text.

    Bands are computed from documents that pass the count-based rules, and are null for a language
    with no such documents. Documents are weighted by surprisal so that heavily duplicated text cannot
    dominate the median. A null ``lang`` is treated as its own language, and rows are not deduplicated.
    """
    with workspace(documents.sparkSession) as scratch_dir:
        corpus = documents if trusted is None else trusted
        model = train_kneser_ney(
            corpus, rules.order, "lang", scratch_dir, leave_one_out=trusted is None
        )
        scored_df = store(_with_quality_metrics(documents, model).drop("text"))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    lang_key = unique_name("language")
    scored_df = scored_df.drop("min_perplexity", "max_perplexity").withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
            lang_key: struct("lang"),
        }
    )
    bands = Lookup(
        store(
            _compute_perplexity_bands(
                scored_df.filter(~col("base_failed")), lang_key, rules
            )
        ),
        lang_key,
    )
    in_band = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    return (
        bands.join(scored_df, "left")
        .withColumn("kept", ~col("base_failed") & in_band)
        .drop(lang_key)
    )


def _with_quality_metrics(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add counts and scores in a single UDF, so each task uses one Python worker and serializes each text once."""

    def compute_metrics(texts: pa.Array, model_ids: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, CASED_WHITESPACE_TABLE)
        n_tokens, n_known, base_score, score, _ = model.measure(texts, model_ids)
        log_perplexity = np.minimum(
            -score / (n_tokens - _count_separators(words)), MAX_LOG_PERPLEXITY
        )
        return [
            *_compute_text_counts(texts, words),
            n_tokens,
            n_known,
            base_score,
            score,
            10**log_perplexity,
        ]

    return with_text_metrics(
        documents,
        compute_metrics,
        f"{COUNT_SCHEMA}, {SCORE_SCHEMA}",
        model.model_number(),
    )


def _compute_perplexity_bands(
    scored_df: DataFrame, lang_key: str, rules: QualityRules
) -> DataFrame:
    """Compute each language's band. Shuffling only counts of rounded values avoids skew from a dominant language."""
    surprisal = greatest(
        ceil(-col("score") / col("n_tokens") * 10**HISTOGRAM_DECIMALS), lit(1)
    )
    log_median = percentile(
        F.round(log10("perplexity"), HISTOGRAM_DECIMALS), 0.5, surprisal
    )
    powers = {"min_perplexity": rules.lower_power, "max_perplexity": rules.upper_power}
    return scored_df.groupBy(lang_key).agg(
        *(F.pow(10, power * log_median).alias(name) for name, power in powers.items())
    )


def _compute_text_counts(texts: pa.Array, words: Words) -> list[np.ndarray]:
    data, offsets = from_binary(texts)
    n_continuation_bytes = _count_flags_per_row(data & 0xC0 == 0x80, offsets)
    n_symbols = _count_flags_per_row(
        np.frombuffer(data.tobytes().translate(IS_SYMBOL), bool), offsets
    )

    # Salt word hashes per text so that n-grams from different texts, or spanning two texts, do not match.
    salted_hashes = words.hashes() ^ np.repeat(_make_salts(texts), words.counts)
    previous_idx, duplicate_idx = _find_previous_occurrences(
        hash_windows(salted_hashes, REPEAT_NGRAM_SIZE)
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        np.append(previous_idx, duplicate_idx)[:, None] + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    word_chars = row_sums(words.lengths, words.offsets) - n_continuation_bytes
    return [
        words.counts,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        _count_flags_per_row(is_repeated, words.offsets),
    ]


def _count_separators(words: Words) -> np.ndarray:
    has_content = np.logical_or.reduceat(
        np.frombuffer(words.data.translate(IS_CONTENT), bool), words.starts
    )
    return _count_flags_per_row(~has_content, words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    data, offsets = from_binary(lines.flatten())
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_idx = lines.value_parent_indices().to_numpy()[is_nonblank]
    hashes = hash_spans(
        data.tobytes(), offsets[:-1][is_nonblank], np.diff(offsets)[is_nonblank]
    )
    return np.bincount(
        text_idx[_find_previous_occurrences(hashes ^ _make_salts(texts)[text_idx])[1]],
        minlength=len(texts),
    )


def _make_salts(texts: pa.Array) -> np.ndarray:
    return mix64(mix64(np.arange(len(texts))))


def _find_previous_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each duplicate key, return the index of its previous occurrence and its own index."""
    order = stable_argsort(keys)
    match_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[match_idx], order[match_idx + 1]


def _count_flags_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
