"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998) and perplexity scoring.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end
token. Null texts are treated as empty. N-grams are not pruned.
"""

from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, lit

from shoptrail.llm.frequencies import Frequencies, count_words
from shoptrail.llm.hash_arrays import ShardedHashTable
from shoptrail.llm.hashing import mix64
from shoptrail.llm.ngram_counts import count_ngrams, add_boundary_tokens
from shoptrail.llm.ragged import lengths_to_offsets, row_sums
from shoptrail.llm.words import split_words, with_text_metrics
from shoptrail.sources import files
from shoptrail.sources.scratch import new_scratch_path

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = 0.5, 1.0, 1.5
# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.5
# Sanity limit: more groups than this suggests a mistake, such as grouping by the wrong column.
MAX_GROUPS = 10_000

METADATA_FILE = "model.json"
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


class _NgramStats(NamedTuple):
    """Per-token statistics for one n-gram order: n-gram count, context total, and mass reserved by discounting."""

    count: np.ndarray
    total: np.ndarray
    reserve: np.ndarray


@dataclass(frozen=True)
class KneserNeyModel:
    """A model's count table locations and summary statistics. Tasks memory-map the tables on demand.

    If ``by`` is set, there is one model for each of the ``groups`` in that column, indexed from 1.
    Model 0 is trained on rows where the column is null, and also scores unseen groups.
    """

    vocabulary: Frequencies
    tables: list[ShardedHashTable]
    tallies: list
    by: str | None
    groups: list[str]
    leave_one_out: bool

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return sum(tally[0] for tally in self.tallies[-1])

    def model_number(self) -> Column:
        """Return a column with the index of the model that scores each row."""
        return _model_index(self.by, self.groups)

    def measure(self, texts: pa.Array, model_ids: pa.Array) -> list[np.ndarray]:
        """Score each text with its model and return the ``SCORE_SCHEMA`` columns."""
        words = split_words(texts)
        ids, counts = self.vocabulary.table.find_few(words.hashes())
        n_tokens = words.counts + 1
        n_ends = self.train_tokens - self.vocabulary.total
        normalizer = self.train_tokens + BASELINE_SMOOTHING * (
            self.vocabulary.size + (n_ends > 0) + 1
        )
        base_score = row_sums(
            np.log10((counts + BASELINE_SMOOTHING) / normalizer), words.offsets
        )
        base_score += np.log10((n_ends + BASELINE_SMOOTHING) / normalizer)
        score = row_sums(
            np.log10(self._chances(ids, words.counts, model_ids.to_numpy())),
            lengths_to_offsets(n_tokens),
        )
        return [
            n_tokens,
            row_sums(counts > 0, words.offsets) + (n_ends > 0),
            base_score,
            score,
            10 ** (-score / n_tokens),
        ]

    def _chances(
        self, ids: np.ndarray, lengths: np.ndarray, model_ids: np.ndarray
    ) -> np.ndarray:
        """Compute token probabilities by interpolating each n-gram order in turn, starting from uniform."""
        tallies = np.array(self.tallies)
        token_model_ids = np.repeat(model_ids, lengths + 1)
        discounts = np.apply_along_axis(_estimate_discounts, 2, tallies)
        stats_by_order = self._evidence(ids, lengths, model_ids, discounts)
        vocab_sizes = tallies[0, :, 1:].sum(axis=1)[token_model_ids]
        if self.leave_one_out:
            vocab_sizes -= _apply_leave_one_out(
                stats_by_order, token_model_ids, discounts
            )
        probs = 1 / (vocab_sizes + 1)
        for (count, total, backoff_mass), discount in zip(stats_by_order, discounts):
            weight = (
                count
                - _lookup_discounts(count, token_model_ids, discount)
                + backoff_mass * probs
            )
            np.divide(weight, total, out=probs, where=total > 0)
        return probs

    def _evidence(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        model_ids: np.ndarray,
        discounts: np.ndarray,
    ) -> list[_NgramStats]:
        """Look up per-token statistics for each order. The n-gram preceding a token is its context at order n + 1."""
        order = len(self.tables)
        unigram_tallies = np.array(self.tallies[0])
        sequence, positions = add_boundary_tokens(ids, lengths, order)
        token_model_ids = np.repeat(model_ids, lengths + 1)
        counts = []
        totals = [unigram_tallies[:, 0][token_model_ids]]
        backoff_masses = [
            (unigram_tallies[:, 1:] * discounts[0][:, [1, 2, 3, 3, 3]]).sum(axis=1)[
                token_model_ids
            ]
        ]
        # Every n-gram in a training text occurred at least once, even if it was not stored.
        min_count = 1 if self.leave_one_out else 0
        keys = np.repeat(mix64(model_ids), lengths + order)
        context_positions = positions - 1
        for lag, table in enumerate(self.tables):
            keys = mix64(keys ^ np.roll(sequence, lag).view(np.uint64))
            count, *follower_stats = table.find(keys) if lag else table.find_few(keys)
            counts.append(np.maximum(count[positions], min_count))
            if follower_stats:
                total, *buckets = follower_stats
                bucket_discounts = (
                    np.repeat(discount[model_ids], lengths + order)
                    for discount in discounts[lag + 1].T[1:]
                )
                totals.append(total[context_positions])
                backoff_masses.append(
                    sum(
                        n * discount for n, discount in zip(buckets, bucket_discounts)
                    ).take(context_positions)
                )
        return list(map(_NgramStats, counts, totals, backoff_masses))


def train_kneser_ney(
    documents: DataFrame,
    order: int = 3,
    by: str | None = None,
    folder: str | None = None,
    leave_one_out: bool = False,
) -> KneserNeyModel:
    """Train on all texts, including duplicate rows, and save the model to a new ``folder`` shared by executors.

    ``leave_one_out`` builds a model for scoring the training documents themselves: each token is scored
    with its own occurrence excluded from the counts. Such a model omits highest-order singletons,
    since a missing n-gram implies a count of one. A model trained on no documents assigns every token
    probability 1, because all tokens map to the single unknown word.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder or new_scratch_path(spark, "ngrams"))
    if files.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    groups = _collect_groups(documents, by)
    texts = documents.select("text", _model_index(by, groups).alias("model"))
    vocabulary = count_words(texts, files.join(folder, "words"))
    tables, tallies = count_ngrams(
        texts, vocabulary, order, len(groups) + 1, folder, leave_one_out
    )
    model = KneserNeyModel(
        vocabulary, tables, tallies.tolist(), by, groups, leave_one_out
    )
    files.write_json(spark, files.join(folder, METADATA_FILE), asdict(model))
    return model


def load_kneser_ney(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a trained model from ``folder``."""
    metadata = files.read_json(spark, files.join(folder, METADATA_FILE))
    vocabulary = Frequencies(
        **metadata["vocabulary"]
        | {"table": ShardedHashTable(**metadata["vocabulary"]["table"])}
    )
    return KneserNeyModel(
        **metadata
        | {
            "vocabulary": vocabulary,
            "tables": [ShardedHashTable(**t) for t in metadata["tables"]],
        }
    )


def score_documents(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text) and ``perplexity`` columns without a shuffle.

    Also adds ``n_tokens``, ``n_known`` (the number of tokens seen in training) and ``base_score``,
    the log10 probability under a smoothed unigram baseline, which a useful model should beat.
    """
    return with_text_metrics(
        documents, model.measure, SCORE_SCHEMA, model.model_number()
    )


def _collect_groups(documents: DataFrame, by: str | None) -> list[str]:
    if by is None:
        return []
    group_rows = (
        documents.select(col(by).cast("string"))
        .dropna()
        .distinct()
        .take(MAX_GROUPS + 1)
    )
    if len(group_rows) > MAX_GROUPS:
        raise ValueError(f"{by} has more than {MAX_GROUPS} values")
    return sorted(group for (group,) in group_rows)


def _model_index(by: str | None, groups: list[str]) -> Column:
    index = (
        coalesce(array_position(lit(groups), col(by).cast("string")), lit(0))
        if groups
        else lit(0)
    )
    return index.cast("bigint")


def _apply_leave_one_out(
    stats_by_order: list[_NgramStats], model_ids: np.ndarray, discounts: np.ndarray
) -> np.ndarray:
    """Subtract each token's own occurrence in place and return a mask of tokens that become out-of-vocabulary.

    A lower-order count is decremented only if the higher-order count drops to zero.
    """
    decrement = np.ones(len(model_ids), bool)
    for level in reversed(range(len(stats_by_order))):
        count, total, backoff_mass = stats_by_order[level]
        old_discount, new_discount = (
            _lookup_discounts(n, model_ids, discounts[level])
            for n in (count, count - decrement)
        )
        stats_by_order[level] = _NgramStats(
            count - decrement,
            total - decrement,
            backoff_mass - old_discount + new_discount,
        )
        decrement = decrement & (count == 1)
    return decrement


def _estimate_discounts(tally: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts."""
    histogram, counts = tally[1:5], np.arange(1, 4)
    if histogram.all():
        estimates = (
            counts
            - (counts + 1)
            * histogram[0]
            / (histogram[0] + 2 * histogram[1])
            * histogram[1:]
            / histogram[:-1]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _lookup_discounts(
    counts: np.ndarray, model_ids: np.ndarray, discounts: np.ndarray
) -> np.ndarray:
    return discounts.take(4 * model_ids + np.minimum(counts, 3))
