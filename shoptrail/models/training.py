"""Data-parallel training: size-bounded shards, exact aggregation across shards, and early stopping."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.scratch import materialize

Arrays = dict[str, np.ndarray]

MOST_ROWS_PER_SHARD = 100_000
# Maximum number of partial sums collected directly. Above this, they are first merged on the executors.
MOST_COLLECTED_SUMS = 64


def shard_count(spark: SparkSession, rows: int, least_rows: int) -> int:
    """Return the shard count: up to one per core given ``least_rows`` per shard, or more to cap shard size."""
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // least_rows)
    return max(1, usable_cores, math.ceil(rows / MOST_ROWS_PER_SHARD))


class Shards:
    """Hash-partitioned, checkpointed sessions, in a deterministic order independent of the input layout."""

    def __init__(self, sessions: DataFrame, count: int):
        partitioned = sessions.repartition(count, SESSION_ID).sortWithinPartitions(
            xxhash64(*sessions.columns)
        )
        self.rows = materialize(partitioned.drop(SESSION_ID))
        self.count = count

    def sum(self, aggregate_fn: Callable[[pa.Table], Arrays]) -> Arrays:
        """Apply ``aggregate_fn`` to each shard in a single pass and sum the resulting arrays by name."""

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if shard := list(batches):
                yield _serialize_sums(aggregate_fn(pa.Table.from_batches(shard)))

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_sums(
                _merge_partial_sums(
                    serialized.as_py()
                    for batch in batches
                    for serialized in batch["sums"]
                )
            )

        sums = self.rows.mapInArrow(aggregate_shard, "sums binary")
        if self.count > MOST_COLLECTED_SUMS:
            sums = sums.repartition(math.isqrt(self.count)).mapInArrow(
                merge_partition, "sums binary"
            )
        return _merge_partial_sums(row.sums for row in sums.collect())


def _serialize_sums(sums: Arrays) -> pa.RecordBatch:
    return pa.record_batch({"sums": [pickle.dumps(sums)]})


def _merge_partial_sums(serialized_sums: Iterable[bytes]) -> Arrays:
    total: Arrays = {}
    for serialized in serialized_sums:
        for name, values in pickle.loads(serialized).items():
            total[name] = total.get(name, 0) + values
    return total


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_metric_sums(logits: np.ndarray, shard: pa.Table) -> Arrays:
    """Return the row count, total log loss and correct prediction count for a shard's 'train' and 'test' rows."""
    labels = shard["y"].to_numpy()
    is_test = shard["is_test"].to_numpy()
    metrics = np.stack(
        [
            np.ones(len(labels)),
            np.logaddexp(0, logits) - labels * logits,
            (logits > 0) == labels,
        ]
    )
    return {
        "train": metrics[:, ~is_test].sum(axis=1),
        "test": metrics[:, is_test].sum(axis=1),
    }


class Epoch(NamedTuple):
    """Classifier weights and metrics after an epoch. Test metrics are None if there are no test rows."""

    weights: Arrays
    train_loss: float
    test_loss: float | None
    test_accuracy: float | None
    converged: bool = False

    @classmethod
    def scored(cls, weights: Arrays, sums: Arrays, converged: bool = False) -> "Epoch":
        """Build an epoch from ``compute_metric_sums`` totals.

        Losses are rounded so that floating-point noise does not count as an improvement.
        """
        (train_count, train_loss, _), (test_count, test_loss, correct_count) = (
            sums["train"].tolist(),
            sums["test"].tolist(),
        )
        test_metrics = (
            (round(test_loss / test_count, 10), correct_count / test_count)
            if test_count
            else (None, None)
        )
        return cls(
            weights, round(train_loss / train_count, 10), *test_metrics, converged
        )


def find_best_epoch_index(epochs: list[Epoch]) -> int:
    """Return the index of the first epoch with the lowest test loss, or train loss if there are no test rows."""
    return int(
        np.argmin(
            [
                epoch.train_loss if epoch.test_loss is None else epoch.test_loss
                for epoch in epochs
            ]
        )
    )


def run_with_early_stopping(
    epochs: Iterable[Epoch],
    max_epochs: int,
    patience: int,
    stop_at_convergence: bool = False,
) -> list[Epoch]:
    """Run up to ``max_epochs``, stopping after ``patience`` epochs without improvement or optionally on convergence."""
    history: list[Epoch] = []
    for epoch in islice(epochs, max_epochs):
        history.append(epoch)
        if len(history) - 1 - find_best_epoch_index(history) >= max(patience, 1) or (
            stop_at_convergence and epoch.converged
        ):
            break
    return history
