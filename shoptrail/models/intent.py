"""Purchase intent classifier: training with early stopping, persistence and scoring."""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, size

from shoptrail.functions import actions
from shoptrail.models import action_pairs
from shoptrail.models.settings import IntentSettings
from shoptrail.models.training import (
    Arrays,
    Shards,
    find_best_epoch_index,
    shard_count,
    run_with_early_stopping,
)
from shoptrail.operators.sequences import extract_query_actions
from shoptrail.operators.splits import random_split
from shoptrail.sources import files
from shoptrail.sources.datasets import from_records
from shoptrail.sources.schemas import SESSION_ID

PURCHASE_THRESHOLD = 0.5
LEARNING_CURVE_SCHEMA = "epoch int, train_loss double, test_loss double, test_accuracy double, is_best boolean"


@dataclass(frozen=True)
class IntentClassifier:
    """A trained classifier with its best-epoch weights, learning ``curve`` and training run ID."""

    settings: IntentSettings
    weights: Arrays
    curve: list[dict]
    run_id: str

    @classmethod
    def train(cls, sequences: DataFrame, settings: IntentSettings, run_id: str) -> Self:
        """Randomly split stored sessions, fit on the 'train' split and use the 'test' split for early stopping.

        The input must contain either the sequence column ``x`` or its precomputed ``pair_counts``.
        """
        counts = (
            col("pair_counts")
            if "pair_counts" in sequences.columns
            else actions.pair_counts(col("x"))
        )
        examples = random_split(sequences, settings.test_share, settings.seed).select(
            SESSION_ID,
            counts.alias("pair_counts"),
            "y",
            (col("split") == "test").alias("is_test"),
        )
        total_count, test_count = examples.agg(count("*"), count_if("is_test")).first()
        if test_count == total_count:
            return cls(settings, action_pairs.initial_weights(), [], run_id)
        shards = Shards(
            examples,
            shard_count(
                sequences.sparkSession, total_count, action_pairs.MIN_ROWS_PER_SHARD
            ),
        )
        epochs = action_pairs.epochs(shards, settings.l2)
        history = run_with_early_stopping(
            epochs, settings.epochs, settings.patience, settings.stop_at_convergence
        )
        best_index = find_best_epoch_index(history)
        curve = [
            {
                "epoch": index + 1,
                "train_loss": epoch.train_loss,
                "test_loss": epoch.test_loss,
                "test_accuracy": epoch.test_accuracy,
                "is_best": index == best_index,
            }
            for index, epoch in enumerate(history)
        ]
        return cls(settings, history[best_index].weights, curve, run_id)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a classifier written by ``save``."""
        saved = files.read_json(spark, files.join(model_dir, "model.json"))
        weights = {name: np.array(values) for name, values in saved["weights"].items()}
        return cls(
            IntentSettings(**saved["settings"]),
            weights,
            saved["curve"],
            saved["run_id"],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the settings, learning curve and weights to a single JSON file."""
        weights = {name: values.tolist() for name, values in self.weights.items()}
        files.write_json(
            spark,
            files.join(model_dir, "model.json"),
            asdict(self) | {"weights": weights},
        )

    @property
    def test_accuracy(self) -> float | None:
        """Test accuracy of the best epoch, or None if no test sessions were evaluated."""
        return next(
            (epoch["test_accuracy"] for epoch in self.curve if epoch["is_best"]), None
        )

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return one row per completed epoch, or no rows if either split was empty."""
        return from_records(
            spark,
            [epoch for epoch in self.curve if epoch["test_loss"] is not None],
            LEARNING_CURVE_SCHEMA,
        )

    def score(self, df: DataFrame, codes: Column) -> DataFrame:
        """Add the purchase ``probability`` and ``predicted`` label. Supports streaming DataFrames."""
        return self.score_counts(df, actions.pair_counts(codes))

    def score_counts(self, df: DataFrame, pair_counts: Column) -> DataFrame:
        """Add the same columns as ``score``, using precomputed action pair counts."""
        scored = df.withColumn(
            "probability", action_pairs.probability(self.weights, pair_counts)
        )
        return scored.withColumn(
            "predicted", (col("probability") > PURCHASE_THRESHOLD).cast("int")
        )

    def score_sequences(self, sequences: DataFrame) -> DataFrame:
        """Score labelled sequences and add the ``split`` they were assigned during training."""
        return self.score(
            random_split(sequences, self.settings.test_share, self.settings.seed),
            col("x"),
        )

    def score_requests(self, requests: DataFrame) -> DataFrame:
        """Encode and score requests, replacing ``session_text`` with ``seq_length`` and the scores."""
        encoded = requests.withColumn(
            "codes", actions.request_codes(col("session_text"))
        )
        return self.score(
            encoded.withColumn("seq_length", size("codes")), col("codes")
        ).drop("session_text", "codes")

    def label_queries(self, queries: DataFrame) -> DataFrame:
        """Return ``action_count``, ``probability`` and ``label`` for each unfinished test session."""
        encoded = extract_query_actions(queries).withColumn(
            "codes", actions.encode_actions(col("actions"), actions.EXPORT_CODES)
        )
        return self.score(encoded, actions.add_boundary_codes(col("codes"))).select(
            "query_id",
            size("codes").alias("action_count"),
            "probability",
            col("predicted").alias("label"),
        )
