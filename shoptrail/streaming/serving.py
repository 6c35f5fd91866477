"""Streaming inference that logs one prediction per request."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.models.intent import IntentClassifier
from shoptrail.operators.batch_table import BatchTable
from shoptrail.operators.products import extract_request_products
from shoptrail.operators.recommend import Recommender
from shoptrail.streaming.io import for_each_batch

REQUEST_SCHEMA = "request_id bigint, received_at timestamp"
INTENT_SCHEMA = "seq_length int, probability double, predicted int"
RECOMMENDATION_SCHEMA = "context_size int, recommended array<string>"


class PredictionLog:
    """A persisted table with one prediction per request.

    Duplicate requests share the same ``received_at``, so deduplication only needs to read the stored
    predictions for the dates in the batch. This requires no streaming state or watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        predict: Callable[[DataFrame], DataFrame],
    ):
        self.table = BatchTable(
            spark, path, f"{REQUEST_SCHEMA}, {schema}", time="received_at"
        )
        self._answer = predict

    def follow(self, requests: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer that scores incoming requests."""
        return for_each_batch(requests, self.answer_batch, checkpoint, self.table)

    def answer_batch(self, requests: DataFrame, batch_id: int) -> None:
        """Append predictions for the ``requests`` that have not been scored yet."""
        request_keys = requests.select("request_id", "received_at")
        scored_ids = self.table.matching(request_keys, request_keys.columns).select(
            "request_id"
        )
        self.table.commit(
            batch_id,
            self._answer(
                requests.distinct().join(scored_ids, "request_id", "left_anti")
            ),
        )


def create_intent_log(spark: SparkSession, path: str, model_dir: str) -> PredictionLog:
    """Create a log of purchase probabilities from the classifier saved in ``model_dir``."""
    return PredictionLog(
        spark,
        path,
        INTENT_SCHEMA,
        IntentClassifier.load(spark, model_dir).score_requests,
    )


def create_recommendation_log(
    spark: SparkSession, path: str, recommender: Recommender
) -> PredictionLog:
    """Create a log of top product recommendations. The recommender's index is built once and reused across batches."""

    def predict(requests: DataFrame) -> DataFrame:
        return recommender.recommend(
            extract_request_products(requests, "received_at")
        ).drop("scores")

    return PredictionLog(spark, path, RECOMMENDATION_SCHEMA, predict)
