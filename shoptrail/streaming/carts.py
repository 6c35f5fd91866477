"""Incrementally update cart outcomes from a stream of browsing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.actions import cart_label, first_action_time
from shoptrail.operators.batch_table import BatchTable
from shoptrail.sources.schemas import EPOCH_MS, SESSION_ID
from shoptrail.sources.scratch import materialize
from shoptrail.streaming.io import for_each_batch, configure_rocksdb_state_store

OUTCOME_SCHEMA = """
    session_id_hash string, first_add_ms bigint, first_purchase_ms bigint, add_count bigint, status string"""


def cart_outcomes(browsing: DataFrame) -> DataFrame:
    """Label each session with an add-to-cart event as 'abandoned', 'purchased' or 'unlabelled' (purchase before add).

    When streaming, the state holds three aggregates per session with an add or purchase event.
    """
    action = col("product_action")
    event_time = col(EPOCH_MS)
    sessions = (
        browsing.filter(
            action.isin("add", "purchase")
            & col(SESSION_ID).isNotNull()
            & event_time.isNotNull()
        )
        .groupBy(SESSION_ID)
        .agg(
            first_action_time("add", action, event_time).alias("first_add_ms"),
            first_action_time("purchase", action, event_time).alias(
                "first_purchase_ms"
            ),
            count_if(action == "add").alias("add_count"),
        )
    )
    label = cart_label(col("first_add_ms"), col("first_purchase_ms"))
    status = (
        when(label == 1, "purchased")
        .when(label == 0, "abandoned")
        .otherwise("unlabelled")
    )
    return sessions.filter(col("add_count") > 0).withColumn("status", status)


class CartOutcomes:
    """A persisted table of ``cart_outcomes``. Session state never expires, so a purchase days later still counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, OUTCOME_SCHEMA, [SESSION_ID])

    def follow(self, browsing: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer that upserts the sessions updated in each micro-batch."""
        configure_rocksdb_state_store(browsing.sparkSession)
        return for_each_batch(
            cart_outcomes(browsing), self._replace, checkpoint, self.table
        ).outputMode("update")

    def _replace(self, outcomes: DataFrame, batch_id: int) -> None:
        # Materialize even an already committed batch: Spark saves streaming state only when the batch executes.
        updates = materialize(outcomes)
        self.table.commit(batch_id, updates, retired=updates)
