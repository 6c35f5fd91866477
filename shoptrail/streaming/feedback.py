"""Join logged predictions to feedback received within 24 hours, for live model monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, floor, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import MS_PER_DAY
from shoptrail.streaming.io import configure_rocksdb_state_store, write_parquet_stream

PAIR_SCHEMA = """
    feedback_id bigint, model_name string, predicted_at timestamp, feedback_at timestamp,
    predicted_label boolean, true_label boolean, correct boolean"""


def join_feedback(
    predictions: DataFrame, feedback: DataFrame, max_lateness: str | None = None
) -> DataFrame:
    """Join each prediction to labelled feedback logged up to 24 hours later, deduplicating both sides.

    Inputs may be batch or streaming, and either side may arrive first. Streaming state is unbounded
    unless ``max_lateness``, such as '4 days', sets a watermark. The join key includes the feedback
    day to reduce skew by spreading frequent IDs across tasks.
    """
    predictions_df = predictions.select(
        "feedback_id",
        "model_name",
        col("logged_at").alias("predicted_at"),
        "predicted_label",
    )
    labels_df = feedback.filter(col("true_label").isNotNull()).select(
        col("feedback_id").alias("reported_id"),
        col("logged_at").alias("feedback_at"),
        "true_label",
    )
    if max_lateness:
        predictions_df = predictions_df.withWatermark("predicted_at", max_lateness)
        labels_df = labels_df.withWatermark("feedback_at", max_lateness)
    candidate_days = array(_epoch_day("predicted_at"), _epoch_day("predicted_at") + 1)
    join_condition = (
        (col("feedback_id") == col("reported_id"))
        & (col("day") == _epoch_day("feedback_at"))
        & col("feedback_at").between(
            col("predicted_at"), expr("predicted_at + INTERVAL 24 HOURS")
        )
    )
    joined_df = (
        predictions_df.distinct()
        .withColumn("day", explode(candidate_days))
        .join(labels_df.distinct(), join_condition)
    )
    is_correct = (col("predicted_label") == col("true_label")).alias("correct")
    return joined_df.select(
        "feedback_id",
        "model_name",
        "predicted_at",
        "feedback_at",
        "predicted_label",
        "true_label",
        is_correct,
    )


def join_feedback_stream(
    predictions: DataFrame,
    feedback: DataFrame,
    table_path: str,
    checkpoint: str,
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Return a stream writer that appends the output of ``join_feedback`` to a Parquet table."""
    configure_rocksdb_state_store(predictions.sparkSession)
    return write_parquet_stream(
        join_feedback(predictions, feedback, max_lateness), table_path, checkpoint
    )


def _epoch_day(timestamp_col: str) -> Column:
    return floor(unix_millis(timestamp_col) / MS_PER_DAY)
