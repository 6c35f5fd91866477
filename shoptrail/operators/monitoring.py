"""Monitor deployed models using prediction logs and delayed ground-truth feedback.

Predictions logged more than once produce identical rows, which are deduplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from shoptrail.functions.quantiles import quantile_columns
from shoptrail.functions.times import utc_date


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Compute each predicted label's share of a model's predictions and its input length distribution."""
    length = col("seq_length")
    summary = (
        predictions.distinct()
        .groupBy("model_name", "predicted_label")
        .agg(
            F.count("*").alias("prediction_count"),
            count_if(length.isNull()).alias("null_lengths"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            avg(length).alias("mean_length"),
            *quantile_columns(length),
        )
    )
    share = col("prediction_count") / F.sum("prediction_count").over(
        Window.partitionBy("model_name")
    )
    return summary.select(
        *summary.columns[:3], share.alias("share"), *summary.columns[3:]
    )


def prediction_drift(predictions: DataFrame, reference_days: int = 7) -> DataFrame:
    """Compute daily drift in positive rate and input length against each model's first ``reference_days`` days.

    ``length_distance`` is the Kolmogorov-Smirnov distance. The largest CDF difference occurs at or just
    below a length observed that day, so that day's histogram rows are sufficient. All windows run over
    the histogram, whose size depends on the number of days and lengths rather than on traffic.
    """
    histogram = (
        predictions.distinct()
        .groupBy("model_name", _log_date(), "seq_length")
        .agg(
            F.count("*").alias("predictions"),
            F.count("seq_length").alias("measured"),
            F.count("predicted_label").alias("labelled"),
            count_if("predicted_label").alias("positive"),
        )
    )
    model_window = Window.partitionBy("model_name")
    day_window = Window.partitionBy("model_name", "log_date")
    age_days = datediff("log_date", F.min("log_date").over(model_window))
    histogram = histogram.withColumn("is_reference", age_days < reference_days)

    def sum_reference(column: str) -> Column:
        return F.sum(when(col("is_reference"), col(column)).otherwise(0))

    def compute_cdf_gap(frame_end: int) -> Column:
        def compute_cdf(count: Column, window: Window) -> Column:
            length_window = window.orderBy(col("seq_length").cast("bigint"))
            cumulative_count = count.over(
                length_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
            return try_divide(coalesce(cumulative_count, lit(0)), count.over(window))

        return F.abs(
            compute_cdf(F.sum("measured"), day_window)
            - compute_cdf(sum_reference("measured"), model_window)
        )

    reference_share = try_divide(
        sum_reference("positive").over(model_window),
        sum_reference("labelled").over(model_window),
    )
    drift_df = histogram.withColumns(
        {
            "gap": greatest(compute_cdf_gap(0), compute_cdf_gap(-1)),
            "reference_share": reference_share,
        }
    )
    return (
        drift_df.filter(~col("is_reference"))
        .groupBy("model_name", "log_date")
        .agg(
            F.sum("predictions").alias("prediction_count"),
            try_divide(F.sum("positive"), F.sum("labelled")).alias("positive_share"),
            F.max("reference_share").alias("reference_share"),
            F.max("gap").alias("length_distance"),
        )
    )


def feedback_accuracy(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute daily confusion counts per model from the latest reported outcomes. Timestamp ties resolve to true."""
    latest_outcome = F.max(struct("logged_at", "true_label"))["true_label"].alias(
        "outcome"
    )
    outcomes = (
        feedback.filter(col("true_label").isNotNull())
        .groupBy("feedback_id")
        .agg(latest_outcome)
    )
    predicted = col("predicted_label")
    outcome = col("outcome")
    return (
        predictions.drop("seq_length")
        .distinct()
        .join(outcomes, "feedback_id", "left")
        .groupBy("model_name", _log_date())
        .agg(
            F.count("*").alias("prediction_count"),
            F.count(predicted == outcome).alias("judged_count"),
            count_if(predicted & outcome).alias("true_positives"),
            count_if(predicted & ~outcome).alias("false_positives"),
            count_if(~predicted & outcome).alias("false_negatives"),
            count_if(~predicted & ~outcome).alias("true_negatives"),
            avg((predicted == outcome).cast("int")).alias("accuracy"),
        )
    )


def _log_date() -> Column:
    return utc_date(unix_millis("logged_at")).alias("log_date")
