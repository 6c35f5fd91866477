"""Data quality checks for the warehouse models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, collect_list, inline, struct

from shoptrail.quality.expectations import Suite, run_suites, load_suite

GATED_MODELS = ("content_flattened", "session_stats")

# Columns declared non-nullable in each model.
_SESSION = ("session_id_hash", "organization_id")
_COUNTS = ("session_action_count", "add_action_count")
NOT_NULL_COLUMNS = {
    "browsing_flattened": (*_SESSION, "server_timestamp"),
    "search_flattened": ("organization_id", "server_timestamp"),
    "content_flattened": ("product_sku_hash", "organization_id", "ingestion_timestamp"),
    "distinct_events": (*_SESSION, "server_timestamp", "normalized_action"),
    "session_stats": (*_SESSION, "start_time", "end_time", "session_time", *_COUNTS),
    "sessions": (*_SESSION, "start_time", "events", *_COUNTS),
    "cart_sessions": (*_SESSION, "start_time", "events", *_COUNTS),
}


def load_gate_suites(
    spark: SparkSession, suite_dir: str | None = None
) -> dict[str, Suite]:
    """Load the quality gate suites that must pass before training, keyed by model name."""
    return {
        name: load_suite(spark, "warehouse", name, suite_dir) for name in GATED_MODELS
    }


def build_gate_report(
    models: Mapping[str, DataFrame], suites: Mapping[str, Suite]
) -> DataFrame:
    """Return the quality gate results. ``gate_open`` is true only if every check passes."""
    results = run_suites(models, suites, "suite").withColumn(
        "observed", col("observed").cast("bigint")
    )
    summary = results.agg(
        collect_list(struct("*")).alias("checks"),
        bool_and("success").alias("gate_open"),
    )
    return summary.select(inline("checks"), "gate_open")


def not_null_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Report row and null counts for each model and column in ``NOT_NULL_COLUMNS``."""
    suites = {
        model: [{"expectation": "not_null", "column": column} for column in columns]
        for model, columns in NOT_NULL_COLUMNS.items()
    }
    results = run_suites(models, suites, "model")
    return results.select(
        "model", "column_name", "n", col("n_unexpected").alias("null_count"), "success"
    )
