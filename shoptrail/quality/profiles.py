"""Data profiling: summary statistics for verifying that a load or build is complete."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    unix_millis,
    when,
)

from shoptrail.functions.times import utc_date
from shoptrail.operators.flatten import (
    flatten_browsing,
    flatten_content,
    flatten_search,
)
from shoptrail.sources.datasets import from_records
from shoptrail.sources.schemas import EPOCH_MS, ORGANIZATION_ID, SESSION_ID, SKU

_FLATTEN_BY_PAYLOAD = {
    "raw_browsing_event": flatten_browsing,
    "raw_search_event": flatten_search,
    "metadata": flatten_content,
}


def fill_missing_labels(
    counts: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Return ``counts`` for each of ``labels``, filling missing rows and null counts with zero."""
    expected = from_records(
        counts.sparkSession, [{column: label} for label in labels], f"{column} string"
    )
    return expected.join(counts, column, "left").fillna(0)


def profile_columns(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and total string length for each column of each dataset."""

    def profile_dataset(name: str, df: DataFrame) -> DataFrame:
        strings = df.select(*(col(column).cast("string") for column in df.columns))
        value_counts = (
            strings.unpivot([], df.columns, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        column_stats = value_counts.groupBy("column_name").agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(char_length("value") * col("count")).alias("total_length"),
        )
        return fill_missing_labels(column_stats, "column_name", df.columns).select(
            lit(name).alias("dataset"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        (profile_dataset(name, df) for name, df in datasets.items()),
    )


def profile_partitions(
    browsing: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Compute row and session counts and the time range for each partition of a browsing dataset."""
    return browsing.groupBy(*partition_columns).agg(
        count("*").alias("row_count"),
        count_distinct(SESSION_ID).alias("session_count"),
        F.min(EPOCH_MS).alias("first_ms"),
        F.max(EPOCH_MS).alias("last_ms"),
    )


def profile_landing_by_day(raw_browsing: DataFrame) -> DataFrame:
    """Count rows, sessions and product events per UTC day in a browsing landing table."""
    event_date = utc_date(unix_millis("server_timestamp")).alias("event_date")
    return (
        flatten_browsing(raw_browsing)
        .groupBy(event_date)
        .agg(
            count("*").alias("row_count"),
            count_distinct(SESSION_ID).alias("session_count"),
            count_if(col("event_type") == "event_product").alias("product_event_count"),
        )
    )


def profile_landing_tables(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """Compute row, ID, SKU and organization counts and the time range per landing table, read by catalog name."""

    def profile_table(table: str) -> DataFrame:
        name = spark.catalog.getTable(table).name
        raw_df = spark.table(table)
        flatten = _FLATTEN_BY_PAYLOAD[
            _first_existing_column(raw_df, *_FLATTEN_BY_PAYLOAD)
        ]
        sku_count = count_distinct(nullif(col(SKU), lit(""))).alias("sku_count")
        return _summarize_table(flatten(raw_df), sku_count).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(DataFrame.unionByName, map(profile_table, tables))


def profile_models(spark: SparkSession, models: Mapping[str, str]) -> DataFrame:
    """Report each built model's materialization, row, ID and organization counts, and time range.

    ``models`` maps model names to catalog table names.
    """

    def profile_model(model: str, table: str) -> DataFrame:
        kind = "view" if spark.catalog.getTable(table).tableType == "VIEW" else "table"
        return _summarize_table(spark.table(table)).select(
            lit(model).alias("model"), lit(kind).alias("kind"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        (profile_model(model, table) for model, table in models.items()),
    )


def _summarize_table(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    timestamp_column = _first_existing_column(
        df, "server_timestamp", "ingestion_timestamp", "start_time"
    )
    return df.agg(
        count("*").alias("row_count"),
        count_distinct(_first_existing_column(df, SESSION_ID, SKU)).alias("id_count"),
        *extra_aggs,
        count_distinct(ORGANIZATION_ID).alias("organization_count"),
        F.min(timestamp_column).alias("first_time"),
        F.max(timestamp_column).alias("last_time"),
    )


def _first_existing_column(df: DataFrame, *columns: str) -> str:
    return next(column for column in columns if column in df.columns)
