"""Queries that convert an organization's exports into landing (bronze) rows and partitioned datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from shoptrail.functions.times import utc_date
from shoptrail.operators.landing import (
    DEFAULT_ORGANIZATION,
    land_browsing,
    land_content,
    land_search,
)
from shoptrail.operators.skew import ensure_min_parallelism
from shoptrail.quality.profiles import profile_partitions
from shoptrail.sources.datasets import read_dataset, write_dataset
from shoptrail.sources.schemas import EPOCH_MS
from shoptrail.sources.scratch import new_scratch_path


def bronze_browsing(
    spark: SparkSession, data_dir: str, organization_id: str = DEFAULT_ORGANIZATION
) -> DataFrame:
    """Convert exported browsing events to landing rows: session ID, timestamp, organization ID and JSON payload."""
    return land_browsing(
        read_dataset(spark, data_dir, "browsing_train"), organization_id
    )


BRONZE_BROWSING_SQL = f"""
SELECT session_id_hash,
       epoch_ms(server_timestamp_epoch_ms * if(abs(server_timestamp_epoch_ms) < 31536000000, 1000, 1))
           AS server_timestamp_epoch_ms,
       '{DEFAULT_ORGANIZATION}' AS organization_id,
       json_object('event_type', coalesce(event_type, ''), 'product_action', coalesce(product_action, ''),
                   'product_sku_hash', coalesce(product_sku_hash, ''),
                   'hashed_url', coalesce(hashed_url, ''))::VARCHAR AS raw_browsing_event
FROM browsing_train"""


def bronze_search(
    spark: SparkSession, data_dir: str, organization_id: str = DEFAULT_ORGANIZATION
) -> DataFrame:
    """Explode exported searches into one ranked landing row per result, keyed by a hash of the query vector."""
    return land_search(
        ensure_min_parallelism(read_dataset(spark, data_dir, "search_train")),
        organization_id,
    )


def bronze_content(
    spark: SparkSession, data_dir: str, organization_id: str = DEFAULT_ORGANIZATION
) -> DataFrame:
    """Convert the exported catalogue to landing rows, parsing string-encoded vectors into numeric arrays."""
    return land_content(
        ensure_min_parallelism(read_dataset(spark, data_dir, "sku_to_content")),
        organization_id,
    )


def partitioned_write(
    spark: SparkSession,
    data_dir: str,
    folders: Sequence[str] = ("event_date", "event_type"),
    output_dir: str | None = None,
) -> DataFrame:
    """Write browsing events partitioned by the ``folders`` columns and profile each partition.

    Partitions by UTC date and event type by default. Empty event types are converted to null.
    """
    derived_columns = {
        "event_date": utc_date(col(EPOCH_MS)),
        "event_type": nullif("event_type", lit("")),
    }
    events = read_dataset(spark, data_dir, "browsing_train").withColumns(
        derived_columns
    )
    written = write_dataset(
        events,
        output_dir or new_scratch_path(spark, "datasets"),
        "browsing_partitioned",
        folders,
    )
    return profile_partitions(written, folders)


PARTITIONED_WRITE_SQL = """
SELECT epoch_ms(server_timestamp_epoch_ms)::DATE AS event_date, nullif(event_type, '') AS event_type,
       count(*) AS row_count, count(DISTINCT session_id_hash) AS session_count,
       min(server_timestamp_epoch_ms) AS first_ms, max(server_timestamp_epoch_ms) AS last_ms
FROM browsing_train GROUP BY 1, 2"""
