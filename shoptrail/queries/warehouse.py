"""Queries for the warehouse models, from landing tables to cart sessions."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import events as event_operators
from shoptrail.operators import sessions as session_operators
from shoptrail.operators.flatten import (
    flatten_actions,
    flatten_browsing,
    flatten_content,
    flatten_search,
)
from shoptrail.operators.skew import ensure_min_parallelism
from shoptrail.plans.warehouse import register_landing_tables, build_models
from shoptrail.quality.profiles import profile_models
from shoptrail.sources.catalog import Schema
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.scratch import materialize


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, flatten and deduplicate raw browsing events without materializing them."""
    return event_operators.distinct_events(browsing_flattened(spark, data_dir))


def read_minimal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated events like ``read_events``, but skip parsing the product and page fields."""
    return event_operators.distinct_events(
        flatten_actions(
            ensure_min_parallelism(read_dataset(spark, data_dir, "browsing_raw"))
        )
    )


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated event's session keys, timestamp and normalized action, materialized for reuse."""
    return materialize(
        read_minimal_events(spark, data_dir).select(
            *event_operators.SESSION_TIME_KEYS, "normalized_action"
        )
    )


def _with_payload_sql(table: str, column: str) -> str:
    return f"""(SELECT *, coalesce(try_cast({column} AS JSON), try_cast(replace({column}, '''', '"') AS JSON))
                          AS payload FROM {table})"""


def browsing_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the payloads of raw browsing events into columns."""
    return flatten_browsing(
        ensure_min_parallelism(read_dataset(spark, data_dir, "browsing_raw"))
    )


BROWSING_FLATTENED_SQL = f"""
SELECT session_id_hash, organization_id,
       make_timestamp(epoch_us(server_timestamp_epoch_ms)) AS server_timestamp,
       payload ->> 'event_type' AS event_type, payload ->> 'product_action' AS product_action,
       payload ->> 'product_sku_hash' AS product_sku_hash, payload ->> 'hashed_url' AS hashed_url
FROM {_with_payload_sql("browsing_raw", "raw_browsing_event")}"""


def search_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw search results into product, numeric rank and query vector columns."""
    return flatten_search(
        ensure_min_parallelism(read_dataset(spark, data_dir, "search_raw"))
    )


SEARCH_FLATTENED_SQL = f"""
SELECT session_id_hash, organization_id,
       make_timestamp(epoch_us(server_timestamp_epoch_ms)) AS server_timestamp, query_string,
       payload ->> 'product_sku_hash' AS product_sku_hash,
       try_cast(regexp_extract(payload ->> 'rank', '^[0-9]+$') AS INTEGER) AS rank,
       payload ->> 'query_vector' AS query_vector
FROM {_with_payload_sql("search_raw", "raw_search_event")}"""


def content_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw catalogue rows into vectors (as strings and numeric arrays) and a numeric price bucket."""
    return flatten_content(
        ensure_min_parallelism(read_dataset(spark, data_dir, "content_raw"))
    )


# Omit the string vector columns, because the same vector has many valid JSON serializations.
CONTENT_VALUES_SQL = f"""
SELECT product_sku_hash, organization_id,
       make_timestamp(epoch_us(ingestion_timestamp_epoch_ms)) AS ingestion_timestamp,
       try_cast(payload ->> 'price_bucket' AS DECIMAL(38, 0)) AS price_bucket,
       (payload ->> 'item_vector')::DOUBLE[] AS item_values,
       (payload ->> 'image_vector')::DOUBLE[] AS image_values
FROM {_with_payload_sql("content_raw", "metadata")}"""


def distinct_events(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Write a table of events with normalized actions, dropping page views that duplicate a product event."""
    events = read_events(spark, data_dir)
    return spark.table(
        Schema.named_or_scratch(spark, schema).store_table("distinct_events", events)
    )


DISTINCT_EVENTS_SQL = f"""
SELECT session_id_hash, server_timestamp, organization_id, event_type, product_action, product_sku_hash,
       hashed_url, if(event_type = 'pageview', 'pageview', product_action) AS normalized_action
FROM ({BROWSING_FLATTENED_SQL})
WHERE session_id_hash IS NOT NULL AND server_timestamp IS NOT NULL AND event_type IS NOT NULL
QUALIFY rank() OVER (PARTITION BY session_id_hash, organization_id, server_timestamp ORDER BY event_type) = 1"""


def distinct_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, including redelivered rows, and count each row's occurrences in ``copies``."""
    return event_operators.deduplicate_with_counts(read_events(spark, data_dir))


DISTINCT_EVENTS_STRICT_SQL = (
    f"SELECT *, count(*) AS copies FROM ({DISTINCT_EVENTS_SQL}) GROUP BY ALL"
)


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's start time, end time, duration, action count and add-to-cart count."""
    return session_operators.session_stats(read_minimal_events(spark, data_dir))


SESSION_STATS_SQL = f"""
SELECT session_id_hash, organization_id,
       min(server_timestamp) AS start_time, max(server_timestamp) AS end_time,
       date_diff('second', start_time, end_time) AS session_time, count(*) AS session_action_count,
       count(*) FILTER (normalized_action = 'add') AS add_action_count
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY 1, 2"""


def sessions(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Write a table with one row per session, collecting its events into a time-ordered array."""
    sessions_df = session_operators.sessions(read_events(spark, data_dir))
    return spark.table(
        Schema.named_or_scratch(spark, schema).store_table("sessions", sessions_df)
    )


SESSIONS_SQL = f"""
SELECT session_id_hash, organization_id,
       list(struct_pack(normalized_action, event_type, product_action, product_sku_hash, hashed_url,
                        server_timestamp)
            ORDER BY server_timestamp, normalized_action NULLS FIRST, product_action NULLS FIRST,
                     product_sku_hash NULLS FIRST, hashed_url NULLS FIRST) AS events,
       min(server_timestamp) AS start_time, count(*) FILTER (normalized_action = 'add') AS add_action_count,
       count(*) AS session_action_count
FROM ({DISTINCT_EVENTS_SQL}) GROUP BY session_id_hash, organization_id"""


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into segments of bounded duration and size. Use when sessions are too large for one row."""
    return session_operators.build_session_segments(read_events(spark, data_dir))


SESSION_SEGMENTS_SQL = f"""
SELECT session_id_hash, organization_id, list(event ORDER BY place) AS events,
       min(event.server_timestamp) AS start_time,
       count(*) FILTER (event.normalized_action = 'add') AS add_action_count, count(*) AS session_action_count,
       segment_number
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTES, event.server_timestamp) AS period,
             (place - min(place) OVER (PARTITION BY session_id_hash, organization_id, period)) // 10000 + 1
                 AS segment_number
      FROM (SELECT session_id_hash, organization_id, unnest(events) AS event,
                   generate_subscripts(events, 1) AS place
            FROM ({SESSIONS_SQL})))
GROUP BY session_id_hash, organization_id, period, segment_number"""


def cart_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that have at least one add-to-cart action, with their ordered events."""
    return session_operators.cart_sessions(materialize(read_events(spark, data_dir)))


CART_SESSIONS_SQL = f"SELECT * FROM ({SESSIONS_SQL}) WHERE add_action_count > 0"


def warehouse_build(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Build all seven models as views and tables, then read each back from the catalog and profile it."""
    target_schema = Schema.named_or_scratch(spark, schema)
    return profile_models(
        spark,
        build_models(
            spark, register_landing_tables(target_schema, data_dir), target_schema.name
        ),
    )


MODEL_SQL = {
    "browsing_flattened": BROWSING_FLATTENED_SQL,
    "search_flattened": SEARCH_FLATTENED_SQL,
    "content_flattened": CONTENT_VALUES_SQL,
    "distinct_events": DISTINCT_EVENTS_SQL,
    "session_stats": SESSION_STATS_SQL,
    "sessions": SESSIONS_SQL,
    "cart_sessions": CART_SESSIONS_SQL,
}

WAREHOUSE_BUILD_SQL = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{kind}' AS kind, count(*) AS row_count, count(DISTINCT {key_column}) AS id_count,
           count(DISTINCT organization_id) AS organization_count,
           min({time_column}) AS first_time, max({time_column}) AS last_time
    FROM ({MODEL_SQL[model]})"""
    for model, kind, key_column, time_column in [
        ("browsing_flattened", "view", "session_id_hash", "server_timestamp"),
        ("search_flattened", "view", "session_id_hash", "server_timestamp"),
        ("content_flattened", "view", "product_sku_hash", "ingestion_timestamp"),
        ("distinct_events", "table", "session_id_hash", "server_timestamp"),
        ("session_stats", "view", "session_id_hash", "start_time"),
        ("sessions", "table", "session_id_hash", "start_time"),
        ("cart_sessions", "view", "session_id_hash", "start_time"),
    ]
)
