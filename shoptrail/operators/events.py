"""Deduplication of flattened browsing events.

A product event often comes with a page view in the same millisecond. For each session and timestamp,
only the event type that sorts first is kept, so ``event_product`` takes precedence over ``pageview``.

Events are shuffled once, by session slice, and later aggregations within a slice reuse that partitioning.
Skewed slices, such as bursts of redelivered events, bypass the shuffle and use map-side aggregation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, unix_millis

from shoptrail.functions.actions import warehouse_action
from shoptrail.operators.skew import (
    detect_hot_keys,
    join_lookup_table,
    repartition_by_key,
)
from shoptrail.operators.timelines import slice_hash
from shoptrail.sources.schemas import ORGANIZATION_ID, SESSION_ID, SKU

EVENT_TIME = "server_timestamp"
SESSION_KEYS = [SESSION_ID, ORGANIZATION_ID]
SESSION_TIME_KEYS = [*SESSION_KEYS, EVENT_TIME]
EVENT_KEYS = [
    SESSION_ID,
    EVENT_TIME,
    ORGANIZATION_ID,
    "event_type",
    "product_action",
    SKU,
    "hashed_url",
]

Transform = Callable[[DataFrame], DataFrame]


def distinct_events(flattened: DataFrame) -> DataFrame:
    """Keep events of the highest-priority type per session and timestamp, and add ``normalized_action``.

    Duplicates of that type are retained. Events with a null session ID, timestamp or type are dropped.
    """
    retained_events = _transform_with_skew_handling(
        flattened, _break_ties_by_window, _break_ties_by_join
    )
    action = warehouse_action(col("event_type"), col("product_action"))
    return retained_events.withColumn("normalized_action", action)


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count in ``copies``."""
    return _aggregate_by_slice(events, events.columns, count("*").alias("copies"))


def find_timestamp_collisions(flattened: DataFrame) -> DataFrame:
    """Find session timestamps with multiple events and count how many ``distinct_events`` retains."""
    return _transform_with_skew_handling(
        flattened, _count_events_per_timestamp, _count_events_per_timestamp
    ).filter(col("row_count") > 1)


def _slice() -> Column:
    return slice_hash(SESSION_KEYS, unix_millis(EVENT_TIME))


def _transform_with_skew_handling(
    flattened: DataFrame, regular_transform: Transform, hot_key_transform: Transform
) -> DataFrame:
    columns = [column for column in EVENT_KEYS if column in flattened.columns]
    events = flattened.filter(
        col(SESSION_ID).isNotNull() & col(EVENT_TIME).isNotNull()
    ).select(*columns)
    key = _slice()
    hot_keys = detect_hot_keys(events, key)
    if not hot_keys:
        return regular_transform(repartition_by_key(events, key))
    flagged = hot_keys.mark(events, key)
    regular_df = regular_transform(
        repartition_by_key(flagged.filter("NOT _heavy").select(*columns), key)
    )
    return regular_df.unionByName(
        hot_key_transform(flagged.filter("_heavy").select(*columns))
    )


def _aggregate_by_slice(
    events: DataFrame, columns: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate with the slice as an extra grouping key, so input partitioned by slice is not reshuffled."""
    return (
        events.groupBy(_slice().alias("_slice"), *columns)
        .agg(*agg_exprs)
        .drop("_slice")
    )


def _break_ties_by_window(events: DataFrame) -> DataFrame:
    min_event_type = F.min("event_type").over(
        Window.partitionBy(_slice(), EVENT_TIME, *SESSION_KEYS)
    )
    return (
        events.withColumn("winner", min_event_type)
        .filter(col("event_type") == col("winner"))
        .drop("winner")
    )


def _break_ties_by_join(events: DataFrame) -> DataFrame:
    """Break ties with partial aggregation and a semi join, so no task receives all events of a hot timestamp."""
    min_event_types = (
        events.dropna(subset="event_type")
        .groupBy(*SESSION_TIME_KEYS)
        .agg(F.min("event_type").alias("event_type"))
    )
    return join_lookup_table(
        events, min_event_types, [*SESSION_TIME_KEYS, "event_type"], "left_semi"
    )


def _count_events_per_timestamp(events: DataFrame) -> DataFrame:
    counts_by_type = _aggregate_by_slice(
        deduplicate_with_counts(events),
        [*SESSION_TIME_KEYS, "event_type"],
        F.sum("copies").alias("rows"),
        count("*").alias("variants"),
    )
    return _aggregate_by_slice(
        counts_by_type,
        SESSION_TIME_KEYS,
        F.sum("rows").alias("row_count"),
        F.sum("variants").alias("distinct_count"),
        F.min("event_type").alias("kept_type"),
        coalesce(min_by("rows", "event_type"), lit(0)).alias("kept_count"),
    )
