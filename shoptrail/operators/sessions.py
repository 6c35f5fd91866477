"""Warehouse sessions, built from deduplicated events and keyed by organization and session ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from shoptrail.functions.actions import session_label
from shoptrail.operators.events import SESSION_KEYS, EVENT_TIME
from shoptrail.operators.timelines import SEGMENT_EVENTS, Timeline
from shoptrail.sources.schemas import SKU

# session_time counts the second boundaries crossed: 00:00:00.900 to 00:00:01.100 gives 1.
SESSION_AGGREGATES = (
    "min(server_timestamp) AS start_time",
    "max(server_timestamp) AS end_time",
    "unix_seconds(max(server_timestamp)) - unix_seconds(min(server_timestamp)) AS session_time",
    "count(*) AS session_action_count",
    "count_if(normalized_action = 'add') AS add_action_count",
)
SESSION_COLUMNS = (
    *SESSION_KEYS,
    "events",
    "start_time",
    "add_action_count",
    "session_action_count",
)
EVENT_FIELDS = (
    "normalized_action",
    "event_type",
    "product_action",
    SKU,
    "hashed_url",
    EVENT_TIME,
)

EVENT_TIMELINE = Timeline(
    SESSION_KEYS,
    EVENT_TIME,
    "normalized_action",
    item=lambda event: struct(*(event[field].alias(field) for field in EVENT_FIELDS)),
    details=("product_action", SKU, "hashed_url", "event_type"),
)


def session_stats(events: DataFrame, *more_measures: Column) -> DataFrame:
    """Compute the start, end, duration, action count and add-to-cart count of each session."""
    return events.groupBy(*SESSION_KEYS).agg(
        *map(expr, SESSION_AGGREGATES), *more_measures
    )


def session_stats_sql(events_table: str) -> str:
    """Return the SQL equivalent of ``session_stats`` for ``events_table``."""
    group_keys = ", ".join(SESSION_KEYS)
    return f"SELECT {group_keys}, {', '.join(SESSION_AGGREGATES)} FROM {events_table} GROUP BY {group_keys}"


def labelled_session_stats(events: DataFrame) -> DataFrame:
    """Return ``session_stats`` with the cart label ``y``: 1 for a purchase, 0 for an abandoned cart, otherwise null."""
    return session_stats(
        events, session_label(col("normalized_action"), col(EVENT_TIME)).alias("y")
    )


def sessions(events: DataFrame) -> DataFrame:
    """Return one row per session, with all its events in a time-ordered array."""
    return EVENT_TIMELINE.sessions(events).toDF(*SESSION_COLUMNS)


def cart_sessions(events: DataFrame) -> DataFrame:
    """Return the ``sessions`` rows that have an add-to-cart, without collecting the events of other sessions."""
    return EVENT_TIMELINE.carts(events).toDF(*SESSION_COLUMNS)


def build_session_segments(
    events: DataFrame, segment_size: int = SEGMENT_EVENTS
) -> DataFrame:
    """Split sessions into segments of at most ten minutes and ``segment_size`` events.

    Use this when sessions are too long for one row. ``segment_number`` restarts at 1 in each ten-minute
    slice. Sorting a session's segments by ``start_time`` and ``segment_number`` restores event order.
    """
    return EVENT_TIMELINE.segments(events, segment_size).toDF(
        *SESSION_COLUMNS, "segment_number"
    )
