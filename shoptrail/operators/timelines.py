"""Skew-tolerant ordering of the events in each session.

Sessions are split into ten-minute slices that are shuffled, filtered and sorted independently, so a
very large session, such as a crawler's, is spread across as many tasks as it has slices. Sorted slices
are concatenated only when a result needs the whole session in one row. All other results use segments,
which are slices split into chunks with a bounded number of events.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from shoptrail.functions.times import MS_PER_MINUTE
from shoptrail.operators.numbering import number_rows
from shoptrail.operators.skew import detect_hot_keys, join_lookup_table

SLICE_MS = 10 * MS_PER_MINUTE
SEGMENT_EVENTS = 10_000
UNBOUNDED = 2**63 - 1


def slice_hash(session_cols: Sequence[str], time_ms: Column) -> Column:
    """Return a hash shared by all events in a slice. It is used for partitioning, never as a session identifier."""
    return xxhash64(*session_cols, _period(time_ms))


@dataclass(frozen=True)
class Timeline:
    """Collects events into arrays ordered by ``time``, then ``action``, then the ``details`` columns.

    ``item`` maps a struct of those columns to the value stored per event. Each aggregated result has
    the ``session`` columns, ``items``, the ``start`` time, and the ``adds`` and ``length`` counts.
    """

    session: Sequence[str]
    time: str
    action: str
    item: Callable[[Column], Column]
    details: Sequence[str] = ()

    def slices(self, events: DataFrame) -> DataFrame:
        """Aggregate events into one row per slice."""
        return self._gathered(self._sliced(events))

    def segments(
        self, events: DataFrame, segment_size: int = SEGMENT_EVENTS
    ) -> DataFrame:
        """Split each slice into rows of at most ``segment_size`` events.

        Sort by ``start`` and ``segment_number`` to order a session's segments. Events in a hot slice
        are numbered in sorted ranges, so no single task holds or sorts them all.
        """
        sliced_df = self._sliced(events)
        key_cols = ["_slice", "_period", *self.session]
        order_cols = [col(column) for column in (self.time, self.action, *self.details)]

        def build_segments(df: DataFrame, offset: Column) -> DataFrame:
            return self._gathered(
                df.withColumn("segment_number", floor(offset / segment_size) + 1),
                "segment_number",
            )

        offset_in_slice = (
            row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols)) - 1
        )
        if not (hot_keys := detect_hot_keys(sliced_df, col("_slice"))):
            return build_segments(sliced_df, offset_in_slice)
        flagged_df = hot_keys.mark(sliced_df, col("_slice"))
        numbered_df = number_rows(
            flagged_df.filter("_heavy"), [*map(col, key_cols), *order_cols]
        ).rows
        with_origin = join_lookup_table(
            numbered_df,
            numbered_df.groupBy(*key_cols).agg(F.min("position").alias("origin")),
            key_cols,
        )
        return build_segments(flagged_df.filter("NOT _heavy"), offset_in_slice).union(
            build_segments(with_origin, col("position") - col("origin"))
        )

    def sessions(self, events: DataFrame) -> DataFrame:
        """Aggregate events into one row per session."""
        sorted_slices = sort_array(collect_list(struct("start", "items")))
        return (
            self.slices(events)
            .groupBy(*self.session)
            .agg(
                flatten(sorted_slices["items"]).alias("items"),
                F.min("start").alias("start"),
                F.sum("adds").alias("adds"),
                F.sum("length").alias("length"),
            )
        )

    def carts(self, events: DataFrame, purchases: int | None = None) -> DataFrame:
        """Return one row per session with an add-to-cart.

        If ``purchases`` is set, events after that many purchases may be omitted.
        """
        return self.sessions(self.cart_events(events, purchases)).filter(
            col("adds") > 0
        )

    def cart_events(self, events: DataFrame, purchases: int | None = None) -> DataFrame:
        """Filter to the events that ``carts`` needs, to avoid collecting other sessions and later slices.

        This requires an extra scan, so ``events`` should be materialized to avoid recomputation.
        Sessions are matched by hash only: a collision can retain extra events, but never drops
        required ones.
        """
        hashed_df = events.withColumns(
            {
                "_session": xxhash64(*self.session),
                "_period": _period(self._time_ms(events)),
            }
        )
        cart_events_df = join_lookup_table(
            hashed_df, self._cart_ends(hashed_df, purchases), ["_session"]
        )
        return cart_events_df.filter(col("_period") <= col("_last_period")).select(
            *events.columns
        )

    def _sliced(self, events: DataFrame) -> DataFrame:
        time_ms = self._time_ms(events)
        return events.withColumns(
            {"_slice": slice_hash(self.session, time_ms), "_period": _period(time_ms)}
        )

    def _gathered(self, sliced_df: DataFrame, *extra_keys: str) -> DataFrame:
        sorted_events = sort_array(
            collect_list(struct(self.time, self.action, *self.details))
        )
        aggregated_df = sliced_df.groupBy(
            "_slice", "_period", *self.session, *extra_keys
        ).agg(
            transform(sorted_events, self.item).alias("items"),
            F.min(self.time).alias("start"),
            count_if(col(self.action) == "add").alias("adds"),
            count("*").alias("length"),
        )
        return aggregated_df.select(
            *self.session, "items", "start", "adds", "length", *extra_keys
        )

    def _cart_ends(self, hashed_df: DataFrame, purchases: int | None) -> DataFrame:
        """Return the last required period per session hash, for sessions with an add-to-cart."""
        action = col(self.action)
        last_period = lit(UNBOUNDED)
        if purchases:
            purchase_periods = sort_array(
                collect_set(when(action == "purchase", col("_period")))
            )
            last_period = coalesce(get(purchase_periods, purchases - 1), last_period)
        return (
            hashed_df.filter(action.isin("add", "purchase"))
            .groupBy("_session", *self.session)
            .agg(
                bool_or(action == "add").alias("has_add"),
                last_period.alias("_last_period"),
            )
            .filter("has_add")
            .groupBy("_session")
            .agg(F.max("_last_period").alias("_last_period"))
        )

    def _time_ms(self, events: DataFrame) -> Column:
        is_timestamp = isinstance(events.schema[self.time].dataType, TimestampType)
        return unix_millis(self.time) if is_timestamp else col(self.time)


def _period(time_ms: Column) -> Column:
    return floor(time_ms / SLICE_MS)
