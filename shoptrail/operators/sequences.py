"""Action sequences used as training data and inference inputs for the purchase-intent models."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from shoptrail.functions import actions
from shoptrail.functions.arrays import empty_array, pad_or_truncate
from shoptrail.functions.vectors import vector_sum
from shoptrail.operators.events import SESSION_KEYS, EVENT_TIME
from shoptrail.operators.skew import join_lookup_table
from shoptrail.operators.timelines import SEGMENT_EVENTS, Timeline
from shoptrail.sources.schemas import EPOCH_MS, SESSION_ID

logger = logging.getLogger(__name__)

POSITIONS_PER_TASK = 2_000_000


def intent_events(browsing: DataFrame) -> DataFrame:
    """Select the four browsing export columns that the intent flow needs, replacing null actions with ''."""
    action = coalesce("product_action", lit("")).alias("product_action")
    return browsing.select(SESSION_ID, "event_type", action, EPOCH_MS)


def extract_action_events(browsing: DataFrame) -> DataFrame:
    """Keep exported events that have a session ID and timestamp, and add a nullable ``action`` column."""
    valid_events = browsing.filter(
        col(SESSION_ID).isNotNull() & col(EPOCH_MS).isNotNull()
    )
    return valid_events.withColumn(
        "action", actions.derive_export_action(col("event_type"), col("product_action"))
    )


def collect_session_actions(browsing: DataFrame) -> DataFrame:
    """Collect the action names of each exported session, ordered by time and then by name."""
    action_events = extract_action_events(browsing).filter(col("action").isNotNull())
    sessions = Timeline(
        [SESSION_ID], EPOCH_MS, "action", item=lambda event: event["action"]
    ).sessions(action_events)
    return sessions.selectExpr(
        SESSION_ID, "items AS actions", "length AS action_count", "start AS start_ms"
    )


def build_export_sequences(browsing: DataFrame) -> DataFrame:
    """Build the training sequence ``x`` and label ``y`` (1 purchase, 0 abandonment) for each exported cart session.

    The first purchase is removed from the sequence, and a second purchase truncates it. Sessions with
    a purchase before their first add have no label and are dropped.
    """
    carts = _collect_cart_codes(
        extract_action_events(browsing),
        [SESSION_ID],
        EPOCH_MS,
        "action",
        actions.EXPORT_CODES,
    )
    return _build_training_sequences(carts)


def count_export_pairs(
    browsing: DataFrame, segment_size: int = SEGMENT_EVENTS
) -> DataFrame:
    """Like ``build_export_sequences``, but return ``pair_counts`` instead of each sequence.

    Full sequences are never built. Pairs are counted within bounded segments. Only those counts and
    each segment's first and last codes are then shuffled, to add the pairs that span boundaries.
    """
    timeline = _build_code_timeline(
        [SESSION_ID], EPOCH_MS, "action", actions.EXPORT_CODES
    )
    known_events = extract_action_events(browsing).filter(
        col("action").isin(*actions.EXPORT_CODES)
    )
    runs = _summarize_runs_before_second_purchase(
        timeline.segments(timeline.cart_events(known_events, purchases=2), segment_size)
    )
    run_window = Window.partitionBy(SESSION_ID).orderBy(
        "start", "segment_number", "run"
    )
    leading_pair = actions.pair_number(
        lag("last", 1, actions.START).over(run_window), col("first")
    )
    end_pair = when(
        lead("first").over(run_window).isNull(),
        actions.pair_number(col("last"), actions.END),
    )

    def add_boundary_pairs(count: Column, pair_index: Column) -> Column:
        return (
            count
            + (pair_index == col("entering")).cast("int")
            + pair_index.eqNullSafe(col("closing")).cast("int")
        )

    runs_with_boundaries = runs.withColumns(
        {"entering": leading_pair, "closing": end_pair}
    )
    sessions = runs_with_boundaries.withColumn(
        "counts", transform("counts", add_boundary_pairs)
    ).groupBy(SESSION_ID, "y")
    sessions = sessions.agg(
        vector_sum("counts", actions.NUM_CODE_PAIRS).alias("pair_counts"),
        bool_or("opens").alias("opens"),
    )
    return sessions.filter("opens").select(SESSION_ID, "pair_counts", "y")


def build_warehouse_sequences(events: DataFrame) -> DataFrame:
    """Like ``build_export_sequences``, but for the warehouse's materialized, deduplicated events."""
    carts = _collect_cart_codes(
        events, SESSION_KEYS, EVENT_TIME, "normalized_action", actions.WAREHOUSE_CODES
    )
    return _build_training_sequences(carts)


def build_cart_session_sequences(cart_sessions: DataFrame) -> DataFrame:
    """Like ``build_warehouse_sequences``, but for sessions with presorted events, so no shuffle is needed."""
    codes = actions.encode_actions(
        col("events.normalized_action"), actions.WAREHOUSE_CODES
    )
    return _build_training_sequences(
        cart_sessions.select(*SESSION_KEYS, codes.alias("codes"))
    )


def build_pre_purchase_sequences(browsing: DataFrame) -> DataFrame:
    """Like ``build_export_sequences``, but truncate ``x`` at the first purchase to prevent label leakage.

    ``removed_count`` is the number of actions after that purchase.
    """
    known_events = extract_action_events(browsing).filter(
        col("action").isin(*actions.EXPORT_CODES)
    )
    first_purchase_ms = actions.first_action_time(
        "purchase", col("action"), col(EPOCH_MS)
    ).alias("bought_ms")
    cart_events = join_lookup_table(
        known_events,
        compute_session_labels(
            known_events, first_purchase_ms, F.count("*").alias("total")
        ).drop("start_ms"),
        [SESSION_ID],
    )
    pre_purchase_events = cart_events.filter(
        f"y = 0 OR {EPOCH_MS} < bought_ms OR ({EPOCH_MS} = bought_ms AND action < 'purchase')"
    )
    carts = _build_code_timeline(
        [SESSION_ID, "y", "total"], EPOCH_MS, "action", actions.EXPORT_CODES
    ).sessions(pre_purchase_events)
    removed_count = (col("total") - col("length") - col("y")).cast("int")
    return carts.select(
        SESSION_ID,
        actions.add_boundary_codes(col("items")).alias("x"),
        "y",
        removed_count.alias("removed_count"),
    )


def compute_session_labels(browsing: DataFrame, *more_measures: Column) -> DataFrame:
    """Return the sessions and labels of ``build_export_sequences``, plus ``start_ms``, using only aggregation."""
    label = actions.session_label(col("product_action"), col(EPOCH_MS))
    sessions = extract_action_events(browsing).groupBy(SESSION_ID)
    sessions = sessions.agg(
        label.alias("y"), F.min(EPOCH_MS).alias("start_ms"), *more_measures
    )
    return sessions.filter(col("y").isNotNull())


def report_skipped_events(
    events: DataFrame, action_col: str, codes: Mapping[str, int]
) -> int:
    """Count and log the events excluded from sequences because their action is missing or unknown."""
    skipped_count = events.filter(
        actions.encode_action(col(action_col), codes).isNull()
    ).count()
    level = logging.WARNING if skipped_count else logging.INFO
    logger.log(
        level, "Skipped %d events whose action is missing or unknown", skipped_count
    )
    return skipped_count


def pad_sequences(sequences: DataFrame) -> DataFrame:
    """Replace the materialized ``x`` with ``seq_length``, ``padded`` and ``one_hot``, padding to the longest sequence.

    One long session widens every row, so rows are first repartitioned based on their padded size.
    """
    row_count, max_length = sequences.agg(
        F.count("*"), coalesce(F.max(size("x")), lit(0))
    ).first()
    num_partitions = min(row_count, row_count * max_length // POSITIONS_PER_TASK)
    return _pad_and_one_hot_encode(
        sequences.repartition(num_partitions) if num_partitions > 1 else sequences,
        max_length,
    )


def window_sequences(sequences: DataFrame, window_size: int) -> DataFrame:
    """Like ``pad_sequences``, but return one row per ``window_size`` codes, with a 1-based ``window_number``.

    Concatenating a session's windows, each trimmed to its ``seq_length``, restores the full sequence.
    """
    starts = sequence(lit(1), greatest(size("x"), lit(1)), lit(window_size))
    windows = posexplode(
        transform(starts, lambda start: F.slice("x", start, window_size))
    ).alias("window_number", "x")
    windowed_df = sequences.select(*sequences.drop("x").columns, windows)
    return _pad_and_one_hot_encode(
        windowed_df.withColumn("window_number", col("window_number") + 1), window_size
    )


def extract_query_actions(queries: DataFrame) -> DataFrame:
    """Extract each test query's ``actions`` in list order and count its events that have no action."""
    events = col("query_events")
    action_names = transform(
        events,
        lambda e: actions.derive_export_action(e["event_type"], e["product_action"]),
    )
    actions_df = queries.withColumn(
        "actions", coalesce(array_compact(action_names), empty_array("string"))
    )
    skipped_count = coalesce(array_size(events), lit(0)) - size("actions")
    return actions_df.select(
        "query_id", "actions", skipped_count.alias("skipped_count")
    )


def encode_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate intent requests and encode each as ``codes`` and a ``one_hot`` sequence."""
    distinct_requests = requests.select("request_id", "session_text").distinct()
    encoded_df = distinct_requests.select(
        "request_id", actions.request_codes(col("session_text")).alias("codes")
    )
    return encoded_df.withColumn("one_hot", actions.one_hot(col("codes")))


def _pad_and_one_hot_encode(sequences: DataFrame, length: int) -> DataFrame:
    padded_df = sequences.withColumns(
        {
            "seq_length": size("x"),
            "padded": pad_or_truncate(col("x"), length, actions.PAD),
        }
    )
    return padded_df.withColumn("one_hot", actions.one_hot(col("padded"))).drop("x")


def _collect_cart_codes(
    events: DataFrame,
    session_cols: list[str],
    time_col: str,
    action_col: str,
    codes: Mapping[str, int],
) -> DataFrame:
    carts = _build_code_timeline(session_cols, time_col, action_col, codes).carts(
        events.filter(col(action_col).isin(*codes)), purchases=2
    )
    return carts.select(*session_cols, col("items").alias("codes"))


def _build_code_timeline(
    session_cols: list[str], time_col: str, action_col: str, codes: Mapping[str, int]
) -> Timeline:
    """Build a timeline whose sorted slices store one byte per event, minimizing the data merged per session."""
    return Timeline(
        session_cols,
        time_col,
        action_col,
        item=lambda event: actions.encode_action(event[action_col], codes).cast(
            "tinyint"
        ),
    )


def _summarize_runs_before_second_purchase(segments: DataFrame) -> DataFrame:
    """Split segments into runs at purchases and summarize the runs that belong to the training sequence.

    ``opens`` flags a run with an add before any purchase. A session without such a run has no label.
    """

    def summarize_run(codes: Column) -> Column:
        return struct(
            actions.pair_counts(codes).alias("counts"),
            get(codes, 0).cast("int").alias("first"),
            get(codes, size(codes) - 1).cast("int").alias("last"),
            _first_position(codes, actions.ADD).isNotNull().alias("adds"),
        )

    items = col("items")
    summaries = transform(
        array(
            _slice_before_purchase(items),
            _slice_before_purchase(_slice_after_purchase(items)),
        ),
        summarize_run,
    )
    purchase_count = size(F.filter(items, lambda code: code == actions.PURCHASE))
    summary_df = segments.select(
        SESSION_ID,
        "start",
        "segment_number",
        summaries.alias("runs"),
        purchase_count.alias("bought"),
    )
    session_window = Window.partitionBy(SESSION_ID)
    prior_purchase_count = F.sum("bought").over(
        session_window.orderBy("start", "segment_number")
    ) - col("bought")
    labelled_df = summary_df.withColumns(
        {
            "earlier": prior_purchase_count,
            "y": (F.max("bought").over(session_window) > 0).cast("int"),
        }
    )
    runs = labelled_df.select("*", posexplode("runs").alias("run", "summary")).select(
        "*", "summary.*"
    )
    training_runs = runs.filter("earlier + run <= 1 AND first IS NOT NULL")
    return training_runs.withColumn("opens", expr("adds AND earlier + run = 0"))


def _build_training_sequences(carts: DataFrame) -> DataFrame:
    codes = col("codes")
    return _label_sequences(
        carts,
        concat(
            _slice_before_purchase(codes),
            _slice_before_purchase(_slice_after_purchase(codes)),
        ),
    ).drop("codes")


def _label_sequences(carts: DataFrame, feature_codes: Column) -> DataFrame:
    codes = col("codes")
    label = actions.cart_label(
        _first_position(codes, actions.ADD), _first_position(codes, actions.PURCHASE)
    )
    return carts.withColumns(
        {"x": actions.add_boundary_codes(feature_codes), "y": label}
    ).filter(col("y").isNotNull())


def _first_position(codes: Column, code: int) -> Column:
    """Return the first 1-based position of ``code``, or null. The tinyint cast stops Spark upcasting the whole array."""
    return nullif(array_position(codes, lit(code).cast("tinyint")), lit(0)).cast("int")


def _slice_before_purchase(codes: Column) -> Column:
    return F.slice(
        codes, 1, coalesce(_first_position(codes, actions.PURCHASE) - 1, size(codes))
    )


def _slice_after_purchase(codes: Column) -> Column:
    return F.slice(
        codes,
        coalesce(_first_position(codes, actions.PURCHASE), size(codes)) + 1,
        size(codes),
    )
