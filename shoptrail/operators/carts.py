"""Cart and cart abandonment reports, using the same labels as the intent models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    length,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_millis,
    when,
)

from shoptrail.functions.text import round_to_integer_sql
from shoptrail.functions.times import utc_date
from shoptrail.operators.events import SESSION_KEYS, EVENT_TIME
from shoptrail.operators.sequences import compute_session_labels
from shoptrail.operators.sessions import labelled_session_stats
from shoptrail.operators.skew import join_lookup_table
from shoptrail.operators.timelines import Timeline
from shoptrail.sources.schemas import EPOCH_MS, ORGANIZATION_ID, SKU
from shoptrail.sources.scratch import materialize

LONG_PATH_CHARS = 100_000


def daily_abandonment(events: DataFrame) -> DataFrame:
    """Compute session, cart and purchase counts and the abandonment rate per shop and UTC session start date."""
    start_date = utc_date(unix_millis("start_time")).alias("start_date")
    return (
        labelled_session_stats(events)
        .groupBy(ORGANIZATION_ID, start_date)
        .agg(
            count("*").alias("session_count"),
            count_if(col("add_action_count") > 0).alias("cart_count"),
            count_if(col("y") == 1).alias("purchase_count"),
            count_if(col("y") == 0).alias("abandon_count"),
            try_divide(count_if(col("y") == 0), count("y")).alias("abandon_rate"),
        )
    )


def top_paths(
    events: DataFrame, limit: int = 20, long_path_chars: int = LONG_PATH_CHARS
) -> DataFrame:
    """Return each shop's most common cart paths, with their ``share`` of its cart sessions.

    A path is the ordered, non-empty actions of a session with an add-to-cart event, joined with '>'.
    Short paths are ranked first. A path longer than ``long_path_chars`` is built only if it could
    still reach the top ``limit``, based on its prefix and the number of paths of the same length.
    """
    timeline = Timeline(
        SESSION_KEYS,
        EVENT_TIME,
        "normalized_action",
        item=lambda event: event["normalized_action"],
    )
    segments = timeline.segments(
        timeline.cart_events(events.filter(col("normalized_action") != ""))
    )
    path_segment = struct(
        "start", "segment_number", array_join("items", ">").alias("text")
    ).alias("piece")
    path_segments = materialize(segments.select(*SESSION_KEYS, "adds", path_segment))
    agg_exprs = F.sum(length("piece.text") + 1).alias("chars"), F.min("piece")[
        "text"
    ].alias("head")
    carts = materialize(
        path_segments.groupBy(*SESSION_KEYS)
        .agg(*agg_exprs, F.sum("adds").alias("adds"))
        .filter("adds > 0")
    )

    def count_paths(sessions: DataFrame) -> DataFrame:
        path = array_join(sort_array(collect_list("piece"))["text"], ">").alias("path")
        paths = (
            join_lookup_table(
                path_segments, sessions.select(*SESSION_KEYS), SESSION_KEYS, "left_semi"
            )
            .groupBy(*SESSION_KEYS)
            .agg(path)
        )
        return paths.groupBy(ORGANIZATION_ID, "path").agg(
            count("*").alias("session_count")
        )

    def select_top_paths(counts: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(ORGANIZATION_ID).orderBy(desc("session_count"), "path")
        )
        return materialize(counts.withColumn("rank", rank).filter(col("rank") <= limit))

    ranked = select_top_paths(
        count_paths(carts.filter(col("chars") <= long_path_chars))
    )
    long_sessions = carts.filter(col("chars") > long_path_chars)
    if not long_sessions.isEmpty():
        ranked = select_top_paths(
            ranked.drop("rank").union(
                count_paths(
                    _filter_top_path_candidates(
                        long_sessions, ranked.filter(col("rank") == limit)
                    )
                )
            )
        )
    totals = carts.groupBy(col(ORGANIZATION_ID).alias("shop")).count()
    return ranked.join(totals, col(ORGANIZATION_ID).eqNullSafe(col("shop"))).select(
        ORGANIZATION_ID,
        "rank",
        "path",
        "session_count",
        (col("session_count") / col("count")).alias("share"),
    )


def abandonment_by_price(browsing: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the abandonment rate by the price bucket of the first product added in each session.

    Sessions are pre-aggregated by product so that best-sellers do not skew the join.
    """
    added_product = when(
        (col("product_action") == "add") & (col(SKU) != ""), struct(EPOCH_MS, SKU)
    )
    cart_events = browsing.filter(col("product_action").isin("add", "purchase"))
    product_counts = (
        compute_session_labels(cart_events, F.min(added_product)[SKU].alias(SKU))
        .groupBy(SKU)
        .agg(count("*").alias("sessions"), count_if(col("y") == 0).alias("abandoned"))
    )
    prices = catalogue.select(
        SKU, expr(round_to_integer_sql("price_bucket")).alias("price_bucket")
    )
    return (
        product_counts.join(prices, SKU, "left")
        .groupBy("price_bucket")
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum("abandoned").alias("abandon_count"),
        )
        .withColumn("abandon_rate", col("abandon_count") / col("session_count"))
    )


def _filter_top_path_candidates(
    long_sessions: DataFrame, cutoff_paths: DataFrame
) -> DataFrame:
    """Keep long sessions that could outrank their shop's cutoff path, or all of them if its ranking is not full."""
    with_counts = join_lookup_table(
        long_sessions,
        long_sessions.groupBy(ORGANIZATION_ID, "chars").count(),
        [ORGANIZATION_ID, "chars"],
    )
    with_cutoff = join_lookup_table(
        with_counts, cutoff_paths, [ORGANIZATION_ID], "left"
    )
    return with_cutoff.filter(
        "path IS NULL OR count > session_count OR (count = session_count AND head <= path)"
    )
