"""Audits that show where events, sessions and products are dropped upstream of a model."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    size,
    try_element_at,
    when,
    xxhash64,
)

from shoptrail.functions import actions
from shoptrail.functions.quantiles import quantile_columns
from shoptrail.functions.text import parse_sku_list, split_words
from shoptrail.functions.times import utc_date
from shoptrail.operators.events import SESSION_TIME_KEYS, SESSION_KEYS, EVENT_TIME
from shoptrail.operators.recommend import parse_description_vector
from shoptrail.quality.expectations import DataQualityError, is_within_bounds
from shoptrail.quality.profiles import fill_missing_labels
from shoptrail.sources.schemas import EPOCH_MS, ORGANIZATION_ID, SESSION_ID, SKU
from shoptrail.sources.scratch import materialize

# 2**15 registers give a standard error of about 0.6%.
SKETCH_PRECISION_BITS = 15


def empty_sessions(flattened_df: DataFrame) -> DataFrame:
    """Find sessions with no usable action: 'no_events' if deduplication drops every event, otherwise 'no_actions'."""
    action = actions.warehouse_action(col("event_type"), col("product_action"))
    by_event_type = flattened_df.filter(col(SESSION_ID).isNotNull()).groupBy(
        *SESSION_TIME_KEYS, "event_type"
    )
    by_event_type = by_event_type.agg(
        count("*").alias("rows"),
        count_if(action.isin(*actions.WAREHOUSE_CODES)).alias("usable"),
    )
    # Deduplication keeps the rows with the smallest event type per session and non-null timestamp.
    dedup_order = when(col(EVENT_TIME).isNotNull(), col("event_type"))
    timestamp_counts_df = by_event_type.groupBy(*SESSION_TIME_KEYS).agg(
        F.sum("rows").alias("raw_count"),
        min_by("rows", dedup_order).alias("kept_count"),
        min_by("usable", dedup_order).alias("usable"),
    )
    sum_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("raw_count", "kept_count", "usable")
    )
    sessions_df = timestamp_counts_df.groupBy(*SESSION_KEYS).agg(*sum_exprs)
    reason = when(col("kept_count") == 0, "no_events").otherwise("no_actions")
    return (
        sessions_df.filter(col("usable") == 0)
        .drop("usable")
        .withColumn("reason", reason)
    )


def check_sequences(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Report class balance and sequence lengths for labelled datasets keyed by flow name.

    Raises ``DataQualityError`` if a sequence has no label or still contains a purchase.
    """
    sequence = col("x")
    is_well_formed = (
        (try_element_at(sequence, lit(1)) == actions.START)
        & (try_element_at(sequence, lit(-1)) == actions.END)
        & array_contains(sequence, actions.ADD)
    )
    flow_dfs = (
        df.select(lit(flow).alias("flow"), "x", "y") for flow, df in datasets.items()
    )
    class_stats_df = (
        reduce(DataFrame.unionByName, flow_dfs)
        .groupBy("flow", "y")
        .agg(
            count("*").alias("session_count"),
            F.min(size(sequence)).alias("min_length"),
            F.max(size(sequence)).alias("max_length"),
            avg(size(sequence)).alias("mean_length"),
            count_if(array_contains(sequence, actions.PURCHASE)).alias("purchase_left"),
            count_if(~is_well_formed.eqNullSafe(True)).alias("malformed"),
        )
    )
    share = col("session_count") / F.sum("session_count").over(
        Window.partitionBy("flow")
    )
    report_df = materialize(
        class_stats_df.select(
            *class_stats_df.columns[:3],
            share.alias("share"),
            *class_stats_df.columns[3:],
        )
    )
    invalid_row = report_df.filter(
        col("y").isNull() | (col("purchase_left") > 0)
    ).first()
    if invalid_row:
        raise DataQualityError(
            f"Sequences of flow {invalid_row.flow!r} lack a label or hold a purchase"
        )
    return report_df


def action_rule_differences(browsing_df: DataFrame) -> DataFrame:
    """Compare the warehouse and export action rules for each combination of event type and product action."""
    group_columns = col("event_type"), col("product_action")
    counts_df = browsing_df.groupBy(*group_columns).agg(
        count("*").alias("row_count"), count_distinct(SESSION_ID).alias("session_count")
    )
    warehouse_action = actions.warehouse_action(*group_columns)
    export_action = actions.derive_export_action(*group_columns)
    warehouse_action = when(warehouse_action == "pageview", "view").when(
        warehouse_action != "", warehouse_action
    )
    return counts_df.withColumns(
        {
            "warehouse_action": warehouse_action,
            "local_action": export_action,
            "agree": warehouse_action.eqNullSafe(export_action),
            "encodable": actions.encode_action(
                export_action, actions.EXPORT_CODES
            ).isNotNull(),
        }
    )


def catalogue_coverage(
    catalogue_df: DataFrame,
    browsing_df: DataFrame,
    searches_df: DataFrame,
    requests_df: DataFrame,
) -> DataFrame:
    """Count, per source, the referenced products that are missing from the catalogue or have no usable vector."""
    sources = {
        "browsing": browsing_df.select(SKU),
        "search": searches_df.select(
            explode(parse_sku_list(col("product_skus_hash"))).alias(SKU)
        ),
        "requests": requests_df.select(
            explode(split_words(col("session_text"))).alias(SKU)
        ),
    }
    mentions_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("source", lit(name)) for name, df in sources.items()),
    )
    mention_counts_df = (
        mentions_df.filter(col(SKU) != "")
        .groupBy("source", SKU)
        .agg(count("*").alias("mentions"))
    )
    catalogue_skus_df = catalogue_df.select(
        SKU,
        (size(parse_description_vector(col("description_vector"))) > 0).alias("usable"),
    )

    def build_count_exprs(
        condition: Column, mentions_alias: str, skus_alias: str
    ) -> tuple[Column, Column]:
        return F.sum(when(condition, col("mentions"))).alias(mentions_alias), count_if(
            condition
        ).alias(skus_alias)

    coverage_df = (
        mention_counts_df.join(catalogue_skus_df, SKU, "left")
        .groupBy("source")
        .agg(
            *build_count_exprs(lit(True), "mention_count", "sku_count"),
            *build_count_exprs(
                col("usable").isNull(), "unlisted_mentions", "unlisted_skus"
            ),
            *build_count_exprs(
                ~col("usable"), "vectorless_mentions", "vectorless_skus"
            ),
        )
    )
    return fill_missing_labels(coverage_df, "source", list(sources))


def estimate_session_lengths(
    browsing_df: DataFrame, min_value: float = 4, max_value: float = 10
) -> DataFrame:
    """Estimate mean session length per UTC day and overall ('all'). HLL sketches avoid shuffling session ids."""
    daily_df = (
        browsing_df.filter(col(SESSION_ID).isNotNull())
        .groupBy(utc_date(col(EPOCH_MS)).alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(SESSION_ID), SKETCH_PRECISION_BITS).alias("sketch"),
        )
    )
    periods = array_compact(array(col("day").cast("string"), lit("all")))
    return (
        daily_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("session_estimate"),
        )
        .withColumn("avg_length", col("row_count") / col("session_estimate"))
        .withColumn(
            "success", is_within_bounds(col("avg_length"), min_value, max_value)
        )
    )


def session_quantiles(stats_df: DataFrame) -> DataFrame:
    """Compute the maximum and approximate quantiles of session duration and size per shop, to help detect crawlers."""
    metrics = ["session_time", "session_action_count", "add_action_count"]
    return (
        stats_df.unpivot(ORGANIZATION_ID, metrics, "metric", "value")
        .groupBy(ORGANIZATION_ID, "metric")
        .agg(
            count("*").alias("session_count"),
            F.max("value").alias("max_value"),
            *quantile_columns(col("value")),
        )
    )
