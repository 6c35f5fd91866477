"""Reports on search queries and engagement with search results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    posexplode,
    struct,
    when,
)

from shoptrail.functions.text import parse_sku_list
from shoptrail.functions.times import MS_PER_MINUTE
from shoptrail.operators.events import EVENT_TIME
from shoptrail.sources.schemas import EPOCH_MS, ORGANIZATION_ID, SESSION_ID, SKU
from shoptrail.sources.scratch import materialize

QUERY_KEY = [ORGANIZATION_ID, "query_string"]
SEARCH_KEY = [*QUERY_KEY, SESSION_ID, EVENT_TIME]


def query_stats(results: DataFrame) -> DataFrame:
    """Compute search, session, zero-result and product counts and the most frequent top result per shop and query.

    ``results`` contains flattened search rows. Duplicate rows do not affect the output.
    """
    impressions = results.dropna(
        subset=["query_string", SESSION_ID, EVENT_TIME]
    ).groupBy(*SEARCH_KEY, SKU)
    impressions = materialize(impressions.agg(bool_or(col("rank") == 1).alias("first")))
    # The empty string sorts first, so it is the maximum SKU only when a search returned no products.
    searches = impressions.groupBy(*SEARCH_KEY).agg((F.max(SKU) == "").alias("empty"))
    by_session = searches.groupBy(*QUERY_KEY, SESSION_ID).agg(
        count("*").alias("searches"), count_if("empty").alias("empties")
    )
    by_product = (
        impressions.filter(col(SKU) != "")
        .groupBy(*QUERY_KEY, SKU)
        .agg(count_if("first").alias("firsts"))
    )
    top_sku_sort_key = when(col("firsts") > 0, struct(-col("firsts"), SKU))
    return (
        by_session.unionByName(by_product, allowMissingColumns=True)
        .groupBy(*QUERY_KEY)
        .agg(
            F.sum("searches").alias("search_count"),
            count(SESSION_ID).alias("session_count"),
            F.sum("empties").alias("empty_count"),
            count(SKU).alias("sku_count"),
            F.min(top_sku_sort_key)[SKU].alias("top_sku"),
        )
    )


def engagement_by_rank(
    searches: DataFrame, browsing: DataFrame, within_ms: int = 30 * MS_PER_MINUTE
) -> DataFrame:
    """Measure, per rank, how often an impression leads to a view or add in the same session within ``within_ms``.

    Time is bucketed into periods of ``within_ms``. An impression has a matching event if and only if
    the last event in its period does not precede it, or the first event in the next period is within
    the limit. Each impression therefore joins to at most one summary row, regardless of session length.
    """
    time_ms = col(EPOCH_MS)
    period = floor(time_ms / within_ms)
    results = posexplode(parse_sku_list(col("product_skus_hash"))).alias("place", SKU)
    distinct_searches = searches.dropna(subset=[SESSION_ID, EPOCH_MS]).distinct()
    impressions = distinct_searches.select(
        SESSION_ID, time_ms, period.alias("period"), results
    ).filter(col(SKU) != "")

    def aggregate_time_bounds(action: str) -> Column:
        is_action = col("product_action") == action
        is_same_period = period == col("period")
        last_ms = F.max(when(is_action & is_same_period, time_ms))
        next_ms = F.min(when(is_action & ~is_same_period, time_ms))
        return struct(last_ms.alias("last"), next_ms.alias("following")).alias(action)

    def count_engagements(action: str) -> Column:
        return count_if(
            (col(action)["last"] >= time_ms)
            | (col(action)["following"] - time_ms <= within_ms)
        )

    events = browsing.filter(col("product_action").isin("detail", "add"))
    events = events.withColumn("period", explode(array(period, period - 1)))
    summaries = events.groupBy(SESSION_ID, SKU, "period").agg(
        aggregate_time_bounds("detail"), aggregate_time_bounds("add")
    )
    return (
        impressions.join(summaries, [SESSION_ID, SKU, "period"], "left")
        .groupBy((col("place") + 1).alias("rank"))
        .agg(
            count("*").alias("shown_count"),
            count_engagements("detail").alias("viewed_count"),
            count_engagements("add").alias("added_count"),
        )
        .withColumn("view_rate", col("viewed_count") / col("shown_count"))
    )
