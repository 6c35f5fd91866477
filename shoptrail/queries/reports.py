"""Reports on cart abandonment, search engagement and model monitoring."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import carts, monitoring, search
from shoptrail.queries import warehouse
from shoptrail.queries.intent import INTENT_DATASET_LOCAL_SQL, INTENT_DATASET_SQL
from shoptrail.sources.datasets import read_dataset, write_dataset
from shoptrail.sources.scratch import new_scratch_path


def cart_abandonment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session, cart and purchase counts and the cart abandonment rate per shop and day."""
    return carts.daily_abandonment(warehouse.read_minimal_events(spark, data_dir))


CART_ABANDONMENT_DAILY_SQL = f"""
SELECT stats.organization_id, start_time::DATE AS start_date, count(*) AS session_count,
       count(*) FILTER (add_action_count > 0) AS cart_count, count(*) FILTER (y = 1) AS purchase_count,
       count(*) FILTER (y = 0) AS abandon_count, abandon_count / nullif(count(y), 0) AS abandon_rate
FROM ({warehouse.SESSION_STATS_SQL}) AS stats
LEFT JOIN ({INTENT_DATASET_SQL}) AS labelled
    ON labelled.session_id_hash = stats.session_id_hash
    AND labelled.organization_id IS NOT DISTINCT FROM stats.organization_id
GROUP BY 1, 2"""


def top_action_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common action paths in each shop's cart sessions."""
    return carts.top_paths(warehouse.read_actions(spark, data_dir))


TOP_ACTION_PATHS_SQL = f"""
SELECT organization_id,
       (row_number() OVER (PARTITION BY organization_id ORDER BY count(*) DESC, path))::INTEGER AS rank,
       path, count(*) AS session_count, count(*) / sum(count(*)) OVER (PARTITION BY organization_id) AS share
FROM (SELECT organization_id,
             array_to_string([e.normalized_action FOR e IN events IF e.normalized_action <> ''], '>') AS path
      FROM ({warehouse.CART_SESSIONS_SQL}))
GROUP BY organization_id, path QUALIFY rank <= 20"""


def price_bucket_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart abandonment by the price bucket of the first product added in each session."""
    catalogue = read_dataset(spark, data_dir, "sku_to_content")
    return carts.abandonment_by_price(
        read_dataset(spark, data_dir, "browsing_train"), catalogue
    )


PRICE_BUCKET_ABANDONMENT_SQL = f"""
SELECT try_cast(price_bucket AS DECIMAL(38, 0)) AS price_bucket, count(*) AS session_count,
       count(*) FILTER (y = 0) AS abandon_count, abandon_count / session_count AS abandon_rate
FROM ({INTENT_DATASET_LOCAL_SQL})
LEFT JOIN (SELECT DISTINCT ON (session_id_hash) session_id_hash, product_sku_hash FROM browsing_train
           WHERE product_action = 'add' AND server_timestamp_epoch_ms IS NOT NULL AND product_sku_hash <> ''
           ORDER BY server_timestamp_epoch_ms, product_sku_hash) USING (session_id_hash)
LEFT JOIN sku_to_content USING (product_sku_hash)
GROUP BY 1"""


def search_query_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search count, zero-result count and most frequent top result per shop and query."""
    return search.query_stats(warehouse.search_flattened(spark, data_dir))


SEARCH_QUERY_STATS_SQL = f"""
WITH shown AS (
    SELECT organization_id, query_string, session_id_hash, (session_id_hash, server_timestamp) AS asking,
           nullif(product_sku_hash, '') AS sku,
           bool_and(product_sku_hash = '')
               OVER (PARTITION BY organization_id, query_string, session_id_hash, server_timestamp) AS is_empty,
           count(DISTINCT (session_id_hash, server_timestamp)) FILTER (rank = 1 AND product_sku_hash <> '')
               OVER (PARTITION BY organization_id, query_string, product_sku_hash) AS firsts
    FROM ({warehouse.SEARCH_FLATTENED_SQL})
    WHERE session_id_hash IS NOT NULL AND server_timestamp IS NOT NULL AND query_string IS NOT NULL)
SELECT organization_id, query_string, count(DISTINCT asking) AS search_count,
       count(DISTINCT session_id_hash) AS session_count, count(DISTINCT asking) FILTER (is_empty) AS empty_count,
       count(DISTINCT sku) AS sku_count, first(sku ORDER BY firsts DESC, sku) FILTER (firsts > 0) AS top_sku
FROM shown GROUP BY ALL"""


def search_rank_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a search result is viewed or added to the cart within 30 minutes, by rank."""
    browsing = read_dataset(spark, data_dir, "browsing_train")
    return search.engagement_by_rank(
        read_dataset(spark, data_dir, "search_train"), browsing
    )


SEARCH_RANK_ENGAGEMENT_SQL = """
WITH showings AS (
    SELECT session_id_hash, server_timestamp_epoch_ms AS shown_at, trim(unnest(results), ' ''') AS sku,
           generate_subscripts(results, 1)::INTEGER AS rank
    FROM (SELECT DISTINCT *, string_split(trim(product_skus_hash, '[] '), ',') AS results FROM search_train)),
followed AS (
    SELECT rank, (SELECT list(product_action) FROM browsing_train AS later
                  WHERE later.session_id_hash = showings.session_id_hash AND product_sku_hash = sku
                    AND server_timestamp_epoch_ms BETWEEN shown_at AND shown_at + 1800000) AS actions
    FROM showings WHERE session_id_hash IS NOT NULL AND shown_at IS NOT NULL AND sku <> '')
SELECT rank, count(*) AS shown_count, count(*) FILTER ('detail' IN actions) AS viewed_count,
       count(*) FILTER ('add' IN actions) AS added_count, viewed_count / shown_count AS view_rate
FROM followed GROUP BY rank"""


def prediction_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a summary of each served model's input lengths and labels as its monitoring baseline.

    Existing baselines for models with no logged predictions are preserved and returned with the new ones.
    """
    summary = monitoring.prediction_summary(
        read_dataset(spark, data_dir, "prediction_events")
    )
    target_dir = output_dir or new_scratch_path(spark, "monitoring")
    return write_dataset(
        summary,
        target_dir,
        "prediction_summary",
        ["model_name"],
        keep_other_folders=True,
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in input lengths and predicted labels relative to each model's first week."""
    return monitoring.prediction_drift(
        read_dataset(spark, data_dir, "prediction_events")
    )


DAILY_PREDICTIONS_SQL = """
SELECT DISTINCT *, make_timestamp(epoch_us(logged_at))::DATE AS log_date FROM prediction_events"""

PREDICTION_DRIFT_SQL = f"""
WITH dated AS (
    SELECT model_name, seq_length, predicted_label,
           if(log_date > min(log_date) OVER (PARTITION BY model_name) + 6, log_date, NULL) AS later_date
    FROM ({DAILY_PREDICTIONS_SQL})),
shares AS (
    SELECT model_name, later_date, bound, count(*) AS predictions, avg(predicted_label::INTEGER) AS positive,
           avg((seq_length <= bound)::INTEGER) AS up_to_bound
    FROM dated, (SELECT DISTINCT seq_length AS bound FROM dated) GROUP BY ALL)
SELECT later.model_name, later.later_date AS log_date, later.predictions AS prediction_count,
       later.positive AS positive_share, early.positive AS reference_share,
       max(abs(later.up_to_bound - early.up_to_bound)) AS length_distance
FROM shares AS later
JOIN shares AS early ON early.model_name = later.model_name AND early.bound IS NOT DISTINCT FROM later.bound
WHERE later.later_date IS NOT NULL AND early.later_date IS NULL GROUP BY ALL"""


def feedback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily confusion matrix and accuracy, using delayed feedback as ground truth."""
    feedback = read_dataset(spark, data_dir, "feedback_events")
    return monitoring.feedback_accuracy(
        read_dataset(spark, data_dir, "prediction_events"), feedback
    )


FEEDBACK_ACCURACY_SQL = f"""
SELECT model_name, log_date, count(*) AS prediction_count,
       count(*) FILTER (predicted_label IS NOT NULL AND true_label IS NOT NULL) AS judged_count,
       count(*) FILTER (predicted_label AND true_label) AS true_positives,
       count(*) FILTER (predicted_label AND NOT true_label) AS false_positives,
       count(*) FILTER (NOT predicted_label AND true_label) AS false_negatives,
       count(*) FILTER (NOT predicted_label AND NOT true_label) AS true_negatives,
       (true_positives + true_negatives) / nullif(judged_count, 0) AS accuracy
FROM ({DAILY_PREDICTIONS_SQL})
LEFT JOIN (SELECT DISTINCT ON (feedback_id) feedback_id, true_label FROM feedback_events
           WHERE true_label IS NOT NULL ORDER BY logged_at DESC, true_label DESC) USING (feedback_id)
GROUP BY model_name, log_date"""
