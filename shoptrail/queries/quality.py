"""Data quality checks and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from shoptrail.operators import sequences, sessions
from shoptrail.operators.events import find_timestamp_collisions
from shoptrail.operators.products import detail_events
from shoptrail.plans import weekly
from shoptrail.plans.intent import INTENT_FLOW
from shoptrail.plans.recommender import RECOMMENDER_FLOW
from shoptrail.plans.runs import Run
from shoptrail.plans.steps import BROWSING_DATASET, run_validate_step
from shoptrail.plans.warehouse import WAREHOUSE_FLOW, validate_models
from shoptrail.quality import audits
from shoptrail.quality import warehouse as warehouse_checks
from shoptrail.queries import warehouse
from shoptrail.queries.intent import (
    INTENT_DATASET_LOCAL_SQL,
    INTENT_DATASET_SQL,
    INTENT_EVENTS_SQL,
    read_sequences,
)
from shoptrail.queries.products import REC_DETAIL_EVENTS_SQL
from shoptrail.queries.similarity import NORMALIZED_VECTORS_SQL
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.scratch import materialize, new_scratch_path


def _suite_sql(
    source_sql: str, min_avg_length: int, *row_checks: tuple[str, str, str]
) -> str:
    """Build reference SQL for a browsing suite. Each row check is an (expectation, column, failure condition) tuple."""
    row_checks_sql = "".join(
        f"""
        UNION ALL SELECT '{expectation}', '{column}', count(*) FILTER ({failure_condition}) = 0, NULL, count(*),
                         count(*) FILTER ({failure_condition}) FROM checked"""
        for expectation, column, failure_condition in row_checks
    )
    return f"""
    WITH checked AS ({source_sql}),
    totals AS (
        SELECT count(*) AS n, count(session_id_hash) / nullif(count(DISTINCT session_id_hash), 0) AS average
        FROM checked)
    SELECT 'avg_session_length' AS expectation, 'session_id_hash' AS column_name,
           coalesce(average BETWEEN {min_avg_length} AND 10, false) AS success, average AS observed, n,
           NULL::BIGINT AS n_unexpected FROM totals
    UNION ALL SELECT 'type_string', 'session_id_hash', true, NULL, n, NULL FROM totals
    UNION ALL SELECT 'column_order', '*', true, NULL, n, NULL FROM totals {row_checks_sql}"""


def expectations_intent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the intent flow's six checks on its events and save the results."""
    run = Run.fresh(spark, INTENT_FLOW, output_dir)
    events = sequences.intent_events(read_dataset(spark, data_dir, BROWSING_DATASET))
    return run.read(run_validate_step(run, BROWSING_DATASET, events, data_dir))


EXPECTATIONS_INTENT_SQL = _suite_sql(
    INTENT_EVENTS_SQL,
    4,
    ("not_null", "session_id_hash", "session_id_hash IS NULL"),
    ("in_set", "event_type", "event_type NOT IN ('pageview', 'event_product')"),
    (
        "in_set",
        "product_action",
        "product_action NOT IN ('', 'detail', 'add', 'remove', 'purchase')",
    ),
)


def expectations_rec(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the recommender flow's five checks on its detail events and save the results."""
    run = Run.fresh(spark, RECOMMENDER_FLOW, output_dir)
    details = detail_events(read_dataset(spark, data_dir, BROWSING_DATASET))
    return run.read(run_validate_step(run, BROWSING_DATASET, details, data_dir))


EXPECTATIONS_REC_SQL = _suite_sql(
    REC_DETAIL_EVENTS_SQL,
    2,
    ("not_null", "session_id_hash", "session_id_hash IS NULL"),
    ("not_null", "product_sku_hash", "product_sku_hash IS NULL"),
)


def validation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate cumulative weekly event snapshots for the 'intent' and 'rec' flows and return each check's history."""
    output_dir = output_dir or new_scratch_path(spark, "runs")
    weekly.run_weekly_validation(spark, data_dir, output_dir)
    return weekly.validation_history(spark, output_dir).replace(
        RECOMMENDER_FLOW, "rec", "flow"
    )


def warehouse_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the two quality gate suites required for training and save the results. Raise if any check fails."""
    models = {
        "content_flattened": warehouse.content_flattened(spark, data_dir),
        "session_stats": warehouse.session_stats(spark, data_dir),
    }
    return validate_models(
        Run.fresh(spark, WAREHOUSE_FLOW, output_dir), models, data_dir
    )


WAREHOUSE_VALIDATION_SQL = f"""
WITH measures AS (
    UNPIVOT ({warehouse.SESSION_STATS_SQL}) ON session_action_count, add_action_count, session_time
    INTO NAME column_name VALUE measured),
results AS (
    SELECT 'session_stats' AS suite, 'at_least' AS expectation, column_name,
           count(*) FILTER (measured < bound) = 0 AS success, min(measured) AS observed, count(measured) AS n,
           count(*) FILTER (measured < bound) AS n_unexpected
    FROM (VALUES ('session_action_count', 1), ('add_action_count', 0), ('session_time', 0))
        AS bounds(column_name, bound)
    LEFT JOIN measures USING (column_name) GROUP BY column_name
    UNION ALL
    SELECT 'content_flattened', 'column_exists', unnest(['item_vector', 'image_vector', 'price_bucket']),
           true, NULL, count(*), NULL
    FROM content_raw)
SELECT *, bool_and(success) OVER () AS gate_open FROM results"""


def not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 31 declared not-null checks on the seven warehouse models.

    The three session models share one aggregation. ``events`` is non-null for any session with at least
    one event, so a single-element placeholder array avoids collecting each session's events.
    """
    events = warehouse.distinct_events(spark, data_dir)
    session_stats = materialize(
        sessions.session_stats(events, array(F.min("server_timestamp")).alias("events"))
    )
    return warehouse_checks.not_null_report(
        {
            "browsing_flattened": warehouse.browsing_flattened(spark, data_dir),
            "search_flattened": warehouse.search_flattened(spark, data_dir),
            "content_flattened": warehouse.content_flattened(spark, data_dir),
            "distinct_events": events,
            "session_stats": session_stats,
            "sessions": session_stats,
            "cart_sessions": session_stats.filter("add_action_count > 0"),
        }
    )


NOT_NULL_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, column_name, n, n - filled AS null_count, n = filled AS success
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS({list(columns)})) FROM ({warehouse.MODEL_SQL[model]}))
          ON COLUMNS(* EXCLUDE n) INTO NAME column_name VALUE filled)"""
    for model, columns in warehouse_checks.NOT_NULL_COLUMNS.items()
)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamps with multiple events in a session, and how many events remain after deduplication."""
    return find_timestamp_collisions(warehouse.browsing_flattened(spark, data_dir))


DUPLICATE_EVENTS_SQL = f"""
SELECT session_id_hash, organization_id, server_timestamp, count(*) AS row_count,
       count(DISTINCT (event_type, product_action, product_sku_hash, hashed_url)) AS distinct_count,
       kept_type, count(*) FILTER (event_type = kept_type) AS kept_count
FROM (SELECT *, min(event_type) OVER (PARTITION BY session_id_hash, organization_id, server_timestamp) AS kept_type
      FROM ({warehouse.BROWSING_FLATTENED_SQL}))
WHERE session_id_hash IS NOT NULL AND server_timestamp IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""


def empty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingested sessions that would reach training with no valid action, with the reason for each."""
    return audits.empty_sessions(warehouse.browsing_flattened(spark, data_dir))


EMPTY_SESSIONS_SQL = f"""
SELECT landed.*, count(kept.event_type) AS kept_count, if(kept_count = 0, 'no_events', 'no_actions') AS reason
FROM (SELECT session_id_hash, organization_id, count(*) AS raw_count
      FROM browsing_raw WHERE session_id_hash IS NOT NULL GROUP BY ALL) AS landed
LEFT JOIN ({warehouse.DISTINCT_EVENTS_SQL}) AS kept
    ON kept.session_id_hash = landed.session_id_hash
    AND kept.organization_id IS NOT DISTINCT FROM landed.organization_id
GROUP BY 1, 2, 3
HAVING count(*) FILTER (normalized_action IN ('pageview', 'detail', 'add', 'remove', 'purchase')) = 0"""


def sequence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both labelled intent datasets and report their class balance and sequence lengths."""
    warehouse_sequences = sequences.build_warehouse_sequences(
        warehouse.read_actions(spark, data_dir)
    )
    return audits.check_sequences(
        {"local": read_sequences(spark, data_dir), "warehouse": warehouse_sequences}
    )


SEQUENCE_CHECKS_SQL = f"""
SELECT flow, y, count(*) AS session_count, count(*) / sum(count(*)) OVER (PARTITION BY flow) AS share,
       min(len(x))::INTEGER AS min_length, max(len(x))::INTEGER AS max_length, avg(len(x)) AS mean_length,
       count(*) FILTER (4 IN x) AS purchase_left,
       count(*) FILTER (x[1] <> 0 OR x[-1] <> 1 OR 2 NOT IN x) AS malformed
FROM (SELECT 'local' AS flow, x, y FROM ({INTENT_DATASET_LOCAL_SQL})
      UNION ALL SELECT 'warehouse', x, y FROM ({INTENT_DATASET_SQL}))
GROUP BY flow, y"""


def action_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the local and warehouse action mappings, flagging mismatches and events that cannot be encoded."""
    return audits.action_rule_differences(
        read_dataset(spark, data_dir, BROWSING_DATASET)
    )


ACTION_RULE_DIFFERENCES_SQL = """
SELECT event_type, product_action, count(*) AS row_count, count(DISTINCT session_id_hash) AS session_count,
       if('pageview' IN (event_type, product_action), 'view', nullif(product_action, '')) AS warehouse_action,
       coalesce(nullif(product_action, ''), if(event_type = 'pageview', 'view', NULL)) AS local_action,
       warehouse_action IS NOT DISTINCT FROM local_action AS agree,
       coalesce(local_action IN ('add', 'remove', 'purchase', 'detail', 'view'), false) AS encodable
FROM browsing_train GROUP BY event_type, product_action"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs in events, search results and requests that are missing from the catalogue or have no vector."""
    dataset_names = "sku_to_content", BROWSING_DATASET, "search_train", "rec_requests"
    return audits.catalogue_coverage(
        *(read_dataset(spark, data_dir, name) for name in dataset_names)
    )


CATALOG_COVERAGE_SQL = f"""
WITH mentions AS (
    SELECT 'browsing' AS source, product_sku_hash AS sku FROM browsing_train
    UNION ALL
    SELECT 'search', trim(unnest(string_split(trim(product_skus_hash, '[] '), ',')), ' ''') FROM search_train
    UNION ALL
    SELECT 'requests', unnest(string_split(session_text, ',')) FROM rec_requests),
judged AS (
    SELECT *, sku IN (SELECT product_sku_hash FROM sku_to_content) AS listed,
           sku IN (SELECT product_sku_hash FROM ({NORMALIZED_VECTORS_SQL})) AS usable
    FROM mentions WHERE sku <> '')
SELECT source, count(sku) AS mention_count, count(DISTINCT sku) AS sku_count,
       count(sku) FILTER (NOT listed) AS unlisted_mentions,
       count(DISTINCT sku) FILTER (NOT listed) AS unlisted_skus,
       count(sku) FILTER (listed AND NOT usable) AS vectorless_mentions,
       count(DISTINCT sku) FILTER (listed AND NOT usable) AS vectorless_skus
FROM (SELECT unnest(['browsing', 'search', 'requests']) AS source) LEFT JOIN judged USING (source)
GROUP BY source"""


def avg_session_length_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean session length per day and overall, as a cheap check for very large tables."""
    return audits.estimate_session_lengths(
        read_dataset(spark, data_dir, BROWSING_DATASET)
    )


EXACT_SESSION_COUNTS_SQL = """
SELECT period, count(*) AS row_count, count(DISTINCT session_id_hash) AS session_count
FROM (SELECT session_id_hash, unnest([strftime(epoch_ms(server_timestamp_epoch_ms), '%Y-%m-%d'), 'all']) AS period
      FROM browsing_train WHERE session_id_hash IS NOT NULL)
WHERE period IS NOT NULL GROUP BY period"""


def session_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of session duration and size per organization, to set thresholds and detect crawlers."""
    return audits.session_quantiles(warehouse.session_stats(spark, data_dir))
