"""Training data and model inputs for purchase intent."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.actions import EXPORT_CODES, WAREHOUSE_CODES
from shoptrail.operators import sequences, splits
from shoptrail.operators.numbering import first_rows
from shoptrail.plans.intent import INTENT_FLOW
from shoptrail.plans.runs import Run
from shoptrail.plans.steps import run_transform_step
from shoptrail.queries.warehouse import DISTINCT_EVENTS_SQL, read_actions
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.schemas import EPOCH_MS, SESSION_ID
from shoptrail.sources.scratch import materialize


def read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled sequences from the exported browsing data on the fly."""
    return sequences.build_export_sequences(
        read_dataset(spark, data_dir, "browsing_train")
    )


def read_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_sequences``, but return action pair counts so row size is independent of session length."""
    return sequences.count_export_pairs(read_dataset(spark, data_dir, "browsing_train"))


def intent_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the intent flow's four event columns to a new run, sorted by session and timestamp."""
    run = Run.fresh(spark, INTENT_FLOW, output_dir)
    return run.read(run_transform_step(run, data_dir, sequences.intent_events))


INTENT_EVENTS_SQL = """
SELECT session_id_hash, event_type, coalesce(product_action, '') AS product_action, server_timestamp_epoch_ms
FROM browsing_train"""


def limited_events(spark: SparkSession, data_dir: str, cap: int = 300_000) -> DataFrame:
    """Return the first ``cap`` events, ordered by session and timestamp, as input for a trial run."""
    events = sequences.intent_events(read_dataset(spark, data_dir, "browsing_train"))
    return first_rows(
        events, [SESSION_ID, EPOCH_MS, "event_type", "product_action"], cap
    )


LIMITED_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY session_id_hash, server_timestamp_epoch_ms, event_type, product_action)
           AS position, *
FROM ({INTENT_EVENTS_SQL}) QUALIFY position <= 300000"""


def local_action_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action names of each exported session in chronological order."""
    return sequences.collect_session_actions(
        read_dataset(spark, data_dir, "browsing_train")
    )


EXPORT_ACTIONS_SQL = """
SELECT session_id_hash, server_timestamp_epoch_ms AS moment,
       coalesce(nullif(product_action, ''), if(event_type = 'pageview', 'view', NULL)) AS action
FROM browsing_train WHERE session_id_hash IS NOT NULL AND moment IS NOT NULL"""

LOCAL_ACTION_SESSIONS_SQL = f"""
SELECT session_id_hash, list(action ORDER BY moment, action) AS actions, count(*) AS action_count,
       min(moment) AS start_ms
FROM ({EXPORT_ACTIONS_SQL}) WHERE action IS NOT NULL GROUP BY 1"""


def _sequences_sql(
    actions_sql: str, session_key: str, page_view_action: str, max_purchases: int
) -> str:
    """Build reference SQL that truncates sequences with a running purchase count, whereas Spark slices arrays."""
    return f"""
    WITH coded AS (
        SELECT *, list_position(['add', 'remove', 'purchase', 'detail', '{page_view_action}'], action) + 1 AS code
        FROM ({actions_sql})),
    counted AS (
        SELECT *, row_number() OVER so_far AS place, count(*) FILTER (code = 4) OVER so_far AS purchases
        FROM coded WHERE code IS NOT NULL
        WINDOW so_far AS (PARTITION BY {session_key} ORDER BY moment, action ROWS UNBOUNDED PRECEDING))
    SELECT {session_key},
           [0] || list(code ORDER BY place) FILTER (code <> 4 AND purchases <= {max_purchases}) || [1] AS x,
           (max(purchases) > 0)::INTEGER AS y,
           greatest(count(*) FILTER (purchases > 0) - 1, 0)::INTEGER AS removed_count
    FROM counted GROUP BY {session_key} HAVING bool_or(code = 2 AND purchases = 0)"""


def intent_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode warehouse cart sessions as sequences ``x`` with label ``y`` (purchase or abandonment)."""
    events = read_actions(spark, data_dir)
    sequences.report_skipped_events(events, "normalized_action", WAREHOUSE_CODES)
    return sequences.build_warehouse_sequences(events)


WAREHOUSE_ACTIONS_SQL = f"""
SELECT session_id_hash, organization_id, server_timestamp AS moment, normalized_action AS action
FROM ({DISTINCT_EVENTS_SQL})"""

INTENT_DATASET_SQL = f"""
SELECT * EXCLUDE removed_count
FROM ({_sequences_sql(WAREHOUSE_ACTIONS_SQL, "session_id_hash, organization_id", "pageview", 1)})"""


def intent_dataset_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode exported cart sessions as sequences ``x`` with label ``y`` (purchase or abandonment)."""
    browsing = read_dataset(spark, data_dir, "browsing_train")
    sequences.report_skipped_events(
        sequences.extract_action_events(browsing), "action", EXPORT_CODES
    )
    return sequences.build_export_sequences(browsing)


INTENT_DATASET_LOCAL_SQL = f"""
SELECT * EXCLUDE removed_count FROM ({_sequences_sql(EXPORT_ACTIONS_SQL, "session_id_hash", "view", 1)})"""


def intent_dataset_noleak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode exported cart sessions as sequences truncated before the first purchase to avoid label leakage."""
    return sequences.build_pre_purchase_sequences(
        read_dataset(spark, data_dir, "browsing_train")
    )


INTENT_DATASET_NOLEAK_SQL = _sequences_sql(
    EXPORT_ACTIONS_SQL, "session_id_hash", "view", 0
)


def padded_one_hot_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad all intent sequences to the length of the longest and one-hot encode them."""
    return sequences.pad_sequences(materialize(read_sequences(spark, data_dir)))


PADDED_ONE_HOT_SEQUENCES_SQL = f"""
SELECT *, [[(place = code)::INTEGER FOR place IN range(7)] FOR code IN padded] AS one_hot
FROM (SELECT session_id_hash, y, len(x)::INTEGER AS seq_length,
             list_resize(x, max(len(x)) OVER (), 7) AS padded
      FROM ({INTENT_DATASET_LOCAL_SQL}))"""


def fixed_length_sequences(
    spark: SparkSession, data_dir: str, length: int = 64
) -> DataFrame:
    """Split intent sequences into numbered windows of ``length`` codes, without truncation.

    This prevents one long session from inflating the padding of every other row.
    """
    return sequences.window_sequences(read_sequences(spark, data_dir), length)


FIXED_LENGTH_SEQUENCES_SQL = f"""
SELECT *, [[(place = code)::INTEGER FOR place IN range(7)] FOR code IN padded] AS one_hot
FROM (SELECT session_id_hash, y, ((place + 63) // 64)::INTEGER AS window_number, count(*)::INTEGER AS seq_length,
             list_resize(list(code ORDER BY place), 64, 7) AS padded
      FROM (SELECT session_id_hash, y, unnest(x) AS code, generate_subscripts(x, 1) AS place
            FROM ({INTENT_DATASET_LOCAL_SQL}))
      GROUP BY 1, 2, 3)"""


def random_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly split labelled sessions into 75% 'train' and 25% 'test', reproducibly for a given ``seed``."""
    session_labels = sequences.compute_session_labels(
        read_dataset(spark, data_dir, "browsing_train")
    )
    return splits.random_split(session_labels.drop("start_ms"), seed=seed)


SESSION_LABELS_SQL = f"SELECT session_id_hash, y FROM ({INTENT_DATASET_LOCAL_SQL})"


def positional_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.8
) -> DataFrame:
    """Split labelled sessions by start time, so a model is tested on later traffic."""
    session_labels = sequences.compute_session_labels(
        read_dataset(spark, data_dir, "browsing_train")
    )
    return splits.positional_split(session_labels, train_share)


POSITIONAL_SPLIT_SQL = f"""
SELECT session_id_hash, y, start_ms, row_number() OVER (ORDER BY start_ms, session_id_hash) - 1 AS position,
       if(position * 10 <= count(*) OVER () * 8, 'train', 'test') AS split
FROM ({INTENT_DATASET_LOCAL_SQL})
JOIN (SELECT session_id_hash, min(moment) AS start_ms FROM ({EXPORT_ACTIONS_SQL}) GROUP BY 1)
    USING (session_id_hash)"""


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode logged intent requests as model inputs: action codes and one-hot sequences."""
    return sequences.encode_requests(read_dataset(spark, data_dir, "intent_requests"))


ENCODE_REQUESTS_SQL = """
WITH worded AS (
    SELECT DISTINCT request_id,
           ['start'] || if(session_text <> '', string_split(session_text, ','), []) || ['end'] AS words
    FROM intent_requests),
coded AS (
    SELECT request_id,
           [CASE trim(word, ' ' || chr(9) || chr(10) || chr(13))
                WHEN 'start' THEN 0 WHEN 'end' THEN 1 WHEN 'add' THEN 2 WHEN 'remove' THEN 3
                WHEN 'purchase' THEN 4 WHEN 'detail' THEN 5 WHEN 'view' THEN 6 WHEN 'pageview' THEN 6
                ELSE 7 END FOR word IN words] AS codes
    FROM worded)
SELECT *, [[(place = code)::INTEGER FOR place IN range(7)] FOR code IN codes] AS one_hot FROM coded"""
