"""Training data and model inputs for next-product recommendation."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import evaluation, products, recommend, splits, vocabulary
from shoptrail.operators.products import select_split
from shoptrail.operators.vocabulary import MIN_COUNT, Vocabulary
from shoptrail.plans.recommender import RECOMMENDER_FLOW
from shoptrail.plans.runs import Run
from shoptrail.plans.steps import run_transform_step
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.scratch import materialize, new_scratch_path


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct recommendation requests and their ``skus``."""
    return products.extract_request_products(
        read_dataset(spark, data_dir, "rec_requests")
    )


REQUEST_WORDS_SQL = """
SELECT DISTINCT request_id, if(session_text <> '', string_split(session_text, ','), []) AS skus
FROM rec_requests"""


def rec_detail_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write product-detail views to a new run, sorted by session and time, and read them back."""
    run = Run.fresh(spark, RECOMMENDER_FLOW, output_dir)
    return run.read(run_transform_step(run, data_dir, products.detail_events))


REC_DETAIL_EVENTS_SQL = """
SELECT session_id_hash, product_sku_hash, server_timestamp_epoch_ms
FROM browsing_train WHERE product_action = 'detail'"""


def rec_sessions(
    spark: SparkSession, data_dir: str, min_length: int = 3, max_length: int = 20
) -> DataFrame:
    """Collect viewed products in time order for each session with ``min_length`` to ``max_length`` views."""
    detail_events_df = products.detail_events(
        read_dataset(spark, data_dir, "browsing_train")
    )
    return products.build_product_sessions(detail_events_df, min_length, max_length)


REC_SESSIONS_SQL = f"""
SELECT session_id_hash, min(server_timestamp_epoch_ms) AS start_ms,
       list(product_sku_hash ORDER BY server_timestamp_epoch_ms, product_sku_hash) AS skus
FROM ({REC_DETAIL_EVENTS_SQL})
WHERE session_id_hash IS NOT NULL AND server_timestamp_epoch_ms IS NOT NULL AND product_sku_hash <> ''
GROUP BY 1 HAVING count(*) BETWEEN 3 AND 20"""


def chrono_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.95
) -> DataFrame:
    """Split sessions exactly by start time, labeling the earliest ``train_share`` 'train' and the rest 'valid'."""
    return splits.chronological_split(rec_sessions(spark, data_dir), train_share)


CHRONO_SPLIT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY start_ms, session_id_hash) AS position,
       if(position * 100 <= count(*) OVER () * 95, 'train', 'valid') AS split
FROM ({REC_SESSIONS_SQL})"""


def chrono_split_approx(
    spark: SparkSession, data_dir: str, train_share: float = 0.95
) -> DataFrame:
    """Split sessions at an approximate cutoff time. Use when exact split sizes are not required."""
    return splits.time_cutoff_split(
        materialize(rec_sessions(spark, data_dir).drop("skus")), train_share
    )


def item_vocabulary(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    output_path: str | None = None,
) -> DataFrame:
    """Assign token IDs to frequent products in the training sessions and export the token map as JSON."""
    path = output_path or new_scratch_path(spark, "token_map")
    Vocabulary.build(
        select_split(chrono_split(spark, data_dir), "train"), min_count
    ).save(path)
    return Vocabulary.load(spark, path).tokens


ALL_TOKENS_SQL = f"""
SELECT product_sku_hash, row_number() OVER (ORDER BY count(*) DESC, product_sku_hash) AS token_id,
       count(*) AS occurrences
FROM (SELECT unnest(skus) AS product_sku_hash FROM ({CHRONO_SPLIT_SQL}) WHERE split = 'train') GROUP BY 1"""

ITEM_VOCABULARY_SQL = f"SELECT * FROM ({ALL_TOKENS_SQL}) WHERE occurrences >= 3"


def _token_list_sql(tokens: str) -> str:
    """Build a single-row subquery whose ``known`` column is a list of SKUs indexed by token ID."""
    return f"(SELECT coalesce(list(product_sku_hash ORDER BY token_id), []) AS known FROM ({tokens}))"


def encode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sessions as token IDs in two ways: out-of-vocabulary products dropped or mapped to the unknown token."""
    sessions_df = chrono_split(spark, data_dir)
    return Vocabulary.build(select_split(sessions_df, "train")).encode(
        sessions_df.select(SESSION_ID, "split", "skus")
    )


ENCODE_SESSIONS_SQL = f"""
SELECT session_id_hash, split,
       [list_position(known, sku) FOR sku IN skus IF sku IN known]::BIGINT[] AS known_ids,
       [coalesce(list_position(known, sku), len(known) + 1) FOR sku IN skus] AS all_ids
FROM ({CHRONO_SPLIT_SQL}), {_token_list_sql(ITEM_VOCABULARY_SQL)}"""


def leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each validation session's last product as the target and use earlier products as padded context."""
    sessions_df = chrono_split(spark, data_dir)
    vocab = Vocabulary.build(select_split(sessions_df, "train"))
    return vocabulary.leave_last_out(select_split(sessions_df, "valid"), vocab)


LEAVE_LAST_OUT_SQL = f"""
SELECT session_id_hash, target, target_id, list_resize(ids, 20, 0) AS context,
       CASE WHEN target_id IS NULL THEN 'unseen_target' WHEN ids = [] THEN 'no_context' ELSE 'ready' END
           AS status
FROM (SELECT session_id_hash, skus[-1] AS target, list_position(known, skus[-1])::BIGINT AS target_id,
             [list_position(known, sku) FOR sku IN skus[:-2] IF sku IN known]::BIGINT[] AS ids
      FROM ({CHRONO_SPLIT_SQL}), {_token_list_sql(ITEM_VOCABULARY_SQL)} WHERE split = 'valid')"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary size and coverage at each minimum-count threshold."""
    return vocabulary.vocabulary_coverage(chrono_split(spark, data_dir))


VOCABULARY_COVERAGE_SQL = f"""
WITH tokens AS ({ALL_TOKENS_SQL}),
targets AS (
    SELECT coalesce(occurrences, 0) AS occurrences
    FROM ({CHRONO_SPLIT_SQL}) LEFT JOIN tokens ON product_sku_hash = skus[-1] WHERE split = 'valid')
SELECT min_count,
       (SELECT count(*) FROM tokens WHERE occurrences >= min_count) AS vocab_size,
       (SELECT coalesce(sum(occurrences), 0) FROM tokens)::BIGINT AS train_views,
       coalesce((SELECT sum(occurrences) FROM tokens WHERE occurrences >= min_count), 0)::BIGINT AS known_views,
       (SELECT count(*) FROM targets) AS valid_sessions,
       (SELECT count(*) FROM targets WHERE occurrences < min_count) AS unseen_targets
FROM (SELECT unnest([1, 2, 3, 5, 10]) AS min_count)"""


def masked_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode recommendation requests as masked-model inputs: recent token IDs, the mask token, then padding."""
    vocab = Vocabulary.build(
        select_split(chrono_split(spark, data_dir), "train"), min_count=1
    )
    return vocabulary.masked_inputs(read_requests(spark, data_dir), vocab)


MASKED_CONTEXT_SQL = f"""
SELECT request_id,
       list_resize([coalesce(list_position(known, sku), len(known) + 1) FOR sku IN skus[-19:]]
                   || [len(known) + 2], 20, 0) AS input_ids,
       least(len(skus), 19)::INTEGER AS mask_position
FROM ({REQUEST_WORDS_SQL}), {_token_list_sql(ALL_TOKENS_SQL)}"""


def session_sentences(spark: SparkSession, data_dir: str, copies: int = 1) -> DataFrame:
    """Convert training sessions to sentences of space-separated SKUs, emitting ``copies`` rows per session."""
    return products.sessions_to_sentences(
        select_split(chrono_split(spark, data_dir), "train"), copies
    )


SESSION_SENTENCES_SQL = f"""
SELECT session_id_hash, 1 AS copy_number, array_to_string(skus, ' ') AS sentence
FROM ({CHRONO_SPLIT_SQL}) WHERE split = 'train'"""


def fallback_recommendations(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Recommend a seeded random sample of ten vocabulary products for each request with no in-vocabulary product."""
    vocab = Vocabulary.build(select_split(chrono_split(spark, data_dir), "train"))
    return recommend.fallback_recommendations(
        read_requests(spark, data_dir), vocab, seed=seed
    )


KNOWN_WORDS_SQL = f"""
SELECT request_id, len([sku FOR sku IN skus IF sku IN known]) AS known_words
FROM ({REQUEST_WORDS_SQL}), {_token_list_sql(ITEM_VOCABULARY_SQL)}"""

FALLBACK_SIZES_SQL = f"""
SELECT request_id, (SELECT least(count(*), 10) FROM ({ITEM_VOCABULARY_SQL})) AS list_size
FROM ({KNOWN_WORDS_SQL}) WHERE known_words = 0"""


def popularity_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of always recommending the most viewed products, as a baseline for other recommenders."""
    sessions_df = chrono_split(spark, data_dir)
    return evaluation.popularity_hit_rates(
        select_split(sessions_df, "train"), select_split(sessions_df, "valid")
    )


POPULARITY_HIT_RATE_SQL = f"""
WITH targets AS (
    SELECT token_id FROM ({CHRONO_SPLIT_SQL}) LEFT JOIN ({ITEM_VOCABULARY_SQL}) ON product_sku_hash = skus[-1]
    WHERE split = 'valid')
SELECT *, hit_count / nullif(session_count, 0) AS hit_rate
FROM (SELECT k, (SELECT count(*) FROM targets) AS session_count,
             (SELECT count(*) FROM targets WHERE token_id <= k) AS hit_count
      FROM (SELECT unnest([1, 5, 10, 20]) AS k))"""
