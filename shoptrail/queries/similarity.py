"""Product similarity and recommendation queries based on catalogue description vectors."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import recommend
from shoptrail.operators.evaluation import evaluate, hit_rate
from shoptrail.operators.products import detail_events, select_split
from shoptrail.operators.recommend import VectorRecommender
from shoptrail.queries.products import (
    CHRONO_SPLIT_SQL,
    REC_DETAIL_EVENTS_SQL,
    REQUEST_WORDS_SQL,
    chrono_split,
    read_requests,
)
from shoptrail.sources.datasets import read_dataset


def load_recommender(
    spark: SparkSession, data_dir: str, approximate: bool = False
) -> VectorRecommender:
    """Build a nearest-neighbour recommender from the catalogue's valid description vectors."""
    return VectorRecommender(
        recommend.build_catalogue_index(
            read_dataset(spark, data_dir, "sku_to_content")
        ),
        approximate,
    )


def normalized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the description vectors and return the valid ones, L2-normalized."""
    return recommend.normalize_description_vectors(
        read_dataset(spark, data_dir, "sku_to_content")
    )


NORMALIZED_VECTORS_SQL = """
SELECT product_sku_hash, norm, [number / norm FOR number IN numbers] AS unit_vector
FROM (SELECT *, sqrt(list_sum([number * number FOR number IN numbers])) AS norm
      FROM (SELECT product_sku_hash,
                   [try_cast(word AS DOUBLE) FOR word IN string_split(trim(description_vector, '[] '), ',')]
                       AS numbers
            FROM sku_to_content))
WHERE len(numbers) = 48 AND list_count(numbers) = 48 AND isfinite(norm) AND norm > 0"""


def _contexts_sql(views_sql: str, key: str) -> str:
    """Build SQL that averages the unit vectors of each key's last 19 views of known products, by ``place``."""
    return f"""
    SELECT {key}, len(vectors)::INTEGER AS context_size, last_sku,
           [list_avg([vector[element] FOR vector IN vectors]) FOR element IN range(1, 49)] AS mean_vector
    FROM (SELECT {key}, list(unit_vector) AS vectors, arg_min(product_sku_hash, age) AS last_sku
          FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY place DESC, product_sku_hash DESC) AS age
                FROM ({views_sql}) JOIN ({NORMALIZED_VECTORS_SQL}) USING (product_sku_hash))
          WHERE age <= 19 GROUP BY {key})"""


def _recommendations_sql(sku_lists_sql: str, key: str) -> str:
    """Build SQL that finds the top 10 products for each list of ``skus`` by brute-force scoring."""
    views_sql = f"SELECT {key}, unnest(skus) AS product_sku_hash, generate_subscripts(skus, 1) AS place FROM ({sku_lists_sql})"
    return f"""
    SELECT {key}, (row_number() OVER (PARTITION BY {key} ORDER BY score DESC, product_sku_hash))::INTEGER AS rank,
           product_sku_hash, score
    FROM (SELECT {key}, product_sku_hash, round(list_dot_product(mean_vector, unit_vector), 6) AS score
          FROM ({_contexts_sql(views_sql, key)}), ({NORMALIZED_VECTORS_SQL}))
    QUALIFY rank <= 10"""


def session_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the unit vectors of the most recently viewed known products in each browsing session."""
    product_views = detail_events(read_dataset(spark, data_dir, "browsing_train"))
    return recommend.session_vectors(
        product_views, load_recommender(spark, data_dir).index
    )


TIMED_VIEWS_SQL = f"""
SELECT session_id_hash, product_sku_hash, server_timestamp_epoch_ms AS place FROM ({REC_DETAIL_EVENTS_SQL})
WHERE session_id_hash IS NOT NULL AND place IS NOT NULL"""

SESSION_VECTORS_SQL = f"""
SELECT * RENAME mean_vector AS session_vector FROM ({_contexts_sql(TIMED_VIEWS_SQL, "session_id_hash")})"""


def knn_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 10 exact nearest neighbours by cosine similarity, excluding the product itself."""
    return load_recommender(spark, data_dir).similar_products()


KNN_ITEMS_SQL = f"""
WITH known AS ({NORMALIZED_VECTORS_SQL})
SELECT product_sku_hash,
       (row_number() OVER (PARTITION BY product_sku_hash ORDER BY score DESC, neighbor_sku))::INTEGER AS rank,
       neighbor_sku, score
FROM (SELECT one.product_sku_hash, other.product_sku_hash AS neighbor_sku,
             round(list_dot_product(one.unit_vector, other.unit_vector), 6) AS score
      FROM known AS one JOIN known AS other ON one.product_sku_hash <> other.product_sku_hash)
QUALIFY rank <= 10"""


def knn_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 10 approximate nearest neighbours, searching only nearby clusters."""
    return load_recommender(spark, data_dir, approximate=True).similar_products()


def recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 nearest catalogue products for each logged request that contains a known product."""
    recommendations = load_recommender(spark, data_dir).recommend(
        read_requests(spark, data_dir)
    )
    return recommend.explode_recommendations(recommendations, "request_id")


RECOMMEND_BATCH_SQL = _recommendations_sql(REQUEST_WORDS_SQL, "request_id")


def recommend_batch_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the approximate top 10 products for each request, searching only nearby clusters."""
    recommendations = load_recommender(spark, data_dir, approximate=True).recommend(
        read_requests(spark, data_dir)
    )
    return recommend.explode_recommendations(recommendations, "request_id")


def hit_rate_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate@10, predicting each validation session's last product from its earlier products."""
    validation_sessions = select_split(chrono_split(spark, data_dir), "valid")
    return hit_rate(evaluate(load_recommender(spark, data_dir), validation_sessions))


HIT_RATE_AT_10_SQL = f"""
WITH cases AS (
    SELECT session_id_hash, skus[-1] AS target, skus[:-2] AS skus FROM ({CHRONO_SPLIT_SQL}) WHERE split = 'valid'),
answers AS (
    SELECT session_id_hash, list(product_sku_hash) AS recommended
    FROM ({_recommendations_sql("SELECT * FROM cases", "session_id_hash")}) GROUP BY 1)
SELECT count(*) AS session_count, count(*) FILTER (norm IS NULL) AS unknown_target_count,
       count(*) FILTER (norm IS NOT NULL AND recommended IS NOT NULL) AS predicted_count,
       count(*) FILTER (list_contains(recommended, target)) AS hit_count,
       hit_count / nullif(session_count, 0) AS hit_rate
FROM cases LEFT JOIN answers USING (session_id_hash)
LEFT JOIN ({NORMALIZED_VECTORS_SQL}) ON product_sku_hash = target"""
