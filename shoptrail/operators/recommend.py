"""Nearest-neighbor product recommendations based on a shopper's recent views."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    first,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    zip_with,
)

from shoptrail.functions.chance import sample_without_replacement
from shoptrail.functions.text import parse_vector
from shoptrail.functions.vectors import divide_vector, l2_norm, vector_sum
from shoptrail.operators.neighbors import ProductIndex
from shoptrail.operators.products import CONTEXT_LENGTH, key_columns
from shoptrail.operators.skew import HotKeys
from shoptrail.operators.vocabulary import Vocabulary
from shoptrail.sources.schemas import EPOCH_MS, SESSION_ID, SKU
from shoptrail.sources.scratch import materialize

DESCRIPTION_DIMENSION = 48
TOP_K = 10


class Recommender(Protocol):
    """Interface for recommending products from ``index`` given lists of viewed products."""

    index: ProductIndex

    def recommend(self, df: DataFrame, k: int = TOP_K) -> DataFrame:
        """Replace ``skus`` with ``context_size``, ``recommended`` and ``scores``.

        The remaining columns must uniquely identify a row.
        """


class VectorRecommender:
    """Recommends the products whose unit vectors are nearest to the mean vector of recently viewed known products."""

    def __init__(self, index: ProductIndex, approximate: bool = False):
        self.index = index
        self._search = index.nearest_approx if approximate else index.nearest

    def recommend(self, df: DataFrame, k: int = TOP_K) -> DataFrame:
        """See ``Recommender.recommend``. Rows with no known product get empty lists."""
        key_cols = key_columns(df)
        views = df.select(*key_cols, posexplode_outer("skus").alias("place", SKU))
        contexts = _average_recent_vectors(views, key_cols, "place", self.index).drop(
            "last_sku"
        )
        return self._search(contexts, k, wanted=col("context_size") > 0)

    def similar_products(self, k: int = TOP_K) -> DataFrame:
        """Return each product's ``k`` nearest neighbors, excluding itself, with one row per ``rank``."""
        search_results = self._search(self.index.products.table, k + 1)
        neighbors = F.filter(
            arrays_zip("recommended", "scores"), lambda x: x["recommended"] != col(SKU)
        )
        return _explode_ranking(
            search_results, SKU, F.slice(neighbors, 1, k), "neighbor_sku"
        )


def parse_description_vector(
    text: Column, dimension: int = DESCRIPTION_DIMENSION
) -> Column:
    """Parse ``text`` into a one-element array of ``vector`` and ``norm``, or an empty array if invalid.

    A valid vector has exactly ``dimension`` finite numbers, not all zero. Filtering inside an array
    parses the text once, whereas a row filter would parse it again for each condition.
    """

    def with_norm(vector: Column) -> Column:
        return struct(vector.alias("vector"), l2_norm(vector).alias("norm"))

    def is_valid(parsed: Column) -> Column:
        return (
            (F.size(parsed["vector"]) == dimension)
            & (parsed["norm"] > 0)
            & (parsed["norm"] < float("inf"))
        )

    return F.filter(transform(array(parse_vector(text)), with_norm), is_valid)


def normalize_description_vectors(
    catalogue: DataFrame, dimension: int = DESCRIPTION_DIMENSION
) -> DataFrame:
    """Return the ``norm`` and ``unit_vector`` of each product with a valid description vector."""
    valid_df = catalogue.select(
        SKU, inline(parse_description_vector(col("description_vector"), dimension))
    )
    return valid_df.select(
        SKU, "norm", divide_vector(col("vector"), col("norm")).alias("unit_vector")
    )


def build_catalogue_index(catalogue: DataFrame) -> ProductIndex:
    """Build a search index over the catalogue's normalized description vectors."""
    return ProductIndex(
        materialize(
            normalize_description_vectors(catalogue).select(
                SKU, col("unit_vector").alias("vector")
            )
        )
    )


def session_vectors(detail_views: DataFrame, index: ProductIndex) -> DataFrame:
    """Average the vectors of each session's most recently viewed known products, dropping sessions with none."""
    means = _average_recent_vectors(
        detail_views.dropna(subset=[SESSION_ID, EPOCH_MS]),
        [SESSION_ID],
        EPOCH_MS,
        index,
    )
    return means.filter(col("context_size") > 0).select(
        SESSION_ID, "context_size", "last_sku", col("vector").alias("session_vector")
    )


def explode_recommendations(recommendations: DataFrame, key_col: str) -> DataFrame:
    """Explode recommendations into one row per ``key_col`` and ``rank``, with the product and its ``score``."""
    return _explode_ranking(
        recommendations, key_col, arrays_zip("recommended", "scores"), SKU
    )


def fallback_recommendations(
    requests: DataFrame, vocabulary: Vocabulary, k: int = TOP_K, seed: int = 0
) -> DataFrame:
    """Sample ``k`` distinct known products, uniformly and deterministically, for requests with no known product."""
    tokens = vocabulary.ids.join(
        requests.select("request_id", explode_outer("skus").alias(SKU)), "left"
    )
    unmatched_requests = (
        tokens.groupBy("request_id")
        .agg(count("token_id").alias("known"))
        .filter("known = 0")
    )
    return random_recommendations(unmatched_requests, vocabulary, k, seed).withColumn(
        "list_size", F.size("recommended")
    )


def random_recommendations(
    requests: DataFrame, vocabulary: Vocabulary, k: int = TOP_K, seed: int = 0
) -> DataFrame:
    """Sample ``recommended`` products per request, determined only by ``request_id``, the vocabulary and the seed."""
    sampled_ids = posexplode_outer(
        sample_without_replacement(vocabulary.size, k, seed, "request_id")
    ).alias("place", "token_id")
    sampled_df = vocabulary.skus.join(
        requests.select("request_id", sampled_ids), "left", heavy=HotKeys()
    )
    recommended = array_compact(sort_array(collect_list(struct("place", SKU)))[SKU])
    return sampled_df.groupBy("request_id").agg(recommended.alias("recommended"))


def _average_recent_vectors(
    views: DataFrame, key_cols: list[str], order_col: str, index: ProductIndex
) -> DataFrame:
    """Return the mean ``vector``, count and last SKU of the latest known-product views for each key.

    Spark also applies the window limit before the shuffle, so a long session stays small. The
    vectors are joined afterwards to avoid shuffling them with every view.
    """
    hot_keys = index.products.heavy_in(views)
    flagged_views = index.skus.join(views, "left", hot_keys).select(
        struct(*key_cols).alias("_key"),
        order_col,
        SKU,
        isnull("_known").alias("unknown"),
    )
    recency_window = Window.partitionBy("_key").orderBy(
        "unknown", desc(order_col), desc(SKU)
    )
    recent_views = (
        flagged_views.withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= CONTEXT_LENGTH)
        .withColumn("last_sku", first(SKU).over(recency_window))
    )
    mean = divide_vector(col("total"), greatest("size", lit(1))).alias("vector")
    totals = _sum_context_vectors(recent_views, views, index, hot_keys)
    return totals.select(
        "_key.*", "last_sku", col("size").cast("int").alias("context_size"), mean
    )


def _sum_context_vectors(
    recent_views: DataFrame, views: DataFrame, index: ProductIndex, hot_keys: HotKeys
) -> DataFrame:
    """Compute the vector count (``size``) and sum (``total``) of each context.

    If the catalogue is too large to broadcast, its most viewed products are broadcast when worthwhile,
    so only views of the remaining products need a shuffle join.
    """
    products = index.products
    agg_exprs = count("vector").alias("size"), vector_sum(
        "vector", index.dimension
    ).alias("total")
    broadcast_df = (
        products.table if products.fits_in_memory else products.most_used(views)
    )
    if broadcast_df is None:
        return (
            products.join(recent_views, "left", hot_keys)
            .groupBy("_key", "last_sku")
            .agg(*agg_exprs)
        )
    totals = (
        recent_views.join(broadcast(broadcast_df), SKU, "left")
        .groupBy("_key", "last_sku")
        .agg(*agg_exprs)
    )
    if products.fits_in_memory:
        return totals
    remaining_views = (
        recent_views.filter("NOT unknown")
        .join(broadcast(broadcast_df), SKU, "left_anti")
        .select("_key", SKU)
    )
    remaining_totals = (
        products.join(remaining_views, heavy=hot_keys)
        .groupBy("_key")
        .agg(struct(*agg_exprs).alias("more"))
    )
    size = col("size") + coalesce("more.size", lit(0))
    total = coalesce(zip_with("total", "more.total", lambda x, y: x + y), "total")
    return totals.join(remaining_totals.hint("merge"), "_key", "left").withColumns(
        {"size": size, "total": total}
    )


def _explode_ranking(
    recommendations: DataFrame, key_col: str, ranking: Column, product_col: str
) -> DataFrame:
    return recommendations.select(
        key_col, posexplode(ranking).alias("place", "answer")
    ).select(
        key_col,
        (col("place") + 1).alias("rank"),
        col("answer.recommended").alias(product_col),
        col("answer.scores").alias("score"),
    )
