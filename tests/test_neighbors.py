"""Tests for top-k nearest neighbor search against a brute-force baseline, and for the recommender that uses it."""

import numpy as np
import pytest

from shoptrail.operators import recommend
from shoptrail.queries import similarity
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, table

PRODUCT_SCHEMA = "product_sku_hash string, vector array<double>"
QUERY_SCHEMA = "query int, vector array<double>"
SESSION_SCHEMA = "session_id_hash string, skus array<string>"


@pytest.fixture(params=[False, True], ids=["broadcast", "blocks"])
def in_blocks(request):
    if request.param:
        request.getfixturevalue("as_if_huge")
    return request.param


def generate_unit_vectors(count, seed):
    matrix = np.random.default_rng(seed).normal(size=(count, 12))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def catalogue():
    """Return product vectors by SKU. A third are identical, to create score ties and one dominant cluster."""
    vectors = generate_unit_vectors(600, seed=1)
    vectors[::3] = vectors[0]
    return {
        f"{'éZa'[n % 7 % 3]}{n}": vector.tolist() for n, vector in enumerate(vectors)
    }


@pytest.fixture(scope="module")
def questions(catalogue):
    return list(
        enumerate(
            [*generate_unit_vectors(150, seed=2).tolist(), catalogue["é0"], [0.0] * 12]
        )
    )


def find_top_k_brute_force(catalogue, query_vector, k):
    ranked = sorted(
        (-round(float(np.dot(query_vector, product_vector)), 6), sku)
        for sku, product_vector in catalogue.items()
    )[:k]
    return [sku for _, sku in ranked], [-score for score, _ in ranked]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (similarity.knn_items_approx, similarity.KNN_ITEMS_SQL),
        (similarity.recommend_batch_approx, similarity.RECOMMEND_BATCH_SQL),
    ],
    ids=["products", "requests"],
)
def test_approximate_search_meets_recall_threshold(spark, sample_dir, query, sql):
    exact_rows = collect_sorted_rows(run_sql(sql, sample_dir))
    cutoff_scores = {key: score for key, rank, _, score in exact_rows if rank == 10}
    hit_count = sum(
        score >= cutoff_scores[key] - 1e-5
        for key, _, _, score in collect_sorted_rows(query(spark, sample_dir))
    )
    assert hit_count >= 0.85 * len(exact_rows)


def test_normalization_keeps_only_complete_finite_nonzero_vectors(spark):
    raw_vectors = {
        "plain": "[3, -4]",
        "huge": "[3e200, -4e200]",
        "short": "[1]",
        "long": "[1, 2, 3]",
        "zero": "[0, 0]",
    }
    raw_vectors |= {
        "blank": "[1, ,]",
        "word": "[1, nan]",
        "endless": "[1, 1e999]",
        "missing": None,
    }
    catalogue = table(
        spark,
        "sku_to_content",
        [(sku, raw_vector, None, None) for sku, raw_vector in raw_vectors.items()],
    )
    expected = [("plain", 5.0, [0.6, -0.8]), ("huge", 5e200, [0.6, -0.8])]
    assert_same_rows(
        recommend.normalize_description_vectors(catalogue, dimension=2), expected
    )
