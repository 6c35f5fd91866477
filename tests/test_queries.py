"""Tests that built-in queries match their reference SQL, where it is defined."""

import pytest
from pyspark.sql.functions import to_json

from shoptrail.operators.flatten import flatten_content, flatten_search
from shoptrail.queries import (
    intent,
    landing,
    products,
    quality,
    reports,
    similarity,
    training,
    warehouse,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)

QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (landing, warehouse, intent, products, similarity, quality, reports)
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(module, f"{name.upper()}_SQL")
}
# Queries with model-generated, random or format-dependent columns, mapped to reference SQL for their other columns.
PARTIALLY_DETERMINISTIC_QUERIES = {
    warehouse.content_flattened: warehouse.CONTENT_VALUES_SQL,
    intent.random_split: intent.SESSION_LABELS_SQL,
    products.fallback_recommendations: products.FALLBACK_SIZES_SQL,
    training.local_intent_run: training.SEQUENCE_LENGTHS_SQL,
    training.warehouse_intent_run: training.WAREHOUSE_LABELS_SQL,
    training.intent_request_scores: training.REQUEST_LENGTHS_SQL,
    training.rec_embedding_run: training.READY_CASES_SQL,
    training.rec_masked_run: training.SEEN_TARGETS_SQL,
    training.product_embeddings: training.TOKEN_IDS_SQL,
    training.rec_request_predictions: training.CONTEXT_SIZES_SQL,
    training.rec_answers_with_fallback: training.ANSWER_SOURCES_SQL,
    training.masked_request_predictions: training.UNKNOWN_COUNTS_SQL,
}
# Queries whose plan changes with the size and skew of the data.
SIZE_DEPENDENT_QUERIES = [
    "cart_sessions",
    "encode_sessions",
    "hit_rate_at_10",
    "intent_dataset_noleak",
    "knn_items",
    "leave_last_out",
    "session_vectors",
]
EXPECTED_SCAN_COUNTS = {
    "empty_sessions": 1,
    "session_stats": 1,
    "intent_dataset_noleak": 2,
    "not_null_report": 4,
}
# Reports that return rows even when the input is empty.
FIXED_SHAPE_QUERIES = [
    "catalog_coverage",
    "expectations_intent",
    "hit_rate_at_10",
    "not_null_report",
    "popularity_hit_rate",
    "vocabulary_coverage",
    "warehouse_validation",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_dirty_data(spark, dirty_dir, name):
    query, sql = QUERIES[name]
    result = query(spark, dirty_dir)
    plan = physical_plan(result)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
    if name == "padded_one_hot_sequences":
        # Padding to the crawler session's length yields millions of one-hot values, so compare arrays as JSON strings.
        result = result.withColumns(
            {column: to_json(column) for column in ("padded", "one_hot")}
        )
        sql = f"SELECT * REPLACE (to_json(padded)::TEXT AS padded, to_json(one_hot)::TEXT AS one_hot) FROM ({sql})"
    assert_matches_sql(result, sql, dirty_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_input_plan(spark, dirty_dir, as_if_huge, name):
    query, sql = QUERIES[name]
    result = query(spark, dirty_dir)
    assert "Broadcast" not in physical_plan(result)
    assert_matches_sql(result, sql, dirty_dir)


@pytest.mark.parametrize("name", FIXED_SHAPE_QUERIES)
def test_report_matches_sql_on_empty_input(spark, empty_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)


@pytest.mark.parametrize("query", PARTIALLY_DETERMINISTIC_QUERIES)
def test_deterministic_columns_match_sql(spark, dirty_dir, query):
    expected = run_sql(PARTIALLY_DETERMINISTIC_QUERIES[query], dirty_dir)
    assert_same_rows(query(spark, dirty_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(("name", "scans"), EXPECTED_SCAN_COUNTS.items())
def test_query_has_no_redundant_table_scans(spark, sample_dir, name, scans):
    assert (
        physical_plan(QUERIES[name][0](spark, sample_dir)).count("ReadSchema") == scans
    )


def test_flattened_bronze_search_and_content_match_source_exports(spark, dirty_dir):
    first_results_df = flatten_search(landing.bronze_search(spark, dirty_dir)).filter(
        "rank IS NULL OR rank = 1"
    )
    assert_matches_sql(
        first_results_df.select("session_id_hash"),
        "SELECT session_id_hash FROM search_train",
        dirty_dir,
    )
    prices_sql = "SELECT product_sku_hash, try_cast(price_bucket AS DECIMAL(38, 0)) AS price_bucket FROM sku_to_content"
    flattened_df = flatten_content(landing.bronze_content(spark, dirty_dir))
    assert_matches_sql(
        flattened_df.select("product_sku_hash", "price_bucket"), prices_sql, dirty_dir
    )


def test_approximate_chrono_split_is_close_to_exact_split(spark, dirty_dir):
    exact, estimated = (
        set(
            collect_sorted_rows(
                query(spark, dirty_dir).select("session_id_hash", "split")
            )
        )
        for query in (products.chrono_split, products.chrono_split_approx)
    )
    assert len(exact) == len(estimated) and len(exact - estimated) <= 0.01 * len(exact)
