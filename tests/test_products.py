"""Tests for product sessions and their token IDs."""

import pytest

from shoptrail.operators import products
from shoptrail.operators.recommend import fallback_recommendations
from shoptrail.queries.products import rec_sessions
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_browsing_row,
    physical_plan,
    table,
)

SESSION_SCHEMA = "session_id_hash string, skus array<string>"


def requests(spark, payloads):
    rows = [
        (request_id, MONDAY, payload) for request_id, payload in enumerate(payloads)
    ]
    return products.extract_request_products(
        table(spark, "rec_requests", rows + rows[:2])
    )


def test_sessions_outside_length_bounds_are_dropped(spark):
    rows = [
        make_browsing_row(f"n{size}", 100 - n, "detail", f"p{n}")
        for size in (2, 3, 20, 21, 500)
        for n in range(size)
    ]
    rows += [
        make_browsing_row("n2", 1, "detail", ""),
        make_browsing_row("n2", None, "detail", "x"),
        make_browsing_row("n3", 0, "add", "x"),
    ]
    sessions_df = products.build_product_sessions(
        products.detail_events(table(spark, "browsing_train", rows))
    )
    expected = [
        (f"n{size}", 101 - size, [f"p{n}" for n in reversed(range(size))])
        for size in (3, 20)
    ]
    assert_same_rows(sessions_df, expected)


def test_long_sessions_are_truncated_before_single_shuffle(spark, sample_dir):
    plan = physical_plan(rec_sessions(spark, sample_dir))
    assert "21, Partial" in plan and plan.count("hashpartitioning") == 1
    assert "EqualTo(product_action,detail)" in plan and "hashed_url" not in plan


def test_sessions_to_sentences_emits_requested_number_of_copies(spark):
    sessions_df = table(spark, SESSION_SCHEMA, [("s", ["a", "b", "a"])])
    assert_same_rows(
        products.sessions_to_sentences(sessions_df, 2),
        [("s", 1, "a b a"), ("s", 2, "a b a")],
    )
    with pytest.raises(ValueError, match="one copy"):
        products.sessions_to_sentences(sessions_df, 0)
