"""Tests for event deduplication and session aggregation."""

import pytest

from shoptrail.operators.events import (
    deduplicate_with_counts,
    find_timestamp_collisions,
    distinct_events,
)
from shoptrail.operators.flatten import flatten_browsing
from shoptrail.operators.sessions import (
    cart_sessions,
    build_session_segments,
    session_stats,
    sessions,
)
from shoptrail.quality.expectations import run_suite
from shoptrail.queries import quality, warehouse
from shoptrail.sources.datasets import write_dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_landing_row,
    physical_plan,
    generate_landing_rows,
    collect_sorted_rows,
    table,
)


def make_flattened_df(spark, rows):
    return flatten_browsing(table(spark, "browsing_raw", rows))


@pytest.fixture(scope="module")
def contested_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("contested"))
    hot_key_rows = [make_landing_row("a", 0, "pageview")] * 200 + [
        make_landing_row("a", 0, "", "add")
    ] * 100
    write_dataset(
        table(spark, "browsing_raw", generate_landing_rows(600, seed=1) + hot_key_rows),
        data_dir,
        "browsing_raw",
    )
    return data_dir


def test_deduplication_keeps_min_event_type_per_timestamp_and_counts_duplicates(spark):
    rows = [
        make_landing_row("echo", 1, "pageview"),
        *[make_landing_row("echo", 1, "event_product", "add")] * 2,
    ]
    rows += [
        make_landing_row("untyped", 1, None, "add"),
        make_landing_row("untyped", 1, "pageview", "add"),
    ]
    rows += [
        make_landing_row("shared", 1, "pageview", shop=None),
        make_landing_row("shared", 1, "event_product", ""),
    ]
    rows += [
        make_landing_row(None, 1, "pageview"),
        make_landing_row("timeless", None, "pageview"),
    ]
    deduplicated_df = deduplicate_with_counts(
        distinct_events(make_flattened_df(spark, rows))
    )
    expected = [("echo", "o", "add", 2), ("untyped", "o", "pageview", 1)]
    expected += [("shared", None, "pageview", 1), ("shared", "o", "", 1)]
    assert_same_rows(
        deduplicated_df.select(
            "session_id_hash", "organization_id", "normalized_action", "copies"
        ),
        expected,
    )


def test_skewed_slices_bypass_window_and_match_sql(spark, contested_dir, as_if_huge):
    events_df = distinct_events(warehouse.browsing_flattened(spark, contested_dir))
    assert "LeftSemi" in physical_plan(events_df)
    assert_matches_sql(events_df, warehouse.DISTINCT_EVENTS_SQL, contested_dir)
    collisions_df = find_timestamp_collisions(
        warehouse.browsing_flattened(spark, contested_dir)
    )
    assert_matches_sql(collisions_df, quality.DUPLICATE_EVENTS_SQL, contested_dir)


def test_default_plan_parses_and_shuffles_events_once(spark, contested_dir):
    for query in (
        warehouse.distinct_events_strict,
        warehouse.session_segments,
        quality.duplicate_events,
    ):
        plan = physical_plan(query(spark, contested_dir))
        assert (plan.count("from_json"), plan.count("hashpartitioning")) == (1, 1)


def test_not_null_check_on_sessions_avoids_collect_list(spark, contested_dir):
    sessions_df = sessions(warehouse.read_events(spark, contested_dir))
    assert "collect_list" not in physical_plan(
        run_suite(sessions_df, [{"expectation": "not_null", "column": "events"}])
    )


def test_duration_counts_second_boundaries_and_null_actions_are_not_adds(spark):
    rows = [
        make_landing_row("s", 0.9, "event_product"),
        make_landing_row("s", 1.1, "event_product"),
    ]
    stats_df = session_stats(distinct_events(make_flattened_df(spark, rows)))
    assert_same_rows(stats_df, [("s", "o", at(0.9), at(1.1), 1, 2, 0)])


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (session_stats, warehouse.SESSION_STATS_SQL),
        (sessions, warehouse.SESSIONS_SQL),
        (cart_sessions, warehouse.CART_SESSIONS_SQL),
    ],
    ids=["stats", "sessions", "carts"],
)
def test_sessions_spanning_multiple_time_slices_match_sql(
    spark, contested_dir, operator, sql
):
    assert_matches_sql(
        operator(warehouse.read_events(spark, contested_dir)), sql, contested_dir
    )


def test_time_ordered_segments_reconstruct_full_session(spark, contested_dir):
    events_df = warehouse.read_events(spark, contested_dir)
    events_by_session = {}
    for session_id, org_id, segment_events, *_ in sorted(
        collect_sorted_rows(build_session_segments(events_df)),
        key=lambda segment: segment[3],
    ):
        events_by_session.setdefault((session_id, org_id), []).extend(segment_events)
    assert events_by_session == {
        (session_id, org_id): events
        for session_id, org_id, events, *_ in collect_sorted_rows(sessions(events_df))
    }


def test_timestamp_collisions_count_variants_and_retained_rows(spark):
    rows = [
        make_landing_row("a", 1, "pageview"),
        make_landing_row("a", 1, None),
        *[make_landing_row("a", 1, "event_product", "add")] * 2,
    ]
    rows += [
        make_landing_row("b", 1, None, ""),
        make_landing_row("b", 1, None),
        make_landing_row("alone", 1, "pageview"),
    ]
    expected = [
        ("a", "o", at(1), 4, 3, "event_product", 2),
        ("b", "o", at(1), 2, 2, None, 0),
    ]
    assert_same_rows(
        find_timestamp_collisions(make_flattened_df(spark, rows)), expected
    )


def test_deduplication_partition_count_scales_with_input_size(spark, as_if_huge):
    events_df = make_flattened_df(
        spark, [make_landing_row(f"s{n // 2}", 0, "pageview") for n in range(240)]
    )
    spark.conf.set("spark.shoptrail.taskRows", "20")
    try:
        collisions_df = find_timestamp_collisions(events_df)
    finally:
        spark.conf.unset("spark.shoptrail.taskRows")
    assert collisions_df.rdd.getNumPartitions() == 12
    assert_same_rows(
        collisions_df, [(f"s{n}", "o", at(0), 2, 1, "pageview", 2) for n in range(120)]
    )
