"""Edge case tests for search and model monitoring reports."""

from datetime import date

from shoptrail.operators import monitoring, search
from tests.support import assert_same_rows, at, make_browsing_row, table

HALF_HOUR_MS = 1_800_000
SECONDS_PER_DAY = 86_400


def test_engagement_window_bounds_are_inclusive_for_any_search_time(spark):
    delays = [-1, 0, HALF_HOUR_MS // 2, HALF_HOUR_MS, HALF_HOUR_MS + 1]
    search_times = [0, 1, HALF_HOUR_MS - 1, -5]
    result_skus = str([str(delay) for delay in delays] + ["", "0"])
    searches_df = table(
        spark,
        "search_train",
        [(str(time), time, result_skus, None) for time in search_times] * 2,
    )
    events = [
        make_browsing_row(str(time), time + delay, "detail", str(delay))
        for time in search_times
        for delay in delays
    ]
    events += [
        make_browsing_row("0", 5, "add", "-1"),
        make_browsing_row("0", 6, "add", "-1"),
        make_browsing_row("other", 5, "add", "0"),
    ]
    expected = [
        (1, 4, 0, 1, 0.0),
        (5, 4, 0, 0, 0.0),
        *((rank, 4, 4, 0, 1.0) for rank in (2, 3, 4, 7)),
    ]
    assert_same_rows(
        search.engagement_by_rank(searches_df, table(spark, "browsing_train", events)),
        expected,
    )


def test_query_stats_distinguishes_malformed_payloads_from_empty_results(spark):
    rows = [
        ("s", 1, "b", 1),
        ("s", 1, "b", 1),
        ("s", 1, "", None),
        ("s", 2, "a", 1),
        ("s", 2, "c", 2),
    ]
    rows += [
        ("t", 1, "", None),
        ("t", 1, None, None),
        ("t", 2, None, None),
        (None, 3, "z", 1),
    ]
    schema = """organization_id string, query_string string, session_id_hash string, server_timestamp timestamp,
                product_sku_hash string, rank int"""
    results = table(
        spark,
        schema,
        [
            (None, "q", session_id, at(time), sku, rank)
            for session_id, time, sku, rank in rows
        ],
    )
    assert_same_rows(search.query_stats(results), [(None, "q", 4, 2, 1, 3, "a")])


def test_prediction_summary_reports_length_stats_per_label(spark):
    rows = [(n, at(n), "m", n, True) for n in range(1, 101)] + [
        (0, at(0), "m", None, None)
    ]
    summary_df = monitoring.prediction_summary(
        table(spark, "prediction_events", rows + rows[:30])
    )
    expected = [
        ("m", True, 100, 100 / 101, 0, 1, 100, 50.5, 50, 90, 99),
        ("m", None, 1, 1 / 101, 1, *[None] * 6),
    ]
    assert_same_rows(summary_df, expected)


def test_drift_accounts_for_lengths_seen_only_in_baseline(spark):
    predictions = [
        (0, 1, True),
        (0, 2, False),
        (6, 3, None),
        (6, 9, False),
        (7, 9, True),
        (8, None, None),
        (9, 0, False),
    ]
    rows = [
        (n, at(day * SECONDS_PER_DAY), "m", length, label)
        for n, (day, length, label) in enumerate(predictions)
    ]
    expected = [
        ("m", date(2024, 3, 11), 1, 1.0, 1 / 3, 0.75),
        ("m", date(2024, 3, 12), 1, None, 1 / 3, None),
        ("m", date(2024, 3, 13), 1, 0.0, 1 / 3, 1.0),
    ]
    assert_same_rows(
        monitoring.prediction_drift(table(spark, "prediction_events", rows * 2)),
        expected,
    )


def test_feedback_accuracy_uses_latest_non_null_label_and_prefers_true_on_ties(spark):
    predictions_df = table(
        spark,
        "prediction_events",
        [(n, at(0), "m", 1, n < 4 or None) for n in (1, 1, 2, 3, 4)],
    )
    feedback_rows = [
        (1, 1, True),
        (1, 2, False),
        (1, 3, None),
        (2, 1, False),
        (2, 1, True),
        (4, 1, True),
        (9, 1, True),
    ]
    feedback_df = table(
        spark,
        "feedback_events",
        [(n, at(day * SECONDS_PER_DAY), label) for n, day, label in feedback_rows],
    )
    expected = [("m", date(2024, 3, 4), 4, 2, 1, 1, 0, 0, 0.5)]
    assert_same_rows(
        monitoring.feedback_accuracy(predictions_df, feedback_df), expected
    )
