"""Tests that incremental batch merges match a full recomputation."""

import pytest

from shoptrail.operators.events import distinct_events
from shoptrail.operators.flatten import flatten_browsing
from shoptrail.operators.sessions import session_stats
from shoptrail.operators.upserts import CurrentCatalogue, CurrentSessionStats
from tests.support import (
    assert_same_rows,
    at,
    make_landing_row,
    generate_landing_rows,
    table,
)


def test_catalogue_upsert_keeps_latest_row_regardless_of_batch_order(spark, tmp_path):
    invalid_rows = [
        (None, at(1), "o", "x"),
        ("a", None, "o", "x"),
        ("a", at(9), None, "x"),
    ]
    batches = {
        "newest": [("a", at(5), "o", "new"), ("tied", at(1), "o", None), *invalid_rows],
        "late": [
            ("a", at(1), "o", "old"),
            ("tied", at(1), "o", "B"),
            ("a", at(2), "p", None),
        ],
        "last": [("tied", at(1), "o", "a"), ("tied", at(1), "o", "A")],
    }
    catalogue = CurrentCatalogue(spark, str(tmp_path))
    for batch_id in [*batches, "newest"]:
        catalogue.merge(table(spark, "content_raw", batches[batch_id]), batch_id)
    expected = [
        ("o", "a", at(5), "new", at(1)),
        ("p", "a", at(2), None, at(2)),
        ("o", "tied", at(1), "a", at(1)),
    ]
    assert_same_rows(catalogue.table.read(), expected)
    assert_same_rows(catalogue.rejected.read(), invalid_rows)


@pytest.mark.parametrize("huge", [False, True], ids=["small", "as if huge"])
def test_merged_events_and_session_stats_match_full_recomputation(
    spark, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = generate_landing_rows(500, seed=3)
    stats = CurrentSessionStats(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1):
        stats.merge(table(spark, "browsing_raw", rows[batch_id::3]), batch_id)
    expected_events_df = distinct_events(
        flatten_browsing(table(spark, "browsing_raw", rows))
    )
    assert_same_rows(stats.events.table.read(), expected_events_df)
    assert_same_rows(stats.table.read(), session_stats(expected_events_df))


def test_retry_completes_partially_committed_merge(spark, tmp_path, monkeypatch):
    stats = CurrentSessionStats(spark, str(tmp_path))
    stats.merge(
        table(
            spark,
            "browsing_raw",
            [
                *[make_landing_row("s", 1, "pageview")] * 2,
                make_landing_row("quiet", 1, "pageview"),
            ],
        ),
        0,
    )
    late_batch_df = table(
        spark, "browsing_raw", [make_landing_row("s", 1, "event_product", "add")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stats.table, "commit", lambda *_, **__: 1 / 0)
        stats.merge(late_batch_df, 1)
    unchanged_row = ("quiet", "o", at(1), at(1), 0, 1, 0)
    assert_same_rows(
        stats.table.read(), [("s", "o", at(1), at(1), 0, 2, 0), unchanged_row]
    )
    stats.merge(late_batch_df, 1)
    assert_same_rows(
        stats.table.read(), [("s", "o", at(1), at(1), 0, 1, 1), unchanged_row]
    )
    assert stats.table.changes(1).filter("session_id_hash = 'quiet'").isEmpty()
