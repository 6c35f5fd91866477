"""Tests for which columns are shuffled when preparing sessions for training."""

from dataclasses import replace

import pytest
from shoptrail.operators import numbering, splits
from tests.support import assert_same_rows, collect_sorted_rows, table

SESSION_SCHEMA = "session_id_hash string, start_ms bigint, skus array<string>"
ROWS = [
    (f"s{n}" if n else None, n % 3 or None, ["a", "b", f"p{n % 5}"]) for n in range(41)
]


@pytest.mark.parametrize(
    "count, share", [(41, 0.95), (41, 0.1), (41, 1.0), (1, 0.95), (0, 0.95)]
)
def test_select_earliest_sessions_sorts_only_key_columns(
    spark, monkeypatch, as_if_huge, count, share
):
    def sorted_ranges_spy(df, order):
        sorted_columns.extend(df.columns)
        return original_sorted_ranges(df, order)

    sessions_df = table(spark, SESSION_SCHEMA, ROWS[:count])
    original_sorted_ranges = numbering.sorted_ranges
    sorted_columns = []
    expected = collect_sorted_rows(
        splits.chronological_split(sessions_df, share)
        .filter("split = 'train'")
        .select(*sessions_df.columns)
    )
    monkeypatch.setattr(numbering, "sorted_ranges", sorted_ranges_spy)
    assert_same_rows(splits.select_earliest_sessions(sessions_df, share), expected)
    assert sorted_columns == ["start_ms", "session_id_hash"]
