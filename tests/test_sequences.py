"""Tests for labelling and encoding action sequences."""

import itertools
import re

from shoptrail.functions.actions import EXPORT_CODES
from shoptrail.operators import sequences
from shoptrail.operators.events import distinct_events
from shoptrail.operators.flatten import flatten_browsing
from shoptrail.operators.sessions import cart_sessions
from shoptrail.operators.timelines import SLICE_MS
from tests.support import (
    assert_same_rows,
    make_browsing_row,
    make_landing_row,
    generate_landing_rows,
    table,
)

ACTIONS_BY_LETTER = {"a": "add", "p": "purchase", "v": "view"}
ACTION_PATHS = [
    "".join(path)
    for length in range(1, 6)
    for path in itertools.product(ACTIONS_BY_LETTER, repeat=length)
]


def encode_path(path):
    return [0, *(EXPORT_CODES[ACTIONS_BY_LETTER[letter]] for letter in path), 1]


def all_short_sessions(spark):
    """Build one session per path of up to five actions, using the path as its ID and spreading events across time slices."""
    rows = [
        make_browsing_row(path, n * SLICE_MS // 2, ACTIONS_BY_LETTER[letter])
        for path in ACTION_PATHS
        for n, letter in enumerate(path)
    ]
    return table(spark, "browsing_train", reversed(rows))


def test_export_sequences_drop_first_purchase_and_truncate_at_second(spark):
    matches = [re.fullmatch("(v*a[av]*)(?:p([av]*).*)?", path) for path in ACTION_PATHS]
    expected = [
        (m[0], encode_path(m[1] + (m[2] or "")), int("p" in m[0])) for m in matches if m
    ]
    assert_same_rows(
        sequences.build_export_sequences(all_short_sessions(spark)), expected
    )
    labels_df = sequences.compute_session_labels(all_short_sessions(spark))
    assert_same_rows(labels_df, [(path, y, 0) for path, _, y in expected])


def test_pre_purchase_sequences_truncate_at_first_purchase(spark):
    matches = [re.fullmatch("(v*a[av]*)p?(.*)", path) for path in ACTION_PATHS]
    expected = [
        (m[0], encode_path(m[1]), int("p" in m[0]), len(m[2])) for m in matches if m
    ]
    assert_same_rows(
        sequences.build_pre_purchase_sequences(all_short_sessions(spark)), expected
    )


def test_timestamp_ties_sort_by_action_and_skipped_events_are_counted(spark, caplog):
    rows = [
        make_browsing_row("s", 5, action)
        for action in ("view", "remove", "purchase", "detail", "Add", "", None)
    ]
    rows += [
        ("s", "pageview", "add", None, 5, None),
        make_browsing_row("s", None, "add"),
        make_browsing_row(None, 1, "add"),
    ]
    browsing_df = table(spark, "browsing_train", rows)
    assert_same_rows(
        sequences.build_export_sequences(browsing_df), [("s", [0, 2, 5, 3, 6, 1], 1)]
    )
    expected_actions = ["Add", "add", "detail", "purchase", "remove", "view"]
    assert_same_rows(
        sequences.collect_session_actions(browsing_df), [("s", expected_actions, 6, 5)]
    )
    assert (
        sequences.report_skipped_events(
            sequences.extract_action_events(browsing_df), "action", EXPORT_CODES
        )
        == 3
    )
    assert "Skipped 3 events" in caplog.text


def test_warehouse_sequences_do_not_count_pageview_as_add(spark):
    events_df = distinct_events(
        flatten_browsing(
            table(spark, "browsing_raw", [make_landing_row("s", 1, "pageview", "add")])
        )
    )
    assert sequences.build_warehouse_sequences(events_df).isEmpty()


def test_cart_session_sequences_match_warehouse_sequences(spark):
    events_df = distinct_events(
        flatten_browsing(
            table(spark, "browsing_raw", generate_landing_rows(400, seed=2))
        )
    )
    assert not sequences.build_warehouse_sequences(events_df).isEmpty()
    assert_same_rows(
        sequences.build_cart_session_sequences(cart_sessions(events_df)),
        sequences.build_warehouse_sequences(events_df),
    )


def test_padding_uses_max_length_and_windowing_preserves_all_tokens(spark):
    sequences_df = table(spark, "x array<int>", [([0, 2, 1],), ([0, 6, 2, 6, 1],)])
    assert_same_rows(
        sequences.pad_sequences(sequences_df).drop("one_hot"),
        [(3, [0, 2, 1, 7, 7]), (5, [0, 6, 2, 6, 1])],
    )
    expected_windows = [
        (1, 3, [0, 2, 1, 7]),
        (1, 4, [0, 6, 2, 6]),
        (2, 1, [1, 7, 7, 7]),
    ]
    assert_same_rows(
        sequences.window_sequences(sequences_df, 4).drop("one_hot"), expected_windows
    )


def test_query_actions_skip_searches_and_null_events(spark):
    def make_event(event_type, action):
        return {"event_type": event_type, "product_action": action}

    events = [
        make_event("pageview", ""),
        make_event("search", None),
        None,
        make_event(None, "Add"),
        make_event("pageview", "add"),
    ]
    queries_df = table(spark, "intent_test_queries", [(1, events), (2, []), (3, None)])
    assert_same_rows(
        sequences.extract_query_actions(queries_df),
        [(1, ["view", "Add", "add"], 2), (2, [], 0), (3, [], 0)],
    )
