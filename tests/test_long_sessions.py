"""Tests that segmented processing matches full-session results and bounds row size for crawler sessions."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, size, when

from shoptrail.functions.actions import (
    ADD,
    NUM_CODES,
    DETAIL,
    END,
    START,
    VIEW,
    pair_counts,
)
from shoptrail.operators import sequences
from shoptrail.operators.carts import top_paths
from shoptrail.operators.events import distinct_events
from shoptrail.operators.flatten import flatten_browsing
from shoptrail.operators.sessions import build_session_segments, sessions
from shoptrail.operators.timelines import SEGMENT_EVENTS, SLICE_MS, Timeline
from tests.support import (
    assert_same_rows,
    at,
    make_browsing_row,
    make_landing_row,
    generate_landing_rows,
    collect_sorted_rows,
    table,
)

ACTION_SCHEMA = "session_id_hash string, organization_id string, server_timestamp timestamp, normalized_action string"


@pytest.fixture(params=[False, True], ids=["small", "as if huge"])
def any_size(request):
    if request.param:
        request.getfixturevalue("as_if_huge")


def test_segments_are_bounded_and_concatenate_to_full_session(spark, any_size):
    burst_rows = [
        make_landing_row("a", 0, "event_product", action)
        for action in ["add", "detail", None] * 40
    ]
    events_df = distinct_events(
        flatten_browsing(
            table(
                spark, "browsing_raw", generate_landing_rows(300, seed=4) + burst_rows
            )
        )
    )
    reassembled = {}
    for session_id, shop, segment, *_ in sorted(
        collect_sorted_rows(build_session_segments(events_df, 7)),
        key=lambda row: (row[3], row[-1]),
    ):
        assert len(segment) <= 7
        reassembled.setdefault((session_id, shop), []).extend(segment)
    assert reassembled == {
        (session_id, shop): events
        for session_id, shop, events, *_ in collect_sorted_rows(sessions(events_df))
    }


@pytest.mark.parametrize("segment_events", [2, 100])
def test_segmented_pair_counts_match_full_sequence_counts(spark, segment_events):
    paths = [
        path
        for length in range(1, 7)
        for path in itertools.product(["add", "purchase", "view"], repeat=length)
    ]
    rows = [
        make_browsing_row(str(path), n * SLICE_MS // 4, action)
        for path in paths
        for n, action in enumerate(path)
    ]
    browsing_df = table(spark, "browsing_train", rows)
    expected_df = sequences.build_export_sequences(browsing_df).withColumn(
        "x", pair_counts(col("x"))
    )
    assert_same_rows(
        sequences.count_export_pairs(browsing_df, segment_events), expected_df
    )


def test_million_event_burst_is_split_into_bounded_segments(spark):
    action = (
        when(col("id") == 0, "add").when(col("id") % 2 == 0, "detail").otherwise("view")
    )
    crawler_df = spark.range(1_000_000).select(
        lit("crawler").alias("session_id_hash"),
        lit("event_product").alias("event_type"),
        action.alias("product_action"),
        expr("id div 2").alias("server_timestamp_epoch_ms"),
    )
    timeline = Timeline(
        ["session_id_hash"],
        "server_timestamp_epoch_ms",
        "product_action",
        item=lambda event: event,
    )
    sizes_df = timeline.segments(crawler_df).select(size("items").alias("size"))
    assert [row.size for row in sizes_df.collect()] == [SEGMENT_EVENTS] * 100
    (session,) = sequences.count_export_pairs(crawler_df).collect()
    counts = {
        divmod(pair_index, NUM_CODES): count
        for pair_index, count in enumerate(session.pair_counts)
        if count
    }
    assert counts == {
        (START, ADD): 1,
        (ADD, VIEW): 1,
        (VIEW, DETAIL): 499_999,
        (DETAIL, VIEW): 499_999,
        (VIEW, END): 1,
    }


@pytest.mark.parametrize("long_path_chars", [0, 9, 1000])
def test_top_paths_are_independent_of_long_path_threshold(spark, long_path_chars):
    rng = random.Random(5)
    carts = [
        (rng.choice(["o", "o", "o", None]), rng.choices(["add", "b", "c"], k=n % 5 + 1))
        for n in range(90)
    ]
    carts += [
        ("few", ["add", "b", "b", "b", "b"]),
        *[("o", ["c", "c", "c", "c", "add"])] * 9,
    ]
    rows = [
        (str(n), shop, at(400 * i), action)
        for n, (shop, path) in enumerate(carts)
        for i, action in enumerate(path)
    ]
    expected = []
    for shop in ("o", None, "few"):
        counts = Counter(
            ">".join(path)
            for cart_shop, path in carts
            if cart_shop == shop and "add" in path
        )
        ranked = sorted(counts, key=lambda path: (-counts[path], path))[:6]
        expected += [
            (shop, n, path, counts[path], counts[path] / counts.total())
            for n, path in enumerate(ranked, 1)
        ]
    assert_same_rows(
        top_paths(table(spark, ACTION_SCHEMA, rows), 6, long_path_chars), expected
    )
