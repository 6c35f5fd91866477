"""Tests that streaming jobs match their batch equivalents across restarts and micro-batch replays."""

import csv

import pytest

from shoptrail import cli
from shoptrail.models.intent import IntentClassifier
from shoptrail.models.settings import IntentSettings
from shoptrail.operators.batch_table import BatchTable
from shoptrail.operators.upserts import (
    CurrentCatalogue,
    CurrentEvents,
    CurrentSessionStats,
)
from shoptrail.streaming.carts import CartOutcomes
from shoptrail.streaming.checks import StreamChecks
from shoptrail.streaming.feedback import join_feedback_stream
from shoptrail.streaming.io import (
    read_csv_stream,
    run_available_now,
    read_parquet_stream,
)
from shoptrail.streaming.serving import create_intent_log
from shoptrail.streaming.warehouse import upsert_stream, land_browsing_stream
from tests.support import (
    MONDAY,
    MONDAY_MS,
    assert_same_rows,
    at,
    make_browsing_row,
    make_landing_row,
    collect_sorted_rows,
    table,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Return a helper that runs ``job(stream, checkpoint)`` per batch. The first run crashes right after committing."""
    original_commit = BatchTable.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise ConnectionError("made-up crash")

    def run_batches(dataset, batches, job):
        input_dir = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")
        for batch_index, rows in enumerate(batches):
            table(spark, dataset, rows).coalesce(1).write.mode("append").parquet(
                input_dir
            )
            if batch_index == 0:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="made-up crash"
                ):
                    patch.setattr(BatchTable, "commit", commit_and_crash)
                    run_available_now(
                        job(read_parquet_stream(spark, input_dir, dataset), checkpoint)
                    )
            else:
                run_available_now(
                    job(read_parquet_stream(spark, input_dir, dataset), checkpoint)
                )

    return run_batches


def test_landing_preserves_duplicates_and_organization_id_across_restarts(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")
    input_dir.mkdir()
    header = table(spark, "browsing_train", []).columns
    for session_ids in (["a", "b"], ["c"]):
        for session_id in session_ids:
            with open(input_dir / f"{session_id}.csv", "w", newline="") as file:
                csv.writer(file).writerows(
                    [header, *[make_browsing_row(session_id, MONDAY_MS, "view")] * 2]
                )
        stream = read_csv_stream(
            spark, str(input_dir), "browsing_train", files_per_batch=1
        )
        run_available_now(land_browsing_stream(stream, output_dir, checkpoint))
    rows = collect_sorted_rows(spark.read.parquet(output_dir))
    assert [row[:2] for row in rows] == [
        (session_id, MONDAY) for session_id in "aabbcc"
    ]
    assert len({row[2] for row in rows}) == 1
    with pytest.raises(ValueError, match="not of another"):
        land_browsing_stream(stream, output_dir, checkpoint, "another")


def test_cli_stream_upserts_available_data(spark, tmp_path):
    for load_time in (2, 1):
        content_df = table(
            spark, "content_raw", [("a", at(load_time), "o", f"load {load_time}")]
        )
        content_df.write.mode("append").parquet(str(tmp_path / "inbox" / "content_raw"))
        cli.main(["stream", "catalogue", str(tmp_path / "inbox"), str(tmp_path)])
    catalogue = CurrentCatalogue(spark, str(tmp_path / "catalogue" / "table"))
    assert_same_rows(catalogue.table.read(), [("o", "a", at(2), "load 2", at(1))])
    with pytest.raises(ValueError, match="needs a model"):
        cli.main(["stream", "intent-scores", str(tmp_path / "inbox"), str(tmp_path)])


def test_late_product_event_replaces_pageview_with_same_timestamp(
    spark, tmp_path, follow
):
    stats = CurrentSessionStats(spark, str(tmp_path / "tables"))
    batches = [
        [
            make_landing_row("s", 0, "pageview"),
            make_landing_row("s", 9 * SECONDS_PER_DAY, "event_product", "detail"),
        ],
        [
            make_landing_row("s", 0, "event_product", "add"),
            make_landing_row("s", 9 * SECONDS_PER_DAY, "pageview"),
        ],
    ]
    follow(
        "browsing_raw",
        batches,
        lambda stream, checkpoint: upsert_stream(stream, stats, checkpoint),
    )
    assert_same_rows(
        stats.events.table.read().select("normalized_action"), [("add",), ("detail",)]
    )
    assert_same_rows(
        stats.table.read(),
        [("s", "o", at(0), at(9 * SECONDS_PER_DAY), 9 * SECONDS_PER_DAY, 2, 1)],
    )


def test_check_failures_are_aggregated_daily_without_stopping_stream(
    spark, tmp_path, follow
):
    checks = StreamChecks(spark, str(tmp_path / "results"))
    first_batch = [
        make_browsing_row(None, MONDAY_MS, "Add"),
        ("s", "scroll", None, None, None, None),
    ]
    follow(
        "browsing_train",
        [first_batch, [make_browsing_row(None, MONDAY_MS, "view")]],
        checks.follow,
    )
    failure_counts = {
        "session_not_null": (2, 0),
        "event_type_in_set": (0, 1),
        "action_in_set": (1, 0),
    }
    expected = [
        (MONDAY.date(), name, 2, dated_count, not dated_count)
        for name, (dated_count, _) in failure_counts.items()
    ]
    expected += [
        (None, name, 1, undated_count, not undated_count)
        for name, (_, undated_count) in failure_counts.items()
    ]
    assert_same_rows(checks.daily_totals(), expected)


def test_upsert_stream_rejects_new_checkpoint_for_table_with_commits(
    spark, tmp_path, follow
):
    events = CurrentEvents(spark, str(tmp_path / "tables"))
    follow(
        "browsing_raw",
        [[make_landing_row("s", 0, "pageview")]],
        lambda stream, checkpoint: upsert_stream(stream, events, checkpoint),
    )
    stream = read_parquet_stream(spark, str(tmp_path / "inbox"), "browsing_raw")
    manually_merged = CurrentEvents(spark, str(tmp_path / "others"))
    manually_merged.merge(table(spark, "browsing_raw", []), 0)
    for target in (
        events,
        CurrentSessionStats(spark, str(tmp_path / "tables")),
        manually_merged,
    ):
        with pytest.raises(ValueError, match="another stream"):
            upsert_stream(stream, target, str(tmp_path / "new checkpoint"))


def test_late_purchase_updates_abandoned_cart_to_purchased(spark, tmp_path, follow):
    carts = CartOutcomes(spark, str(tmp_path / "carts"))
    batches = [
        [
            make_browsing_row("late", 5, "add"),
            make_browsing_row("early", 1, "purchase"),
            make_browsing_row("left", 1, "add"),
        ],
        [
            make_browsing_row("late", 5, "purchase"),
            make_browsing_row("late", 7, "add"),
            make_browsing_row("early", 2, "add"),
        ],
        [make_browsing_row("never added", 1, "purchase")],
    ]
    follow("browsing_train", batches, carts.follow)
    expected = [
        ("late", 5, 5, 2, "purchased"),
        ("early", 2, 1, 1, "unlabelled"),
        ("left", 1, None, 1, "abandoned"),
    ]
    assert_same_rows(carts.table.read(), expected)


def test_streamed_requests_are_scored_once_and_match_batch_scoring(
    spark, tmp_path, follow
):
    sequences = [(str(n), [0, 2, 6 - n % 2, 1], n % 2) for n in range(40)]
    train_df = table(spark, "session_id_hash string, x array<int>, y int", sequences)
    classifier = IntentClassifier.train(train_df, IntentSettings.load(spark), "run")
    classifier.save(spark, str(tmp_path / "model"))
    intent_log = create_intent_log(
        spark, str(tmp_path / "log"), str(tmp_path / "model")
    )
    requests = [
        (1, at(9 * SECONDS_PER_DAY), "add,detail"),
        (2, at(1), None),
        (3, at(0), "add, view"),
    ]
    follow("intent_requests", [requests[:2] * 2, requests], intent_log.follow)
    assert_same_rows(
        intent_log.table.read(),
        classifier.score_requests(table(spark, "intent_requests", requests)),
    )


@pytest.mark.parametrize("max_lateness", [None, "4 days"])
def test_feedback_within_one_day_is_joined_regardless_of_arrival_order(
    spark, tmp_path, max_lateness
):
    prediction_1 = (1, at(100), "m", 3, True)
    prediction_2 = (2, at(100), "m", 3, None)
    unmatched_feedback = [
        (1, at(99), True),
        (1, at(101 + SECONDS_PER_DAY), True),
        (1, at(200), None),
        (9, at(200), True),
    ]
    batches = [
        {
            "prediction_events": [prediction_1],
            "feedback_events": [(2, at(100), True), (1, at(200), True)],
        },
        {
            "prediction_events": [prediction_1, prediction_2],
            "feedback_events": [
                (1, at(200), True),
                (1, at(100 + SECONDS_PER_DAY), False),
                *unmatched_feedback,
            ],
        },
    ]
    for batch in batches:
        for dataset, rows in batch.items():
            table(spark, dataset, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / dataset)
            )
        streams = [
            read_parquet_stream(spark, str(tmp_path / dataset), dataset)
            for dataset in batch
        ]
        run_available_now(
            join_feedback_stream(
                *streams,
                str(tmp_path / "pairs"),
                str(tmp_path / "checkpoint"),
                max_lateness,
            )
        )
    expected = [
        (1, "m", at(100), at(200), True, True, True),
        (1, "m", at(100), at(100 + SECONDS_PER_DAY), True, False, False),
        (2, "m", at(100), at(100), None, True, None),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "pairs")), expected)
