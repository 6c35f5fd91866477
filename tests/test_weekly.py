"""Tests for weekly validation and retraining on a few weeks of synthetic events."""

from datetime import timedelta

from shoptrail.models.intent import IntentClassifier
from shoptrail.plans.runs import run_history
from shoptrail.plans.weekly import run_weekly_retraining
from shoptrail.queries.quality import expectations_rec, validation_history
from shoptrail.sources.datasets import write_dataset
from tests.support import MONDAY, MONDAY_MS, assert_same_rows, make_browsing_row, table

WEEK_MS = 7 * 86_400_000


def monday(week_offset):
    return MONDAY.date() + timedelta(weeks=week_offset)


def write_browsing_events(spark, data_dir, events):
    """Write (session ID, week offset, 1-based millisecond of week, action) tuples to browsing_train."""
    rows = [
        make_browsing_row(
            session_id, ms and MONDAY_MS + week_offset * WEEK_MS + ms - 1, action
        )
        for session_id, week_offset, ms, action in events
    ]
    write_dataset(table(spark, "browsing_train", rows), str(data_dir), "browsing_train")
    return str(data_dir)


def test_validation_history_compares_each_check_with_previous_available_week(
    spark, tmp_path
):
    events = [
        ("a", 0, 1, "view"),
        ("a", 0, WEEK_MS, "detail"),
        ("a", 0, None, "detail"),
    ]
    data_dir = write_browsing_events(
        spark, tmp_path, [*events, (None, 1, 1, "view"), *[(None, 3, 9, "detail")] * 2]
    )
    history_df = validation_history(spark, data_dir, str(tmp_path / "runs"))
    expected = [
        (monday(0), True, None, 3, 0, None, None, 0),
        (monday(1), False, None, 4, 1, True, 1, 1),
        (monday(3), False, None, 6, 3, False, 2, 2),
    ]
    not_null_results_df = history_df.filter(
        "flow = 'intent' AND expectation = 'not_null'"
    )
    assert_same_rows(
        not_null_results_df.drop("flow", "expectation", "column_name"), expected
    )
    full_results_df = expectations_rec(spark, data_dir)
    assert_same_rows(
        history_df.filter(f"flow = 'rec' AND week_start = '{monday(3)}'").select(
            full_results_df.columns
        ),
        full_results_df,
    )
    assert_same_rows(
        validation_history(spark, data_dir, str(tmp_path / "runs")), history_df
    )


def test_model_trains_only_on_prior_weeks_and_rerun_skips_training(
    spark, tmp_path, monkeypatch
):
    events = [
        ("slow", 0, 5, "add"),
        ("slow", 1, 1, "purchase"),
        ("left", 0, 9, "view"),
        ("left", 1, 9, "add"),
    ]
    events += [("second", 1, 3, "add"), ("second", 1, 4, "purchase")]
    events += [
        ("buyer", 2, 1, "add"),
        ("buyer", 2, 2, "purchase"),
        ("looker", 2, 1, "view"),
        ("looker", 2, 2, "add"),
    ]
    data_dir = write_browsing_events(spark, tmp_path, events)
    runs_dir = str(tmp_path / "runs")
    scores_df = run_weekly_retraining(spark, data_dir, runs_dir)
    expected = [
        ("slow", 1, monday(0), 0, 0, None, None),
        ("left", 0, monday(0), 0, 0, None, None),
    ]
    expected += [("second", 1, monday(1), 1, 0, None, None)]
    expected += [
        (session_id, label, monday(2), 3, 2, label, str(monday(2)))
        for label, session_id in enumerate(["looker", "buyer"])
    ]
    assert_same_rows(scores_df.drop("probability"), expected)
    accuracy_df = (
        run_history(spark, runs_dir).filter("step = 'score'").select("metrics.accuracy")
    )
    assert_same_rows(accuracy_df, [(None,), (None,), (1.0,)])
    monkeypatch.delattr(IntentClassifier, "train")
    assert_same_rows(run_weekly_retraining(spark, data_dir, runs_dir), scores_df)


def test_empty_input_produces_no_weekly_results(spark, empty_dir, tmp_path):
    assert validation_history(spark, empty_dir).isEmpty()
    assert run_weekly_retraining(spark, empty_dir, str(tmp_path)).isEmpty()
