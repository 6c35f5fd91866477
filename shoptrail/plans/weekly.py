"""Weekly validation and intent model retraining over a growing browsing table.

Weeks start on Monday at 00:00 UTC. Each run id is that Monday's date, so rerunning after an
interruption, or after new weeks have arrived, skips completed steps.
"""

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count_if, lag, lit, unix_date

from shoptrail.functions.times import MS_PER_DAY, utc_week
from shoptrail.models.intent import IntentClassifier
from shoptrail.models.settings import IntentSettings
from shoptrail.operators.products import detail_events
from shoptrail.operators.sequences import (
    count_export_pairs,
    intent_events,
    compute_session_labels,
)
from shoptrail.plans.intent import INTENT_FLOW, label_counts, run_train_step
from shoptrail.plans.recommender import RECOMMENDER_FLOW
from shoptrail.plans.runs import Run, Step, run_history
from shoptrail.plans.steps import BROWSING_DATASET, run_validate_step
from shoptrail.quality.expectations import RESULT_SCHEMA
from shoptrail.sources.datasets import dataset_path, from_records, read_dataset
from shoptrail.sources.schemas import EPOCH_MS, SESSION_ID
from shoptrail.sources.scratch import store

# Maps each flow to the transform that selects the events it validates.
EVENT_TRANSFORMS_BY_FLOW = {INTENT_FLOW: intent_events, RECOMMENDER_FLOW: detail_events}
SCORE_SCHEMA = """
    session_id_hash string, y int, week_start date, train_count bigint, train_purchases bigint,
    probability double, predicted int, model_run string"""


class Week(NamedTuple):
    """A week, identified by its Monday's date, with its start time in epoch milliseconds."""

    name: str
    start_ms: int


class RetrainingResult(NamedTuple):
    """Training set counts and the published model's directory, which is None unless both classes were present."""

    train_count: int
    train_purchases: int
    model_dir: str | None


def run_weekly_validation(
    spark: SparkSession, input_dir: str, output_dir: str, suite_dir: str | None = None
) -> None:
    """Write both flows' check results for each week with events, over all events up to its end or with no timestamp."""
    browsing_df = read_dataset(spark, input_dir, BROWSING_DATASET)
    for week in _list_weeks(browsing_df, EPOCH_MS):
        end_ms = week.start_ms + 7 * MS_PER_DAY
        snapshot_df = browsing_df.filter(
            col(EPOCH_MS).isNull() | (col(EPOCH_MS) < end_ms)
        )
        for flow, transform in EVENT_TRANSFORMS_BY_FLOW.items():
            run = Run(spark, output_dir, flow, week.name)
            run_validate_step(
                run,
                BROWSING_DATASET,
                transform(snapshot_df),
                _format_source_id(input_dir, end_ms),
                suite_dir,
            )


def validation_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each check's history across the weekly runs in ``output_dir``, using only their stored results.

    Each weekly result also includes the check's ``previous_success``, the ``new_unexpected`` row count
    since the previous run, and the running total of ``failed_runs``.
    """
    steps_df = run_history(spark, output_dir).filter(col("step") == "validate")
    results_df = from_records(
        spark, [], f"flow string, week_start date, {RESULT_SCHEMA}"
    )
    for step in steps_df.filter(
        col("run_id").try_cast("date").cast("string") == col("run_id")
    ).collect():
        step_results_df = spark.read.schema(RESULT_SCHEMA).parquet(step.path)
        results_df = results_df.union(
            step_results_df.select(lit(step.flow), lit(step.run_id).cast("date"), "*")
        )
    check_window = Window.partitionBy("flow", "expectation", "column_name").orderBy(
        "week_start"
    )
    return results_df.withColumns(
        {
            "previous_success": lag("success").over(check_window),
            "new_unexpected": col("n_unexpected")
            - lag("n_unexpected").over(check_window),
            "failed_runs": count_if(~col("success")).over(check_window),
        }
    )


def retrain_intent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    cutoff_ms: int,
    settings_file: str | None = None,
) -> RetrainingResult:
    """Validate the events before ``cutoff_ms`` and train on all their cart sessions.

    A cart purchased at or after the cutoff is labelled abandoned. The 'train' step record, which
    publishes the model, is written only after the reloaded model passes a smoke test.
    """
    run = Run(spark, output_dir, INTENT_FLOW, run_id)
    source_id = _format_source_id(input_dir, cutoff_ms)
    events_df = intent_events(read_dataset(spark, input_dir, BROWSING_DATASET)).filter(
        col(EPOCH_MS) < cutoff_ms
    )
    run_validate_step(run, BROWSING_DATASET, events_df, source_id)
    prepare_step = run.dataset(
        "prepare",
        "pair_counts",
        [source_id],
        lambda: count_export_pairs(events_df),
        label_counts,
    )
    settings = replace(IntentSettings.load(spark, settings_file), test_share=0)
    model_dir = (
        run_train_step(run, prepare_step, settings).path
        if all(prepare_step.metrics.values())
        else None
    )
    return RetrainingResult(
        sum(prepare_step.metrics.values()), prepare_step.metrics["purchased"], model_dir
    )


def run_weekly_retraining(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings_file: str | None = None,
) -> DataFrame:
    """Retrain at the start of every week in which a cart session starts, and score those sessions with that model.

    Each run's 'score' step writes the scores and records their ``accuracy``, available through ``run_history``.
    """
    browsing_df = read_dataset(spark, input_dir, BROWSING_DATASET)
    carts_df = store(
        count_export_pairs(browsing_df).join(
            compute_session_labels(browsing_df).drop("y"), SESSION_ID
        )
    )
    score_dfs = []
    for week in _list_weeks(carts_df, "start_ms"):
        retraining = retrain_intent(spark, input_dir, output_dir, *week, settings_file)
        run = Run(spark, output_dir, INTENT_FLOW, week.name)
        score_dfs.append(
            run.read(
                _run_score_step(
                    run,
                    carts_df.filter(utc_week(col("start_ms")) == week.name),
                    retraining,
                )
            )
        )
    return reduce(DataFrame.union, score_dfs, from_records(spark, [], SCORE_SCHEMA))


def _run_score_step(
    run: Run, carts_df: DataFrame, retraining: RetrainingResult
) -> Step:
    def build_scores() -> DataFrame:
        count_columns = {
            "train_count": lit(retraining.train_count),
            "train_purchases": lit(retraining.train_purchases),
        }
        df = carts_df.withColumns(
            {"week_start": utc_week(col("start_ms")), **count_columns}
        )
        if retraining.model_dir:
            classifier = IntentClassifier.load(run.spark, retraining.model_dir)
            df = classifier.score_counts(df, col("pair_counts")).withColumn(
                "model_run", lit(classifier.run_id)
            )
        empty_df = from_records(run.spark, [], SCORE_SCHEMA)
        return empty_df.unionByName(df, allowMissingColumns=True).select(
            *empty_df.columns
        )

    def compute_accuracy(scores_df: DataFrame) -> dict:
        return {
            "accuracy": scores_df.agg(
                avg((col("predicted") == col("y")).cast("int"))
            ).first()[0]
        }

    return run.dataset("score", "scores", retraining, build_scores, compute_accuracy)


def _list_weeks(df: DataFrame, epoch_ms_column: str) -> list[Week]:
    week_starts_df = (
        df.select(utc_week(col(epoch_ms_column)).alias("monday"))
        .dropna()
        .distinct()
        .orderBy("monday")
    )
    rows = week_starts_df.select(
        col("monday").cast("string"), unix_date("monday")
    ).collect()
    return [Week(name, epoch_day * MS_PER_DAY) for name, epoch_day in rows]


def _format_source_id(input_dir: str, end_ms: int) -> str:
    """Build a step's input identifier, so its output is not reused for a different directory or cutoff."""
    return f"{dataset_path(input_dir, BROWSING_DATASET)} before {end_ms}"
