"""Purchase-intent flows that train and save a classifier from exported files or from the warehouse."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, size

from shoptrail.functions.actions import EXPORT_CODES, WAREHOUSE_CODES
from shoptrail.models.intent import IntentClassifier
from shoptrail.models.settings import IntentSettings
from shoptrail.operators import sequences
from shoptrail.plans.runs import Run, Step
from shoptrail.plans.steps import (
    BROWSING_DATASET,
    TrainingResult,
    run_transform_step,
    run_validate_step,
)
from shoptrail.plans.warehouse import (
    WAREHOUSE_FLOW,
    LandingTables,
    build_models,
    validate_models,
)
from shoptrail.sources.datasets import from_records

INTENT_FLOW = "intent"
SMOKE_TEST_REQUEST = "view,detail,add,view"


def run_intent_flow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    settings_file: str | None = None,
    origin: str | None = None,
    suite_dir: str | None = None,
) -> TrainingResult:
    """Train a classifier on the browsing dataset in ``input_dir``. Failed checks are recorded but not fatal.

    To resume an interrupted run, call this again with its id, or with a new id and the old one as ``origin``.
    """
    settings = IntentSettings.load(spark, settings_file)
    run = Run(spark, output_dir, INTENT_FLOW, run_id, origin)
    return _train_and_score(run, prepare_sequences(run, input_dir, suite_dir), settings)


def prepare_sequences(run: Run, input_dir: str, suite_dir: str | None = None) -> Step:
    """Run the 'transform', 'validate' and 'prepare' steps of the file-based flow."""
    transform_step = run_transform_step(run, input_dir, sequences.intent_events)
    events_df = run.read(transform_step)
    run_validate_step(run, BROWSING_DATASET, events_df, transform_step.path, suite_dir)
    return _run_prepare_step(
        run,
        transform_step.path,
        lambda: sequences.build_export_sequences(events_df),
        lambda: sequences.report_skipped_events(
            sequences.extract_action_events(events_df), "action", EXPORT_CODES
        ),
    )


def run_warehouse_intent_flow(
    spark: SparkSession,
    sources: LandingTables,
    schema: str,
    output_dir: str,
    run_id: str,
    settings_file: str | None = None,
    origin: str | None = None,
    suite_dir: str | None = None,
) -> TrainingResult:
    """Build the warehouse models and, only if they pass validation, train on the cart sessions."""
    settings = IntentSettings.load(spark, settings_file)
    run = Run(spark, output_dir, WAREHOUSE_FLOW, run_id, origin)
    table_names = build_models(spark, sources, schema, run.folder, run=run)
    models = {
        model: spark.table(table_name) for model, table_name in table_names.items()
    }
    validate_models(run, models, run.path_of("distinct_events"), suite_dir)
    prepare_step = _run_prepare_step(
        run,
        run.path_of("sessions"),
        lambda: sequences.build_cart_session_sequences(models["cart_sessions"]),
        lambda: sequences.report_skipped_events(
            models["distinct_events"], "normalized_action", WAREHOUSE_CODES
        ),
    )
    return _train_and_score(run, prepare_step, settings)


def label_counts(labelled: DataFrame) -> dict[str, int]:
    """Count the 'abandoned' and 'purchased' sessions."""
    count_exprs = [
        count_if(col("y") == label).alias(name)
        for label, name in enumerate(("abandoned", "purchased"))
    ]
    return labelled.agg(*count_exprs).first().asDict()


def run_train_step(run: Run, prepare_step: Step, settings: IntentSettings) -> Step:
    """Train and save a classifier. The step completes only after the reloaded model passes a smoke test."""

    def train(model_dir: str) -> dict:
        IntentClassifier.train(run.read(prepare_step), settings, run.run_id).save(
            run.spark, model_dir
        )
        classifier = IntentClassifier.load(run.spark, model_dir)
        smoke_test_df = from_records(
            run.spark, [{"session_text": SMOKE_TEST_REQUEST}], "session_text string"
        )
        probability = classifier.score_requests(smoke_test_df).first().probability
        if not 0 <= probability <= 1:
            raise RuntimeError(
                f"The model saved in {model_dir} gives no probability for a trial sequence"
            )
        return {
            "epochs": len(classifier.curve),
            "test_accuracy": classifier.test_accuracy,
            "trial_probability": probability,
        }

    return run.step("train", [prepare_step.path, asdict(settings)], train)


def _run_prepare_step(
    run: Run,
    source_path: str,
    build_fn: Callable[[], DataFrame],
    count_skipped: Callable[[], int],
) -> Step:
    def compute_metrics(sequences_df: DataFrame) -> dict:
        return label_counts(sequences_df) | {"skipped_events": count_skipped()}

    return run.dataset("prepare", "sequences", [source_path], build_fn, compute_metrics)


def _train_and_score(
    run: Run, prepare_step: Step, settings: IntentSettings
) -> TrainingResult:
    train_step = run_train_step(run, prepare_step, settings)
    classifier = IntentClassifier.load(run.spark, train_step.path)
    scored_df = classifier.score_sequences(
        run.read(prepare_step).withColumn("seq_length", size("x"))
    )
    return TrainingResult(train_step.path, train_step.metrics, scored_df.drop("x"))
