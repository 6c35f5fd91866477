"""End-to-end pipeline tests, from exported files to saved models, including failed and resumed runs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail import cli
from shoptrail.models.intent import IntentClassifier
from shoptrail.operators.sequences import intent_events
from shoptrail.plans import scoring
from shoptrail.plans.intent import run_intent_flow, run_warehouse_intent_flow
from shoptrail.plans.runs import Run, run_history
from shoptrail.plans.steps import run_transform_step
from shoptrail.plans.warehouse import (
    build_models,
    run_export_flow,
    register_uploaded_tables,
)
from shoptrail.quality.expectations import DataQualityError
from shoptrail.quality.profiles import profile_landing_tables
from shoptrail.queries.training import REQUEST_LENGTHS_SQL, SEQUENCE_LENGTHS_SQL
from shoptrail.sources.catalog import Schema
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.exports import CSV_OPTIONS, export_paths
from tests.support import (
    area_under_roc,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)


def write_json(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(content, indent=1))
    return str(path)


def get_step_producers(spark, output_dir, run_id):
    history_df = run_history(spark, str(output_dir))
    return dict(
        collect_sorted_rows(
            history_df.filter(history_df.run_id == run_id).select("step", "produced_by")
        )
    )


@pytest.fixture(scope="module")
def export_dir(spark, sample_dir, tmp_path_factory):
    csv_dir = str(tmp_path_factory.mktemp("exports"))
    for name, path in export_paths(csv_dir).items():
        read_dataset(spark, sample_dir, name).write.options(**CSV_OPTIONS).csv(path)
    return csv_dir


@pytest.fixture(scope="module")
def landing(spark, export_dir):
    """Upload the exports twice through the CLI and return the landing tables."""
    cli.main(["upload", export_dir, "landing"])
    cli.main(["upload", export_dir, "landing"])
    return register_uploaded_tables(Schema(spark, "landing"))


@pytest.fixture(scope="module")
def intent_run(spark, sample_dir, tmp_path_factory):
    """Resume a run that failed during training and return the output directory and result."""
    output_dir = str(tmp_path_factory.mktemp("runs"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IntentClassifier, "train", lambda *_: 1 / 0)
        run_intent_flow(spark, sample_dir, output_dir, "first")
    return output_dir, run_intent_flow(
        spark, sample_dir, output_dir, "second", origin="first"
    )


def test_step_reruns_only_if_incomplete_or_inputs_change(spark, tmp_path):
    run = Run(spark, str(tmp_path), "flow", "one")
    attempts = []

    def fail_on_first_attempt(step_dir):
        Path(step_dir).mkdir(parents=True)
        attempts.append(Path(step_dir).name)
        return {"ratio": 1 / (len(attempts) - 1)}

    with pytest.raises(ZeroDivisionError):
        run.step("count", ["a"], fail_on_first_attempt)
    assert run.step("count", ["a"], fail_on_first_attempt) == run.step(
        "count", ["a"], fail_on_first_attempt
    )
    run.step("count", ["b"], fail_on_first_attempt)
    # Simulate a step record truncated by a crash.
    (tmp_path / "flow" / "one" / "steps" / "other.json").write_text('{"step": "oth')
    run.step("other", [], fail_on_first_attempt)
    assert attempts == ["count", "count-2", "count-3", "other"]


def test_stored_events_are_sorted_across_files(spark, dirty_dir, tmp_path, as_if_huge):
    step = run_transform_step(
        Run(spark, str(tmp_path), "intent", "run"), dirty_dir, intent_events
    )
    part_files = sorted(Path(step.path).glob("part-*"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    keys = [(row["session_id_hash"], row["server_timestamp_epoch_ms"]) for row in rows]
    assert len(part_files) > 1
    assert keys == sorted(
        keys, key=lambda key: [(value is None, value or 0) for value in key]
    )


def test_resumed_intent_run_reuses_data_from_original_run(
    spark, sample_dir, intent_run
):
    output_dir, result = intent_run
    expected_producers = {
        "transform": "first",
        "validate": "first",
        "prepare": "first",
        "train": "second",
    }
    assert get_step_producers(spark, output_dir, "second") == expected_producers
    labelled_df = result.predictions.select("session_id_hash", "y", "seq_length")
    assert_matches_sql(labelled_df, SEQUENCE_LENGTHS_SQL, sample_dir)
    held_out_rows = collect_sorted_rows(
        result.predictions.filter("split = 'test'").select("y", "probability")
    )
    assert (
        area_under_roc(*zip(*held_out_rows)) > 0.75
        and result.metrics["test_accuracy"] > 0.7
    )


def test_request_scores_include_model_run_id(spark, sample_dir, intent_run, tmp_path):
    cli.main(
        [
            "score-requests",
            sample_dir,
            intent_run[1].model_dir,
            str(tmp_path / "scores"),
        ]
    )
    scores_df = spark.read.parquet(str(tmp_path / "scores"))
    assert_matches_sql(
        scores_df.select("request_id", "seq_length"), REQUEST_LENGTHS_SQL, sample_dir
    )
    assert_same_rows(scores_df.select("model_run").distinct(), [("second",)])


def test_every_test_query_gets_exactly_one_label(spark, intent_run, tmp_path):
    events = [{"event_type": "pageview"}, {"product_action": "add"}]
    noisy_events = [{"event_type": "search"}, *events, {"product_action": "quickview"}]
    queries = [
        {"query_id": n, "query_events": query_events}
        for n, query_events in enumerate([events, noisy_events, None])
    ]
    model_dir = intent_run[1].model_dir
    labels_df = scoring.label_test_queries(
        spark, write_json(tmp_path / "a.json", queries), model_dir, str(tmp_path / "a")
    )
    clean_row, noisy_row, empty_row = collect_sorted_rows(labels_df)
    assert clean_row[1:] == noisy_row[1:] and (clean_row[1], empty_row[1]) == (2, 0)
    with pytest.raises(DataQualityError, match="occurs 2 times"):
        scoring.label_test_queries(
            spark,
            write_json(tmp_path / "b.json", queries * 2),
            model_dir,
            str(tmp_path / "b"),
        )


def test_second_upload_overwrites_first(spark, sample_dir, landing):
    row_counts = dict(
        collect_sorted_rows(
            profile_landing_tables(spark, landing).select("table_name", "row_count")
        )
    )
    assert (
        row_counts["browsing_train_raw"]
        == read_dataset(spark, sample_dir, "browsing_train").count()
    )
    assert (
        row_counts["sku_to_content_raw"]
        == read_dataset(spark, sample_dir, "sku_to_content").count()
    )


def test_reregisters_uploaded_tables_dropped_from_catalog(spark, landing):
    row_count = spark.table(landing.search).count()
    spark.sql(f"DROP TABLE {landing.search}")
    assert (
        spark.table(register_uploaded_tables(Schema(spark, "landing")).search).count()
        == row_count
    )
    with pytest.raises(FileNotFoundError, match="no table"):
        register_uploaded_tables(Schema(spark, "never_loaded"))


def test_rebuild_reflects_source_changes_and_respects_schema_overrides(spark, landing):
    spark.table(landing.browsing).limit(0).write.saveAsTable("landing.nothing")
    overrides = {"sessions": "gold"}
    models = build_models(spark, landing, "silver", model_schemas=overrides)
    assert not spark.table("silver.cart_sessions").isEmpty()
    assert (
        build_models(
            spark,
            landing._replace(browsing="landing.nothing"),
            "silver",
            model_schemas=overrides,
        )
        == models
    )
    assert spark.table("silver.cart_sessions").isEmpty()
    assert [table.name for table in spark.catalog.listTables("gold")] == ["sessions"]


def test_failed_quality_gate_saves_results_and_blocks_training_until_it_passes(
    spark, landing, export_dir, tmp_path
):
    suites_dir = tmp_path / "suites" / "warehouse"
    runs_dir = tmp_path / "runs"
    write_json(
        suites_dir / "content_flattened.json",
        [{"expectation": "column_exists", "column": "colour"}],
    )
    write_json(
        suites_dir / "session_stats.json",
        [{"expectation": "at_least", "column": "session_time", "min_value": 0}],
    )
    with pytest.raises(DataQualityError, match="colour"):
        run_warehouse_intent_flow(
            spark,
            landing,
            "gated",
            str(runs_dir),
            "run",
            suite_dir=str(suites_dir.parent),
        )
    validation_df = spark.read.parquet(
        str(runs_dir / "warehouse" / "run" / "validate" / "gate")
    )
    expected = [("colour", False, False), ("session_time", True, False)]
    assert_same_rows(
        validation_df.select("column_name", "success", "gate_open"), expected
    )
    assert "train" not in get_step_producers(spark, runs_dir, "run")

    result = run_warehouse_intent_flow(spark, landing, "gated", str(runs_dir), "run")
    assert not (runs_dir / "warehouse" / "run" / "sessions-2").exists()
    export_df = run_export_flow(
        spark, export_paths(export_dir)["browsing_train"], "shop", str(runs_dir), "run"
    )
    label_cols = ["session_id_hash", "y"]
    assert_same_rows(
        result.predictions.select(label_cols),
        export_df.filter("y IS NOT NULL").select(label_cols),
    )
    assert_same_rows(
        spark.table("shop.cart_sessions"), spark.table("gated.cart_sessions")
    )


def test_cli_prints_query_results(spark, sample_dir, capsys):
    cli.main(["query", "quality.action_rule_differences", sample_dir])
    assert "quickview" in capsys.readouterr().out


def test_run_datasets_compress_hex_hashes(spark, tmp_path):
    hashes_df = spark.range(5000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS session_id_hash"
    )
    step = Run(spark, str(tmp_path), "flow", "run").dataset(
        "step", "hashes", [], lambda: hashes_df
    )
    assert (
        sum(file.stat().st_size for file in Path(step.path).glob("*.parquet"))
        < 0.65 * 64 * 5000
    )
