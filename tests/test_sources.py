"""Tests for file I/O, datasets, catalog tables and incrementally updated batch tables."""

import csv
import json
from types import SimpleNamespace

import pytest

from shoptrail import cli
from shoptrail.operators.batch_table import BatchTable
from shoptrail.sources import files, scratch
from shoptrail.sources.catalog import Schema
from shoptrail.sources.datasets import read_dataset, write_dataset
from shoptrail.sources.exports import convert_exports, read_export, read_test_queries
from shoptrail.sources.schemas import EXPORT_NAMES
from tests.support import assert_same_rows, at, make_browsing_row, table

CATALOGUE_HEADER = [
    "product_sku_hash",
    "description_vector",
    "image_vector",
    "price_bucket",
]
KEY_VALUE_SCHEMA = "key string, value int"


def write_csv(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_conversion_preserves_values_and_overwrites_on_rerun(
    spark, tmp_path, multiline
):
    values = [
        'say "hi"',
        '"',
        " padded ",
        "a,b",
        "back\\slash\\",
        "#no comment",
        "ミ😀",
        "NULL",
        " ",
    ]
    rows = [
        (value, value, None, value) for value in values + ["two\nlines"] * multiline
    ] * 2
    paths = {
        "sku_to_content": write_csv(
            tmp_path / "export.csv", [CATALOGUE_HEADER, *rows, [""] * 4]
        )
    }
    for _ in range(2):
        convert_exports(spark, paths, str(tmp_path), multiline=multiline)
    assert_same_rows(
        read_dataset(spark, str(tmp_path), "sku_to_content"), [*rows, [None] * 4]
    )


@pytest.mark.parametrize(
    "lines",
    [[CATALOGUE_HEADER[::-1], "abcd"], [CATALOGUE_HEADER, "ab"]],
    ids=["wrong header", "short record"],
)
def test_malformed_export_is_rejected(spark, tmp_path, lines):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_export(
            spark, write_csv(tmp_path / "export.csv", lines), "sku_to_content"
        ).collect()


def test_read_test_queries_parses_json_arrays(spark, tmp_path):
    queries = [
        {"query_id": 1, "query_events": [{"event_type": "search"}]},
        {"query_id": 2},
    ]
    (tmp_path / "a.json").write_text(json.dumps(queries, indent=2))
    (tmp_path / "b.json").write_text("[]")
    assert_same_rows(
        read_test_queries(spark, str(tmp_path)),
        [(1, [("search", None, None, None)]), (2, None)],
    )


def test_arbitrary_string_partition_values_round_trip(spark, tmp_path):
    keys = [
        "Pageview",
        "pageview",
        "007",
        "a/b=é %",
        "",
        None,
        "__HIVE_DEFAULT_PARTITION__",
        "http://x/?" * 200,
        "a\n",
    ]
    rows = [(key, value) for value, key in enumerate(keys)]
    write_dataset(
        table(spark, KEY_VALUE_SCHEMA, [("earlier", 0)]),
        str(tmp_path),
        "events",
        ["key"],
    )
    assert_same_rows(
        write_dataset(
            table(spark, KEY_VALUE_SCHEMA, rows), str(tmp_path), "events", ["key"]
        ),
        rows,
    )
    assert (tmp_path / "events.parquet" / "key_folder=007").is_dir()
    assert len(list((tmp_path / "events.parquet").glob("key_folder=*"))) == len(keys)


def test_cli_convert_writes_partitioned_output(spark, tmp_path):
    events = [make_browsing_row("s", 1, "view"), make_browsing_row("s", 2, "add")]
    for name in EXPORT_NAMES:
        write_csv(
            tmp_path / f"{name}.csv",
            [table(spark, name, []).columns, *events * (name == "browsing_train")],
        )
    command = ["convert", str(tmp_path), str(tmp_path / "data"), "--partition-by"]
    cli.main([*command, "browsing_train.event_type"])
    assert (
        tmp_path / "data" / "browsing_train.parquet" / "event_type_folder=pageview"
    ).is_dir()
    assert_same_rows(
        read_dataset(spark, str(tmp_path / "data"), "browsing_train"), events
    )
    with pytest.raises(SystemExit, match="<dataset>.<column>"):
        cli.main([*command, "event_type"])


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_unsafe_path_component_is_rejected(name):
    with pytest.raises(ValueError, match="cannot be used"):
        files.join("/data", name)


def test_blank_schema_name_is_rejected(spark):
    with pytest.raises(ValueError, match="must not be empty"):
        Schema(spark, "  ")


def test_attach_table_does_not_drop_managed_table(spark, tmp_path):
    schema = Schema(spark, "owners")
    table(spark, KEY_VALUE_SCHEMA, [("a", 1)]).write.saveAsTable("owners.kept")
    with pytest.raises(ValueError, match="lose data"):
        schema.attach_table("kept", str(tmp_path), KEY_VALUE_SCHEMA)
    assert_same_rows(spark.table("owners.kept"), [("a", 1)])


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "anything"
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_app_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_batch_commits_are_idempotent_and_survive_compaction(spark, tmp_path):
    batch_table = BatchTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2
    )
    assert batch_table.read().isEmpty()
    batch_table.commit(
        "day 1/a", table(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, 1), ("b", 1)])
    )
    batch_table.commit("day 1/a", table(spark, KEY_VALUE_SCHEMA, [("again", 1)]))
    for value in (2, 3, 4):
        update_df = table(spark, KEY_VALUE_SCHEMA, [(None, value)])
        batch_table.commit(value, update_df, retired=update_df)
        assert_same_rows(batch_table.read(), [("a", 1), (None, value), ("b", 1)])
    assert batch_table.batch_ids() == ["day 1/a", "2", "3", "4"]
    assert not any(
        "day" in path
        for path in batch_table.matching(update_df.select("key"), ["key"]).inputFiles()
    )
    assert any("day" in path for path in batch_table.read().inputFiles())


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    batch_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    batch_table.commit(0, table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    update_df = table(spark, KEY_VALUE_SCHEMA, [("a", 2)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        batch_table.commit(1, update_df, retired=update_df)
    assert_same_rows(batch_table.read(), [("a", 1)])
    batch_table.commit(1, update_df, retired=update_df)
    assert_same_rows(batch_table.read(), [("a", 2)])


def test_batch_with_late_row_reads_only_affected_date_partitions(spark, tmp_path):
    batch_table = BatchTable(
        spark, str(tmp_path), "time timestamp", ["time"], time="time"
    )
    rows = [(at(hours * 3600),) for hours in range(0, 480, 6)]
    batch_table.commit(0, table(spark, "time timestamp", rows))
    matched_df = batch_table.matching(
        table(spark, "time timestamp", [rows[1], rows[-1], rows[-1]]), ["time"]
    )
    assert (
        len(matched_df.inputFiles()) == 2 and len(batch_table.read().inputFiles()) == 20
    )
    assert_same_rows(matched_df, [rows[1], rows[-1]])
