"""Tests for reading large CSV files with multiline values. All records, including malformed ones, are synthetic."""

import csv
import io

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.plans.warehouse import upload_exports
from shoptrail.sources import multiline
from shoptrail.sources.exports import STRICT_CSV_OPTIONS, read_export
from shoptrail.sources.schemas import EXPORT_NAMES, SCHEMAS
from tests.support import assert_same_rows, collect_sorted_rows, table

EXPORT_NAME = "browsing_train"
TEXTS = [
    "plain",
    "a\nb",
    '"\n"',
    "\n\n",
    ' é,"x" ',
    "",
    "a\r\nb",
    "a\rb",
    "s,e,a,sku,1,url\n" * 200,
    "#\\",
]
ROWS = [
    (f"s{n}", TEXTS[n % 10], "detail", TEXTS[n // 10], n, "url") for n in range(100)
]
ROWS += [(f"t{n}", "pageview", "", "", n, "url") for n in range(400)] * 2


@pytest.fixture
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(multiline, "LARGEST_UNSPLIT_BYTES", 2_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_csv(spark, path, rows, name=EXPORT_NAME, ending="\n", tail=""):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(
        [table(spark, name, []).columns, *rows]
    )
    path.write_text(buffer.getvalue() + tail, newline="")
    return str(path)


def read_with_native_reader(spark, path):
    return (
        spark.read.schema(SCHEMAS[EXPORT_NAME])
        .options(**STRICT_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_file_is_read_in_parallel_and_matches_native_reader(
    spark, small_splits, tmp_path, ending
):
    path = write_csv(
        spark,
        tmp_path / "export.csv",
        ROWS,
        ending=ending,
        tail=ending + '"",,,,,"no\nending"',
    )
    rows = (
        read_export(spark, path, EXPORT_NAME, multiline=True)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row[:-1] for row in rows), key=repr) == sorted(
        map(tuple, read_with_native_reader(spark, path).collect()), key=repr
    )
    assert len(rows) == len(ROWS) + 1 and len({row.task for row in rows}) > 5


def test_small_files_and_files_with_unescaped_quotes_match_native_reader(
    spark, small_splits, tmp_path
):
    (partition_dir := tmp_path / "day=1").mkdir()
    write_csv(spark, partition_dir / "small.csv", ROWS[:5])
    write_csv(spark, partition_dir / "large.csv", ROWS[:20])
    write_csv(
        spark,
        partition_dir / "stray quote.csv",
        ROWS[:20],
        tail='s,27" screen,,,1,url\ns,,,,2,url\n',
    )
    df = read_export(spark, str(tmp_path), EXPORT_NAME, multiline=True)
    assert_same_rows(
        df, collect_sorted_rows(read_with_native_reader(spark, str(tmp_path)))
    )


@pytest.mark.parametrize(
    "damage", [{"tail": "s,e,a,sku,no number,url\n"}, {"name": "search_train"}]
)
def test_large_file_read_fails_on_malformed_record_or_header_mismatch(
    spark, small_splits, tmp_path, damage
):
    df = read_export(
        spark,
        write_csv(spark, tmp_path / "export.csv", ROWS[:20], **damage),
        EXPORT_NAME,
        multiline=True,
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING|FAILED_READ_FILE"):
        df.collect()


def test_large_export_is_ingested_in_parallel(spark, small_splits, tmp_path):
    for name in EXPORT_NAMES:
        write_csv(
            spark,
            tmp_path / f"{name}.csv",
            ROWS[90:] if name == EXPORT_NAME else [],
            name,
        )
    tables = upload_exports(
        spark,
        str(tmp_path),
        "split_export",
        warehouse_dir=str(tmp_path / "w"),
        multiline=True,
    )
    landing_df = spark.table(tables[0])
    assert landing_df.count() == len(ROWS[90:]) and len(landing_df.inputFiles()) > 5
