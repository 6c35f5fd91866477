"""Ingest the CSV and JSON files exported by a shop."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files
from shoptrail.sources.datasets import write_dataset
from shoptrail.sources.multiline import read_multiline_csv
from shoptrail.sources.schemas import EXPORT_NAMES, SCHEMAS

# RFC 4180 with a header row: quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail fast on a header mismatch or malformed record instead of producing nulls.
STRICT_CSV_OPTIONS = {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": False}


def export_paths(export_dir: str) -> dict[str, str]:
    """Return the default paths of the three CSV exports: ``<export_dir>/<name>.csv``, a file or a directory."""
    return {name: files.join(export_dir, f"{name}.csv") for name in EXPORT_NAMES}


def read_export(
    spark: SparkSession, path: str, name: str, multiline: bool = False
) -> DataFrame:
    """Read the CSV export ``name`` with its declared schema. Empty fields are read as null.

    Set ``multiline`` if values can contain line breaks. Large files are then pre-scanned to find
    records that cross input split boundaries.
    """
    if multiline:
        return read_multiline_csv(spark, path, SCHEMAS[name], STRICT_CSV_OPTIONS)
    return spark.read.schema(SCHEMAS[name]).options(**STRICT_CSV_OPTIONS).csv(path)


def convert_exports(
    spark: SparkSession,
    paths: Mapping[str, str],
    target_dir: str,
    partition_by: Mapping[str, Sequence[str]] | None = None,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Convert CSV exports, keyed by name, to the Parquet datasets that the model flows read.

    Duplicate rows are preserved, and a rerun overwrites the output. Returns the written datasets.
    """
    datasets = {}
    for name, path in paths.items():
        df = read_export(spark, path, name, multiline)
        datasets[name] = write_dataset(
            df, target_dir, name, (partition_by or {}).get(name, ())
        )
    return datasets


def read_test_queries(spark: SparkSession, path: str) -> DataFrame:
    """Read partial sessions from JSON files that each contain one array of test queries."""
    return spark.read.schema(SCHEMAS["intent_test_queries"]).json(
        path, multiLine=True, mode="FAILFAST"
    )
