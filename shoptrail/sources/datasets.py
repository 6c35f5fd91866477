"""Read and write Parquet datasets stored at ``<base_dir>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, inline, lit, md5, when

from shoptrail.functions.arrays import constant_array
from shoptrail.sources import files
from shoptrail.sources.schemas import SCHEMAS

PARTITION_COLUMN_SUFFIX = "_folder"
# Partition values that are safe on any file system and cannot collide with a hashed value or Spark's null marker.
SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,79}\z"


def dataset_path(base_dir: str, name: str) -> str:
    """Return the path of dataset ``name`` under ``base_dir``."""
    return files.join(base_dir, f"{name}.parquet")


def read_dataset(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input dataset with its declared schema, dropping any derived partition columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(dataset_path(base_dir, name))
    partition_columns = [
        column for column in df.columns if column.endswith(PARTITION_COLUMN_SUFFIX)
    ]
    return df.drop(*partition_columns) if partition_columns else df


def write_dataset(
    df: DataFrame,
    base_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    keep_other_folders: bool = False,
) -> DataFrame:
    """Overwrite dataset ``name`` with ``df`` and return the dataset read back from storage.

    ``partition_by`` lists the partition columns, and ``keep_other_folders`` enables dynamic partition
    overwrite. Not every string is a valid directory name, so a string column stays in the data files
    and a derived ``<column>_folder`` column is used for partitioning. Rows are rebalanced first, so
    that a small partition produces one file and a skewed partition is split across many tasks.
    """
    path = dataset_path(base_dir, name)
    dtypes = dict(df.dtypes)
    partition_keys = {
        column + PARTITION_COLUMN_SUFFIX * (dtypes[column] == "string"): column
        for column in partition_by
    }
    output_df = df.withColumns(
        {
            key: _safe_partition_value(column)
            for key, column in partition_keys.items()
            if key != column
        }
    )
    writer = (
        (output_df.hint("rebalance", *partition_keys) if partition_keys else output_df)
        .write.mode("overwrite")
        .partitionBy(*partition_keys)
    )
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
    ).parquet(path)
    return (
        df.sparkSession.read.schema(output_df.schema).parquet(path).select(*df.columns)
    )


def from_records(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of records, such as per-epoch or per-step results."""
    df = spark.range(1, numPartitions=1).select(
        inline(constant_array(records, f"struct<{schema}>"))
    )
    return df.limit(len(records))


def _safe_partition_value(column: str) -> Column:
    value = col(column)
    return when(value.rlike(SAFE_NAME_PATTERN), value).otherwise(
        concat(lit("_"), md5(value))
    )
