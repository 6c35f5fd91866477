"""Persist intermediate results to the cluster's shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Each task holds one row group in memory while reading or writing a Parquet table.
ROW_GROUP_BYTES = 16 * 2**20


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder,
    which goes when the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or urlparse(configured_dir).path.rstrip("/") + "/" in current_dir
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for a directory, run or schema."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's checkpoint directory."""
    return files.join(get_app_checkpoint_dir(spark), unique_name(prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_app_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(
    rows: DataFrame,
    folder: str | None = None,
    options: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Write ``rows`` to a new Parquet table in ``folder`` (default: the checkpoint directory) and read it back.

    Prefer this to a checkpoint for large results: they are computed once, compressed, and support
    column pruning. Upstream shuffle files are cleaned up because they are no longer needed.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = files.join(folder or get_app_checkpoint_dir(spark), unique_name("table"))
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES).options(
            **options or {}
        )
        writer.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory for one step's intermediate tables and delete it on exit."""
    scratch_dir = new_scratch_path(spark, "workspace")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()
