"""File sources, sinks and helpers for running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from shoptrail.operators.batch_table import BatchTable
from shoptrail.sources import files
from shoptrail.sources.exports import STRICT_CSV_OPTIONS
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.scratch import unique_name

FILES_PER_BATCH = 1_000
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    dataset: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``dataset``."""
    return _build_stream_reader(spark, dataset, files_per_batch).parquet(input_dir)


def read_csv_stream(
    spark: SparkSession,
    input_dir: str,
    dataset: str,
    files_per_batch: int = FILES_PER_BATCH,
    multiline: bool = False,
) -> DataFrame:
    """Stream CSV exports from ``input_dir``, parsing them the same way as ``read_export``."""
    return (
        _build_stream_reader(spark, dataset, files_per_batch)
        .options(**STRICT_CSV_OPTIONS, multiLine=multiline)
        .csv(input_dir)
    )


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB so streaming state can exceed executor memory, unless a state store is already configured."""
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        for setting, value in ROCKSDB_STATE_SETTINGS.items():
            spark.conf.set(setting, value)


def write_parquet_stream(
    stream: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Return a stream writer that appends to a Parquet table. The sink's metadata log ensures exactly-once output."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    table: BatchTable,
) -> DataStreamWriter:
    """Return a stream writer that calls ``process_batch`` with each micro-batch and its ID.

    The last batch is replayed after a crash. The target ``table`` tracks batches by ID, so it is
    bound to this checkpoint.
    """
    spark = stream.sparkSession
    stream_id_path = files.join(checkpoint, "stream.json")
    if not files.exists(spark, stream_id_path):
        files.write_json(spark, stream_id_path, unique_name("stream"))
    table.claim(files.read_json(spark, stream_id_path))
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _build_stream_reader(
    spark: SparkSession, dataset: str, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(SCHEMAS[dataset]).option(
        "maxFilesPerTrigger", files_per_batch
    )
