"""Shuffle integer records, as typed Spark rows, to explicitly assigned shards.

Within a task, records are stored as int64 matrices with one row per field.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.llm.ragged import run_offsets, to_lists

BATCH_ROWS = 2**16

# Called with a shard ID and an iterator over that shard's record batches.
ShardHandler = Callable[[int, Iterator[np.ndarray]], Iterable[pa.RecordBatch]]


def row_schema(fields: Sequence[str]) -> str:
    """Return the DDL schema of the batches produced by ``to_rows``."""
    return ", ".join(["shard int", *(f"{field} bigint" for field in fields)])


def to_rows(
    records: np.ndarray, shard_ids: np.ndarray, fields: Sequence[str]
) -> list[pa.RecordBatch]:
    """Convert records to Arrow batches with one row per record: the shard ID followed by the fields."""
    return pa.table(
        [shard_ids.astype(np.int32), *records], ["shard", *fields]
    ).to_batches(BATCH_ROWS)


def to_list_rows(
    records: np.ndarray, shard_ids: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    """Collapse consecutive records into one row when they match on all non-list fields of ``schema``."""
    columns = list(zip([shard_ids, *records], schema.types, strict=True))
    offsets = run_offsets(
        *(values for values, data_type in columns if not pa.types.is_list(data_type))
    )

    def build_column(values: np.ndarray, data_type: pa.DataType) -> pa.Array:
        if pa.types.is_list(data_type):
            return to_lists(pa.array(values, data_type.value_type), offsets)
        return pa.array(values[offsets[:-1]], data_type)

    return pa.record_batch(
        [build_column(values, data_type) for values, data_type in columns], schema
    )


def map_shards(
    rows: DataFrame,
    shard_count: int,
    receive: ShardHandler,
    schema: str,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Repartition to one partition per shard and apply ``receive`` to each, including empty shards.

    For rows without list columns, ``summed`` names trailing columns to sum, grouping by all the others.
    The shard is one of the grouping keys, so the aggregation needs no additional shuffle.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        yield from receive(
            shard_id,
            chain(
                [empty_records],
                (_batch_to_records(batch, shard_id) for batch in batches),
            ),
        )

    empty_records = np.zeros((len(rows.columns) - 1, 0), np.int64)
    all_shards = rows.sparkSession.range(shard_count, numPartitions=1).select(
        col("id").cast("int").alias("shard")
    )
    partitioned = rows.unionByName(
        all_shards, allowMissingColumns=True
    ).repartitionById(shard_count, "shard")
    if summed:
        partitioned = partitioned.groupBy(rows.columns[: -len(summed)]).sum(*summed)
    return partitioned.mapInArrow(process_partition, schema)


def _batch_to_records(batch: pa.RecordBatch, shard_id: int) -> np.ndarray:
    shard_ids, *fields = batch.drop_null().columns
    if (shard_ids.to_numpy() != shard_id).any():
        raise RuntimeError(f"Partition {shard_id} holds rows of another shard")
    if list_fields := [field for field in fields if pa.types.is_list(field.type)]:
        parent_indices = list_fields[0].value_parent_indices()
        fields = [
            (
                field.flatten()
                if pa.types.is_list(field.type)
                else field.take(parent_indices)
            )
            for field in fields
        ]
    return np.stack([field.to_numpy() for field in fields])
