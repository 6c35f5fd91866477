"""Global sorting and row numbering without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from shoptrail.functions.arrays import constant_array
from shoptrail.operators.skew import is_small_input, get_target_task_count
from shoptrail.sources.scratch import materialize

# Number of low bits in monotonically_increasing_id() that hold the row index within its partition.
PLACE_BITS = 33
# first_rows() chooses its sampling fraction to draw about this many of the requested rows.
BOUND_SAMPLE = 1_000
BOUND_MARGIN = 1.2


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    size: int


def sorted_ranges(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition ``rows`` by ``order`` and sort within each partition.

    The input partition ID breaks ties, so a heavily skewed sort key is spread over many partitions.
    Such partitions compress to almost nothing, so Spark may only coalesce partitions for small inputs.
    """
    partition_args = (
        [] if is_small_input(rows) else [get_target_task_count(rows.sparkSession)]
    )
    partitioned = rows.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *partition_args, *order, "_origin"
    )
    return partitioned.sortWithinPartitions(*order).drop("_origin")


def number_rows(
    rows: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers by adding each partition's offset to the row index within it.

    Range boundaries are sampled, so the partitions are checkpointed before they are counted. Large
    inputs are also checkpointed first, since sampling would otherwise compute them twice.
    """
    rows = rows if is_small_input(rows) else materialize(rows)
    sorted_df = materialize(
        sorted_ranges(rows, order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", PLACE_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    position = (
        constant_array(offsets, "bigint")[partition_id] + col("_id") % 2**PLACE_BITS
    )
    return NumberedRows(
        sorted_df.withColumn(name, position).drop("_id"), sum(sizes.values())
    )


def first_rows(rows: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``columns`` (ascending, nulls last) with a 1-based ``position``.

    An upper bound on the leading column is estimated from a sample, and only rows up to that bound
    are sorted. Falls back to a full sort if that yields too few rows.
    """
    order = [asc_nulls_last(column) for column in columns]
    upper_bound = _estimate_upper_bound(rows, columns[0], limit)
    numbered = (
        None
        if upper_bound is None
        else number_rows(rows.filter(col(columns[0]) <= upper_bound), order)
    )
    if numbered is None or numbered.size < limit:
        numbered = number_rows(rows, order)
    return numbered.rows.filter(col("position") <= limit).select(
        "position", *rows.columns
    )


def _estimate_upper_bound(rows: DataFrame, column: str, rank: int) -> object:
    """Return a value very likely to have at least ``rank`` rows at or below it, or None if the sample is too small."""
    target_count = int(BOUND_SAMPLE * BOUND_MARGIN)
    sample = (
        rows.select(column)
        .dropna()
        .sample(BOUND_SAMPLE / max(rank, BOUND_SAMPLE), seed=0)
    )
    sample_count, max_value = (
        sample.orderBy(column)
        .limit(target_count)
        .agg(count(column), F.max(column))
        .first()
    )
    return max_value if sample_count == target_count else None
