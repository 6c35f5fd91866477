"""Data skew handling: hot key detection, repartitioning and salted joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shoptrail.sources.scratch import materialize

# Thresholds for choosing an execution plan. Override each per Spark session with spark.shoptrail.<name>.
DEFAULT_LIMITS = {
    # Maximum size of a broadcast, or of the catalogue data held by one task.
    "broadcastBytes": 128 * 2**20,
    # Hot key detection is skipped for inputs within both of these limits.
    "smallInputBytes": 16 * 2**20,
    "smallInputRows": 500_000,
    # Approximate row count at which a key is considered hot and spread across tasks.
    "heavyKeyRows": 200_000,
    # Target rows per task when sorting or aggregating wide rows, such as events.
    "taskRows": 200_000,
    # Up to this many products, brute-force scoring is cheaper than pruning candidates.
    "unprunedProducts": 8_192,
}

# Spark packs at least 4 MB of files into a split, so below this size per core half the cores are idle.
BUSY_CORE_BYTES = 2 * 2**20
LEAST_TASK_BYTES = 128 * 2**10

# Per-row overhead in a broadcast hash table: slot, key and header.
ROW_OVERHEAD_BYTES = 64
# Broadcast a subset of a table only if it avoids a shuffle for more than this fraction of input rows.
LEAST_SERVED_SHARE = 1 / 3

# Up to this many hot keys are inlined in the plan as literals; larger sets are joined as a table.
MOST_LISTED_KEYS = 1_000
SAMPLED_PER_HEAVY_KEY = 100


def limit(spark: SparkSession, name: str) -> int:
    """Read a threshold from the Spark session config, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(f"spark.shoptrail.{name}", str(DEFAULT_LIMITS[name])))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``broadcastBytes``, capped at a fraction of the driver heap, where broadcasts are built."""
    return min(
        limit(spark, "broadcastBytes"),
        spark._jvm.Runtime.getRuntime().maxMemory() // 16,
    )


def get_target_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from its compressed size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are too small for skew to matter, or False if their size is unknown.

    Duplicate rows compress to almost nothing, so sources under the byte limit also get a row count check.
    """
    if _estimate_source_bytes(df) > limit(df.sparkSession, "smallInputBytes"):
        return False
    return _count_source_rows(df) <= limit(df.sparkSession, "smallInputRows")


def repartition_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Repartition ``df`` by ``key``, scaling the partition count with the source row count.

    Spark would size partitions by compressed bytes, which are a poor estimate of memory usage.
    """
    if is_small_input(df):
        return df.repartition(key)
    min_partitions = math.ceil(
        _count_source_rows(df) / limit(df.sparkSession, "taskRows")
    )
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, min_partitions), key
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to use all cores for expensive per-row work."""
    source_bytes = _estimate_source_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, source_bytes // LEAST_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and source_bytes < num_cores * BUSY_CORE_BYTES
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, held inline in ``listed`` if there are few, otherwise in a lookup ``table``."""

    listed: Sequence[int] = ()
    table: "Lookup | None" = None

    def __bool__(self) -> bool:
        return bool(self.listed or self.table)

    def mark(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Add a boolean ``_heavy`` column that flags rows with a hot key."""
        if self.table is None:
            return df.withColumn("_heavy", key_hash.isin(*self.listed))
        # Broadcast the hot key table if it fits; otherwise salt every key by input partition.
        joined_df = self.table.salted_join(df.withColumn("_hash", key_hash), "left")
        return joined_df.withColumn("_heavy", col("_sampled").isNotNull()).drop(
            "_hash", "_sampled"
        )


def detect_hot_keys(df: DataFrame, key_hash: Column) -> HotKeys:
    """Detect hot values of ``key_hash`` by sampling ``df``.

    The result affects only the execution plan, never the output rows. Small inputs are not sampled.
    """
    if is_small_input(df):
        return HotKeys()
    min_rows = limit(df.sparkSession, "heavyKeyRows")
    fraction = min(1.0, SAMPLED_PER_HEAVY_KEY / min_rows)
    counts = (
        df.select(key_hash.alias("_hash"))
        .sample(fraction, seed=0)
        .groupBy("_hash")
        .count()
    )
    hot_keys_df = materialize(
        counts.filter(col("count") >= min_rows * fraction).withColumnRenamed(
            "count", "_sampled"
        )
    )
    hashes = [row["_hash"] for row in hot_keys_df.take(MOST_LISTED_KEYS + 1)]
    return (
        HotKeys(hashes)
        if len(hashes) <= MOST_LISTED_KEYS
        else HotKeys(table=Lookup(hot_keys_df, "_hash"))
    )


class Lookup:
    """A materialized lookup table with few rows per key, whose size is measured once to choose a safe join strategy."""

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        row_bytes = ROW_OVERHEAD_BYTES + _estimate_value_bytes(
            struct(*table.columns), table.schema
        )
        self.size, self.bytes = table.agg(
            count("*"), coalesce(F.sum(row_bytes), lit(0))
        ).first()
        self.fits_in_memory = self.bytes <= get_broadcast_threshold(table.sparkSession)

    def heavy_in(self, df: DataFrame) -> HotKeys:
        """Return the hot keys that need salting in a join with ``df``."""
        return (
            HotKeys()
            if self.fits_in_memory
            else detect_hot_keys(df, xxhash64(self.key))
        )

    def most_used(self, df: DataFrame) -> DataFrame | None:
        """Return the lookup rows for the most frequent keys in ``df``, up to about half the broadcast threshold.

        Return None if that subset would match too few rows to justify a separate join.
        """
        key_counts = materialize(
            df.dropna(subset=self.key).groupBy(self.key).agg(count("*").alias("_uses"))
        )
        histogram = sorted(key_counts.groupBy("_uses").count().collect(), reverse=True)
        key_budget = (
            get_broadcast_threshold(df.sparkSession) * self.size // (2 * self.bytes)
        )
        min_frequency = None
        covered_rows = 0
        for frequency, num_keys in histogram:
            if frequency == 1 or (key_budget := key_budget - num_keys) < 0:
                break
            min_frequency = frequency
            covered_rows = covered_rows + frequency * num_keys
        if covered_rows <= LEAST_SERVED_SHARE * sum(
            frequency * num_keys for frequency, num_keys in histogram
        ):
            return None
        return self.table.join(
            broadcast(key_counts.filter(col("_uses") >= min_frequency)),
            self.key,
            "left_semi",
        )

    def join(
        self, df: DataFrame, how: str = "inner", heavy: HotKeys | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table, broadcasting the table if it fits and salting hot keys otherwise.

        Pass ``heavy`` from an earlier ``heavy_in`` call to avoid scanning ``df`` for hot keys again.
        """
        return self.salted_join(df, how, self.heavy_in(df) if heavy is None else heavy)

    def salted_join(
        self, df: DataFrame, how: str, keys_to_salt: HotKeys | None = None
    ) -> DataFrame:
        """Like ``join``, but salt only ``keys_to_salt``, or all keys if it is None.

        The salt is derived from the input partition ID, so a retried task routes each row the same way.
        """
        if self.fits_in_memory:
            return df.join(broadcast(self.table), self.key, how)

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            flagged_df = (
                keys_to_salt.mark(side_df, xxhash64(self.key))
                if keys_to_salt
                else side_df.withColumn("_heavy", lit(keys_to_salt is None))
            )
            return flagged_df.withColumn(
                "_salt",
                when(
                    col("_heavy"), get_target_task_count(side_df.sparkSession)
                ).otherwise(1),
            )

        replicated_df = with_salt_count(self.table).withColumn(
            "_salt", explode(sequence(lit(0), col("_salt") - 1))
        )
        salted_df = with_salt_count(df).withColumn(
            "_salt", spark_partition_id() % col("_salt")
        )
        return (
            salted_df.drop("_heavy")
            .join(replicated_df.drop("_heavy").hint("merge"), [self.key, "_salt"], how)
            .drop("_salt")
        )


def join_lookup_table(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially large or skewed ``df`` to a derived table with one row per key.

    The join is null-safe because nullable keys are compared as structs.
    """
    is_simple_key = len(key) == 1 and not df.schema[key[0]].nullable
    join_key = col(key[0]) if is_simple_key else struct(*key)
    df = df.withColumn("_key", join_key)
    table = table.withColumn("_key", join_key).drop(*key)
    if is_small_input(df):
        return df.join(table, "_key", how).drop("_key")
    return Lookup(materialize(table), "_key").join(df, how).drop("_key")


def _get_leaf_relations(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df``. Spark's output estimate would multiply at each join."""
    return sum(int(source.stats().sizeInBytes()) for source in _get_leaf_relations(df))


def _count_source_rows(df: DataFrame) -> int:
    """Count the rows in the sources of ``df``, using one stage per source and reading no columns."""
    spark = df.sparkSession
    to_dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows
    tables = (
        DataFrame(to_dataset(spark._jsparkSession, source), spark).select()
        for source in _get_leaf_relations(df)
    )
    return sum(table._jdf.queryExecution().toRdd().count() for table in tables)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value, including nested data."""
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 8 + 8 * coalesce(array_size(value), lit(0))
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return 8 + coalesce(total, lit(0))
    return lit(8)
