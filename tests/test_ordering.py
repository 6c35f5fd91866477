"""Tests for global row numbering, dataset splits and skew-aware joins."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, spark_partition_id, when

from shoptrail.operators import numbering, skew, splits
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("as_if_huge")


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def sessions(spark, start_times):
    return table(
        spark,
        "session_id_hash string, start_ms bigint",
        [(f"s{n:04}", ms) for n, ms in enumerate(start_times)],
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    values = random.Random(1).choices(range(50), k=500)
    numbered = numbering.number_rows(
        table(spark, "value int", zip(values)), [desc("value")]
    )
    assert numbered.size == 500
    assert_same_rows(
        numbered.rows,
        [(value, n) for n, value in enumerate(sorted(values, reverse=True), 1)],
    )


def test_duplicate_sort_keys_are_spread_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        (col("id") % 1).alias("value")
    )
    assert (
        largest_partition_share(
            numbering.number_rows(duplicates_df, [asc("value")]).rows
        )
        < 0.5
    )


@pytest.mark.parametrize(
    ("cap", "margin"), [(7, 1.2), (2500, 1.2), (2500, 0.5), (9000, 1.2)]
)
def test_first_rows_is_exact_regardless_of_sampled_bound(
    spark, monkeypatch, cap, margin
):
    monkeypatch.setattr(numbering, "BOUND_MARGIN", margin)
    choice = random.Random(2).choice
    rows = [(choice([None, *range(300)]), choice([None, 1, 2])) for _ in range(6000)]
    sorted_rows = sorted(
        rows, key=lambda row: [math.inf if value is None else value for value in row]
    )
    result = numbering.first_rows(table(spark, "a int, b int", rows), ["a", "b"], cap)
    assert_same_rows(result, [(n, *row) for n, row in enumerate(sorted_rows[:cap], 1)])


def test_chronological_split_breaks_ties_by_session_id(spark):
    expected = [
        (f"s{n:04}", 9, n + 1, "train" if n < 19 else "valid") for n in range(20)
    ]
    assert_same_rows(splits.chronological_split(sessions(spark, [9] * 20)), expected)


def test_positional_split_assigns_one_extra_session_to_train(spark):
    expected = [
        (f"s{n:04}", -n, 9 - n, "test" if n == 0 else "train") for n in range(10)
    ]
    assert_same_rows(
        splits.positional_split(sessions(spark, range(0, -10, -1))), expected
    )


def test_random_split_matches_ratio_and_is_stable_as_data_grows(spark):
    small_split, large_split = (
        collect_sorted_rows(splits.random_split(sessions(spark, range(size))))
        for size in (500, 4000)
    )
    assert small_split == large_split[:500]
    assert abs(
        sum(split == "test" for *_, split in large_split) - 1000
    ) <= 2 * math.sqrt(4000)
    assert small_split != collect_sorted_rows(
        splits.random_split(sessions(spark, range(500)), seed=1)
    )


def test_time_cutoff_keeps_equal_start_times_in_same_split(spark):
    result = collect_sorted_rows(
        splits.time_cutoff_split(sessions(spark, [n // 7 for n in range(3000)]))
    )
    (cutoff,) = {cutoff for _, _, cutoff, _ in result}
    assert all((split == "train") == (start <= cutoff) for _, start, _, split in result)
    assert 7 * cutoff <= 0.951 * 3000 and 7 * (cutoff + 1) >= 0.949 * 3000


@pytest.mark.parametrize(
    ("how", "most_listed"), [("inner", 1000), ("left", 1000), ("left", 0)]
)
def test_large_lookup_join_salts_hot_keys(spark, monkeypatch, how, most_listed):
    monkeypatch.setattr(skew, "MOST_LISTED_KEYS", most_listed)
    join_key = when(col("id") % 10 < 8, 3).when(col("id") % 10 == 8, col("id"))
    skewed_df = spark.range(4000, numPartitions=8).select("id", join_key.alias("key"))
    lookup_df = spark.range(2000).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    joined_df = skew.Lookup(lookup_df, "key").join(skewed_df, how)
    # Only the hot key table, if one is used, is small enough to broadcast.
    assert "SortMergeJoin" in physical_plan(joined_df) and (
        "Broadcast" in physical_plan(joined_df)
    ) == (most_listed == 0)
    assert largest_partition_share(joined_df) < 0.8
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "shape",
    [
        "text",
        "binary(text)",
        "array(text, NULL)",
        "array(struct(text))",
        "map(1, text)",
    ],
)
def test_lookup_size_estimate_includes_variable_length_and_nested_values(spark, shape):
    for text, should_fit in [(None, True), ("short", True), ("long" * 1000, False)]:
        lookup_df = table(spark, "key int, text string", [(1, text)]).selectExpr(
            "key", f"{shape} AS value"
        )
        assert skew.Lookup(lookup_df, "key").fits_in_memory == should_fit


def test_all_hot_keys_are_flagged_regardless_of_key_count(spark):
    df = spark.range(130_000).selectExpr("IF(id < 120000, id % 4000, id) AS key")
    flagged_df = skew.detect_hot_keys(df, col("key")).mark(df, col("key"))
    counts_df = flagged_df.groupBy("_heavy").agg(count("*"), F.max("key"))
    assert_same_rows(counts_df, [(True, 120_000, 3999), (False, 10_000, 129_999)])


def test_highly_compressed_large_input_is_not_treated_as_small(spark, tmp_path):
    spark.conf.unset("spark.shoptrail.smallInputBytes")
    for num_rows in (1000, 2_000_000):
        spark.range(num_rows).select(lit("same").alias("event")).write.parquet(
            str(tmp_path / str(num_rows))
        )
        assert skew.is_small_input(
            spark.read.parquet(str(tmp_path / str(num_rows)))
        ) == (num_rows == 1000)
