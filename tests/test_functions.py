"""Tests for column expressions on typical values and edge cases."""

import hashlib
import math
import struct
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, expr

from shoptrail.functions import actions, arrays, chance, text, times, vectors
from tests.support import assert_same_rows, physical_plan, table

NAN = math.nan


def assert_maps(spark, input_type, column_fn, cases):
    """Assert that ``column_fn`` returns the expected value for each ``(input, expected)`` case."""
    input_df = table(
        spark,
        f"number int, value {input_type}",
        [(n, case[0]) for n, case in enumerate(cases)],
    )
    result_df = input_df.select("number", column_fn(col("value")).alias("result"))
    assert_same_rows(result_df, [(n, case[1]) for n, case in enumerate(cases)])


def test_parse_vector_preserves_element_positions(spark):
    cases = [
        ("[0.1, -8e-05]", [0.1, -8e-05]),
        (" [ 1 ,+2., .5E1 ] ", [1.0, 2.0, 5.0]),
        ("[0.1, ,0.3]", [0.1, NAN, 0.3]),
        ("[,]", [NAN, NAN]),
        ("[nan, n/a, inf, 1f, 0x1p3, 1 2]", [NAN] * 6),
        ("[]", []),
        ("[ ]", []),
        ("", []),
        (None, []),
    ]
    assert_maps(spark, "string", text.parse_vector, cases)


def test_parse_sku_list_keeps_blanks_and_duplicates(spark):
    cases = [
        ("['a', 'b']", ["a", "b"]),
        (" [ 'a' , , 'a',\"c\" ] ", ["a", "", "a", '"c"']),
        ("[ ]", []),
        (None, []),
    ]
    assert_maps(spark, "string", text.parse_sku_list, cases)


def test_round_to_integer_rounds_half_away_from_zero(spark):
    cases = [
        ("7.0", Decimal(7)),
        ("6.5", Decimal(7)),
        ("-2.5", Decimal(-3)),
        ("1e1", Decimal(10)),
    ]
    cases += [(value, None) for value in ("tier 7", "", "NaN", "1e99", "7,5", None)]
    assert_maps(
        spark, "string", lambda _: expr(text.round_to_integer_sql("value")), cases
    )


def test_epoch_unit_is_inferred_from_magnitude(spark):
    cases = [
        (1622855987, datetime(2021, 6, 5, 1, 19, 47)),
        (1547528580001, datetime(2019, 1, 15, 5, 3, 0, 1000)),
        (31_535_999_999, datetime(2969, 5, 2, 23, 59, 59)),
        (31_536_000_000, datetime(1971, 1, 1)),
        (-1, datetime(1969, 12, 31, 23, 59, 59)),
        (-(2**63), None),
        (None, None),
    ]
    assert_maps(spark, "bigint", times.epoch_to_timestamp, cases)


def test_dates_use_utc_day_boundaries(spark):
    cases = [
        (86_399_999, date(1970, 1, 1)),
        (86_400_000, date(1970, 1, 2)),
        (-1, date(1969, 12, 31)),
        (None, None),
    ]
    assert_maps(spark, "bigint", times.utc_date, cases)


def test_digest_hashes_little_endian_doubles(spark):
    input_vectors = [[0.1, -8e-05], [], [NAN, -0.0], [1.0] * 48]
    cases = [
        (vector, hashlib.sha256(struct.pack(f"<{len(vector)}d", *vector)).hexdigest())
        for vector in input_vectors
    ]
    assert_maps(spark, "array<double>", vectors.vector_digest, cases)


def test_constant_array_is_parsed_at_planning_time(spark):
    lookup_df = spark.range(3).select(
        arrays.constant_array([5, 6, 7], "int")[col("id").cast("int")]
    )
    assert "from_json" not in physical_plan(lookup_df.toDF("value"))
    assert_same_rows(lookup_df, [(5,), (6,), (7,)])


def test_pad_or_truncate_pads_right_and_truncates_left(spark):
    cases = [
        ([], [7, 7, 7]),
        ([1], [1, 7, 7]),
        ([1, 2, 3], [1, 2, 3]),
        ([1, 2, 3, 4, 5], [3, 4, 5]),
    ]
    assert_maps(
        spark, "array<int>", lambda values: arrays.pad_or_truncate(values, 3, 7), cases
    )


def test_request_codes_preserve_positions_of_unknown_tokens(spark):
    cases = [
        ("view, detail,\tadd\n", [0, 6, 5, 2, 1]),
        ("start,pageview,purchase,remove,end", [0, 0, 6, 4, 3, 1, 1]),
        ("ADD,,", [0, 7, 7, 7, 1]),
        (" ", [0, 7, 1]),
        ("", [0, 1]),
        (None, [0, 1]),
    ]
    assert_maps(spark, "string", actions.request_codes, cases)


def test_one_hot_encodes_padding_as_zeros(spark):
    expected = [[1, 0, 0, 0, 0, 0, 0], [0, 0, 0, 0, 0, 0, 1], [0] * 7]
    assert_maps(spark, "array<int>", actions.one_hot, [([0, 6, 7], expected)])


def test_sampling_is_uniform_and_without_replacement(spark):
    samples = [
        row[0]
        for row in spark.range(3000)
        .select(chance.sample_without_replacement(30, 10, 1, "id"))
        .collect()
    ]
    counts = Counter(value for sample in samples for value in sample)
    assert all(len(set(sample)) == 10 for sample in samples)
    assert sorted(counts) == list(range(1, 31))
    assert all(abs(count - 1000) < 110 for count in counts.values())


def test_sampling_returns_entire_population_when_smaller_than_sample_size(spark):
    small_sample, empty_sample = (
        spark.range(1)
        .select(
            *(chance.sample_without_replacement(size, 10, 1, "id") for size in (3, 0))
        )
        .first()
    )
    assert (sorted(small_sample), empty_sample) == ([1, 2, 3], [])
