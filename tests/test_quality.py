"""Tests for expectation suites and data quality audits."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.operators.flatten import flatten_browsing
from shoptrail.quality import audits
from shoptrail.quality.expectations import (
    DataQualityError,
    run_suite,
    expectation,
    load_suite,
    expect_no_rows_where,
    require_success,
)
from shoptrail.quality.profiles import profile_columns
from shoptrail.quality.warehouse import NOT_NULL_COLUMNS
from shoptrail.queries import quality, warehouse
from tests.support import (
    assert_same_rows,
    make_landing_row,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture(scope="module")
def visits(spark):
    """Return a three-row session, a five-row session and one row with a null session."""
    return table(
        spark,
        "session string, size int",
        [("a", 1)] * 3 + [("b", 5)] * 5 + [(None, None)],
    )


def test_value_checks_ignore_nulls_and_missing_column_does_not_abort_suite(visits):
    suite = [
        {"expectation": "not_null", "column": "session"},
        {"expectation": "in_set", "column": "session", "values": ["a", "B"]},
        {"expectation": "at_least", "column": "size", "min_value": 1},
        {
            "expectation": "between",
            "column": "size",
            "max_value": 5,
            "strict_max": True,
        },
        {"expectation": "type_string", "column": "size"},
        {"expectation": "column_order", "columns": ["size", "session"]},
        {"expectation": "at_least", "column": "absent", "min_value": 0},
    ]
    expected = [
        ("not_null", "session", False, None, 9, 1),
        ("in_set", "session", False, None, 9, 5),
        ("at_least", "size", True, 1.0, 9, 0),
        ("between", "size", False, None, 9, 5),
        ("type_string", "size", False, None, 9, None),
        ("column_order", "*", False, None, 9, None),
        ("at_least", "absent", False, None, 9, None),
    ]
    assert_same_rows(run_suite(visits, suite), expected)
    with pytest.raises(DataQualityError, match=r"at_least\(absent\)"):
        require_success(run_suite(visits, suite))


@pytest.mark.parametrize(
    ("bounds", "success"),
    [
        ({"min_value": 4, "max_value": 10}, True),
        ({"min_value": 4, "strict_min": True}, False),
        ({"max_value": 3}, False),
        ({}, True),
    ],
)
def test_avg_session_length_supports_strict_and_optional_bounds(
    visits, bounds, success
):
    result = run_suite(
        visits, [{"expectation": "avg_session_length", "column": "session", **bounds}]
    ).first()
    assert (result.observed, result.success) == (4.0, success)


def test_suite_scans_table_once(spark, sample_dir):
    suite = [
        {"expectation": name, "column": "session_id_hash"}
        for name in ("not_null", "avg_session_length")
    ]
    browsing_df = spark.read.parquet(f"{sample_dir}/browsing_train.parquet")
    assert physical_plan(run_suite(browsing_df, suite)).count("ReadSchema") == 1


def test_unknown_expectation_is_rejected(visits):
    with pytest.raises(ValueError, match="is_prime"):
        run_suite(visits, [{"expectation": "is_prime", "column": "size"}])


def test_suite_supports_custom_expectations(visits):
    @expectation
    def multiple_of(data, column, factor):
        return expect_no_rows_where(col(column) % factor != 0)

    results = run_suite(
        visits, [{"expectation": "multiple_of", "column": "size", "factor": 5}]
    )
    assert_same_rows(results, [("multiple_of", "size", False, None, 9, 3)])


def test_load_suite_parses_great_expectations_format(spark, visits, tmp_path):
    kwargs_by_type = {
        "expect_column_values_to_be_in_type_list": {
            "column": "size",
            "type_list": ["TEXT", "IntegerType"],
        },
        "expect_column_values_to_be_in_set": {
            "column": "session",
            "value_set": ["a", None],
        },
        "expect_column_values_to_be_between": {
            "column": "size",
            "min_value": 1,
            "max_value": None,
        },
    }
    suite_config = {
        "expectations": [
            {"expectation_type": name, "kwargs": kwargs}
            for name, kwargs in kwargs_by_type.items()
        ]
    }
    (tmp_path / "flow").mkdir()
    (tmp_path / "flow" / "visits.json").write_text(json.dumps(suite_config))
    results = run_suite(visits, load_suite(spark, "flow", "visits", str(tmp_path)))
    expected = [("type_in", True), ("in_set", False), ("between", True)]
    assert_same_rows(results.select("expectation", "success"), expected)


def test_all_declared_not_null_tests_are_listed():
    assert sum(map(len, NOT_NULL_COLUMNS.values())) == 31


@pytest.mark.parametrize(
    "unfit", [([0, 2, 4, 1], 1), ([0, 2, 1], None)], ids=["purchase left", "no label"]
)
def test_check_sequences_rejects_label_leakage_and_null_labels(spark, unfit):
    with pytest.raises(DataQualityError, match="'shop'"):
        audits.check_sequences(
            {"shop": table(spark, "x array<int>, y int", [([0, 2, 1], 0), unfit])}
        )


def test_malformed_sequences_are_counted(spark):
    sequences_df = table(
        spark,
        "x array<int>, y int",
        [([0, 2, 1], 0), ([0, 6, 1], 0), ([], 0), ([2, 1], 1)],
    )
    expected = [("f", 0, 3, 0.75, 0, 3, 2.0, 0, 2), ("f", 1, 1, 0.25, 2, 2, 2.0, 0, 1)]
    assert_same_rows(audits.check_sequences({"f": sequences_df}), expected)


def test_empty_sessions_audit_reports_reason(spark):
    rows = [
        make_landing_row("lost", None, "pageview"),
        make_landing_row("lost", 1, None, "add"),
        make_landing_row("fine", 1, "pageview"),
    ]
    rows += [
        make_landing_row("beaten", 1, "pageview", shop=None),
        make_landing_row("beaten", 1, "heartbeat", shop=None),
    ]
    report = audits.empty_sessions(flatten_browsing(table(spark, "browsing_raw", rows)))
    assert_same_rows(
        report, [("lost", "o", 2, 0, "no_events"), ("beaten", None, 2, 1, "no_actions")]
    )


def test_column_profile_counts_code_points_and_keeps_empty_datasets(spark):
    datasets = {
        "some": table(spark, "a string, b bigint", [("é😀", -10), ("é😀", None)]),
        "none": table(spark, "a string", []),
    }
    expected = [
        ("some", "a", 2, 0, 1, 4),
        ("some", "b", 2, 1, 1, 3),
        ("none", "a", 0, 0, 0, 0),
    ]
    assert_same_rows(profile_columns(datasets), expected)


def test_session_estimates_are_close_to_exact_counts(spark, dirty_dir):
    exact = collect_sorted_rows(run_sql(quality.EXACT_SESSION_COUNTS_SQL, dirty_dir))
    estimated = collect_sorted_rows(quality.avg_session_length_approx(spark, dirty_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, _, session_count), (_, row_count, estimate, avg_length, success) in zip(
        exact, estimated
    ):
        assert abs(estimate - session_count) <= max(3, 0.05 * session_count)
        assert (avg_length, success) == (row_count / estimate, 4 <= avg_length <= 10)


def test_session_quantiles_are_within_rank_tolerance(spark, dirty_dir):
    stats = run_sql(warehouse.SESSION_STATS_SQL, dirty_dir).to_pylist()
    report = collect_sorted_rows(quality.session_quantiles_approx(spark, dirty_dir))
    assert len(report) == 3 * len({row["organization_id"] for row in stats})
    for org_id, metric, count, max_value, *estimates in report:
        values = np.array(
            [row[metric] for row in stats if row["organization_id"] == org_id]
        )
        assert (count, max_value) == (len(values), values.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (values < estimate).mean() <= quantile + 0.005 and (
                values <= estimate
            ).mean() >= quantile - 0.005


def test_mostly_sets_minimum_pass_rate_for_evaluated_values(visits):
    checks = [
        {"expectation": "not_null", "mostly": threshold} for threshold in (0.88, 0.9)
    ]
    checks += [
        {"expectation": "in_set", "values": ["b"], "mostly": threshold}
        for threshold in (5 / 8, 0.63)
    ]
    results = run_suite(visits, [check | {"column": "session"} for check in checks])
    assert [row.success for row in results.collect()] == [True, False, True, False]
    with pytest.raises(ValueError, match="'mostly' needs"):
        run_suite(
            visits, [{"expectation": "type_string", "column": "session", "mostly": 0.5}]
        )
