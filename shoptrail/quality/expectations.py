"""Data quality expectation suites, defined in JSON and evaluated in a single pass over a table.

A suite is a list of objects. Each specifies an ``expectation``, usually a ``column``, and the keyword
arguments of the matching function below. Register custom checks with the ``expectation`` decorator.
Row-level checks also accept ``mostly``: the minimum fraction of evaluated values that must pass.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from importlib import resources
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from shoptrail.quality.suite_formats import from_great_expectations
from shoptrail.sources import files

Suite = Sequence[Mapping[str, Any]]
WHOLE_TABLE = "*"
RESULT_SCHEMA = """
    expectation string, column_name string, success boolean, observed double, n bigint, n_unexpected bigint"""


class DataQualityError(Exception):
    """Raised when a required data quality check fails."""


class Outcome(NamedTuple):
    """The result of a check, expressed as aggregate columns or constants."""

    success: Column | bool
    observed: Column | None = None
    unexpected: Column | None = None


CHECKS: dict[str, Callable[..., Outcome]] = {}


def expectation(function: Callable[..., Outcome]) -> Callable[..., Outcome]:
    """Register ``function`` by name for use in suites. It receives the DataFrame, column name and options."""
    CHECKS[function.__name__] = function
    return function


@expectation
def column_exists(data: DataFrame, column: str) -> Outcome:
    """Expect the column to exist."""
    return Outcome(column in data.columns)


@expectation
def column_order(data: DataFrame, column: str, columns: Sequence[str]) -> Outcome:
    """Expect the table to have exactly these columns, in this order."""
    return Outcome(data.columns == list(columns))


@expectation
def type_in(data: DataFrame, column: str, types: Sequence[str]) -> Outcome:
    """Expect the column type to be in ``types``, given as SQL ('string') or Python ('StringType') names."""
    data_type = data.schema[column].dataType
    return Outcome(
        data_type.simpleString() in map(str.lower, types)
        or type(data_type).__name__ in types
    )


@expectation
def type_string(data: DataFrame, column: str) -> Outcome:
    """Expect the column to be of string type."""
    return type_in(data, column, ["string"])


@expectation
def not_null(data: DataFrame, column: str) -> Outcome:
    """Expect the column to contain no nulls."""
    return expect_no_rows_where(col(column).isNull())


@expectation
def in_set(data: DataFrame, column: str, values: Sequence) -> Outcome:
    """Expect every non-null value to be in ``values``."""
    return expect_no_rows_where(
        ~col(column).isin([value for value in values if value is not None])
    )


@expectation
def between(data: DataFrame, column: str, **bounds: Any) -> Outcome:
    """Expect every non-null value to be within ``bounds`` (see ``is_within_bounds``)."""
    return expect_no_rows_where(~is_within_bounds(col(column), **bounds))


@expectation
def at_least(
    data: DataFrame, column: str, min_value: float, strict_min: bool = False
) -> Outcome:
    """Expect every non-null value to meet the lower bound, and report the minimum as ``observed``."""
    return between(data, column, min_value=min_value, strict_min=strict_min)._replace(
        observed=F.min(column)
    )


@expectation
def avg_session_length(data: DataFrame, column: str, **bounds: Any) -> Outcome:
    """Expect the mean row count per distinct value to be non-null and within ``bounds`` (see ``is_within_bounds``)."""
    average = try_divide(count(column), count_distinct(column))
    return Outcome(
        average.isNotNull() & is_within_bounds(average, **bounds), observed=average
    )


def expect_no_rows_where(is_unexpected: Column) -> Outcome:
    """Build a row-level check result that succeeds if no row matches ``is_unexpected``."""
    unexpected_count = count_if(is_unexpected)
    return Outcome(unexpected_count == 0, unexpected=unexpected_count)


def is_within_bounds(
    value: Column,
    min_value: float | None = None,
    max_value: float | None = None,
    strict_min: bool = False,
    strict_max: bool = False,
) -> Column:
    """Return a range predicate on ``value``. Bounds are inclusive unless strict; omitted bounds are not checked."""
    in_bounds = lit(True)
    if min_value is not None:
        in_bounds &= value > min_value if strict_min else value >= min_value
    if max_value is not None:
        in_bounds &= value < max_value if strict_max else value <= max_value
    return in_bounds


def load_suite(
    spark: SparkSession, flow: str, dataset_name: str, suite_dir: str | None = None
) -> Suite:
    """Load ``<flow>/<dataset_name>.json`` from ``suite_dir``, defaulting to the suites bundled with this package."""
    if suite_dir is None:
        return json.loads(
            (
                resources.files(__package__) / "suites" / flow / f"{dataset_name}.json"
            ).read_text()
        )
    document = files.read_json(
        spark, files.join(suite_dir, flow, f"{dataset_name}.json")
    )
    return from_great_expectations(document) if isinstance(document, dict) else document


def run_suite(data: DataFrame, suite: Suite, by: Sequence[str] = ()) -> DataFrame:
    """Return one result row per expectation, and per group if ``by`` is given. Failed checks do not raise."""
    if not suite:
        raise ValueError("A suite needs at least one expectation")
    results = array(*(_build_result_struct(data, config) for config in suite))
    return (
        data.groupBy(*by).agg(results.alias("results")).select(*by, inline("results"))
    )


def run_suites(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Suite], label: str
) -> DataFrame:
    """Run each suite on the table of the same name and union the results, with that name in the ``label`` column."""
    reports = (
        run_suite(tables[name], suite).select(lit(name).alias(label), "*")
        for name, suite in suites.items()
    )
    return reduce(DataFrame.unionByName, reports)


def require_success(results: DataFrame) -> None:
    """Raise ``DataQualityError`` if any check failed."""
    failed = [
        f"{row.expectation}({row.column_name})"
        for row in results.filter(~col("success")).collect()
    ]
    if failed:
        raise DataQualityError(f"Failed checks: {', '.join(sorted(failed))}")


def _build_result_struct(data: DataFrame, config: Mapping[str, Any]) -> Column:
    options = dict(config)
    name = options.pop("expectation")
    column = options.pop("column", WHOLE_TABLE)
    if name not in CHECKS:
        raise ValueError(f"Unknown expectation {name!r}; known are {', '.join(CHECKS)}")
    mostly = options.pop("mostly", None)
    is_checkable = column == WHOLE_TABLE or column in data.columns
    result = CHECKS[name](data, column, **options) if is_checkable else Outcome(False)
    if mostly is not None and is_checkable:
        if result.unexpected is None:
            raise ValueError(
                f"The option 'mostly' needs a check of single rows, which {name!r} is not"
            )
        evaluated_count = count("*" if name == "not_null" else column)
        pass_rate = coalesce(
            try_divide(evaluated_count - result.unexpected, evaluated_count), lit(1)
        )
        result = result._replace(success=pass_rate >= mostly)
    return struct(
        lit(name).alias("expectation"),
        lit(column).alias("column_name"),
        lit(result.success).alias("success"),
        lit(result.observed).cast("double").alias("observed"),
        count("*").alias("n"),
        lit(result.unexpected).cast("bigint").alias("n_unexpected"),
    )
