"""Helpers for building small inputs and comparing results."""

import contextlib
import io
import json
import math
import os
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.schemas import SCHEMAS

MONDAY = datetime(2024, 3, 4)
MONDAY_MS = int(MONDAY.replace(tzinfo=UTC).timestamp() * 1000)


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``MONDAY``, the start of the test traffic."""
    return MONDAY + timedelta(seconds=seconds)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a key of ``SCHEMAS``."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_browsing_row(
    session_id: str | None,
    epoch_ms: int | None,
    action: str | None,
    sku: str | None = None,
) -> tuple:
    """Build a browsing export row. The action 'view' produces a pageview with no product action."""
    event = ("pageview", None) if action == "view" else ("event_product", action)
    return session_id, *event, sku, epoch_ms, "url"


def make_landing_row(
    session_id: str | None,
    seconds: float | None,
    event_type: str | None,
    action: str | None = None,
    shop: str | None = "o",
) -> tuple:
    """Build a row for the browsing landing table, with the event fields in a JSON payload."""
    payload = json.dumps({"event_type": event_type, "product_action": action})
    return session_id, None if seconds is None else at(seconds), shop, payload


def generate_landing_rows(count: int, seed: int) -> list[tuple]:
    """Generate random landing rows with frequent timestamp ties. Any field may hold a null or other edge case."""
    choice = random.Random(seed).choice
    return [
        make_landing_row(
            choice(["a", "a", "b", "c", "", None]),
            choice([None, *range(0, 6000, 250)]),
            choice(
                [
                    "pageview",
                    "pageview",
                    "event_product",
                    "event_product",
                    "Pageview",
                    "",
                    None,
                ]
            ),
            choice(["add", "detail", "purchase", "remove", "Add", "", None]),
            choice(["o", "p", None]),
        )
        for _ in range(count)
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as formatted text."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order as tuples of Python values, with timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        (_to_plain_value(row) for row in arrow_table.to_pylist()), key=_sort_key
    )


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    is_table = isinstance(expected, DataFrame | pa.Table)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if is_table
        else sorted(map(tuple, expected), key=_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row!r:.1000}, expected {expected_row!r:.1000}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(sql, input_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def area_under_roc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC, the probability that a positive example scores higher than a negative one."""
    is_positive = np.array(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_gradient(
    loss_fn: Callable[[np.ndarray], float], point: np.ndarray, gradient: np.ndarray
) -> None:
    """Assert that ``gradient`` matches the central finite-difference gradient of ``loss_fn`` at ``point``."""
    numerical_gradient = [
        (loss_fn(point + step) - loss_fn(point - step)) / 2e-6
        for step in np.eye(len(point)) * 1e-6
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, rtol=1e-4, atol=1e-7)


def _to_plain_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_to_plain_value, value.values()))
    if isinstance(value, list):
        return list(map(_to_plain_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value: Any) -> Any:
    if isinstance(value, tuple | list):
        return "", tuple(map(_sort_key, value))
    return (
        f"{value + 0.0:.6f}" if isinstance(value, float | int) else str(value),
        (value is None,),
    )


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
