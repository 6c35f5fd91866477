"""Approximate quantiles computed from bounded-size, mergeable sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (50, 90, 99)


def approx_quantile(values: Column, probability: float | list[float]) -> Column:
    """Aggregate to the approximate quantile at ``probability``. Each estimate is an observed value."""
    return percentile_approx(values, probability, QUANTILE_ACCURACY)


def quantile_columns(values: Column) -> list[Column]:
    """Return ``p50``, ``p90`` and ``p99`` aggregate columns computed from a single sketch."""
    estimates = approx_quantile(
        values, [percentile / 100 for percentile in PERCENTILES]
    )
    return [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(PERCENTILES)
    ]
