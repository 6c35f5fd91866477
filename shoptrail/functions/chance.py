"""Deterministic pseudorandom values, hashed from a row's key so reruns and task retries give the same result."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

_RESOLUTION = 2**40


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a value in [0, 1), uniformly distributed across keys."""
    return pmod(xxhash64(lit(seed), *key_cols), lit(_RESOLUTION)) / _RESOLUTION


def random_vector(dimension: int, seed: int, *key_cols: Column | str) -> Column:
    """Return a vector of ``dimension`` independent uniform values in [-1, 1)."""
    return transform(
        sequence(lit(1), lit(dimension)), lambda i: 2 * uniform(seed, *key_cols, i) - 1
    )


def sample_without_replacement(
    population: int, sample_size: int, seed: int, *key_cols: Column | str
) -> Column:
    """Uniformly sample ``sample_size`` distinct integers from 1 to ``population``, or all if there are fewer.

    Uses Floyd's algorithm, which needs ``sample_size`` draws regardless of the population size.
    """

    def add_draw(sample: Column, upper_bound: Column) -> Column:
        draw = pmod(xxhash64(lit(seed), *key_cols, upper_bound), upper_bound) + 1
        return array_append(
            sample, when(array_contains(sample, draw), upper_bound).otherwise(draw)
        )

    upper_bounds = lit(
        list(range(max(population - sample_size, 0) + 1, population + 1))
    ).cast("array<bigint>")
    return aggregate(upper_bounds, array().cast("array<bigint>"), add_draw)
