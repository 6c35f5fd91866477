"""Arithmetic on vectors stored as arrays of doubles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    expr,
    hypot,
    lit,
    sha2,
    size,
    zip_with,
)


def l2_norm(vector: Column) -> Column:
    """Compute the L2 norm, using ``hypot`` to avoid overflow when squaring."""
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def divide_vector(vector: Column, divisor: Column) -> Column:
    """Divide each element by ``divisor``, which is evaluated once per row."""
    return zip_with(vector, array_repeat(divisor, size(vector)), lambda x, y: x / y)


def vector_sum(vector: str, dimension: int, weight: str = "1") -> Column:
    """Aggregate a vector column into its element-wise weighted sum. Empty input gives a zero vector.

    One scalar sum per element preserves code generation and partial aggregation before the shuffle.
    """
    sums_sql = ", ".join(
        f"coalesce(sum({vector}[{i}] * {weight}), 0D)" for i in range(dimension)
    )
    return expr(f"CAST(array({sums_sql}) AS array<double>)")


def vector_digest(vector: Column) -> Column:
    """Return the hex SHA-256 of the elements as little-endian float64, so number formatting cannot affect it."""
    return sha2(arrow_udf(_float_bytes, "binary")(vector), 256)


def _float_bytes(vectors: pa.Array) -> pa.Array:
    """Return each vector's raw bytes from Arrow's value buffer, as Spark has no function for a double's bits."""
    offsets = vectors.offsets.to_numpy().astype(np.int64) * 8
    values = vectors.values.to_numpy(zero_copy_only=False).astype("<f8")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(vectors), buffers).cast(
        pa.binary()
    )
