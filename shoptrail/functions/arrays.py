"""General array expressions and Arrow/NumPy conversions for array columns."""

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    from_json,
    greatest,
    lit,
    size,
)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any size from a single JSON string, which is constant-folded during planning."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def empty_array(element_type: str) -> Column:
    """Return an empty array of the given element type."""
    return array().cast(f"array<{element_type}>")


def last_n(values: Column, n: int | Column) -> Column:
    """Return the last ``n`` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - n + 1, lit(1)), n)


def drop_last(values: Column) -> Column:
    """Return the array without its last element."""
    return F.slice(values, 1, greatest(size(values) - 1, lit(0)))


def pad_or_truncate(values: Column, length: int | Column, pad_value: int) -> Column:
    """Right-pad or left-truncate the array to exactly ``length`` elements."""
    return concat(
        last_n(values, length), array_repeat(lit(pad_value), length - size(values))
    )


def to_ragged(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to its flattened values and per-row lengths."""
    values = pc.list_flatten(column)
    lengths = pc.list_value_length(column)
    return values.to_numpy(zero_copy_only=False), lengths.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    values, lengths = to_ragged(column)
    return values.reshape(len(lengths), lengths.max(initial=0))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
