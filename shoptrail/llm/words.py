"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shoptrail.llm.hashing import hash_spans
from shoptrail.llm.ragged import bounded_slices, from_binary
from shoptrail.sources.scratch import unique_name

# Tasks process texts in chunks of this size to bound memory usage. A text is never split across chunks.
CHUNK_BYTES = 3 * 2**20

SPACE = ord(" ")
# Byte translation tables that map word separators to spaces. The uncased tables also lowercase A-Z.
CASED_WHITESPACE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
UNCASED_WHITESPACE_TABLE = CASED_WHITESPACE_TABLE.lower()
UNCASED_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


class Words(NamedTuple):
    """The words in a batch of texts, as spans of ``data``. ``offsets[i]`` is the index of text i's first word."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(
    texts: pa.Array, translation_table: bytes = UNCASED_WHITESPACE_TABLE
) -> Words:
    """Split non-null texts into words. By default, split on ASCII whitespace and lowercase A-Z."""
    raw, text_starts = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = raw.tobytes().translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[0::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_starts)
    )


def iter_text_chunks(
    texts: pa.Array, *extra_cols: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield aligned slices of all columns, each with about ``size`` bytes of text. Null texts become empty."""
    texts = pc.fill_null(texts, "")
    for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), size):
        yield texts[row_slice], *(column[row_slice] for column in extra_cols)


def with_text_metrics(
    documents: DataFrame,
    metrics_fn: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed by calling ``metrics_fn(texts, *extra_cols)`` on each chunk.

    Only the UDF's input columns are serialized to Python. The UDF is marked non-deterministic solely
    to stop Spark from re-evaluating it for every filter on its output.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute_metrics(*columns: pa.Array) -> pa.Array:
        chunk_results = []
        for chunk in iter_text_chunks(*columns):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(metrics_fn(*chunk), arrow_fields, strict=True)
            ]
            chunk_results.append(
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            )
        return pa.concat_arrays(chunk_results)

    metrics_col = unique_name("measures")
    with_metrics = documents.withColumn(
        metrics_col,
        arrow_udf(compute_metrics, output_schema).asNondeterministic()(
            "text", *extra_cols
        ),
    )
    return with_metrics.withColumns(
        {name: col(metrics_col)[name] for name in output_schema.names}
    ).drop(metrics_col)
