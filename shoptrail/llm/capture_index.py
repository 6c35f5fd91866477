"""A two-level sorted index of text lines: compressed blocks plus a sparse index of their first lines.

Each range partition writes one file of gzip members and one part of the sparse index. A lookup binary-searches
the sparse index, range-reads only the blocks that may contain its prefix, and binary-searches those.
"""

import gzip
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.llm.task_files import SharedFolder
from shoptrail.operators.numbering import sorted_ranges
from shoptrail.operators.skew import get_target_task_count
from shoptrail.sources import files

BLOCK_LINES = 256
PARTS_FILE = "parts.json"
# Size of each per-task LRU cache: one for sparse index parts and one for blocks.
CACHE_SIZE = 64
BATCH_ROWS = 4096
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all lines with that prefix.
PREFIX_END_SENTINEL = b"\xff"


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in ``folder``. ``parts`` lists the first line and name of each part, one per write task."""

    folder: str
    parts: list[list[str]]

    @classmethod
    def build(
        cls, lines_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
    ) -> "CaptureIndex":
        """Index the ``line`` column. The parts manifest is written last and lists only successful task attempts."""
        sorted_df = sorted_ranges(lines_df.select("line"), [col("line")])
        parts = sorted_df.mapInArrow(
            partial(_write_index_part, folder, block_lines), "first string, name string"
        ).collect()
        files.write_json(lines_df.sparkSession, files.join(folder, PARTS_FILE), parts)
        return cls.load(lines_df.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CaptureIndex":
        """Load an existing index from ``folder``."""
        return cls(folder, files.read_json(spark, files.join(folder, PARTS_FILE)))

    def find(self, prefixes_df: DataFrame) -> DataFrame:
        """Return a (prefix, line) row for each distinct ``prefix`` and every line that starts with it.

        Block reads are repartitioned between the two index levels, so a skewed prefix with many
        matching lines is spread across many tasks.
        """
        sorted_df = sorted_ranges(
            prefixes_df.select("prefix").dropna().distinct(), [col("prefix")]
        )
        blocks_df = sorted_df.mapInArrow(
            self._find_blocks,
            "prefix string, name string, offset bigint, length bigint",
        )
        sort_cols = "name", "offset", "prefix"
        repartitioned_df = blocks_df.repartitionByRange(
            get_target_task_count(prefixes_df.sparkSession), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        return repartitioned_df.mapInArrow(
            self._find_lines, "prefix string, line string"
        )

    def _find_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(self)
        prefixes = chain.from_iterable(batch["prefix"].to_pylist() for batch in batches)
        matches = (
            (prefix, *block)
            for prefix in prefixes
            for block in reader.blocks_with(prefix)
        )
        return _to_batches(matches, ["prefix", "name", "offset", "length"])

    def _find_lines(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(self)
        lookups = chain.from_iterable(batch.to_pylist() for batch in batches)
        matches = (
            (lookup["prefix"], line)
            for lookup in lookups
            for line in reader.lines_in_block(**lookup)
        )
        return _to_batches(matches, ["prefix", "line"])


class IndexReader:
    """Searches an index from within one task."""

    def __init__(self, index: CaptureIndex):
        self.folder = SharedFolder(index.folder)
        self.firsts = [first_line.encode() for first_line, _ in index.parts]
        self.names = [name for _, name in index.parts]
        self.directory, self.block = lru_cache(CACHE_SIZE)(
            self._read_directory
        ), lru_cache(CACHE_SIZE)(self._read_block)

    def lines_with(self, prefix: str) -> Iterator[str]:
        """Iterate over all lines that start with ``prefix``, in sorted order."""
        return chain.from_iterable(
            self.lines_in_block(prefix, *block) for block in self.blocks_with(prefix)
        )

    def blocks_with(self, prefix: str) -> Iterator[tuple[str, int, int]]:
        """Yield (part name, offset, length) for each block that may contain lines starting with ``prefix``."""
        for name in self.names[_find_prefix_range(self.firsts, prefix)]:
            first_lines, byte_ranges = self.directory(name)
            yield from (
                (name, *byte_range)
                for byte_range in byte_ranges[_find_prefix_range(first_lines, prefix)]
            )

    def lines_in_block(
        self, prefix: str, name: str, offset: int, length: int
    ) -> list[str]:
        """Return the lines in one block that start with ``prefix``."""
        lines = self.block(name, offset, length)
        key = prefix.encode()
        return [
            line.decode()
            for line in lines[
                bisect_left(lines, key) : bisect_left(lines, key + PREFIX_END_SENTINEL)
            ]
        ]

    def _read_directory(self, name: str) -> tuple[list[bytes], list[tuple[int, int]]]:
        with self.folder.open(f"{name}.idx") as file:
            entries = [entry.split(b"\t", 2) for entry in file.read().splitlines()]
        return [first_line for *_, first_line in entries], [
            (int(offset), int(length)) for offset, length, _ in entries
        ]

    def _read_block(self, name: str, offset: int, length: int) -> list[bytes]:
        with self.folder.open(f"{name}.cdx.gz") as file:
            return gzip.decompress(file.read_at(length, offset)).splitlines()


def _find_prefix_range(first_lines: list[bytes], prefix: str) -> slice:
    """Return the slice of sorted parts or blocks that may contain ``prefix``, including the one starting before it."""
    return slice(
        max(bisect_left(first_lines, prefix.encode()) - 1, 0),
        bisect_left(first_lines, prefix.encode() + PREFIX_END_SENTINEL),
    )


def _write_index_part(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    if (first_line := next(lines, None)) is None:
        return
    name, index_entries = uuid.uuid4().hex, []

    def compress_blocks() -> Iterator[bytes]:
        offset = 0
        for block in batched(chain([first_line], lines), block_lines):
            gzip_member = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(),
                compresslevel=6,
                mtime=0,
            )
            index_entries.append(f"{offset}\t{len(gzip_member)}\t{block[0]}\n".encode())
            offset += len(gzip_member)
            yield gzip_member

    SharedFolder(folder).write(f"{name}.cdx.gz", compress_blocks())
    SharedFolder(folder).write(f"{name}.idx", index_entries)
    yield pa.record_batch({"first": [first_line], "name": [name]})


def _to_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*chunk))), column_names)
        for chunk in batched(rows, BATCH_ROWS)
    )
