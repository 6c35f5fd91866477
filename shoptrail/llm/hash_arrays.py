"""Integer lookup tables keyed by 64-bit hashes, stored as sorted arrays that workers memory-map."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np

from shoptrail.llm.hashing import distinct, distinct_low_cardinality, hash_columns
from shoptrail.llm.ragged import run_offsets
from shoptrail.llm.task_files import SharedFolder

# Maximum shards a task keeps memory-mapped per table; operating systems limit mappings per process.
MAX_MAPPED_SHARDS = 10_000


@dataclass(frozen=True)
class ShardedHashTable:
    """A map from hash to ``fields`` non-negative integers, range-partitioned into ``shard_count`` files.

    Value combinations have low cardinality, so each file dictionary-encodes them. An entry takes eight
    bytes: the hash bits not implied by the shard, with the dictionary code in the low bits.
    The false positive rate for missing hashes is about one in a billion.
    """

    folder: str
    shard_count: int
    fields: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard index of each hash."""
        return (hashes.view(np.uint64) >> 1).view(np.int64) // np.int64(
            2**62 // self.shard_count + 1
        ) >> 1

    def write_shard(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write a complete shard from its distinct ``hashes`` and their ``values``, one row per field."""
        combinations, codes = distinct_low_cardinality(hash_columns(values))
        dictionary = np.zeros(
            (self.fields, len(combinations) + 1),
            np.min_scalar_type(values.max(initial=0)),
        )
        source_indices = np.empty(len(combinations), np.int64)
        source_indices[codes] = np.arange(len(codes))
        dictionary[:, 1:] = values[:, source_indices]
        entries = np.sort(
            self._entries(hashes, dictionary) | (codes + 1).view(np.uint64)
        )
        header = np.array([len(entries), dictionary.itemsize], np.uint64)
        SharedFolder(self.folder).write(
            _shard_file_name(shard), [header.data, entries.data, dictionary.tobytes()]
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the values for each hash, returning one row per field and zeros for missing hashes.

        Each distinct hash is looked up once, in ascending order, so files are read sequentially.
        """
        unique_hashes, inverse = distinct(hashes.view(np.uint64))
        shards = self.shard_of(unique_hashes)
        # Keep each hash's fields contiguous so that a single memory access fetches them all.
        values = np.zeros((len(unique_hashes), self.fields), np.int64)
        for start, stop in pairwise(run_offsets(shards).tolist()):
            entries, dictionary = self._mapped(int(shards[start]))
            if len(entries):
                search_keys = self._entries(unique_hashes[start:stop], dictionary)
                codes = (
                    entries.take(entries.searchsorted(search_keys), mode="clip")
                    ^ search_keys
                )
                codes *= codes < dictionary.shape[1]
                values[start:stop] = dictionary.take(codes.view(np.int64), axis=1).T
        return values.take(inverse, axis=0).T

    def find_few(self, hashes: np.ndarray) -> np.ndarray:
        """Like ``find``, but faster for low-cardinality input such as the word hashes of a text."""
        unique_hashes, inverse = distinct_low_cardinality(hashes)
        return self.find(unique_hashes).T.take(inverse, axis=0).T

    def __reduce__(self) -> tuple:
        return type(self), (self.folder, self.shard_count, self.fields)

    def _entries(self, hashes: np.ndarray, dictionary: np.ndarray) -> np.ndarray:
        code_bits = dictionary.shape[1].bit_length()
        return (
            hashes.view(np.uint64)
            << (self.shard_count.bit_length() - 1)
            >> code_bits
            << code_bits
        )

    @cached_property
    def _mapped(self) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
        folder = SharedFolder(self.folder)

        @lru_cache(MAX_MAPPED_SHARDS)
        def map_shard(shard: int) -> tuple[np.ndarray, np.ndarray]:
            buffer = folder.memory_map(_shard_file_name(shard))
            size, value_bytes = np.frombuffer(buffer, np.uint64, 2).tolist()
            dictionary = np.frombuffer(
                buffer, f"u{value_bytes}", offset=16 + 8 * size
            ).reshape(self.fields, -1)
            return np.frombuffer(buffer, np.uint64, size, offset=16), dictionary

        return map_shard


def _shard_file_name(shard: int) -> str:
    return f"{shard:07}.hashes"
