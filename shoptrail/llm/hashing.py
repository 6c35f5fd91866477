"""Vectorized hashing and sorting of 64-bit keys."""

from collections.abc import Iterable

import numpy as np
import pandas as pd

from shoptrail.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_run_ids,
    run_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Small enough for a chunk of keys to stay in the CPU cache through all mixing steps.
MIX_CHUNK_SIZE = 2**14


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    mixed = keys.view(np.uint64) + GOLDEN_GAMMA
    for start in range(0, len(mixed), MIX_CHUNK_SIZE):
        chunk = mixed[start : start + MIX_CHUNK_SIZE]
        chunk ^= chunk >> 30
        chunk *= MIX_MULTIPLIERS[0]
        chunk ^= chunk >> 27
        chunk *= MIX_MULTIPLIERS[1]
        chunk ^= chunk >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise hash of equal-length 64-bit ``columns``."""
    first, *rest = columns
    hashes = mix64(first)
    for column in rest:
        hashes = mix64(hashes ^ column.view(np.uint64))
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    count = max(len(values) - width + 1, 0)
    return hash_columns(values[shift : shift + count] for shift in range(width))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of ``data``, reading it in eight-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(blocks[starts] & BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tails = blocks[starts[span_ids] + byte_offsets] & BYTE_MASKS.take(
        lengths[span_ids] - byte_offsets, mode="clip"
    )
    hashes[long_spans] += row_sums(
        mix64(tails ^ mix64(byte_offsets)), lengths_to_offsets(tail_counts)
    )
    return hashes


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit keys as unsigned integers.

    Sorting values is several times faster than ``argsort``, so each key's index is packed into its low
    bits. If that overwrites key bits, a second sort fixes the few keys left out of order.
    """
    keys = keys.view(np.uint64)
    index_bits = len(keys).bit_length()
    spare_bits = 64 - int(keys.max(initial=1)).bit_length()
    index_mask = np.uint64(2**index_bits - 1)
    packed = keys << spare_bits
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    if spare_bits >= index_bits:
        return order
    presorted = keys.take(order)
    return (
        order
        if (presorted[:-1] <= presorted[1:]).all()
        else order[np.argsort(presorted, kind="stable")]
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in unsigned order and the inverse indices that reconstruct ``keys``."""
    order = stable_argsort(keys)
    sorted_keys = keys.take(order)
    offsets = run_offsets(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = offsets_to_run_ids(offsets)
    return sorted_keys.take(offsets[:-1]), inverse


def distinct_low_cardinality(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``distinct``, but in order of first appearance. Avoids a sort and is faster for low-cardinality keys."""
    inverse, unique_keys = pd.factorize(keys, size_hint=len(keys) // 4)
    return unique_keys, inverse
