"""Hamming distance search over 64-bit fingerprints, using a hierarchical index in Gray code order.

Neighbors in Gray order share many bits. Each internal node stores the bits common to all fingerprints
in its subtree as a mask and a pattern. A search prunes a subtree as soon as the distance accumulated
along the path exceeds the limit (Tang et al., 2015).

In a naive search, the leading bits could use up the whole distance budget, so each block of the index
would have to be compared with thousands of others. Instead, the bits are split into d + 1 cyclic bands.
If two fingerprints differ in at most d bits, there is a rotation under which they differ in no bits of
the first band, at most one bit of the first two bands, and so on. The index is built for every rotation
and prunes on these prefix bounds, which misses no matches and compares each block with only a few others.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from shoptrail.llm.components import union_components
from shoptrail.llm.ragged import concat_ranges, run_offsets, to_lists
from shoptrail.operators.skew import get_target_task_count
from shoptrail.sources.scratch import store

BITS = 64
FAN_OUT = 4
# Maximum number of fingerprints under one root node. Each block is a single Spark row.
BLOCK_SIZE = 8192
# Number of (query, node) pairs a search processes at a time.
FRONTIER_SIZE = 2**16

BLOCK_SCHEMA = "turn int, mask bigint, pattern bigint, fingerprints array<bigint>"


class GrayTree:
    """Index over one block of rotated fingerprints, which must be sorted in Gray order."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self.leading_arcs = [
            np.uint64(2**BITS - 2 ** (BITS - end))
            for end in compute_band_bounds(max_distance)[1:]
        ]
        self.levels = []
        masks = np.full_like(fingerprints, 2**BITS - 1)
        patterns = fingerprints
        while len(masks) > 1:
            parent_masks, parent_patterns = _find_common_bits(
                masks, patterns, np.arange(0, len(masks), FAN_OUT)
            )
            # Each node keeps only the bits not already covered by its parent.
            self.levels.insert(
                0, (masks & ~np.repeat(parent_masks, FAN_OUT)[: len(masks)], patterns)
            )
            masks, patterns = parent_masks, parent_patterns
        self.levels.insert(0, (masks, patterns))

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, fingerprint indices) for pairs within the prefix distance bounds."""
        stack = [
            (
                0,
                np.arange(len(queries)),
                np.zeros(len(queries), np.int64),
                np.zeros_like(queries),
            )
        ]
        while stack:
            depth, query_idx, node_idx, diff_bits = stack.pop()
            masks, patterns = self.levels[depth]
            diff_bits = diff_bits | (
                (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
            )
            in_bounds = reduce(
                and_,
                (
                    np.bitwise_count(diff_bits & prefix_mask) <= n
                    for n, prefix_mask in enumerate(self.leading_arcs)
                ),
            )
            query_idx, node_idx, diff_bits = (
                query_idx[in_bounds],
                node_idx[in_bounds],
                diff_bits[in_bounds],
            )
            if depth + 1 == len(self.levels):
                yield query_idx, node_idx
                continue
            child_counts = np.minimum(
                FAN_OUT, len(self.levels[depth + 1][0]) - node_idx * FAN_OUT
            )
            frontier = (
                np.repeat(query_idx, child_counts),
                concat_ranges(node_idx * FAN_OUT, child_counts),
                np.repeat(diff_bits, child_counts),
            )
            for start in range(0, child_counts.sum(), FRONTIER_SIZE):
                stack.append(
                    (
                        depth + 1,
                        *(column[start : start + FRONTIER_SIZE] for column in frontier),
                    )
                )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch_dir: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (one, other) edges that span each cluster of distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    Each task queries one block against another and returns a spanning forest of the matches, so a dense
    cluster produces about as many edges as it has members.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    blocks = _sort_by_gray_order(fingerprints, max_distance).mapInArrow(
        partial(_build_blocks, block_size), BLOCK_SCHEMA
    )
    prefix_shift = BITS - compute_band_bounds(max_distance)[1]
    boundary_prefixes = [
        shiftrightunsigned(element_at("fingerprints", end), prefix_shift)
        for end in (1, -1)
    ]
    blocks = store(
        blocks.withColumns(
            {"block": monotonically_increasing_id(), "leads": array(*boundary_prefixes)}
        ),
        scratch_dir,
    )

    query_blocks = blocks.select(
        col("block").alias("asking"), col("fingerprints").alias("queries")
    )
    cross_block = (
        _find_candidate_block_pairs(blocks, max_distance)
        .join(query_blocks, "asking")
        .join(blocks, "block")
    )
    within_block = blocks.select("turn", "fingerprints", lit(None).alias("queries"))
    searches = (
        cross_block.select(*within_block.columns)
        .union(within_block)
        .repartition(get_target_task_count(blocks.sparkSession))
    )
    return searches.mapInArrow(
        partial(_search_blocks, max_distance), "one bigint, other bigint"
    )


def compute_band_bounds(max_distance: int) -> list[int]:
    """Return each band's start offset from the most significant bit, followed by the end of the last band.

    Rounding down makes the first n bands no wider than any n consecutive bands, so the bounds hold for
    every rotation.
    """
    return [BITS * band // (max_distance + 1) for band in range(max_distance + 2)]


def _sort_by_gray_order(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate every band rotation of each fingerprint and sort by rotation, then Gray order.

    Range partitioning keeps partitions balanced even when fingerprints are clustered.
    """
    rotated = expr(
        f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)"
    )
    rotations = fingerprints.select(
        "fingerprint",
        explode(lit(compute_band_bounds(max_distance)[:-1])).alias("turn"),
    )
    ranked = rotations.select("turn", rotated.alias("turned"), rotated.alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    unsigned_rank = col("rank").bitwiseXOR(lit(-(2 ** (BITS - 1))))
    return (
        ranked.repartitionByRange("turn", unsigned_rank)
        .sortWithinPartitions("turn", unsigned_rank)
        .drop("rank")
    )


def _find_common_bits(
    masks: np.ndarray, patterns: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask and pattern of the bits common to each group of consecutive nodes."""
    common_ones = np.bitwise_and.reduceat(masks & patterns, starts)
    return common_ones | np.bitwise_and.reduceat(masks & ~patterns, starts), common_ones


def _build_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rotations, rotated = batch["turn"].to_numpy(), batch["turned"].to_numpy()
        starts = np.concatenate(
            [
                np.arange(start, stop, block_size)
                for start, stop in pairwise(run_offsets(rotations))
            ]
        )
        masks, patterns = _find_common_bits(np.full_like(rotated, -1), rotated, starts)
        members = to_lists(rotated, np.append(starts, len(rotated)))
        yield pa.record_batch(
            {
                "turn": rotations[starts],
                "mask": masks,
                "pattern": patterns,
                "fingerprints": members,
            }
        )


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the (``asking``, ``block``) ID pairs that cannot be pruned by comparing the blocks' root nodes.

    Matching fingerprints have the same first band, and only the first-band values of a block's first and
    last fingerprints can occur in another block, so those values serve as the join key.
    """
    root_nodes = blocks.select(
        "turn",
        "block",
        "mask",
        "pattern",
        explode(array_distinct("leads")).alias("lead"),
    )
    diff_bits = expr("(one.pattern ^ other.pattern) & one.mask & other.mask")
    prefix_conditions: list[Column] = [
        bit_count(shiftrightunsigned(diff_bits, BITS - end)) <= max_prefix_distance
        for max_prefix_distance, end in enumerate(compute_band_bounds(max_distance)[1:])
    ]
    pairs = (
        root_nodes.alias("one")
        .join(root_nodes.alias("other"), ["turn", "lead"])
        .filter("one.block < other.block")
    )
    return (
        pairs.filter(reduce(and_, prefix_conditions))
        .select(col("one.block").alias("asking"), "other.block")
        .distinct()
    )


def _search_blocks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, block, query_block in zip(
            batch["turn"].to_pylist(), batch["fingerprints"], batch["queries"]
        ):
            indexed = block.values.to_numpy().view(np.uint64)
            queries = (
                query_block.values.to_numpy().view(np.uint64)
                if query_block.is_valid
                else indexed
            )
            nodes = (
                np.concatenate([indexed, queries]) if query_block.is_valid else indexed
            )
            roots = np.arange(len(nodes))
            for query_idx, match_idx in GrayTree(indexed, max_distance).search(queries):
                union_components(
                    roots, query_idx + len(nodes) - len(queries), match_idx
                )
            unrotated = (nodes >> rotation | nodes << (-rotation % BITS)).view(np.int64)
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"one": unrotated[non_roots], "other": unrotated[roots[non_roots]]}
            )
