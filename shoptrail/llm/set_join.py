"""Exact Jaccard similarity self-join that identifies sets similar to an earlier set.

Two similar sets must share one of their rarest tokens, so only that prefix is indexed. Pairs from
the same posting list must then pass the length and positional filters (Xiao et al., 2008) and an
overlap bound from two bit signatures. The few remaining candidates are verified on their full sets.

One earlier match is enough to resolve a set, so each set starts with only a few candidates, and only
unresolved sets are retried with more. The cost of a near-duplicate group is therefore linear in its
size rather than quadratic. Long posting lists are split into slices: a set probes its own slice
first, and all slices if it remains unresolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring,
)

from shoptrail.llm.frequencies import Frequencies, count_items
from shoptrail.llm.hashing import distinct, hash_columns, mix64, stable_argsort
from shoptrail.llm.ragged import (
    bounded_slices,
    from_binary,
    owners,
    concat_ranges,
    row_sums,
    run_offsets,
)
from shoptrail.llm.shards import map_shards, row_schema, to_rows
from shoptrail.llm.words import iter_text_chunks
from shoptrail.operators.skew import HotKeys, Lookup, get_target_task_count
from shoptrail.sources import files
from shoptrail.sources.scratch import store, unique_name

SLICE_POSTINGS = 20_000
# Maximum number of token counts each task memory-maps (about 1 GB). All other tokens are assumed to be rare.
COUNTED_TOKENS = 2**26
POSTINGS_PER_SHARD = 400_000
SETS_PER_COUNTING_SHARD = 200_000
PAIRS_AT_ONCE = 2**17
# Initial candidate limit per posting, and the factor by which it grows on each pass.
FIRST_QUOTA, QUOTA_GROWTH = 3, 32

PROPOSAL_SCHEMA = "set_id bigint, partner bigint"
# Posting fields. REST is the set's remaining token count, including this token; LOW and HIGH are the signatures.
TOKEN, CELL, SIZE, REST, DOCUMENT, SET, LOW, HIGH, ROLE = range(9)
POSTING_FIELDS = (
    "token",
    "cell",
    "size",
    "rest",
    "doc_id",
    "set_id",
    "low",
    "high",
    "role",
)
# Posting role flags. PARTIAL marks a probe that searches only one slice of its posting list.
PROBE, INDEXED, PARTIAL = 1, 2, 4


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Set similarity self-join over a table of (doc_id, position, tokens).

    ``tokens`` contains one or more distinct values of ``token_type``, rarest first. ``position``
    defines the order of the sets and must be consistent with ``doc_id`` order.
    """

    threshold: Fraction
    token_type: np.dtype
    slice_postings: int = SLICE_POSTINGS
    counted_tokens: int = COUNTED_TOKENS

    def unmatched(self, sets: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the ``position`` of each set with no earlier match, backed by tables in ``scratch_dir``."""
        # The prefix length is one more than the maximum number of the set's tokens that a match can be missing.
        width, (numerator, denominator) = (
            self.token_type.itemsize,
            (1 - self.threshold).as_integer_ratio(),
        )
        prefix_bytes = expr(
            f"int((octet_length(tokens) div {width} * {numerator} div {denominator} + 1) * {width})"
        )
        new_columns = {
            "set_id": monotonically_increasing_id(),
            "prefix": substring("tokens", lit(1), prefix_bytes),
        }
        sets = store(sets.withColumns(new_columns), scratch_dir)
        return (
            Lookup(self._matched(sets, scratch_dir), "set_id")
            .join(sets, "left_anti", HotKeys())
            .select("position")
        )

    def _matched(self, sets: DataFrame, scratch_dir: str) -> DataFrame:
        index_freqs = self._count_prefixes(sets, scratch_dir)
        shard_count = max(
            get_target_task_count(sets.sparkSession),
            self._posting_count(index_freqs, sets) // POSTINGS_PER_SHARD,
        )
        postings = self._send(
            sets, shard_count, partial(self._to_own_slice, index_freqs)
        )
        matches, max_candidates = None, FIRST_QUOTA
        while True:
            candidates = map_shards(
                postings,
                shard_count,
                partial(self._propose, max_candidates),
                PROPOSAL_SCHEMA,
            )
            candidates = store(candidates.distinct(), scratch_dir)
            new_matches = store(
                self._verified(candidates.dropna(), sets, scratch_dir), scratch_dir
            )
            matches = new_matches if matches is None else matches.union(new_matches)
            truncated_ids = candidates.filter(col("partner").isNull()).select("set_id")
            unresolved = Lookup(
                store(
                    truncated_ids.join(new_matches, "set_id", "left_anti"), scratch_dir
                ),
                "set_id",
            )
            if not unresolved.size:
                return matches
            probes = store(unresolved.join(sets, heavy=HotKeys()), scratch_dir)
            probe_freqs = self._count_prefixes(probes, scratch_dir)
            sets = store(self._in_lists_of(probe_freqs, sets), scratch_dir)
            route_to_cells = partial(self._to_all_cells, index_freqs, probe_freqs)
            postings = self._send(probes, shard_count, partial(route_to_cells, PROBE))
            postings = postings.union(
                self._send(sets, shard_count, partial(route_to_cells, INDEXED))
            )
            max_candidates *= QUOTA_GROWTH

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _suffices(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlaps * self.threshold.denominator
            >= (size_sums - overlaps) * self.threshold.numerator
        )

    def _prefix_hashes(self, prefixes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix token hashes used as frequency keys, and the offsets of the prefixes."""
        tokens, offsets = from_binary(prefixes, self.token_type)
        return mix64(tokens.astype(np.int64)), offsets

    def _count_prefixes(self, sets: DataFrame, scratch_dir: str) -> Frequencies:
        """Compute the posting list length for each prefix token."""
        return count_items(
            sets.select("prefix"),
            lambda batch: self._prefix_hashes(batch["prefix"])[:1],
            files.join(scratch_dir, unique_name("lists")),
            shard_count=1 + sets.count() // SETS_PER_COUNTING_SHARD,
            most_items=self.counted_tokens,
        )

    def _posting_count(self, index_freqs: Frequencies, sets: DataFrame) -> int:
        if index_freqs.complete:
            return index_freqs.total
        return (
            sets.agg(F.sum(octet_length("prefix"))).first()[0] or 0
        ) // self.token_type.itemsize

    def _in_lists_of(self, probe_freqs: Frequencies, sets: DataFrame) -> DataFrame:
        """Filter to sets with a prefix token in ``probe_freqs``. Later passes need only these sets."""

        def has_probe_token(prefixes: pa.Array) -> pa.Array:
            hashes, offsets = self._prefix_hashes(prefixes)
            return pa.array(
                row_sums(probe_freqs.counts(hashes, if_unsure=1), offsets) > 0
            )

        return sets.filter(arrow_udf(has_probe_token, "boolean")("prefix"))

    def _send(self, sets: DataFrame, shard_count: int, route: partial) -> DataFrame:
        """Build sharded posting rows. ``route`` selects and replicates postings and assigns their cells and roles."""

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, rows in iter_text_chunks(batch["tokens"], batch):
                    postings = self._postings(rows, route)
                    shards = hash_columns(postings[:SIZE]) % shard_count
                    yield from to_rows(postings, shards, POSTING_FIELDS)

        return sets.drop("position").mapInArrow(
            emit_postings, row_schema(POSTING_FIELDS)
        )

    def _postings(self, sets: pa.RecordBatch, route: partial) -> np.ndarray:
        tokens, offsets = from_binary(sets["tokens"], self.token_type)
        hashes, prefix_offsets = self._prefix_hashes(sets["prefix"])
        tokens, set_idx, ids = (
            tokens.astype(np.int64),
            owners(np.diff(prefix_offsets)),
            sets["set_id"].to_numpy(),
        )
        selected_idx, cells, roles = route(hashes, ids[set_idx])
        set_idx = set_idx[selected_idx]
        positions = selected_idx - prefix_offsets[set_idx]
        sizes = np.diff(offsets)[set_idx]
        set_fields = [
            field[set_idx]
            for field in (
                sets["doc_id"].to_numpy(),
                ids,
                *_compute_signatures(tokens, offsets),
            )
        ]
        return np.stack(
            [
                tokens[offsets[set_idx] + positions],
                cells,
                sizes,
                sizes - positions,
                *set_fields,
                roles,
            ]
        )

    def _to_own_slice(
        self, index_freqs: Frequencies, hashes: np.ndarray, ids: np.ndarray
    ) -> tuple:
        lengths = index_freqs.counts(hashes, if_unsure=2)
        selected_idx = np.flatnonzero(lengths > 1)
        n_slices = -(-lengths[selected_idx] // self.slice_postings)
        return (
            selected_idx,
            _assign_slices(ids[selected_idx], n_slices),
            PROBE | INDEXED | PARTIAL * (n_slices > 1),
        )

    def _to_all_cells(
        self,
        index_freqs: Frequencies,
        probe_freqs: Frequencies,
        role: int,
        hashes: np.ndarray,
        ids: np.ndarray,
    ) -> tuple:
        """Replicate each token's postings across a grid with one cell per (probe slice, index slice) pair."""
        n_rows = -(-probe_freqs.counts(hashes, if_unsure=1) // self.slice_postings)
        selected_idx = np.flatnonzero(n_rows)
        n_rows = n_rows[selected_idx]
        n_cols = -(
            -index_freqs.counts(hashes[selected_idx], if_unsure=1)
            // self.slice_postings
        )
        n_slices, n_replicas = (n_rows, n_cols) if role == PROBE else (n_cols, n_rows)
        slice_idx = np.repeat(_assign_slices(ids[selected_idx], n_slices), n_replicas)
        replica_idx = concat_ranges(0, n_replicas)
        row, column = (
            (slice_idx, replica_idx) if role == PROBE else (replica_idx, slice_idx)
        )
        return (
            np.repeat(selected_idx, n_replicas),
            row * np.repeat(n_cols, n_replicas) + column,
            np.full_like(row, role),
        )

    def _propose(
        self, max_candidates: int, shard: int, parts: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Yield up to ``max_candidates`` candidate pairs per probe, plus a null partner if more may exist."""
        postings = np.hstack(list(parts))
        list_keys = distinct(hash_columns(postings[:SIZE]))[1] << 32
        order = stable_argsort(list_keys | postings[SIZE])
        postings = postings.take(order, axis=1)
        list_keys = list_keys[order]
        is_indexed = postings[ROLE] & INDEXED > 0
        indexed = postings.compress(is_indexed, axis=1)
        index_keys = (list_keys | postings[SIZE])[is_indexed]

        # Posting lists are sorted by set size, so the length and positional filters select one range per probe.
        max_union_size = (
            postings[REST] * self.threshold.denominator // self.threshold.numerator
        )
        max_partner_size = max_union_size + postings[REST] - postings[SIZE]
        starts = np.searchsorted(
            index_keys, list_keys + self._least_overlap(postings[SIZE])
        )
        stops = np.searchsorted(
            index_keys, list_keys + np.minimum(max_partner_size, 2**32 - 1), "right"
        )
        n_candidates, step = np.zeros_like(starts), 32
        is_probe = postings[ROLE] & PROBE > 0
        active = np.flatnonzero(is_probe & (starts < stops))
        while len(active):
            steps = np.minimum(stops[active] - starts[active], step)
            for chunk in bounded_slices(steps, PAIRS_AT_ONCE):
                pairs = np.repeat(active[chunk], steps[chunk]), concat_ranges(
                    starts[active[chunk]], steps[chunk]
                )
                probe, partner = self._filtered(postings, indexed, *pairs)
                within_limit = (
                    n_candidates[probe] + concat_ranges(0, np.diff(run_offsets(probe)))
                    < max_candidates
                )
                np.add.at(n_candidates, probe, 1)
                yield _to_candidate_batch(
                    postings[SET, probe[within_limit]],
                    indexed[SET, partner[within_limit]],
                )
            starts[active] += steps
            active = active[
                (starts[active] < stops[active])
                & (n_candidates[active] <= max_candidates)
            ]
            step = 4 * step
        truncated_ids = postings[
            SET, (n_candidates > max_candidates) | (postings[ROLE] & PARTIAL > 0)
        ]
        yield _to_candidate_batch(
            truncated_ids, pa.nulls(len(truncated_ids), pa.int64())
        )

    def _filtered(
        self,
        probes: np.ndarray,
        indexed: np.ndarray,
        probe: np.ndarray,
        partner: np.ndarray,
    ) -> tuple:
        """Return pairs whose partner may precede the probe and that pass the signature and positional filters."""
        earlier_idx = np.flatnonzero(
            indexed[DOCUMENT].take(partner) <= probes[DOCUMENT].take(probe)
        )
        probe, partner = probe.take(earlier_idx), partner.take(earlier_idx)
        size_sums = probes[SIZE].take(probe) + indexed[SIZE].take(partner)
        signature_diffs = (
            probes[field].take(probe) ^ indexed[field].take(partner)
            for field in (LOW, HIGH)
        )
        low_distance, high_distance = (
            np.bitwise_count(bits.view(np.uint64)) for bits in signature_diffs
        )
        candidate_idx = np.flatnonzero(
            self._suffices((size_sums - low_distance - high_distance) >> 1, size_sums)
        )
        probe, partner = probe[candidate_idx], partner[candidate_idx]
        passes_positional = self._suffices(
            np.minimum(probes[REST, probe], indexed[REST, partner]),
            size_sums[candidate_idx],
        )
        is_candidate = passes_positional & (probes[SET, probe] != indexed[SET, partner])
        return probe[is_candidate], partner[is_candidate]

    def _verified(
        self, pairs: DataFrame, sets: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return the IDs of sets that match an earlier partner. Tokens are shuffled only for sets in ``pairs``."""
        candidate_ids = store(
            pairs.select(
                explode(array("set_id", "partner")).alias("set_id")
            ).distinct(),
            scratch_dir,
        )
        sets = store(
            Lookup(candidate_ids, "set_id").join(sets, heavy=HotKeys()), scratch_dir
        )
        partners = sets.select("set_id", "position", "tokens").toDF(
            "partner", "partner_position", "partner_tokens"
        )
        joined_df = (
            pairs.join(sets, "set_id")
            .join(partners, "partner")
            .filter("partner_position < position")
        )
        are_similar = arrow_udf(self._are_similar, "boolean")
        return (
            joined_df.filter(are_similar("tokens", "partner_tokens"))
            .select("set_id")
            .distinct()
        )

    def _are_similar(self, left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        for sides in iter_text_chunks(left, right):
            tokens, offsets = zip(
                *(from_binary(side, self.token_type) for side in sides)
            )
            sizes, (values, ranks) = np.diff(offsets), distinct(
                np.concatenate(tokens).astype(np.int64)
            )
            keys = np.sort(
                np.concatenate([owners(side_sizes) for side_sizes in sizes])
                * len(values)
                + ranks
            )
            overlaps = np.bincount(
                keys[1:][keys[1:] == keys[:-1]] // len(values), minlength=sizes.shape[1]
            )
            results.append(self._suffices(overlaps, sizes.sum(axis=0)))
        return pa.array(np.concatenate(results))


def _compute_signatures(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a 128-bit XOR signature per set. Hamming distance is a lower bound on the symmetric difference size."""
    bits = (mix64(tokens) >> 57).view(np.int64)
    bit_masks = 1 << (bits >> 1)
    combined, high = (
        np.bitwise_xor.reduceat(masks, offsets[:-1])
        for masks in (bit_masks, bit_masks * (bits & 1))
    )
    return combined ^ high, high


def _assign_slices(ids: np.ndarray, n_slices: np.ndarray) -> np.ndarray:
    return mix64(ids).view(np.int64) % n_slices


def _to_candidate_batch(
    set_ids: np.ndarray, partner_ids: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({"set_id": set_ids, "partner": partner_ids})
