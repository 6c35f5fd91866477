"""A BM25 inverted index with score-threshold retrieval using block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.ragged import lengths_to_offsets, owners, concat_ranges, row_sums

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
BLOCK_POSTINGS = 16
# Upper bounds and scores are summed in different orders; this keeps rounding error from pruning a hit.
ROUNDING_TOLERANCE = 1e-9


class CorpusStatistics(NamedTuple):
    """Corpus counts of ``entries`` and ``words``, plus sorted ``terms`` and their document frequencies (``having``)."""

    entries: int
    words: int
    terms: np.ndarray
    having: np.ndarray


class Bm25Index:
    """An inverted index built from flattened word hashes and the word count of each entry.

    A score is a sum of ``weights`` (by default from ``compute_bm25_weights``) divided by the entry's
    normalization factor in ``units``. The factor defaults to the entry's maximum score, so a query with
    all of its words scores 1. Custom ``units`` give each entry its own effective threshold.

    Entries are ranked by normalization factor, so those with the highest normalized weights come first.
    A posting list's upper bound then decreases as its cursor advances, and weights within a block are similar.

    Postings are numbered by rank, so sorting cursors sorts them by entry. Posting lists order the same
    postings by the key (term, rank), and each ends with a sentinel key that maps to the ``exhausted`` cursor.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray | None = None,
        units: np.ndarray | None = None,
    ):
        self.size = len(lengths)
        self.terms, term_ids = np.unique(words, return_inverse=True)
        entries, terms, postings = _postings(term_ids, lengths)
        weights = np.bincount(
            postings,
            compute_bm25_weights(words, lengths) if weights is None else weights,
        )
        units = (
            np.bincount(entries, weights, minlength=self.size)
            if units is None
            else units
        )
        self.ranked = np.argsort(units, kind="stable")
        ranks = np.argsort(self.ranked)[entries]
        order = np.argsort(ranks, kind="stable")
        ranks = ranks[order]
        terms = terms[order]
        weights = (weights / units[entries])[order]

        self.exhausted, stride = len(terms), self.size + 1
        self.entry = np.append(ranks, self.size).astype(np.int32)
        self.weight = np.append(weights, 0)
        self.list_key = terms * stride
        keys = np.concatenate(
            [self.list_key + ranks, np.arange(len(self.terms)) * stride + self.size]
        )
        order = np.argsort(keys)
        self.keys, self.cursor_at = keys[order], np.minimum(
            order, self.exhausted
        ).astype(np.int32)
        positions = np.argsort(order)[: self.exhausted]
        self.successor = self.cursor_at[positions + 1]

        sizes = np.bincount(terms, minlength=len(self.terms)) + 1
        posting_weights = self.weight[self.cursor_at]
        self.first_cursor = np.append(
            self.cursor_at[lengths_to_offsets(sizes)[:-1]], np.int32(self.exhausted)
        )
        weights_by_term = np.split(posting_weights, lengths_to_offsets(sizes)[1:-1])
        self.list_max = np.append(
            np.concatenate(
                [np.maximum.accumulate(w[::-1])[::-1] for w in weights_by_term]
            )[positions],
            0,
        )
        block_starts = np.flatnonzero(
            (concat_ranges(0, sizes) % BLOCK_POSTINGS == 0)
            | (self.cursor_at == self.exhausted)
        )
        self.block_of = np.searchsorted(block_starts, positions, "right") - 1
        self.block_max = np.maximum.reduceat(posting_weights, block_starts)
        self.block_keys = np.maximum.reduceat(self.keys, block_starts)
        self.block_end = self.block_keys % stride + 1

    def cursors(self, words: np.ndarray) -> np.ndarray:
        """Return a cursor at the start of each word's posting list, or ``exhausted`` for unknown words."""
        term_ids = pc.index_in(pa.array(words), pa.array(self.terms)).fill_null(
            len(self.terms)
        )
        return self.first_cursor.take(term_ids.to_numpy())

    def search(
        self, cursors: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query, entry, score) arrays for all scores at or above ``threshold``, which must be positive.

        Each row of ``cursors`` is a query; duplicate words count once. WAND steps are vectorized across
        queries, and a query finishes when its posting lists can no longer reach the threshold.
        """
        query_ids = np.arange(len(cursors))
        min_score = threshold - ROUNDING_TOLERANCE
        cursors = np.sort(
            np.pad(cursors, [(0, 0), (0, 1)], constant_values=self.exhausted), axis=1
        )
        cursors[:, 1:][cursors[:, 1:] == cursors[:, :-1]] = self.exhausted
        while len(query_ids):
            cursors.sort(axis=1)
            cursors = cursors[
                :, : np.searchsorted(cursors.min(axis=0), self.exhausted) + 1
            ]
            meets_threshold = self.list_max.take(cursors).cumsum(axis=1) >= min_score
            active = np.flatnonzero(meets_threshold[:, -1])
            query_ids = query_ids[active]
            cursors = cursors[active]
            rows = np.arange(len(active))

            # Entries before the pivot cannot reach the threshold. Block maxima tighten the pivot's upper bound.
            entries = self.entry.take(cursors)
            pivots = entries[rows, meets_threshold[active].argmax(axis=1)]
            lead_mask = entries <= pivots[:, None]
            counts = lead_mask.sum(axis=1)
            lead_rows = owners(counts)
            offsets = lengths_to_offsets(counts)
            lead_cursors = cursors[lead_mask]
            blocks = self._blocks_at(lead_cursors, pivots[lead_rows])
            is_candidate = row_sums(self.block_max.take(blocks), offsets) >= min_score
            skip_targets = np.minimum(
                np.minimum.reduceat(self.block_end[blocks], offsets[:-1]),
                entries[rows, counts],
            )

            lead_cursors = self._seek(
                lead_cursors, np.where(is_candidate, pivots, skip_targets)[lead_rows]
            )
            at_pivot = np.flatnonzero(
                self.entry.take(lead_cursors) == pivots[lead_rows]
            )
            scores = np.bincount(
                lead_rows[at_pivot],
                self.weight.take(lead_cursors[at_pivot]),
                minlength=len(rows),
            )
            lead_cursors[at_pivot] = self.successor.take(lead_cursors[at_pivot])
            cursors[lead_mask] = lead_cursors
            yield query_ids[scores >= min_score], self.ranked[
                pivots[scores >= min_score]
            ], scores[scores >= min_score]

    def _blocks_at(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Find the block in each posting list that would contain the target entry, without moving the cursor."""
        blocks = self.block_of.take(cursors)
        needs_search = np.flatnonzero(self.block_end.take(blocks) <= targets)
        blocks[needs_search] = self.block_keys.searchsorted(
            self.list_key.take(cursors[needs_search]) + targets[needs_search]
        )
        return blocks

    def _seek(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first posting at or after its target entry. One step is usually enough."""
        needs_step = np.flatnonzero(self.entry.take(cursors) < targets)
        cursors[needs_step] = self.successor.take(cursors[needs_step])
        needs_search = needs_step[
            self.entry.take(cursors[needs_step]) < targets[needs_step]
        ]
        cursors[needs_search] = self.cursor_at.take(
            self.keys.searchsorted(
                self.list_key.take(cursors[needs_search]) + targets[needs_search]
            )
        )
        return cursors


def compute_corpus_statistics(
    words: np.ndarray, lengths: np.ndarray
) -> CorpusStatistics:
    """Compute corpus statistics from the given entries only."""
    terms, term_ids = np.unique(words, return_inverse=True)
    return CorpusStatistics(
        len(lengths), len(words), terms, np.bincount(_postings(term_ids, lengths)[1])
    )


def compute_bm25_weights(
    words: np.ndarray, lengths: np.ndarray, statistics: CorpusStatistics | None = None
) -> np.ndarray:
    """Compute each word's BM25 weight in its entry, splitting a term's weight evenly across its occurrences.

    If the entries are a subset of a corpus, pass the ``statistics`` of the full corpus.
    """
    corpus_stats = statistics or compute_corpus_statistics(words, lengths)
    entries, terms, postings = _postings(
        corpus_stats.terms.searchsorted(words), lengths
    )
    term_freq = np.bincount(postings)
    doc_freq = corpus_stats.having[terms]
    idf = np.log1p((corpus_stats.entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (
        1 - B + B * lengths[entries] * corpus_stats.entries / max(corpus_stats.words, 1)
    )
    return (idf * (K1 + 1) / (term_freq + length_norm))[postings]


def _postings(
    term_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry and term of each distinct posting, and the posting index of each word."""
    stride = term_ids.max(initial=0) + 1
    keys, postings = np.unique(owners(lengths) * stride + term_ids, return_inverse=True)
    return *np.divmod(keys, stride), postings
