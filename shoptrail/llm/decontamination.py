"""Detect training documents that contain benchmark questions or answers."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    compute_corpus_statistics,
    compute_bm25_weights,
)
from shoptrail.llm.hashing import hash_windows
from shoptrail.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
)
from shoptrail.llm.words import (
    UNCASED_PUNCTUATION_TABLE,
    Words,
    split_words,
    with_text_metrics,
)
from shoptrail.sources.scratch import store, unique_name

NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
# Captures everything before a text's last sentence or line (the question), then that sentence or line (the answer).
QUESTION_ANSWER_PATTERN = re.compile(r"(.*(?:[.?!:]\s|\n))\s*+(\S.*)", re.DOTALL)

LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakRules:
    """Settings for detecting and scoring benchmark leaks.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``run_words`` that also occur in the text. An item has leaked if the overlap of its question, or of the
    whole item, is at least ``min_overlap``, or if the text quotes ``quote_words`` consecutive words of it,
    which catches excerpts of long items. A question or answer shorter than ``run_words`` is matched in
    full, so a benchmark should not contain questions that are common phrases.

    Items are indexed in parts of at most ``part_words`` words, overlapping so that every quote falls
    entirely within one part. Text passages are twice as long and overlap by half, so a copied part falls
    entirely within one passage. A leak's score is the highest fraction of a part's maximum BM25 score
    reached by any passage.

    About ``index_bytes`` of item text is indexed at a time; a larger benchmark takes multiple passes.
    Term weights are computed over the whole benchmark, so results do not depend on the number of passes.
    """

    part_words: int = 64
    run_words: int = 4
    min_overlap: float = 0.5
    quote_words: int = 13
    index_bytes: int = 8 * 2**20


class _ItemParts:
    """Benchmark items, delimited by the input ``offsets``, split into overlapping parts.

    ``words`` holds the words of all parts, and ``places`` holds their positions in the input array.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, rules: LeakRules):
        item_lengths = np.diff(offsets)
        overlap = np.where(item_lengths > rules.part_words, rules.quote_words - 1, 0)
        part_counts = -(-(item_lengths - overlap) // (rules.part_words - overlap))
        item_idx = owners(part_counts)
        part_idx = concat_ranges(0, part_counts)
        start, next_start = (
            (item_lengths - overlap)[item_idx] * n // part_counts[item_idx]
            for n in (part_idx, part_idx + 1)
        )
        self.item_of = item_idx
        self.of_item = lengths_to_offsets(part_counts)
        self.lengths = next_start - start + overlap[item_idx]
        self.offsets, self.places = lengths_to_offsets(self.lengths), concat_ranges(
            offsets[item_idx] + start, self.lengths
        )
        self.words = words[self.places]


class _IndexedText:
    """The word hashes of one text, with sorted lookups cached for reuse across benchmark items."""

    def __init__(self, words: np.ndarray):
        self.words, self.runs = words, {}

    def shared_runs(self, other_words: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the n-grams of ``other_words`` that also occur in this text."""
        if ngram_size not in self.runs:
            self.runs[ngram_size] = np.sort(hash_windows(self.words, ngram_size))
        ngrams = self.runs[ngram_size]
        other_ngrams = hash_windows(other_words, ngram_size)
        return ngrams.searchsorted(other_ngrams) < ngrams.searchsorted(
            other_ngrams, "right"
        )

    def best_score(self, part: np.ndarray, weights: np.ndarray, stride: int) -> float:
        """Return the highest fraction of a part's weight matched by one passage of ``2 * stride`` words."""
        (terms, term_idx), (order, sorted_words) = (
            np.unique(part, return_inverse=True),
            self._sorted,
        )
        starts = sorted_words.searchsorted(terms)
        counts = sorted_words.searchsorted(terms, "right") - starts
        keys = order[concat_ranges(starts, counts)] // stride * len(terms) + owners(
            counts
        )
        passages, matched_terms = np.divmod(
            np.union1d(keys, keys + len(terms)), len(terms)
        )
        weights = np.bincount(term_idx, weights)
        return (
            np.bincount(passages, weights[matched_terms]).max(initial=0)
            / weights.cumsum()[-1]
        )

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.words)
        return order, self.words[order]


class LeakFinder:
    """Retrieve and verify leaks using a BM25 index of (item_id, question, answer) or (item_id, text) rows.

    A text's query consists of its words covered by an n-gram of any item, since no other word can
    contribute to an overlap or a quote. Each part's threshold is the minimum score a leak can have on
    that part, so retrieval has no false negatives.
    """

    def __init__(
        self,
        items: list[tuple],
        rules: LeakRules,
        statistics: CorpusStatistics | None = None,
    ):
        self.rules = rules
        self.item_ids = [item_id for item_id, *_ in items]
        words = _tokenize_items([texts for _, *texts in items], rules)
        self.words = words.hashes()
        self.offsets = words.offsets
        self.parts = parts = _ItemParts(self.words, self.offsets[::2], rules)
        self.weights = compute_bm25_weights(parts.words, parts.lengths, statistics)
        self.index = Bm25Index(
            parts.words, parts.lengths, self.weights, units=self._thresholds()
        )
        ngram_size = min(rules.run_words, rules.quote_words)
        self.runs = {ngram_size: np.unique(hash_windows(self.words, ngram_size))}
        for short_size in np.intersect1d(
            words.counts, np.arange(1, ngram_size)
        ).tolist():
            self.runs[short_size] = hash_windows(self.words, short_size)[
                self.offsets[:-1][words.counts == short_size]
            ]

    def find(self, texts: pa.Array) -> list[list[list[tuple]]]:
        """Return a single column containing the leaks found in each text."""
        words = _tokenize(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        for text_idx, candidates in self._retrieve(hashes, words.offsets).items():
            text = _IndexedText(
                hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            )
            for item_idx in candidates:
                if overlaps := self._verify(item_idx, text):
                    leaks[text_idx].append(
                        (
                            self.item_ids[item_idx],
                            self._score(item_idx, text),
                            *overlaps,
                        )
                    )
        return [leaks]

    def _thresholds(self) -> np.ndarray:
        """Compute the retrieval threshold of each part.

        The threshold is the lowest total weight of a quote, of ``min_overlap`` of the part's question
        words, or of ``min_overlap`` of all its words.

        A word shared by two parts is owned by the first. If an item or its question reaches a given
        overlap, so do the owned words of at least one of its parts.
        """
        parts = self.parts
        part_idx = owners(self.parts.lengths)
        quote_size = self.rules.quote_words
        thresholds = np.full(len(parts.lengths), np.inf)
        quote_starts = concat_ranges(
            parts.offsets[:-1], np.maximum(parts.lengths - quote_size + 1, 0)
        )
        np.minimum.at(
            thresholds,
            part_idx[quote_starts],
            sum(self.weights[quote_starts + shift] for shift in range(quote_size)),
        )
        owned = np.unique(parts.places, return_index=True)[1]
        owned = owned[np.lexsort([self.weights[owned], part_idx[owned]])]
        in_question = (
            parts.places[owned] < self.offsets[1::2][parts.item_of[part_idx[owned]]]
        )
        for positions in (owned, owned[in_question]):
            sizes = np.bincount(part_idx[positions], minlength=len(thresholds))
            is_required = (
                concat_ranges(0, sizes) / sizes[part_idx[positions]]
                < self.rules.min_overlap
            )
            min_weights = row_sums(
                self.weights[positions] * is_required, lengths_to_offsets(sizes)
            )
            np.minimum(thresholds, min_weights, out=thresholds, where=sizes > 0)
        return thresholds

    def _retrieve(self, hashes: np.ndarray, offsets: np.ndarray) -> dict[int, set[int]]:
        """Map each text index to its candidate items: those with a part whose threshold the text reaches."""
        positions = self._in_known_runs(hashes)
        radix = self.index.exhausted + 1
        keys = np.unique(
            (offsets.searchsorted(positions, "right") - 1) * radix
            + self.index.cursors(hashes[positions])
        )
        text_indices, starts, sizes = np.unique(
            keys // radix, return_index=True, return_counts=True
        )
        cursors = (keys % radix).astype(np.int32)
        candidates = defaultdict(set)
        # Bucket queries by length so that one long query does not add padding to all the others.
        widths = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            columns = np.arange(width)
            queries = cursors.take(starts[rows, None] + columns, mode="clip")
            queries[columns >= sizes[rows, None]] = self.index.exhausted
            for query_idx, part_idx, _ in self.index.search(queries, threshold=1):
                for text_idx, item_idx in zip(
                    text_indices[rows[query_idx]].tolist(),
                    self.parts.item_of[part_idx].tolist(),
                ):
                    candidates[text_idx].add(item_idx)
        return candidates

    def _in_known_runs(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the words covered by an n-gram that also occurs in a benchmark item."""
        is_covered = np.zeros(len(hashes), bool)
        for ngram_size, ngrams in self.runs.items():
            starts = np.flatnonzero(
                pc.is_in(pa.array(hash_windows(hashes, ngram_size)), pa.array(ngrams))
            )
            is_covered[starts[:, None] + np.arange(ngram_size)] = True
        return np.flatnonzero(is_covered)

    def _verify(self, item_idx: int, text: _IndexedText) -> list[float | None] | None:
        """Return an item's question and answer overlaps with the text, or None if the item has not leaked."""
        start, answer_start, stop = self.offsets[2 * item_idx : 2 * item_idx + 3]
        question_mask = self._covered(self.words[start:answer_start], text)
        answer_mask = self._covered(self.words[answer_start:stop], text)
        overlaps = [
            mask.mean() if len(mask) else None for mask in (question_mask, answer_mask)
        ]
        meets_min_overlap = (
            max(overlaps[0] or 0, np.append(question_mask, answer_mask).mean())
            >= self.rules.min_overlap
        )
        return (
            overlaps
            if meets_min_overlap or self._is_quoted(self.words[start:stop], text)
            else None
        )

    def _is_quoted(self, item_words: np.ndarray, text: _IndexedText) -> bool:
        return text.shared_runs(item_words, self.rules.quote_words).any()

    def _covered(self, words: np.ndarray, text: _IndexedText) -> np.ndarray:
        """Return a mask of the question or answer words covered by a shared n-gram.

        An input shorter than ``run_words`` is treated as a single n-gram.
        """
        if not len(words):
            return np.zeros(0, bool)
        ngram_size = min(self.rules.run_words, len(words))
        return np.convolve(
            text.shared_runs(words, ngram_size), np.ones(ngram_size, bool)
        )

    def _score(self, item_idx: int, text: _IndexedText) -> float:
        spans = (
            slice(*self.parts.offsets[part_idx : part_idx + 2])
            for part_idx in range(*self.parts.of_item[item_idx : item_idx + 2])
        )
        return max(
            text.best_score(
                self.parts.words[span], self.weights[span], self.rules.part_words
            )
            for span in spans
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items found anywhere in each text, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and either ``question`` and ``answer``, or ``text``. The last sentence
    of ``text`` is treated as the answer if at least ``rules.run_words`` words precede it. Matching ignores
    case and punctuation. Texts and items that are null or have no words match nothing, a missing question
    or answer has a null overlap, and items are deduplicated. Documents are not shuffled.
    """
    if not 0 < rules.min_overlap <= 1 or not 0 < rules.quote_words <= rules.part_words:
        raise ValueError(
            "min_overlap must be above 0 and at most 1, and quote_words from 1 to part_words"
        )
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(benchmark.columns)
        else ["text"]
    )
    items = store(
        benchmark.select(col("item_id").cast("bigint"), *text_cols).distinct()
    )
    pass_count = (
        1
        + (items.agg(F.sum(octet_length(concat_ws("", *text_cols)))).first()[0] or 0)
        // rules.index_bytes
    )
    items = items.withColumn("pass", pmod(xxhash64(*items.columns), lit(pass_count)))
    new_leaks_col = unique_name("found")
    previous_leaks = array()
    for pass_idx, statistics in enumerate(
        _compute_statistics_by_pass(items.select("pass", *text_cols), pass_count, rules)
    ):
        finder = LeakFinder(
            items.filter(col("pass") == pass_idx).drop("pass").collect(),
            rules,
            statistics,
        )
        # Materialize between passes so that a task never holds all the indexes at once.
        annotated = with_text_metrics(
            store(documents) if pass_idx else documents,
            finder.find,
            f"{new_leaks_col} {LEAKS_SCHEMA}",
        )
        documents = annotated.withColumn(
            "leaks", concat(previous_leaks, new_leaks_col)
        ).drop(new_leaks_col)
        previous_leaks = col("leaks")
    return documents.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": array_size("leaks") > 0}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated, returning only the input columns."""
    wrapped = documents.select(struct("*").alias("document"), "text")
    return (
        find_leaks(wrapped, benchmark, rules)
        .filter(~col("contaminated"))
        .select("document.*")
    )


def _compute_statistics_by_pass(
    items: DataFrame, pass_count: int, rules: LeakRules
) -> Iterator[CorpusStatistics]:
    """Yield corpus statistics over the parts of all (pass, texts...) rows, filtered to the terms of each pass."""
    counts = items.mapInArrow(
        partial(_count_terms, rules),
        "pass bigint, term bigint, parts bigint, words bigint",
    )
    sums = (F.sum(name).alias(name) for name in ("parts", "words"))
    counts = store(
        counts.groupBy("term").agg(*sums, collect_set("pass").alias("passes"))
    )
    totals = counts.filter(col("term").isNull()).select("parts", "words").first() or (
        0,
        0,
    )
    for pass_idx in range(pass_count):
        term_counts = (
            counts.dropna(subset="term")
            .filter(array_contains("passes", pass_idx))
            .select("term", "parts")
            .toArrow()
        )
        terms, order = np.unique(
            term_counts["term"].to_numpy().view(np.uint64), return_index=True
        )
        yield CorpusStatistics(*totals, terms, term_counts["parts"].to_numpy()[order])


def _count_terms(
    rules: LeakRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the parts that contain each term. Rows with a null term carry the total part and word counts."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(texts).fill_null(0).to_numpy()
            for texts in batch.columns[1:]
        )
        for row_slice in bounded_slices(row_bytes, rules.index_bytes):
            items_by_pass = defaultdict(list)
            for pass_idx, *texts in zip(*batch[row_slice].to_pydict().values()):
                items_by_pass[pass_idx].append(texts)
            for pass_idx, items in items_by_pass.items():
                words = _tokenize_items(items, rules)
                parts = _ItemParts(words.hashes(), words.offsets[::2], rules)
                statistics = compute_corpus_statistics(parts.words, parts.lengths)
                yield pa.record_batch(
                    {
                        "pass": np.full(len(statistics.terms) + 1, pass_idx),
                        "term": pa.concat_arrays(
                            [
                                pa.array(statistics.terms.view(np.int64)),
                                pa.nulls(1, pa.int64()),
                            ]
                        ),
                        "parts": np.append(statistics.having, statistics.entries),
                        "words": np.append(
                            np.zeros_like(statistics.having), statistics.words
                        ),
                    }
                )


def _tokenize_items(items: list[Sequence], rules: LeakRules) -> Words:
    """Tokenize items into alternating question and answer entries.

    A single-text item is left unsplit if its question would be shorter than ``run_words``, e.g. "Hello."
    """
    words = _tokenize(
        pa.array(
            [text or "" for texts in items for text in _split_question_answer(*texts)],
            pa.string(),
        )
    )
    is_unsplit = np.array([len(texts) == 1 for texts in items], bool) & (
        words.counts[::2] < rules.run_words
    )
    words.offsets[1::2][is_unsplit] = words.offsets[2::2][is_unsplit]
    return words


def _split_question_answer(*texts: str | None) -> tuple:
    if len(texts) == 2:
        return texts
    match = QUESTION_ANSWER_PATTERN.match((texts[0] or "").strip())
    return match.groups() if match else (texts[0], None)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_SEPARATOR, " "),
        UNCASED_PUNCTUATION_TABLE,
    )
