"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic contaminated documents."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, inline, transform

from shoptrail.llm.bm25 import Bm25Index
from shoptrail.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from shoptrail.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows, physical_plan, table

ITEM_SCHEMA = "item_id bigint, question string, answer string"
# Synthetic benchmark items.
QUESTION = "Which river flows past the old mill of Überlingen, and where does it end?"
ANSWER = "The little Aach ends in the lake"
LONG_QUESTION = generate_text(7, 500, vocabulary=9000)
BENCHMARK_ROWS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, None),
    (3, None, None),
    (None, "?", ""),
]
BENCHMARK_ROWS += [
    (10 + n, generate_text(10 + n, 30), generate_text(50 + n, 6)) for n in range(30)
]


def make_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def find_leaks_brute_force(texts, items):
    """Yield (doc_id, item_id) for each leak under the default rules. Texts and items must contain only plain words."""
    for doc_id, text in enumerate(texts):
        doc_ngrams = {
            ngram for n in (1, 2, 3, 4, 13) for ngram in make_ngrams(text.split(), n)
        }
        for item_id, *fields in items:
            question, answer = (field.split() for field in fields)
            field_ngrams = [
                enumerate(make_ngrams(words, min(4, len(words))))
                for words in (question, answer)
            ]
            question_hits, answer_hits = (
                len(
                    {
                        start + n
                        for start, ngram in ngrams
                        if ngram in doc_ngrams
                        for n in range(len(ngram))
                    }
                )
                for ngrams in field_ngrams
            )
            is_quoted = not doc_ngrams.isdisjoint(make_ngrams(question + answer, 13))
            if (
                is_quoted
                or 2 * question_hits >= len(question) > 0
                or 2 * (question_hits + answer_hits) >= len(question + answer)
            ):
                yield doc_id, item_id


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.8, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(3)
    entries = [
        (rng.zipf(1.3, size) % 500).tolist() for size in rng.integers(1, 25, 400)
    ]
    queries = rng.zipf(1.3, (60, 40)) % 600
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        weights = {
            t: math.log(401 / (doc_freq[t] + 0.5)) * tf / (tf + length_norm)
            for t, tf in Counter(entry).items()
        }
        for query_id, terms in enumerate(queries.tolist()):
            if (
                score := sum(weights.get(t, 0) for t in set(terms))
                / sum(weights.values())
            ) >= threshold - 1e-9:
                expected[query_id, entry_id] = score
    index = Bm25Index(np.concatenate(entries), np.array(list(map(len, entries))))
    batches = index.search(
        index.cursors(queries.ravel()).reshape(queries.shape), threshold
    )
    hits = [
        ((query_id, entry_id), score)
        for batch in batches
        for query_id, entry_id, score in zip(*batch)
    ]
    assert len(hits) == len(expected) > 0 and dict(hits) == pytest.approx(expected)


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(index_bytes=3000)], ids=["one index", "several"]
)
def test_detects_injected_items_at_any_offset(spark, rules):
    leaks_by_text = {
        f"{generate_text(100, n)} {QUESTION}\n{ANSWER} {generate_text(101, 200)}": [
            (1, 1.0, 1.0)
        ]
        for n in range(0, 140, 7)
    }
    leaks_by_text |= {
        f"{EDGE_CASE_TEXTS[-1]} “{QUESTION.upper().replace(' ', ' – ')}”": [
            (1, 1.0, 0.0)
        ],
        f"{QUESTION.replace('old', 'new')} {ANSWER}": [(1, 13 / 14, 1.0)],
        f"{LONG_QUESTION} {QUESTION}": [(1, 1.0, 0.0), (2, 1.0, None)],
        " ".join(reversed(f"{QUESTION} {ANSWER}".split())): [],
        **dict.fromkeys([*EDGE_CASE_TEXTS, ANSWER, generate_text(102, 3000)], []),
    }
    result_df = find_leaks(
        documents(spark, leaks_by_text),
        table(spark, ITEM_SCHEMA, BENCHMARK_ROWS),
        rules,
    )
    leaks = transform("leaks", lambda leak: leak.dropFields("score")).alias("leaks")
    expected = [
        (n, items, bool(items)) for n, items in enumerate(leaks_by_text.values())
    ]
    assert_same_rows(result_df.select("doc_id", leaks, "contaminated"), expected)


def test_detects_excerpt_of_long_item_but_not_reordered_words(spark):
    excerpts = [
        LONG_QUESTION.split()[start : start + 70] for start in range(0, 430, 13)
    ]
    snippets = [*excerpts, *map(sorted, excerpts)]
    texts = [
        f"{generate_text(200 + n, 5 * n)} {' '.join(words)} {generate_text(300 + n, 90)}"
        for n, words in enumerate(snippets)
    ]
    result_df = find_leaks(
        documents(spark, texts), table(spark, ITEM_SCHEMA, BENCHMARK_ROWS)
    )
    expected = [(n, [2] if n < len(excerpts) else []) for n in range(len(texts))]
    assert_same_rows(result_df.select("doc_id", "leaks.item_id"), expected)


def test_leaks_match_brute_force_for_quotes_questions_and_scattered_ngrams(spark):
    sizes = [(14, 34), (6, 50), (3, 40), (40, 2), (0, 30), (60, 5), (20, 150), (170, 0)]
    items = [
        (n, generate_text(400 + n, q, 9000), generate_text(500 + n, a, 9000))
        for n, (q, a) in enumerate(sizes)
    ]
    positives, borderline = [question for _, question, _ in items if question], []
    for _, question, answer in items:
        words = f"{question} {answer}".split()
        positives += map(" ".join, make_ngrams(words, 13))
        borderline += map(" ".join, make_ngrams(words, 12)[::5])
        borderline += [
            f" {generate_text(600, 150)} ".join(
                map(" ".join, make_ngrams(words, 4)[::step])
            )
            for step in (7, 8, 9)
        ]
    texts = [
        f"{generate_text(700 + n, n % 140)} {snippet} {generate_text(2000 + n, 30)}"
        for n, snippet in enumerate(positives + borderline)
    ]
    expected = list(find_leaks_brute_force(texts, items))
    assert (
        set(range(len(positives)))
        < {doc_id for doc_id, _ in expected}
        < set(range(len(texts)))
    )
    result_df = find_leaks(documents(spark, texts), table(spark, ITEM_SCHEMA, items))
    assert_same_rows(result_df.select("doc_id", explode("leaks.item_id")), expected)


def test_short_item_prefix_is_not_treated_as_question(spark):
    benchmark = table(spark, "item_id bigint, text string", [(1, f"Listen. {ANSWER}")])
    result_df = find_leaks(
        documents(spark, [f"Listen {generate_text(1, 50)}", ANSWER]), benchmark
    )
    assert_same_rows(
        result_df.select("doc_id", "leaks.question_overlap"), [(0, []), (1, [7 / 8])]
    )


def test_partial_match_scores_are_independent_of_pass_count(spark):
    corpus = documents(
        spark, [question for _, question, answer in BENCHMARK_ROWS if answer]
    )
    benchmark = table(spark, ITEM_SCHEMA, BENCHMARK_ROWS)
    single_pass_df, multi_pass_df = (
        find_leaks(corpus, benchmark, rules).select("doc_id", inline("leaks"))
        for rules in (LeakRules(), LeakRules(index_bytes=3000))
    )
    assert single_pass_df.filter("score < 0.99").count() >= 30
    assert_same_rows(multi_pass_df, single_pass_df)


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [
        (None, "clean", "x"),
        (None, "clean", "x"),
        (1, None, None),
        (1, QUESTION, "y"),
    ]
    corpus = table(spark, "doc_id bigint, text string, leaks string", rows)
    clean_df = drop_contaminated(corpus, table(spark, ITEM_SCHEMA, BENCHMARK_ROWS))
    assert "Exchange" not in physical_plan(clean_df)
    assert_same_rows(clean_df, rows[:3])
    assert_same_rows(drop_contaminated(corpus, table(spark, ITEM_SCHEMA, [])), rows)
    assert drop_contaminated(
        corpus.limit(0), table(spark, ITEM_SCHEMA, BENCHMARK_ROWS)
    ).isEmpty()


def test_detects_all_verbatim_sample_leaks_with_few_extra_matches(spark, sample_dir):
    items = load_sample_rows("benchmark")
    docs = load_sample_rows("documents")
    verbatim = {
        (row["doc_id"], item["item_id"])
        for row in docs
        for item in items
        if item["text"] in row["text"]
    }
    detected = {
        (row.doc_id, leak.item_id)
        for row in benchmark_leaks(spark, sample_dir).collect()
        for leak in row.leaks
    }
    assert verbatim and verbatim <= detected and len(detected) <= 1.1 * len(verbatim)
