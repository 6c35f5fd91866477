"""Test text statistics against a pure-Python reference, and perplexity bands on synthetic and labelled documents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shoptrail.llm import ngram_counts
from shoptrail.llm.quality_rules import evaluate_quality, with_counts
from shoptrail.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    split_ascii_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, table

CORPUS_SCHEMA = "kind string, lang string, text string"


def compute_expected_counts(text):
    words = split_ascii_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a b",
        "a b c",
        "a b c",
        "a a a a",
        "a b c A b c",
        "x\r\nx\nx\r\n",
    ]
    counts_df = with_counts(documents(spark, texts).coalesce(1)).drop("text")
    assert_same_rows(
        counts_df, [(n, *compute_expected_counts(text)) for n, text in enumerate(texts)]
    )


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    # Synthetic data: two languages with different perplexities, a repeated template, noise and a mislabelled document.
    rng = random.Random(1)
    rows = [
        ("clean", "rich", generate_text(seed, 300, vocabulary=2000))
        for seed in range(150)
    ]
    rows += [
        ("clean", None, generate_text(seed, 300, vocabulary=80)) for seed in range(30)
    ]
    rows += [("template", "rich", " ".join(f"t{n}" for n in range(80)))] * 20
    rows += [
        ("noise", "rich", " ".join(str(rng.random()) for _ in range(80))),
        ("foreign", None, rows[0][2]),
    ]
    rows += [
        ("short", "rich", generate_text(1, 49)),
        ("loop", "rich", generate_text(1, 40) * 3),
        ("missing", "lonely", None),
    ]
    quality_df = evaluate_quality(
        table(spark, CORPUS_SCHEMA, rows).withColumns(
            {"kept": lit("?"), "min_perplexity": lit(0)}
        )
    )
    expected = [
        (kind, kind in ("short", "loop", "missing"), kind == "clean")
        for kind, *_ in rows
    ]
    assert_same_rows(quality_df.select("kind", "base_failed", "kept"), expected)


def test_rejects_frequent_boilerplate_with_trusted_corpus(spark):
    trusted_df = table(
        spark,
        CORPUS_SCHEMA,
        [("clean", "en", generate_text(seed, 300)) for seed in range(100, 150)],
    )
    rows = [("clean", "en", generate_text(seed, 300)) for seed in range(30)]
    rows += [
        ("menu", "en", generate_text(seed, 100).replace(" ", " | "))
        for seed in range(20)
    ]
    quality_df = evaluate_quality(table(spark, CORPUS_SCHEMA, rows), trusted=trusted_df)
    assert_same_rows(
        quality_df.select("kind", "kept").distinct(), [("clean", True), ("menu", False)]
    )


@pytest.mark.parametrize("ending", ["", " visitor {}"], ids=["exact", "near"])
def test_dominant_duplicates_do_not_skew_perplexity_band(spark, ending):
    # Synthetic data: duplicates of one text account for two thirds of the language's documents.
    rows = [
        ("clean", "en", generate_text(seed, 300, vocabulary=2000))
        for seed in range(100)
    ]
    rows += [
        ("copy", "en", generate_text(999, 200, vocabulary=2000) + ending.format(n))
        for n in range(200)
    ]
    quality_df = evaluate_quality(table(spark, CORPUS_SCHEMA, rows))
    assert_same_rows(
        quality_df.select("kind", "kept").distinct(), [("clean", True), ("copy", False)]
    )


def test_rejects_low_quality_text_despite_predictable_separators(spark):
    # Synthetic data: menus frequent enough for the model to learn, and a long text with no letters or digits.
    rng = random.Random(2)
    rows = [("clean", "en", generate_text(seed, 300)) for seed in range(80)]
    rows += [
        ("clean", "en", f"{generate_text(80, 150)} - {generate_text(81, 150)} ミ é")
    ]
    rows += [
        ("menu", "en", " | ".join(dict.fromkeys(generate_text(seed, 60).split())))
        for seed in range(100, 140)
    ]
    rows += [
        (
            "symbols",
            "en",
            " ".join("".join(rng.choices("#*$%&|<>", k=4)) for _ in range(5000)),
        )
    ]
    quality_df = evaluate_quality(table(spark, CORPUS_SCHEMA, rows))
    expected = [
        ("clean", False, True),
        ("menu", False, False),
        ("symbols", False, False),
    ]
    assert_same_rows(
        quality_df.select("kind", "base_failed", "kept").distinct(), expected
    )
    assert np.isfinite([row.perplexity for row in quality_df.collect()]).all()


def test_results_are_unchanged_when_bigrams_are_shuffled_per_range(spark, monkeypatch):
    def spy_on_map_shards(df, *args):
        if "word1" in df.columns:
            shuffle_sizes.append(df.count())
        return original_map_shards(df, *args)

    corpus = table(
        spark,
        CORPUS_SCHEMA,
        [
            (str(n), lang, generate_text(n, 300))
            for n, lang in enumerate(["en", None] * 10)
        ],
    )
    expected = collect_sorted_rows(evaluate_quality(corpus))
    shuffle_sizes = []
    original_map_shards = ngram_counts.map_shards
    monkeypatch.setattr(ngram_counts, "map_shards", spy_on_map_shards)
    monkeypatch.setattr(ngram_counts, "TOKENS_PER_SHARD", 1000)
    assert_same_rows(evaluate_quality(corpus), expected)
    assert len(shuffle_sizes) > 1 and sum(shuffle_sizes) < 20 * 300 / 10


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(table(spark, CORPUS_SCHEMA, [])).isEmpty()


def test_sample_documents_labelled_good_have_much_higher_pass_rate(spark, sample_dir):
    rows = {row.doc_id: row for row in document_quality(spark, sample_dir).collect()}
    expected = {
        row["doc_id"]: compute_expected_counts(row["text"])
        for row in load_sample_rows("documents")
    }
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == expected
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in load_sample_rows("labels")
    ]
    poor_pass_rate, good_pass_rate = (
        np.mean(
            [
                row.kept
                for label, row in labelled_rows
                if label == q and not row.base_failed
            ]
        )
        for q in (0, 1)
    )
    assert good_pass_rate == pytest.approx(1, abs=0.03) and poor_pass_rate < 0.25
