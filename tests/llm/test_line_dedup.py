"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from shoptrail.llm import set_join
from shoptrail.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from shoptrail.llm.queries import deduplicated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    split_ascii_words,
)
from tests.support import assert_same_rows, data_dir, physical_plan, table


def deduplicate_lines_brute_force(texts, threshold=0.8):
    seen, (numerator, denominator) = set(), Fraction(str(threshold)).as_integer_ratio()
    for doc_id, text in enumerate(texts):
        lines, kept_lines, removed_positions = (text or "").split("\n"), [], []
        for position, line in enumerate(lines):
            words = frozenset(split_ascii_words(line))
            if words and any(
                denominator * len(words & other) >= numerator * len(words | other)
                for other in seen
            ):
                removed_positions.append(position)
            else:
                kept_lines.append(line)
            seen.add(words)
        yield doc_id, text and "\n".join(kept_lines), sum(
            bool(split_ascii_words(line)) for line in lines
        ), len(removed_positions), removed_positions


def generate_near_duplicates(seed, num_docs):
    """Generate documents by mutating a few base lines, so many line pairs fall near any similarity threshold."""
    rng = random.Random(seed)

    def generate_line():
        words = generate_text(
            rng.randrange(3), rng.choice([3, 5, 10, 30, 400]), vocabulary=3000
        ).split()
        return " ".join(
            word if rng.random() > 0.1 else f"W{rng.randrange(40)}" for word in words
        )

    return [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 9)))
        for _ in range(num_docs)
    ]


@pytest.mark.parametrize(
    ("threshold", "slice_postings", "counted_words"),
    [(0.8, 9999, 9999), (0.8, 6, 60), (0.5, 25, 9999), (1, 3, 999)],
)
def test_removed_lines_match_brute_force(
    spark, monkeypatch, threshold, slice_postings, counted_words
):
    monkeypatch.setattr(set_join, "FIRST_QUOTA", 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(slice_postings, 120),
        *EDGE_CASE_TEXTS,
        "a b c d\na b c d e\na b c e f g\nE D C B F A",
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, texts), threshold, slice_postings, counted_words
    )
    assert_same_rows(deduped_df, deduplicate_lines_brute_force(texts, threshold))


def test_sample_deduplication_matches_brute_force(spark):
    texts = [row["text"] for row in load_sample_rows("documents", "sf0.001")]
    assert_same_rows(
        deduplicated_lines(spark, data_dir("sf0.001")),
        deduplicate_lines_brute_force(texts),
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = set_join.SetSimilarityJoin._verified
    pair_counts = []

    def spy_on_verify(join, pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, *args)

    monkeypatch.setattr(set_join.SetSimilarityJoin, "_verified", spy_on_verify)
    near_duplicates_df = documents(
        spark, [f"a b c d e f g h i j own{n}" for n in range(3000)]
    )
    assert (
        remove_repeated_lines(near_duplicates_df, slice_postings=500)
        .filter("n_removed = 0")
        .first()
        .doc_id
        == 0
    )
    assert sum(pair_counts) < 10 * 3000


def test_text_with_many_lines_is_split_once(spark):
    deduped_df = drop_repeated_lines(
        documents(spark, ["\n".join(f"line{n % 9}" for n in range(100_000))])
    )
    assert physical_plan(deduped_df).count("split(") == 1
    assert_same_rows(deduped_df, [(0, "\n".join(f"line{n}" for n in range(9)))])


def test_handles_unusual_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "first\nlate", 1),
        (-7, "first\n\nfirst", 2),
        (-7, "first\n\nfirst", 3),
    ]
    rows += [(4, "first\n", 4), (5, None, 5)]
    corpus = table(spark, "doc_id bigint, text string, n_lines int", rows)
    assert_same_rows(
        drop_repeated_lines(corpus),
        [(None, "late", 1), (-7, "first\n", 2), (-7, "first\n", 3), rows[4]],
    )


@pytest.mark.parametrize("texts", [[], [None, " \n"]])
def test_empty_or_blank_corpus_is_unchanged(spark, texts):
    assert_same_rows(
        remove_repeated_lines(documents(spark, texts)),
        deduplicate_lines_brute_force(texts),
    )
