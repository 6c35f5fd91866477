"""Test SimHash fingerprints, the Gray-order index and connected components against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm.components import connected_components
from shoptrail.llm.gray_index import GrayTree, compute_band_bounds, find_spanning_edges
from shoptrail.llm.queries import simhash_groups
from shoptrail.llm.simhash import drop_near_duplicates, near_duplicate_groups
from shoptrail.sources.datasets import write_dataset
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_ascii_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, table


def fingerprint(text):
    words = split_ascii_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components_brute_force(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_near_pairs_brute_force(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 5), (4, 8192), (0, 7), (9, 64)]
)
def test_index_components_match_brute_force(spark, as_if_huge, distance, block_size):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, *(rng.getrandbits(7) << 30 for _ in range(200))}
    for value in (rng.getrandbits(64) for _ in range(60)):
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            )
            fingerprints.add(value)
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    edges = collect_sorted_rows(
        find_spanning_edges(
            table(spark, "fingerprint bigint", zip(signed)),
            distance,
            block_size=block_size,
        )
    )
    assert find_components_brute_force(signed, edges) == find_components_brute_force(
        signed, find_near_pairs_brute_force(dict(zip(signed, signed)), distance)
    )


def test_every_four_bit_difference_is_found_in_some_rotation():
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 4)],
        np.uint64,
    )
    tree = GrayTree(np.zeros(1, np.uint64), 4)
    found = np.zeros(len(masks), bool)
    for rotation in compute_band_bounds(4)[:-1]:
        for query_ids, _ in tree.search(masks << rotation | masks >> -rotation % 64):
            found[query_ids] = True
    assert found.all()


def test_dense_group_produces_few_edges(spark):
    dense_df = spark.range(2048).withColumnRenamed("id", "fingerprint")
    assert find_spanning_edges(dense_df, 4).count() < 5 * 2048


def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 200)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    roots = find_components_brute_force(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        connected_components(table(spark, "a bigint, b bigint", edges)), expected
    )


def test_simhash_groups_match_brute_force(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        f"{generate_text(seed, 300)} {generate_text(99, n)}"
        for seed in range(6)
        for n in (0, 0, 2, 5, 9, 200)
    ]
    write_dataset(documents(spark, texts), str(tmp_path), "documents")
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    roots = find_components_brute_force(
        fingerprints, find_near_pairs_brute_force(fingerprints, 4)
    )
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    assert_same_rows(
        simhash_groups(spark, str(tmp_path)),
        [(n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints],
    )


def test_deduplication_keeps_first_row_per_group_and_preserves_columns(spark):
    rows = [
        (-5, "a b", "x"),
        (3, "A  b", None),
        (3, "other", "y"),
        (None, "a b", "z"),
        (None, "alone", "z"),
    ]
    rows += [(7, None, "w"), (7, None, "w"), (8, "", "v")]
    deduped_df = drop_near_duplicates(
        table(spark, "doc_id bigint, text string, fingerprint string", rows)
    )
    assert_same_rows(deduped_df, [rows[0], rows[2], *rows[4:6]])


def test_deduplication_breaks_ties_independently_of_input_order(spark, as_if_huge):
    rows = [
        (n, generate_text(n, 30), {"copy": copy % 2})
        for n in range(40)
        for copy in range(3)
    ]
    rows += [
        (50, "a b", None),
        (50, "A  b", None),
        (None, "c d", None),
        (None, "C d", None),
        (None, "c d", None),
    ]
    schema = "doc_id bigint, text string, rank map<string, int>"
    forward_result, reverse_result = (
        drop_near_duplicates(spark.createDataFrame(input_rows, schema))
        .orderBy("doc_id")
        .collect()
        for input_rows in (rows, rows[::-1])
    )
    assert [row.doc_id for row in forward_result] == [None, *range(40), 50]
    assert forward_result == reverse_result and all(
        tuple(row) in rows for row in forward_result
    )


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
