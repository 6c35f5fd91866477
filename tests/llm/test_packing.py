"""Test token IDs against the tokenizers library, scheduling against a simulated round-robin, and packing round trips."""

import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoptrail.llm.packing import assemble_sequences, pack_documents
from shoptrail.llm.queries import packed_pieces
from shoptrail.llm.round_robin import SHARE_BITS, DeficitRoundRobin
from shoptrail.llm.tokens import DEFAULT_FILE, Tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, load_sample_rows
from tests.support import assert_same_rows, table

CORPUS_SCHEMA = "doc_id bigint, source string, text string"
FRAGMENTS = [
    *" \n\t\r\x1f\x85\xa0 　'.a7éß😀ミ",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]


def load_reference_tokenizer(filename=DEFAULT_FILE):
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], filename))
    )


def encode_with_reference(encoder, texts):
    return [
        encoding.ids
        for encoding in encoder.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def plain():
    return load_reference_tokenizer()


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference(tokenizer, plain, texts):
    assert encode_to_lists(tokenizer, texts) == encode_with_reference(plain, texts)


def test_fast_path_character_classes_match_reference(tokenizer, plain):
    texts = [f"a{chr(code)}'s {chr(code)}1  {chr(code)}. " for code in range(0x800)]
    assert tokenizer.ranks and encode_to_lists(
        tokenizer, texts
    ) == encode_with_reference(plain, texts)


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    word_bpe = Tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert encode_to_lists(word_bpe, EDGE_CASE_TEXTS[1:-2]) == encode_with_reference(
        load_reference_tokenizer("word_bpe_49k.json"), EDGE_CASE_TEXTS[1:-2]
    )


def test_schedule_matches_simulated_deficit_round_robin():
    schedule = DeficitRoundRobin([10**15] * 4, [5, 3, 0.01, 2], window=37)
    deficits = Counter()
    for round_id in range(300):
        capacity = 37
        for queue, share in zip(schedule.visits, schedule.shares):
            num_sent, deficits[queue] = divmod(
                deficits[queue] + Fraction(share, 2**SHARE_BITS) * capacity, 1
            )
            assert np.diff(
                schedule.sent(queue, np.array([round_id, round_id + 1]))
            ).tolist() == [[num_sent], [37 - capacity]]
            capacity -= num_sent
    assert schedule.sent(1, np.array([10**13]))[0] == pytest.approx(37e13 * 3 / 10.01)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 200), st.floats(0.001, 1)), max_size=6),
    st.integers(1, 40),
)
def test_schedule_fills_windows_without_gaps_or_overlaps(queues, window):
    schedule = DeficitRoundRobin([n for n, _ in queues], [w for _, w in queues], window)
    positions = []
    for queue in schedule.visits:
        rounds, starts, offsets = schedule.turns(queue, 0, queues[queue][0])
        for round_id, offset, size in zip(
            rounds, offsets, np.diff(starts, append=queues[queue][0])
        ):
            positions += [(round_id, offset + n) for n in range(size)]
    assert sorted(positions) == [
        divmod(position, window) for position in range(sum(n for n, _ in queues))
    ]


def test_packing_round_trips_documents_regardless_of_partitioning(
    spark, tokenizer, plain, as_if_huge
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 7 * seed) for seed in range(40))]
    rows = [
        (n - 3, ["hot", "hot", "b", None, f"rare{n}"][n % 5], text)
        for n, text in enumerate(texts)
    ]
    rows += [(None, "b", "no id"), rows[20]]
    corpus = table(spark, CORPUS_SCHEMA, rows).withColumns(
        {"queue": lit("x"), "ids": lit(1)}
    )
    pieces = pack_documents(corpus, tokenizer, window=100, max_queues=2)
    tokens, positions = Counter(), []
    for piece in pieces.collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        positions += [
            (piece.sequence_id, piece.offset + n) for n in range(piece.length)
        ]
    expected_ids = [
        [*ids, 1] for ids in encode_with_reference(plain, [text for *_, text in rows])
    ]
    assert tokens == Counter(
        (row[0], len(ids), *token)
        for row, ids in zip(rows, expected_ids)
        for token in enumerate(ids)
    )
    assert sorted(positions) == [
        divmod(position, 100) for position in range(tokens.total())
    ]
    assert_same_rows(
        pack_documents(corpus.repartition(7), tokenizer, window=100, max_queues=2),
        pieces,
    )


def test_windows_match_target_mixture_until_sources_are_exhausted(
    spark, tokenizer, as_if_huge
):
    rows = [(n, "abcc"[n % 4], " a" * 99) for n in range(120)]
    pieces = pack_documents(
        table(spark, CORPUS_SCHEMA, rows), tokenizer, window=100, shares={"a": 0.6}
    )
    for sequence_id, *token_counts in (
        pieces.groupBy("sequence_id")
        .pivot("source", list("abc"))
        .sum("length")
        .fillna(0)
        .collect()
    ):
        assert token_counts == pytest.approx(
            [60, 13.3, 26.7] if sequence_id < 50 else [0, 33.3, 66.7], abs=1.5
        )


def test_windows_preserve_source_shares_with_many_sources(spark, tokenizer, as_if_huge):
    rows = [(n, f"site{n // 2}", " a" * 99) for n in range(400)] + [
        (400, "book", " a" * 9999)
    ]
    pieces = pack_documents(
        table(spark, CORPUS_SCHEMA, rows), tokenizer, window=2500
    ).collect()
    token_counts = Counter()
    positions = defaultdict(list)
    for piece in sorted(pieces):
        token_counts[piece.source, piece.sequence_id] += piece.length
        positions[piece.source] += [
            2500 * piece.sequence_id + piece.offset + n for n in range(piece.length)
        ]
    for source, source_positions in positions.items():
        target = (
            pytest.approx([500] * 20, abs=1.5)
            if source == "book"
            else pytest.approx([10] * 20, abs=4)
        )
        assert [
            token_counts[source, sequence_id] for sequence_id in range(20)
        ] == target and source_positions == sorted(source_positions)
    assert sorted(sum(positions.values(), [])) == list(range(50_000))


@pytest.mark.parametrize(
    ("words", "last"), [(8, [257, 257, 1, 0, 0, 0]), (9, [257, 257, 257, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, words, last
):
    pieces = pack_documents(
        table(spark, CORPUS_SCHEMA, [(1, "s", " a" * words)]), tokenizer, window=6
    )
    assert_same_rows(
        assemble_sequences(pieces, 6),
        [(0, 6, [0], [257] * 6), (1, words - 5, [0], last)],
    )


def test_empty_corpus_returns_no_pieces_and_invalid_shares_raise(spark, tokenizer):
    assert pack_documents(table(spark, CORPUS_SCHEMA, []), tokenizer).isEmpty()
    with pytest.raises(ValueError, match="at most 1"):
        pack_documents(
            table(spark, CORPUS_SCHEMA, []), tokenizer, shares={"a": 0.7, "b": 0.7}
        )


def test_sample_piece_checksums_match_reference_token_ids(spark, sample_dir, plain):
    rows = load_sample_rows("documents")
    next_start = defaultdict(int)
    expected = encode_with_reference(plain, [row["text"] for row in rows])
    ids_by_doc = {
        row["doc_id"]: np.array([*ids, 1], "<u4") for row, ids in zip(rows, expected)
    }
    for piece in sorted(packed_pieces(spark, sample_dir).collect()):
        assert (
            piece.start == next_start[piece.doc_id]
            and piece.offset + piece.length <= 2048
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        next_start[piece.doc_id] += piece.length
    assert next_start == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
