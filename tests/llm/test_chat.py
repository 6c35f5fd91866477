"""Test chat windowing: token budgets, repeated context, loss masks and lossless round trips."""

import hashlib
import random
from collections import defaultdict
from itertools import compress

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from shoptrail.llm.chat import WindowBudget, format_conversations, digest_conversations
from shoptrail.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    escape_role,
    parse_turns,
)
from shoptrail.llm.tokens import Tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# All test conversations are synthetic. These fragments attempt to inject turns or break the chat template.
ADVERSARIAL_FRAGMENTS = [TURN_START, TURN_END, "<", "|", "\\", "\n", "n", "assistant"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def rows():
    roles = "user", "assistant"
    rows = [
        (1, -1, "system", "be brief"),
        *((1, n, roles[n % 2], generate_text(n, n % 11)) for n in range(70)),
    ]
    rows += [
        (None, 10 * n, (*roles, "system")[n % 3], generate_text(n, 4))
        for n in range(24)
    ]
    rows += [
        (3, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "".join(ADVERSARIAL_FRAGMENTS)])
    ]
    rows += [(4, None, "assistant", "last"), (4, 0, None, None), (4, 0, "a\nb<|", "x")]
    rows += [(4, 1, "assistant", "twice")] * 2
    return random.Random(1).sample(rows, len(rows))


def group_ordered_turns(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join(
        f"{TURN_START}{escape_role(role)}\n{escape(text)}{TURN_END}\n"
        for role, text in turns
    )
    assert parse_turns(formatted) == turns
    assert formatted.count(TURN_START) == formatted.count(TURN_END) == len(turns)


def test_spans_retain_system_turn_and_history_within_budget():
    spans = WindowBudget(tokens=20, history_turns=2, history_tokens=7).spans(
        [2, 5, 4, 3, 4, 6, 8, 15, 30, 1], True, 0
    )
    expected = [
        ([], [0, 1, 2, 3, 4]),
        ([0, 3, 4], [5]),
        ([0, 5], [6]),
        ([0], [7]),
        ([0], [8]),
        ([0], [9]),
    ]
    assert [
        (repeated_turns, list(new_turns)) for repeated_turns, new_turns in spans
    ] == expected


@pytest.mark.parametrize("section_turns", [8, 256])
def test_windows_keep_turns_intact_and_mask_all_but_new_assistant_text(
    spark, tokenizer, rows, section_turns
):
    decoder = tokenizers.Tokenizer.from_str(tokenizer.definition)
    decoder.add_tokens([TURN_START, TURN_END])
    budget = WindowBudget(120, 2, 80, section_turns)
    conversations = group_ordered_turns(rows)
    turns_seen = defaultdict(int)
    for window in (
        format_conversations(table(spark, TURN_SCHEMA, rows), tokenizer, budget)
        .orderBy("first_turn")
        .collect()
    ):
        turns, window_turns, first_turn = (
            conversations[window.conv_id],
            parse_turns(window.text),
            window.first_turn,
        )
        repeated_turns, new_turns = (
            window_turns[: window.repeated_turns],
            window_turns[window.repeated_turns :],
        )
        assert (
            first_turn == turns_seen[window.conv_id]
            and new_turns == turns[first_turn : first_turn + len(new_turns)]
        )
        assert window.total_turns == len(turns)
        turns_seen[window.conv_id] += len(new_turns)
        if window.conv_id in (1, None) and first_turn:
            assert (
                repeated_turns
                == turns[: window.conv_id or 0] + turns[first_turn - 2 : first_turn]
            )
        assert (
            window.over_budget == (len(window.input_ids) > 120) <= (len(new_turns) == 1)
        )
        assistant_text = "".join(
            escape(text) for role, text in new_turns if role == "assistant"
        )
        assert (
            "".join(window.text[start:stop] for start, stop in window.loss_spans)
            == assistant_text
        )
        assert (
            decoder.decode(list(compress(window.input_ids, window.loss_mask)))
            == assistant_text
        )
        assert decoder.decode(window.input_ids) == window.text
    assert turns_seen == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize("section_turns", [5, 256])
def test_round_trip_digests_match_input(
    spark, tokenizer, rows, as_if_huge, section_turns
):
    expected = []
    for conv_id, turns in group_ordered_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(transcript).hexdigest(),
            hashlib.sha256(assistant_text.encode()).hexdigest(),
        )
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    turns = table(spark, TURN_SCHEMA, rows).withColumns(
        {"section": lit("x"), "count": lit(0)}
    )
    windows = format_conversations(
        turns, tokenizer, WindowBudget(60, 3, 30, section_turns)
    )
    reversed_windows = windows.repartition(1).sortWithinPartitions(
        "conv_id", desc("first_turn")
    )
    for input_df in (windows, reversed_windows, windows.repartition(3)):
        assert_same_rows(
            digest_conversations(input_df).drop("formatted_chars", "n_windows"),
            expected,
        )


def test_round_trip_detects_missing_and_duplicate_windows(spark, tokenizer):
    turns = table(
        spark,
        TURN_SCHEMA,
        [(1, n, "assistant", generate_text(n, 30)) for n in range(4)],
    )
    windows = format_conversations(turns, tokenizer, WindowBudget(tokens=10))
    assert_same_rows(
        digest_conversations(windows.filter("first_turn != 2")).select("n_turns"),
        [(3,)],
    )
    assert (
        digest_conversations(windows.union(windows)).agg(F.sum("n_turns")).first()[0]
        == 8
    )


def test_empty_input_produces_no_windows(spark, tokenizer):
    assert digest_conversations(
        format_conversations(table(spark, TURN_SCHEMA, []), tokenizer)
    ).isEmpty()
