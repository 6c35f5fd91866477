"""Format conversations as training windows that fit a token budget."""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    escape_role,
    parse_turns,
    unescape,
)
from shoptrail.llm.tokens import Tokenizer
from shoptrail.llm.words import iter_text_chunks
from shoptrail.operators.numbering import number_rows
from shoptrail.operators.skew import Lookup
from shoptrail.sources.scratch import store

SYSTEM, ASSISTANT = "system", "assistant"
# Why a turn is assigned to a section: retained system turn, history from the previous section, or the section's own turn.
RETAINED, HISTORY, OWN = range(3)
BATCH_ROWS = 256

WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "total_turns": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
READ_COLUMNS = (
    "conv_id",
    "total_turns",
    "first_turn",
    "repeated_turns",
    "text",
    "loss_spans",
)
WINDOW_OR_DIGEST_SCHEMA = pa.unify_schemas(
    [pa.schema(map(WINDOW_SCHEMA.field, READ_COLUMNS)), DIGEST_SCHEMA]
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    A window holds at most ``tokens`` tokens and repeats at most ``history_turns`` earlier turns totaling
    at most ``history_tokens``. A new window also starts every ``section_turns`` turns, so a conversation
    of any length can be split across tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def spans(
        self, token_counts: Sequence[int], has_system: bool, start: int
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the indices of the repeated turns and the new turns of each window, beginning at turn ``start``.

        The system turn is always retained. History is trimmed to make room for the first new turn.
        """
        offsets = list(accumulate(token_counts, initial=0))
        while start < len(token_counts):
            retained = [0] if has_system and start else []
            capacity = self.tokens - offsets[len(retained)]
            earliest = bisect_left(
                offsets,
                offsets[start]
                - min(self.history_tokens, capacity - token_counts[start]),
            )
            history_start = min(
                start, max(earliest, start - self.history_turns, len(retained))
            )
            stop = max(
                start + 1, bisect_right(offsets, offsets[history_start] + capacity) - 1
            )
            yield [*retained, *range(history_start, start)], range(start, stop)
            start = stop


class _Turn(NamedTuple):
    """A formatted turn. ``text`` and ``ids`` each have three segments: header, body and footer."""

    conv_id: int | None
    section: int
    reason: int
    role: str
    total_turns: int | None
    text: tuple[str, ...]
    ids: tuple[np.ndarray, ...]


def format_conversations(
    turns: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as windows of whole turns with schema ``WINDOW_SCHEMA``.

    Each of a conversation's ``total_turns`` is new in exactly one window. ``first_turn`` is the zero-based
    index of the window's first new turn. The leading ``repeated_turns`` are the initial system turn, if any,
    and recent history. ``loss_spans`` (code point offsets into ``text``) and ``loss_mask`` (one flag per token)
    cover only the bodies of new assistant turns. The turn delimiters use the first two token IDs after the
    tokenizer's vocabulary.

    A turn that exceeds the budget, alone or with the system turn, is not truncated; its window is flagged
    ``over_budget``. A null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last,
    then by role and text. Duplicate rows are kept as separate turns. Rows with a null conv_id form one
    conversation.
    """
    if not 0 <= budget.history_turns < budget.section_turns:
        raise ValueError(
            "history_turns must be less than section_turns and not negative"
        )
    text_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sections = _assign_sections(
        turns.select(col("conv_id").cast("bigint"), "turn", *text_cols), budget
    )
    partitioned = sections.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", "reason", *_turn_sort_keys()
    )
    return partitioned.mapInArrow(
        partial(_format_sections, tokenizer, budget), from_arrow_schema(WINDOW_SCHEMA)
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute a digest per conversation to detect lost, duplicated or injected turns.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_sha256``
    covers the unescaped text within the loss spans. Windows may arrive in any order.

    A conversation whose windows are all adjacent is digested map-side, so its text is not shuffled.
    Any other conversation is shuffled to a single task and streamed in order, since hashing is sequential.
    """
    pre_aggregated = windows.select(*READ_COLUMNS).mapInArrow(
        _digest_complete_conversations, from_arrow_schema(WINDOW_OR_DIGEST_SCHEMA)
    )
    partitioned = pre_aggregated.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return partitioned.mapInArrow(
        _digest_remaining_conversations, from_arrow_schema(DIGEST_SCHEMA)
    )


def _turn_sort_keys() -> list:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Replicate each turn to every section that needs it.

    Only multi-section conversations get row numbers and a ``total_turns`` value.
    """
    section_size = budget.section_turns
    turns = turns.withColumn("conversation", struct("conv_id"))
    long_convs = Lookup(
        store(turns.groupBy("conversation").count().where(col("count") > section_size)),
        "conversation",
    )
    unsplit = long_convs.join(turns, "left_anti") if long_convs.size else turns
    unsplit = unsplit.withColumns(
        {
            "section": lit(0).cast("bigint"),
            "reason": lit(OWN),
            "total_turns": lit(None).cast("bigint"),
        }
    )
    if not long_convs.size:
        return unsplit.drop("conversation")
    numbered = number_rows(
        long_convs.join(turns), [col("conv_id"), *_turn_sort_keys()]
    ).rows
    conv_starts = Lookup(
        store(numbered.groupBy("conversation").agg(F.min("position").alias("origin"))),
        "conversation",
    )
    indexed = conv_starts.join(numbered).withColumn(
        "place", col("position") - col("origin")
    )
    own_section = expr(f"place div {section_size}")
    last_section = expr(f"(count - 1) div {section_size}")
    is_retained = (col("place") == 0) & (col("role") == SYSTEM)
    last_target = when(is_retained, last_section).otherwise(
        least(
            last_section, expr(f"(place + {budget.history_turns}) div {section_size}")
        )
    )
    reason = (
        when(col("section") == own_section, OWN)
        .when(is_retained, RETAINED)
        .otherwise(HISTORY)
    )
    replicated = indexed.withColumn(
        "section", explode(sequence(own_section, last_target))
    ).withColumn("reason", reason)
    return unsplit.union(
        replicated.withColumnRenamed("count", "total_turns").select(*unsplit.columns)
    ).drop("conversation")


def _format_turns(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Turn]:
    for batch in batches:
        for texts, rows in iter_text_chunks(
            batch["text"], batch.select(_Turn._fields[:-2])
        ):
            headers = [f"{escape_role(role)}\n" for role in rows["role"].to_pylist()]
            bodies = [escape(text) for text in texts.to_pylist()]
            ids, offsets = tokenizer.encode(pa.array([*headers, *bodies, "\n"]))
            *ids, newline_ids = np.split(ids, offsets[1:-1])
            footer_ids = np.append(tokenizer.size + 1, newline_ids)
            for row, header, body, header_ids, body_ids in zip(
                rows.to_pylist(), headers, bodies, ids, ids[len(headers) :]
            ):
                text = TURN_START + header, body, f"{TURN_END}\n"
                yield _Turn(
                    **row,
                    text=text,
                    ids=(np.append(tokenizer.size, header_ids), body_ids, footer_ids),
                )


def _format_sections(
    tokenizer: Tokenizer, budget: WindowBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sections = groupby(
        _format_turns(tokenizer, batches), attrgetter("conv_id", "section")
    )
    return _to_batches(
        (
            window
            for _, turns in sections
            for window in _build_windows(list(turns), budget)
        ),
        WINDOW_SCHEMA,
    )


def _build_windows(turns: list[_Turn], budget: WindowBudget) -> Iterator[dict]:
    first = turns[0]
    context_count = sum(turn.reason != OWN for turn in turns)
    has_system = first.reason == RETAINED or (
        first.section == 0 and first.role == SYSTEM
    )
    for repeated, new in budget.spans(
        [sum(map(len, turn.ids)) for turn in turns], has_system, context_count
    ):
        turn_indices = [*repeated, *new]
        texts = [segment for i in turn_indices for segment in turns[i].text]
        ids = [segment for i in turn_indices for segment in turns[i].ids]
        loss_flags = [
            flag
            for i in turn_indices
            for flag in (False, i in new and turns[i].role == ASSISTANT, False)
        ]
        char_offsets, loss_mask = list(
            accumulate(map(len, texts), initial=0)
        ), np.repeat(loss_flags, list(map(len, ids)))
        yield {
            "conv_id": first.conv_id,
            "total_turns": first.total_turns or len(turns),
            "first_turn": first.section * budget.section_turns
            + new.start
            - context_count,
            "repeated_turns": len(repeated),
            "text": "".join(texts),
            "loss_spans": [
                (char_offsets[i], char_offsets[i + 1])
                for i, flag in enumerate(loss_flags)
                if flag
            ],
            "input_ids": np.concatenate(ids).astype(np.int32),
            "loss_mask": loss_mask,
            "over_budget": len(loss_mask) > budget.tokens,
        }


def _to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for _, chunk in iter_text_chunks(batch["text"], batch)
        for row in chunk.to_pylist()
    )


def _to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, BATCH_ROWS)
    )


def _digest_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of adjacent windows that covers a whole conversation with its digest; pass the rest through."""

    def pre_aggregate() -> Iterator[dict]:
        for conv_id, adjacent in groupby(_to_rows(batches), itemgetter("conv_id")):
            for windows in batched(adjacent, BATCH_ROWS):
                digest = _digest_conversation(
                    conv_id, sorted(windows, key=itemgetter("first_turn"))
                )
                yield from (
                    [digest]
                    if digest["n_turns"] == windows[0]["total_turns"]
                    else windows
                )

    return _to_batches(pre_aggregate(), WINDOW_OR_DIGEST_SCHEMA)


def _digest_remaining_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass existing digests through and digest the sorted windows of each remaining conversation."""
    groups = groupby(
        _to_rows(batches), lambda row: (row["conv_id"], row["first_turn"] is None)
    )
    digests = (
        rows if is_digested else [_digest_conversation(conv_id, rows)]
        for (conv_id, is_digested), rows in groups
    )
    return _to_batches(chain.from_iterable(digests), DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        new_turns = parse_turns(window["text"])[window["repeated_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["stop"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, count in zip(
            counts, (len(new_turns), len(loss_text), len(window["text"]), 1)
        ):
            counts[name] += count
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
