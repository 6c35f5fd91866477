"""Pack documents into training sequences that each contain the same source mixture."""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.ragged import (
    bounded_slices,
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from shoptrail.llm.round_robin import DeficitRoundRobin, SharedQueue
from shoptrail.llm.tokens import Tokenizer
from shoptrail.llm.words import iter_text_chunks
from shoptrail.operators.numbering import sorted_ranges
from shoptrail.operators.skew import join_lookup_table
from shoptrail.sources.scratch import store

WINDOW = 2048
END_ID = 1
MAX_QUEUES = 64
# Larger chunks are more efficient because repeated words are encoded only once per chunk.
ENCODE_CHUNK_BYTES = 10 * 2**20
PLACEMENT_CHUNK_TOKENS = 2**18

PIECE_SCHEMA = """
    doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""
ENCODED_SCHEMA = "doc_id bigint, source string, queue int, place bigint, doc_tokens bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    window: int = WINDOW,
    shares: Mapping[str, float] | None = None,
    end_id: int = END_ID,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Split (doc_id, source, text) rows into pieces and assign them to sequences of ``window`` tokens.

    Each document is encoded as its token IDs followed by ``end_id``. Null text is treated as empty,
    and rows are not deduplicated. Every token belongs to exactly one piece, and only the last
    sequence can be partial. ``start`` is the piece's token offset within its document, and ``ids``
    contains little-endian 32-bit integers.

    Each source is a queue of documents ordered by doc_id and scheduled by deficit round-robin.
    ``shares`` maps sources to their fraction of each sequence until they are exhausted. The other
    sources split the remainder in proportion to size, so by default each sequence matches the corpus
    distribution. Null is treated as one source. Sources that are neither in ``shares`` nor among the
    ``max_queues`` largest by text size use a second-level round-robin, which avoids collecting them
    on a single node. The result is independent of input partitioning.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or min(shares.values(), default=1) <= 0
        or round(sum(shares.values()), 9) > 1
    ):
        raise ValueError(
            "window and shares must be positive, and the shares may add up to at most 1"
        )
    documents = documents.select(
        col("doc_id").cast("bigint"), col("source").cast("string"), "text"
    )
    sources = _select_queue_sources(documents, shares, max_queues)
    sort_keys = [col("queue"), col("source"), col("doc_id"), xxhash64("source", "text")]
    sorted_df = sorted_ranges(
        documents.withColumn("queue", _queue_index(sources)), sort_keys
    )

    id_type = np.min_scalar_type(max(tokenizer.size - 1, end_id))
    encoded_df = sorted_df.mapInArrow(
        partial(_encode_documents, tokenizer, end_id, id_type), ENCODED_SCHEMA
    )
    encoded_df = store(encoded_df.withColumn("range", spark_partition_id()))

    # The data is range-partitioned in queue order, so this collects at most (partitions + queues) rows.
    lengths = [0] * (len(sources) + 2)
    range_starts = {}
    for queue, range_id, n_tokens in sorted(
        encoded_df.groupBy("queue", "range").sum("doc_tokens").collect()
    ):
        range_starts[queue, range_id] = lengths[queue]
        lengths[queue] += n_tokens
    schedule = DeficitRoundRobin(
        lengths, _compute_queue_weights([None, *sources, None], lengths, shares), window
    )
    shared = SharedQueue(schedule, len(sources) + 1)
    dedicated_df = encoded_df.filter(col("queue") < shared.queue)
    shared_df = encoded_df.filter(col("queue") == shared.queue)
    pieces = dedicated_df.mapInArrow(
        partial(_split_into_pieces, schedule, range_starts, id_type), PIECE_SCHEMA
    )
    if not shared.length:
        return pieces
    source_aggs = F.min(struct("range", "place")).alias("source_start"), F.sum(
        "doc_tokens"
    ).alias("source_tokens")
    shared_df = join_lookup_table(
        shared_df, shared_df.groupBy("source").agg(*source_aggs), ["source"]
    )
    return pieces.union(
        shared_df.mapInArrow(
            partial(_split_shared_into_pieces, shared, range_starts, id_type),
            PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows of (sequence_id, n_tokens, piece_offsets, input_ids).

    ``piece_offsets`` marks the boundaries for attention masking. Short sequences are padded to
    ``window`` unless their length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    ids = concat(
        arrow_udf(_concat_token_ids, "array<int>")("pieces.ids"),
        array_repeat(lit(pad_id), pad_length),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        ids.alias("input_ids"),
    )


def _select_queue_sources(
    documents: DataFrame, shares: Mapping[str, float], max_queues: int
) -> list[str]:
    size = F.sum(coalesce(octet_length("text"), lit(0)) + 1)
    sizes_df = (
        documents.dropna(subset="source").groupBy("source").agg(size.alias("size"))
    )
    return sorted(
        {
            *shares,
            *(
                row.source
                for row in sizes_df.orderBy(desc("size"), "source").take(max_queues)
            ),
        }
    )


def _queue_index(sources: list[str]) -> Column:
    """Return the queue index: 0 for null, the 1-based position in ``sources``, or else the final shared queue."""
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return (
        when(position == 0, len(sources) + 1)
        .otherwise(coalesce(position, lit(0)))
        .cast("int")
    )


def _compute_queue_weights(
    sources: list[str | None], lengths: list[int], shares: Mapping[str, float]
) -> list[float]:
    """Return each queue's fraction of a window. If ``shares`` sums to 1, its sources are drained first."""
    remaining_share = max(1 - sum(shares.values()), 1e-12)
    unlisted_tokens = max(
        sum(length for source, length in zip(sources, lengths) if source not in shares),
        1,
    )
    return [
        shares.get(source, remaining_share * length / unlisted_tokens)
        for source, length in zip(sources, lengths)
    ]


def _encode_documents(
    tokenizer: Tokenizer,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and compute ``place``, its token offset within its queue in this partition."""
    tokens_per_queue = {}
    for batch in batches:
        for texts, rows in iter_text_chunks(
            batch["text"], batch.drop_columns("text"), size=ENCODE_CHUNK_BYTES
        ):
            ids, offsets = tokenizer.encode(texts)
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            queues = rows["queue"].to_numpy()
            positions = np.empty_like(sizes)
            for start, stop in pairwise(run_offsets(queues)):
                running_totals = tokens_per_queue.get(
                    queues[start], 0
                ) + lengths_to_offsets(sizes[start:stop])
                positions[start:stop], tokens_per_queue[queues[start]] = (
                    running_totals[:-1],
                    running_totals[-1],
                )
            new_columns = {
                "place": positions,
                "doc_tokens": sizes,
                "ids": to_binary(ids, lengths_to_offsets(sizes)),
            }
            yield pa.record_batch(
                dict(zip(rows.column_names, rows.columns)) | new_columns
            )


def _split_into_pieces(
    schedule: DeficitRoundRobin,
    range_starts: Mapping[tuple, int],
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each contiguous run of a queue's tokens at document and round-robin turn boundaries."""
    for batch in batches:
        queues, range_ids, positions, sizes = (
            batch[name].to_numpy() for name in ("queue", "range", "place", "doc_tokens")
        )
        for start, stop in pairwise(
            run_offsets(queues, range_ids, positions - lengths_to_offsets(sizes)[:-1])
        ):
            rows = batch[start:stop]
            base_offset = (
                range_starts[queues[start], range_ids[start]] + positions[start]
            )
            ids, document_starts = from_binary(rows["ids"], id_type)
            rounds, turn_starts, turn_offsets = schedule.turns(
                queues[start], base_offset, base_offset + len(ids)
            )
            turn_starts = turn_starts - base_offset
            bounds = np.union1d(document_starts, turn_starts[1:])
            turn_idx = np.searchsorted(turn_starts, bounds[:-1], "right") - 1
            yield _build_piece_batch(
                rows,
                id_type,
                bounds,
                rounds[turn_idx],
                turn_offsets[turn_idx] + bounds[:-1] - turn_starts[turn_idx],
            )


def _split_shared_into_pieces(
    shared: SharedQueue,
    range_starts: Mapping[tuple, int],
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each document in the shared queue at its source's round-robin turn boundaries."""

    def to_queue_offsets(range_ids: pa.Array, positions: pa.Array) -> np.ndarray:
        return positions.to_numpy() + [
            range_starts[shared.queue, range_id] for range_id in range_ids.to_pylist()
        ]

    for batch in batches:
        for chunk in bounded_slices(
            batch["doc_tokens"].to_numpy(), PLACEMENT_CHUNK_TOKENS
        ):
            rows = batch[chunk]
            sizes = rows["doc_tokens"].to_numpy()
            starts = to_queue_offsets(*rows["source_start"].flatten())
            doc_idx = owners(sizes)
            stops = starts + rows["source_tokens"].to_numpy()
            token_locations = (
                concat_ranges(
                    to_queue_offsets(rows["range"], rows["place"]) - starts, sizes
                ),
                starts[doc_idx],
                stops[doc_idx],
            )
            rounds = shared.round_of(*token_locations)
            bounds = run_offsets(doc_idx, rounds)
            offsets = shared.offsets(
                *(column[bounds[:-1]] for column in (rounds, *token_locations))
            )
            yield _build_piece_batch(
                rows, id_type, bounds, rounds[bounds[:-1]], offsets
            )


def _build_piece_batch(
    rows: pa.RecordBatch,
    id_type: np.dtype,
    bounds: np.ndarray,
    rounds: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of pieces by splitting the documents' concatenated token IDs at ``bounds``."""
    ids, document_starts = from_binary(rows["ids"], id_type)
    doc_idx = np.searchsorted(document_starts, bounds[:-1], "right") - 1
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_idx),
            "source": rows["source"].take(doc_idx),
            "start": bounds[:-1] - document_starts[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": rows["doc_tokens"].take(doc_idx),
            "sequence_id": rounds,
            "offset": offsets,
            "ids": to_binary(ids.astype("<u4"), bounds),
        }
    )


def _concat_token_ids(pieces: pa.Array) -> pa.Array:
    ids, offsets = from_binary(pieces.flatten(), "<i4")
    return to_lists(ids, offsets[lengths_to_offsets(pieces.value_lengths().to_numpy())])
