"""Count hashed items, such as the words of a corpus, and assign IDs by frequency."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from shoptrail.llm.hash_arrays import ShardedHashTable
from shoptrail.llm.hashing import stable_argsort
from shoptrail.llm.ragged import run_offsets
from shoptrail.llm.shards import map_shards, row_schema, to_rows
from shoptrail.llm.words import iter_text_chunks, split_words
from shoptrail.operators.skew import get_target_task_count
from shoptrail.sources.scratch import store, workspace

# ID 0 denotes an unknown item. The other IDs below this one are reserved for callers' special tokens.
FIRST_ID = 3
# Number of items a task buffers before emitting partial counts.
COUNTED_AT_ONCE = 2**22
# Sized so that a shard's vocabulary fits in one task even if every word is unique.
TEXT_BYTES_PER_SHARD = 32 * 2**20
# Maximum number of shard files for a table that keeps only frequent items.
MOST_BOUNDED_SHARDS = 4096

COUNT_FIELDS = "item", "count"


@dataclass(frozen=True)
class Frequencies:
    """Frequency table of ``size`` distinct items with ``total`` occurrences.

    Each shard ranks its items by count, and IDs are assigned round-robin across shards. This gives frequent
    items small IDs without a global sort. If ``complete`` is false, rare items may have been pruned.
    """

    table: ShardedHashTable
    size: int
    total: int
    greatest_id: int
    complete: bool

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return a two-row array of item IDs and counts. Both are 0 for items not in the table."""
        return self.table.find(hashes)

    def counts(self, hashes: np.ndarray, if_unsure: int) -> np.ndarray:
        """Return each item's count, with ``if_unsure`` as the minimum if the table is incomplete."""
        return np.maximum(self.find(hashes)[1], 0 if self.complete else if_unsure)


def count_items(
    df: DataFrame,
    extract_hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    output_dir: str,
    shard_count: int,
    most_items: int | None = None,
) -> Frequencies:
    """Count the hashes extracted from all batches of ``df``.

    Tasks pre-aggregate, so only partial counts are shuffled however frequent an item is.

    Counts are exact. When they are only used for planning, ``most_items`` caps the size of the table that
    every task memory-maps: a shard that exceeds its share of the limit prunes its least frequent items.
    """
    shard_count = min(shard_count, MOST_BOUNDED_SHARDS) if most_items else shard_count
    table = ShardedHashTable(output_dir, shard_count, fields=2)
    shard_capacity = (most_items or 2**62) // shard_count

    def select_most_frequent(chunks: list[np.ndarray]) -> np.ndarray:
        item_counts = np.hstack(chunks)
        item_counts = item_counts.take(stable_argsort(item_counts[0]), axis=1)
        return item_counts.take(
            np.argsort(-item_counts[1], kind="stable")[:shard_capacity], axis=1
        )

    def flush_counts(buffer: list[np.ndarray]) -> list[pa.RecordBatch]:
        hashes = np.concatenate(buffer)
        buffer.clear()
        hashes.sort()
        offsets = run_offsets(hashes)
        items = hashes[offsets[:-1]].view(np.int64)
        return to_rows(
            np.stack([items, np.diff(offsets)]), table.shard_of(items), COUNT_FIELDS
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for hashes in extract_hashes(batch):
                buffer.append(hashes)
                if sum(map(len, buffer)) >= COUNTED_AT_ONCE:
                    yield from flush_counts(buffer)
        if buffer:
            yield from flush_counts(buffer)

    def build_shard(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks:
            buffer.append(chunk)
            if sum(buffered.shape[1] for buffered in buffer) > 2 * shard_capacity:
                buffer = [select_most_frequent(buffer)]
        hashes, counts = select_most_frequent(buffer)
        ids = FIRST_ID + shard + shard_count * np.arange(len(counts))
        table.write_shard(shard, hashes, np.stack([ids, counts]))
        yield pa.record_batch(
            {"size": [len(ids)], "total": [counts.sum()], "id": [ids.max(initial=0)]}
        )

    partial_counts = df.mapInArrow(count_partition, row_schema(COUNT_FIELDS))
    shard_stats = map_shards(
        partial_counts,
        shard_count,
        build_shard,
        "size bigint, total bigint, id bigint",
        summed=["count"],
    )
    # Materializing the shard stats releases the shuffle files, which would otherwise remain until garbage collection.
    with workspace(df.sparkSession) as scratch_dir:
        totals = store(shard_stats, scratch_dir).agg(
            F.sum("size"), F.sum("total"), F.max("id"), F.max("size") < shard_capacity
        )
        return Frequencies(table, *totals.first())


def count_words(
    documents: DataFrame, output_dir: str, max_words: int | None = None
) -> Frequencies:
    """Count the words of all texts and store the table in ``output_dir``, keyed by ``split_words`` hashes."""
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = max(
        get_target_task_count(documents.sparkSession),
        text_bytes // TEXT_BYTES_PER_SHARD,
    )
    return count_items(
        documents.select("text"), _hash_words, output_dir, shard_count, max_words
    )


def _hash_words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (split_words(texts).hashes() for (texts,) in iter_text_chunks(batch["text"]))
