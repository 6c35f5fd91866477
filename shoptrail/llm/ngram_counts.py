"""Distributed computation of the n-gram statistics for a Kneser-Ney model.

Highest-order n-grams are counted from the texts. Each lower order is derived from the distinct
n-grams of the order above: each contributes to its suffix's continuation count and its prefix's
follower statistics. All statistics are additive, so n-grams are sharded by their full hash, and
frequent words or contexts do not cause task skew.

A record holds an n-gram's word ids, model id and count. Lower-order records also hold
follower statistics: the sum of the followers' counts, and the number of followers with a count
of 1, 2 and 3+.

Most n-grams are rare and share the same few statistics. Each Spark row therefore stores one set of
statistics and lists the word ids of the n-grams that share it. The task that sorts a shard sums them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.frequencies import Frequencies
from shoptrail.llm.hash_arrays import ShardedHashTable
from shoptrail.llm.hashing import (
    distinct_low_cardinality,
    hash_columns,
    mix64,
    stable_argsort,
)
from shoptrail.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_run_ids,
    run_offsets,
)
from shoptrail.llm.shards import map_shards, to_list_rows
from shoptrail.llm.words import iter_text_chunks, split_words
from shoptrail.operators.skew import get_target_task_count
from shoptrail.sources import files
from shoptrail.sources.scratch import store, workspace

START, END = 1, 2
FOLLOWERS = "followers", "seen_once", "seen_twice", "seen_more"
FOLLOWER_FIELDS = len(FOLLOWERS)
TOKENS_PER_SHARD = 500_000
# Large tables are counted in this many hash ranges, so only one range's shuffle files are on disk
# at a time. Each range rescans the input, which is more expensive for texts than for stored rows.
TEXT_RANGES, STORED_RANGES = 2, 4
# Sorted ids are delta-encoded, and small row groups let each range skip the rows of other ranges.
LIST_STORAGE = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**18,
}
# Number of new records a task buffers before aggregating.
ADDED_AT_ONCE = 2**20
# A tally summarizes all n-grams of one order and model: their total count, followed by the counts
# of counts for 1, 2, 3, 4 and 5+.
TALLY_FIELDS = 6
TALLY = pa.field("tally", pa.list_(pa.int64()))


def count_ngrams(
    texts: DataFrame,
    vocabulary: Frequencies,
    order: int,
    model_count: int,
    folder: str,
    implicit_singletons: bool,
) -> tuple[list[ShardedHashTable], np.ndarray]:
    """Count n-grams in (text, model) rows. Return one table per order from 1, and tallies by order and model."""
    spark = texts.sparkSession
    shard_count = max(
        get_target_task_count(spark), vocabulary.total // TOKENS_PER_SHARD
    )
    tables = [
        ShardedHashTable(
            files.join(folder, f"{length}-grams"),
            shard_count if length > 1 else vocabulary.table.shard_count,
            fields=1 if length == order else 1 + FOLLOWER_FIELDS,
        )
        for length in range(1, order + 1)
    ]
    tallies = np.zeros((order, model_count, TALLY_FIELDS), np.int64)
    id_type = pa.int32() if vocabulary.greatest_id < 2**31 else pa.int64()
    max_ranges = 1 + vocabulary.total // (
        TOKENS_PER_SHARD * spark.sparkContext.defaultParallelism
    )

    def count_range(
        length: int, shards: range, higher_order_df: DataFrame | None
    ) -> DataFrame:
        if higher_order_df is None:
            count_partition = partial(
                _count_highest_order_ngrams, vocabulary, tables, id_type, shards
            )
            ngrams = texts.mapInArrow(
                count_partition, from_arrow_schema(_shuffle_schema(tables, id_type))
            )
        else:
            ngrams = higher_order_df.drop("tally").where(
                col("shard").between(shards[0], shards[-1])
            )
        min_count = 2 if implicit_singletons and length == order else 0
        finalize = partial(_finalize_shard, tables[:length], id_type, min_count, shards)
        schema = from_arrow_schema(
            _shuffle_schema(tables[: length - 1], id_type).append(TALLY)
        ).toDDL()
        return map_shards(
            ngrams.withColumn("shard", col("shard") - shards.start),
            len(shards),
            finalize,
            schema,
        )

    counts_df = None
    with workspace(spark) as scratch:
        for length in range(order, 0, -1):
            range_count = min(
                max_ranges, TEXT_RANGES if length == order else STORED_RANGES
            )
            ranges = _shard_ranges(tables[length - 1], range_count)
            range_dfs = [
                store(count_range(length, shards, counts_df), scratch, LIST_STORAGE)
                for shards in ranges
            ]
            counts_df = reduce(DataFrame.union, range_dfs)
            sums = [F.sum(col("tally")[1 + field]) for field in range(TALLY_FIELDS)]
            for model_id, *tally in (
                counts_df.dropna(subset="tally")
                .groupBy(col("tally")[0])
                .agg(*sums)
                .collect()
            ):
                tallies[length - 1, model_id] = tally
    return tables, tallies


def add_boundary_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with ``order - 1`` START tokens and one END. Return the sequence and its non-START positions."""
    offsets = lengths_to_offsets(lengths + order)
    sequence = np.full(offsets[-1], START)
    sequence[concat_ranges(offsets[:-1] + order - 1, lengths)] = ids
    sequence[offsets[1:] - 1] = END
    return sequence, np.flatnonzero(sequence != START)


def hash_ngrams(ngrams: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Hash (word ids..., model) columns in reverse order, so a key can be extended with a preceding word."""
    return hash_columns(ngrams[::-1])


def _shard_ranges(table: ShardedHashTable, count: int) -> list[range]:
    bounds = sorted({table.shard_count * i // count for i in range(count + 1)})
    return [range(start, stop) for start, stop in pairwise(bounds)]


def _count_highest_order_ngrams(
    vocabulary: Frequencies,
    tables: list[ShardedHashTable],
    id_type: pa.DataType,
    shards: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the highest-order n-grams that hash to ``shards``."""
    order, buffer = len(tables), []
    for batch in batches:
        for texts, model_ids in iter_text_chunks(batch["text"], batch["model"]):
            words = split_words(texts)
            unique_hashes, inverse = distinct_low_cardinality(words.hashes())
            sequence, _ = add_boundary_tokens(
                vocabulary.find(unique_hashes)[0].take(inverse), words.counts, order
            )
            ngrams = [
                sequence[shift : len(sequence) - order + 1 + shift]
                for shift in range(order)
            ]
            ngram_model_ids = np.repeat(model_ids.to_numpy(), words.counts + order)[
                order - 1 :
            ]
            shard_ids = tables[-1].shard_of(hash_ngrams([*ngrams, ngram_model_ids]))
            selected = np.flatnonzero(
                (ngrams[-1] != START)
                & (shard_ids >= shards.start)
                & (shard_ids < shards.stop)
            )
            buffer.append(
                np.stack(
                    [
                        *(field.take(selected) for field in [*ngrams, ngram_model_ids]),
                        np.ones_like(selected),
                    ]
                )
            )
            if sum(chunk.shape[1] for chunk in buffer) >= ADDED_AT_ONCE:
                yield _to_shuffle_batch(
                    tables, id_type, *_sum_by_key(_drain_buffer(buffer), order + 1)
                )
    if buffer:
        yield _to_shuffle_batch(
            tables, id_type, *_sum_by_key(_drain_buffer(buffer), order + 1)
        )


def _drain_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    records = np.hstack(buffer)
    buffer.clear()
    return records


def _shuffle_schema(tables: list[ShardedHashTable], id_type: pa.DataType) -> pa.Schema:
    """Return the schema of the rows shuffled to build ``tables[-1]``."""
    word_fields = {
        f"word{position}": pa.list_(id_type) for position in range(len(tables))
    }
    stat_fields = (
        ["model", "count", *FOLLOWERS[: tables[-1].fields - 1]] if tables else []
    )
    return pa.schema(
        {"shard": pa.int32(), **word_fields, **dict.fromkeys(stat_fields, pa.int64())}
    )


def _to_shuffle_batch(
    tables: list[ShardedHashTable],
    id_type: pa.DataType,
    keys: np.ndarray,
    sums: np.ndarray,
) -> pa.RecordBatch:
    """Pack ``sums`` into shuffle rows, using ``keys`` to assign them to the shards of ``tables[-1]``.

    Sorting by shard and a short hash of the statistics produces long lists. A secondary sort by the first
    word, except for very rare words, improves their compression.
    """
    length = len(tables)
    shards = tables[-1].shard_of(keys)
    stats_hash = (
        mix64(reduce(lambda acc, field: acc * 1021 + field, sums[length:])) >> 52
    )
    sort_indices = stable_argsort(
        shards << 32 | stats_hash.view(np.int64) << 20 | np.minimum(sums[0], 2**20 - 1)
    )
    return to_list_rows(
        sums.take(sort_indices, axis=1),
        shards[sort_indices],
        _shuffle_schema(tables, id_type),
    )


def _sum_parts_by_key(
    parts: Iterator[np.ndarray], n_key_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``_sum_by_key`` incrementally, so memory scales with distinct keys rather than input size."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(chunk.shape[1] for chunk in buffer[1:]) >= ADDED_AT_ONCE:
            buffer.append(_sum_by_key(_drain_buffer(buffer), n_key_fields)[1])
    return _sum_by_key(_drain_buffer(buffer), n_key_fields)


def _sum_by_key(
    records: np.ndarray, n_key_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group by the first ``n_key_fields`` fields and sum the rest. Return the key hashes and aggregated records."""
    keys, ngrams, sort_indices, offsets = _group_ngrams(records[:n_key_fields])
    return keys, np.vstack(
        [
            ngrams,
            *(
                _run_sums(field.take(sort_indices), offsets)
                for field in records[n_key_fields:]
            ),
        ]
    )


def _group_ngrams(
    ngrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group n-grams by hash. Return the distinct hashes, their n-grams, the sort indices and the group offsets."""
    keys = hash_ngrams(ngrams)
    sort_indices = stable_argsort(keys)
    offsets = run_offsets(keys := keys.take(sort_indices))
    return (
        keys.take(offsets[:-1]),
        ngrams.take(sort_indices.take(offsets[:-1]), axis=1),
        sort_indices,
        offsets,
    )


def _run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values).take(offsets))


def _aggregate_lower_order(
    words: list[np.ndarray], model_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and aggregated records for the suffixes and prefixes of distinct n-grams."""
    field_pairs = zip([*words[1:], model_ids], [*words[:-1], model_ids])
    keys, ngrams, sort_indices, offsets = _group_ngrams(
        np.block([list(pair) for pair in field_pairs])
    )
    # Mark suffixes with a sentinel count of zero; follower counts are always positive.
    follower_counts = np.concatenate([np.zeros_like(counts), counts]).take(sort_indices)
    buckets = (
        np.bincount(
            4 * offsets_to_run_ids(offsets) + np.minimum(follower_counts, 3),
            minlength=4 * len(keys),
        )
        .reshape(-1, 4)
        .T
    )
    return keys, np.stack(
        [*ngrams, buckets[0], _run_sums(follower_counts, offsets), *buckets[1:]]
    )


def _tally_by_model(model_ids: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    """Return ``[model_id, *tally]`` for each model among the given distinct n-grams."""
    unique_ids, inverse = distinct_low_cardinality(model_ids)
    tallies = np.bincount(
        TALLY_FIELDS * inverse + np.minimum(counts, 5),
        minlength=TALLY_FIELDS * len(unique_ids),
    )
    np.add.at(tallies, TALLY_FIELDS * inverse, counts)
    return np.column_stack([unique_ids, tallies.reshape(-1, TALLY_FIELDS)]).tolist()


def _finalize_shard(
    tables: list[ShardedHashTable],
    id_type: pa.DataType,
    least_stored: int,
    shards: range,
    place: int,
    parts: Iterator[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Write shard ``shards[place]`` of ``tables[-1]``, then yield its tallies and rows for the next lower order."""
    length = len(tables)
    table = tables[-1]
    shard = shards[place]
    keys, records = _sum_parts_by_key(parts, length + 1)
    to_write = records[length + 1] >= least_stored if least_stored else slice(None)
    table.write_shard(shard, keys[to_write], records[length + 1 :, to_write])

    nonzero_indices = np.flatnonzero(records[length + 1])
    *words, model_ids, counts = (
        field.take(nonzero_indices) for field in records[: length + 2]
    )
    schema = _shuffle_schema(tables[:-1], id_type).append(TALLY)
    yield pa.RecordBatch.from_pylist(
        [{"tally": tally} for tally in _tally_by_model(model_ids, counts)], schema
    )
    if length > 1:
        rows = _to_shuffle_batch(
            tables[:-1], id_type, *_aggregate_lower_order(words, model_ids, counts)
        )
        yield rows.append_column(TALLY, pa.nulls(len(rows), TALLY.type))
