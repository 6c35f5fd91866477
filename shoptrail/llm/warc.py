"""Read and write pages as WARC archives, with a capture index for lookups and range reads."""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    lit,
    make_dt_interval,
    octet_length,
    sha2,
    shiftright,
    split,
    struct,
    substring_index,
    translate,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.capture_index import BLOCK_LINES, CaptureIndex, IndexReader
from shoptrail.llm.task_files import SharedFolder
from shoptrail.llm.urls import reversed_host_key
from shoptrail.llm.warc_records import Record, read_record, write_record
from shoptrail.llm.words import CHUNK_BYTES, iter_text_chunks
from shoptrail.operators.skew import Lookup, get_target_task_count
from shoptrail.sources import files
from shoptrail.sources.scratch import store, workspace

MIN_REVISIT_BYTES = 100
# Size of each read task's LRU caches for open files and revisited payloads.
CACHE_SIZE = 8

# Schema of the JSON that follows the reversed-host key, timestamp, page ID and digest in an index line.
LOCATION = "file string, offset bigint, length bigint, original string"
PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Archive:
    """A folder of WARC files (``records``) and its capture index."""

    records: str
    index: CaptureIndex

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return the index lines of all captures with the same reversed-host key as an input ``url``."""
        return self.index.find(
            urls.select(concat(reversed_host_key(col("url")), lit(" ")).alias("prefix"))
        )

    def captures_under(self, hosts: DataFrame) -> DataFrame:
        """Return the index lines of all captures from each ``host`` and its subdomains."""
        host = substring_index(reversed_host_key(col("host")), ")", 1)
        prefixes = array(*(concat(host, lit(delimiter)) for delimiter in "),:"))
        return self.index.find(hosts.select(explode(prefixes).alias("prefix")))

    def read(self, captures: DataFrame) -> DataFrame:
        """Range-read the page for each index ``line`` and return the columns of ``PAGE_SCHEMA``.

        Revisit records get their payload from the original response, which is looked up in the index.
        Every payload is validated against its digest.
        """
        locations = captures.select(
            from_json(split("line", " ", 5)[4], LOCATION).alias("at")
        ).select("at.*")
        offset_bucket = shiftright("offset", 20)
        partitioned = locations.repartition(
            get_target_task_count(captures.sparkSession), "file", offset_bucket
        )
        sorted_locations = partitioned.sortWithinPartitions("file", "offset")
        pages = sorted_locations.mapInArrow(
            self._read_pages, from_arrow_schema(PAGE_SCHEMA)
        )
        return pages.withColumn("fetched_at", col("fetched_at").cast("timestamp"))

    def _read_pages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(self.index)
        open_file = lru_cache(CACHE_SIZE)(SharedFolder(self.records).open)

        def read_record_at(location: dict) -> Record:
            return read_record(
                open_file(location["file"]).read_at(
                    location["length"], location["offset"]
                )
            )

        @lru_cache(CACHE_SIZE)
        def load_payload(index_prefix: str) -> bytes:
            return read_record_at(
                json.loads(
                    next(reader.lines_with(index_prefix)).removeprefix(index_prefix)
                )
            ).payload

        pages, buffered_bytes = [], 0
        for location in (
            location for batch in batches for location in batch.to_pylist()
        ):
            fields, payload = read_record_at(location)
            pages.append(
                _to_page_row(
                    fields,
                    (
                        load_payload(location["original"])
                        if location["original"]
                        else payload
                    ),
                )
            )
            if (
                buffered_bytes := buffered_bytes
                + location["length"]
                + len(pages[-1]["payload"])
            ) > CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(pages, PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, PAGE_SCHEMA)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 1,
    block_lines: int = BLOCK_LINES,
) -> Archive:
    """Write one WARC record per (page_id, url, html) row to a new ``folder`` and build the capture index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page_id (nulls last)
    is written as a response and the rest as revisits. Null html becomes an empty payload and a null URL
    becomes ``about:blank``. Duplicate rows produce duplicate records. The record date is ``fetched_at``,
    or the Unix epoch if that is null or there is no such timestamp column.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce("html", lit("")).cast("binary")
    digest = sha2(payload, 256).alias("digest")
    captures = pages.select(
        _capture_struct(pages).alias("capture"), payload.alias("payload"), digest
    )
    with workspace(spark) as scratch_dir:
        originals = Lookup(
            store(_find_original_captures(captures, min_revisit_bytes), scratch_dir),
            "digest",
        )
        revisit_target = when(
            col("original.key") != col("capture.key"), col("original")
        )
        records = originals.join(captures, "left").withColumn(
            "original", revisit_target
        )
        write_files = partial(
            _write_files, files.join(folder, "records"), compression_level
        )
        index_lines = store(records.mapInArrow(write_files, "line string"), scratch_dir)
        CaptureIndex.build(index_lines, files.join(folder, "index"), block_lines)
    return open_archive(spark, folder)


def open_archive(spark: SparkSession, folder: str) -> Archive:
    """Open an existing archive in ``folder``."""
    folder = files.qualify_path(spark, folder)
    return Archive(
        files.join(folder, "records"),
        CaptureIndex.load(spark, files.join(folder, "index")),
    )


def _capture_struct(pages: DataFrame) -> Column:
    """Build the struct that identifies a page's record. It sorts by page_id, nulls last."""
    fetched_at = (
        col("fetched_at")
        if ("fetched_at", "timestamp") in pages.dtypes
        else lit(None).cast("timestamp")
    )
    since_epoch = make_dt_interval(secs=coalesce(unix_seconds(fetched_at), lit(0)))
    utc = (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")
    page_id = col("page_id").cast("bigint")
    key = (
        reversed_host_key(col("url")),
        translate(utc, "-: ", ""),
        coalesce(page_id.cast("string"), lit("-")),
    )
    return struct(
        page_id.isNull().alias("unnumbered"),
        page_id.alias("page_id"),
        concat_ws(" ", *key).alias("key"),
        "url",
        concat(translate(utc, " ", "T"), lit("Z")).alias("date"),
    )


def _find_original_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the first capture of each duplicated payload of at least ``min_bytes``."""
    by_digest = captures.where(octet_length("payload") >= min_bytes).groupBy("digest")
    return (
        by_digest.agg(F.min("capture").alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )


def _write_files(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per batch and yield its index lines. Files are content-addressed, so retries are idempotent."""
    for batch in batches:
        rows = batch.drop_columns("payload").to_pylist()
        file_name = f"{hashlib.sha256(repr(rows).encode()).hexdigest()[:32]}.warc.gz"
        index_lines = []
        payloads = (
            payload
            for (chunk,) in iter_text_chunks(batch["payload"])
            for payload in chunk.to_pylist()
        )
        SharedFolder(folder).write(
            file_name,
            _generate_gzip_members(file_name, rows, payloads, level, index_lines),
        )
        yield pa.record_batch({"line": pa.array(index_lines, pa.string())})


def _generate_gzip_members(
    file_name: str,
    rows: list[dict],
    payloads: Iterator[bytes],
    level: int,
    index_lines: list[str],
) -> Iterator[bytes]:
    """Yield each record of a file as a gzip member, appending its index line to ``index_lines``."""
    offset = 0
    for row, payload in zip(rows, payloads):
        member = write_record(payload=payload, level=level, **row)
        location = {"file": file_name, "offset": offset, "length": len(member)}
        if row["original"]:
            location["original"] = f"{row['original']['key']} {row['digest']} "
        index_lines.append(
            f"{row['capture']['key']} {row['digest']} {json.dumps(location)}"
        )
        offset += len(member)
        yield member


def _to_page_row(fields: dict[str, str], payload: bytes) -> dict:
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "fetched_at": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload,
    }
