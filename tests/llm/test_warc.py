"""Test WARC round trips and on-disk format, and capture index lookups against a full scan."""

import gzip
import hashlib
import random
import re

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from shoptrail.llm.capture_index import CaptureIndex, IndexReader
from shoptrail.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from shoptrail.llm.urls import reversed_host_key
from shoptrail.llm.warc import open_archive, write_archive
from shoptrail.llm.warc_records import read_record, write_record
from shoptrail.sources.datasets import write_dataset
from tests.llm.support import EDGE_CASE_TEXTS, load_sample_rows
from tests.support import assert_same_rows, at, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages: one resembling a WARC record, duplicates on both sides of the size threshold, and edge-case URLs.
HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    "é" * 50,
    "e" * 99,
]
URLS = [
    "http://a.example/",
    None,
    "",
    "http://a.example/x y\r\nForged: 1",
    "https://ü.example/é?b&a",
    "::",
    "\x85",
]
ROWS = [(20 - n, URLS[n % len(URLS)], HTML[n % len(HTML)]) for n in range(40)]


def test_reversed_host_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user:pw@WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "blog.example.com.:8080": "com,example,blog:8080)/",
        "http://[::1]/a b": "[::1])/a%20b",
        None: ")/",
    }
    urls = table(spark, "url string", zip(expected_keys))
    assert_same_rows(
        urls.withColumn("key", reversed_host_key(col("url"))), expected_keys.items()
    )


def test_archive_round_trips_all_page_payloads(spark, tmp_path, as_if_huge):
    rows = [*ROWS, ROWS[11], ROWS[37], (None, "http://a.example/", "é" * 50)]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id for other_id, _, other_html in ROWS if other_html == html
        )
        record_fields = (
            ("revisit", original_id)
            if len(payload) >= 100 and page_id != original_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    pages = table(spark, PAGE_SCHEMA, rows).withColumns(
        {"digest": lit(1), "fetched_at": lit("soon")}
    )
    write_dataset(pages, str(tmp_path), "pages")
    assert_same_rows(
        archived_pages(spark, str(tmp_path), str(tmp_path / "archive")), expected
    )

    record_types = []
    for path in (tmp_path / "archive" / "records").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n") and b"\nForged" not in header
            record_types.append(re.search(rb"WARC-Type: (\w+)", header)[1].decode())
            remaining = remaining[
                int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4 :
            ]
    assert sorted(record_types) == sorted(row[3] for row in expected)


def test_archived_sample_pages_match_sql_reference(spark, tmp_path):
    samples = [
        (100 + row["page_id"], row["url"], row["html"])
        for row in load_sample_rows("pages")
    ]
    pages = write_dataset(
        table(spark, PAGE_SCHEMA, [*ROWS, *samples]), str(tmp_path), "pages"
    )
    with duckdb.connect() as connection:
        expected = (
            connection.register("pages", pages.toArrow())
            .sql(ARCHIVED_PAGES_SQL)
            .fetchall()
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_reopened_archive_finds_captures_by_host_with_timestamps(spark, tmp_path):
    hosts = [
        "example.com",
        "blog.example.com",
        "example.com:81",
        "example-shop.com",
        "notexample.com",
    ]
    rows = [(n, f"http://{host}/", host, at(n)) for n, host in enumerate(hosts)]
    pages = table(spark, f"{PAGE_SCHEMA}, fetched_at timestamp", rows)
    write_archive(pages, str(tmp_path))
    archive = open_archive(spark, str(tmp_path))
    result_df = archive.read(
        archive.captures_under(
            table(spark, "host string", [("Example.com",), ("absent.org",)])
        )
    )
    assert_same_rows(
        result_df.select("page_id", "url", col("payload").cast("string"), "fetched_at"),
        rows[:3],
    )
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))


def test_index_lookup_matches_full_scan_and_reads_few_blocks(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(1)
    lines = ["".join(rng.choices("ab😀￿ ", k=6)) for _ in range(600)] + ["bbbbbb"] * 300
    prefixes = [
        "",
        "a",
        "b",
        "bbbbbb",
        "😀￿",
        "zzz",
        "\t",
        *(line[:5] for line in lines[:40]),
    ]
    index = CaptureIndex.build(
        table(spark, "line string", zip(lines)), tmp_path.as_uri(), block_lines=7
    )
    expected = [
        (prefix, line)
        for prefix in set(prefixes)
        for line in lines
        if line.startswith(prefix)
    ]
    assert_same_rows(
        index.find(table(spark, "prefix string", zip([*prefixes, None]))), expected
    )
    assert (
        len(index.parts) > 1
        and len(list(IndexReader(index).blocks_with(lines[0]))) <= 2
    )


def test_read_record_raises_on_digest_mismatch():
    capture = {"key": "k", "page_id": 1, "url": None, "date": "2024-01-01T00:00:00Z"}
    with pytest.raises(ValueError, match="does not match"):
        read_record(
            write_record(
                capture,
                b"changed on purpose",
                hashlib.sha256(b"true").hexdigest(),
                None,
                1,
            )
        )


def test_empty_archive_has_no_captures(spark, tmp_path):
    archive = write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert archive.read(archive.captures_of(table(spark, PAGE_SCHEMA, ROWS))).isEmpty()
