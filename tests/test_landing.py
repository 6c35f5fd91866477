"""Tests for converting exported rows to landing tables and flattening their JSON payloads."""

import hashlib
import json
import math
import struct
from datetime import datetime
from decimal import Decimal

from shoptrail.operators.flatten import (
    flatten_browsing,
    flatten_content,
    flatten_search,
)
from shoptrail.operators.landing import land_browsing, land_content, land_search
from tests.support import (
    MONDAY,
    MONDAY_MS,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    table,
)


def test_browsing_payload_has_all_keys_and_minimal_escapes(spark):
    events_df = table(
        spark,
        "browsing_train",
        [(None, "Page view", 'dé"tail\\', None, MONDAY_MS, "u/1")] * 2,
    )
    payload = '{"event_type":"Page view","product_action":"dé\\"tail\\\\","product_sku_hash":"","hashed_url":"u/1"}'
    assert_same_rows(
        land_browsing(events_df, "shop"), [(None, MONDAY, "shop", payload)] * 2
    )


def test_browsing_round_trips_through_landing_and_flattening(spark):
    values = ["it's", '"', "a,b}", "ミ\n😀", " "]
    events_df = table(
        spark,
        "browsing_train",
        [("s", value, value, value, None, value) for value in values],
    )
    expected = [("s", "shop", None, value, value, value, value) for value in values]
    assert_same_rows(flatten_browsing(land_browsing(events_df, "shop")), expected)


def test_land_search_explodes_results_into_ranked_rows(spark):
    searches = [
        ("a", MONDAY_MS, "['x', , 'x']", "[0.5, 1]"),
        ("b", None, "[ ]", "[5e-1,1.0]"),
        ("c", None, None, None),
    ]
    digest, empty_digest = (
        hashlib.sha256(packed).hexdigest()
        for packed in (struct.pack("<2d", 0.5, 1), b"")
    )

    def make_row(session_id, timestamp, sku, rank, query, vector):
        payload = {
            "product_sku_hash": sku,
            "rank": rank,
            "query": query,
            "query_vector": vector,
        }
        return (
            session_id,
            timestamp,
            "shop",
            query,
            json.dumps(payload, separators=(",", ":")),
        )

    expected = [
        make_row("a", MONDAY, sku, str(rank), digest, "[0.5, 1]")
        for rank, sku in enumerate(["x", "", "x"], 1)
    ]
    expected += [
        make_row("b", None, "", "", digest, "[5e-1,1.0]"),
        make_row("c", None, "", "", empty_digest, ""),
    ]
    assert_same_rows(
        land_search(table(spark, "search_train", searches), "shop"), expected
    )


def test_content_payload_contains_parsed_vectors(spark):
    products_df = table(
        spark,
        "sku_to_content",
        [("a", "[1, n/a]", None, None), ("b", "", "[2e-5]", "tier 7")],
    )
    landing_df = land_content(products_df, "shop")
    loaded_at = datetime(2021, 6, 5, 1, 19, 47)
    expected = [
        ("a", loaded_at, "shop", [1.0, math.nan], []),
        ("b", loaded_at, "shop", [], [2e-5]),
    ]
    assert_same_rows(landing_df.drop("metadata"), expected)
    assert [
        json.loads(payload)
        for _, payload in collect_sorted_rows(
            landing_df.select("product_sku_hash", "metadata")
        )
    ] == [
        {"item_vector": [1.0, "NaN"], "image_vector": [], "price_bucket": ""},
        {"item_vector": [], "image_vector": [2e-5], "price_bucket": "tier 7"},
    ]


def test_extracts_fields_only_from_single_well_formed_json_object(spark):
    # The malformed payloads are synthetic.
    valid_json = '{"event_type": "a"}'
    cases = {
        valid_json: ("a", None),
        "{'hashed_url': '', 'event_type': ' A '}": (" A ", ""),
        '{"event_type": 5, "hashed_url": true}': ("5", "true"),
        '{"context": {"event_type": "inner"}, "hashed_url": "d\'o"}': (None, "d'o"),
        '{"Event_Type": "a", "hashed_url": null}': (None, None),
        '{"event_type": 12345678.5, "hashed_url": 1.50}': ("12345678.5", "1.50"),
        "{'event_type':-0, 'x': [1.0, {'y': 2e3}], 'hashed_url' : 1E+400 }": (
            "-0",
            "1E+400",
        ),
        '{"event_type": "at \\": 1.50 it\'s", "hashed_url": 0.10}': (
            "at \": 1.50 it's",
            "0.10",
        ),
        json.dumps({"long": '\\"' * 50_000, "event_type": 2.5, "_seal": [1]}): (
            "2.5",
            None,
        ),
    }
    malformed = [
        '{"event_type": "a", "hashed_url": "cut',
        f"{valid_json} more",
        valid_json * 2,
        f"{valid_json},{valid_json}",
    ]
    malformed += [
        f"[{valid_json}]",
        f"{valid_json}]",
        "{}",
        "plain words",
        "7",
        "",
        None,
    ]
    malformed += [
        f"{valid_json},{{}}] junk",
        f'{valid_json},{{"_seal":0}}]',
        '{"event_type": 01.5}',
        '{"event_type": 1.5.2}',
    ]
    cases |= dict.fromkeys(malformed, (None, None))
    landing_df = table(
        spark, "browsing_raw", [(payload, None, None, payload) for payload in cases]
    )
    flattened_df = flatten_browsing(landing_df).select(
        "session_id_hash", "event_type", "hashed_url"
    )
    assert_same_rows(
        flattened_df, [(payload, *fields) for payload, fields in cases.items()]
    )


def test_payload_is_parsed_once_for_all_fields(spark, sample_dir):
    plan = physical_plan(
        flatten_browsing(spark.read.parquet(f"{sample_dir}/browsing_raw.parquet"))
    )
    assert plan.count("from_json") == 1


def test_rank_accepts_only_integral_numbers_or_digit_strings(spark):
    ranks = {"3": 3, '"03"': 3, "3.0": 3, "-2": -2}
    ranks |= dict.fromkeys(
        ['""', '"3.0"', '" 3"', "3.5", "true", "[3]", "null", "2147483648"]
    )
    landing_df = table(
        spark,
        "search_raw",
        [(rank, None, None, None, f'{{"rank": {rank}}}') for rank in ranks],
    )
    assert_same_rows(
        flatten_search(landing_df).select("session_id_hash", "rank"), ranks.items()
    )


def test_flatten_content_returns_vectors_as_strings_and_arrays(spark):
    payloads = {
        "a": "{'item_vector': [1, 'NaN'], 'image_vector': [], 'price_bucket': '7.5'}",
        "b": '{"item_vector": "none", "image_vector": [0.5], "price_bucket": 2.5}',
        "c": "{'price_bucket': '3', 'item_vector': [1, ",
        "d": "{'item_vector': '[1,2]', 'price_bucket': 2.49999999999999999999}",
    }
    landing_df = table(
        spark,
        "content_raw",
        [(sku, MONDAY, None, payload) for sku, payload in payloads.items()],
    )
    expected = [
        ("a", None, MONDAY, '[1.0,"NaN"]', "[]", Decimal(8), [1.0, math.nan], []),
        ("b", None, MONDAY, None, "[0.5]", Decimal(3), None, [0.5]),
        ("c", None, MONDAY, None, None, None, None, None),
        ("d", None, MONDAY, None, None, Decimal(2), None, None),
    ]
    assert_same_rows(flatten_content(landing_df), expected)
