"""Test the URL filter's temporal join against a replay of the filter list history for each capture."""

import random
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit

from shoptrail.llm.url_filter import flag_blocked_captures, build_validity_intervals
from tests.support import assert_same_rows, at, physical_plan, table

CAPTURE_SCHEMA = "url string, fetched_at timestamp"
ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
SECONDS_PER_DAY = 86_400
# The hosts and filter lists in these tests are synthetic.
PATTERNS = [
    "test",
    "a.test",
    "b.a.test",
    "ba.test",
    "a.test/x",
    "a.test/x/y",
    "b.a.test/xy",
]


def replay_filter_entries(url, fetched_at, entries):
    if url is None or fetched_at is None:
        return False, 0, None, None
    parts, current_actions = urlsplit(url), {}
    history = [entry for entry in entries if entry[3] and entry[3] <= fetched_at]
    priority = {"block": 2, "allow": 1}
    for list_name, pattern, action, _, expires_at in sorted(
        history, key=lambda e: (e[3], priority.get(e[2], 0), e[4] or at(10**9))
    ):
        current_actions[list_name, pattern] = (
            action
            if action in priority and (expires_at is None or fetched_at < expires_at)
            else None
        )
    matches = []
    for (list_name, pattern), action in current_actions.items():
        host, slash, path = pattern.partition("/")
        if (
            action
            and f".{parts.hostname}".endswith(f".{host}")
            and f"{parts.path}/".startswith(f"{slash}{path}/")
        ):
            matches.append(
                (
                    -host.count("."),
                    -pattern.count("/"),
                    action == "allow",
                    list_name,
                    pattern,
                )
            )
    return (
        (not min(matches)[2], len(matches), *min(matches)[3:])
        if matches
        else (False, 0, None, None)
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("l", "HTTP://A.test./x/", "block", at(0), None),
        ("l", "a.test/x", "allow", at(0), None),
        *[("l", "a.test/x", "remove", at(30 * SECONDS_PER_DAY), None)] * 2,
        ("l", "a.test/x", "allow", at(31 * SECONDS_PER_DAY), at(99 * SECONDS_PER_DAY)),
        (None, "b.test", "block", at(5), None),
        ("l", "stillborn.test", "block", at(5), at(5)),
        *[
            ("l", pattern, "block", effective_at, None)
            for pattern, effective_at in [
                (None, at(0)),
                ("/x", at(0)),
                ("c.test", None),
            ]
        ],
    ]
    expected = [
        ("l", "a.test/x", "block", at(0), at(30 * SECONDS_PER_DAY)),
        entries[4],
        entries[5],
    ]
    assert_same_rows(
        build_validity_intervals(table(spark, ENTRY_SCHEMA, entries)), expected
    )


@pytest.mark.parametrize("huge", [False, True], ids=["small", "as if huge"])
def test_temporal_join_matches_filter_list_replay(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    choice = random.Random(1).choice
    timestamps = [None, *(at(day * SECONDS_PER_DAY) for day in range(0, 60, 2))]
    actions = ["block", "block", "allow", "remove", None]
    entries = [
        (
            choice("lm"),
            choice(PATTERNS),
            choice(actions),
            choice(timestamps),
            choice([None, choice(timestamps)]),
        )
        for _ in range(200)
    ]
    urls = [
        None,
        "https://other.example/a.test",
        "http://a.test@evil.example/",
        "HTTP://C.B.A.TEST:8080/xy?q#f",
    ]
    urls += [
        f"http://{pattern}{suffix}"
        for pattern in PATTERNS
        for suffix in ("", "/", "/x/y/z", "?x")
    ]
    captures = [(choice(urls), choice(timestamps)) for _ in range(600)] + [
        ("http://a.test/x", timestamps[9])
    ] * 300
    name_collision_df = table(spark, CAPTURE_SCHEMA, captures).withColumn(
        "pattern", lit(1)
    )
    flagged_df = flag_blocked_captures(
        name_collision_df, table(spark, ENTRY_SCHEMA, entries)
    )
    assert not any(
        operator in physical_plan(flagged_df)
        for operator in ("Python", "NestedLoop", "Cartesian")
    )
    result_df = flagged_df.select(
        "url", "fetched_at", "blocked", "n_active", "list_name", "pattern"
    )
    assert_same_rows(
        result_df,
        [(*capture, *replay_filter_entries(*capture, entries)) for capture in captures],
    )


def test_handles_malformed_urls_and_empty_tables(spark):
    urls = [
        "",
        "://",
        "http://",
        "http://[",
        "no url at all",
        "http://" + "a." * 5000 + "a.test" + "/x" * 5000,
    ]
    captures = table(spark, CAPTURE_SCHEMA, [(url, at(1)) for url in urls])
    blocklist = [
        ("l", pattern, "block", at(0), None) for pattern in ("a.test/x", urls[-1])
    ]
    entries = table(spark, ENTRY_SCHEMA, blocklist).drop("expires_at")
    assert_same_rows(
        flag_blocked_captures(captures, entries).select("url", "blocked"),
        [(u, u == urls[-1]) for u in urls],
    )
    assert flag_blocked_captures(captures, entries.limit(0)).filter(
        "NOT blocked"
    ).count() == len(urls)
    assert flag_blocked_captures(captures.limit(0), entries).isEmpty()
