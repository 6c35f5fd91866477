"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from shoptrail.operators import carts, recommend
from shoptrail.operators.products import detail_events
from shoptrail.quality import audits
from shoptrail.queries.reports import prediction_summary
from shoptrail.sources.datasets import write_dataset
from tests.support import assert_same_rows, at, make_browsing_row, table

ACTION_SCHEMA = "session_id_hash string, organization_id string, server_timestamp timestamp, normalized_action string"
SPLIT_SESSION_SCHEMA = "session_id_hash string, skus array<string>, split string"
SPLIT_BY_SESSION = {
    "aaab": "train",
    "abc": "train",
    "ca": "valid",
    "ab": "valid",
    "az": "valid",
}


def split_sessions(spark):
    return table(
        spark,
        SPLIT_SESSION_SCHEMA,
        [(skus, list(skus), split) for skus, split in SPLIT_BY_SESSION.items()],
    )


def test_daily_abandonment_groups_by_session_start_date(spark):
    actions_by_session = {
        "bought": "add purchase",
        "left": "add",
        "left too": "detail add",
        "odd": "purchase add",
        "idle": "detail",
    }
    rows = [
        (session_id, "o", at(86_399 + i), action)
        for session_id, actions in actions_by_session.items()
        for i, action in enumerate(actions.split())
    ]
    report_df = carts.daily_abandonment(
        table(spark, ACTION_SCHEMA, [*rows, ("next day", None, at(86_400), "detail")])
    )
    assert_same_rows(
        report_df,
        [
            ("o", date(2024, 3, 4), 5, 4, 1, 2, 2 / 3),
            (None, date(2024, 3, 5), 1, 0, 0, 0, None),
        ],
    )


def test_price_bucket_uses_first_non_empty_sku_added_to_cart(spark):
    events = [
        ("s", 1, "add", ""),
        ("s", 2, "add", "cheap"),
        ("s", 3, "add", "dear"),
        ("s", 4, "purchase", None),
    ]
    events += [
        ("t", 1, "add", "dear"),
        ("t", 1, "add", "cheap"),
        ("u", 1, "add", "dear"),
        ("v", 1, "add", "unlisted"),
    ]
    catalogue_df = table(
        spark,
        "sku_to_content",
        [("cheap", None, None, "1.5"), ("dear", None, None, "9.0")],
    )
    report_df = carts.abandonment_by_price(
        table(spark, "browsing_train", [make_browsing_row(*row) for row in events]),
        catalogue_df,
    )
    assert_same_rows(
        report_df, [(Decimal(2), 2, 1, 0.5), (Decimal(9), 1, 1, 1.0), (None, 1, 1, 1.0)]
    )


def test_catalogue_coverage_distinguishes_unknown_skus_from_missing_vectors(spark):
    catalogue_df = table(
        spark,
        "sku_to_content",
        [("good", str([1] * 48), None, None), ("flat", "[0]", None, None)],
    )
    browsing_df = table(
        spark,
        "browsing_train",
        [
            make_browsing_row("s", 1, "detail", sku)
            for sku in ("good", "new", "new", "")
        ],
    )
    requests_df = table(spark, "rec_requests", [(1, at(0), "flat,,flat, good")])
    report_df = audits.catalogue_coverage(
        catalogue_df, browsing_df, table(spark, "search_train", []), requests_df
    )
    assert_same_rows(
        report_df,
        [
            ("browsing", 3, 2, 2, 1, 0, 0),
            ("requests", 3, 2, 1, 1, 2, 1),
            ("search", *[0] * 6),
        ],
    )


def test_action_rules_differ_between_flows_for_pageview_with_action(spark):
    type_action_pairs = [
        ("pageview", "add"),
        ("pageview", "add"),
        ("pageview", None),
        ("event_product", ""),
        (None, "Add"),
    ]
    browsing_df = table(
        spark,
        "browsing_train",
        [("s", *pair, None, 1, None) for pair in type_action_pairs],
    )
    expected = [
        ("pageview", "add", 2, 1, "view", "add", False, True),
        ("pageview", None, 1, 1, "view", "view", True, True),
        ("event_product", "", 1, 1, None, None, True, False),
        (None, "Add", 1, 1, "Add", "Add", True, False),
    ]
    assert_same_rows(audits.action_rule_differences(browsing_df), expected)


def test_new_baseline_overwrites_only_same_model_baseline(spark, tmp_path):
    for rows in (
        [(1, at(0), "old/model", 3, True), (2, at(0), "new", 4, True)],
        [(3, at(0), "new", 9, True)],
    ):
        write_dataset(
            table(spark, "prediction_events", rows), str(tmp_path), "prediction_events"
        )
        baselines_df = prediction_summary(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        baselines_df.select("model_name", "max_length"), [("old/model", 3), ("new", 9)]
    )
