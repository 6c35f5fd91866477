"""Tests that the built-in training queries meet model quality thresholds on the sample traffic."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.queries import intent, products, training
from tests.support import area_under_roc, data_dir, collect_sorted_rows


@pytest.fixture(scope="module")
def traffic_dir():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def sessions(spark, traffic_dir):
    """Return each session's viewed SKUs, grouped by train/validation split."""
    sessions_by_split = defaultdict(list)
    for split, skus in collect_sorted_rows(
        products.chrono_split(spark, traffic_dir).select("split", "skus")
    ):
        sessions_by_split[split].append(skus)
    return sessions_by_split


def test_consecutively_viewed_products_have_above_average_similarity(
    spark, traffic_dir, sessions
):
    vectors = {
        sku: np.array(vector)
        for sku, _, vector in collect_sorted_rows(
            training.product_embeddings(spark, traffic_dir)
        )
    }
    pairs = [
        pair
        for skus in sessions["valid"]
        for pair in pairwise(skus)
        if len(vectors.keys() & pair) == 2
    ]
    vector_sum = sum(vectors.values())
    count = len(vectors)
    assert (
        np.mean([vectors[a] @ vectors[b] for a, b in pairs])
        > (vector_sum @ vector_sum - count) / (count**2 - count) + 0.1
    )


def test_embeddings_meet_hit_rate_threshold_on_latest_sessions(spark, traffic_dir):
    assert (
        np.mean(
            collect_sorted_rows(
                training.rec_embedding_run(spark, traffic_dir).select("hit")
            )
        )
        >= 0.3
    )


def test_sweep_selects_trial_with_highest_hit_rate(spark, traffic_dir):
    trials = training.embedding_sweep(spark, traffic_dir).collect()
    (best_hit_rate,) = [row.hit_rate for row in trials if row.is_best]
    assert (
        len(trials) == 4 and best_hit_rate == max(row.hit_rate for row in trials) >= 0.3
    )


@pytest.mark.parametrize(
    "query", [training.rec_answers_with_fallback, training.masked_request_predictions]
)
def test_recommends_ten_products_per_request_and_beats_popularity_baseline(
    spark, traffic_dir, sessions, query
):
    next_skus = defaultdict(set)
    for current_sku, next_sku in (
        pair for skus in sessions["valid"] for pair in pairwise(skus)
    ):
        next_skus[current_sku].add(next_sku)
    relevant_skus = {
        request_id: next_skus["".join(skus[-1:])]
        for request_id, skus in collect_sorted_rows(
            products.read_requests(spark, traffic_dir)
        )
    }
    view_counts = Counter(sku for skus in sessions["train"] for sku in skus)
    recommendations = collect_sorted_rows(
        query(spark, traffic_dir).select("request_id", "recommended")
    )
    assert len(recommendations) == len(relevant_skus) and all(
        len(view_counts.keys() & skus) == 10 for _, skus in recommendations
    )
    popular_skus = dict(view_counts.most_common(10)).keys()
    assert sum(
        bool(relevant_skus[request_id] & set(skus))
        for request_id, skus in recommendations
    ) > sum(bool(popular_skus & relevant) for relevant in relevant_skus.values())


def test_warehouse_classifier_meets_auc_threshold_on_held_out_sessions(
    spark, traffic_dir
):
    test_df = training.warehouse_intent_run(spark, traffic_dir).where("split = 'test'")
    assert (
        area_under_roc(*zip(*collect_sorted_rows(test_df.select("y", "probability"))))
        >= 0.7
    )


def test_requests_matching_labelled_sessions_meet_auc_threshold(spark, traffic_dir):
    scores_df = training.intent_request_scores(spark, traffic_dir)
    sequence_scores_df = scores_df.join(
        intent.encode_requests(spark, traffic_dir), "request_id"
    ).select("codes", "probability")
    labelled_scores_df = intent.read_sequences(spark, traffic_dir).join(
        sequence_scores_df.distinct().toDF("x", "probability"), "x"
    )
    assert (
        area_under_roc(
            *zip(*collect_sorted_rows(labelled_scores_df.select("y", "probability")))
        )
        >= 0.7
    )


def test_weekly_retrained_models_meet_auc_threshold(spark, traffic_dir):
    scored_pdf = (
        training.intent_retraining_run(spark, traffic_dir)
        .where("train_count >= 300")
        .toPandas()
    )
    weeks = [week for _, week in scored_pdf.groupby("week_start") if len(week) >= 300]
    assert len(weeks) >= 3 and all(
        area_under_roc(week["y"], week["probability"]) >= 0.7 for week in weeks
    )
