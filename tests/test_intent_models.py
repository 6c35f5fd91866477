"""Tests for the purchase intent classifiers against reference fits and held-out sessions."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.functions.actions import pair_counts
from shoptrail.models import training
from shoptrail.models.action_pairs import fit_pair_odds_ratios
from shoptrail.models.intent import IntentClassifier
from shoptrail.models.settings import IntentSettings
from shoptrail.models.training import Epoch, Shards, run_with_early_stopping
from shoptrail.queries.intent import read_sequences
from shoptrail.queries.training import intent_early_stopping
from shoptrail.sources.scratch import materialize
from tests.support import area_under_roc, collect_sorted_rows, table

SEQUENCE_SCHEMA = "session_id_hash string, x array<int>, y int"


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return materialize(read_sequences(spark, sample_dir))


@pytest.fixture(scope="module")
def settings(spark):
    return IntentSettings.load(spark)


@pytest.fixture(scope="module")
def classifier(spark, labelled, settings, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("classifier"))
    IntentClassifier.train(labelled, settings, "run").save(spark, model_dir)
    return IntentClassifier.load(spark, model_dir)


def test_weights_are_independent_of_shard_count(
    classifier, labelled, settings, monkeypatch
):
    monkeypatch.setattr(training, "MOST_ROWS_PER_SHARD", labelled.count() // 16 + 1)
    sharded_classifier = IntentClassifier.train(labelled, settings, "run")
    np.testing.assert_allclose(
        sharded_classifier.weights["pairs"], classifier.weights["pairs"], atol=1e-10
    )


def test_saved_model_uses_best_epoch_and_meets_auc_threshold(classifier, labelled):
    scored_df = (
        classifier.score_sequences(labelled)
        .filter("split = 'test'")
        .select("y", "probability", "predicted")
    )
    labels, probs, predictions = np.array(collect_sorted_rows(scored_df)).T
    best_epoch = min(classifier.curve, key=lambda epoch: epoch["test_loss"])
    assert -np.log(np.where(labels, probs, 1 - probs)).mean() == pytest.approx(
        best_epoch["test_loss"], abs=1e-5
    )
    assert (labels == predictions).mean() == pytest.approx(classifier.test_accuracy)
    assert area_under_roc(labels, probs) > 0.75


def test_requests_with_equal_codes_get_equal_scores(spark, classifier):
    texts = [
        "view,add,nonsense",
        " pageview ,add,",
        None,
        "",
        ",".join(["detail"] * 3000),
    ]
    scores = collect_sorted_rows(
        classifier.score_requests(
            table(spark, "number int, session_text string", enumerate(texts))
        )
    )
    assert [length for _, length, *_ in scores] == [5, 5, 2, 2, 3002]
    assert scores[0][2:] == scores[1][2:] and scores[2][2:] == scores[3][2:]
    assert all(0 <= probability <= 1 for _, _, probability, _ in scores)


def make_pair_counts_df(spark, rows):
    return table(spark, SEQUENCE_SCHEMA, rows).withColumn(
        "pair_counts", pair_counts(col("x"))
    )


@pytest.mark.parametrize("crawled", [400, 200_000])
def test_pair_odds_ratios_match_newtons_method(spark, labelled, crawled):
    rows = [
        *collect_sorted_rows(labelled),
        ("crawler", [0, 2, *[6, 5] * crawled, 1], 0),
    ]
    counters = [
        Counter(f"{first}_{second}" for first, second in pairwise(x))
        for _, x, _ in rows
    ]
    pair_names = sorted(set().union(*counters))
    features = np.array(
        [[*map(counter.__getitem__, pair_names), 1.0] for counter in counters]
    )
    labels = [y for *_, y in rows]
    weights = np.zeros(len(pair_names) + 1)
    penalty = np.diag([0.01 * len(rows)] * len(pair_names) + [0])
    for _ in range(400):
        probs = training.sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        weights -= 0.2 * np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )
    actual_rows = collect_sorted_rows(
        fit_pair_odds_ratios(make_pair_counts_df(spark, rows))
    )
    expected_ratios = dict(zip([*pair_names, "intercept"], np.exp(weights)))
    assert {name: ratio for name, _, ratio in actual_rows} == pytest.approx(
        expected_ratios, rel=0.005
    )
    assert [support for _, support, _ in actual_rows] == [
        sum(name in counter for counter in counters) for name in pair_names
    ] + [len(rows)]


def test_pair_odds_ratios_are_empty_for_single_class(spark):
    assert fit_pair_odds_ratios(
        make_pair_counts_df(spark, [("s", [0, 2, 1], 1)])
    ).isEmpty()


def test_empty_training_set_yields_uniform_probability(spark, settings):
    classifier = IntentClassifier.train(
        table(spark, SEQUENCE_SCHEMA, []), settings, "run"
    )
    assert classifier.learning_curve(spark).isEmpty()
    assert collect_sorted_rows(
        classifier.score_requests(table(spark, "session_text string", [("add",)]))
    ) == [(3, 0.5, 0)]


@pytest.mark.parametrize(
    ("most", "patience", "run"), [(99, 2, 4), (99, 3, 8), (3, 9, 3)]
)
def test_early_stopping_respects_patience_and_max_epochs(most, patience, run):
    epochs = (Epoch({}, 0.0, loss, 1.0) for loss in [5, 3, 3, 4, 2, 2, 2, 2, 1])
    assert len(run_with_early_stopping(epochs, most, patience)) == run


def test_early_stopping_uses_patience_from_settings_file(spark, sample_dir, tmp_path):
    (tmp_path / "settings.json").write_text('{"patience": 3}')
    curve = intent_early_stopping(
        spark, sample_dir, str(tmp_path / "settings.json")
    ).collect()
    (best_row,) = [row for row in curve if row.is_best]
    assert [row.epoch for row in curve] == list(range(1, best_row.epoch + 4))
    assert best_row.test_loss == min(row.test_loss for row in curve) < 0.6


def test_rejects_unknown_settings(spark, tmp_path):
    (tmp_path / "settings.json").write_text('{"epocs": 3}')
    with pytest.raises(ValueError, match="epocs"):
        IntentSettings.load(spark, str(tmp_path / "settings.json"))


def test_many_shard_sums_are_aggregated_on_executors(spark, monkeypatch):
    monkeypatch.setattr(training, "MOST_COLLECTED_SUMS", 2)
    shards = Shards(
        table(
            spark, "session_id_hash string, n int", [(str(n), n) for n in range(100)]
        ),
        9,
    )
    assert shards.sum(lambda shard: {"n": shard["n"].to_numpy().sum()}) == {"n": 4950}
