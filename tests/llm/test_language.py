"""Test byte CNN gradients against finite differences, and language identification on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm.byte_cnn import ByteCnn
from shoptrail.llm.language import (
    LanguageSettings,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from shoptrail.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_TEXTS, documents, load_sample_rows
from tests.support import (
    assert_gradient,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    table,
)

LABELLED_SCHEMA = "lang string, text string"
FAST_SETTINGS = LanguageSettings(steps=60)
# Two synthetic languages, plus rows that training must ignore.
EXAMPLES = [("ka", "kaki koka " * n) for n in range(1, 30)] + [
    ("lu", "lulé mélu " * n) for n in range(1, 4)
]
EXAMPLES += [(None, "lulé kaki"), ("zz", None), ("zz", "12 34")]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, LABELLED_SCHEMA, EXAMPLES), FAST_SETTINGS)


@pytest.mark.parametrize("which", range(4))
def test_gradients_match_finite_differences(which):
    rng = np.random.default_rng(1)
    parameters = [
        p.astype(float) for p in ByteCnn.untrained((1, 2), 2, 3, rng).parameters
    ]
    windows = rng.integers(250, 257, size=(6, 5))
    labels = rng.integers(3, size=5)

    def build_network(values):
        *filters, weights, biases = [
            values.reshape(p.shape) if n == which else p
            for n, p in enumerate(parameters)
        ]
        return ByteCnn(filters, weights, biases)

    def compute_loss(values):
        return -np.log(
            build_network(values).predict(windows)[np.arange(5), labels]
        ).mean()

    point = parameters[which].ravel()
    assert_gradient(
        compute_loss,
        point,
        build_network(point).gradients(windows, labels)[which].ravel(),
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_rows("documents")}
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 😀", "ミ"]
    for _, text, language, score in collect_sorted_rows(
        identify_languages(documents(spark, texts), model)
    ):
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            (language in ("ka", "lu") and 0.5 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    rows = [("ka", "kaki koka " * 300 + "lulé mélu " * 900, "old")] * 2
    predictions_df = identify_languages(
        table(spark, f"{LABELLED_SCHEMA}, score string", rows), model
    )
    assert "Exchange" not in physical_plan(predictions_df)
    assert_same_rows(
        predictions_df.select("lang_pred", F.round("score", 1)), [("lu", 0.8)] * 2
    )


def test_filter_drops_rejected_documents_and_preserves_columns(spark, model):
    rows = [
        ("koka kaki", "a"),
        ("mélu lulé", "b"),
        ("...", "c"),
        ("kaki koka " * 120 + "lulé mélu " * 80, "d"),
    ]
    corpus = table(spark, "text string, score string", rows)
    assert_same_rows(filter_by_language(corpus, model, min_score=0.8), rows[:2])
    assert_same_rows(filter_by_language(corpus, model, languages=["lu"]), rows[1:2])


def test_model_is_independent_of_partitioning(spark, model):
    retrained = train_language_model(
        table(spark, LABELLED_SCHEMA, reversed(EXAMPLES)).repartition(5), FAST_SETTINGS
    )
    assert retrained.languages == ["ka", "lu"]
    np.testing.assert_array_equal(retrained.network.weights, model.network.weights)


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), (EXAMPLES[:1], ("ka", 1.0))]
)
def test_training_with_zero_or_one_language(spark, examples, expected):
    model = train_language_model(table(spark, LABELLED_SCHEMA, examples))
    assert_same_rows(
        identify_languages(documents(spark, ["word"]), model), [(0, "word", *expected)]
    )
    assert_same_rows(
        filter_by_language(documents(spark, ["word", "7", None]), model), [(0, "word")]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
