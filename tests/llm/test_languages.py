"""Test the GRU forward and backward passes, and language identification on held-out texts."""

import random

import numpy as np
import pytest

from orderlens.llm import gru, languages
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

# Three synthetic languages; "up" and "down" share an alphabet and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "bcd", "cda"],
    "down": ["cba", "dcb", "adc"],
    "greek": ["αβ", "γδ"],
}


def generate_language_text(lang, seed, length=40):
    return " ".join(random.Random(seed).choices(SYLLABLES[lang], k=length))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    rows += [(50, None, "ghost"), (51, "123", "digits"), (52, "abc", None)]
    return languages.train(documents(spark, rows), steps=120)


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 2, rng))
    )
    sequences = rng.integers(4, size=(6, 5))
    sequences[4:, 0] = gru.PADDING
    return weights, sequences


def test_backpropagation_matches_finite_differences(network):
    weights, sequences = network
    labels = np.array([0, 1, 1, 0, 1])
    _, gradients = gru.loss_and_gradient(weights, sequences, labels)
    for name, param, gradient in zip(weights._fields, weights, gradients):
        delta = np.random.default_rng(2).normal(0, 1e-6, param.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                weights._replace(**{name: perturbed}), sequences, labels
            )[0]
            for perturbed in (param + delta, param - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * delta), rel=1e-5
        )


def test_gru_is_bidirectional_and_ignores_padding(network):
    weights, sequences = network
    baseline = gru.label_probabilities(weights, sequences)
    assert gru.label_probabilities(weights, sequences[:4, :1]) == pytest.approx(
        baseline[:, :4, :1]
    )
    sequences[3] += 10
    assert np.all(
        gru.label_probabilities(weights, sequences)[0, [0, 5], 1]
        != baseline[0, [0, 5], 1]
    )


def test_classifies_held_out_texts_by_byte_sequence(spark, model):
    expected = [(n, lang) for n, lang in enumerate(list(SYLLABLES) * 10)]
    docs = documents(
        spark,
        [generate_language_text(lang, 1000 + n, length=4) for n, lang in expected],
    )
    assert_same_rows(
        languages.identify(docs, model).select("doc_id", "lang_pred"), expected
    )


def test_prediction_uses_full_text_without_truncation(spark, model):
    text = (
        generate_language_text("up", 1, 5_000)
        + " "
        + generate_language_text("down", 2, 15_000)
    )
    row = languages.identify(documents(spark, [text]), model).first()
    assert row.lang_pred == "down"
    assert row.probabilities == pytest.approx(
        {"down": 0.75, "up": 0.25, "greek": 0}, abs=0.03
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    docs = with_conflicting_columns(documents(spark, ["12 + 3 🌿", *EDGE_CASE_ROWS]))
    predictions = languages.identify(docs, model)
    assert_same_rows(
        predictions.filter("score BETWEEN 0 AND 1").select("doc_id"),
        docs.select("doc_id"),
    )
    undetermined = predictions.filter("lang_pred = 'und' AND score = 0").select(
        "doc_id"
    )
    assert_same_rows(undetermined, [(0,), (9001,), (9002,), (9003,), (None,)])
    assert languages.identify(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("en", ("en", 1))])
def test_trains_with_zero_or_one_language(spark, lang, expected):
    docs = documents(spark, [(1, "some text", lang)])
    predictions = languages.identify(docs, languages.train(docs))
    assert collect_tuples(predictions, "lang_pred", "score") == [expected]
