"""Tests for the abuse grammar and toxicity model training. Insults and threats are synthetic."""

import random

import numpy as np
import pytest

from orderlens.llm import abuse_grammar as grammar
from orderlens.llm import toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    mutate_text,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"

TOXIC_TEXTS = [
    "You are such an idiot.",
    "YOU’RE A MORON",
    "I will hurt you.",
    "Kill yourself!",
    "I am not angry, you idiot.",
    'She said "hello". You are a loser.',
    "He told me so. You are scum.",
    'An open " quote\nYou are an idiot',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "He said you are an idiot.",
    "The note read “Go away. You are an idiot.”",
    "The update will kill the process.",
    "That was a stupid mistake. You can fix it.",
    "Did the fall hurt you?",
]


def scores(spark, texts, model=toxicity.ToxicityModel()):
    scored_df = toxicity.score(documents(spark, texts), model)
    return [score for _, score in sorted(collect_tuples(scored_df, "doc_id", "score"))]


def test_composed_table_matches_sequential_transducers():
    inputs = random.Random(1).choices([*grammar.WORD_CLASSES, "word", "break"], k=5_000)
    outputs = list(inputs)
    weights = np.ones(len(inputs))
    for state, transition in grammar.CASCADE:
        for i, symbol in enumerate(outputs):
            state, outputs[i], weight = transition(state, symbol)
            weights[i] *= weight
    symbols, composed_weights = grammar.build_abuse_table().run(
        np.array([*map(grammar.ALPHABET.index, inputs)])
    )
    assert [grammar.ALPHABET[symbol] for symbol in symbols] == outputs
    assert composed_weights == pytest.approx(weights)


def test_scores_clauses_rather_than_individual_words(spark):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS
    assert [
        text for text, score in zip(texts, scores(spark, texts)) if score >= 0.3
    ] == TOXIC_TEXTS


def test_detects_abuse_at_end_of_long_text(spark):
    assert scores(spark, [generate_text(1, 300_000) + ". You are an idiot"])[0] >= 0.3


def test_training_learns_slurs_and_stems_without_overfitting_near_duplicates(spark):
    def generate_toxic_text(seed, suffixes):
        return " ".join(
            f"{generate_text(seed + n, 20, 300)} grobnik{suffix}"
            for n, suffix in enumerate(suffixes)
        )

    toxic = [generate_toxic_text(10 * n, "aei") for n in range(20)]
    toxic += [
        mutate_text(generate_toxic_text(5000, "aei") + " on gardening today", n, 1)
        for n in range(20)
    ]
    clean = [generate_text(9000 + n, 60, 300) for n in range(200)]
    labels = [(n, int(n < len(toxic))) for n in range(240)] + [
        (0, 1),
        (50, None),
        (None, 1),
    ]
    model = toxicity.train(
        documents(spark, toxic + clean + EDGE_CASE_ROWS),
        make_df(spark, LABEL_SCHEMA, labels),
    )
    assert all(form.startswith("grob") for form in model.slurs)

    unseen = [
        generate_toxic_text(7000, "aei"),
        generate_toxic_text(7100, "ouy"),
        generate_text(1, 60, 300) + " on gardening today",
    ]
    assert [score >= 0.3 for score in scores(spark, unseen, model)] == [
        True,
        True,
        False,
    ]


def test_edge_case_rows_score_low_without_labels(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    model = toxicity.train(docs, make_df(spark, LABEL_SCHEMA, []))
    assert model == toxicity.ToxicityModel()
    low_score_df = toxicity.score(docs, model).filter(
        "score BETWEEN 0 AND 0.1 AND n_clauses = 0"
    )
    assert_same_rows(low_score_df.select("doc_id"), docs.select("doc_id"))
    assert toxicity.score(docs.limit(0)).isEmpty()
