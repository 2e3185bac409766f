"""Test exponent selection and how closely sampled documents meet their token budgets."""

from collections import Counter
from math import log

import pytest

from orderlens.llm.mixing import MixtureConfig, choose_exponent, mix, build_schedule
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SIZES = {100: 2, 1_000: 1, 50_000: 1}


def weights(exponent):
    powers = [size**exponent for size in Counter(SIZES).elements()]
    return [power / sum(powers) for power in powers]


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    return documents(
        spark,
        [(n, generate_text(n, 5 + n % 16), "en", s) for n, s in enumerate(sources)],
    )


def test_exponent_meets_target_entropy():
    source_weights = weights(
        choose_exponent(SIZES, 51_200, MixtureConfig(entropy=0.8, max_epochs=1_000))
    )
    assert -sum(weight * log(weight) for weight in source_weights) == pytest.approx(
        0.8 * log(4)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    min_weight, *_ = weights(
        choose_exponent(SIZES, 51_200, MixtureConfig(entropy=1, max_epochs=4))
    )
    assert min_weight * 51_200 / 100 == pytest.approx(4)


def test_sufficiently_balanced_mixture_is_not_reweighted():
    assert choose_exponent(SIZES, 51_200, MixtureConfig(entropy=0.01)) == 1
    assert choose_exponent({100: 7}, 700, MixtureConfig()) == 1


def test_meets_token_budgets_and_samples_without_replacement_per_epoch(corpus):
    config = MixtureConfig(entropy=0.9, max_epochs=3.5, tokens=9_000)
    schedule = build_schedule(corpus, config).collect()
    for source, count in (("web", 900), ("books", 80), (None, 20)):
        source_rows = sorted(
            (row for row in schedule if row.source == source),
            key=lambda row: row.position,
        )
        assert (
            abs(
                sum(row.n_tokens for row in source_rows) - source_rows[0].weight * 9_000
            )
            <= 11
        )
        assert [row.epoch for row in source_rows] == [
            i // count for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    assert source_rows[-1].epoch == 3
    assert [row.doc_id for row in source_rows[:20]] != [
        row.doc_id for row in source_rows[20:40]
    ]


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    baseline = build_schedule(corpus)
    assert_same_rows(build_schedule(corpus.repartition(5)), baseline)
    assert (
        not build_schedule(corpus, seed=1)
        .join(baseline, "doc_id", "left_anti")
        .isEmpty()
    )


def test_proportional_weights_sample_each_non_blank_row_once(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    mixed = mix(docs, MixtureConfig(entropy=0))
    assert mixed.columns == docs.columns
    assert_same_rows(mixed.drop("tags"), docs.filter(r"text RLIKE '\\S'").drop("tags"))
    assert mix(docs.limit(0), details=["weight"]).select("weight").isEmpty()
