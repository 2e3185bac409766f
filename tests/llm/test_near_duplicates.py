"""Test near-duplicate clustering against exact all-pairs Jaccard similarity."""

from fractions import Fraction
from itertools import combinations

import pytest

from orderlens.llm import near_duplicates
from orderlens.llm.near_duplicates import (
    Likeness,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    mutate_text,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, config):
    shingle_sets = [shingles(text, config.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(config.threshold)) * len(
            left | right
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_set), label)
        for n, (shingle_set, label) in enumerate(zip(shingle_sets, labels))
    ]


@pytest.mark.parametrize(
    ("likeness", "broadcast", "block"),
    [(Likeness(3, 0.85), 10**6, 3), (Likeness(), 0, 512)],
)
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, likeness, broadcast, block
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block)
    monkeypatch.setattr("orderlens.llm.documents.BROADCAST_ROWS", broadcast)
    words = generate_text(7, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 6)
    ]
    borderline = [mutate_text(generate_text(n % 5, 120), n, n % 7) for n in range(140)]
    exactly_at_threshold = [generate_text(8, length) for length in (19, 22)] + [
        generate_text(9, 12),
        generate_text(9, 14),
    ]
    short_texts = [
        None,
        "",
        " ",
        "Hi",
        "hi\n",
        "hi there",
        "HI\tthere",
        "É",
        "é",
        "a b",
        "b a",
    ]
    texts = sliding_windows + borderline + exactly_at_threshold + short_texts
    result = find_duplicate_groups(documents(spark, texts).repartition(3), likeness)
    expected = brute_force_clusters(texts, likeness)
    assert_same_rows(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_tensoring_needs_fewer_minhashes_than_independent_tables():
    config = Likeness()
    independent_hashes = config.collection_size() ** 2 * 2 * config.half_key_hashes
    assert (config.minhashes(), independent_hashes) == (84, 1176)


def test_keeps_one_document_per_group_without_quadratic_candidates(spark, monkeypatch):
    verify = near_duplicates._confirmed
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 20)
    variants = [mutate_text(generate_text(9, 300), n % 500, 1) for n in range(1000)]
    null_id_duplicate = (None, variants[0])
    docs = with_conflicting_columns(
        documents(spark, [*variants, null_id_duplicate, *EDGE_CASE_ROWS])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(0, variants[0]), *{row[:2] for row in EDGE_CASE_ROWS}],
    )
    assert sum(candidate_counts) < 2 * len(variants)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
