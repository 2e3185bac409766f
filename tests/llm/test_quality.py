"""Tests for the Kneser-Ney model against a reference implementation, and for quality filtering."""

import random
from collections import Counter, defaultdict
from math import exp, log
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import kneser_ney, parcels, quality
from orderlens.llm.arrays import sort_hashes
from orderlens.llm.token_blocks import stored_blocks
from orderlens.llm.word_tokens import END, START, tokenize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    mutate_text,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def sentences(seed, count=12):
    """Generate sentences from a small grammar with a long-tailed noun distribution."""
    rng = random.Random(seed)

    def generate_noun():
        return "".join(rng.choices(["ka", "lo", "mi", "ru", "se"], k=rng.randint(1, 4)))

    verbs = ["sees", "has", "likes", "is near"]
    return " ".join(
        f"The {generate_noun()} {rng.choice(verbs)} a {generate_noun()}."
        for _ in range(count)
    )


def generate_gibberish(seed, letters=ascii_lowercase, count=60):
    """Generate words of random letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=7)) for _ in range(count))


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney, following its definition."""

    def __init__(self, texts, highest):
        self.order = highest
        counts = Counter(ngram for text in texts for ngram in self.longest(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in range(highest, 0, -1):
            self.discounts[order] = [0, *kneser_ney.discounts(Counter(counts.values()))]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.known = list(self.followers[()])

    def longest(self, text):
        order = self.order
        tokens = tokenize(pa.array([text]), order - 1)[0].tolist()
        return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + kneser_ney.UNSEEN_WORDS)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discounted_mass = sum(discount[min(n, 3)] for n in followers.values())
        return (count - discount[min(count, 3)] + discounted_mass * backoff_prob) / sum(
            followers.values()
        )

    def perplexity(self, text):
        ngrams = self.longest(text)
        return exp(-sum(log(self.probability(ngram)) for ngram in ngrams) / len(ngrams))


TRUSTED_CORPUS = [sentences(seed) for seed in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(documents(spark, TRUSTED_CORPUS))


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert kneser_ney.discounts({1: 100, 3: 1}) == [0.5, 1.0, 1.5]


def test_distinct_words_and_consecutive_repeats_get_distinct_tokens():
    tokens, n_words = tokenize(pa.array(["the cat dog Cat no no no", None, "no"]), 1)
    start, the, cat, dog, capitalized_cat, no, second_no, third_no, *rest = (
        tokens.tolist()
    )
    assert (start, n_words.tolist()) == (START, [7, 0, 1])
    assert (
        len({START, END, the, cat, dog, capitalized_cat, no, second_no, third_no}) == 9
    )
    assert rest == [END, START, END, START, no, END]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_perplexities_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "BLOCK_TOKENS", 1)
    model = kneser_ney.train(documents(spark, TRUSTED_CORPUS).repartition(3), order)
    reference = ReferenceKneserNey(TRUSTED_CORPUS, order)
    context = reference.longest(TRUSTED_CORPUS[0])[3][:-1]
    unseen_mass = kneser_ney.UNSEEN_WORDS * reference.probability((*context, "unseen"))
    total = unseen_mass + sum(
        reference.probability((*context, token)) for token in reference.known
    )
    assert total == pytest.approx(1)

    def compute_held_out_perplexity(text):
        leave_one_out = ReferenceKneserNey(
            [doc for doc in TRUSTED_CORPUS if doc != text], order
        )
        leave_one_out.discounts, leave_one_out.known = (
            reference.discounts,
            reference.known,
        )
        return leave_one_out.perplexity(text)

    texts = [
        *TRUSTED_CORPUS[:5] * 2,
        *map(sentences, range(100, 110)),
        "The",
        "$$$ a a a The ka",
    ]
    actual = kneser_ney.compute_perplexities(
        documents(spark, texts).repartition(2), model
    )
    expected = dict(enumerate(map(compute_held_out_perplexity, texts)))
    assert dict(collect_tuples(actual, "doc_id", "perplexity")) == pytest.approx(
        expected, rel=1e-9
    )


def test_model_row_count_is_bounded_per_shard(model):
    assert model.counts.count() <= (model.smoothing.order + 1) * model.shards


def test_perplexity_is_independent_of_sharding_and_batching(spark, model, monkeypatch):
    docs = documents(
        spark, [*TRUSTED_CORPUS[:5] * 2, *map(sentences, range(100, 120)), "", None]
    )
    expected = kneser_ney.compute_perplexities(docs, model)
    monkeypatch.setattr(
        kneser_ney, "SHARD_BYTES", len("".join(TRUSTED_CORPUS)) // (model.shards + 3)
    )
    monkeypatch.setattr(kneser_ney, "TURN_BYTES", 1)
    resharded_model = kneser_ney.train(documents(spark, TRUSTED_CORPUS))
    assert resharded_model.shards > model.shards
    assert_same_rows(kneser_ney.compute_perplexities(docs, resharded_model), expected)


def test_pack_unpack_round_trip():
    columns = [
        [],
        [0],
        [-(2**63), 2**63 - 1],
        [5, -1, 5],
        [7, 300, 70_000],
        [2**40, 0, 9],
    ]
    packed = parcels.pack([np.array(values, np.int64) for values in columns])
    assert [values.tolist() for values in parcels.unpack(packed)] == columns


def test_distinguishes_rare_training_words_from_unseen_words(spark):
    training_texts = [generate_gibberish(seed) for seed in range(1_200)]
    words = training_texts[-1].split()[1:]
    texts = [
        " ".join(words),
        " ".join(reversed(words)),
        generate_gibberish(5_000, count=len(words)),
    ]
    model = kneser_ney.train(documents(spark, training_texts))
    actual = kneser_ney.compute_perplexities(documents(spark, texts), model).orderBy(
        "doc_id"
    )
    in_order, backwards, unseen = (row.perplexity for row in actual.collect())
    assert 100 * in_order < 10 * backwards < unseen


def test_gibberish_is_rejected(spark, model):
    clean = [sentences(200 + n) for n in range(30)]
    # Synthetic low-quality text: random letters, mojibake and spam.
    low_quality = [
        generate_gibberish(1),
        generate_gibberish(2, "ÃÂ©¤¶¼"),
        "buy cheap pills online now " * 12,
    ]
    accepted_df = quality.drop_rejected(documents(spark, clean + low_quality), model)
    assert_same_rows(accepted_df.select("doc_id", "text"), list(enumerate(clean)))


def test_drops_low_quality_text_using_per_language_quantiles(spark, model):
    clean = [(n, sentences(200 + n), "en") for n in range(30)]
    # Deliberately corrupted text, plus synthetic foreign text with similarly high perplexity.
    words = sentences(1).split()
    low_quality = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "buy " * 80,
        "### ".join(words),
        "",
        None,
    ]
    foreign = [(100 + n, sentences(n).upper(), None) for n in range(5)]
    rows = [*clean, *foreign, *[(0, text, "en") for text in low_quality]]
    docs = with_conflicting_columns(documents(spark, rows))
    accepted_df = quality.drop_rejected(docs, model)
    assert accepted_df.columns == docs.columns
    assert_same_rows(accepted_df.select("doc_id", "text", "lang"), clean + foreign)


def test_lower_bound_rejects_repetition_but_not_near_duplicate_of_training_text(spark):
    # Synthetic pages that share a footer, plus one document that only repeats that footer.
    footer = "all rights are reserved by the owner "
    clean = [
        f"{generate_text(seed, 200, vocabulary=500)} {footer}" for seed in range(60)
    ]
    model = kneser_ney.train(documents(spark, clean[:30]))
    docs = documents(spark, [*clean, mutate_text(clean[0], 1, 1), footer * 20])
    for band, expected_ids in (quality.PerplexityBand(), [(61,)]), (
        quality.PerplexityBand(repetition=0),
        [(60,), (61,)],
    ):
        rejected_df = quality.classify(docs, model, band).filter("NOT accepted")
        assert_same_rows(rejected_df.select("doc_id"), expected_ids)
        assert rejected_df.filter("perplexity >= lowest").isEmpty()


def test_repetitive_text_with_normal_perplexity_is_rejected(spark):
    clean = [generate_text(seed, 200, vocabulary=500) for seed in range(60)]
    model = kneser_ney.train(documents(spark, clean[:30]))
    docs = documents(spark, [*clean, f"{generate_text(99, 10, vocabulary=500)} " * 20])
    assert collect_tuples(
        quality.classify(docs, model).filter("NOT accepted"), "doc_id"
    ) == [(60,)]


def test_heavily_duplicated_text_does_not_affect_perplexities_or_bounds(spark):
    rows = [
        (n, generate_text(n, 200, vocabulary=500), "de" if n < 20 else "en")
        for n in range(99)
    ]
    rows.append((99, mutate_text(rows[0][1], 1, 1), "de"))
    duplicates = [(100 + n, *rows[-1][1:]) for n in range(50)]

    def train_and_classify(rows):
        docs = documents(spark, rows).repartition(3)
        model = kneser_ney.train(docs.filter("doc_id % 3 = 0"))
        return collect_tuples(quality.classify(docs, model).filter("doc_id < 100"))

    skewed_results = train_and_classify(rows + duplicates)
    assert all(accepted for *_, accepted in skewed_results)
    assert_same_rows(skewed_results, train_and_classify(rows))


def test_band_without_tolerance_accepts_fixed_fraction(spark, model):
    docs = documents(spark, [sentences(300 + n) for n in range(20)])
    assert (
        quality.classify(docs, model, quality.PerplexityBand(0, 0.75, 1))
        .filter("accepted")
        .count()
        == 15
    )


def test_empty_training_set_accepts_all_non_blank_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    uniform_model = kneser_ney.train(docs.limit(0))
    classified_df = quality.classify(docs, uniform_model).select("doc_id", "accepted")
    assert_same_rows(
        classified_df,
        [(row[0], bool((row[1] or "").split())) for row in EDGE_CASE_ROWS],
    )
    assert quality.drop_rejected(docs.limit(0), uniform_model).isEmpty()


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([7, 2**63 - 1, 3, -(2**63), 7, -1, 0, 2**40 + 1, 2**40])
    sorted_hashes, indices = sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(hashes.tolist())
    assert indices.tolist() == np.argsort(hashes, kind="stable").tolist()


def test_ngram_lookup_shuffles_requests_but_not_model(spark, model):
    texts = documents(spark, TRUSTED_CORPUS).selectExpr(
        "text", "xxhash64(text) AS digest"
    )
    with stored_blocks(texts, lead=2, tokens=1_000, buckets=2) as blocks:
        plan = get_executed_plan(
            kneser_ney._lookup_ngram_stats(blocks, model, [3, 2], copies=1)
        )
    assert plan.count("Exchange") == 1
    assert not [
        table for table in spark.catalog.listTables() if "orderlens_" in table.name
    ]


def test_replicating_small_model_does_not_affect_perplexity(spark, model, monkeypatch):
    texts = [sentences(seed) for seed in range(100, 120)]
    reference = ReferenceKneserNey(TRUSTED_CORPUS, 3)
    monkeypatch.setattr(
        kneser_ney, "ANSWERED_BYTES", len("".join(texts)) // (3 * model.shards)
    )
    actual = kneser_ney.compute_perplexities(
        documents(spark, texts).repartition(4), model
    )
    expected = dict(enumerate(map(reference.perplexity, texts)))
    assert dict(collect_tuples(actual, "doc_id", "perplexity")) == pytest.approx(
        expected, rel=1e-9
    )


def test_sharded_keys_and_counts_round_trip_in_any_order():
    keys = np.array([-(2**63), -5, 0, 2**48 - 1, 2**48, 2**49, 2**63 - 1])
    counts = np.array(
        [[0, 254], [255, 256], [1, 2**40], [3, 0], [7, 7], [9, 300], [2, 1]]
    )
    shards, bounds = parcels.partition_by_shard(keys, 4)
    assert (shards.tolist(), bounds.tolist()) == ([0, 1, 2, 3], [0, 1, 2, 6, 7])
    encoded = parcels.encode_keys(keys, bounds), parcels.encode_counts(counts, bounds)
    reordered = [pa.chunked_array([column[2:], column[:2]]) for column in encoded]
    assert parcels.decode_keys(reordered[0])[0].tolist() == np.roll(keys, -2).tolist()
    assert (
        parcels.decode_counts(reordered[1], 7).tolist()
        == np.roll(counts, -2, axis=0).tolist()
    )


def test_only_ascii_whitespace_separates_tokens():
    texts = [" a\tb\n\v\f\rc ", "a\x1cb\u00a0c\x00d\x85e", " \n", "a b c"]
    tokens, n_words = tokenize(pa.array(texts), 1)
    assert n_words.tolist() == [3, 1, 0, 3]
    assert tokens[:5].tolist() == tokens[-5:].tolist()
