"""Tests comparing generic DataFrame operators with brute-force results on synthetic data."""

import random
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, grouping_id, lower

from orderlens.operators.components import connected_components
from orderlens.operators.joins import add_exists_flags, update_from, update_where
from orderlens.operators.numbering import add_sequential_id
from orderlens.operators.patterns import join_matching_rules, with_first_matching_rule
from orderlens.operators.quantiles import build_cumulative_histogram, quantile_columns
from orderlens.operators.slices import aggregate_grouping_sets
from orderlens.operators.typos import with_nearest_match, with_typo_cluster
from orderlens.session import temporary_settings
from tests import brute_force
from tests.support import assert_same_rows, make_df, make_rules_df, collect_tuples


def generate_random_strings(seed, alphabet, count, max_length):
    rng = random.Random(seed)
    texts = {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    }
    return sorted(texts)


def create_text_df(spark, texts):
    return make_df(spark, "text string", [(text,) for text in texts])


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (4, 3), (None, 5)])
    swapped_df = update_where(df, {"a": col("b"), "b": col("a")}, col("a") < col("b"))
    assert collect_tuples(swapped_df) == [(2, 1), (4, 3), (None, 5)]


def test_update_from_overwrites_with_nulls_and_preserves_all_rows(spark):
    target_df = make_df(
        spark, "k string, v int", [("a", 1), ("A", 2), ("b", 3), ("c", 4), (None, 5)]
    )
    source_df = make_df(
        spark, "key string, v int", [("a", 9), ("b", None), ("z", 7), (None, 8)]
    )
    join_keys = {"key": lower("k")}
    unmatched_rows = [("c", 4, False), (None, 5, False)]
    assert_same_rows(
        update_from(target_df, source_df, join_keys, "hit"),
        [("a", 9, True), ("A", 9, True), ("b", None, True), *unmatched_rows],
    )
    assert_same_rows(
        update_from(target_df, source_df, join_keys, "hit", where=col("k") == "A"),
        [("a", 1, False), ("A", 9, True), ("b", 3, False), *unmatched_rows],
    )


def test_add_exists_flags_does_not_fan_out_on_duplicate_keys(spark):
    df = create_text_df(spark, ["a", "a", "b", None])
    lookup_df = create_text_df(spark, ["a", "a", "c", None])
    expected = [("a", True), ("a", True), ("b", False), (None, False)]
    assert_same_rows(add_exists_flags(df, lookup_df, {"text": "seen"}), expected)


def test_sequential_ids_are_gapless_across_skewed_and_empty_partitions(spark):
    df = spark.range(0, 1000, numPartitions=20).filter(
        "id < 120 OR id > 700 AND id % 3 = 0"
    )
    numbered_df, count = add_sequential_id(df, "n", start=2**40)
    assert count == df.count()
    assert sorted(n for n, _ in collect_tuples(numbered_df)) == list(
        range(2**40, 2**40 + count)
    )


def test_sequential_ids_follow_sort_order_across_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df, _ = add_sequential_id(
            spark.range(1000), "n", order_by=[desc("id")]
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(collect_tuples(numbered_df)) == [
        (n, 1000 - n) for n in range(1, 1001)
    ]


def test_grouping_sets_match_cube_with_distinct_counts(spark):
    rng = random.Random(2)
    labels = ["x", "y", None]
    ids = [None, *"aaaabcdefgh"]
    rows = [
        (*rng.choices(labels, k=3), rng.randint(-5, 5), rng.choice(ids))
        for _ in range(300)
    ]
    df = make_df(spark, "a string, b string, c string, amount int, who string", rows)
    cube_df = df.cube(*"abc").agg(grouping_id(), F.sum("amount"), count_distinct("who"))
    result_df = aggregate_grouping_sets(df, list("abc"), range(8), ["amount"], ["who"])
    assert_same_rows(result_df.select(*"abc", "rolled_up", "amount", "who"), cube_df)


@pytest.mark.parametrize("block_width", [None, 7])
def test_quantiles_match_nearest_rank_values(spark, block_width):
    rng = random.Random(3)
    group_sizes = {"one": 1, "two": 2, "ten": 10, None: 31, "hot": 900}
    groups = {
        key: sorted(rng.randint(-40, 40) for _ in range(n))
        for key, n in group_sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    histogram_df = build_cumulative_histogram(
        make_df(spark, "k string, v int", rows), ["k"], "v", block_width
    )
    assert_same_rows(
        histogram_df.groupBy("k").agg(*quantile_columns("v", quantiles)),
        [
            (k, *[values[ceil(q * len(values)) - 1] for q in quantiles.values()])
            for k, values in groups.items()
        ],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(120)]
    edges += [(1000, n) for n in range(1001, 1200)] * 2
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    edges_df = make_df(spark, "a long, b long", [*edges, (5000, 5000)])
    assignments = collect_tuples(connected_components(edges_df))
    nodes = {node for edge in edges for node in edge}
    assert len(assignments) == len(nodes)
    assert brute_force.groups(assignments) == brute_force.components(nodes, edges)


@pytest.mark.parametrize("inline_rules", [0, 1000], ids=["joined", "inlined"])
def test_first_matching_rule_takes_precedence(spark, inline_rules):
    rng = random.Random(5)
    alphabet = "ab_\\'é🌿\n"
    texts = generate_random_strings(6, alphabet, 400, 6)
    candidate_patterns = generate_random_strings(7, alphabet + "%%%%B", 150, 5)
    patterns = [
        pattern
        for pattern in candidate_patterns
        if pattern.strip("%") or len(pattern) < 2
    ]
    patterns.sort(key=len, reverse=True)
    ranges = [("", None), ("A", "b"), ("b", "🌿"), ("_", "é")]
    rules = [(pattern, rng.choice(texts), *rng.choice(ranges)) for pattern in patterns]
    matching_rule_ids = {
        text: [
            rule_id
            for rule_id, (pattern, _, low, high) in enumerate(rules, 1)
            if brute_force.rule_applies(text, pattern, low, high)
        ]
        for text in texts
    }

    df = create_text_df(spark, [*texts, None])
    rules_df = make_rules_df(spark, *rules)
    first_match_df = with_first_matching_rule(
        df, "text", rules_df, inline_rules, usual="city"
    )
    expected = [
        (text, min(ids, default=None)) for text, ids in matching_rule_ids.items()
    ]
    assert_same_rows(
        first_match_df.select("text", "rule.rule_id"), [*expected, (None, None)]
    )
    assert_same_rows(
        join_matching_rules(df, "text", rules_df).select("text", "rule.rule_id"),
        [(text, rule_id) for text, ids in matching_rule_ids.items() for rule_id in ids],
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_nearest_match_agrees_with_brute_force(spark, limit):
    texts = generate_random_strings(8, "abé🌿", 700, 9)
    targets = generate_random_strings(9, "abé🌿", 25, 8)
    result_df = with_nearest_match(
        create_text_df(spark, texts), "text", create_text_df(spark, targets), limit
    )
    assert_same_rows(
        result_df,
        [(text, *brute_force.find_nearest(text, targets, limit)) for text in texts],
    )


def test_typo_clusters_for_short_and_long_strings(spark):
    rng = random.Random(10)
    texts = set(generate_random_strings(11, "abcdefgé🌿", 500, 5))
    for length in (62, 63, 64, 65, 66, 201):
        for index in (0, length // 2 - 1, length // 2, length - 2):
            for edit in ("{1}", "!{1}", "{1}{0}", "{0}!{1}", "{0}{1}!", "!!"):
                text = "".join(rng.choices("abcdefgé🌿", k=length))
                texts |= {
                    text,
                    text[:index] + edit.format(*text[index:]) + text[index + 2 :],
                }
    assignments = collect_tuples(
        with_typo_cluster(create_text_df(spark, sorted(texts)), "text")
    )
    assert len(assignments) == len(texts)
    assert brute_force.groups(assignments) == brute_force.find_typo_clusters(texts)
