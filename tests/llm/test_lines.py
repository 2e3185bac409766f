"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from orderlens.llm import line_sets, lines
from orderlens.llm.documents import select_with_fingerprint
from orderlens.llm.lines import drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    mutate_text,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df
from tests.test_scale import get_shuffle_partition_sizes


def word_set(line):
    return set(re.findall("[^ \t\r]+", line))


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


@pytest.mark.parametrize(
    ("threshold", "cells", "broadcast"),
    [(0.8, 10_000, 10**6), (0.5, 3, 10**6), (0.7, 4096, 0)],
    ids=["usual", "words hardly ordered", "no broadcast"],
)
def test_removes_exactly_the_lines_with_an_earlier_match(
    spark, monkeypatch, threshold, cells, broadcast
):
    monkeypatch.setattr("orderlens.llm.documents.BROADCAST_ROWS", broadcast)
    rng = random.Random(1)
    all_lines = [
        generate_text(n, rng.randrange(1, 12), vocabulary=14) for n in range(250)
    ]
    all_lines += [
        mutate_text(generate_text(n % 6, 60 * (n % 6 + 1)), n, n % 45)
        for n in range(150)
    ]
    all_lines += ["", " \r", "a  b\tc\r", "c b a", "A B C"] * 2
    rng.shuffle(all_lines)
    texts = [all_lines[start : start + 5] for start in range(0, len(all_lines), 5)]
    docs = documents(spark, ["\n".join(text) for text in texts]).repartition(3)
    actual = sorted(drop_repeated_lines(docs, threshold, cells).collect())

    seen = []
    for text, row in zip(texts, actual, strict=True):
        expected_lines = []
        for line in text:
            if not any(
                is_similar(word_set(line), earlier, threshold) for earlier in seen
            ):
                expected_lines.append(line)
            seen.append(word_set(line))
        assert (row.text, row.n_lines - len(row.removed)) == (
            "\n".join(expected_lines),
            len(expected_lines),
        )
        for line_no, *match in row.removed:
            assert match < [row.doc_id, line_no]
            assert is_similar(
                word_set(text[line_no]), word_set(texts[match[0]][match[1]]), threshold
            )


def generate_short_line_variants(count):
    """Return a base line followed by ``count`` near-duplicates with one word replaced.

    Variants are similar to each other only if the same word was replaced.
    """
    line = "a b c d e f g h i j"
    return [line, *[line.replace("abcdefghij"[n % 10], f"x{n}") for n in range(count)]]


@pytest.mark.parametrize(
    "crowd",
    [
        [mutate_text(generate_text(9, 50), n, 1) for n in range(600)],
        generate_short_line_variants(599),
    ],
    ids=["all alike", "only like the first"],
)
def test_large_cluster_avoids_quadratic_pairs_and_preserves_edge_case_rows(
    spark, monkeypatch, crowd
):
    original_similar, pair_counts = lines._similar, []

    def spy_similar(candidates, *args):
        pair_counts.append(candidates.count())
        return original_similar(candidates, *args)

    monkeypatch.setattr(lines, "_similar", spy_similar)
    docs = with_conflicting_columns(documents(spark, crowd + EDGE_CASE_ROWS))
    actual = drop_repeated_lines(docs, rarity_cells=4096)
    expected = [
        (0, crowd[0]),
        *[(n, "") for n in range(1, 600)],
        *[row[:2] for row in EDGE_CASE_ROWS],
    ]
    assert_same_rows(actual.select("doc_id", "text"), expected)
    assert sum(pair_counts) < 10 * len(crowd)


def test_empty_input_returns_empty_output(spark):
    assert drop_repeated_lines(documents(spark, []), rarity_cells=16).isEmpty()


def test_sketch_hashes_each_word_once_and_flips_one_bit_per_word(spark):
    line = " ".join(f"w{n}" for n in range(40))
    variants = [f"\t{line}  w0\r", *[f"{line} x{n}" for n in range(20)]]
    texts = select_with_fingerprint(documents(spark, ["\n".join([line, *variants])]))
    sketches = line_sets.sketch_lines(
        texts, line_sets.count_words(texts, 16), 16, Fraction(4, 5)
    )
    plan = sketches._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64(lambda") == 1
    base, duplicate, *extended = sorted(sketches.collect())
    assert base[3:] == duplicate[3:]

    def count_flipped_bits(row, column):
        return ((row[column] ^ base[column]) % 2**64).bit_count()

    assert {
        (count_flipped_bits(row, "low_bits"), count_flipped_bits(row, "high_bits"))
        for row in extended
    } == {(0, 1), (1, 0)}


def test_counts_all_words_without_shuffling_a_row_per_cell(spark):
    cells = 100_003
    text = f"{generate_text(1, 300)}\n\na\tb  a\r\n{generate_text(2, 300)}"
    words = make_df(
        spark, "word string", [(word,) for word in re.findall("[^ \t\r\n]+", text)]
    )
    exact_counts = Counter(
        cell for (cell,) in words.selectExpr(f"pmod(xxhash64(word), {cells})").collect()
    )
    counts = line_sets.count_words(
        select_with_fingerprint(documents(spark, [text])), cells
    )
    assert sum(map(sum, get_shuffle_partition_sizes(counts))) < 4 * cells
    assert counts.first().counts == [
        int(2 * math.log2(exact_counts[cell] + 1)) for cell in range(cells)
    ]


def test_sketch_keeps_array_functions_out_of_non_codegen_operators(spark):
    texts = select_with_fingerprint(documents(spark, ["a b a"]))
    sketches = line_sets.sketch_lines(
        texts, line_sets.count_words(texts, 16), 16, Fraction(4, 5)
    )
    plan = sketches._jdf.queryExecution().optimizedPlan().toString()
    assert "array_distinct" in plan
    assert not re.search(r"Generate .*array_distinct|aggregate\(slice", plan)


def test_deduplicates_lines_and_rows_before_similarity_join(spark, monkeypatch):
    original_fn = lines.hopeful_entries
    join_input_counts = []

    def spy_join_input(word_sets, threshold):
        join_input_counts.append(word_sets.count())
        return original_fn(word_sets, threshold)

    monkeypatch.setattr(lines, "hopeful_entries", spy_join_input)
    docs = documents(spark, ["a b c d\nd c b a\nx y", "a b c d e e\na b c d\nz"])
    actual = drop_repeated_lines(docs.union(docs.filter("doc_id = 0")), rarity_cells=16)
    assert_same_rows(
        actual.select("doc_id", "text"), [*[(0, "a b c d\nx y")] * 2, (1, "z")]
    )
    assert join_input_counts == [4]
