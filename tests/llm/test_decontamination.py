"""Test benchmark matching against a brute-force search of all alignments."""

import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest

from orderlens.llm.decontamination import (
    drop_contaminated,
    find_matches,
    build_suffix_array,
    count_covered_words,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_all_matches(text, items, window):
    doc = tokenize(text)
    positions = defaultdict(list)
    matches = set()
    for position, word in enumerate(doc):
        positions[word].append(position)
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        for j, word in enumerate(item):
            for i in positions[word]:
                length = len(commonprefix([doc[i : i + len(item)], item[j:]]))
                extends_left = i and j and doc[i - 1] == item[j - 1]
                if not extends_left and length >= min(window, len(item)):
                    matches.add((i, length, item_id, j))
    return matches


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_is_sorted(seed):
    rng = random.Random(seed)
    tokens = [*rng.choices(range(4), [1, 30, 3, 1], k=rng.randrange(300)), 0]
    suffix_array = build_suffix_array(np.array(tokens)).tolist()
    suffixes = [tokens[start : tokens.index(0, start)] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_array) == np.flatnonzero(tokens).tolist()


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 500, "block_bytes": 400}], ids=["1", "many"]
)
def test_finds_all_maximal_matches_with_offsets(spark, sizes):
    items = [(n, generate_text(n, 12, vocabulary=3)) for n in range(6)]
    items += [
        (6, "École 🌿"),
        (7, "Word!"),
        (7, "Word!"),
        (None, generate_text(2, 30)),
        (8, None),
        (9, "?"),
    ]
    items += [(10, "la " * 9)]
    texts = [generate_text(100 + n, n, vocabulary=3) for n in range(50)] + [
        "la, LA. " * 10,
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, texts)
    result = find_matches(
        with_conflicting_columns(docs),
        make_df(spark, BENCHMARK_SCHEMA, items),
        4,
        **sizes
    )

    expected = []
    for doc_id, text in collect_tuples(docs, "doc_id", "text"):
        matches = find_all_matches(text, items, 4)
        covered = {
            start + offset for start, length, *_ in matches for offset in range(length)
        }
        expected.append((doc_id, len(tokenize(text)), frozenset(matches), len(covered)))
    rows = result.select(
        "doc_id", "n_words", "matches", count_covered_words(result.matches)
    ).collect()
    assert_same_rows(
        [(*row[:2], frozenset(row.matches), row[3]) for row in rows], expected
    )


def test_drops_only_contaminated_rows_without_matching_across_documents(spark):
    item = generate_text(3, 30).split()
    halves = [" ".join(item[:9]), " ".join(item[9:18])]
    docs = with_conflicting_columns(documents(spark, [*halves, *EDGE_CASE_ROWS]))
    clean_docs = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.drop("tags"), docs.filter("NOT lang <=> 'de'").drop("tags")
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, ["some text"])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, "some text")])
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
