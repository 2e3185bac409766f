"""Test vantage-point tree search against brute-force k-nearest neighbours."""

import numpy as np
import pytest

from orderlens.llm.neighbours import build_index, recall, search
from orderlens.sources.scratch import materialize_to_parquet
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def cloud(spark):
    """Return the points, their index and the queries.

    The points are low-dimensional so that pruning is effective, and a third are identical.
    """
    points = np.random.default_rng(0).normal(size=(1500, 5))
    points[::3] = points[0]
    vectors = make_df(spark, VECTOR_SCHEMA, list(enumerate(points.tolist())))
    index = materialize_to_parquet(build_index(vectors, shard_rows=500, leaf_rows=8))
    return points, index, vectors.filter("vec_id % 20 = 0")


def brute_force_knn(points, query_id, k):
    norms = np.sqrt(np.sum(points * points, axis=1))
    scores = np.sum(points * points[query_id], axis=1) / (norms[query_id] * norms)
    neighbours = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(neighbours[:k], 1)
    ]


def test_factor_one_is_exact_and_breaks_ties_by_lowest_id(cloud):
    points, index, queries = cloud
    expected = [
        row
        for query_id in range(0, 1500, 20)
        for row in brute_force_knn(points, query_id, 5)
    ]
    assert_same_rows(
        collect_tuples(search(index, queries, factor=1, block_rows=30)), expected
    )


def test_larger_factor_lowers_recall_within_approximation_bound(cloud):
    _, index, queries = cloud
    exact, approximate, coarse = (
        materialize_to_parquet(search(index, queries, factor=factor))
        for factor in (1, 2, 8)
    )
    assert recall(coarse, exact) < recall(approximate, exact)
    assert recall(approximate, exact) >= 0.9
    joined = approximate.join(
        exact.withColumnRenamed("score", "best"), ["query_id", "rank"]
    )
    assert joined.filter("1 - score > 4 * (1 - best) + 1e-12").isEmpty()


def test_duplicate_vectors_do_not_skew_shards(cloud):
    shard_sizes = (
        cloud[1].selectExpr("shard", "array_size(vec_ids) n").groupBy("shard").sum("n")
    )
    assert [400 < size < 600 for _, size in collect_tuples(shard_sizes)] == [True] * 3


def test_ignores_invalid_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (1, [3e300, 4e300]),
        (2, [4e-300, 3e-300]),
        (2, [4e-300, 3e-300]),
        (3, [1, 0, 0]),
    ]
    rows += [(None, [1, 1]), *enumerate(invalid_embeddings, 10)]
    vectors = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    index = materialize_to_parquet(build_index(vectors))
    assert_same_rows(search(index, vectors), [(1, 1, 2, 0.96), (2, 1, 1, 0.96)])
    assert search(index, vectors.limit(0)).isEmpty()
    assert search(build_index(vectors.limit(0)), vectors).isEmpty()
