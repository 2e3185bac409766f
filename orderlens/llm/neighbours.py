"""Cosine nearest-neighbour search, with one vantage-point tree per shard (Yianilos, 1993).

Vectors are hash-partitioned into shards of bounded size, so duplicate vectors are spread across
all shards. Distances are computed between unit vectors, where they rank points as cosine similarity
does and obey the triangle inequality. Queries run against every shard, one block at a time.

Both inputs have the columns ``vec_id`` and ``embedding``. A row is ignored if its id or vector is
null, or the vector is empty, zero or contains a null or non-finite component. Duplicate rows count
once, and only vectors of the same dimension are compared.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from orderlens.operators.ranking import top_n_per_key

# Node n has the children 2n, within the radius of its vantage point, and 2n + 1, beyond it.
_NODE_SCHEMA = (
    "length int, shard int, node int, vantage array<double>, radius double, "
    "vec_ids array<bigint>, components array<double>"
)
# Rounding error tolerances. The distance tolerance is larger because it involves a square root.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6
_SENTINEL_ID = np.iinfo(np.int64).max


def build_index(
    vectors: DataFrame, shard_rows: int = 8_192, leaf_rows: int = 64
) -> DataFrame:
    """Build an index with one row per tree node, which can be persisted and searched repeatedly.

    Internal nodes have a ``vantage`` point and a ``radius``; leaves have ``vec_ids`` and the
    flattened ``components`` of their original vectors. Shards hold about ``shard_rows`` vectors.
    """

    def build_shard_tree(key: tuple, shard_pdf: pd.DataFrame) -> pd.DataFrame:
        shard_pdf = shard_pdf.sort_values("draw")
        ids = shard_pdf["vec_id"].to_numpy()
        embeddings = np.stack(shard_pdf["embedding"].to_numpy())
        return pd.DataFrame(
            [(*key, *node) for node in _build_tree_nodes(1, ids, embeddings, leaf_rows)]
        )

    valid_vectors = _prepare_vectors(vectors)
    num_shards = ceil(valid_vectors.count() / shard_rows) or 1
    sharded = valid_vectors.withColumn(
        "shard", pmod("draw", lit(num_shards)).cast("int")
    )
    return sharded.groupBy("length", "shard").applyInPandas(
        build_shard_tree, _NODE_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    factor: float = 2.0,
    block_rows: int = 2_048,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query, excluding vectors with the query's id.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of the
    original vectors. Ties go to the smaller id. Queries that share an id are ranked together.

    A subtree is pruned if ``factor`` times its triangle-inequality lower bound exceeds the
    current k-th best distance. With a factor of 1 the search is exact. Above 1, no result is more
    than ``factor`` times as far as the true neighbour of the same rank. ``index`` is read twice,
    so it should be materialized.
    """
    if factor < 1 or k < 1:
        raise ValueError("factor and k must be at least 1")

    def search_shard(nodes: pd.DataFrame, query_block: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty or query_block.empty:
            return pd.DataFrame()
        return _BlockSearch(nodes, query_block, k, factor).run()

    valid_queries = _prepare_vectors(queries)
    num_blocks = ceil(valid_queries.count() / block_rows) or 1
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    replicated_index = index.withColumn("block", _explode_range(num_blocks))
    query_blocks = valid_queries.withColumn(
        "block", pmod("draw", lit(num_blocks)).cast("int")
    )
    query_blocks = query_blocks.withColumn("shard", _explode_range(num_shards))
    cogroup_keys = ("length", "shard", "block")
    candidates = (
        replicated_index.groupBy(*cogroup_keys)
        .cogroup(query_blocks.groupBy(*cogroup_keys))
        .applyInPandas(search_shard, "query_id bigint, vec_id bigint, score double")
    )
    nearest = top_n_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return nearest.select("query_id", col("place").alias("rank"), "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, for tuning the search factor."""
    join_keys = ["query_id", "vec_id"]
    exact_with_hits = exact.join(
        retrieved.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    hit_rate = exact_with_hits.agg(avg(coalesce("hit", lit(0)))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists(embedding, lambda value: value != 0)
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    valid_vectors = valid_vectors.select(
        col("vec_id").cast("bigint"), embedding
    ).distinct()
    return valid_vectors.withColumns(
        {"length": size("embedding"), "draw": xxhash64("vec_id", "embedding")}
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless, so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.sum(vectors * vectors, axis=1))


def _distances(unit_vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ point), 0))


def _build_tree_nodes(
    node_id: int, ids: np.ndarray, embeddings: np.ndarray, leaf_rows: int
) -> Iterator[tuple]:
    if len(ids) <= leaf_rows:
        yield node_id, None, None, ids, embeddings.ravel()
        return
    scaled = _rescale(embeddings)
    unit_vectors = scaled / _norms(scaled)[:, None]
    # Sample a few vantage points; the one with the highest distance variance splits best.
    candidates = unit_vectors[:: ceil(len(ids) / 8)]
    distances = _distances(unit_vectors, candidates.T)
    best_idx = distances.std(axis=0).argmax()
    inner, outer = np.array_split(np.argsort(distances[:, best_idx], kind="stable"), 2)
    yield node_id, candidates[best_idx], distances[outer[0], best_idx], None, None
    yield from _build_tree_nodes(2 * node_id, ids[inner], embeddings[inner], leaf_rows)
    yield from _build_tree_nodes(
        2 * node_id + 1, ids[outer], embeddings[outer], leaf_rows
    )


class _BlockSearch:
    """Vectorized search of one tree for a block of queries, tracking each query's top k."""

    def __init__(
        self, nodes: pd.DataFrame, query_block: pd.DataFrame, k: int, factor: float
    ):
        self.nodes = {row.node: row for row in nodes.itertuples()}
        self.factor = factor
        self.query_ids = query_block["vec_id"].to_numpy()
        self.queries = _rescale(np.stack(query_block["embedding"].to_numpy()))
        self.norms = _norms(self.queries)
        self.units = self.queries / self.norms[:, None]
        self.home = np.zeros(len(query_block), int)
        self.scores = np.full((len(query_block), k), -np.inf)
        self.ids = np.full((len(query_block), k), _SENTINEL_ID)

    def run(self) -> pd.DataFrame:
        """Search the tree, scanning each query's own leaf first to get a useful pruning bound."""
        all_query_idx = np.arange(len(self.queries))
        self._go_home(1, all_query_idx)
        self._explore(1, all_query_idx, np.zeros(len(all_query_idx)))
        query_idx, rank_idx = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": self.ids[query_idx, rank_idx],
                "score": self.scores[query_idx, rank_idx],
            }
        )

    def _go_home(self, node_id: int, query_idx: np.ndarray) -> None:
        node = self.nodes[node_id]
        if node.vantage is None:
            self.home[query_idx] = node_id
            self._scan(node, query_idx)
        elif len(query_idx):
            is_inside = _distances(self.units[query_idx], node.vantage) < node.radius
            self._go_home(2 * node_id, query_idx[is_inside])
            self._go_home(2 * node_id + 1, query_idx[~is_inside])

    def _explore(
        self, node_id: int, query_idx: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        kth_distances = np.sqrt(np.maximum(2 - 2 * self.scores[query_idx, -1], 0))
        should_visit = self.factor * (lower_bounds - _DISTANCE_SLACK) <= kth_distances
        node = self.nodes[node_id]
        query_idx = query_idx[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if node.vantage is None:
            self._scan(node, query_idx[self.home[query_idx] != node_id])
        elif len(query_idx):
            signed_distances = (
                _distances(self.units[query_idx], node.vantage) - node.radius
            )
            self._explore(
                2 * node_id, query_idx, np.maximum(lower_bounds, signed_distances)
            )
            self._explore(
                2 * node_id + 1, query_idx, np.maximum(lower_bounds, -signed_distances)
            )

    def _scan(self, leaf, query_idx: np.ndarray) -> None:
        vectors = _rescale(leaf.components.reshape(len(leaf.vec_ids), -1))
        norms = _norms(vectors)
        approx_scores = self.units[query_idx] @ vectors.T / norms
        is_candidate = approx_scores >= self.scores[query_idx, -1:] - _COSINE_SLACK
        is_candidate &= self.query_ids[query_idx, None] != leaf.vec_ids
        query_idx = query_idx[is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]

        # Matrix product rounding depends on position. Rescore candidates so equal vectors tie.
        exact_scores = np.full(is_candidate.shape, -np.inf)
        for vector_idx in np.flatnonzero(is_candidate.any(axis=0)):
            rescore_idx = query_idx[is_candidate[:, vector_idx]]
            dot_products = np.sum(
                self.queries[rescore_idx] * vectors[vector_idx], axis=1
            )
            exact_scores[is_candidate[:, vector_idx], vector_idx] = dot_products / (
                self.norms[rescore_idx] * norms[vector_idx]
            )
        scores = np.hstack([self.scores[query_idx], exact_scores])
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(leaf.vec_ids, exact_scores.shape)]
        )
        top_k_idx = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)
