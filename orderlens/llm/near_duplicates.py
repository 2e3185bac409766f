"""Group near-duplicate documents by MinHash LSH with tensored banding (Christiani, 2019).

Standard banding needs new hashes for every table. Here each document gets two small collections of
half keys, and every pair of a left and a right half is the key of one table, so m * m tables cost
only 2 * m halves. Documents that share a key are candidates, and a candidate pair becomes an edge
only after verification against the full shingle sets.

Only connectivity is needed, so candidate pairs are never enumerated. Identical sets are one node.
Buckets with the same pivot (most central node) form a candidate group, which is partitioned into
bounded blocks; a task compares a block's sets and emits at most one edge per set. This resolves
small groups and connects large clusters of near duplicates in linear work. A second pass compares
nodes outside a large group's main component with its other members, by block, so no edge is lost.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlens.llm.arrays import (
    lengths_to_offsets,
    expand_runs,
    is_run_start,
    splitmix64,
    sorted_distinct,
)
from orderlens.llm.documents import (
    nest_documents,
    broadcast_if_small,
    select_with_fingerprint,
    join_documents,
    exclude_documents,
)
from orderlens.llm.texts import NOT_WHITESPACE, hash_words, map_texts, split_words
from orderlens.operators.components import connected_components
from orderlens.operators.joins import join_lookup
from orderlens.operators.ranking import first_row_per_key
from orderlens.sources.scratch import Materializer, materialize_to_parquet, workspace

# Approximate limits per block: it holds fewer nodes if they would exceed the shingle limit.
BLOCK_NODES, BLOCK_SHINGLES = 512, 1 << 19

_SKETCH_SCHEMA = "n_shingles bigint, content binary, halves array<bigint>"
_SHINGLE_BATCH_SIZE = 4_096


class Likeness(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``threshold``. A pair exactly at the threshold is missed with a probability of about
    ``miss_rate``, and more similar pairs far less often. Longer half keys give fewer false
    positive candidates, but need more tables.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    half_key_hashes: int = 3

    def collection_size(self) -> int:
        """Return the number of half keys needed in each of the two collections."""
        mismatch_prob = 1 - self.threshold**self.half_key_hashes
        return next(
            size for size in count(1) if 2 * mismatch_prob**size <= self.miss_rate
        )

    def minhashes(self) -> int:
        """Return the number of minhashes computed per document."""
        return 2 * self.collection_size() * self.half_key_hashes

    def reaches_threshold(self, numerator, denominator):
        """Check whether ``numerator / denominator`` meets the threshold, in exact arithmetic."""
        ratio = Fraction(str(self.threshold))
        return numerator * ratio.denominator >= denominator * ratio.numerator


def find_duplicate_groups(
    docs: DataFrame, likeness: Likeness = Likeness()
) -> DataFrame:
    """Return one row per row of ``docs``, with its connected component of near duplicates.

    The columns are ``doc_id``, ``fingerprint``, ``n_shingles``, and ``component_id`` and
    ``component_fingerprint``, which identify the group's document with the smallest id (nulls
    last). Words are split on ASCII whitespace, A to Z are lower-cased, and shingles are compared
    by 64-bit hash. A text shorter than a shingle counts as one shingle. Null texts and texts
    without words match nothing. Duplicate input rows each produce an output row.
    """
    if not (
        0 < likeness.threshold <= 1
        and likeness.miss_rate > 0
        and likeness.shingle_words > 0
    ):
        raise ValueError(f"no such likeness: {likeness}")
    with workspace(docs.sparkSession) as materialize:
        sketches = materialize(
            map_texts(
                select_with_fingerprint(docs),
                partial(_sketch, likeness),
                _SKETCH_SCHEMA,
            )
        )
        order = [asc_nulls_last("doc_id"), "fingerprint"]
        distinct_sketches = first_row_per_key(
            sketches.filter(col("n_shingles") > 0), ["content"], order
        )
        nodes = materialize(
            distinct_sketches.withColumn("node", monotonically_increasing_id())
        )
        labelled = _label_nodes(docs, nodes, likeness, materialize)

        canonical_doc = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint")
        )
        canonical_docs = labelled.groupBy("component").agg(canonical_doc.alias("first"))
        canonical_by_content = join_lookup(
            labelled, canonical_docs, ["component"]
        ).select("content", "first")
        return materialize_to_parquet(
            join_lookup(sketches, canonical_by_content, ["content"]).select(
                "doc_id",
                "fingerprint",
                "n_shingles",
                coalesce("first.doc_id", "doc_id").alias("component_id"),
                coalesce("first.fingerprint", "fingerprint").alias(
                    "component_fingerprint"
                ),
            )
        )


def drop_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Keep one document per group from :func:`find_duplicate_groups`, and all texts without words.

    If several rows share the canonical document's id and text, the one that sorts first is kept.
    """
    groups = find_duplicate_groups(docs, likeness).filter(col("n_shingles") > 0)
    is_canonical = col("fingerprint") == col("component_fingerprint")
    row_counts = groups.groupBy(
        "doc_id", "fingerprint", is_canonical.alias("is_first")
    ).count()
    duplicate_keys = materialize_to_parquet(
        row_counts.filter(~col("is_first") | (col("count") > 1))
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("is_first")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    canonical_copies = join_documents(
        nest_documents(docs), broadcast_if_small(repeated_canonical_keys), "left_semi"
    )
    deduplicated = first_row_per_key(
        canonical_copies, ["doc_id", "fingerprint"], [col("document").cast("string")]
    )
    return unique_docs.union(deduplicated.select("document.*"))


def _label_nodes(
    docs: DataFrame, nodes: DataFrame, likeness: Likeness, materialize: Materializer
) -> DataFrame:
    """Label each node with its connected ``component`` in the similarity graph."""
    block_fraction = greatest(
        col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_NODES)
    ).alias("bulk")
    candidate_groups = _assign_bucket_pivots(
        materialize(_find_shared_half_keys(nodes, likeness))
    )
    members = materialize(
        join_lookup(
            candidate_groups, nodes.select("node", block_fraction), ["node"], "inner"
        )
    )
    candidate_nodes = members.select(
        explode(array("pivot", "node")).alias("node")
    ).distinct()
    candidate_keys = materialize(
        nodes.select("node", "doc_id", "fingerprint").join(candidate_nodes, "node")
    )
    candidate_docs = join_documents(
        select_with_fingerprint(docs), broadcast_if_small(candidate_keys)
    )
    texts = materialize(candidate_docs.select("node", "text").distinct())

    block_counts = members.groupBy("pivot").agg(_num_blocks(lit(True)).alias("blocks"))
    large_groups = materialize(block_counts.filter(col("blocks") > 1))
    members = join_lookup(members, large_groups, ["pivot"]).fillna({"blocks": 1})
    components = connected_components(
        _confirmed(_intra_block_comparisons(members), texts, likeness)
    )
    labelled = _with_component(nodes, components, of="node")
    if large_groups.isEmpty():
        return labelled
    large_group_members = materialize(
        _with_component(members.filter(col("blocks") > 1), components, of="node")
    )
    merged_components = connected_components(
        _confirmed(_cross_block_comparisons(large_group_members), texts, likeness)
    )
    return _with_component(labelled, merged_components, of="component")


def _find_shared_half_keys(nodes: DataFrame, likeness: Likeness) -> DataFrame:
    """Return the half keys each node shares with another; the rest cannot form a shared key.

    ``typical`` is a centrality score that grows with the number of nodes sharing those half keys.
    """
    half_keys = nodes.select("node", posexplode("halves").alias("place", "half"))
    shared_half_keys = half_keys.groupBy("half").count().filter(col("count") > 1)
    is_left = col("place") < likeness.collection_size()
    tie_break = xxhash64("node") / 2.0**64
    return (
        join_lookup(half_keys, shared_half_keys, ["half"], "inner")
        .groupBy("node")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
            (F.sum("count") + tie_break).alias("typical"),
        )
    )


def _assign_bucket_pivots(shared_half_keys: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` (most central node) of each of its LSH buckets."""
    bucket_entries = (
        shared_half_keys.withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select(xxhash64("left", "right").alias("key"), "node", "typical")
    )
    pivots = bucket_entries.groupBy("key").agg(max_by("node", "typical").alias("pivot"))
    members = join_lookup(bucket_entries.drop("typical"), pivots, ["key"], "inner")
    return (
        members.filter(col("node") != col("pivot")).select("pivot", "node").distinct()
    )


def _with_component(df: DataFrame, components: DataFrame, of: str) -> DataFrame:
    labelled = join_lookup(df, components.toDF(of, "found"), [of])
    return labelled.withColumn("component", coalesce("found", of)).drop("found")


def _num_blocks(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("bulk")).otherwise(0)))


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("pivot", "node"), blocks)


def _intra_block_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison batch per block, keyed by ``meeting`` and including the pivot."""
    batched = members.withColumn("meeting", xxhash64("pivot", _assign_block("blocks")))
    batch_nodes = batched.select("meeting", "node").union(
        batched.select("meeting", "pivot").distinct()
    )
    return batch_nodes.withColumn("component", col("node"))


def _cross_block_comparisons(members: DataFrame) -> DataFrame:
    """Build batches pairing each block outside a group's main component with all its blocks."""
    component_sizes = members.groupBy("pivot", "component").count()
    main_components = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "component")).alias("main")
    )
    is_outside_main = col("component") != col("main.component")
    members_with_main = join_lookup(members, main_components, ["pivot"], "inner")
    block_counts = members_with_main.groupBy("pivot").agg(
        _num_blocks(is_outside_main).alias("outer"),
        _num_blocks(~is_outside_main).alias("inner"),
    )
    block_id = when(is_outside_main, _assign_block("outer")).otherwise(
        col("outer") + _assign_block("inner")
    )
    num_paired_blocks = col("outer") + when(is_outside_main, col("inner")).otherwise(0)
    batch_id = xxhash64("pivot", least(block_id, "other"), greatest(block_id, "other"))
    return (
        join_lookup(
            members_with_main, block_counts.filter(col("outer") > 0), ["pivot"], "inner"
        )
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(batch_id.alias("meeting"), "node", "component")
    )


def _confirmed(batches: DataFrame, texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Verify each batch by Jaccard similarity and return edges ``a``, ``b`` spanning its matches."""

    def compare_batch(batch: pa.Table) -> pa.Table:
        intersection_sizes = _intersection_sizes(
            _shingle_sets(batch["text"].combine_chunks(), likeness)
        )
        union_sizes = (
            intersection_sizes.diagonal()
            + intersection_sizes.diagonal()[:, None]
            - intersection_sizes
        )
        edges = np.array(
            [
                *_spanning_links(
                    likeness.reaches_threshold(intersection_sizes, union_sizes)
                )
            ],
            int,
        )
        a, b = batch["component"].to_numpy()[edges.reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    batches_with_text = join_lookup(batches, texts, ["node"], "inner")
    return batches_with_text.groupBy("meeting").applyInArrow(
        compare_batch, "a bigint, b bigint"
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise set intersection sizes as a product of membership matrices."""
    sizes = [len(shingle_set) for shingle_set in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = expand_runs(sizes)[0][order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    batch_starts = np.flatnonzero(is_run_start(columns // _SHINGLE_BATCH_SIZE))
    for start, end in pairwise([*batch_starts, len(columns)]):
        membership = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        membership[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += membership @ membership.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes


def _spanning_links(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield an edge from the root of each connected component to each of its other nodes."""
    unvisited = np.ones(len(adjacency), bool)
    for root in np.flatnonzero(adjacency.sum(axis=1) > 1):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from ((root, member) for member in frontier)


def _shingle_sets(texts: pa.Array, likeness: Likeness) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    width = likeness.shingle_words
    words = split_words(pc.ascii_lower(texts), NOT_WHITESPACE)
    # Zero-pad every text so that a short one still fills a single shingle.
    hashes = np.insert(hash_words(words.strings), np.repeat(words.bounds[1:], width), 0)
    rolling_hashes = np.zeros(len(hashes) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + hashes[shift : shift + len(rolling_hashes)]
        )
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, shingle_idx = expand_runs(shingle_counts)
    shingles = splitmix64(
        rolling_hashes[words.bounds[text_idx] + text_idx * width + shingle_idx]
    )
    return [
        sorted_distinct(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts))
    ]


def _sketch(likeness: Likeness, texts: pa.Array) -> tuple:
    sets = _shingle_sets(texts, likeness)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]

    def reduce_per_text(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(sets), np.uint64)
        result[sizes > 0] = operation.reduceat(values, starts)
        return result

    # Multiplying by an odd number permutes the hashes.
    multipliers = (
        splitmix64(np.arange(1, likeness.minhashes() + 1, dtype=np.uint64)) | 1
    )
    minhashes = splitmix64(
        np.stack(
            [
                reduce_per_text(np.minimum, shingles * multiplier)
                for multiplier in multipliers
            ],
            axis=1,
        )
    )
    half_keys = minhashes.reshape(len(sets), -1, likeness.half_key_hashes).sum(axis=2)
    content_hashes = np.stack(
        [
            reduce_per_text(np.add, shingles),
            reduce_per_text(np.add, splitmix64(shingles)),
        ],
        axis=1,
    )
    return sizes, [*map(bytes, content_hashes)], [*half_keys.view(np.int64)]
