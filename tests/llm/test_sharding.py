"""Tests for sharding: balanced sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from orderlens.llm.sharding import (
    assign_shards,
    with_shards,
    partition_graph,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def assert_balanced_and_contiguous(rows, num_shards):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sorted(sizes) == list(range(num_shards))
    assert list(sizes.values()) == pytest.approx(
        [sizes.total() / num_shards] * num_shards, rel=0.03
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_shards_are_balanced_and_colocate_duplicates_for_any_partitioning(spark):
    texts = [
        generate_text(n, 5 + n % 40)
        for n in range(300)
        for _ in range(1 + 3 * (n % 10 == 0))
    ]
    assignments_df = assign_shards(documents(spark, texts), 6)
    rows = assignments_df.collect()
    assert_balanced_and_contiguous(rows, 6)
    assert len({(row.text_crc32, row.shard) for row in rows}) == 300
    expected = [
        (n, len(text) + 8, zlib.crc32(text.encode())) for n, text in enumerate(texts)
    ]
    assert_same_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    assert_same_rows(
        assign_shards(documents(spark, texts).repartition(5), 6), assignments_df
    )


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    rows = [generate_text(n, 20) for n in range(600)] + [
        (7000, generate_text(1, 20))
    ] * 300
    assert_balanced_and_contiguous(
        assign_shards(documents(spark, rows), 8).collect(), 8
    )


def test_label_propagation_finds_communities_in_connected_graph(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 25 * 25 + rng.randrange(25))
        for node in range(1000)
        for _ in range(4)
    ]
    edges += [(rng.randrange(1000), rng.randrange(1000)) for _ in range(100)]
    nodes = spark.range(1000).selectExpr("id AS node", "1L AS size")
    shard_by_node = dict(
        collect_tuples(
            partition_graph(nodes, make_df(spark, "a long, b long", edges), 4)
        )
    )
    assert all(245 <= size <= 255 for size in Counter(shard_by_node.values()).values())
    # Random assignment would cut about 75% of the edges.
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.15 * len(
        edges
    )


def test_edge_case_rows_are_written_once_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9004, generate_text(2, 30), "xx", None)])
    )
    write_shards(with_shards(docs, 3), str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        output_df.drop("shard", "slot", "tags"), docs.drop("shard", "slot", "tags")
    )
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        part_dfs = [
            spark.read.parquet(str(path)) for path in sorted(shard_dir.glob("part-*"))
        ]
        slots = [
            slot
            for part_df in part_dfs
            for (slot,) in collect_tuples(part_df.select("slot"))
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_empty_result(spark):
    assert with_shards(documents(spark, []), 3).isEmpty()
