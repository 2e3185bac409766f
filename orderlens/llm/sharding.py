"""Assign documents to equal-sized shards, co-locating linked documents where capacity allows.

Uses balanced label propagation (Ugander and Backstrom, 2013). Connected nodes start out evenly
distributed. Each iteration joins nodes to their neighbours' shards, proposes moves with a positive
gain, and approves as many as the shard size bounds allow. Isolated nodes skip propagation and are
assigned last to balance the shards.

Decisions use aggregates over hash buckets of nodes. The number of aggregates depends only on the
number of shards: at most ``_BUCKETS_PER_SHARD`` per shard, or per pair of shards.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    floor,
    from_json,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from orderlens.llm.documents import (
    all_columns_as_text,
    nest_documents,
    fingerprint,
    join_documents,
    unnest_documents,
)
from orderlens.operators.joins import join_lookup
from orderlens.operators.numbering import add_sequential_id
from orderlens.operators.ranking import first_row_per_key
from orderlens.sources.scratch import Materializer, materialize_to_parquet, workspace

_BUCKETS_PER_SHARD = 256
_GAIN_LEVELS = 4
_MAX_REQUESTS = 1 << 20
MAX_SHARDS = int((_MAX_REQUESTS / _GAIN_LEVELS) ** 0.5)


def assign_shards(
    docs: DataFrame,
    shards: int,
    link_on: Sequence[str | Column] = ("text",),
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a consecutive ``slot`` in it, both zero-based.

    Also returns ``doc_id``, ``fingerprint``, ``text_crc32`` and ``size``, the text's UTF-8 bytes
    plus 8 for the id. Documents are linked if their ``link_on`` values are equal and non-null. A
    group too large for one shard fills it and overflows into the others. A null text has length and
    checksum 0. Duplicate rows each get a slot, and only among duplicates does the result depend on
    input partitioning.
    """
    group_key = when(~array_max(array(*map(isnull, link_on))), xxhash64(*link_on))
    text = coalesce("text", lit(""))
    metadata = docs.select(
        "doc_id",
        fingerprint(*all_columns_as_text(docs)),
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        group_key.alias("group"),
        monotonically_increasing_id().alias("row"),
    )
    with workspace(docs.sparkSession) as materialize:
        df = materialize(metadata)
        duplicates = df.groupBy("fingerprint").count().filter(col("count") > 1)
        node_id = xxhash64("fingerprint", when(col("count").isNotNull(), col("row")))
        df = materialize(
            join_lookup(df, duplicates, ["fingerprint"]).withColumn("node", node_id)
        )

        # Link each group as a star graph, so n documents need only n - 1 edges.
        members = df.dropna(subset="group").select("group", col("node").alias("a"))
        hubs = members.groupBy("group").agg(
            F.min("a").alias("b"), count("*").alias("members")
        )
        links = join_lookup(
            members, hubs.filter(col("members") > 1), ["group"], "inner"
        )
        nodes = df.groupBy("node").agg(F.sum("size").alias("size"))
        assignments = materialize(
            df.join(partition_graph(nodes, links, shards, tolerance), "node")
        )

        counts = dict(assignments.groupBy("shard").count().collect())
        shard_offsets = np.cumsum(
            [0, *(counts.get(shard, 0) for shard in range(shards))]
        )
        numbered = add_sequential_id(
            assignments, "number", ["shard", "node", "row"], start=0
        ).rows
        slot = (col("number") - lit(shard_offsets)[col("shard")]).alias("slot")
        return numbered.select(
            "doc_id", "fingerprint", "size", "text_crc32", "shard", slot
        )


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from :func:`assign_shards` to the documents."""
    nested = nest_documents(docs, *all_columns_as_text(docs))
    deduped = first_row_per_key(nested, ["doc_id", "fingerprint"], ["fingerprint"])
    return unnest_documents(
        join_documents(deduped, assign_shards(docs, shards)), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_graph(
    nodes: DataFrame,
    links: DataFrame,
    shards: int,
    tolerance: float = 0.02,
    max_iter: int = 12,
) -> DataFrame:
    """Assign each ``node`` a ``shard``, balancing ``size`` and cutting few (``a``, ``b``) edges.

    No move takes a shard further than ``tolerance`` from the mean size. Given enough isolated
    nodes, the shards end up as balanced as individual node sizes allow.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    with workspace(nodes.sparkSession) as materialize:
        bidirectional = stack(lit(2), "a", "b", "b", "a").alias("node", "to")
        edges = materialize(links.filter(col("a") != col("b")).select(bidirectional))
        degrees = edges.groupBy("node").agg(count("*").alias("degree"))
        nodes = materialize(nodes.select("node", "size").join(degrees, "node", "left"))
        total_size = nodes.agg(F.sum("size")).first()[0] or 0

        loads = [0] * shards
        connected = _assign_to_least_loaded(
            nodes.filter(col("degree").isNotNull()), loads
        )
        max_load = max(total_size, sum(loads) * (1 + tolerance)) / shards
        min_load = (
            sum(loads) * (1 - tolerance) / shards
            if max_load > total_size / shards
            else 0
        )
        connected = _propagate_labels(
            connected, edges, loads, (min_load, max_load), max_iter, materialize
        )
        isolated = _assign_to_least_loaded(nodes.filter(col("degree").isNull()), loads)
        return materialize_to_parquet(
            connected.select("node", "shard").union(isolated.select("node", "shard"))
        )


def _assign_to_least_loaded(nodes: DataFrame, loads: list[int]) -> DataFrame:
    """Assign node buckets, largest first, to the least loaded shard. Updates ``loads`` in place."""
    shard_by_bucket = np.zeros(_BUCKETS_PER_SHARD * len(loads), np.int32)
    bucket = pmod(xxhash64("node"), len(shard_by_bucket)).cast("int")
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    sizes = nodes.groupBy(bucket).agg(F.sum("size")).collect()
    for size, bucket_id in sorted(
        ((size, bucket_id) for bucket_id, size in sizes), reverse=True
    ):
        shard_by_bucket[bucket_id] = shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
    return nodes.withColumn(
        "shard", from_json(lit(str(shard_by_bucket.tolist())), "array<int>")[bucket]
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: list[int],
    load_bounds: tuple[float, float],
    max_iter: int,
    materialize: Materializer,
) -> DataFrame:
    num_buckets = (
        min(_BUCKETS_PER_SHARD, _MAX_REQUESTS // len(loads) ** 2) // _GAIN_LEVELS
    )
    request_keys = ["shard", "target", "level", "lot"]
    for iteration in range(max_iter):
        bucket = pmod(xxhash64("node", lit(iteration)), num_buckets).cast("int")
        proposals = materialize(
            _propose_moves(assignments, edges, iteration).withColumn("lot", bucket)
        )
        requests = (
            proposals.dropna(subset="target")
            .groupBy(request_keys)
            .agg(F.sum("size").alias("size"))
        )
        approved = _approve_moves(requests.collect(), loads, *load_bounds)
        if not approved:
            break
        moves = assignments.sparkSession.createDataFrame(
            np.array([row[:-1] for row in approved], np.int32), request_keys
        )
        moved = proposals.join(
            broadcast(moves.withColumn("moved", moves.target)), request_keys, "left"
        )
        assignments = moved.select(
            "node", "size", "degree", coalesce("moved", "shard").alias("shard")
        )
    return assignments


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Return each node with a ``target`` shard that holds more of its neighbours, if any.

    A node only moves to a shard with a higher-ranked neighbour, which stops two neighbours from
    swapping indefinitely. Ranks are pseudorandom and change each iteration. Even iterations rank by
    degree first, which pulls a star to its hub in one step. ``level`` increases with the gain.
    """
    random_rank = xxhash64(lit(iteration), "node") / 2.0**64
    rank = (random_rank if iteration % 2 else random_rank + col("degree")).alias("rank")
    neighbours = assignments.select(
        col("node").alias("to"), col("shard").alias("there"), rank
    )
    votes = (
        join_lookup(edges, neighbours, ["to"], "inner")
        .groupBy("node", "there")
        .agg(count("*").alias("votes"), F.max("rank").alias("top_rank"))
    )
    current_votes = F.sum(when(col("there") == col("shard"), col("votes")).otherwise(0))
    best = F.max(when(col("top_rank") > rank, struct("votes", "top_rank", "there")))
    gain = best["votes"] - current_votes
    return (
        assignments.join(votes, "node", "left")
        .groupBy("node", "size", "degree", "shard")
        .agg(
            when(gain > 0, best["there"]).alias("target"),
            least(floor(log2(gain)), lit(_GAIN_LEVELS - 1)).cast("int").alias("level"),
        )
    )


def _approve_moves(
    requests: list[Row], loads: list[int], min_load: float, max_load: float
) -> set[Row]:
    """Approve all moves, then revert the lowest-gain ones until every shard is within bounds.

    This lets moves in opposite directions offset each other. Updates ``loads`` in place.
    """
    bounds = [(min(min_load, load), max(max_load, load)) for load in loads]
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for request in sorted(
        requests, key=lambda row: (-row.level, row.lot, row.shard, row.target)
    ):
        incoming[request.target].append(request)
        outgoing[request.shard].append(request)
        loads[request.target] += request.size
        loads[request.shard] -= request.size

    approved = set(requests)
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        low, high = bounds[shard]
        while not low <= loads[shard] <= high:
            request = (incoming if loads[shard] > high else outgoing)[shard].pop()
            if request in approved:
                approved.remove(request)
                loads[request.target] -= request.size
                loads[request.shard] += request.size
                pending_shards += request.shard, request.target
    return approved
