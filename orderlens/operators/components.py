"""Connected components by iterative graph contraction.

Implements the algorithm of Łącki, Mirrokni and Włodarczyk, "Connected components at
scale via local contractions" (2018). Each step merges every node into the node with the lowest
pseudo-random priority within two hops. A star or a clique contracts in one step, even a chain
of n nodes takes only about log n steps, and the graph shrinks with every step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import Materializer, materialize_to_parquet, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges with non-null endpoints ``a`` and ``b``.

    Returns ``node`` and ``component``, which is the id of one of the component's nodes. Nodes
    that only have self-loops are excluded.
    """
    with workspace(edges.sparkSession) as materialize:
        return materialize_to_parquet(
            _label_components(
                materialize(_deduplicate_edges(edges)), materialize, step=0
            )
        )


def _label_components(
    edges: DataFrame, materialize: Materializer, step: int
) -> DataFrame:
    leaders = materialize(_choose_leaders(edges, step))
    for endpoint in ("a", "b"):
        relabelled_edges = join_lookup(
            edges, leaders.toDF(endpoint, "leader"), [endpoint], "inner"
        )
        edges = relabelled_edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    edges = materialize(_deduplicate_edges(edges))
    if edges.isEmpty():
        return leaders.toDF("node", "component")
    leader_components = _label_components(edges, materialize, step + 1).toDF(
        "leader", "component"
    )
    labelled_nodes = join_lookup(leaders, leader_components, ["leader"])
    return labelled_nodes.select(
        "node", coalesce("component", "leader").alias("component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    def get_priority(name: str) -> Column:
        return struct(xxhash64(lit(step), name).alias("draw"), col(name).alias("id"))

    neighbours = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    min_priority = F.min(least(get_priority("node"), get_priority("neighbour")))
    one_hop_df = (
        neighbours.groupBy("node").agg(min_priority).toDF("neighbour", "ticket")
    )
    two_hop_df = join_lookup(neighbours, one_hop_df, ["neighbour"], "inner")
    return two_hop_df.groupBy("node").agg(F.min("ticket")["id"].alias("leader"))
