"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration relabels every node with the minimum hash of itself and its neighbours, then merges
nodes that share a label. The graph shrinks by a constant factor per iteration, so even a single
long chain converges in a logarithmic number of progressively cheaper iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.operators.lookup import salted_lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges`` has the non-null bigint columns ``node`` and ``neighbour``; direction and duplicates
    are ignored. Component labels are opaque and unique to each component.
    """
    return _contract_graph(_to_undirected(edges), depth=0)


def _contract_graph(edges: DataFrame, depth: int) -> DataFrame:
    """Label each component by the depth at which it contracts to one node, and that node's id."""
    # xxhash64 is a bijection on a single 64-bit value, so unconnected nodes never collide.
    min_hash = F.min(F.least(F.xxhash64("node"), F.xxhash64("neighbour")))
    node_mapping = materialize(
        _add_reverse_edges(edges).groupBy("node").agg(min_hash.alias("renamed"))
    )
    label = F.struct(F.lit(depth).alias("depth"), "renamed")
    contracted_edges = _to_undirected(
        _relabel_and_reverse(_relabel_and_reverse(edges, node_mapping), node_mapping)
    )
    if contracted_edges.isEmpty():
        return node_mapping.select("node", label.alias("component"))
    components = _contract_graph(contracted_edges, depth + 1).withColumnRenamed(
        "node", "renamed"
    )
    joined = salted_lookup_join(
        node_mapping, components, ["renamed"], spread_by=["node"], how="left"
    )
    return materialize(
        joined.select("node", F.coalesce("component", label).alias("component"))
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    canonical_edges = edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    )
    return materialize(
        canonical_edges.where(F.col("node") != F.col("neighbour")).distinct()
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _relabel_and_reverse(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Relabel one endpoint of each edge and reverse the edge, so that two calls relabel both."""
    relabelled = salted_lookup_join(
        edges, node_mapping, ["node"], spread_by=["neighbour"]
    )
    return relabelled.select(
        F.col("neighbour").alias("node"), F.col("renamed").alias("neighbour")
    )
