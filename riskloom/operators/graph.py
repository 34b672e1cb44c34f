"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the component's smallest node.

    Edges are rewired until each component is a star around that node. A path of n nodes takes about log n iterations,
    and the number of edges never grows.
    """
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("smaller")
    edges = materialize(
        input_edges.select(*endpoints)
        .filter(F.col("node") != F.col("smaller"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_contract(edges))
    members = edges.withColumnRenamed("smaller", "component")
    return members.unionByName(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("smallest"))


def _contract(edges: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(
        edges.select(F.explode(F.array("node", "smaller")).alias("node")), "node"
    )

    # Large-star step: connect each node's larger neighbours to the smallest of the node and its neighbours.
    reversed_edges = edges.select(
        F.col("smaller").alias("node"), F.col("node").alias("larger")
    )
    large_star_edges = salted_join(
        reversed_edges, _smallest_neighbours(edges), ["node"], hot_keys, "larger"
    ).select(
        F.col("larger").alias("node"), F.coalesce("smallest", "node").alias("smaller")
    )

    # Small-star step: connect each node and its other smaller neighbours to its smallest neighbour.
    rewired_node = F.when(
        F.col("smaller") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("smaller"))
    joined = salted_join(
        large_star_edges,
        _smallest_neighbours(large_star_edges),
        ["node"],
        hot_keys,
        "smaller",
        "inner",
    )
    return joined.select(
        rewired_node.alias("node"), F.col("smallest").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "smaller")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
