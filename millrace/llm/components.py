"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
)

from millrace.storage import materialize

# Salt buckets per node. Salting mitigates skew, since one star may contain most of the graph.
NUM_SALTS = 1024


def _make_edge(node: Column | str, other: Column | str) -> Column:
    return struct(node, other).cast("struct<node: bigint, other: bigint>")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `least`, the minimum of `node` and its neighbours, pre-aggregating by salt to limit skew."""
    salted = edges.withColumn("salt", pmod(F.hash("other"), lit(NUM_SALTS)))
    min_neighbours = (
        salted.groupBy("node", "salt")
        .agg(F.min(least("node", "other")).alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    bidirectional_edges = edges.select(
        inline(array(_make_edge("node", "other"), _make_edge("other", "node")))
    )
    return (
        _with_min_neighbour(bidirectional_edges)
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), col("least").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    rewired_edges = array(_make_edge("node", "least"), _make_edge("other", "least"))
    return _with_min_neighbour(edges).select(inline(rewired_edges))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("other")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.max("is_larger").alias("leaf")
    )
    return degrees.filter((col("leaf") == 1) & (col("edges") > 1)).count() == 0


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return `node, component` for each node connected to a smaller node.

    Nodes are integers, and a component's id is its minimum node. Duplicate edges, self-loops and
    edges with a null endpoint are ignored. Iterates until the graph is a star forest, materializing
    each step to shared storage.
    """
    edges = _materialize_edges(
        input_edges.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("other"),
        )
    )
    step, next_step = _large_star, _small_star
    while not _is_star_forest(edges):
        edges = _materialize_edges(step(edges))
        step, next_step = next_step, step
    return edges.select("node", col("other").alias("component"))
