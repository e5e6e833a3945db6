"""Connected components of nodes that share group memberships, or of a graph's edges.

Nodes linked through a shared group (for members, a shared alternate ID)
form one component.  A group is turned into a star around its smallest
node, so a group of n members yields n - 1 edges rather than all pairs.

The edges are then rewired in two alternating steps.  The large-star step
hangs the larger neighbours of each node on its smallest neighbour; the
small-star step does the same with the smaller ones.  Both keep components
intact, and every node ends up next to its component's smallest node after a
number of rounds that grows with the logarithm of the number of nodes, for
long chains in any order too.  Each round is checkpointed to the shared
checkpoint folder, so a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import shared_root


def star_edges(links: DataFrame) -> DataFrame:
    """Edges (src, dst) from each member of a group to the group's smallest member."""
    roots = links.groupBy("group").agg(F.min("node").alias("root"))
    return (
        links.join(roots, "group")
        .where(F.col("node") != F.col("root"))
        .select(F.col("node").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )


def _rewired(edges: DataFrame, large: bool) -> DataFrame:
    """One star step on edges (src, dst) with src > dst."""
    sides = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    if large:
        sides = sides.unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    low = sides.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = sides.join(low, "u")
    if large:
        moved = moved.where("v > u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    else:
        moved = moved.where("v != m").select(F.col("v").alias("src"), F.col("m").alias("dst")).unionByName(
            low.select(F.col("u").alias("src"), F.col("m").alias("dst")))
    return moved.where("src != dst").distinct()


def edge_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (src, dst) but the smallest of each component."""
    shared_root(spark)  # make sure checkpoints go to the shared folder
    edges = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .where("src != dst").distinct().checkpoint())
    state = None
    while True:
        edges = _rewired(_rewired(edges, large=True), large=False).checkpoint()
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state = new


def connected_components(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its component."""
    found = edge_components(spark, star_edges(links))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
