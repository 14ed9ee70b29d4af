"""Connected components by stars.

Every round points each node at the smallest node it knows: first the larger neighbours of a node, then
the smaller ones. Paths shorten to stars, so the number of rounds grows with the logarithm of the longest
path, and an edge list is all that is ever held. Each round's edges are written to the shared folder, so a
lost executor costs no more than one round. So are the smallest neighbours: a join of two stored tables is one
that Spark can split when the centre of a large star has many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder


def component_roots(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) -> (node, root): every node of an edge with the smallest node that it can reach."""
    spark, folder = edges.sparkSession, new_run_folder(edges.sparkSession, "components")
    linked = edges.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = linked.select(F.col("a").alias("node")).union(linked.select("b")).distinct()
    current, turn, before = linked.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), 0, None

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def least(rows: DataFrame, name: str) -> DataFrame:
        """The smallest neighbour of each node."""
        return stored(rows.groupBy("u").agg(F.min("v").alias("m")), name)

    while True:
        current = stored(current.distinct(), str(turn))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return nodes.join(current.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left").select(
                "node", F.coalesce("root", "node").alias("root")
            )
        turn, before = turn + 1, state
        both = current.union(current.select("v", "u"))
        near = least(both, f"{turn}-near").select("u", F.least("u", "m").alias("m"))
        larger = both.join(near, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(larger.distinct(), f"{turn}-larger")
        near = least(larger, f"{turn}-nearer")
        current = larger.join(near, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(near)


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (node, link) -> (node, label) with label = the smallest node of its component.

    Nodes are connected when they share a link. Each is paired with the smallest node of its links, so no
    pairs within a link are enumerated.
    """
    edges = edges.select("node", "link").distinct()
    smallest = edges.groupBy("link").agg(F.min("node").alias("b"))
    roots = component_roots(edges.join(smallest, "link").select(F.col("node").alias("a"), "b"))
    return roots.select("node", F.col("root").alias("label"))
