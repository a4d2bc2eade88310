"""Connected components of a graph given by its edges, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b), the component being its least node.

    Every round first ties the larger neighbours of each node to its least
    neighbour, then does the same with the smaller ones, until each node is
    either the least of its component or tied to that one alone.  Edges that
    have this form already need no round.  Rounds grow with the logarithm of the
    number of nodes, no step holds a component in one place, and each round is
    written to the shared checkpoint folder.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                             F.struct(F.col("b").alias("node"), F.col("a").alias("other")))))
        nodes = cut_lineage(ends.groupBy("node").agg(
            F.least("node", F.min("other")).alias("component"),
            (F.count_if(F.col("other") < F.col("node")).between(1, F.count("*") - 1)
             | (F.count_if(F.col("other") < F.col("node")) > 1)).alias("unsettled")))
        if nodes.where("unsettled").count() == 0:
            return nodes.select("node", "component")
        larger = edges.join(nodes, edges["b"] == nodes["node"]).select("a", F.col("component").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = cut_lineage(larger.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        ))).where("a <> b").distinct())
