"""Connected components of a large graph by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.session import Scratch, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for each node of ``links`` (``a``, ``b``).

    In each round every node merges into the first of itself and its neighbours by a random order
    drawn anew, and links inside merged nodes vanish. That leaves at most about two thirds of the nodes
    even of a long chain, so rounds grow with the logarithm of the graph. Each round is written to the
    shared scratch folder; the loop ends when no link is left.
    """
    with Scratch(links.sparkSession) as scratch:
        return contract(links, scratch)


def contract(links: DataFrame, scratch: Scratch) -> DataFrame:
    first_edges = edges = scratch.table(links.select("a", "b").where("a != b").distinct(), "links")
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = ends.withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():  # labels follow the moves of all rounds when they are read

        def drawn(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("order"), F.col(node).alias("node"))

        both = edges.select("a", drawn("b").alias("other")).union(edges.select("b", drawn("a")))
        nearest = both.groupBy("a").agg(F.min("other").alias("other")).select("a", F.least("other", drawn("a"))["node"].alias("to"))
        moves = scratch.table(nearest.select(F.col("a").alias("label"), "to"), "moves")
        labels = labels.join(moves, "label", "left").select("node", F.coalesce("to", "label").alias("label"))
        first = edges.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b")
        before = edges
        edges = scratch.table(first.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if before is not first_edges:  # the labels start from the first
            scratch.remove(before)
        turn += 1
    labels = scratch.table(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(labels.join(smallest, "label").select("node", "component"), "components")
