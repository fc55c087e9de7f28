"""Communities of a weighted graph by maximising modularity.

Modularity compares the weight of links inside communities with what the nodes' total weights would give by chance.
Nodes move to the neighbouring community that raises it most until few do, then each community becomes one node
of a smaller graph and the same starts again. All nodes move at once, so in each round only a random half may: else
neighbours could swap places for ever.

Links are only joined with one-row-per-node tables and summed by node and community, so a node with very many links is
spread over tasks and summed up before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrake.session import Scratch, materialize

LEAST_GAIN = 1e-3
PATIENCE = 2  # rounds without a better modularity


def _modularity(links: DataFrame, labels: DataFrame, total: float) -> float:
    """``links`` has both directions of each link; ``labels`` the community of each node."""
    ends = links.join(labels.toDF("src", "c"), "src").join(labels.toDF("dst", "d"), "dst")
    shares = ends.groupBy("c").agg(F.sum(F.when(F.col("c") == F.col("d"), F.col("weight")).otherwise(0.0)).alias("within"), F.sum("weight").alias("all"))
    return shares.agg(F.sum(F.col("within") / total - (F.col("all") / total) ** 2)).first()[0] or 0.0


def _move(links: DataFrame, degrees: DataFrame, labels: DataFrame, total: float, turn: int) -> DataFrame:
    """Labels after one round, in which a node in two may join the community where it gains most."""
    known = labels.join(degrees, "id")
    sizes = known.groupBy("label").agg(F.sum("degree").alias("size"))
    near = links.where("src != dst").join(labels.toDF("dst", "label"), "dst").groupBy(F.col("src").alias("id"), "label").agg(F.sum("weight").alias("shared"))
    stay = known.select("id", "label", F.lit(0.0).alias("shared"))
    options = near.union(stay).groupBy("id", "label").agg(F.sum("shared").alias("shared"))
    mine = known.select("id", "degree", F.col("label").alias("own"))
    rated = options.join(sizes, "label").join(mine, "id")
    others = F.col("size") - F.when(F.col("label") == F.col("own"), F.col("degree")).otherwise(0.0)
    gain = F.round(F.col("shared") - F.col("degree") * others / total, 9)
    best = rated.groupBy("id").agg(F.max(F.struct(gain, F.col("label") == F.col("own"), "label")).alias("best"), F.first("own").alias("own"))
    may_move = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
    return best.select("id", F.when(may_move, F.col("best.label")).otherwise(F.col("own")).alias("label"))


def communities(edges: DataFrame) -> DataFrame:
    """``id`` and ``community`` (its smallest id) of each node of ``edges`` (``src``, ``dst``, ``weight``, taken as undirected)."""
    with Scratch(edges.sparkSession) as scratch:
        both = edges.select("src", "dst", "weight").union(edges.select("dst", "src", "weight"))
        links = scratch.table(both.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight")), "links")
        total = links.agg(F.sum("weight")).first()[0] or 1.0
        nodes = scratch.table(links.select(F.col("src").alias("id"), F.col("src").alias("label")).distinct(), "nodes")
        found, turn = -1.0, 0
        while True:
            degrees = scratch.table(links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree")), "degrees")
            best = labels = degrees.select("id", F.col("id").alias("label"))
            reached, waited = _modularity(links, labels, total), 0
            while waited < PATIENCE:
                labels, turn = scratch.table(_move(links, degrees, labels, total, turn), "labels"), turn + 1
                now = _modularity(links, labels, total)
                waited = waited + 1 if now < reached + LEAST_GAIN else 0
                if now > reached:
                    best, reached = labels, now
            if reached < found + LEAST_GAIN:
                break
            found = reached
            nodes = scratch.table(nodes.join(best.toDF("label", "to"), "label").select("id", F.col("to").alias("label")), "nodes")
            ends = links.join(best.toDF("src", "c"), "src").join(best.toDF("dst", "d"), "dst")
            links = scratch.table(ends.groupBy(F.col("c").alias("src"), F.col("d").alias("dst")).agg(F.sum("weight").alias("weight")), "links")
        smallest = nodes.groupBy("label").agg(F.min("id").alias("community"))
        return materialize(nodes.join(smallest, "label").select("id", "community"), "communities")
