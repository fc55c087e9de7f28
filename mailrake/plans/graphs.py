"""Correspondent graph analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.operators.communities import communities
from mailrake.operators.graph import connected_components, pagerank
from mailrake.operators.traffic import edges
from mailrake.session import materialize, table, zone_session


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = zone_session(spark)
    return materialize(edges(table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")), "edges")


def correspondent_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses connected by any exchange of mail, named by their smallest address."""
    e = _edges(spark, tables_dir).filter(F.col("sender") != F.col("recipient"))
    comp = connected_components(e.select(F.col("sender").alias("src"), F.col("recipient").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("address"), "component", "size")


def correspondent_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of addresses that write to each other far more than to others, named by their smallest address."""
    e = _edges(spark, tables_dir).filter(F.col("sender") != F.col("recipient"))
    found = communities(e.select(F.col("sender").alias("src"), F.col("recipient").alias("dst"), F.col("n_messages").alias("weight")))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "community").select(F.col("id").alias("address"), "community", "size")


def correspondent_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Influence of each address in the mail graph: PageRank weighted by message counts."""
    e = _edges(spark, tables_dir)
    nodes = e.select(F.col("sender").alias("id")).union(e.select(F.col("recipient").alias("id")))
    links = e.filter(F.col("sender") != F.col("recipient")).select(
        F.col("sender").alias("src"), F.col("recipient").alias("dst"), F.col("n_messages").cast("double").alias("weight")
    )
    return pagerank(links, nodes, damping=damping).select(F.col("id").alias("address"), "rank")
