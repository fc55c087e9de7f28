"""Iterative graph algorithms as DataFrame jobs.

Each iteration is a few joins and aggregations; every few iterations the state is written
to the shared checkpoint folder (``spark.checkpoint.dir``) and read back, which cuts the
lineage and lets a job survive lost executors. Spark's driver only ever sees one small row of
convergence statistics per check.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.session import materialize, materialize_observed


def rounds(limit: int | None) -> Iterator[int]:
    """Numbers of the rounds of a loop that ends by itself; fails if it is not done after ``limit``."""
    turn = 0
    while limit is None or turn < limit:
        yield turn
        turn += 1
    raise RuntimeError(f"not converged after {limit} rounds")


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_iter: int | None = None) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has columns ``src`` and ``dst`` (any comparable type); ``nodes`` (column ``id``)
    adds isolated nodes. Returns ``(id, component)`` where ``component`` is the smallest id
    in the node's component.

    Min-label propagation with root hooking and pointer jumping: each round every edge
    offers the label of one end both to the other end and to the node that end's label
    names (so whole trees merge at their roots), every node keeps the smallest offer, and
    then takes the label of its label twice. Labels only decrease, and the loop stops when a
    round changes none.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct()
    both = both.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    ids = both.select(F.col("src").alias("id"))
    if nodes is not None:
        ids = ids.union(nodes.select("id"))
    first = both.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("offer"))
    labels = materialize(
        ids.distinct().join(first, "id", "left").select("id", F.least("id", F.coalesce("offer", "id")).alias("label")),
        "cc",
    )
    for _ in rounds(max_iter):
        ends = both.join(labels.select(F.col("id").alias("src"), F.col("label").alias("ls")), "src").join(
            labels.select(F.col("id").alias("dst"), F.col("label").alias("ld")), "dst"
        )
        offers = ends.select(F.col("dst").alias("id"), F.col("ls").alias("offer")).union(
            ends.select(F.col("ld").alias("id"), F.col("ls").alias("offer"))
        )
        offered = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        state = labels.join(offered, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )
        for _jump in range(2):
            parent = state.select(F.col("id").alias("label"), F.col("label").alias("grand"))
            state = state.join(parent, "label", "left").select(
                "id", F.least("label", F.coalesce("grand", "label")).alias("label"), "old"
            )
        new, stats = materialize_observed(
            state, "cc", F.sum((F.col("label") != F.col("old")).cast("long")).alias("changed")
        )
        labels = new.select("id", "label")
        if not stats["changed"]:
            break
    both.unpersist()
    return labels.select("id", F.col("label").alias("component"))


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int | None = None,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly.

    ``edges``: ``src``, ``dst``, ``weight`` (no self loops); ``nodes``: ``id``. Returns
    ``(id, rank)`` with ranks summing to 1:
    ``rank(v) = (1-d)/N + d * (sum_{u->v} rank(u) w(u,v)/out(u) + dangling/N)``.

    Edges are normalised once and kept hash-partitioned by ``src`` in memory, so each
    iteration shuffles only the rank vector and the per-destination contributions. Each
    rank vector is written to the shared checkpoint folder; one aggregate over it returns
    the two scalars the next round needs (dangling mass and the largest change), observed
    while the vector is written.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    base = nodes.select("id").distinct().join(has_out, "id", "left").select(
        "id", F.col("_has_out").isNotNull().alias("has_out")
    )
    base, counts = materialize_observed(
        base, "pr-base", F.count(F.lit(1)).alias("n"), F.sum((~F.col("has_out")).cast("long")).alias("n_dangling")
    )
    n = counts["n"]
    if not n:
        return base.select("id", F.lit(0.0).alias("rank"))
    norm = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("w"))
        .repartition("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ranks = base.select("id", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = (counts["n_dangling"] or 0) / n

    def step(vec: DataFrame, dang: Column) -> DataFrame:
        contrib = norm.join(vec.select(F.col("id").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("w")).alias("_in")
        )
        teleport = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dang
        return vec.join(contrib, "id", "left").select(
            "id", "has_out", (teleport + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"), "_prev"
        )

    for _ in rounds(max_iter):
        # Two power iterations per written vector: the dangling mass of the intermediate
        # vector is a one-row aggregate joined into the plan.
        first = step(ranks.withColumn("_prev", F.col("rank")), F.lit(dangling))
        mid_dang = first.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("_d"))
        second = step(first.drop("_prev").withColumn("_prev", F.col("rank")).crossJoin(F.broadcast(mid_dang)), F.col("_d"))
        written, stats = materialize_observed(
            second.select("id", "has_out", "rank", "_prev"),
            "pr",
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dang"),
            F.max(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"),
        )
        ranks = written.drop("_prev")
        dangling = stats["dang"]
        if stats["delta"] is None or stats["delta"] < tol:
            break
    norm.unpersist()
    return ranks.select("id", "rank")


def tree_depth(parents: DataFrame, max_iter: int | None = None) -> DataFrame:
    """Depth and root of every node of a forest given as ``(id, parent)``.

    Pointer jumping: each round a node jumps to its ancestor's ancestor and adds up the
    distance, so depth ``d`` is reached in ``log2(d)`` rounds. Nodes whose chain never ends
    at a root (a cycle, or a path into one) get NULL depth and root. The loop stops when a
    round resolves no new node: distances along a chain are contiguous, so a round that
    finds none has found them all.
    """
    state = parents.select(
        "id",
        F.col("parent").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    state = materialize(state, "depth")
    resolved = state.filter("done").count()
    for _ in rounds(max_iter):
        up = state.select(
            F.col("id").alias("anc"),
            F.col("anc").alias("_anc2"),
            F.col("dist").alias("_d2"),
            F.col("done").alias("_done2"),
        )
        moved = state.join(up, "anc", "left").select(
            "id",
            F.when(F.col("done"), F.col("anc"))
            .when(F.col("_done2") & F.col("_anc2").isNull(), F.col("anc"))
            .otherwise(F.col("_anc2"))
            .alias("anc"),
            F.when(F.col("done") | F.col("_d2").isNull(), F.col("dist"))
            .when(F.col("_done2") & F.col("_anc2").isNull(), F.col("dist"))
            .otherwise(F.col("dist") + F.col("_d2"))
            .alias("dist"),
            (F.col("done") | F.coalesce(F.col("_done2"), F.lit(False))).alias("done"),
        )
        state, stats = materialize_observed(moved, "depth", F.sum(F.col("done").cast("long")).alias("done"))
        now = stats["done"] or 0
        if now == resolved:
            break
        resolved = now
    return state.select(
        "id",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.coalesce(F.col("anc"), F.col("id"))).alias("root"),
    )
