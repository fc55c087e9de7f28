"""Mix sources to target shares by weighted fair queueing.

Each source gets a target: a share of the budget by its weight, at most ``MOST_REPEATS`` times its
own size, the excess going to the others by weight. A source's documents are shuffled, and again for
each repeat. A copy's virtual finish time is the words of its source up to the middle of the copy,
divided by the source's target: all sources reach their targets at time 1. Taking copies in the order
of finish time until the budget is used up gives the mix.

No source is sorted as a whole. Running totals are sums over small ranges of the shuffled order, plus
a running total inside each range, so a source with a third of all documents is spread like any other.
Only ids and sizes are moved, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailrake.llm.text import words
from mailrake.session import materialize

MOST_REPEATS = 3
RANGES = 4096  # parts of each source's shuffled order, and of each unit of finish time


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words; rows that repeat an id count once, by the largest."""
    sizes = docs.select("doc_id", F.struct(F.size(words(F.col("text"))).cast("long").alias("size"), "source").alias("row"))
    return sizes.groupBy("doc_id").agg(F.max("row").alias("row")).select("doc_id", "row.source", "row.size")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target``, with one row per source.

    Sources in code point order, NULL last, take the weights in turn. A source is held at its limit
    if the others' shares would exceed the budget's rest when each has as much per weight as it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    limit = F.col("source_size") * most_repeats
    weighed = sources.select("*", weight.alias("weight"), limit.alias("limit")).withColumn("level", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    below = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("limit").over(below), F.lit(0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    budget = F.sum("source_size").over(everything)
    held = weighed.select("*", budget.alias("budget"), (used + F.col("level") * others <= budget).alias("held"))
    free = F.col("budget") - F.coalesce(F.sum(F.when(F.col("held"), F.col("limit"))).over(everything), F.lit(0))
    free_weight = F.sum(F.when(~F.col("held"), F.col("weight"))).over(everything)
    target = F.when(F.col("held"), F.col("limit").cast("double")).otherwise(F.col("weight") * free / free_weight)
    return held.select("source", "source_size", target.alias("target"))


def before_in_order(rows: DataFrame, keys: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``, the total of ``value`` over earlier rows with the same ``keys``.

    ``part`` must ascend with ``order``; only its sums are brought together.
    """
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(earlier(window)), F.lit(0))
    parts = rows.groupBy(*keys, part).agg(F.sum(value).alias("part_sum"))
    starts = parts.select(*keys, part, total("part_sum", Window.partitionBy(*keys).orderBy(part)).alias("part_start"))
    within = total(value, Window.partitionBy(*keys, part).orderBy(*order))
    return rows.withColumn("within", within).join(starts, [*keys, part]).withColumn(name, F.col("part_start") + F.col("within")).drop("part_start", "within")


def finish_range(finish: Column) -> Column:
    """A number that ascends with finish time: fine up to 2, where the budget normally ends, then coarser."""
    late = 2 * RANGES + F.floor(F.log2(F.greatest(finish, F.lit(2.0))) * 64)
    return F.when(finish < 2, F.floor(finish * RANGES)).otherwise(late)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` of each document.

    The budget is the size of all documents. ``taken`` is ``copies`` times ``size``. NULL and blank
    texts have no words and are not taken. A NULL source is a source. The same rows and seed always
    give the same mix. Other columns are ignored. An empty table gives an empty table.
    """
    sizes = materialize(document_sizes(docs), "sizes")
    targets = materialize(source_targets(sizes, weights, most_repeats), "targets")
    same = sizes["source"].eqNullSafe(targets["source"])
    known = sizes.join(targets, same).select("doc_id", F.xxhash64(sizes["source"]).alias("queue"), "size", "source_size", "target")
    copies = known.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    shuffled = copies.withColumn("turn", F.xxhash64(F.lit(seed), "copy", "doc_id"))
    dealt = shuffled.withColumn("part", F.floor(F.col("turn") / (2.0**64 / RANGES)))
    queued = before_in_order(dealt, ["queue", "copy"], "part", ["turn", "doc_id"], "size", "before")
    words_before = F.col("copy") * F.col("source_size") + F.col("before") + F.col("size") / 2
    timed = queued.select("doc_id", "copy", "size", (words_before / F.col("target")).alias("finish"))
    timed = materialize(timed.withColumn("time", finish_range(F.col("finish"))).withColumn("all", F.lit(0)), "finish-times")
    served = before_in_order(timed, ["all"], "time", ["finish", "doc_id", "copy"], "size", "served")
    budget = F.broadcast(sizes.agg(F.sum("size").alias("budget")))
    taken = served.crossJoin(budget).where(F.col("served") + F.col("size") / 2 <= F.col("budget"))
    counted = taken.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
    result = known.join(counted, "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(0)))
    return result.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
