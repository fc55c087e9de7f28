"""Consecutive numbers for the rows of a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailrake.session import Scratch


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str, scratch: Scratch) -> DataFrame:
    """``df`` with a column ``name`` that numbers its rows from 1 in ``order``, which must tell all rows apart.

    Rows are cut into ranges of that order and numbered within each; only the ranges' sizes are added up in one task.
    """
    ranged = scratch.table(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_place", place).join(starts, "_range").withColumn(name, F.col("_start") + F.col("_place")).drop("_range", "_start", "_place")
