"""Split rows into ranges of their ids, to work on neighbours without one global sort."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame


def with_range(df: DataFrame, key: str, column: str) -> DataFrame:
    """Adds ``column``, the number of the range of ``key`` that a row lies in, in ascending order.

    There are as many ranges as shuffle partitions, of about equal numbers of rows; rows with equal
    keys share one. NULL keys have a range of their own.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = df.select(df[key].cast("double").alias(column))
    cuts = sorted(set(numbers.approxQuantile(column, [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    bucketizer = Bucketizer(splits=splits, inputCol=f"{column}_of", outputCol=column, handleInvalid="keep")
    return bucketizer.transform(df.withColumn(f"{column}_of", df[key].cast("double"))).drop(f"{column}_of")
