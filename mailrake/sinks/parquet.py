"""Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` partitioned by ``partition_by``; a re-run replaces only the partitions it
    writes (dynamic partition overwrite), leaving other partitions as they are.

    Rows are rebalanced by the partition column so each task writes few files, while
    adaptive execution splits a heavy partition value over several tasks.
    """
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
