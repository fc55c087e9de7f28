"""Row selection that stays where it is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated where it stands.

    A plain filter on a parsed value is moved by the optimizer below the projection that
    parses, down to the scan, so the parse would run twice (once in the filter, once in the
    projection) and before any repartitioning meant to spread it. Selecting through a
    generator that yields one row or none keeps the condition in place.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", keep.alias("_keep")).drop("_keep")
