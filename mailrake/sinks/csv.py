"""Six-column CSV output.

Files carry the header ``From,To,CC,BCC,Subject,Sent-Date``. Spark's default CSV dialect
writes an empty string as ``""`` and escapes inner quotes with a backslash. Outer spaces are
kept (Spark would trim them by default) so that a value reads back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mailrake.sources.exports import CSV_HEADER, SIX, normalize_empty

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_SCHEMA = ", ".join(f"`{h}` STRING" for h in CSV_HEADER)


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Select the six columns under their CSV header names."""
    return df.select(*[F.col(c).alias(h) for c, h in zip(SIX, CSV_HEADER)])


def write_csv_append(df: DataFrame, path: str) -> bool:
    """Append the six columns as CSV files with a header; returns False (and writes nothing)
    for an empty frame, for which Spark would otherwise write a header-only file."""
    out = to_csv_columns(df)
    if out.isEmpty():
        return False
    out.write.mode("append").options(**_WRITE_OPTIONS).csv(path)
    return True


def write_csv_files(df: DataFrame, path: str, n_files: int = 1, order_by: Sequence[str] = ()) -> None:
    """Write exactly ``n_files`` CSV files (when there are at least that many rows), each with
    one header. With ``order_by`` the rows are range-partitioned and sorted, so they are in
    order within each file and across files in part-number order; a row id breaks ties so
    that heavy repeated keys still spread over the files."""
    out = to_csv_columns(df)
    if order_by:
        keys = [F.col(CSV_HEADER[SIX.index(c)]) if c in SIX else F.col(c) for c in order_by]
        out = (
            out.withColumn("_tie", F.monotonically_increasing_id())
            .repartitionByRange(n_files, *keys, F.col("_tie"))
            .sortWithinPartitions(*keys, F.col("_tie"))
            .drop("_tie")
        )
    elif n_files == 1:
        out = out.repartition(1)
    else:
        out = out.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(n_files, "_tie").drop("_tie")
    out.write.mode("error").options(**_WRITE_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read six-column CSV files back, with empty values normalised to ``""``.

    Only values with ``line_breaks`` need whole files in one task.
    """
    lines = {"multiLine": "true"} if line_breaks else {"lineSep": "\n"}
    raw = spark.read.schema(CSV_SCHEMA).options(header="true", **lines).csv(path)
    return raw.select(*[normalize_empty(F.col(h)).alias(c) for c, h in zip(SIX, CSV_HEADER)])


# Every value in quotes, inner quotes doubled: any text reads back as it was, backslashes included.
_EXACT = {"header": "true", "quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def append_exact_csv(df: DataFrame, path: str) -> bool:
    """Append the six columns so that :func:`read_exact_csv` gives the same texts; an empty frame writes nothing."""
    out = to_csv_columns(df)
    if out.isEmpty():
        return False
    out.write.mode("append").options(**_EXACT).csv(path)
    return True


def read_exact_csv(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame:
    """Rows that :func:`append_exact_csv` wrote. Only values with ``line_breaks`` need whole files in one task."""
    raw = spark.read.schema(CSV_SCHEMA).options(**_EXACT, lineSep="\n", multiLine=str(line_breaks).lower()).csv(path)
    return raw.select(*[normalize_empty(F.col(h)).alias(c) for c, h in zip(SIX, CSV_HEADER)])


def merge_csv_export(
    spark: SparkSession, src: str, dst: str, n_files: int = 1, order_by: Sequence[str] = ()
) -> DataFrame:
    """Compact appended CSV outputs under ``src`` into ``n_files`` files under ``dst``.

    Inputs are never deleted and a failed write fails the job. Returns the rows as read back
    from ``dst``, in splits of its files unless a value holds a line break.
    """
    rows = read_csv_export(spark, src)
    observed = Observation()
    broken = F.bool_or(F.concat(*SIX).contains("\n")).alias("broken")
    write_csv_files(rows.observe(observed, broken), dst, n_files, order_by)
    return read_csv_export(spark, dst, line_breaks=bool(observed.get["broken"]))
