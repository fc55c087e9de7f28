"""Mail dump files: lines -> records -> (file, message) rows.

A dump is CSV-shaped text with the two columns ``file`` and ``message``: every field is
double-quoted, inner quotes are doubled and a message spans many lines. A line that starts
with a double quote, a ``lowercase-lowercase/`` mailbox and a slash opens a record; a record
runs to the next such line or to the end of its file. Lines before a file's first record
(comments, blank lines, the ``"file","message"`` header) are preamble and are dropped.

Three record assemblers are provided:

* :func:`records_by_marker` for text files whose records start with a literal text. The reader cuts
  the records itself, at any split of a file, so nothing is shuffled.

* :func:`records_from_lines` for a table of lines (one row per physical line). It never
  sends a whole file to one task: record numbers come from a per-chunk count of start lines,
  a prefix sum over the (small) chunk table, and a running count inside each bounded chunk.
  Results therefore do not depend on how files were split for reading.
* :func:`records_from_text` for rows that hold one whole (small) file each, as in a landing
  folder; it works inside the row with array functions and needs no shuffle at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrake.operators.filters import keep_rows

# A record starts on a line beginning with a quote, a 'name-x' mailbox and a slash.
RECORD_MARK = r'"[a-z]+-[a-z]+/'
RECORD_START = "^" + RECORD_MARK
# A good record is exactly one CSV row of two double-quoted fields with doubled inner quotes.
TWO_FIELD_ROW = r'(?s)^"((?:[^"]++|"")*+)","((?:[^"]++|"")*+)"\z'
# Record text is trimmed of control characters and spaces, U+0000 to U+0020, at both ends.
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+\z"
DUMP_HEADER = '"file","message"'


def trim_record(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE, "")


def strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def records_from_lines(
    lines: DataFrame,
    path: str = "dump_path",
    order: str = "line_no",
    line: str = "line",
    chunk: Column | None = None,
    marker: str = RECORD_START,
    chunk_lines: int = 1 << 16,
) -> DataFrame:
    """Assemble records from a table of lines.

    Returns ``(path, record_no, record)``: ``record_no`` is the 1-based position of the record
    in its file and ``record`` the trimmed text, lines joined with ``\\n``. ``order`` sorts lines
    within a file; ``chunk`` groups lines into bounded, ordered slices of a file (default:
    ``order`` divided by ``chunk_lines``), so no task ever holds more than one slice.

    Lines are shuffled once, by slice. Record numbers are a running count of start lines
    inside the slice plus the number of starts in earlier slices (a prefix sum over the small
    one-row-per-slice table, which adaptive execution broadcasts). Records that start and
    end inside a slice are assembled where they are; only the pieces that may cross a slice
    boundary (the last record of each slice, and lines before a slice's first start) are
    shuffled again to be joined with their other pieces.
    """
    chunk = chunk if chunk is not None else F.floor(F.col(order) / F.lit(chunk_lines))
    base = lines.select(
        F.col(path).alias("_path"),
        chunk.alias("_chunk"),
        F.col(order).alias("_order"),
        strip_cr(F.col(line)).alias("_line"),
    ).withColumn("_start", F.col("_line").rlike(marker).cast("int"))

    per_chunk = base.groupBy("_path", "_chunk").agg(F.sum("_start").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "_path", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), "_n"
    )

    running = Window.partitionBy("_path", "_chunk").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (
        base.repartition("_path", "_chunk")
        .join(offsets, ["_path", "_chunk"])
        .withColumn("_rec", F.col("_offset") + F.sum("_start").over(running))
    )
    pieces = (
        numbered.filter(F.col("_rec") > 0)
        .groupBy("_path", "_chunk", "_rec")
        .agg(
            F.sort_array(F.collect_list(F.struct("_order", "_line"))).alias("_lines"),
            F.max("_start").alias("_has_start"),
            F.max(F.col("_offset") + F.col("_n")).alias("_last_in_chunk"),
        )
        .withColumn("_text", F.array_join(F.transform("_lines", lambda x: x["_line"]), "\n"))
    )
    whole = (F.col("_has_start") == 1) & (F.col("_rec") < F.col("_last_in_chunk"))
    complete = pieces.filter(whole).select("_path", "_rec", "_text")
    joined = (
        pieces.filter(~whole)
        .groupBy("_path", "_rec")
        .agg(F.sort_array(F.collect_list(F.struct("_chunk", "_text"))).alias("_parts"))
        .select("_path", "_rec", F.array_join(F.transform("_parts", lambda x: x["_text"]), "\n").alias("_text"))
    )
    return complete.union(joined).select(
        F.col("_path").alias(path),
        F.col("_rec").cast("int").alias("record_no"),
        trim_record(F.col("_text")).alias("record"),
    )


def records_from_text(content: Column, mark: str = RECORD_MARK) -> Column:
    """Records of one whole dump file held in a row: ``ARRAY<STRING>`` in file order.

    The text (one trailing ``\\r`` per line removed) is split once, at every line break that
    is followed by a record mark; the first piece is preamble unless it starts with a mark.
    One linear pass, no per-line array indexing.
    """
    pieces = F.split(F.regexp_replace(content, r"\r(?=\n)|\r\z", ""), r"\n(?=" + mark + ")")
    records = F.filter(pieces, lambda piece, i: (i > 0) | piece.rlike("^" + mark))
    return F.coalesce(F.transform(records, trim_record), F.array().cast("array<string>"))


def has_dump_header(content: Column) -> Column:
    """True when the first line that is neither empty nor a ``#`` comment is the dump header."""
    lines = F.transform(F.split(content, "\n"), strip_cr)
    meaningful = F.filter(lines, lambda l: (l != F.lit("")) & ~l.startswith("#"))
    return F.coalesce(F.get(meaningful, 0) == F.lit(DUMP_HEADER), F.lit(False))


def is_two_field_row(record: Column) -> Column:
    return F.coalesce(record.rlike(TWO_FIELD_ROW), F.lit(False))


def unwrap(records: DataFrame, record: str = "record") -> DataFrame:
    """Split records into good ones, unwrapped to ``file`` and ``message``, and the rest.

    Returns ``(good, bad)``: ``good`` replaces ``record`` by ``file`` and ``message`` (doubled
    quotes made single); ``bad`` keeps the record text for the quarantine.
    """
    ok = is_two_field_row(F.col(record))
    others = [c for c in records.columns if c != record]
    good = keep_rows(records, ok).select(
        *others,
        F.replace(F.regexp_extract(record, TWO_FIELD_ROW, 1), F.lit('""'), F.lit('"')).alias("file"),
        F.replace(F.regexp_extract(record, TWO_FIELD_ROW, 2), F.lit('""'), F.lit('"')).alias("message"),
    )
    bad = keep_rows(records, ~ok)
    return good, bad


def read_dump_lines(spark: SparkSession, paths: str | list[str], path_column: str = "dump_path") -> DataFrame:
    """Read dump text files as lines with an order key, ready for :func:`records_from_lines`.

    Each split of a file is one chunk (``_metadata.file_block_start``); within a split, the
    scan keeps file order, which ``monotonically_increasing_id`` records right at the scan.
    A file is named by the partition column ``path_column`` when the folder is partitioned
    by it, else by its storage path.
    """
    df = spark.read.text(paths, lineSep="\n")
    name = F.col(path_column) if path_column in df.columns else F.col("_metadata.file_path")
    return df.select(
        name.alias("dump_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )


# What may stand before a file's first record: comments, empty lines and the header.
_PREAMBLE = rf"(?:(?:#[^\n]*|[\x00-\x20&&[^\n]]*|{DUMP_HEADER}\s*)(?:\n|\z))*+"


def records_by_marker(spark: SparkSession, paths: str | list[str], marker: str) -> DataFrame:
    """Records that start with the literal ``marker`` at the start of a line: ``(dump_path, record)``.

    The text reader takes a line end and the marker as separator, and finds the records that cross a split as it
    finds lines. Only a file's first piece can be something else than a record: it is the
    preamble, or a record that still has its marker.
    """
    pieces = spark.read.text(paths, lineSep="\n" + marker)
    text = F.regexp_replace("value", r"\r(?=\n)|\r\z", "")
    at_start = F.col("_metadata.file_block_start") == 0
    found = pieces.select(F.col("_metadata.file_path").alias("dump_path"), text.alias("text"), at_start.alias("at_start"))
    marked = F.col("at_start") & F.col("text").startswith(marker)
    preamble = F.col("at_start") & F.col("text").rlike(rf"\A{_PREAMBLE}\z")
    record = F.when(marked, F.col("text")).otherwise(F.concat(F.lit(marker), "text"))
    return found.where(~preamble | marked).select("dump_path", trim_record(record).alias("record"))


def dump_file_records(spark: SparkSession, paths: str | list[str], marker: str | re.Pattern) -> DataFrame:
    """``(dump_path, record)`` of text files; records start with a literal text or where a pattern matches a line's start."""
    if isinstance(marker, str):
        return records_by_marker(spark, paths, marker)
    return records_from_files(spark, paths, f"^(?:{marker.pattern})").select("dump_path", "record")


def records_from_files(spark: SparkSession, paths: str | list[str], marker: str = RECORD_START) -> DataFrame:
    """Records of dump text files read straight from storage: ``(dump_path, record_no, record)``."""
    lines = read_dump_lines(spark, paths)
    return records_from_lines(lines, path="dump_path", order="seq", line="line", chunk=F.col("block"), marker=marker)
