"""File jobs: dumps to tables and CSV, CSV export clean-up and compaction, monthly export,
landing-file checks.

Each job writes its outputs under ``out_dir`` (default: a fresh folder under
``spark.checkpoint.dir``) and returns its result as read back from what it wrote, so the
returned rows are exactly the persisted ones and nothing is computed twice.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.operators import extract as X
from mailrake.session import Scratch, scratch_path, table, zone_session
from mailrake.sinks.csv import merge_csv_export as merge_csv
from mailrake.sinks.csv import append_exact_csv, read_exact_csv, write_csv_append, write_csv_files
from mailrake.sinks.parquet import write_partitioned
from mailrake.sources.dumps import (
    RECORD_MARK,
    TWO_FIELD_ROW,
    dump_file_records,
    has_dump_header,
    is_two_field_row,
    read_dump_lines,
    records_from_lines,
    records_from_text,
)
from mailrake.sources.exports import CSV_HEADER, SIX, clean_export_lines


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def unwrap_columns(record: Column) -> tuple[Column, Column, Column]:
    """(ok, file, message) of a dump record; file and message are NULL for a bad record."""
    ok = is_two_field_row(record)
    file = F.when(ok, F.replace(F.regexp_extract(record, TWO_FIELD_ROW, 1), F.lit('""'), F.lit('"')))
    message = F.when(ok, F.replace(F.regexp_extract(record, TWO_FIELD_ROW, 2), F.lit('""'), F.lit('"')))
    return ok, file, message


def dump_records(lines: DataFrame) -> DataFrame:
    """Records of a ``dump_lines`` table with validity and unwrapped fields:
    ``(dump_path, record_no, status, file, message, record)``; ``record`` is kept only for
    bad records, which go to the quarantine."""
    recs = records_from_lines(lines)
    ok, file, message = unwrap_columns(F.col("record"))
    return recs.select(
        "dump_path",
        "record_no",
        F.when(ok, F.lit("good")).otherwise(F.lit("bad")).alias("status"),
        file.alias("file"),
        message.alias("message"),
        F.when(~ok, F.col("record")).alias("record"),
    )


def dump_to_message_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cut dump files into ``(dump_path, record_no, file, message)`` rows, kept as Parquet.

    One pass writes good records and quarantined ones (with their text) as the ``status``
    partitions of one data set; readers of the message table prune to ``status=good``.
    """
    s = zone_session(spark)
    out = _out(s, out_dir, "message-table")
    dump_records(table(s, tables_dir, "dump_lines", parallel=True)).write.partitionBy("status").parquet(out)
    good = s.read.parquet(out).filter(F.col("status") == "good")
    return good.select("dump_path", "record_no", "file", "message")


def parse_dump_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Dump files in, six-column CSV out.

    Records are cut from the lines, unwrapped, and parsed into the six columns in one pass
    that also writes the quarantine (``out/quarantine``) and the full rows (``out/rows``);
    the CSV (``out/csv``) is then written from the rows, each file with one header.
    """
    s = zone_session(spark, zone)
    out = _out(s, out_dir, "parse-dump")
    recs = dump_records(table(s, tables_dir, "dump_lines", parallel=True))
    parsed = X.extract_emails(recs, keep=("dump_path", "record_no", "status", "file", "record"))
    parsed.write.partitionBy("status").parquet(f"{out}/parsed")
    all_rows = s.read.parquet(f"{out}/parsed")
    all_rows.filter(F.col("status") == "bad").select("dump_path", "record_no", "record").write.parquet(
        f"{out}/quarantine"
    )
    rows = all_rows.filter(F.col("status") == "good").select(
        "dump_path", "record_no", "file", *SIX, "parse_error"
    )
    write_csv_append(rows, f"{out}/csv")
    return rows


def clean_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean concatenated CSV exports and write them as one CSV with a single header."""
    s = zone_session(spark)
    out = _out(s, out_dir, "clean-csv")
    clean_export_lines(table(s, tables_dir, "export_lines", parallel=True)).write.parquet(f"{out}/rows")
    rows = s.read.parquet(f"{out}/rows")
    write_csv_files(rows, f"{out}/csv", n_files=1)
    return rows


def archive_to_clean_csv(
    spark: SparkSession,
    dumps: str,
    exports: str,
    out_dir: str,
    zone: str = "UTC",
    marker: str | re.Pattern = re.compile(RECORD_MARK),
) -> DataFrame:
    """Bring a CSV archive up to date from a folder of text dumps and one of earlier appended exports.

    Each good record of the dumps and each row of the exports, repeats included, becomes a row of ``out_dir/csv``,
    whose files have one header each. Records that are not a two-field CSV row go to ``out_dir/quarantine`` with their
    file's path. A further run into the same folder adds its rows. ``marker`` starts a record: a literal
    text, found while reading and without a shuffle, or a pattern. Returns all rows of the data set, as read back.
    """
    s = zone_session(spark, zone)
    out = out_dir.rstrip("/")
    with Scratch(s) as scratch:
        recs = dump_file_records(s, dumps, marker)
        ok, file, message = unwrap_columns(F.col("record"))
        split = recs.select("dump_path", ok.alias("ok"), message.alias("message"), F.when(~ok, F.col("record")).alias("record"))
        parsed = scratch.table(X.extract_emails(split, keep=("dump_path", "ok", "record")), "parsed-dumps")
        lines = read_dump_lines(s, exports, "export_path")
        cleaned = scratch.table(clean_export_lines(lines, path="dump_path", order="seq").select(*SIX), "cleaned-exports")
        bad = parsed.where(~F.col("ok")).select("dump_path", "record")
        if not bad.isEmpty():
            bad.write.mode("append").parquet(f"{out}/quarantine")
        append_exact_csv(parsed.where("ok").select(*SIX).union(cleaned), f"{out}/csv")
    return read_archive(s, f"{out}/csv")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a data set of :func:`archive_to_clean_csv`.

    Values rarely hold line breaks. Unless a line is found that isn't a whole row, files are read in splits.
    """
    try:
        lines = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ", ".join(f"{name} string" for name in SIX))
    whole = r'\A(?:"(?:[^"\r]++|"")*+"(?:,|\z)){6}\z|\A' + ",".join(CSV_HEADER) + r"\z"
    quoted_header = ",".join(f'"{name}"' for name in CSV_HEADER)
    broken = lines.where(~F.col("value").rlike(whole) & (F.col("value") != quoted_header))
    return read_exact_csv(spark, path, line_breaks=not broken.isEmpty())


def merge_csv_export(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    n_files: int = 1,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Compact appended six-column CSV outputs into ``n_files`` files, optionally ordered.

    The appended outputs are the cleaned exports written in several CSV parts, each with its
    own header; the compaction reads them all and rewrites them, and the result is returned
    as read back from the compacted folder.
    """
    s = zone_session(spark)
    out = _out(s, out_dir, "merge-csv")
    cleaned = clean_export_lines(table(s, tables_dir, "export_lines", parallel=True))
    write_csv_append(cleaned, f"{out}/appended")
    return merge_csv(s, f"{out}/appended", f"{out}/merged", n_files=n_files, order_by=order_by)


def export_partitioned_by_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The e-mail table with ``sent_at`` as Parquet partitioned by UTC month (``__none__`` when undated)."""
    s = zone_session(spark)
    out = _out(s, out_dir, "by-month")
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")
    rows = X.extract_emails(mail, keep=("file", "message")).withColumn(
        "sent_at", X.message_sent_at(F.col("message"))
    )
    rows = rows.select(
        "file",
        *SIX,
        "parse_error",
        "sent_at",
        F.coalesce(F.date_format("sent_at", "yyyy-MM"), F.lit("__none__")).alias("month"),
    )
    write_partitioned(rows, out, "month")
    return s.read.parquet(out).select("file", *SIX, "parse_error", "sent_at", "month")


def _landing_records(content: Column) -> Column:
    """Per record of a landing file: ``STRUCT<ok, message>`` in file order."""

    def one(rec: Column) -> Column:
        ok, _, message = unwrap_columns(rec)
        return F.struct(ok.alias("ok"), message.alias("message"))

    return F.transform(records_from_text(content), one)


def validate_dump_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check each landed dump file against the dump format.

    Every check is computed inside the file's row; distinct (path, content) pairs are then
    found by a digest, so file contents are never shuffled. Rows of invalid files are copied
    to ``out/quarantine``.
    """
    s = zone_session(spark)
    out = _out(s, out_dir, "validate")
    landing = table(s, tables_dir, "landing_files", parallel=True)
    recs = _landing_records(F.col("content"))
    checked = landing.select(
        "path",
        "arrived_at",
        "content",
        F.sha2("content", 256).alias("_d"),
        has_dump_header(F.col("content")).alias("has_header"),
        F.size(recs).cast("long").alias("n_records"),
        F.size(F.filter(recs, lambda r: ~r["ok"])).cast("long").alias("n_bad"),
        F.size(F.filter(recs, lambda r: r["ok"] & X.message_parse_error(r["message"]))).cast("long").alias("n_errors"),
        F.col("content").contains("\r\n").alias("crlf"),
    ).withColumn("valid", F.col("has_header") & (F.col("n_records") > 0) & (F.col("n_bad") == 0))
    checked.write.partitionBy("valid").parquet(f"{out}/checked")
    done = s.read.parquet(f"{out}/checked").withColumn("valid", F.col("valid").cast("boolean"))
    done.filter(~F.col("valid")).select("path", "arrived_at", "content").write.parquet(f"{out}/quarantine")
    cols = ["path", "has_header", "n_records", "n_bad", "n_errors", "crlf", "valid"]
    return done.select("path", "_d", *cols[1:]).dropDuplicates(["path", "_d"]).select(*cols)


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that arrived more than a week after the newest message they contain."""
    s = zone_session(spark)
    landing = table(s, tables_dir, "landing_files", parallel=True)
    recs = _landing_records(F.col("content"))
    sent = F.transform(F.filter(recs, lambda r: r["ok"]), lambda r: X.message_sent_at(r["message"]))
    newest = F.array_max(F.filter(sent, lambda t: t.isNotNull()))
    rows = landing.select("path", "arrived_at", newest.alias("newest_sent")).dropDuplicates(["path", "arrived_at"])
    delay = F.unix_micros("arrived_at") - F.unix_micros("newest_sent")
    week = 7 * 24 * 3600 * 1_000_000
    return rows.filter(F.col("newest_sent").isNotNull() & (delay > week)).select(
        "path",
        "arrived_at",
        "newest_sent",
        F.floor(delay / F.lit(3600 * 1_000_000)).cast("long").alias("delay_hours"),
    )
