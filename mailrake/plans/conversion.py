"""The archive in other forms: mbox files for mail programs, and CSV exports as a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.functions.addresses import rendered_addresses
from mailrake.functions.dates import MONTHS, WEEKDAYS
from mailrake.operators.extract import author_items, norm_address, parse_error_col, sent_col, with_headers
from mailrake.operators.messages import mailbox_of
from mailrake.operators.numbering import number_rows
from mailrake.session import Scratch, scratch_path, table, zone_session
from mailrake.sources.dumps import strip_cr
from mailrake.sources.exports import clean_export_lines

# A printed sent date, such as 'Tue May 15 05:09:00 IST 2001'.
PRINTED_DATE = rf"^(?:{'|'.join(d.title() for d in WEEKDAYS)}) ({'|'.join(m.title() for m in MONTHS)}) (\d\d) (\d\d:\d\d:\d\d) \S+ (\d{{4}})$"


def mbox_entry(message: Column, address: Column, sent_at: Column) -> Column:
    """A message as it stands in an mbox file; lines that look like the start of one get a ``>`` in front."""
    sender = F.coalesce(F.nullif(F.regexp_replace(address, r"\s+", ""), F.lit("")), F.lit("MAILER-DAEMON"))
    sent = F.coalesce(sent_at, F.timestamp_seconds(F.lit(0)))
    date = F.concat(F.date_format(sent, "EEE MMM "), F.lpad(F.date_format(sent, "d"), 2, " "), F.date_format(sent, " HH:mm:ss yyyy"))
    text = F.regexp_replace(F.regexp_replace(message, r"\r\n?", "\n"), r"(?md)^(>*+From )", ">$1")
    end = F.when(text.endswith("\n"), "\n").otherwise("\n\n")
    return F.concat(F.lit("From "), sender, F.lit(" "), date, F.lit("\n"), text, end)


def mailbox_to_mbox(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive as mbox files that mail programs open, one folder for each mailbox under ``out_dir/mbox``.

    Every file of the archive with a message becomes one entry, whether it can be parsed or not. A big
    mailbox is written by several tasks, each to a file of whole entries. Returns the entries, kept in ``out_dir/entries``.
    """
    s = zone_session(spark)
    out = out_dir.rstrip("/") if out_dir else scratch_path(s, "mbox")
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message").where("message <> ''")
    parsed = with_headers(mail.groupBy("file").agg(F.min("message").alias("message")))
    sender = F.when(~parse_error_col(), norm_address(F.get(author_items(), 0)["address"]))
    entry = mbox_entry(F.col("message"), sender, sent_col()["sent_at"])
    parsed.select("file", mailbox_of(F.col("file")).alias("mailbox"), entry.alias("entry")).write.parquet(f"{out}/entries")
    entries = s.read.parquet(f"{out}/entries")
    lines = entries.select("mailbox", F.expr("left(entry, length(entry) - 1)").alias("value"))  # the writer ends each with a line break
    lines.hint("rebalance", "mailbox").write.partitionBy("mailbox").text(f"{out}/mbox", lineSep="\n")
    return entries


def repeated_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """The lines (``export_path``, ``line_no``) beyond the first block of files that consist of one block, repeated.

    A file can only be n equal blocks if n divides how often each of its lines occurs. That leaves few files and few n,
    and for these the lines at equal places of all blocks are compared. No file is gathered in one task.
    """
    texts = lines.select("export_path", "line_no", strip_cr(F.col("line")).alias("line"))
    counts = texts.groupBy("export_path", "line").agg(F.count(F.lit(1)).alias("n")).groupBy("export_path")
    totals = counts.agg(F.collect_set("n").alias("counts"), F.min("n").alias("least"), F.sum("n").alias("size")).where("least > 1")
    small = F.filter(F.sequence(F.lit(1).cast("long"), F.floor(F.sqrt("least"))), lambda d: F.col("least") % d == 0)
    divisors = F.array_union(small, F.transform(small, lambda d: F.floor(F.col("least") / d)))
    blocks = F.filter(divisors, lambda d: (d > 1) & F.forall("counts", lambda n: n % d == 0))
    possible = totals.select("export_path", "size", blocks.alias("blocks")).where(F.size("blocks") > 0)

    numbered = number_rows(texts.join(possible, "export_path"), ["export_path", "line_no"], "place", scratch)
    first = numbered.groupBy("export_path").agg(F.min("place").alias("first"))
    placed = scratch.table(numbered.join(first, "export_path").withColumn("place", F.col("place") - F.col("first")), "placed-lines")
    tried = placed.select("export_path", "line", "place", "size", F.explode("blocks").alias("n")).withColumn("length", F.floor(F.col("size") / F.col("n")))
    same = tried.groupBy("export_path", "length", F.col("place") % F.col("length")).agg((F.min("line") == F.max("line")).alias("same"))
    found = same.groupBy("export_path", "length").agg(F.bool_and("same").alias("same")).where("same").groupBy("export_path").agg(F.min("length").alias("length"))
    return placed.join(found, "export_path").where("place >= length").select("export_path", "line_no")


def export_to_mail_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None, zone: str = "Asia/Kolkata") -> DataFrame:
    """Load CSV exports as a typed table, with addresses as arrays and sent dates as instants, written as Parquet.

    Rows that an export got again from repeated runs are left out. Dates were printed by clocks in ``zone``, whatever
    zone they name; one that can't be read is NULL.
    """
    s = zone_session(spark, zone)
    out = out_dir.rstrip("/") if out_dir else scratch_path(s, "mail-table")
    lines = table(s, tables_dir, "export_lines", parallel=True)
    printed = F.trim(F.regexp_replace("sent_date", r"^\s+|\s+$", ""))
    parts = F.concat_ws(" ", *[F.regexp_extract(printed, PRINTED_DATE, i) for i in (4, 1, 2, 3)])
    sent_at = F.when(printed.rlike(PRINTED_DATE), F.try_to_timestamp(parts, F.lit("yyyy MMM dd HH:mm:ss")))
    lists = [rendered_addresses(F.col(f"{kind}_list")).alias(f"{kind}_addresses") for kind in ("from", "to", "cc", "bcc")]
    with Scratch(s) as scratch:
        rows = clean_export_lines(lines).join(repeated_lines(lines, scratch), ["export_path", "line_no"], "left_anti")
        rows.select("export_path", "line_no", *lists, "subject", sent_at.alias("sent_at")).write.parquet(out)
    return zone_session(spark).read.parquet(out)
