"""Per-message parsing jobs and data-quality reports over ``mail_messages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrake.functions.subjects import ENCODED_WORD
from mailrake.operators import extract as X
from mailrake.operators.messages import mailbox_of, messages, parsed_rows
from mailrake.session import scratch_path, table, zone_session


def _mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "mail_messages", parallel=True).select("file", "message")


def _digest() -> Column:
    """Row identity of a raw message: SHA-256 of its text, or a marker for NULL."""
    return F.coalesce(F.sha2(F.col("message"), 256), F.lit("null"))


def _distinct_rows(parsed: DataFrame, *cols: str) -> DataFrame:
    """Keep one of each distinct (file, message) row, shuffling only ``cols`` and a digest."""
    return parsed.dropDuplicates(["file", "_d"]).select(*cols)


def extract_emails(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Every raw message as the fixed six-column e-mail row plus ``parse_error``; dates printed in ``zone``."""
    return X.extract_emails(_mail(zone_session(spark, zone), tables_dir))


def extract_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header of every message as ``(file, pos, name, value)``."""
    return X.extract_headers(_mail(zone_session(spark), tables_dir))


def extract_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipient of every parseable message, one row per address."""
    return X.extract_recipients(_mail(zone_session(spark), tables_dir))


def extract_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author addresses of each message, From or else Sender."""
    return X.extract_sender(_mail(zone_session(spark), tables_dir))


def extract_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded subject of each message."""
    return X.extract_subject(_mail(zone_session(spark), tables_dir))


def parse_sent_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent instant and zone offset of each message."""
    return X.parse_sent_date(_mail(zone_session(spark), tables_dir))


def quarantine_malformed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages that cannot be parsed, with the reason and the offending header.

    They are written to ``out_dir/quarantine`` and the e-mail rows of all others to
    ``out_dir/emails``, both as Parquet.
    """
    out = out_dir or scratch_path(spark, "quarantine")
    mail = _mail(zone_session(spark), tables_dir)
    X.quarantine_malformed(mail).write.parquet(f"{out}/quarantine")
    X.extract_emails(mail).where("not parse_error").write.parquet(f"{out}/emails")
    return spark.read.parquet(f"{out}/quarantine")


def dedupe_by_message_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message: key, representative file, copies and mailboxes holding it."""
    return messages(_mail(zone_session(spark), tables_dir), with_counts=True)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies.

    Grouping uses a SHA-256 digest of the message instead of the text itself, so only
    short keys are shuffled; a NULL message has its own key.
    """
    mail = _mail(zone_session(spark), tables_dir)
    keyed = mail.select("file", _digest().alias("_d"))
    counts = keyed.groupBy("file", "_d").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1).select("file", "copies")


def header_name_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names (lower-cased) with occurrences, messages having them and spellings."""
    mail = _mail(zone_session(spark), tables_dir)
    parsed = X.with_headers(mail).select("file", _digest().alias("_d"), "_h")
    hdrs = _distinct_rows(parsed, "file", "_h").select("file", F.inline("_h"))
    return hdrs.groupBy(F.lower("name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_headers"),
        F.count_distinct("file").alias("n_messages"),
        F.count_distinct("name").alias("n_spellings"),
    )


def date_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox: messages without a Date header, with an unparsable one, and parsed."""
    mail = _mail(zone_session(spark), tables_dir)
    rows = X.keep_rows(parsed_rows(mail), ~F.col("parse_error"))
    has_date = F.exists(F.col("_h"), lambda h: h["lname"] == "date")
    sent = X.sent_col()["sent_at"]
    flags = rows.select(
        "file",
        _digest().alias("_d"),
        "mailbox",
        (~has_date).cast("long").alias("m"),
        (has_date & sent.isNull()).cast("long").alias("u"),
        sent.isNotNull().cast("long").alias("p"),
    )
    return _distinct_rows(flags, "mailbox", "m", "u", "p").groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("m").alias("n_missing"),
        F.sum("u").alias("n_unparsable"),
        F.sum("p").alias("n_parsed"),
    )


def parse_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse failures counted per mailbox, reason and header."""
    q = X.quarantine_malformed(_mail(zone_session(spark), tables_dir))
    return q.groupBy(mailbox_of(F.col("file")).alias("mailbox"), "reason", "header").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def mailbox_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox: raw rows, distinct files, distinct parseable messages, failing files and owner."""
    s = zone_session(spark)
    rows = parsed_rows(_mail(s, tables_dir))
    stats = rows.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file").alias("n_files"),
        F.count_distinct(F.when(~F.col("parse_error"), F.col("message_key"))).alias("n_messages"),
        F.count_distinct(F.when(F.col("parse_error"), F.col("file"))).alias("n_errors"),
    )
    owners = table(s, tables_dir, "mailbox_owners").select("mailbox", "owner_id")
    return stats.join(owners, "mailbox", "left")


def folder_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct files per mailbox folder and each folder's share of its mailbox."""
    files = _mail(zone_session(spark), tables_dir).select("file").distinct()
    parts = files.select(
        mailbox_of(F.col("file")).alias("mailbox"),
        F.when(F.size(F.split("file", "/")) > 2, F.split("file", "/")[1]).otherwise(F.lit("")).alias("folder"),
    )
    per_folder = parts.groupBy("mailbox", "folder").agg(F.count(F.lit(1)).alias("n_files"))
    total = F.sum("n_files").over(Window.partitionBy("mailbox"))
    return per_folder.select("mailbox", "folder", "n_files", (F.col("n_files") / total).alias("share"))


def content_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages by declared media type and charset of their first Content-Type header."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["content_type"])
    ct = F.col("content_type")
    media = F.lower(F.trim(F.substring_index(ct, ";", 1)))
    charset = F.regexp_extract(ct, r'(?i);\s*charset\s*=\s*("[^"]*"|[^;\s]*)', 1)
    charset = F.lower(F.regexp_replace(charset, r'^"|"$', ""))
    has_charset = ct.rlike(r"(?i);\s*charset\s*=")
    return (
        msgs.select(
            F.when(ct.isNotNull(), media).alias("media_type"),
            F.when(has_charset, charset).alias("charset"),
        )
        .groupBy("media_type", "charset")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def encoded_subject_charsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFC 2047 encoded words in raw subjects, counted by charset and encoding."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["raw_subject"])
    words = msgs.select(
        "message_key", F.explode(F.regexp_extract_all("raw_subject", F.lit(ENCODED_WORD), 0)).alias("w")
    )
    parts = words.select(
        "message_key",
        F.lower(F.regexp_extract("w", ENCODED_WORD, 1)).alias("charset"),
        F.upper(F.regexp_extract("w", ENCODED_WORD, 2)).alias("encoding"),
    )
    return parts.groupBy("charset", "encoding").agg(
        F.count(F.lit(1)).alias("n_words"), F.count_distinct("message_key").alias("n_messages")
    )
