"""Single steps of the dump and CSV jobs, each runnable on its own over the archive tables.

They are the building blocks that ``parse_dump_job`` and ``clean_csv_job`` compose, exposed
so a step's output can be inspected or reused: record assembly, preamble removal, trimming,
envelope unwrapping, error blanking, list and date formatting for dumps; first-line header,
header removal, field splitting and empty-value normalisation for CSV exports; and CSV
appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.functions.addresses import render_items
from mailrake.functions.dates import format_sent_date as format_instant
from mailrake.operators import extract as X
from mailrake.session import scratch_path, table, zone_session
from mailrake.sinks.csv import read_csv_export
from mailrake.sinks.csv import write_csv_append as append_csv
from mailrake.sources.dumps import RECORD_START, records_from_lines, strip_cr, unwrap
from mailrake.sources.exports import SIX, clean_export_lines, split_csv_fields


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "dump_lines", parallel=True)


def assemble_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines grouped into records ``(dump_path, record_no, record)``: a start line opens a
    record that runs to the next start line or the end of the file; text trimmed."""
    return records_from_lines(_lines(zone_session(spark), tables_dir))


def drop_preamble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines from each file's first record start on: comments, blank lines and the
    ``"file","message"`` header before it are dropped. The first start line of each file is
    one partial aggregation joined back, so no file is gathered into one task."""
    s = zone_session(spark)
    lines = _lines(s, tables_dir).select("dump_path", "line_no", strip_cr(F.col("line")).alias("line"))
    starts = lines.filter(F.col("line").rlike(RECORD_START)).groupBy("dump_path").agg(F.min("line_no").alias("_first"))
    return lines.join(starts, "dump_path").filter(F.col("line_no") >= F.col("_first")).drop("_first")


def trim_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their untrimmed and trimmed lengths: line ends made ``\\n`` and characters
    U+0000 to U+0020 removed from both ends."""
    recs = assemble_records(spark, tables_dir)
    return recs.select("dump_path", "record_no", F.length("record").alias("length"), "record")


def unwrap_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good records taken out of their ``"file","message"`` envelope, doubled quotes made single."""
    good, _ = unwrap(assemble_records(spark, tables_dir))
    return good


def blank_on_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose parse fails, as the e-mail row shows them: all six columns blank."""
    rows = X.extract_emails(table(zone_session(spark), tables_dir, "mail_messages", parallel=True))
    return X.keep_rows(rows, F.col("parse_error"))


def format_address_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's address headers rendered and joined by ``"; "`` (``""`` when empty),
    without the blanking that a parse error applies to the full e-mail row."""
    mail = table(zone_session(spark), tables_dir, "mail_messages", parallel=True)
    h = X.with_headers(mail)
    return h.select(
        "file",
        render_items(X.items_of("from")).alias("from_rendered"),
        render_items(X.items_of("sender")).alias("sender_rendered"),
        render_items(X.items_of("to")).alias("to_rendered"),
        render_items(X.items_of("cc")).alias("cc_rendered"),
        render_items(X.items_of("bcc")).alias("bcc_rendered"),
    )


def format_sent_date(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Each message's sent instant and its printed form in ``zone`` (``""`` when unparsable)."""
    mail = table(zone_session(spark, zone), tables_dir, "mail_messages", parallel=True)
    dated = X.parse_sent_date(mail)
    return dated.select("file", "sent_at", format_instant(F.col("sent_at")).alias("sent_date"))


def first_line_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header of each CSV export: its line with the smallest line number."""
    lines = table(zone_session(spark), tables_dir, "export_lines", parallel=True)
    return lines.groupBy("export_path").agg(F.min_by(strip_cr(F.col("line")), F.col("line_no")).alias("header"))


def drop_repeated_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines other than copies of the file's header and empty lines; repeated data
    lines are kept."""
    s = zone_session(spark)
    lines = table(s, tables_dir, "export_lines", parallel=True).select(
        "export_path", "line_no", strip_cr(F.col("line")).alias("line")
    )
    headers = first_line_header(s, tables_dir)
    kept = lines.join(headers, "export_path").filter((F.col("line") != F.col("header")) & (F.col("line") != ""))
    return kept.select("export_path", "line_no", "line")


def split_csv_fields_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the exports split quote-aware into fields, with the field count."""
    kept = drop_repeated_headers(spark, tables_dir)
    f = split_csv_fields(F.col("line"))
    return kept.select("export_path", "line_no", f.alias("fields"), F.size(f).alias("n_fields"))


def normalize_empty_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows bound to the six columns with NULL, ``""`` and the text ``""`` made empty."""
    return clean_export_lines(table(zone_session(spark), tables_dir, "export_lines", parallel=True))


def write_csv_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the cleaned export rows to a CSV folder twice, as two runs would, and return
    what reading the folder back gives: every row twice, each file with its own header."""
    s = zone_session(spark)
    out = out_dir or scratch_path(s, "csv-append")
    rows = clean_export_lines(table(s, tables_dir, "export_lines", parallel=True)).select(*SIX)
    append_csv(rows, out)
    append_csv(rows, out)
    return read_csv_export(s, out)
