"""Extraction of the fixed e-mail row and of its parts from a table of raw messages.

Every operator takes a DataFrame with a ``file`` and a ``message`` column (names are
parameters) and keeps one output row per input row (or per header / recipient), never
failing on bad mail. Parsing is a single narrow projection: no shuffle, no Python except
for subjects that carry RFC 2047 encoded words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.functions.addresses import address_items, has_unclosed_delimiter, render_items
from mailrake.functions.dates import format_sent_date, parse_date_header
from mailrake.functions.headers import first_value, header_fields, header_values
from mailrake.functions.subjects import decode_encoded_words
from mailrake.functions.text import let
from mailrake.operators.filters import keep_rows

ADDRESS_HEADERS = ["from", "sender", "to", "cc", "bcc"]
RECIPIENT_KINDS = [("To", "to"), ("CC", "cc"), ("BCC", "bcc")]
SIX = ["from_list", "to_list", "cc_list", "bcc_list", "subject", "sent_date"]
RECIPIENT_TYPE = "array<struct<kind:string,pos:int,name:string,address:string,rendered:string>>"


def with_headers(df: DataFrame, message: str = "message") -> DataFrame:
    """Add ``_h``, the parsed header array, once; later columns refer to it."""
    return df.withColumn("_h", header_fields(F.col(message)))


def parse_error_col(message: str = "message") -> Column:
    """True for a NULL message or an address header with an unclosed delimiter."""
    bad = F.exists(
        F.col("_h"), lambda h: h["lname"].isin(ADDRESS_HEADERS) & has_unclosed_delimiter(h["value"])
    )
    return F.col(message).isNull() | bad


def first_bad_header() -> Column:
    """Lower-cased name of the first address header with an unclosed delimiter."""
    bad = F.filter(
        F.col("_h"), lambda h: h["lname"].isin(ADDRESS_HEADERS) & has_unclosed_delimiter(h["value"])
    )
    return F.get(bad, 0)["lname"]


def items_of(*names: str) -> Column:
    return address_items(header_values(F.col("_h"), *names))


def author_items() -> Column:
    """From addresses, or Sender addresses when no From value yields one."""
    return let(items_of("from"), lambda items: F.when(F.size(items) > 0, items).otherwise(items_of("sender")))


def author_source() -> Column:
    return F.when(F.size(items_of("from")) > 0, F.lit("From")).when(F.size(items_of("sender")) > 0, F.lit("Sender"))


def _with_kind(items: Column, kind: str) -> Column:
    return F.transform(
        items,
        lambda a, i: F.struct(
            F.lit(kind).alias("kind"),
            (i + 1).cast("int").alias("pos"),
            a["name"].alias("name"),
            a["address"].alias("address"),
            a["rendered"].alias("rendered"),
        ),
    )


def recipients_col() -> Column:
    """All recipients as ``ARRAY<STRUCT<kind, pos, name, address, rendered>>``, To then CC then BCC."""
    return F.concat(*[_with_kind(items_of(name), kind) for kind, name in RECIPIENT_KINDS])


def subject_col() -> Column:
    """First Subject value with encoded words decoded; NULL when there is none."""
    return decode_encoded_words(first_value(F.col("_h"), "subject"))


def sent_col() -> Column:
    """``STRUCT<sent_at, offset_minutes>`` from the first Date header."""
    return parse_date_header(first_value(F.col("_h"), "date"))


def norm_address(c: Column) -> Column:
    """Address as compared across messages: trimmed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def extract_emails(df: DataFrame, message: str = "message", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """The fixed six-column e-mail row plus ``parse_error``, one row per input row.

    Dates are printed in the session time zone (see ``mailrake.session.zone_session``).
    A parse error blanks all six columns; no column is ever NULL.
    """
    h = with_headers(df, message).withColumn("_err", parse_error_col(message))
    sent = sent_col()["sent_at"]
    values = {
        "from_list": render_items(author_items()),
        "to_list": render_items(items_of("to")),
        "cc_list": render_items(items_of("cc")),
        "bcc_list": render_items(items_of("bcc")),
        "subject": F.coalesce(subject_col(), F.lit("")),
        "sent_date": format_sent_date(sent),
    }
    cols = [F.col(k) for k in keep]
    cols += [F.when(F.col("_err"), F.lit("")).otherwise(v).alias(k) for k, v in values.items()]
    cols.append(F.col("_err").alias("parse_error"))
    return h.select(*cols)


def extract_headers(df: DataFrame, message: str = "message", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """One row per header per input row: ``pos``, ``name`` (case kept) and ``value``."""
    h = with_headers(df, message)
    return h.select(*keep, F.inline("_h")).select(*keep, "pos", "name", "value")


def extract_recipients(df: DataFrame, message: str = "message", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """One row per recipient: kind (To/CC/BCC), pos within kind, name, address, rendered."""
    h = with_headers(df, message).withColumn("_err", parse_error_col(message))
    rec = F.when(F.col("_err"), F.array().cast(RECIPIENT_TYPE)).otherwise(recipients_col())
    return h.select(*keep, F.inline(rec))


def extract_sender(df: DataFrame, message: str = "message", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """Author list with its source header and the first address, lower-cased."""
    h = with_headers(df, message).withColumn("_err", parse_error_col(message))
    items = author_items()
    return h.select(
        *keep,
        F.when(F.col("_err"), F.lit("")).otherwise(render_items(items)).alias("sender"),
        F.when(~F.col("_err"), author_source()).alias("source"),
        F.when(~F.col("_err"), norm_address(F.get(items, 0)["address"])).alias("sender_address"),
    )


def extract_subject(df: DataFrame, message: str = "message", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """First Subject, unfolded and decoded; NULL when absent."""
    return with_headers(df, message).select(*keep, subject_col().alias("subject"))


def parse_sent_date(df: DataFrame, message: str = "message", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """Instant of the first Date header and its zone offset in minutes; NULL when unparsable."""
    return with_headers(df, message).select(*keep, F.inline(F.array(sent_col())))


def quarantine_malformed(df: DataFrame, message: str = "message", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """Rows that fail parsing, with ``reason`` and the first offending ``header``."""
    h = keep_rows(with_headers(df, message), parse_error_col(message))
    is_null = F.col(message).isNull()
    return h.select(
        *keep,
        F.when(is_null, F.lit("null_message")).otherwise(F.lit("unclosed_delimiter")).alias("reason"),
        F.when(~is_null, first_bad_header()).alias("header"),
    )


def message_parse_error(message: Column) -> Column:
    """``parse_error`` of a message column on its own (for use inside array functions)."""
    bad = F.exists(
        header_fields(message),
        lambda h: h["lname"].isin(ADDRESS_HEADERS) & has_unclosed_delimiter(h["value"]),
    )
    return message.isNull() | bad


def message_sent_at(message: Column) -> Column:
    """Sent instant of a message column on its own (for use inside array functions)."""
    return parse_date_header(first_value(header_fields(message), "date"))["sent_at"]
