"""The de-duplicated message table that archive reports are built on.

Raw rows repeat (exact copies) and the same message is filed in several mailboxes. Rows
that parse are collapsed to one message per ``message_key`` (the first Message-ID value,
or ``file:<file>`` when there is none); the representative row is the one with the smallest
``file``, and each message's fields are read from it.

The collapse is one hash aggregation with map-side partial aggregation (``min_by``), so a
key with many copies is pre-aggregated in every input partition before the shuffle and
never lands in one task as a list. Only the fields a report asks for travel through the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.functions.headers import first_value, header_values, message_body
from mailrake.operators.extract import (
    author_items,
    author_source,
    items_of,
    keep_rows,
    norm_address,
    parse_error_col,
    recipients_col,
    render_items,
    sent_col,
    subject_col,
    with_headers,
)


def mailbox_of(file: Column) -> Column:
    """Mailbox: the text of a file path before the first ``/``."""
    return F.substring_index(file, "/", 1)


def message_key_col() -> Column:
    mid = F.regexp_replace(first_value(F.col("_h"), "message-id"), r"^\s+|\s+$", "")
    return F.coalesce(mid, F.concat(F.lit("file:"), F.col("file")))


# Fields a report may ask for, computed from the parsed row of the representative file.
FIELDS: dict[str, Callable[[], Column]] = {
    "sender": lambda: norm_address(F.get(author_items(), 0)["address"]),
    "sender_source": author_source,
    "sender_list": lambda: render_items(author_items()),
    "authors": author_items,
    "from_items": lambda: items_of("from"),
    "sender_items": lambda: items_of("sender"),
    "recipients": recipients_col,
    "sent_at": lambda: sent_col()["sent_at"],
    "offset_minutes": lambda: sent_col()["offset_minutes"],
    "subject": subject_col,
    "raw_subject": lambda: first_value(F.col("_h"), "subject"),
    "message_id": lambda: first_value(F.col("_h"), "message-id"),
    "in_reply_to": lambda: header_values(F.col("_h"), "in-reply-to"),
    "references": lambda: header_values(F.col("_h"), "references"),
    "content_type": lambda: first_value(F.col("_h"), "content-type"),
    "has_date": lambda: F.exists(F.col("_h"), lambda h: h["lname"] == "date"),
    "body": lambda: message_body(F.col("message")),
    "headers": lambda: F.col("_h"),
}


def parsed_rows(mail: DataFrame) -> DataFrame:
    """Raw rows with headers parsed, plus ``parse_error``, ``message_key`` and ``mailbox``."""
    h = with_headers(mail)
    return h.select(
        "file",
        "message",
        "_h",
        parse_error_col().alias("parse_error"),
        message_key_col().alias("message_key"),
        mailbox_of(F.col("file")).alias("mailbox"),
    )


def messages(
    mail: DataFrame,
    fields: Iterable[str] = (),
    with_counts: bool = False,
    values: dict[str, Column] | None = None,
    with_mailboxes: bool = False,
) -> DataFrame:
    """One row per message: ``message_key``, representative ``file`` and the requested fields.

    ``values`` adds columns by name, computed from fields (``FIELDS["body"]()``) before copies are collapsed, so that
    only they are shuffled and not what they come from.
    ``with_counts`` adds ``n_rows`` (input rows, repeats included) and ``n_mailboxes``; ``with_mailboxes`` adds
    ``mailboxes``, the sorted array of the mailboxes that hold the message.
    """
    columns = {f: FIELDS[f]() for f in fields} | (values or {})
    fields = list(columns)
    rows = keep_rows(parsed_rows(mail), ~F.col("parse_error"))
    rows = rows.select("message_key", "file", "mailbox", *[column.alias(name) for name, column in columns.items()])
    payload = F.struct(*[F.col(c) for c in ["file", *fields]])
    aggs = [F.min_by(payload, F.col("file")).alias("_rep")]
    if with_counts:
        aggs += [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("mailbox").alias("n_mailboxes")]
    if with_mailboxes:
        aggs.append(F.sort_array(F.collect_set("mailbox")).alias("mailboxes"))
    out = rows.groupBy("message_key").agg(*aggs)
    cols = ["message_key", F.col("_rep.file").alias("file"), *[F.col(f"_rep.{f}").alias(f) for f in fields]]
    if with_counts:
        cols += ["n_rows", "n_mailboxes"]
    if with_mailboxes:
        cols.append("mailboxes")
    return out.select(*cols)


def recipient_rows(msgs: DataFrame, keep: Iterable[str] = ("message_key",)) -> DataFrame:
    """Explode a ``recipients`` column: one row per recipient with ``kind``, ``pos``, ``name`` and
    ``address`` (lower-cased and trimmed, as compared across messages)."""
    keep = list(keep)
    return msgs.select(*keep, F.inline("recipients")).select(
        *keep, "kind", "pos", "name", norm_address(F.col("address")).alias("address")
    )
