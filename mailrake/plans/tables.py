"""Parse once, report many: the de-duplicated message table as a Parquet data set.

Every report in ``mailrake.plans`` parses raw messages itself. On a large archive a data
team parses once and reports from the result: this job writes each message (one row per
message key, read from its representative file) with its parsed fields, partitioned by the
UTC month of its sent date (``__none__`` when undated), so month-bounded reports prune
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.operators.messages import FIELDS, mailbox_of, messages
from mailrake.session import scratch_path, table, zone_session
from mailrake.sinks.parquet import write_partitioned

MESSAGE_FIELDS = [
    "message_id",
    "sender",
    "sender_source",
    "sender_list",
    "recipients",
    "sent_at",
    "offset_minutes",
    "subject",
    "in_reply_to",
    "references",
    "content_type",
]


def message_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed, de-duplicated message table and return it as read back.

    Columns: ``message_key``, ``file``, ``mailbox``, the parsed fields (sender address and
    rendered list, recipients with kind, position, name and address, sent instant and zone
    offset, decoded subject, reply headers, content type), ``body_length``, ``n_rows`` and
    ``n_mailboxes``, and the partition column ``month``.
    """
    s = zone_session(spark)
    out = out_dir.rstrip("/") if out_dir else scratch_path(s, "message-table")
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")
    length = F.coalesce(F.length(FIELDS["body"]()), F.lit(0))
    msgs = messages(mail, MESSAGE_FIELDS, with_counts=True, values={"body_length": length})
    rows = msgs.select(
        "message_key",
        "file",
        mailbox_of(F.col("file")).alias("mailbox"),
        *MESSAGE_FIELDS,
        "body_length",
        "n_rows",
        "n_mailboxes",
        F.coalesce(F.date_format("sent_at", "yyyy-MM"), F.lit("__none__")).alias("month"),
    )
    write_partitioned(rows, out, "month")
    return s.read.parquet(out)
