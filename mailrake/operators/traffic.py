"""Who-wrote-to-whom building blocks over the de-duplicated message table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrake.operators.messages import messages, recipient_rows


def edges(mail: DataFrame) -> DataFrame:
    """Edge list ``(sender, recipient, n_messages, n_to, n_cc, n_bcc)``.

    Two aggregations: first one row per (message, recipient) with kind flags, then the
    counts per pair. Both are partial (map-side) aggregations, so a very active sender only
    contributes pre-combined rows to the shuffle.
    """
    msgs = messages(mail, ["sender", "recipients"]).filter(F.col("sender").isNotNull())
    rec = recipient_rows(msgs, keep=("message_key", "sender"))
    per_message = rec.groupBy("message_key", "sender", F.col("address").alias("recipient")).agg(
        F.max((F.col("kind") == "To").cast("int")).alias("t"),
        F.max((F.col("kind") == "CC").cast("int")).alias("c"),
        F.max((F.col("kind") == "BCC").cast("int")).alias("b"),
    )
    return per_message.groupBy("sender", "recipient").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("t").cast("long").alias("n_to"),
        F.sum("c").cast("long").alias("n_cc"),
        F.sum("b").cast("long").alias("n_bcc"),
    )


def unordered_pairs(edge_list: DataFrame) -> DataFrame:
    """Pairs ``a < b`` without self pairs: ``(a, b, a_to_b, b_to_a)``."""
    e = edge_list.filter(F.col("sender") != F.col("recipient"))
    a = F.least("sender", "recipient")
    b = F.greatest("sender", "recipient")
    forward = F.col("sender") == a
    return e.groupBy(a.alias("a"), b.alias("b")).agg(
        F.sum(F.when(forward, F.col("n_messages")).otherwise(0)).cast("long").alias("a_to_b"),
        F.sum(F.when(~forward, F.col("n_messages")).otherwise(0)).cast("long").alias("b_to_a"),
    )
