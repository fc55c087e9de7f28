"""Approximate reports: sketches that stay small however large the archive grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.operators.messages import FIELDS, mailbox_of, messages, recipient_rows
from mailrake.session import table, zone_session


def _messages(spark: SparkSession, tables_dir: str, fields=(), values=None) -> DataFrame:
    s = zone_session(spark)
    return messages(table(s, tables_dir, "mail_messages", parallel=True).select("file", "message"), fields, values=values)


def approx_distinct_senders(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct senders per UTC month, estimated with HyperLogLog++ (relative error ``rsd``)."""
    msgs = _messages(spark, tables_dir, ["sender", "sent_at"]).filter(
        F.col("sender").isNotNull() & F.col("sent_at").isNotNull()
    )
    return msgs.groupBy(F.date_format("sent_at", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("sender", rsd).cast("double").alias("n_senders_est")
    )


def approx_body_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile body length per mailbox (rank error 1/``accuracy``)."""
    length = F.coalesce(F.length(FIELDS["body"]()), F.lit(0))
    lengths = _messages(spark, tables_dir, values={"n": length}).select(mailbox_of(F.col("file")).alias("mailbox"), "n")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = lengths.groupBy("mailbox").agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
    return out.select(
        "mailbox",
        "n_messages",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_recipients(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-mailed recipient addresses with their counts.

    Counting distinct (message, address) pairs is one partial aggregation whose state is one
    number per address, so the counts are exact; the top ``k`` comes from a distributed
    top-k, not a global sort.
    """
    msgs = _messages(spark, tables_dir, ["recipients"])
    rec = recipient_rows(msgs).select("message_key", "address").distinct()
    counts = rec.groupBy("address").agg(F.count(F.lit(1)).cast("double").alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("address").asc()).limit(k)
