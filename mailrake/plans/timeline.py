"""Time-based reports over sent dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrake.operators.messages import messages
from mailrake.session import table, zone_session


def _dated(spark: SparkSession, tables_dir: str, *fields: str, need_sender: bool = False) -> DataFrame:
    """Messages with a sent date (and, if asked, a sender), in a UTC session."""
    s = zone_session(spark)
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")
    msgs = messages(mail, ["sender", "sent_at", *fields]).filter(F.col("sent_at").isNotNull())
    if need_sender:
        msgs = msgs.filter(F.col("sender").isNotNull())
    return msgs


def _month(c):
    return F.date_format(c, "yyyy-MM")


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct senders per UTC day."""
    msgs = _dated(spark, tables_dir)
    return msgs.groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("sender").alias("n_senders")
    )


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Messages by local weekday (1 = Monday) and hour in ``zone``."""
    local = F.from_utc_timestamp("sent_at", zone)
    msgs = _dated(spark, tables_dir)
    return msgs.groupBy(
        (((F.dayofweek(local) + 5) % 7) + 1).cast("int").alias("weekday"), F.hour(local).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_messages"))


def monthly_active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and first-time senders, and messages, per UTC month."""
    msgs = _dated(spark, tables_dir, need_sender=True).select("sender", _month("sent_at").alias("month"))
    per_sender_month = msgs.groupBy("sender", "month").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("month").over(Window.partitionBy("sender"))
    flagged = per_sender_month.select("month", "n", (F.col("month") == first).cast("long").alias("new"))
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("new").alias("n_new"), F.sum("n").cast("long").alias("n_messages")
    )


def rolling_sender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's daily messages and the trailing seven-day total."""
    msgs = _dated(spark, tables_dir, need_sender=True)
    daily = msgs.groupBy("sender", F.to_date("sent_at").alias("day")).agg(F.count(F.lit(1)).alias("n_day"))
    day_no = F.unix_date("day")
    w = Window.partitionBy("sender").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("sender", "day", "n_day", F.sum("n_day").over(w).cast("long").alias("n_7d"))


def monthly_top_senders(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest senders of every UTC month."""
    msgs = _dated(spark, tables_dir, need_sender=True)
    counts = msgs.groupBy(_month("sent_at").alias("month"), "sender").agg(F.count(F.lit(1)).alias("n_messages"))
    w = Window.partitionBy("month").orderBy(F.col("n_messages").desc(), F.col("sender").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("month", "rank", "sender", "n_messages")


def sessions(msgs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sending sessions of ``(sender, sent_at)`` rows: a message more than ``gap_minutes``
    after the sender's previous one starts a new session; equal times stay together.

    Windows over messages are partitioned by (sender, UTC day), so a very active sender
    never lands in one task; only per-day summaries (one row per active day) are windowed
    per sender, to link each day to the sender's previous active day.
    """
    gap = gap_minutes * 60 * 1_000_000
    m = msgs.select("sender", "sent_at", F.to_date("sent_at").alias("day"), F.unix_micros("sent_at").alias("t"))
    days = m.groupBy("sender", "day").agg(F.max("t").alias("day_max"))
    by_day = Window.partitionBy("sender").orderBy("day")
    days = days.withColumn("prev_max", F.lag("day_max").over(by_day))
    within = Window.partitionBy("sender", "day").orderBy("t")
    flagged = m.join(days.select("sender", "day", "prev_max"), ["sender", "day"]).withColumn("lag_t", F.lag("t").over(within))
    prev = F.coalesce(F.col("lag_t"), F.col("prev_max"))
    flagged = flagged.withColumn("start_t", F.when(prev.isNull() | (F.col("t") - prev > gap), F.col("t")))
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("start_in_day", F.max("start_t").over(running))
    last_start = flagged.groupBy("sender", "day").agg(F.max("start_in_day").alias("last_start"))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.withColumn("carried", F.last("last_start", ignorenulls=True).over(before))
    joined = flagged.join(carried.select("sender", "day", "carried"), ["sender", "day"])
    session = joined.select("sender", "sent_at", F.coalesce("start_in_day", "carried").alias("_s"))
    return session.groupBy("sender", "_s").agg(
        F.min("sent_at").alias("session_start"), F.max("sent_at").alias("session_end"), F.count(F.lit(1)).alias("n_messages")
    ).drop("_s")


def sender_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each sender's sending sessions, split where the silence exceeds ``gap_minutes``."""
    return sessions(_dated(spark, tables_dir, need_sender=True).select("sender", "sent_at"), gap_minutes)


def sender_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's first and last sending time, active days and messages."""
    msgs = _dated(spark, tables_dir, need_sender=True)
    return msgs.groupBy("sender").agg(
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.count_distinct(F.to_date("sent_at")).alias("n_days"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def zone_offset_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of the zone offsets used by Date headers."""
    msgs = _dated(spark, tables_dir, "offset_minutes")
    counts = msgs.groupBy("offset_minutes").agg(F.count(F.lit(1)).alias("n_messages"))
    total = F.sum("n_messages").over(Window.partitionBy())
    return counts.select("offset_minutes", "n_messages", (F.col("n_messages") / total).alias("share"))


def reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long replies take: each reply paired with the message its In-Reply-To names."""
    msgs = _dated(spark, tables_dir, "in_reply_to")
    # Conditions are written so that none implies a key that isn't NULL. Such a filter would move below the collapse of
    # copies on one side of the join, and each side would parse all mail for itself.
    answers_another = F.coalesce(F.col("parent_key") != F.col("message_key"), F.lit(False))
    replies = msgs.select(
        "message_key", F.trim(F.get("in_reply_to", 0)).alias("parent_key"), "sender", "sent_at"
    ).filter(answers_another)
    parents = msgs.select(
        F.col("message_key").alias("answered_key"), F.col("sender").alias("parent_sender"), F.col("sent_at").alias("_ps")
    )
    joined = replies.join(parents, F.col("parent_key").eqNullSafe(F.col("answered_key")))
    return joined.select(
        "message_key",
        "parent_key",
        (F.unix_seconds("sent_at") - F.unix_seconds("_ps")).alias("latency_seconds"),
        "sender",
        "parent_sender",
    )
