"""Conversation structure: reply threads, reply trees, subject threads and reply rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.functions.subjects import subject_prefixes
from mailrake.operators.graph import connected_components, tree_depth
from mailrake.operators.messages import messages
from mailrake.session import materialize, table, zone_session

# A message id as it appears in Message-ID, In-Reply-To and References: text in <...>.
MESSAGE_ID = r"<[^<>]*>"


def _messages(spark: SparkSession, tables_dir: str, fields) -> DataFrame:
    s = zone_session(spark)
    return messages(table(s, tables_dir, "mail_messages", parallel=True).select("file", "message"), fields)


def named_ids(values: str) -> F.Column:
    return F.regexp_extract_all(F.concat_ws(" ", F.col(values)), F.lit(MESSAGE_ID), 0)


def thread_links(msgs: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` from each message to the messages its In-Reply-To and References name."""
    refs = msgs.select(
        F.col("message_key").alias("src"),
        F.explode(F.concat(named_ids("in_reply_to"), named_ids("references"))).alias("dst"),
    )
    keys = msgs.select(F.col("message_key").alias("dst"))
    return refs.join(keys, "dst", "left_semi").filter(F.col("src") != F.col("dst")).distinct()


def thread_ids(msgs: DataFrame) -> DataFrame:
    """``(message_key, thread_id)``: threads are connected components of reply links, named by their smallest message key."""
    # Only linked messages take part in the iterations; every other message is a thread of one.
    linked = connected_components(thread_links(msgs))
    alone = msgs.select(F.col("message_key").alias("id")).join(linked.select("id"), "id", "left_anti")
    return linked.union(alone.select("id", F.col("id").alias("component"))).toDF("message_key", "thread_id")


def thread_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads as connected components of reply links; id is the smallest message key."""
    msgs = materialize(_messages(spark, tables_dir, ["in_reply_to", "references"]), "threads")
    threads = thread_ids(msgs)
    sizes = threads.groupBy("thread_id").agg(F.count(F.lit(1)).alias("thread_size"))
    return threads.join(sizes, "thread_id").select("message_key", "thread_id", "thread_size")


def reply_parents(msgs: DataFrame) -> DataFrame:
    """``(message_key, parent_key)``: the first In-Reply-To id that is another message's key,
    else the last such References id, else NULL."""
    keys = msgs.select(F.col("message_key").alias("ref"))
    irt = msgs.select("message_key", F.posexplode(named_ids("in_reply_to")).alias("pos", "ref")).withColumn("src", F.lit(0))
    refs = msgs.select("message_key", F.posexplode(named_ids("references")).alias("pos", "ref")).withColumn("src", F.lit(1))
    cands = irt.union(refs).filter(F.col("ref") != F.col("message_key")).join(keys, "ref", "left_semi")
    # In-Reply-To wins over References; within In-Reply-To the first id, within References the last.
    order = F.struct(F.col("src"), F.when(F.col("src") == 0, F.col("pos")).otherwise(-F.col("pos")))
    best = cands.groupBy("message_key").agg(F.min_by("ref", order).alias("parent_key"))
    return msgs.select("message_key").join(best, "message_key", "left")


def thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's parent, depth in its reply tree and root; NULL depth inside cycles."""
    msgs = materialize(_messages(spark, tables_dir, ["in_reply_to", "references"]), "depth")
    parents = materialize(reply_parents(msgs), "parents")
    depth = tree_depth(parents.select(F.col("message_key").alias("id"), F.col("parent_key").alias("parent")))
    return parents.join(depth.withColumnRenamed("id", "message_key"), "message_key").select(
        "message_key", "parent_key", "depth", F.col("root").alias("root_key")
    )


def sender_reply_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: messages, messages answered by some other message, and the rate."""
    msgs = materialize(_messages(spark, tables_dir, ["sender", "in_reply_to", "references"]), "reply-rate")
    answered = reply_parents(msgs).filter(F.col("parent_key").isNotNull()).select(
        F.col("parent_key").alias("message_key")
    ).distinct()
    flagged = msgs.filter(F.col("sender").isNotNull()).join(
        answered.withColumn("_a", F.lit(1)), "message_key", "left"
    )
    out = flagged.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count("_a").alias("n_answered")
    )
    return out.withColumn("reply_rate", F.col("n_answered") / F.col("n_messages"))


def subject_prefix_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages are replies or forwards, and how deeply prefixes are stacked."""
    msgs = _messages(spark, tables_dir, ["subject"])
    p = subject_prefixes(F.col("subject"))
    return msgs.select(p["kind"].alias("kind"), p["depth"].alias("depth")).groupBy("kind", "depth").agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def subject_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations grouped by normalised subject, with size, senders and time span."""
    msgs = _messages(spark, tables_dir, ["subject", "sender", "sent_at"])
    keyed = msgs.select(subject_prefixes(F.col("subject"))["key"].alias("subject_key"), "sender", "sent_at")
    keyed = keyed.filter(F.col("subject_key").isNotNull() & (F.col("subject_key") != ""))
    return keyed.groupBy("subject_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("sender").alias("n_senders"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
