"""Traffic reports: volumes, edges, pairs, domains, owners and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrake.operators.extract import keep_rows, norm_address
from mailrake.operators.messages import messages, parsed_rows, recipient_rows
from mailrake.operators.owners import address_owner, owner_addresses
from mailrake.operators.traffic import edges, unordered_pairs
from mailrake.session import table, zone_session


def _mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "mail_messages", parallel=True).select("file", "message")


def _ranked(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a distributed top-k, then a
    window over at most k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _domain(c):
    return F.when(c.contains("@"), F.substring_index(c, "@", -1)).otherwise(F.lit(""))


def sender_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, recipient rows and dated messages per sender address."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["sender", "recipients", "sent_at"])
    return (
        msgs.filter(F.col("sender").isNotNull())
        .groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.sum(F.size("recipients")).cast("long").alias("n_recipients"),
            F.count("sent_at").alias("n_dated"),
        )
    )


def recipient_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages received per address and kind (To, CC, BCC)."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["recipients"])
    rec = recipient_rows(msgs).select("message_key", "address", "kind").distinct()
    return rec.groupBy("address", "kind").agg(F.count(F.lit(1)).alias("n_messages"))


def communication_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who wrote to whom: message counts per sender and recipient, by kind."""
    return edges(_mail(zone_session(spark), tables_dir))


def top_senders(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most active senders."""
    vol = sender_volume(spark, tables_dir)
    return _ranked(vol, k, F.col("n_messages").desc(), F.col("sender").asc()).select("rank", "sender", "n_messages")


def top_correspondent_pairs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` address pairs exchanging the most mail in either direction."""
    pairs = unordered_pairs(edges(_mail(zone_session(spark), tables_dir)))
    pairs = pairs.withColumn("n_messages", F.col("a_to_b") + F.col("b_to_a"))
    top = _ranked(pairs, k, F.col("n_messages").desc(), F.col("a").asc(), F.col("b").asc())
    return top.select("rank", "a", "b", "n_messages", "a_to_b", "b_to_a")


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address pairs that have written to each other in both directions."""
    pairs = unordered_pairs(edges(_mail(zone_session(spark), tables_dir)))
    return pairs.filter((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def self_sent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose sender is also one of their recipients."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["sender", "recipients"])
    n_self = F.size(F.filter("recipients", lambda r: norm_address(r["address"]) == F.col("sender")))
    return (
        msgs.filter(F.col("sender").isNotNull())
        .select("message_key", "sender", n_self.cast("long").alias("n_self"))
        .filter(F.col("n_self") > 0)
    )


def sender_domain_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct senders per sender domain."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["sender"]).filter(F.col("sender").isNotNull())
    return msgs.groupBy(_domain(F.col("sender")).alias("domain")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("sender").alias("n_senders")
    )


def recipient_domain_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct recipient addresses per recipient domain."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["recipients"])
    rec = recipient_rows(msgs).select("message_key", "address", _domain(F.col("address")).alias("domain"))
    return rec.groupBy("domain").agg(
        F.count_distinct("message_key").alias("n_messages"), F.count_distinct("address").alias("n_addresses")
    )


def broadcast_messages(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """Mass mailings: messages with at least ``threshold`` distinct recipient addresses."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["sender", "recipients", "subject"])
    n = F.size(F.array_distinct(F.transform("recipients", lambda r: norm_address(r["address"]))))
    return msgs.select("message_key", "sender", n.cast("long").alias("n_recipients"), "subject").filter(
        F.col("n_recipients") >= threshold
    )


def _named_uses(msgs: DataFrame) -> DataFrame:
    """(message_key, address, name) for every entry of the From, Sender, To, Cc and Bcc lists."""
    lists = F.concat(
        F.transform("from_items", lambda a: F.struct(a["name"].alias("name"), a["address"].alias("address"))),
        F.transform("sender_items", lambda a: F.struct(a["name"].alias("name"), a["address"].alias("address"))),
        F.transform("recipients", lambda a: F.struct(a["name"].alias("name"), a["address"].alias("address"))),
    )
    return msgs.select("message_key", F.inline(lists)).select(
        "message_key", norm_address(F.col("address")).alias("address"), "name"
    )


def address_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address seen: messages sent and received, display names used and owning owner."""
    s = zone_session(spark)
    msgs = messages(_mail(s, tables_dir), ["sender", "recipients", "from_items", "sender_items"])
    sent = msgs.filter(F.col("sender").isNotNull()).groupBy(F.col("sender").alias("address")).agg(
        F.count(F.lit(1)).alias("n_sent")
    )
    received = (
        recipient_rows(msgs)
        .select("message_key", "address")
        .distinct()
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("n_received"))
    )
    names = (
        _named_uses(msgs)
        .select("address", F.trim("name").alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
        .groupBy("address")
        .agg(F.array_sort(F.collect_list("name")).alias("names"))
    )
    seen = sent.join(received, "address", "full")
    owners = address_owner(table(s, tables_dir, "mailbox_owners")).select("address", "owner_id")
    out = seen.join(names, "address", "left").join(owners, "address", "left")
    return out.select(
        "address",
        F.coalesce("n_sent", F.lit(0)).alias("n_sent"),
        F.coalesce("n_received", F.lit(0)).alias("n_received"),
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        "owner_id",
    )


def display_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each display name resolved to the address it is most often used with."""
    msgs = messages(_mail(zone_session(spark), tables_dir), ["recipients", "from_items", "sender_items"])
    uses = _named_uses(msgs).filter(F.col("name").isNotNull())
    key = F.regexp_replace(F.regexp_replace(F.lower(F.trim("name")), r"\s+", " "), r'^"(.*)"$', "$1")
    per_address = uses.groupBy(key.alias("name_key"), "address").agg(F.count(F.lit(1)).alias("n_uses"))
    w = Window.partitionBy("name_key").orderBy(F.col("n_uses").desc(), F.col("address").asc())
    ranked = per_address.select(
        "*", F.row_number().over(w).alias("_r"), F.count(F.lit(1)).over(Window.partitionBy("name_key")).alias("n_addresses")
    )
    return ranked.filter(F.col("_r") == 1).select("name_key", "address", "n_uses", "n_addresses")


def internal_external_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages by whether their sender and recipients belong to mailbox owners."""
    s = zone_session(spark)
    msgs = messages(_mail(s, tables_dir), ["sender", "recipients"])
    owned = address_owner(table(s, tables_dir, "mailbox_owners")).select(F.col("address").alias("_a"), F.lit(1).alias("_own"))
    with_sender = msgs.join(owned, msgs["sender"] == owned["_a"], "left").select(
        "message_key",
        "recipients",
        F.when(F.col("sender").isNull(), "none").when(F.col("_own") == 1, "internal").otherwise("external").alias("sender_kind"),
    )
    rec = with_sender.select(
        "message_key", "sender_kind", F.explode_outer(F.transform("recipients", lambda r: norm_address(r["address"]))).alias("_r")
    )
    rec = rec.join(owned, rec["_r"] == owned["_a"], "left")
    per_message = rec.groupBy("message_key", "sender_kind").agg(
        F.max(F.when(F.col("_r").isNotNull() & (F.col("_own") == 1), 1).otherwise(0)).alias("i"),
        F.max(F.when(F.col("_r").isNotNull() & F.col("_own").isNull(), 1).otherwise(0)).alias("e"),
    )
    kind = (
        F.when((F.col("i") == 1) & (F.col("e") == 1), "mixed")
        .when(F.col("i") == 1, "internal_only")
        .when(F.col("e") == 1, "external_only")
        .otherwise("none")
    )
    return per_message.groupBy("sender_kind", kind.alias("recipient_kind")).agg(F.count(F.lit(1)).alias("n_messages"))


def department_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages flowing between departments of mailbox owners. An address that several owners share counts for each."""
    s = zone_session(spark)
    msgs = messages(_mail(s, tables_dir), ["sender", "recipients"]).filter(F.col("sender").isNotNull())
    owner = owner_addresses(table(s, tables_dir, "mailbox_owners")).select("address", "department").distinct()
    src = owner.select(F.col("address").alias("sender"), F.col("department").alias("from_department"))
    dst = owner.select(F.col("address").alias("_r"), F.col("department").alias("to_department"))
    inside = msgs.join(src, "sender")
    rec = inside.select(
        "message_key", "from_department", F.explode(F.transform("recipients", lambda r: norm_address(r["address"]))).alias("_r")
    ).join(dst, "_r")
    pairs = rec.select("message_key", "from_department", "to_department").distinct()
    return pairs.groupBy("from_department", "to_department").agg(F.count(F.lit(1)).alias("n_messages"))


def owner_mail_after_leaving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail sent under an owner's address after that person left."""
    s = zone_session(spark)
    msgs = messages(_mail(s, tables_dir), ["sender", "sent_at"]).filter(
        F.col("sender").isNotNull() & F.col("sent_at").isNotNull()
    )
    owners = owner_addresses(table(s, tables_dir, "mailbox_owners")).filter(F.col("left_at").isNotNull())
    owners = owners.select(F.col("address").alias("sender"), "owner_id", "left_at").distinct()
    joined = msgs.join(owners, "sender")
    return joined.filter(F.col("sent_at") > F.col("left_at")).select(
        "message_key", "owner_id", "sender", "sent_at", "left_at"
    )


def mailbox_message_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of mailboxes holding copies of the same messages, with the number shared.

    Messages are first reduced to the set of mailboxes holding them, and identical sets
    are counted once; mailbox pairs are then expanded per distinct set, not per message.
    """
    rows = keep_rows(parsed_rows(_mail(zone_session(spark), tables_dir)), ~F.col("parse_error"))
    holders = (
        rows.select("message_key", "mailbox")
        .distinct()
        .groupBy("message_key")
        .agg(F.array_sort(F.collect_list("mailbox")).alias("mbs"))
        .filter(F.size("mbs") > 1)
    )
    sets = holders.groupBy("mbs").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("n", F.posexplode("mbs").alias("i", "a"), "mbs").select(
        "n", "a", F.explode(F.slice("mbs", F.col("i") + 2, F.size("mbs"))).alias("b")
    )
    return pairs.groupBy("a", "b").agg(F.sum("n").cast("long").alias("n_shared"))
