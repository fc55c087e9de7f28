"""Reports about persons rather than addresses: who is who, whose mail is missing, and a log without names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.operators.extract import norm_address
from mailrake.operators.filters import keep_rows
from mailrake.operators.graph import connected_components
from mailrake.operators.messages import FIELDS, messages, parsed_rows
from mailrake.operators.owners import owner_addresses
from mailrake.plans.threads import reply_parents
from mailrake.session import Scratch, materialize, scratch_path, table, zone_session

# Sorts after all addresses, so that the smallest node of a component is an address.
GROUP = "\U0010ffff"


def name_key(name: Column) -> Column:
    """A display name without differences of case, spaces, outer quotes and order: ``"Last, First"`` is ``first last``."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.trim(name)), r"\s+", " "), r'^"(.*)"$', "$1")
    turned = F.concat_ws(" ", F.trim(F.get(F.split(plain, ","), 1)), F.trim(F.get(F.split(plain, ","), 0)))
    return F.when(F.size(F.split(plain, ",")) == 2, turned).otherwise(plain)


def person_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person that each address belongs to, named by the person's smallest address.

    Addresses are linked when their most frequent name is the same and has several words, or when they belong to one
    owner. Each is linked with its name and owner only, so a name with thousands of addresses makes no more links.
    """
    s = zone_session(spark)
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")
    named = F.concat(
        *(F.transform(FIELDS[name](), lambda a: F.struct(norm_address(a["address"]).alias("address"), name_key(a["name"]).alias("name"))) for name in ("from_items", "sender_items")),
        F.transform(FIELDS["recipients"](), lambda a: F.struct(norm_address(a["address"]).alias("address"), name_key(a["name"]).alias("name"))),
    )
    received = F.transform(FIELDS["recipients"](), lambda a: norm_address(a["address"]))
    with Scratch(s) as scratch:
        msgs = scratch.table(messages(mail, ["sender"], values={"named": named, "received": received}), "names")
        seen = msgs.select(F.explode(F.concat(F.array("sender"), "received")).alias("address")).where("address is not null").distinct()
        uses = msgs.select(F.inline("named")).where("name is not null").groupBy("address", "name").agg(F.count(F.lit(1)).alias("uses"))
        names = uses.groupBy("address").agg(F.min_by("name", F.struct(-F.col("uses"), "name")).alias("main_name"))
        known = scratch.table(seen.join(names, "address", "left"), "addresses")
        by_name = known.where(F.contains("main_name", F.lit(" "))).select("address", F.concat(F.lit(f"{GROUP}name:"), "main_name").alias("group"))
        owners = owner_addresses(table(s, tables_dir, "mailbox_owners")).select("address", F.concat(F.lit(f"{GROUP}owner:"), F.col("owner_id")).alias("group"))
        links = by_name.union(known.select("address").join(owners, "address")).toDF("src", "dst")
        persons = connected_components(links, known.select(F.col("address").alias("id"))).toDF("address", "person_id")
        found = scratch.table(known.join(persons, "address"), "persons")
        sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_addresses"))
        return materialize(found.join(sizes, "person_id").select("address", "person_id", "n_addresses", "main_name"), "person-identities")


def mailbox_completeness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many messages that each owner sent or received are held in the owner's mailbox, and how many survive only elsewhere.

    The missing ones are written to ``out_dir/missing`` as ``owner_id`` and ``message_key``. Copies are collapsed once,
    as keys, addresses and mailboxes; owners without mail are reported with zeros.
    """
    s = zone_session(spark)
    out = out_dir.rstrip("/") if out_dir else scratch_path(s, "completeness")
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")
    addresses = F.concat(F.array(FIELDS["sender"]()), F.transform(FIELDS["recipients"](), lambda a: norm_address(a["address"])))
    rows = keep_rows(parsed_rows(mail), ~F.col("parse_error")).select("message_key", "mailbox", "file", F.array_distinct(addresses).alias("addresses"))
    msgs = rows.groupBy("message_key").agg(F.min_by("addresses", "file").alias("addresses"), F.collect_set("mailbox").alias("mailboxes"))
    owners = table(s, tables_dir, "mailbox_owners").select("owner_id", "mailbox")
    belongs = owner_addresses(table(s, tables_dir, "mailbox_owners")).select("address", "owner_id").distinct().join(owners, "owner_id")
    concerned = msgs.select("message_key", "mailboxes", F.explode("addresses").alias("address")).join(belongs, "address")
    held = F.array_contains("mailboxes", F.col("mailbox"))
    with Scratch(s) as scratch:
        expected = scratch.table(concerned.select("owner_id", "message_key", held.alias("held")).distinct(), "expected")
        expected.where("not held").select("owner_id", "message_key").write.parquet(f"{out}/missing")
        counts = expected.groupBy("owner_id").agg(F.count(F.lit(1)).alias("n_expected"), F.count_if("held").alias("n_held"))
        n_expected, n_held = (F.coalesce(name, F.lit(0)) for name in ("n_expected", "n_held"))
        report = owners.join(counts, "owner_id", "left")
        return materialize(
            report.select("owner_id", "mailbox", n_expected.alias("n_expected"), n_held.alias("n_held"), (n_expected - n_held).alias("n_missing")), "completeness"
        )


def anonymous_mail_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None, salt: str = "salt") -> DataFrame:
    """Who wrote to whom and when, written as Parquet with salted digests in place of addresses and message keys.

    Equal addresses have equal pseudonyms in all columns and runs with the same ``salt``. Keep the salt secret, or
    anyone can compute the pseudonym of an address they know.
    """
    s = zone_session(spark)
    out = out_dir.rstrip("/") if out_dir else scratch_path(s, "anonymous-log")
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")
    to = F.array_distinct(F.transform(FIELDS["recipients"](), lambda a: F.struct(a["kind"].alias("kind"), norm_address(a["address"]).alias("recipient"))))

    def pseudonym(name: str) -> Column:
        return F.sha2(F.concat(F.lit(salt), F.col(name)), 256)

    with Scratch(s) as scratch:
        msgs = scratch.table(messages(mail, ["sender", "sent_at", "in_reply_to", "references"], values={"to": to}), "log")
        log = msgs.join(reply_parents(msgs), "message_key").select(
            pseudonym("message_key").alias("message_id"), pseudonym("parent_key").alias("parent_id"), "sent_at", pseudonym("sender").alias("sender"), F.inline_outer("to")
        )
        log.withColumn("recipient", pseudonym("recipient")).write.parquet(out)
    return s.read.parquet(out)
