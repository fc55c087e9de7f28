"""Jobs for people who read or hand over mail: transcripts, productions, lost messages and the reach of a leak."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.functions.text import body_words
from mailrake.operators.extract import norm_address
from mailrake.operators.graph import rounds
from mailrake.operators.messages import FIELDS, messages, parsed_rows
from mailrake.operators.numbering import number_rows
from mailrake.operators.owners import owner_addresses
from mailrake.operators.quotes import own_text
from mailrake.plans.threads import named_ids, thread_ids
from mailrake.session import Scratch, materialize, scratch_path, table, zone_session


def _mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "mail_messages", parallel=True).select("file", "message")


def _received() -> Column:
    """The distinct addresses of a message's recipients, as compared across messages."""
    return F.array_distinct(F.transform(FIELDS["recipients"](), lambda r: norm_address(r["address"])))


def thread_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply thread as one text in time order, without the earlier mail that its messages quote.

    A message starts with a line of its date (UTC) and sender, ``?`` where unknown. A transcript holds whole messages,
    so a thread must fit into one value; only the messages' own text is shuffled.
    """
    s = zone_session(spark)
    with Scratch(s) as scratch:
        own = F.coalesce(own_text(FIELDS["body"]()), F.lit(""))
        msgs = scratch.table(messages(_mail(s, tables_dir), ["sender", "sent_at", "in_reply_to", "references"], values={"own": own}), "own-texts")
        date = F.date_format("sent_at", "yyyy-MM-dd HH:mm:ss")
        heading = F.concat_ws(" ", F.coalesce(date, F.lit("?")), F.coalesce("sender", F.lit("?")))
        entry = F.struct(F.col("sent_at").isNull(), "sent_at", "message_key", F.concat(heading, F.lit("\n"), "own").alias("text"))
        threads = msgs.select("message_key", entry.alias("entry")).join(thread_ids(msgs), "message_key")
        entries = threads.groupBy("thread_id").agg(F.count(F.lit(1)).alias("n_messages"), F.sort_array(F.collect_list("entry")).alias("entries"))
        return materialize(entries.select("thread_id", "n_messages", F.array_join("entries.text", "\n\n").alias("transcript")), "transcripts")


def discovery_production(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    terms: Sequence[str] = ("audit", "compliance", "settlement"),
    start: str = "2000-07-01",
    end: str = "2001-07-01",
    department: str = "Legal",
) -> DataFrame:
    """The numbered messages of every thread in which one from ``start`` up to ``end`` (UTC) contains one of ``terms``.

    Mail from or to the owners in ``department`` is withheld. ``out_dir/texts`` gets the other messages' texts, and
    ``out_dir/withheld`` a log of the withheld ones without subject or text. Returns ``out_dir/index``, one row for
    each message. Texts are fetched at the end, for produced messages only.
    """
    s = zone_session(spark)
    out = out_dir.rstrip("/") if out_dir else scratch_path(s, "production")
    wanted = F.array(*[F.lit(term.lower()) for term in terms])
    values = {"in_body": F.arrays_overlap(body_words(FIELDS["body"]()), wanted), "received": _received()}
    mail = _mail(s, tables_dir)
    with Scratch(s) as scratch:
        fields = ["sender", "sent_at", "subject", "in_reply_to", "references"]
        msgs = messages(mail, fields, values=values, with_mailboxes=True)
        found = F.col("in_body") | F.arrays_overlap(body_words(F.col("subject")), wanted)
        in_period = (F.col("sent_at") >= F.lit(start).cast("timestamp")) & (F.col("sent_at") < F.lit(end).cast("timestamp"))
        msgs = scratch.table(msgs.withColumn("is_hit", F.coalesce(found & in_period, F.lit(False))).drop("subject", "in_body"), "messages")
        threads = scratch.table(msgs.select("message_key", "is_hit").join(thread_ids(msgs), "message_key"), "threads")
        relevant = threads.where("is_hit").select("thread_id").distinct()
        chosen = msgs.join(threads.join(relevant, "thread_id").select("message_key", "thread_id"), "message_key")
        chosen = scratch.table(chosen, "chosen")

        lawyers = owner_addresses(table(s, tables_dir, "mailbox_owners")).where(F.col("department") == department).select("address").distinct()
        people = chosen.select("message_key", F.explode(F.concat(F.array("sender"), "received")).alias("address"))
        withheld = people.join(lawyers, "address").select("message_key").distinct().withColumn("withheld", F.lit(True))
        marked = chosen.join(withheld, "message_key", "left").withColumn("withheld", F.coalesce("withheld", F.lit(False)))
        marked = marked.withColumn("undated", F.col("sent_at").isNull())
        numbered = scratch.table(number_rows(marked, ["undated", "sent_at", "message_key"], "production_no", scratch), "numbered")

        log = numbered.where("withheld").select("production_no", "sent_at", "sender", F.col("received").alias("recipients"))
        log.write.parquet(f"{out}/withheld")
        produced = numbered.where("not withheld").select("production_no", "file")
        texts = mail.join(produced, "file").groupBy("production_no").agg(F.min("message").alias("text"))
        texts.write.parquet(f"{out}/texts")
        index = numbered.select("production_no", "message_key", "thread_id", "is_hit", "withheld", F.col("mailboxes").alias("custodians"))
        index.write.parquet(f"{out}/index")
    return s.read.parquet(f"{out}/index")


def lost_message_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that others answer or refer to but that the archive doesn't hold, or not in readable form.

    ``people`` are those who wrote or got an answer to the message. All mail is parsed once: one aggregation tells for
    each message key whether a readable copy exists and keeps what is needed of it.
    """
    s = zone_session(spark)
    fields = {name: FIELDS[name]() for name in ("sender", "sent_at", "in_reply_to", "references")} | {"received": _received()}
    rows = parsed_rows(_mail(s, tables_dir)).select("message_key", "file", "parse_error", F.struct(*[value.alias(name) for name, value in fields.items()]).alias("row"))
    readable = F.when(~F.col("parse_error"), F.col("file"))
    with Scratch(s) as scratch:
        known = scratch.table(rows.groupBy("message_key").agg(F.min_by("row", readable).alias("row"), F.count(readable).alias("copies")), "known")
        msgs = known.where("copies > 0").select("message_key", "row.*")
        people = F.array_compact(F.concat(F.array("sender"), "received"))
        ids = msgs.select("sent_at", people.alias("people"), named_ids("in_reply_to").alias("answered"), named_ids("references").alias("referred"))
        named = ids.select("*", F.explode(F.array_distinct(F.concat("answered", "referred"))).alias("lost_id"))
        named = named.withColumn("is_reply", F.array_contains("answered", F.col("lost_id")))
        held = known.select(F.col("message_key").alias("lost_id"), "copies")
        status = F.when(F.col("copies").isNull(), "missing").otherwise("unreadable")
        lost = named.join(held, "lost_id", "left").where("copies is null or copies = 0")
        lost = scratch.table(lost.select("lost_id", status.alias("status"), "is_reply", "sent_at", F.when(F.col("is_reply"), F.col("people")).alias("people")), "lost")
        counts = lost.groupBy("lost_id", "status").agg(
            F.count(F.lit(1)).alias("n_messages"), F.count_if("is_reply").alias("n_replies"), F.min("sent_at").alias("sent_before")
        )
        persons = lost.select("lost_id", F.explode("people").alias("person")).groupBy("lost_id").agg(F.sort_array(F.collect_set("person")).alias("people"))
        nobody = F.array().cast("array<string>")
        return materialize(counts.join(persons, "lost_id", "left").withColumn("people", F.coalesce("people", nobody)), "lost-messages")


def leak_reach(spark: SparkSession, tables_dir: str, source: str | None = None, start: str = "2000-01-01") -> DataFrame:
    """Whom something could have reached that ``source`` (default: the busiest sender) sent on from ``start`` (UTC), and when first.

    It travels with any later message of a person whom it has reached. Each round follows only the mail of those
    reached for the first time or earlier than known before, until nobody is.
    """
    s = zone_session(spark)
    with Scratch(s) as scratch:
        msgs = scratch.table(messages(_mail(s, tables_dir), ["sender", "sent_at"], values={"received": _received()}).where("sender is not null"), "mail")
        if source is None:
            busiest = msgs.groupBy("sender").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "sender").first()
            source = busiest["sender"] if busiest else ""
        source = source.strip().lower()
        sent = msgs.where("sent_at is not null").select("sender", F.explode("received").alias("address"), "sent_at", "message_key")
        sent = scratch.table(sent.where("address is not null and address <> sender"), "deliveries")

        # Just before the start, so that its first moment is later too.
        origin = F.lit(start).cast("timestamp") - F.expr("interval 1 microsecond")
        arrival = F.struct(origin.alias("reached_at"), F.lit("").alias("message_key"), F.lit("").alias("carrier"))
        reached = scratch.table(s.range(1).select(F.lit(source).alias("address"), arrival.alias("first"), F.lit(True).alias("changed")), "reached")
        for _ in rounds(None):
            carriers = reached.where("changed").select(F.col("address").alias("sender"), F.col("first.reached_at").alias("since"))
            onward = sent.join(carriers, "sender").where("sent_at > since")
            offers = onward.groupBy("address").agg(F.min(F.struct(F.col("sent_at").alias("reached_at"), "message_key", F.col("sender").alias("carrier"))).alias("offer"))
            merged = reached.select("address", "first").join(offers, "address", "full")
            earlier = F.col("first").isNull() | (F.col("offer.reached_at") < F.col("first.reached_at"))
            following = scratch.table(merged.select("address", F.least("first", "offer").alias("first"), F.coalesce(earlier, F.lit(False)).alias("changed")), "reached")
            scratch.remove(reached)
            reached = following
            if reached.where("changed").isEmpty():
                break
        return materialize(reached.where(F.col("address") != source).select("address", "first.*"), "leak-reach")
