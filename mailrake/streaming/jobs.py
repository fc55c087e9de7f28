"""Streaming jobs over a landing folder of dump-file deliveries.

Every job runs the landing stream to completion (``availableNow``) with its checkpoint and
output under ``out_dir``, then returns its result table as read back from the output. A
second run with the same ``out_dir`` resumes from the checkpoint and only processes new
deliveries; running again with nothing new leaves the result unchanged.

``landing`` defaults to the ``landing_files`` table of ``tables_dir`` read as a stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.operators.extract import SIX, keep_rows, message_sent_at, norm_address
from mailrake.session import scratch_path, zone_session
from mailrake.sources.dumps import records_from_text
from mailrake.streaming.keyed import keep_largest
from mailrake.streaming.landing import (
    delivery_records,
    first_deliveries,
    parsed_records,
    read_batches,
    read_landing,
    run_available,
    single_file_glob,
    write_batch,
)

LEDGER_SCHEMA = "path STRING, arrived_at TIMESTAMP"


def _setup(spark, tables_dir, out_dir, landing, name, max_files):
    s = zone_session(spark)
    out = out_dir.rstrip("/") if out_dir else scratch_path(s, name)
    src = landing or single_file_glob(os.path.join(tables_dir, "landing_files.parquet"))
    return s, out, read_landing(s, src, max_files), f"{out}/_checkpoint"


def _ingest_new(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """First deliveries of new paths in this batch, recorded in the ledger; persisted for
    the duration of the batch (callers unpersist)."""
    new = first_deliveries(batch, f"{out}/ledger", batch_id).persist()
    write_batch(new.select("path", "arrived_at"), f"{out}/ledger", batch_id)
    return new


def incremental_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse each landed path's records once, appending per micro-batch; bad records are
    quarantined. Returns ``(path, record_no, file, six columns, parse_error)``."""
    s, out, stream, ck = _setup(spark, tables_dir, out_dir, landing, "ingest", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _ingest_new(batch, out, batch_id)
        recs = delivery_records(new)
        write_batch(keep_rows(recs, ~F.col("ok")).select("path", "arrived_at", "record_no", "record"), f"{out}/quarantine", batch_id)
        rows = parsed_records(new).select("path", "record_no", "file", *SIX, "parse_error")
        write_batch(rows, f"{out}/records", batch_id)
        new.unpersist()

    run_available(stream, handle, ck)
    schema = "path STRING, record_no INT, file STRING, " + ", ".join(f"{c} STRING" for c in SIX) + ", parse_error BOOLEAN"
    return read_batches(s, f"{out}/records", schema).select("path", "record_no", "file", *SIX, "parse_error")


def stream_sender_counts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of ingested messages per sender, updated every micro-batch."""
    s, out, stream, ck = _setup(spark, tables_dir, out_dir, landing, "sender-counts", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _ingest_new(batch, out, batch_id)
        counted = keep_rows(parsed_records(new), ~F.col("parse_error") & F.col("sender").isNotNull())
        delta = counted.groupBy("sender").agg(F.count(F.lit(1)).alias("n"), F.max("arrived_at").alias("last"))
        write_batch(delta, f"{out}/deltas", batch_id)
        new.unpersist()

    run_available(stream, handle, ck)
    deltas = read_batches(s, f"{out}/deltas", "sender STRING, n BIGINT, last TIMESTAMP")
    return deltas.groupBy("sender").agg(
        F.sum("n").cast("long").alias("n_records"), F.max("last").alias("last_arrival")
    )


def stream_new_correspondents(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each sender-recipient pair, emitted once in the micro-batch where it first appears."""
    s, out, stream, ck = _setup(spark, tables_dir, out_dir, landing, "new-pairs", max_files_per_trigger)
    pair_schema = "sender STRING, recipient STRING, first_arrival TIMESTAMP, first_path STRING"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _ingest_new(batch, out, batch_id)
        counted = keep_rows(parsed_records(new), ~F.col("parse_error") & F.col("sender").isNotNull())
        pairs = counted.select(
            "sender",
            "arrived_at",
            "path",
            F.explode(F.transform("recipients", lambda r: norm_address(r["address"]))).alias("recipient"),
        )
        first = pairs.groupBy("sender", "recipient").agg(F.min(F.struct("arrived_at", "path")).alias("f"))
        first = first.select("sender", "recipient", F.col("f.arrived_at").alias("first_arrival"), F.col("f.path").alias("first_path"))
        seen = read_batches(batch.sparkSession, f"{out}/pairs", pair_schema, before=batch_id)
        fresh = first.join(seen.select("sender", "recipient"), ["sender", "recipient"], "left_anti")
        write_batch(fresh, f"{out}/pairs", batch_id)
        new.unpersist()

    run_available(stream, handle, ck)
    return read_batches(s, f"{out}/pairs", pair_schema).select("sender", "recipient", "first_arrival", "first_path")


def stream_dedup_redeliveries(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files delivered more than once: forward only the first delivery of each path (to
    ``out/forwarded``) and keep per-path delivery statistics."""
    s, out, stream, ck = _setup(spark, tables_dir, out_dir, landing, "redeliveries", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stats = batch.groupBy("path").agg(
            F.min("arrived_at").alias("first"),
            F.count(F.lit(1)).alias("n"),
            F.collect_set(F.sha2("content", 256)).alias("digests"),
        )
        write_batch(stats, f"{out}/deltas", batch_id)
        new = _ingest_new(batch, out, batch_id)
        write_batch(new, f"{out}/forwarded", batch_id)
        new.unpersist()

    run_available(stream, handle, ck)
    deltas = read_batches(s, f"{out}/deltas", "path STRING, first TIMESTAMP, n BIGINT, digests ARRAY<STRING>")
    return deltas.groupBy("path").agg(
        F.min("first").alias("first_arrival"),
        F.sum("n").cast("long").alias("n_deliveries"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("digests")))) > 1).alias("changed"),
    )


def stream_dedup_messages(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass each message on once (to ``out/forwarded``) however often it arrives."""
    s, out, stream, ck = _setup(spark, tables_dir, out_dir, landing, "dedup-messages", max_files_per_trigger)
    delta_schema = "message_key STRING, f STRUCT<arrived_at: TIMESTAMP, path: STRING, record_no: INT>, n BIGINT"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _ingest_new(batch, out, batch_id)
        counted = keep_rows(parsed_records(new), ~F.col("parse_error"))
        key = F.coalesce(F.col("message_id"), F.concat(F.col("path"), F.lit(":"), F.col("record_no").cast("string")))
        keyed = counted.select(key.alias("message_key"), "arrived_at", "path", "record_no")
        delta = keyed.groupBy("message_key").agg(
            F.min(F.struct("arrived_at", "path", "record_no")).alias("f"), F.count(F.lit(1)).alias("n")
        )
        write_batch(delta, f"{out}/deltas", batch_id)
        seen = read_batches(batch.sparkSession, f"{out}/deltas", delta_schema, before=batch_id)
        write_batch(delta.join(seen.select("message_key"), "message_key", "left_anti"), f"{out}/forwarded", batch_id)
        new.unpersist()

    run_available(stream, handle, ck)
    deltas = read_batches(s, f"{out}/deltas", delta_schema)
    out_df = deltas.groupBy("message_key").agg(F.min("f").alias("f"), F.sum("n").cast("long").alias("n_seen"))
    return out_df.select(
        "message_key",
        F.col("f.arrived_at").alias("first_arrival"),
        F.col("f.path").alias("first_path"),
        F.col("f.record_no").alias("first_record_no"),
        "n_seen",
    )


def stream_mailbox_arrivals(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed files and records per mailbox in hourly arrival windows."""
    s, out, stream, ck = _setup(spark, tables_dir, out_dir, landing, "arrivals", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _ingest_new(batch, out, batch_id)
        per_file = new.select(
            F.get(F.split("path", "/"), 1).alias("mailbox"),
            F.window("arrived_at", "1 hour").start.alias("window_start"),
            F.size(records_from_text(F.col("content"))).alias("n_rec"),
        )
        delta = per_file.groupBy("mailbox", "window_start").agg(
            F.count(F.lit(1)).alias("n_files"), F.sum("n_rec").cast("long").alias("n_records")
        )
        write_batch(delta, f"{out}/deltas", batch_id)
        new.unpersist()

    run_available(stream, handle, ck)
    deltas = read_batches(s, f"{out}/deltas", "mailbox STRING, window_start TIMESTAMP, n_files BIGINT, n_records BIGINT")
    return deltas.groupBy("mailbox", "window_start").agg(
        F.sum("n_files").cast("long").alias("n_files"), F.sum("n_records").cast("long").alias("n_records")
    )


def stream_late_mail_windows(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
    watermark: str = "1 day",
) -> DataFrame:
    """Messages per hour of sent date, without those that arrived late.

    A message is late when its file arrived more than ``watermark`` after the sent date. This
    is told from the delivery alone, so the counts do not depend on how deliveries fall into
    micro-batches. Each path is taken once; messages without a sent date are left out.
    """
    s, out, stream, ck = _setup(spark, tables_dir, out_dir, landing, "late-windows", max_files_per_trigger)
    last_arrival = F.col("sent_at") + F.lit(watermark).cast("interval")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _ingest_new(batch, out, batch_id)
        recs = keep_rows(delivery_records(new), F.col("ok"))
        dated = recs.select("arrived_at", message_sent_at(F.col("message")).alias("sent_at"))
        in_time = dated.filter(F.col("arrived_at") <= last_arrival)
        delta = in_time.groupBy(F.window("sent_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_messages"))
        write_batch(delta.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages"), f"{out}/deltas", batch_id)
        new.unpersist()

    run_available(stream, handle, ck)
    deltas = read_batches(s, f"{out}/deltas", "window_start TIMESTAMP, window_end TIMESTAMP, n_messages BIGINT")
    return deltas.groupBy("window_start", "window_end").agg(F.sum("n_messages").cast("long").alias("n_messages"))


def upsert_message_table(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table of parsed messages keyed by Message-ID, kept current as deliveries arrive.

    The table is the state of the stream: one row per key, from the latest delivery and the last record in it. Merging a
    delivery again changes nothing, and each micro-batch touches only the keys that it brings.
    """
    s, out, stream, ck = _setup(spark, tables_dir, out_dir, landing, "upsert", max_files_per_trigger)
    good = keep_rows(parsed_records(stream), ~F.col("parse_error") & F.col("message_id").isNotNull())
    row = F.struct("arrived_at", "path", "record_no", "file", *SIX)
    current = keep_largest(good, ["message_id"], row, ck)
    return current.select("message_id", "value.file", *[f"value.{name}" for name in SIX], "value.arrived_at")
