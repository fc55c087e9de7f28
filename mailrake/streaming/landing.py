"""The landing stream and exactly-once micro-batch bookkeeping.

A landing folder holds delivery records ``(path, arrived_at, content)`` as Parquet files,
one per arrival slice; the file stream source reads them in arrival order, a bounded number
of files per micro-batch, and keeps its progress in the checkpoint.

Micro-batches are handled with ``foreachBatch``. Every output of batch ``N`` is written to
its own ``batch_id=N`` folder with overwrite, so a batch replayed after a failure replaces
its own earlier attempt and nothing else. A ledger of ingested paths (also one folder per
batch) lets each batch skip paths ingested by earlier batches; together with the source's
checkpoint this gives exactly-once ingestion across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.operators import extract as X
from mailrake.sources.dumps import TWO_FIELD_ROW, is_two_field_row, records_from_text

LANDING_SCHEMA = "path STRING, arrived_at TIMESTAMP, content STRING"


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file: file stream sources need a folder or a glob."""
    return path[:-1] + "[" + path[-1] + "]"


# Files per micro-batch unless the caller chooses: keeps each batch bounded on a busy folder.
DEFAULT_FILES_PER_TRIGGER = 1000


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder (or glob) as a stream of deliveries, at most ``max_files_per_trigger``
    files per micro-batch."""
    files = max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER
    return spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files).parquet(landing)


# Conditions under which Spark finds no folder, or no data file in it.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All ``batch_id=N`` folders under ``root`` (those with ``N < before`` if given); an
    empty frame of ``schema`` plus ``batch_id`` when nothing was written yet."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], f"{schema}, batch_id INT")
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def first_deliveries(batch: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """Deliveries of paths never ingested before: the earliest delivery of each path in the
    batch (ties: smallest content), minus paths in the ledger of earlier batches."""
    earliest = batch.groupBy("path").agg(F.min(F.struct("arrived_at", "content")).alias("d"))
    earliest = earliest.select("path", "d.arrived_at", "d.content")
    seen = read_batches(batch.sparkSession, ledger, "path STRING, arrived_at TIMESTAMP", before=batch_id)
    return earliest.join(seen.select("path"), "path", "left_anti")


def delivery_records(deliveries: DataFrame) -> DataFrame:
    """Records of each delivery: ``(path, arrived_at, record_no, ok, record, file, message)``."""
    recs = deliveries.select("path", "arrived_at", F.posexplode(records_from_text(F.col("content"))).alias("i", "record"))
    ok = is_two_field_row(F.col("record"))
    return recs.select(
        "path",
        "arrived_at",
        (F.col("i") + 1).cast("int").alias("record_no"),
        ok.alias("ok"),
        "record",
        F.when(ok, F.replace(F.regexp_extract("record", TWO_FIELD_ROW, 1), F.lit('""'), F.lit('"'))).alias("file"),
        F.when(ok, F.replace(F.regexp_extract("record", TWO_FIELD_ROW, 2), F.lit('""'), F.lit('"'))).alias("message"),
    )


def parsed_records(deliveries: DataFrame) -> DataFrame:
    """Good records of deliveries with the six columns, ``parse_error`` and the fields the
    streaming reports use (``sender``, ``recipients``, ``message_id``, ``sent_at``)."""
    good = X.keep_rows(delivery_records(deliveries), F.col("ok")).drop("ok", "record")
    rows = X.extract_emails(good, keep=("path", "arrived_at", "record_no", "file", "message"))
    h = X.with_headers(rows)
    return h.select(
        "path",
        "arrived_at",
        "record_no",
        "file",
        *X.SIX,
        "parse_error",
        F.when(~F.col("parse_error"), X.norm_address(F.get(X.author_items(), 0)["address"])).alias("sender"),
        F.when(~F.col("parse_error"), X.recipients_col()).alias("recipients"),
        F.regexp_replace(X.first_value(F.col("_h"), "message-id"), r"^\s+|\s+$", "").alias("message_id"),
        X.sent_col()["sent_at"].alias("sent_at"),
    )


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's output to ``root/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def run_available(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now in micro-batches, then stop; a later run resumes
    from the checkpoint and only sees new files."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
