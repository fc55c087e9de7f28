"""Streams that keep one row per key in Spark's state store.

The state store holds what a running aggregation knows of each key: every micro-batch changes only the keys that it
brings, old versions are compacted, and a restart goes on from the last complete batch. The store can be read as a
table at any time, so no history of batches is kept or read again. By default executors hold the state in
memory; for large archives set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.functions.headers import first_value, header_values
from mailrake.operators.extract import parse_error_col, sent_col, with_headers
from mailrake.operators.filters import keep_rows
from mailrake.session import zone_session
from mailrake.streaming.landing import delivery_records

# Text per micro-batch unless the caller chooses a number of files: landed files are small, and each batch has fixed costs.
DEFAULT_BYTES_PER_TRIGGER = 1 << 30


def keep_largest(stream: DataFrame, key: list[str], value: Column, checkpoint: str) -> DataFrame:
    """Process all that is available and return each ``key`` with its largest ``value`` so far.

    Rows that come again change nothing, and neither does their order.
    """
    spark = stream.sparkSession
    kept = stream.groupBy(*key).agg(F.max(value).alias("value"))
    query = kept.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":  # no file has landed yet
            raise
        return spark.createDataFrame([], kept.schema)
    return state.select("key.*", F.col("value.max").alias("value"))


def read_text_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of text files as a stream: ``path`` below the folder, ``arrived_at`` (last change), ``content``."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", DEFAULT_BYTES_PER_TRIGGER)
    texts = spark.readStream.option(*limit).text(landing, wholetext=True, recursiveFileLookup=True)
    folder = re.sub(r"^\w+:/*", "/", landing).rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.regexp_replace(path, rf"^.*?\Q{folder}\E/", "")
    return texts.select(below.alias("path"), F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value").alias("content"))


def track_replies(spark: SparkSession, landing: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Which messages of a landing folder of text dumps have been answered: ``message_key``, ``n_replies``, ``first_reply_at``.

    The state has a row per message and one per pair of a message and its reply, so either may land first, and a
    message with many replies is spread over the cluster. A message without a Message-ID goes by its file and record
    number. Replies are told by the ids in In-Reply-To; copies of one reply count once, by the earliest known date.
    A further run with the same ``out_dir`` takes only new files.
    """
    s = zone_session(spark)
    good = keep_rows(delivery_records(read_text_landing(s, landing, max_files_per_trigger)), F.col("ok"))
    parsed = keep_rows(with_headers(good), ~parse_error_col())
    message_id = F.regexp_replace(first_value(F.col("_h"), "message-id"), r"^\s+|\s+$", "")
    own = F.coalesce(message_id, F.concat_ws(":", "path", "record_no"))
    answered = F.regexp_extract_all(F.array_join(header_values(F.col("_h"), "in-reply-to"), " "), F.lit("<[^<>]*>"), 0)
    found = parsed.select(own.alias("own"), answered.alias("answered"), F.unix_micros(sent_col()["sent_at"]).alias("sent"))

    itself = F.struct(F.col("own").alias("message_key"), F.lit(None).cast("string").alias("reply"))
    replies = F.transform(F.array_remove(F.array_distinct("answered"), F.col("own")), lambda x: F.struct(x.alias("message_key"), F.col("own").alias("reply")))
    pairs = found.select("sent", F.inline(F.concat(F.array(itself), replies)))
    kept = keep_largest(pairs, ["message_key", "reply"], -F.col("sent"), f"{out_dir.rstrip('/')}/_checkpoint")
    first = F.max(F.when(F.col("reply").isNotNull(), F.col("value")))
    messages = kept.groupBy("message_key").agg(
        F.count("reply").alias("n_replies"), F.timestamp_micros(-first).alias("first_reply_at"), F.bool_or(F.col("reply").isNull()).alias("landed")
    )
    return messages.where("landed").drop("landed")
