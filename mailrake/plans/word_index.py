"""A word index of the archive: written once, it answers word and phrase searches without reading messages again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrake.functions.text import body_words
from mailrake.operators.messages import FIELDS, messages
from mailrake.session import scratch_path, table, zone_session

BUCKETS = 64


def _bucket(word: Column) -> Column:
    """The folder of a word. The number of folders is part of the format: a changed one needs a new index."""
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def gather_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of each row's ``words`` with its positions from 1."""
    for batch in batches:
        words = batch["words"].flatten().dictionary_encode()
        sizes = pc.list_value_length(batch["words"]).to_numpy()
        rows = np.repeat(np.arange(len(sizes)), sizes)
        positions = np.arange(1, len(rows) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = rows * len(words.dictionary) + words.indices.to_numpy()
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        lists = pa.ListArray.from_arrays(pa.array([*first, len(order)], pa.int32()), pa.array(positions[order], pa.int32()))
        at = pa.array(order[first])
        row = pa.array(rows[order[first]])
        columns = [words.dictionary.take(words.indices.take(at)), batch["message_key"].take(row), batch["field"].take(row), lists]
        yield pa.RecordBatch.from_arrays(columns, ["word", "message_key", "field", "positions"])


def word_positions(texts: DataFrame) -> DataFrame:
    """``word``, ``message_key``, ``field`` and ``positions`` of texts given as arrays of ``words``, without a shuffle or sort."""
    schema = "word string, message_key string, field string, positions array<int>"
    return texts.select("message_key", "field", "words").mapInArrow(gather_positions, schema)


def search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write where each word stands: ``word``, ``message_key``, ``field`` (subject or body) and its ``positions`` from 1.

    Words are dealt to folders and sorted within their files, so that a look-up opens one folder and skips most of it.
    Positions are gathered within each message's fields, without another shuffle or sort; a frequent word's
    rows are split over several tasks and files.
    """
    s = zone_session(spark)
    out = out_dir.rstrip("/") if out_dir else scratch_path(s, "word-index")
    mail = table(s, tables_dir, "mail_messages", parallel=True).select("file", "message")
    msgs = messages(mail, ["subject"], values={"body_words": body_words(FIELDS["body"]())})
    fields = F.create_map(F.lit("subject"), body_words(F.col("subject")), F.lit("body"), F.col("body_words"))
    postings = word_positions(msgs.select("message_key", F.explode(fields).alias("field", "words")))
    dealt = postings.select("word", "message_key", "field", "positions", _bucket(F.col("word")).alias("bucket")).hint("rebalance", "bucket")
    dealt.sortWithinPartitions("bucket", "word", "message_key").write.partitionBy("bucket").parquet(out)
    return s.read.parquet(out).drop("bucket")


def find_phrase(spark: SparkSession, index_dir: str, phrase: str) -> DataFrame:
    """``message_key``, ``field`` and ``position`` of each place where the words of ``phrase`` stand one after another.

    Reads the folders of these words only. A phrase without words is found nowhere.
    """
    query = spark.createDataFrame([(phrase,)], "phrase string").select(body_words(F.col("phrase")).alias("words"))
    row = query.select("words", F.transform("words", _bucket).alias("buckets")).first()
    places = [(i, word) for i, word in enumerate(row["words"])]
    index = spark.read.parquet(index_dir).where(F.col("bucket").isin(row["buckets"]) & F.col("word").isin(row["words"]))
    offsets = F.filter(F.array(*[F.struct(F.lit(word).alias("word"), F.lit(i).alias("i")) for i, word in places]), lambda x: x["word"] == F.col("word")) if places else F.array().cast("array<struct<word:string,i:int>>")
    starts = F.flatten(F.transform(offsets, lambda x: F.transform("positions", lambda p: p - x["i"])))
    found = index.select("message_key", "field", F.explode(starts).alias("position")).groupBy("message_key", "field", "position").agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n") == len(places)).drop("n")
