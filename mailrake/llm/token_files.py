"""Token ids on disk: frequency ranks in byte-aligned variable-length coding.

Ids are replaced by their rank in the corpus, so frequent tokens get small numbers. A number takes
one to four bytes; its length code, two bits, goes to a separate stream of control bytes, four
codes in each. Without flags inside the data, numpy decodes a whole document with one table lookup.

A data set is a folder of three Parquet tables:

* ``documents``: rows in shards, runs of documents in ascending order of id; ``shard`` numbers them in order,
  ``start`` counts the ids before the document in its shard; ``control`` and ``data`` hold its own.
* ``ranks``: token ``id`` by ``rank``, with its ``count`` in the corpus.
* ``shards``: ids in each shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrake.llm.ranges import with_range
from mailrake.llm.tokens import ID, text_encoder
from mailrake.session import scratch_path

# Bytes taken by each of the four numbers that a control byte describes.
LENGTHS = np.array([[1 + (byte >> shift & 3) for shift in (0, 2, 4, 6)] for byte in range(256)], np.uint8)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype(ID)
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = extra
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.astype(np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`encode_numbers` coded."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view(ID).reshape(-1)


def count_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(np.frombuffer(b"".join(batch["ids"]), ID), minlength=len(total))
        counts[: len(total)] += total
        total = counts
    found = np.flatnonzero(total)
    yield pd.DataFrame({"id": found, "count": total[found]})


def write_token_files(docs: DataFrame, path: str, end_id: int = 0, tokenizer_dir: str | None = None) -> None:
    """Write the ids of each text, ``end_id`` behind them, as a data set in the new folder ``path``.

    Texts are encoded once; their ids are kept in the shared scratch folder while ranks are counted.
    NULL and empty texts have only ``end_id``. Rows that repeat an id follow each other. An empty
    table gives an empty data set.
    """
    spark = docs.sparkSession
    encode = text_encoder(spark, tokenizer_dir, end_id)
    kept = scratch_path(spark, "ids")

    @F.pandas_udf("binary")
    def text_ids(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encode(texts)), dtype=object)

    docs.select("doc_id", text_ids("text").alias("ids")).write.option("compression", "zstd").parquet(kept)
    ids = with_range(spark.read.parquet(kept), "doc_id", "shard")  # by the ids of documents alone
    counted = ids.select("ids").mapInPandas(count_ids, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    by_count = Window.orderBy(F.desc("count"), "id")  # one row per entry of the vocabulary
    counted.select("id", "count", (F.row_number().over(by_count) - 1).alias("rank")).write.parquet(f"{path}/ranks")
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()
    rank_of = np.zeros(int(ranks["id"].max()) + 1 if len(ranks) else 0, ID)
    rank_of[ranks["id"]] = ranks["rank"]
    shared = spark.sparkContext.broadcast(rank_of)

    @F.pandas_udf("n long, control binary, data binary")
    def code(ids: pd.Series) -> pd.DataFrame:
        numbers = [np.frombuffer(x, ID) for x in ids]
        coded = [encode_numbers(shared.value[x]) for x in numbers]
        return pd.DataFrame({"n": [len(x) for x in numbers], "control": [c for c, _ in coded], "data": [d for _, d in coded]})

    coded = ids.select("doc_id", F.col("shard").cast("int").alias("shard"), code("ids").alias("coded")).select("doc_id", "shard", "coded.*")
    before = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = coded.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered.write.option("compression", "zstd").parquet(f"{path}/documents")
    sizes = spark.read.parquet(f"{path}/documents").groupBy("shard").agg(F.sum("n").alias("n"))
    sizes.write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (4 bytes each) of a data set."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()
    shared = spark.sparkContext.broadcast(ranks["id"].to_numpy(ID))

    @F.pandas_udf("binary")
    def decode(control: pd.Series, data: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([shared.value[decode_numbers(*row)].tobytes() for row in zip(control, data, n)], dtype=object)

    by_shard = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = spark.read.parquet(f"{path}/shards").select("shard", F.coalesce(F.sum("n").over(by_shard), F.lit(0)).alias("before"))
    rows = spark.read.parquet(f"{path}/documents").join(shards, "shard")
    start = (F.col("before") + F.col("start")).alias("start")
    return rows.select("doc_id", start, F.col("n").alias("n_tokens"), decode("control", "data", "n").alias("ids"))
