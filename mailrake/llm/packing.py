"""Pack documents into as few token sequences of fixed capacity as possible.

Only the lengths matter for packing, and there are no more different lengths than tokens in a
sequence. So the plan is made on the driver from a histogram of lengths, however large the corpus:
for each length, longest first, the gap it leaves is looked up among the sums of one, two and three
lengths still available, and the combination is used as often as its lengths last. What finds no
exact complement goes to the sequence with the smallest sufficient gap. The plan says which places
the 1st, 2nd, ... piece of each length takes; pieces are numbered within their length in parallel
and joined to it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailrake.llm.tokens import ID, text_encoder
from mailrake.session import materialize

BUCKETS = 1024  # parts in which the pieces of one length are numbered
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
Place = tuple[int, int, int, int, int]


class Plan:
    """Places for pieces, given how many there are of each length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self.used = np.zeros(capacity + 1, np.int64)
        self.places: list[Place] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence and number of sequences

    def place(self, length: int, times: int, sequence: int, offset: int) -> None:
        """Put ``times`` pieces into as many sequences from ``sequence`` on."""
        first = int(self.used[length])
        self.places.append((length, first, first + times, sequence, offset))
        self.used[length] += times
        self.left[length] -= times

    def start(self, lengths: tuple[int, ...], times: int) -> None:
        """Begin ``times`` sequences that each hold pieces of ``lengths``."""
        offset = 0
        for length in lengths:
            self.place(length, times, self.sequences, offset)
            offset += length
        if offset < self.capacity:
            self.open.setdefault(self.capacity - offset, []).append((self.sequences, times))
        self.sequences += times

    def pair(self, total: int, most: int) -> tuple[int, ...]:
        """Two available lengths, none over ``most``, that add up to ``total``; the longest first."""
        long = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        short = total - long
        fits = (self.left[long] > 0) & (self.left[short] > (long == short))
        return (int(long[fits.argmax()]), int(short[fits.argmax()])) if fits.any() else ()

    def complement(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that add up to ``gap``."""
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap, gap):
            return found
        for longest in np.flatnonzero(self.left[1 : gap - 1])[::-1] + 1:
            if 3 * longest < gap:
                break
            if found := self.pair(gap - int(longest), int(longest)):
                return (int(longest), *found)
        return ()

    def fill_exactly(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                rest = self.complement(self.capacity - length) if length < self.capacity else ()
                lengths = (length, *rest)
                times = min(int(self.left[x]) // n for x, n in Counter(lengths).items())
                if sum(lengths) < self.capacity or not times:
                    break
                self.start(lengths, times)

    def fit_best(self) -> None:
        for length in range(self.capacity, 0, -1):
            while count := int(self.left[length]):
                gap = min((g for g in self.open if g >= length), default=0)
                if gap:
                    sequence, free = self.open[gap].pop()
                    times = min(free, count)
                    if times < free:
                        self.open[gap].append((sequence + times, free - times))
                    if not self.open[gap]:
                        del self.open[gap]
                    self.place(length, times, sequence, self.capacity - gap)
                    if gap > length:
                        self.open.setdefault(gap - length, []).append((sequence, times))
                else:
                    each = min(self.capacity // length, count)
                    self.start((length,) * each, count // each)


def plan_places(counts: dict[int, int], capacity: int) -> list[Place]:
    """Where pieces go: (length, first, last + 1, sequence, offset); piece ``first + i`` of that
    length goes to sequence ``sequence + i``."""
    plan = Plan(counts, capacity)
    plan.fill_exactly()
    plan.fit_best()
    return plan.places


def cut_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_dir: str | None) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids; of a longer document only the first may be shorter."""
    encode = text_encoder(docs.sparkSession, tokenizer_dir, end_id)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                n = len(ids) // ID.itemsize
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start * ID.itemsize : stop * ID.itemsize])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` there.

    NULL and empty texts are one piece of one id. Rows that repeat an id are packed one by one.
    Other columns are ignored. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_pieces(docs, capacity, end_id, tokenizer_dir), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    schema = "length long, first long, stop long, sequence long, offset long"
    places = F.broadcast(spark.createDataFrame(plan_places(counts, capacity), schema))  # bounded by ``capacity`` too
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = dealt.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = buckets.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "bucket"])
    numbered = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    placed = numbered.join(places, "length").where("rank >= first and rank < stop")
    sequence = (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence, "offset")
