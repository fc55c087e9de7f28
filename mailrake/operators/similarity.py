"""Near-duplicate detection with MinHash and banded locality-sensitive hashing.

A text's shingles are its runs of ``k`` consecutive words (a text of 1 to k-1 words has
its whole word sequence as one shingle), kept as 64-bit hashes. Identical shingle sets are
collapsed first, so exact copies never blow up the candidate search: their pairs are
produced directly, with similarity 1. For the distinct sets, ``bands * rows`` MinHash
values are computed inside each row (no shuffle), each band is hashed, and sets sharing a
band hash become candidates. Candidates are then scored with their exact Jaccard index.

With ``rows=4`` and ``bands=12`` (48 hash functions) a pair of similarity 0.8 becomes a
candidate with probability ``1 - (1 - 0.8^4)^12 > 0.998``, and one of similarity 0.7 with
about 0.96; candidates are always scored exactly, so extra candidates cost time, not
correctness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.functions.text import body_words
from mailrake.operators.filters import keep_rows
from mailrake.session import materialize


def shingle_hashes(words: Column, k: int = 5) -> Column:
    """Distinct 64-bit hashes of the ``k``-word shingles of a word array."""
    n = F.size(words)
    runs = F.arrays_zip(*[F.slice(words, i + 1, F.greatest(n - F.lit(k - 1), F.lit(0))) for i in range(k)])
    hashes = F.transform(runs, lambda run: F.xxhash64(run))
    whole = F.array(F.xxhash64(words))
    return F.array_distinct(F.when(n >= k, hashes).when(n > 0, whole).otherwise(F.array().cast("array<bigint>")))


def minhash_bands(sets: DataFrame, n_bands: int, rows: int) -> DataFrame:
    """``(cls, band, bh)``: the hash of each band of ``rows`` MinHash values of each set.

    The signature is a grouped aggregation over the exploded set (one ``min`` per hash
    function), which runs as generated code and combines map-side, instead of a lambda per
    hash function over each array.
    """
    exploded = sets.select("cls", F.explode("sh").alias("h"))
    mins = [F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(n_bands * rows)]
    sig = exploded.groupBy("cls").agg(*mins)
    bands = F.array(*[F.xxhash64(*[F.col(f"m{b * rows + j}") for j in range(rows)]) for b in range(n_bands)])
    return sig.select("cls", F.posexplode(bands).alias("band", "bh"))


def near_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.7,
    k: int = 5,
    bands: int = 12,
    rows: int = 4,
) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b`` of documents whose shingle sets have Jaccard index at
    least ``threshold``, with that index as ``jaccard``. Documents without words are left out.

    Shingle sets are computed once and written to the shared checkpoint folder, since the
    candidate search, the scoring and the expansion to documents all read them.
    """
    words = docs.select(F.col(id_col).alias("id"), body_words(F.col(text_col)).alias("words"))
    sets = keep_rows(words.select("id", shingle_hashes(F.col("words"), k).alias("sh")), F.size("sh") > 0)
    sets = sets.withColumn("cls", F.sha2(F.concat_ws(",", F.sort_array("sh").cast("array<string>")), 256))
    sets = materialize(sets, "shingles")
    members = sets.select("cls", "id")
    classes = materialize(sets.groupBy("cls").agg(F.first("sh").alias("sh")), "classes")

    bucketed = minhash_bands(classes, bands, rows)
    left = bucketed.withColumnRenamed("cls", "c1")
    right = bucketed.withColumnRenamed("cls", "c2")
    cand = left.join(right, ["band", "bh"]).filter(F.col("c1") < F.col("c2")).select("c1", "c2").distinct()

    s1 = classes.select(F.col("cls").alias("c1"), F.col("sh").alias("s1"))
    s2 = classes.select(F.col("cls").alias("c2"), F.col("sh").alias("s2"))
    inter = F.size(F.array_intersect("s1", "s2"))
    scored = cand.join(s1, "c1").join(s2, "c2").select(
        "c1", "c2", (inter / (F.size("s1") + F.size("s2") - inter)).alias("jaccard")
    ).filter(F.col("jaccard") >= threshold)

    m1 = members.select(F.col("cls").alias("c1"), F.col("id").alias("i1"))
    m2 = members.select(F.col("cls").alias("c2"), F.col("id").alias("i2"))
    across = scored.join(m1, "c1").join(m2, "c2").select("i1", "i2", "jaccard")
    within = m1.join(m2, F.col("c1") == F.col("c2")).filter(F.col("i1") < F.col("i2")).select(
        "i1", "i2", F.lit(1.0).alias("jaccard")
    )
    pairs = across.union(within).filter(F.col("i1") != F.col("i2"))
    return pairs.select(
        F.least("i1", "i2").alias("a"), F.greatest("i1", "i2").alias("b"), "jaccard"
    ).dropDuplicates(["a", "b"])
