"""Drop lines that many documents share.

Navigation bars, legal notices and other boilerplate repeat from document to document. Every
line is normalised (white space stripped at both ends, A to Z lower-cased) and hashed to 128
bits. A line long enough to matter that occurs in at least ``min_documents`` documents is kept
only in the document with the smallest id; all other documents lose each of its occurrences.

Only hashes and ids are shuffled while counting. A line held by a third of all documents is
reduced to one row per input partition before the shuffle, and when the doomed lines are looked
up Spark's skew join splits it. Texts are moved once, to be joined with the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.llm.text import WHITE, ascii_lower, indices, let


def text_lines(text: Column) -> Column:
    r"""A text cut at each ``\n``; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, position and hash (``h1``, ``h2``) of each line with ``min_chars`` or more characters."""
    lines = docs.select("doc_id", F.posexplode(text_lines(ascii_lower(F.col("text")))).alias("pos", "line"))
    keys = lines.select("doc_id", "pos", F.btrim("line", F.lit(WHITE)).alias("key")).where(F.length("key") >= min_chars)
    return keys.select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))


def dropped_positions(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """``doc_id`` and ``drop``, the positions (from 0) of the lines it loses; only documents that lose any."""
    lines = line_hashes(docs, min_chars)
    first, last = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    if min_documents == 2:
        shared = lines.groupBy("h1", "h2").agg(first, last).where("first < last")
    else:
        per_document = lines.select("h1", "h2", "doc_id").distinct()
        counted = per_document.groupBy("h1", "h2").agg(first, F.count("doc_id").alias("n"))
        shared = counted.where(F.col("n") >= min_documents)
    doomed = lines.join(shared.select("h1", "h2", "first"), ["h1", "h2"]).where("doc_id > first")
    return doomed.groupBy("doc_id").agg(F.collect_set("pos").alias("drop"))


def kept_text(text: Column, drop: Column) -> Column:
    """The text without the lines at the positions ``drop``."""

    def rest(lines: Column) -> Column:
        keep = F.array_except(indices(F.size(lines)), drop)
        return F.array_join(F.transform(keep, lambda p: F.get(lines, p)), "\n")

    return F.when(drop.isNull(), F.coalesce(text, F.lit(""))).otherwise(let(text_lines(text), rest))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    All other columns pass through, whatever their names; they come back as the struct ``doc``
    next to ``text``. NULL and empty texts become empty texts of one line. A row with a NULL id
    keeps its text. Rows that repeat a ``doc_id`` count as one document and lose the same
    positions. An empty table gives an empty table.
    """
    drops = dropped_positions(docs.select("doc_id", "text").where("doc_id is not null"), min_chars, min_documents)
    rows = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("doc"))
    joined = rows.join(drops.withColumnRenamed("doc_id", "key"), "key", "left")
    text, drop = F.col("doc.text"), F.col("drop")
    return joined.select(
        "doc",
        kept_text(text, drop).alias("text"),
        F.size(text_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )
