"""Exact Jaccard similarity join on word shingles with a token-group matrix.

Two documents are linked when the sets of their word runs (shingles) overlap by at least ``percent``
of their union. The join finds every link between different sets without comparing all pairs, also
inside groups of thousands of near copies:

1. Documents with equal sets form a class, and one of them stands for it.
2. Shingles are put into one global order, rare ones first. Linked sets must share a shingle among the
   first few of each, its prefix, so only prefixes are compared. How common a shingle is comes from
   counts of all shingles in a fixed number of cells; collisions cost time, never a link. Of twice as many first
   shingles, linked sets must share more than half a prefix; sets in which fewer occur again are done with.
3. Classes that share a prefix shingle are compared with the most central of them only. Those that it
   links are a group of similar documents.
4. The token-group matrix has a row for each prefix shingle of each group, the union over its members,
   with their smallest and largest sizes. A class's rows bound its overlap with any member of another
   group; only groups that can reach the threshold are opened and compared member by member.
5. Links found in step 4 join groups to components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mailrake.llm.components import connected_components
from mailrake.session import Scratch, materialize

CELLS = 1 << 17
ID_BITS = 1 << 24
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``k`` words; fewer words are one run, none give an empty set."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: ASCII letters and white space only
    if not found:
        return np.zeros(0, np.int64)
    hashed = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    k = min(k, len(found))
    n = len(found) - k + 1
    runs = hashed[:n]
    for i in range(1, k):
        runs = (runs ^ runs >> np.uint64(31)) * MULTIPLIER + hashed[i : i + n]
    return np.unique(runs.view(np.int64))


def cell_counts(docs: DataFrame, k: int) -> np.ndarray:
    """How many shingles of all documents fall into each cell."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, shingle_set(text, k) & (CELLS - 1), 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"cell": found, "n": total[found]})

    rows = docs.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[rows["cell"]] = rows["n"]
    return counts


def shingle_sets(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc_id``, ``set_id`` (digest), ``n`` (size), ``prefix``, ``next`` (as many shingles, less one) and ``common`` (count of its rarest shingle's cell)."""
    counts = docs.sparkSession.sparkContext.broadcast(cell_counts(docs, k))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, k)
                cells = counts.value[found & (CELLS - 1)]
                size = len(found) * (100 - percent) // 100 + 1
                first = np.lexsort((found, cells))[: 2 * size - 1]
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, digest, len(found), found[first[:size]], found[first[size:]], cells[first[0]] if len(found) else 0))
            yield pd.DataFrame(rows, columns=["doc_id", "set_id", "n", "prefix", "next", "common"])

    return docs.select("doc_id", "text").mapInPandas(prefixes, "doc_id long, set_id binary, n int, prefix array<long>, next array<long>, common long")


def may_link(n: Column, before: Column, other_n: Column, other_before: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough if so many shingles of each come before the first shared one."""
    most = F.least(n - before, other_n - other_before)
    return most * (100 + percent) >= (n + other_n) * percent


def probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``doc_id`` is not in ``ids``, by a broadcast bitmap of hashed ids.

    No wanted row is lost. Texts and prefixes that a join would discard are so not shuffled for it.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    word, bit = F.floor(cell / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 64).cast("int"))
    bitmap = F.broadcast(ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")))  # at most ID_BITS / 64 rows
    placed = docs.select("*", word.alias("word"), bit.alias("bit"))
    return placed.join(bitmap, "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(*docs.columns)


def promising_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Distinct ``pairs`` (``a`` < ``b``) without those whose prefixes share too little for their sets to be similar.

    Up to the end of the prefix that ends first, all that two sets share is in both prefixes. The rest of
    that prefix's set is the most that they can share beyond it.
    """
    known = classes.select("id", "n", "prefix")
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = ordered.join(known.toDF("a", "n", "x"), "a").join(known.toDF("b", "m", "y"), "b")
    rest = F.greatest(F.col("n") - F.size("x"), F.col("m") - F.size("y"))
    most = F.size(F.array_intersect("x", "y")) + rest
    return both.where(most * (100 + percent) >= (F.col("n") + F.col("m")) * percent).select("a", "b")


def may_have_links(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` without most of those whose first shingles rarely occur in other sets.

    Let x and y be linked, and the first shingles of x end no later than those of y. All but a few of them, one less
    than a prefix of x, are in y, and so among its first ones. That leaves a prefix of x, which is least for the smallest
    set that can be linked with y. A shingle that one set alone has is counted for it right where shingles are summed.
    """
    tokens = sets.select("doc_id", F.explode(F.concat("prefix", "next")).alias("token"))
    owners = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets"), F.min("doc_id").alias("doc_id")).where("sets = 1")
    own = owners.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    sizes = sets.select("doc_id", "n", (F.size("prefix") + F.size("next")).alias("first"))
    shared = F.col("first") - F.coalesce("own", F.lit(0))
    smallest = F.ceil(F.col("n") * percent / 100 - 1e-6)
    linkable = sizes.join(own, "doc_id", "left").where(shared > F.floor(smallest * (100 - percent) / 100 + 1e-6))
    return probably_in(sets, linkable.select("doc_id")).drop("next")


def similar_pairs(pairs: DataFrame, docs: DataFrame, k: int, percent: int, scratch: Scratch) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets are similar enough."""
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # Not a semi join: a large one is moved ahead of the bitmap, and all texts are shuffled for it.
    texts = probably_in(docs.select("doc_id", "text"), needed).join(needed, "doc_id").dropDuplicates(["doc_id"])

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, k) for text in texts], dtype=object)

    sets = scratch.table(texts.select("doc_id", shingles("text").alias("set")), "sets")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    counted = both.select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), F.size(F.array_intersect("x", "y")).alias("shared"))
    return counted.where(100 * F.col("shared") >= percent * (F.col("n") + F.col("m") - F.col("shared"))).select("a", "b")


def join_classes(classes: DataFrame, docs: DataFrame, k: int, percent: int, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` of the ``classes`` that are similar to others."""
    entries = classes.select("id", "n", "common", F.posexplode("prefix").alias("before", "token"))
    repeated = entries.groupBy("token").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1").select("token")
    entries = scratch.table(entries.join(repeated, "token", "left_semi"), "shared-tokens")
    centre = F.max(F.struct("common", -F.col("id"), "id", "n", "before")).alias("centre")
    shared = entries.join(entries.groupBy("token").agg(centre), "token")

    near = may_link(F.col("n"), F.col("before"), F.col("centre.n"), F.col("centre.before"), percent)
    spokes = shared.where(near & (F.col("id") != F.col("centre.id"))).select(F.col("id").alias("a"), F.col("centre.id").alias("b"))
    compared = scratch.table(promising_pairs(spokes, classes, percent), "central-pairs")
    groups = connected_components(similar_pairs(compared, docs, k, percent, scratch)).toDF("id", "group")
    grouped = entries.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    members = scratch.table(grouped, "members")
    scratch.remove(entries)
    matrix = members.groupBy("token", "group").agg(F.min("before").alias("least_before"), F.min("n").alias("least"), F.max("n").alias("most"))
    several = matrix.groupBy("token").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1").select("token")
    matrix = scratch.table(matrix.join(several, "token", "left_semi"), "matrix")

    # The largest overlap that any size in the group allows, against the smallest union.
    most = F.least(F.col("n") - F.col("before"), F.col("most") - F.col("least_before"))
    reachable = most * (100 + percent) >= (F.col("n") + F.greatest("least", most)) * percent
    queries = members.withColumnRenamed("group", "own").join(matrix, "token").where((F.col("own") < F.col("group")) & reachable)
    opened = queries.select("token", "group", F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("before").alias("a_before"))
    pairs = opened.join(members, ["token", "group"]).where(may_link(F.col("a_n"), F.col("a_before"), F.col("n"), F.col("before"), percent))
    pairs = promising_pairs(pairs.select("a", F.col("id").alias("b")), classes, percent)
    pairs = scratch.table(pairs.join(compared, ["a", "b"], "left_anti"), "opened-pairs")
    scratch.remove(members, matrix, compared)
    found = similar_pairs(pairs, docs, k, percent, scratch)

    labelled = found.join(groups.toDF("a", "x"), "a", "left").join(groups.toDF("b", "y"), "b", "left")
    joined = connected_components(labelled.select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b"))).toDF("group", "component")
    grouped = groups.join(joined, "group", "left").select("id", F.coalesce("component", "group").alias("component"))
    return grouped.union(joined.join(groups, joined["group"] == groups["id"], "left_anti"))  # groups of one


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Words are compared with A to Z lower-cased. NULL texts and texts without words have no shingles and
    no links. Rows that repeat an id with the same text get the same result; a NULL id is linked with
    nothing. Other columns are ignored. An empty table gives an empty table.
    """
    with Scratch(docs.sparkSession) as scratch:
        return materialize(label_documents(docs.select("doc_id", "text"), k, percent, scratch), "similar-documents")


def label_documents(docs: DataFrame, k: int, percent: int, scratch: Scratch) -> DataFrame:
    """The work of :func:`similar_documents`. Only sets that may have links are collapsed to classes and joined."""
    whole = scratch.table(shingle_sets(docs, k, percent), "shingle-sets")
    linkable = scratch.table(may_have_links(whole.where("n > 0 and doc_id is not null"), percent), "linkable-sets")
    sets = scratch.table(whole.select("doc_id", "set_id", "n"), "sets")
    scratch.remove(whole)
    row = F.min_by(F.struct("n", "prefix", "common"), "doc_id").alias("row")
    classes = linkable.groupBy("set_id").agg(F.min("doc_id").alias("id"), row).select("set_id", "id", "row.*")
    classes = scratch.table(classes, "classes")
    scratch.remove(linkable)
    joined = join_classes(classes, docs, k, percent, scratch)
    labels = classes.select("set_id", "id").join(joined, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    found = sets.where("n > 0 and doc_id is not null").join(labels, "set_id", "left")
    linked = found.select("doc_id", "n", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = sets.where("n = 0 or doc_id is null").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.union(alone).select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")
