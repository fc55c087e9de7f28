"""Ranked lexical search with K2-treaps.

All documents are ranked for each item of a stated set of queries, by a sum over the terms that they share:
rare terms weigh more, and repeats of a term count less and less, the less so the longer the document.

1. One pass over the texts keeps, for each document, its length and the counts of the items' terms.
2. Sums over all documents give the weights of terms and the average length.
3. Tasks lay documents and terms out as a grid, a block of documents at a time. A K2-treap halves the grid
   in both directions again and again, keeps only cells that hold something, and stores the largest impact in each.
4. An item follows the rows of its terms down the treap, all at once, for ranges of documents. The range with the
   highest possible score is split first; those that can't reach the best ``k`` are never opened.

Items are broadcast, at most ``ITEMS_AT_ONCE`` of them; more are searched in several turns.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailrake.session import materialize

ITEMS_AT_ONCE = 10_000
BLOCK_DOCUMENTS, BLOCK_ENTRIES = 1 << 14, 4_000_000
LEVELS_AT_ONCE = 3

# ASCII letters, lower-cased, digits and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def read_terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def count_terms(numbers: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each text, its length in terms, and which of the numbered terms it has how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = read_terms(text)
                known = np.fromiter(map(numbers.get, found, repeat(-1)), np.int32, len(found))
                rows.append((doc_id, len(found), *np.unique(known[known >= 0], return_counts=True)))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"])

    return count


def document_counts(entries: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each numbered term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch["terms"]:
                total[terms] += 1
        yield pd.DataFrame({"term": np.arange(n_terms), "n": total})

    rows = entries.select("terms").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n_terms, np.int64)
    counts[rows["term"]] = rows["n"]
    return counts


@dataclass
class Treap:
    """Cells by level, single entries first: their largest impacts, and where their quarters are in the level below.

    Cell 0 of each level is empty; a missing quarter points to it.
    """

    impacts: list[np.ndarray]
    quarters: list[np.ndarray]


def build_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, levels: int) -> Treap:
    """A treap over entries of a grid with ``2 ** levels`` rows and columns."""
    codes = np.zeros(len(rows), np.int64)
    for bit in range(levels):
        codes |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
    order = codes.argsort()
    codes, level = codes[order], impacts[order]
    treap = Treap([np.append(0, level)], [np.zeros((1, 4), np.int32)])
    for _ in range(levels):
        cells = codes >> 2
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        quarters = np.zeros((len(starts) + 1, 4), np.int32)
        quarters[np.repeat(np.arange(len(starts)), np.diff(starts, append=len(cells))) + 1, codes & 3] = np.arange(len(cells)) + 1
        codes, level = cells[starts], np.maximum.reduceat(level, starts)
        treap.impacts.append(np.append(0, level))
        treap.quarters.append(quarters)
    return treap


def best_columns(treap: Treap, rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> Iterator[tuple[int, int]]:
    """Columns and scores, of at least ``least``, among which are the ``k`` best for these rows."""
    top = len(treap.impacts) - 1
    ranges = [(-int(weights.sum() * treap.impacts[top][-1]), 0, top, np.ones(len(rows), np.int32))]
    best = [least] * k
    while ranges and -ranges[0][0] >= best[0]:
        _, start, level, cells = heapq.heappop(ranges)
        cells = cells[:, None]
        for _ in range(min(LEVELS_AT_ONCE, level)):
            quarter = 2 * (rows >> level - 1 & 1)
            halves = treap.quarters[level][cells[:, :, None], quarter[:, None, None] + np.arange(2)]
            cells, level = halves.reshape(len(rows), -1), level - 1
        scores = weights @ treap.impacts[level][cells]
        for i in np.flatnonzero(scores >= best[0]):
            score, column = int(scores[i]), start + (int(i) << level)
            if level:
                heapq.heappush(ranges, (-score, column, level, cells[:, i]))
            elif score >= best[0]:
                heapq.heapreplace(best, score)
                yield column, score


@dataclass
class Search:
    """Items as numbers of terms, with the weight of each term and sums over all documents."""

    items: list[np.ndarray]
    weights: np.ndarray
    order: np.ndarray  # rows of the grid by term: similar frequencies are neighbours
    documents: int
    length: int
    k: int
    block_documents: int
    block_entries: int

    def blocks(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches of rows for one treap each."""
        held, size = [], 0
        for batch in batches:
            sizes = batch["terms"].map(len).cumsum()
            while len(batch):
                fits = max(1, min(self.block_documents - sum(map(len, held)), int((sizes <= self.block_entries - size).sum())))
                held.append(batch[:fits])
                size += int(sizes.iloc[fits - 1])
                batch, sizes = batch[fits:], sizes[fits:] - sizes.iloc[fits - 1]
                if len(batch):
                    yield pd.concat(held)
                    held, size = [], 0
        if held:
            yield pd.concat(held)

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best documents of each item among those that a task sees."""
        best: list[list[tuple[int, int]]] = [[] for _ in self.items]
        for block in self.blocks(batches):
            block = block.sort_values("doc_id")
            ids = block["doc_id"].to_numpy()
            sizes = block["terms"].map(len).to_numpy()
            if not sizes.sum():
                continue
            columns = np.repeat(np.arange(len(block)), sizes)
            rows = self.order[np.concatenate(block["terms"].to_list())]
            counts = np.concatenate(block["counts"].to_list()).astype(np.int64)
            norms = 10 + 90 * block["length"].to_numpy() * self.documents // self.length
            impacts = 10**9 * counts // (1000 * counts + 8 * norms[columns])
            levels = max(len(self.order), len(block), 2).bit_length()
            treap = build_treap(rows, columns, impacts, levels)
            for found, terms in zip(best, self.items):
                least = found[0][0] if len(found) == self.k else 1
                for column, score in best_columns(treap, self.order[terms], self.weights[terms], self.k, least):
                    entry = score, -int(ids[column])
                    heapq.heappush(found, entry) if len(found) < self.k else heapq.heappushpop(found, entry)
        rows = [(item, -doc_id, score) for item, found in enumerate(best) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])


def search_items(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each task's best documents for each of at most some thousands of items."""
    spark = docs.sparkSession
    found = items.select("item_id", "texts").collect()
    texts = [[term for text in row["texts"] for term in read_terms(text)] for row in found]
    numbers = {term: i for i, term in enumerate(sorted({term for terms in texts for term in terms}))}
    shared = spark.sparkContext.broadcast(numbers)
    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    counted = docs.select("doc_id", "text").mapInPandas(lambda batches: count_terms(shared.value)(batches), schema)
    entries = materialize(counted.where("length > 0"), "term-counts")
    n, length = entries.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequencies = document_counts(entries, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)
    order = np.empty(len(numbers), np.int64)
    order[np.argsort(-frequencies, kind="stable")] = np.arange(len(numbers))
    rows = [np.array(sorted({numbers[term] for term in terms}), int) for terms in texts]
    search = spark.sparkContext.broadcast(Search(rows, weights, order, n, length, k, BLOCK_DOCUMENTS, BLOCK_ENTRIES))
    ranked = entries.where("doc_id is not null").mapInPandas(lambda batches: search.value(batches), "item int, doc_id long, score long")
    ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(found)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII; A to Z are lower-cased. Only
    documents with a score above 0 are listed; equal scores go by ``doc_id``. Rows of ``items`` that share an id are
    one item with the terms of all their texts; items without terms find nothing. NULL and empty texts have no terms.
    Documents with a NULL id count in the statistics but aren't listed. Repeated rows are ranked one by one. Other
    columns are ignored. Without documents or items the result is empty.
    """
    texts = materialize(items.groupBy("item_id").agg(F.collect_set("text").alias("texts")), "items")
    turns = max(1, -(-texts.count() // ITEMS_AT_ONCE))
    turn = F.pmod(F.xxhash64("item_id"), F.lit(turns))
    found = reduce(DataFrame.union, [search_items(docs, texts.where(turn == i), k) for i in range(turns)])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
