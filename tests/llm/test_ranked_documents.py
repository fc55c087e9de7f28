"""Ranked search against scoring every document in plain Python."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailrake.llm import ranked_documents
from mailrake.llm.ranked_documents import search
from mailrake.session import table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def all_scores(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, found) for doc_id, found in counts if found]
    n, length = len(counts), sum(found.total() for _, found in counts)
    df = Counter(term for _, found in counts for term in found)
    for item_id, text in items:
        scores = []
        for doc_id, found in counts:
            m = 10 + 90 * found.total() * n // length
            shared = set(terms(text)) & found.keys()
            w = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) for term in shared}
            score = sum(w[term] * (10**9 * found[term] // (1000 * found[term] + 8 * m)) for term in shared)
            if score > 0:
                scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("small_blocks", [False, True])
def test_against_all_scores(spark, data_root, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(ranked_documents, "BLOCK_DOCUMENTS", 37)
        monkeypatch.setattr(ranked_documents, "BLOCK_ENTRIES", 500)
        monkeypatch.setattr(ranked_documents, "ITEMS_AT_ONCE", 15)
    docs, items = (table(spark, f"{data_root}/odd", name) for name in ("documents", "benchmark"))
    expected = set(all_scores(docs.select("doc_id", "text").collect(), items.select("item_id", "text").dropna().distinct().collect(), 10))
    found = [tuple(row) for row in search(docs.repartition(3), items).collect()]
    assert set(found) == expected and len(found) == len(expected) > 100


def test_odd_texts(spark, odd_docs, no_docs, cluttered):
    texts = ["shared LINE of text", "license word", None, "", "日本語の文章 zzz", "the quick w7 \x1c"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = odd_docs.union(odd_docs.where("doc_id > 15").withColumn("doc_id", F.col("doc_id") + 1000))
    expected = set(all_scores(docs.select("doc_id", "text").collect(), [(i, t) for i, t in enumerate(texts)], 3))
    assert {tuple(row) for row in search(cluttered(docs), items.withColumn("rank", F.lit(1)), k=3).collect()} == expected
    assert search(no_docs, items).count() == 0
    assert search(odd_docs, items.limit(0)).count() == 0
    no_id = odd_docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert search(no_id, items).count() == 0
