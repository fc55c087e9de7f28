"""Order-sensitive fingerprints and source mixing against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mailrake.llm.fingerprints import compare_with_edited, likeness, signature
from mailrake.llm.mixing import mix_sources, source_targets
from tests.llm.conftest import by_id


def test_edited_texts(docs, cluttered):
    rows = by_id(compare_with_edited(cluttered(docs)))
    texts = [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").orderBy("doc_id").collect()]
    assert len(rows) == len(texts)
    prints = {}
    for i, (doc_id, text) in enumerate(texts):
        row, other = rows[doc_id], texts[(i + 1) % len(texts)][1]
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert (row["near_edited"] == 1) or edited != text
        assert 0 <= row["near_next"] <= 1


def near(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string").select(signature(F.col("a")).alias("a"), signature(F.col("b")).alias("b"))
    return df.select(likeness(F.col("a"), F.col("b"))).first()[0]


def test_likeness_follows_edits_order_and_repeats(spark):
    text = [f"w{i * 7919 % 1009}" for i in range(600)]
    few = [*text[:200], "new", *text[203:]]
    half = [*text[:300], *(f"v{i}" for i in range(300))]
    swapped = [*text[300:], *text[:300]]
    own, some, much, order = (near(spark, " ".join(text), " ".join(x)) for x in (text, few, half, swapped))
    assert own == 1 and some > 0.9
    assert 0.1 < much < 0.5
    assert 0.3 < order < 0.75
    assert near(spark, "a b " * 50, "a b " * 100) < 0.8
    assert near(spark, "one", "one") == 1 and near(spark, "one", "two") == 0


def filled(sizes, weights, budget):
    """Targets by handing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, dict(weight)
    while free:
        rest = (budget - sum(target.values())) / sum(free.values())
        over = [s for s in free if free[s] * rest >= 3 * sizes[s]]
        for s in over or list(free):
            target[s] = 3 * sizes[s] if over else free[s] * rest
            del free[s]
    return target


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 10, None: 500, "": 5}, {"x": 7}, {"a": 0, "b": 3}, {f"s{i}": 10 * i**3 for i in range(9)}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    want = filled(sizes, (1, 2, 3), sum(sizes.values()))
    assert {r["source"]: r["target"] for r in source_targets(df).collect()} == pytest.approx(want)


def test_mix(docs, cluttered):
    rows = by_id(mix_sources(cluttered(docs)))
    found = {r["doc_id"]: (r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))) for r in docs.collect()}
    assert rows.keys() == found.keys()
    size, taken, longest = Counter(), Counter(), defaultdict(int)
    for doc_id, (source, n) in found.items():
        assert rows[doc_id]["size"] == n
        assert rows[doc_id]["taken"] in (0, n, 2 * n, 3 * n)
        size[source] += n
        taken[source] += rows[doc_id]["taken"]
        longest[source] = max(longest[source], n)
    want = filled(size, (1, 2, 3), sum(size.values()))
    for doc_id, (source, _) in found.items():
        assert rows[doc_id]["source_size"] == size[source]
        assert rows[doc_id]["target"] == pytest.approx(want[source])
    for source in want:
        assert abs(taken[source] - want[source]) <= longest[source] / 2 + max(longest.values())
    again = by_id(mix_sources(docs.repartition(5)))
    assert {k: r["taken"] for k, r in again.items()} == {k: r["taken"] for k, r in rows.items()}
