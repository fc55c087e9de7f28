"""Graph and similarity operators against brute-force versions on small built graphs."""

import random

import numpy as np

from mailrake.operators.graph import connected_components, pagerank, tree_depth
from mailrake.operators import similarity
from mailrake.operators.similarity import near_duplicates
from mailrake.session import materialize


def brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges += chain + [("n000", "n000")]
    nodes += [f"c{i:03d}" for i in range(41)] + ["lonely"]
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "id string")
    got = {r.id: r.component for r in connected_components(e, n).collect()}
    assert got == brute_components(edges, nodes)


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(5)
    nodes = list(range(30))
    edges = {}
    for _ in range(80):
        a, b = rnd.choice(nodes), rnd.choice(nodes)
        if a != b:
            edges[(a, b)] = edges.get((a, b), 0) + rnd.randint(1, 3)
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[b, a] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dang = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (contrib + dang / n)
    e = spark.createDataFrame([(str(a), str(b), float(w)) for (a, b), w in edges.items()], "src string, dst string, weight double")
    ids = spark.createDataFrame([(str(x),) for x in nodes], "id string")
    got = {r.id: r.rank for r in pagerank(e, ids).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in nodes:
        assert abs(got[str(i)] - r[i]) < 1e-8


def test_tree_depth_with_cycles(spark):
    parents = {"r": None, "a": "r", "b": "a", "c": "b", "d": "c", "e": "d", "x": "y", "y": "x", "z": "x", "s": None}
    for i in range(1, 40):
        parents[f"l{i}"] = f"l{i - 1}" if i > 1 else "s"
    df = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r.id: (r.depth, r.root) for r in tree_depth(df).collect()}

    def brute(v):
        seen, d = set(), 0
        while parents[v] is not None:
            if v in seen:
                return (None, None)
            seen.add(v)
            v, d = parents[v], d + 1
        return (d, v)

    assert got == {v: brute(v) for v in parents}


def shingles(text, k=5):
    import re

    words = re.findall(r"[^\W_]+", text.lower())
    if not words:
        return set()
    if len(words) < k:
        return {" ".join(words)}
    return {" ".join(words[i : i + k]) for i in range(len(words) - k + 1)}


def test_near_duplicates_against_all_pairs(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(60)]
    base = [" ".join(rnd.choice(vocab) for _ in range(80)) for _ in range(12)]
    docs = []
    for i, b in enumerate(base):
        docs.append((f"d{i:02d}", b))
        words = b.split()
        for j in range(3):
            w = list(words)
            for _ in range(j + 1):
                w[rnd.randrange(len(w))] = rnd.choice(vocab)
            docs.append((f"d{i:02d}v{j}", " ".join(w)))
    docs += [("copy1", base[0]), ("copy2", base[0]), ("empty", ""), ("short", "Just Three words")]
    docs += [("short2", "just three WORDS")]
    df = spark.createDataFrame(docs, "id string, body string")
    got = {(r.a, r.b): r.jaccard for r in near_duplicates(df, "id", "body").collect()}
    sets = {i: shingles(t) for i, t in docs}
    truth = {}
    ids = sorted(sets)
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = ids[x], ids[y]
            if sets[a] and sets[b]:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                truth[(a, b)] = j
    for pair, j in got.items():
        assert abs(truth[pair] - j) < 1e-12 and j >= 0.7
    must = [p for p, j in truth.items() if j >= 0.8]
    assert sum(p in got for p in must) >= 0.95 * len(must)
    assert ("short", "short2") in got and ("copy1", "copy2") in got


def test_near_duplicates_split_each_text_once(spark, monkeypatch):
    """Splitting a text into words is most of the work, so the first table written holds it once in its plan."""
    plans = []

    def written(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(similarity, "materialize", written)
    docs = spark.createDataFrame([("a", "one two three four five six"), ("b", "One two, three four five six"), ("c", "--")], "id string, body string")
    docs = docs.repartition(2)
    assert [tuple(row) for row in near_duplicates(docs, "id", "body").collect()] == [("a", "b", 1.0)]
    assert plans[0].count("regexp_extract_all") == 1
