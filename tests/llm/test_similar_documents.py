"""The similarity join and its components against brute force."""

import random
import re

import pytest

from mailrake.llm.components import connected_components
from mailrake.llm.similar_documents import similar_documents
from tests.llm.conftest import by_id
from tests.llm.test_native_operators import LOWER


def brute_force(texts, k, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[j : j + k]) for j in range(max(len(words) - k + 1, min(len(words), 1)))}
    holders, root = {}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(texts):
        near = {j for s in sets[i] for j in holders.get(s, ())}
        for j in near:
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_components(docs, cluttered, k, percent):
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    out = {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(similar_documents(cluttered(docs), k, percent)).items()}
    assert out == brute_force(texts, k, percent)


def test_large_group_of_near_copies_and_chains(spark):
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(5000)}"
    original = [word() for _ in range(120)]
    texts = {i: " ".join(original) for i in range(20)}
    for i in range(20, 320):
        copy = original.copy()
        for _ in range(draw.randrange(7)):
            copy[draw.randrange(len(copy))] = word()
        texts[i] = " ".join(copy[: 120 - draw.randrange(4)])
    step = [word() for _ in range(150)]
    for i in range(400, 460):  # each differs from the one before by a few words at its ends
        step = [*step[2:], word(), word()]
        texts[i] = " ".join(step)
    passage = " ".join(word() for _ in range(50))
    texts |= {i: f"{passage} {' '.join(word() for _ in range(draw.randrange(1, 60)))}" for i in range(500, 650)}
    out = by_id(similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 90))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in out.items()} == brute_force(texts, 3, 90)


def test_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001), (5000, 1000)]
    out = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in out.collect()} == {i: 0 for i in range(301)} | {i: 1000 for i in (1000, 1001, 5000)}
