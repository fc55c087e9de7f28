"""Planted communities are found."""

import random
from collections import defaultdict

from mailrake.operators.communities import communities


def test_planted_communities(spark):
    choose = random.Random(2)
    planted = {f"p{i:03}": i % 6 for i in range(150)}
    names, edges = list(planted), []
    for a in names:
        mates = [b for b in names if planted[b] == planted[a] and b != a]
        edges += [(a, b, 2) for b in choose.sample(mates, 6)] + [(a, choose.choice(names), 1)]
    edges += [("p000", b, 1) for b in names]  # a busy sender
    edges += [("x", "y", 5)]
    found = {r["id"]: r["community"] for r in communities(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    assert found.keys() == {*planted, "x", "y"}
    members = defaultdict(set)
    for name, community in found.items():
        members[community].add(name)
    assert all(community == min(names) for community, names in members.items())
    assert members["x"] == {"x", "y"}
    right = sum(max(sum(planted.get(n) == k for n in names) for k in range(6)) for names in members.values() if "x" not in names)
    assert right >= 145 and len(members) <= 9
    assert communities(spark.createDataFrame([], "src string, dst string, weight long")).count() == 0
