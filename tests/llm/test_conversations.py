"""Conversation repair against trying out all edits."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from mailrake.llm import conversations
from mailrake.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
PATTERN = re.compile("(s?(ua)+)?")


def all_repairs(turns):
    """Cost, audit and repaired turns of every way to edit ``turns`` (role, text, fault) with at most one insert in a row: two cost more than deleting all."""
    inserts = [list(x) for n in range(2) for x in itertools.product([("I", 5, ("user", "")), ("I", 5, ("assistant", ""))], repeat=n)]
    choices = [inserts]
    for role, text, fault in turns:
        options = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            more = 5 if fault == "truncated" else 0
            options += [("K", more, (role, text)), ("R", 1 + more, ("user", text)), ("R", 1 + more, ("assistant", text))]
        choices += [[[x] for x in options], inserts]
    for chosen in itertools.product(*choices):
        edits = [edit for group in chosen for edit in group]
        kept = [turn for _, _, turn in edits if turn]
        if PATTERN.fullmatch("".join(role[0] for role, _ in kept)):
            yield sum(cost for _, cost, _ in edits), "".join(initial for initial, _, _ in edits), kept


def expected(rows):
    """The report on one conversation, from (turn, role, text) in order."""
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    turns, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, kept = min(all_repairs(turns))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    faults = [fault for _, _, fault in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def made_up():
    """Short conversations made up for the tests, with all kinds of faults, ties and repeated rows."""
    choose = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Well.", "Yes!", "No?", "So it", " ", "", None, "é.\t"]
    found = {}
    for conv_id in range(120):
        numbers = sorted(choose.sample(range(9), choose.randint(0, 3)))
        found[conv_id] = [(n, choose.choice(roles), choose.choice(texts)) for n in numbers]
        if choose.random() < 0.2:
            found[conv_id].insert(0, (None, "user", "First."))
    return found


def test_against_all_edits(spark, made_up):
    rows = [(conv_id, *turn) for conv_id, turns in made_up.items() for turn in turns]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv_id, "x") for conv_id in made_up], "conv_id long, turn string")
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"key": F.lit(1), "code": F.lit("x"), "position": F.lit(0)})
    found = {row["conv_id"]: row.asDict() for row in repair_conversations(turns, ids).collect()}
    assert found.keys() == made_up.keys()
    for conv_id, turns in made_up.items():
        assert found[conv_id] == {"conv_id": conv_id, **expected(turns)}, turns


def dynamic_programme(codes):
    """Cheapest cost and least initials by a table over all turns and places."""
    table = {0: (0, "")}
    for code in [*codes, None]:
        for _ in range(3):
            for place, (cost, initials) in list(table.items()):
                after = conversations.AFTER[place]
                table[after] = min(table.get(after, (10**9, "")), (cost + 5, initials + "I"))
        if code is None:
            return min(table[place] for place in (0, 3) if place in table)
        new = {}
        for place, (cost, initials) in table.items():
            for initial, more, after in conversations.edits(code, place):
                new[after] = min(new.get(after, (10**9, "")), (cost + more, initials + initial))
        table = new


def test_long_conversations_in_parts(spark, monkeypatch):
    choose = random.Random(3)
    rows, codes = [], {}
    for conv_id, n in enumerate([1, 300, 700, 257, 256, 900]):
        kinds = [choose.choice(["u", "a", "u", "a", "s", "U", "A", "?"]) for _ in range(n)]
        codes[conv_id] = "".join(kinds)
        for i, kind in enumerate(kinds):
            role = {"u": "user", "a": "assistant", "s": "system", "?": "tool"}[kind.lower()]
            rows.append((conv_id, i, role, f"turn {i}" + ("" if kind.isupper() else ".")))
    found = {row["conv_id"]: (row["cost"], row["audit"]) for row in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert found == {conv_id: dynamic_programme(x) for conv_id, x in codes.items()}


def test_search_of_one_part():
    assert cheapest_edits("suaua", 0, 3) == (0, "KKKKK")
    assert cheapest_edits("uu", 0, 3) == (1, "KR")
    assert cheapest_edits("x", 0, 0) == (2, "D")
    assert cheapest_edits("ua", 0, 1) is None


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).collect() == []
    no_id = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."), (7, None, None, None)], SCHEMA)
    found = {row["conv_id"]: (row["audit"], row["gaps"]) for row in repair_conversations(no_id).collect()}
    assert found == {None: ("KK", 0), 7: ("D", 0)}
