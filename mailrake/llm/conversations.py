"""Conversation repair: the cheapest edits that make each conversation well formed.

A repaired conversation has the roles ``(s?(ua)+)?``: maybe a system turn first, then user and assistant in
turn. Turns may be kept (free), given the other role (1), deleted (2), or inserted without text (5). Blank
turns and repeats must go; a turn that breaks off costs 5 more if it stays.

Choosing the edits takes only a code of one character and a key of 8 bytes per turn. Turns are sorted over
the cluster, so that even one huge conversation is spread over many tasks, and cut into parts of at most
``PART`` turns. Each part is solved by a branch-and-bound search for each place in the pattern at which it may
start and end; the solutions of a conversation's parts are then joined in order. Texts are fetched last.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailrake.llm.text import WHITE
from mailrake.session import materialize

PART = 256
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# Codes of turns: s, u or a by role, ? for other roles; S, U, A and ! if the text breaks off; x if the turn must go.
WHOLE_CODES, CUT_CODES, GONE = "sua?", "SUA!", "x"

# Places in the pattern, named for the last turn. Only a user may follow a system turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (START, ASSISTANT)


def edits(code: str, place: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit's initial, its cost, and the place afterwards."""
    yield "D", DELETE, place
    if code == GONE:
        return
    extra, role, after = CUT_OFF if code in CUT_CODES else 0, code.lower(), AFTER[place]
    if role == ROLES[after][0]:
        yield "K", extra, after
        return
    if role == "s" and place == START:
        yield "K", extra, SYSTEM
    yield "R", REROLE + extra, after


def least_costs(codes: str) -> list[int]:
    """For each suffix of the turns, a cost that no repair can undercut.

    Some turns cost something wherever they stand. Of two neighbours with the same role, one has to be changed.
    """
    single = [DELETE if code == GONE or code in CUT_CODES else REROLE if code == "?" else 0 for code in codes]
    bounds = [0] * (len(codes) + 2)
    for i in reversed(range(len(codes))):
        pair = codes[i : i + 2] in ("ss", "uu", "aa")
        bounds[i] = max(single[i] + bounds[i + 1], REROLE + bounds[i + 2] if pair else 0)
    return bounds


def first_guess(codes: str, place: int, end: int) -> int:
    """The cost of a repair made turn by turn, to start the search with."""
    if end in (START, SYSTEM):
        return DELETE * len(codes) + CUT_OFF
    total = 0
    for code in codes:
        _, cost, place = min(edits(code, place), key=lambda edit: edit[1])
        total += cost
    while place != end:
        total, place = total + INSERT, AFTER[place]
    return total


@functools.lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from one place to another; ties go to the least initials.

    The search goes depth first, through edits in the order of their initials. A prefix is given up if its cost
    and the least cost of the rest exceed the best repair known, or if an earlier prefix led to the same turn and
    place at no higher cost: the earlier one has the smaller initials. When the stack is empty, the best is proved.
    """
    bounds = least_costs(codes)
    best, limit = None, first_guess(codes, start, end)
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, start, 0, "")]
    while stack:
        i, place, cost, initials = stack.pop()
        no_way_back = place != START == end or place > SYSTEM == end
        if no_way_back or cost + bounds[i] > limit or reached.get((i, place), cost + 1) <= cost:
            continue
        reached[i, place] = cost
        if i == len(codes) and place == end:
            best, limit = (cost, initials), cost - 1
            continue
        options = [("I", INSERT, AFTER[place])]
        if i < len(codes):
            options = sorted([*options, *edits(codes[i], place)], reverse=True)
        stack += [(i + (initial != "I"), after, cost + more, initials + initial) for initial, more, after in options]
    return best


def solve_part(codes: str, whole: bool) -> list[dict]:
    """The cheapest edits of a part for each start and end; a whole conversation starts and ends as the pattern does."""
    ways = []
    for start in [START] if whole else range(4):
        for end in ENDS if whole else range(4):
            if found := cheapest_edits(codes, start, end):
                ways.append({"start": start, "end": end, "cost": found[0], "initials": found[1]})
    return ways


def solve_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each part of a conversation, from turns in order."""
    part = TaskContext.get().partitionId() << 40
    turns: list[tuple[str, str, str, int]] = []
    began = False  # whether the first of these turns is known to be its conversation's first

    def solved(whole: bool) -> dict:
        ids, initials, codes, keys = zip(*turns)
        codes = "".join(codes)
        return {"conv_id": ids[0], "part": part, "initials": "".join(initials), "codes": codes, "keys": keys, "ways": solve_part(codes, whole)}

    columns = ["conv_id", "part", "initials", "codes", "keys", "ways"]
    for batch in batches:
        rows = []
        for turn in batch[["conv_id", "initial", "code", "key"]].itertuples(index=False, name=None):
            ended = bool(turns) and turn[0] != turns[0][0]
            if ended or len(turns) == PART:
                rows.append(solved(began and ended))
                part, turns, began = part + 1, [], ended
            turns.append(turn)
        yield pd.DataFrame(rows, columns=columns)
    if turns:
        yield pd.DataFrame([solved(False)], columns=columns)


def join_parts(parts: list[dict]) -> dict:
    """The cheapest edits of a conversation from those of its parts: ``cost``, ``audit``, ``illegal`` and ``steps``.

    ``steps`` has the key of each turn taken, NULL if inserted, with its new role, NULL if kept.
    """
    best = {START: (0, "")}
    for part in parts:
        after: dict[int, tuple[int, str]] = {}
        for way in part["ways"]:
            if way["start"] in best:
                cost, initials = best[way["start"]]
                found = cost + way["cost"], initials + way["initials"]
                after[way["end"]] = min(found, after.get(way["end"], found))
        best = after
    cost, audit = min(best[end] for end in ENDS if end in best)
    initials, codes = ("".join(part[name] for part in parts) for name in ("initials", "codes"))
    turns = zip(codes, (int(key) for part in parts for key in part["keys"]))
    place, steps = START, []
    for initial in audit:
        code, key = next(turns) if initial != "I" else ("", None)
        if initial != "D":
            place = SYSTEM if initial == "K" and code in "sS" else AFTER[place]
            steps.append({"key": key, "role": None if initial == "K" else ROLES[place]})
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return {"cost": cost, "audit": audit, "illegal": illegal, "steps": steps}


def conversation() -> Column:
    """The id as text; NULL, an id like others, is empty."""
    return F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv_id")


def read_turns(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts filled in, and a ``key`` that equal turns share."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    return turns.select(conversation(), "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("key"))


def code_turns(turns: DataFrame) -> DataFrame:
    """What the search needs of each turn, without its text."""
    visible = F.rtrim("text", F.lit(WHITE))
    initial = F.left("role", F.lit(1))
    found = read_turns(turns).select(
        *("conv_id", "turn", "key"),
        initial.alias("initial"),
        F.left("text", F.lit(24)).alias("beginning"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("code"),
        F.when(visible == "", "blank").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("turn")) > 1
    fault = F.when(F.col("again") & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    code = F.when(fault == "truncated", F.translate("code", WHOLE_CODES, CUT_CODES)).when(fault.isNotNull(), GONE).otherwise(F.col("code"))
    return found.withColumn("again", again).withColumns({"fault": fault, "code": code})


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of faults, ``cost``, ``audit``, and the repaired turns as ``steps``."""
    coded = materialize(code_turns(turns), "turns")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = coded.groupBy("conv_id").agg(gaps.alias("gaps"), *faults)

    order = ["conv_id", "turn", "initial", "beginning", "key", "again"]
    ordered = coded.select(*order, "code").repartitionByRange(*order).sortWithinPartitions(*order)
    ways = "array<struct<start int, end int, cost long, initials string>>"
    columns = ["part", "initials", "codes", "keys", "ways"]
    parts = ordered.mapInPandas(solve_parts, f"conv_id string, part long, initials string, codes string, keys array<long>, ways {ways}")
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("parts"))

    @F.pandas_udf("cost long, audit string, illegal long, steps array<struct<key long, role string>>")
    def joined(parts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([join_parts(x) for x in parts], columns=["cost", "audit", "illegal", "steps"])

    return counts.join(whole.select("conv_id", joined("parts").alias("plan")), "conv_id").select(*counts.columns, "plan.*")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``role`` and ``text`` of the repaired turns that :func:`plan_repairs` chose."""
    texts = read_turns(turns).select("conv_id", "key", F.struct("role", "text").alias("old")).dropDuplicates(["conv_id", "key"])
    chosen = plans.select("conv_id", F.posexplode("steps").alias("position", "step")).select("conv_id", "position", "step.*")
    taken = chosen.join(texts, ["conv_id", "key"], "left")
    return taken.select("conv_id", "position", F.coalesce("role", "old.role").alias("role"), F.coalesce("old.text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, counts of faults, ``cost``, ``audit`` and ``repaired_sha256`` of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by
    ``turn``, NULL first; those with equal numbers by the first letter of the role, then by the beginning of the
    text. NULL roles and texts count as one space, and rows with a NULL ``conv_id`` are one conversation. Roles go
    by their first letter, s, u or a; turns with others can't be kept as they are.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns by their first fault;
    ``illegal`` neighbours whose roles can't follow each other. ``audit`` has the initial of each edit, and
    ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``. Conversations named in ``ids``
    are reported even without turns, with zeros and empty texts. An empty table gives an empty table.
    """
    plans = materialize(plan_repairs(turns), "repair-plans")
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = repaired_turns(turns, plans).groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    digests = lines.select("conv_id", F.sha2(F.array_join("lines.line", "\n"), 256).alias("repaired_sha256"))
    named = (turns if ids is None else ids).select("conv_id").distinct().select(F.col("conv_id").alias("id"), conversation())
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    audit, digest = F.coalesce("audit", F.lit("")), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    found = named.join(plans.drop("steps"), "conv_id", "left").join(digests, "conv_id", "left")
    return found.select(F.col("id").alias("conv_id"), *counts, audit.alias("audit"), digest.alias("repaired_sha256"))
