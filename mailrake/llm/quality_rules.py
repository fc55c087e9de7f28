"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each document is measured once (lengths, symbols, stop words, repeated lines and repeated word
runs) and judged by a table of limits on ratios of those measures. Everything is a built-in
column expression on the document's own row, so nothing is shuffled and a long document or a hot
source costs no more than its own text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.llm.text import WHITE, gram_hashes, indices, let, words

SYMBOLS = r"[#*$%&|<>]"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for as with was on are be this by an or from at not "
    "der die und das den von zu mit ist im des nicht ein eine dem auf für sich auch als "
    "le la les de des et un une du en que qui dans pour par sur est pas au avec "
    "el los las y del se con una por para su al lo como es"
).split()


@dataclass(frozen=True)
class Rule:
    """Reject a document whose ``top / bottom`` lies outside ``low`` to ``high``."""

    name: str
    top: str
    bottom: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word length", "word_chars", "n_words", low=2.0, high=15.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.6),
    Rule("shouted or marked word ends", "n_marked_words", "n_words", high=0.1),
)


def repeated_words(items: Column, k: int = 8) -> Column:
    """Number of words inside runs of ``k`` words that occur twice or more in the text.

    Hashes of all runs are compared. Only when some repeat are they sorted with their positions,
    and the covered words counted as the union of the runs' ranges.
    """

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            same = lambda j, other: F.get(s, j)["h"].eqNullSafe(F.get(s, other)["h"])
            repeated = F.filter(indices(F.size(s)), lambda j: same(j, j + 1) | ((j > 0) & same(j, F.greatest(j - 1, F.lit(0)))))
            return F.sort_array(F.transform(repeated, lambda j: F.get(s, j)["i"]))

        def union(starts: Column) -> Column:
            lengths = F.transform(starts, lambda p, j: F.least(F.lit(k), F.coalesce(F.get(starts, j + 1), p + k) - p))
            return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(ranked, twice), union))

    return let(let(items, lambda w: gram_hashes(w, k)), covered)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures that rules refer to, each a long."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(text).alias("words"))

    def repeated_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.split("text", "\n")
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, "")),
        "n_dup_lines": let(F.filter(lines, lambda line: F.btrim(line, F.lit(WHITE)) != ""), repeated_lines),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_marked_words": F.size(F.filter("words", lambda w: w.endswith("!!") | w.isin("|"))),
    }
    return split.select("doc_id", *[m.cast("long").alias(name) for name, m in measures.items()])


def broken_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a measured row breaks, as one array expression."""

    def broken(rule: Rule) -> Column:
        ratio = F.col(rule.top) / F.greatest(F.col(rule.bottom), F.lit(1))
        return F.when((ratio < rule.low) | (ratio > rule.high), F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Measures of each document, ``base_failed``, ``kept`` and the rules it broke.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of them
    in repeated runs of eight. ``kept``: neither that nor any broken rule. NULL and empty texts
    measure 0 and fail. Other columns are ignored, and repeated rows are judged one by one.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = measure(docs).select("*", base.alias("base_failed"), broken_rules(rules).alias("broken"))
    order = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    kept = (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept")
    return judged.select(*order, kept, "n_lines", "n_stop_words", "n_marked_words", "broken")
