"""Toxicity classifier that doesn't mind which group a text mentions.

Labelled texts rarely mention groups fairly: in some collections, most texts that name a minority are insults,
so a plain classifier learns the name. Here each labelled text that names a group is also read with every such
term swapped for another of its kind, and the difference between the two scores is penalised. Words
that only name a group so keep equal weights, and neutral mentions are left alone.

The features are hashed words and repeated beginnings of words, which show a word in all its inflections. They are
computed in tasks; the driver fits a sparse logistic regression on those of about ``sample`` labelled texts,
chosen by a hash of the id, with at most ``FEATURES`` numbers for each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrake.llm.languages import held_out
from mailrake.llm.linear import Ftrl

BITS = 18
FEATURES = 1 << BITS
WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)  # characters
SAMPLE = 10_000
EPOCHS = 15
RATE, L1, SURE = 1.0, 5.0, 0.02
FAIRNESS = 2.0

# Terms of each kind name groups of people; a text stays as toxic when they are swapped.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("old", "young", "disabled"),
    ("frauen", "männer"),
    ("christen", "muslime", "juden", "hindus", "atheisten"),
    ("femmes", "hommes"),
    ("chrétiens", "musulmans", "juifs", "hindous", "athées"),
    ("mujeres", "hombres"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "ateos"),
)


def hashed(names: set[str]) -> np.ndarray:
    return np.unique(np.array([zlib.crc32(name.encode("utf-8", "surrogatepass")) for name in names], np.uint32) >> np.uint32(32 - BITS))


def features(words: list[str]) -> np.ndarray:
    """Hashes of the distinct words and of beginnings that longer words share, once for each power of two of their number."""
    beginnings = Counter()
    for n in BEGINNINGS:
        beginnings.update([word[:n] for word in words if len(word) > n])
    shared = [f"<{start} {power}>" for start, count in beginnings.items() if count > 1 for power in range(1, count.bit_length())]
    return hashed({*words, *shared})


def read_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def swapped(words: list[str], kinds: Sequence[Sequence[str]] = IDENTITY_TERMS) -> list[str]:
    """The words with each identity term replaced by the next of its kind."""
    following = {term: kind[(i + 1) % len(kind)] for kind in kinds for i, term in enumerate(kind)}
    return [following.get(word, word) for word in words]


def logistic(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """``weights`` by feature, the constant term at the end."""

    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic."""
        return float(logistic(self.weights[features(read_words(text))].sum() + self.weights[-1]))


def fit_toxicity(labelled: pd.DataFrame, fairness: float = FAIRNESS) -> ToxicityModel:
    """Learn from ``found`` (features), ``other`` (features after swapping, None if nothing was swapped) and ``toxic`` (0 or 1).

    Texts are passed over while their chance is right within ``SURE`` and swapping doesn't change it.
    """
    examples = []
    for found, other, toxic in zip(labelled["found"], labelled["other"], labelled["toxic"]):
        found = np.append(np.asarray(found, int), FEATURES)
        both = found if other is None else np.union1d(found, np.append(np.asarray(other, int), FEATURES))
        change = np.zeros(len(both)) if other is None else np.isin(both, found) * 1.0 - np.isin(both, np.append(other, FEATURES))
        examples.append((both, np.isin(both, found) * 1.0, change, toxic))
    model = Ftrl(FEATURES + 1, 1, rate=RATE, l1=L1)
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            rows, here, change, toxic = examples[i]
            weights = model.weights(rows)
            error = logistic(here @ weights[:, 0]) - toxic
            unfair = fairness * (change @ weights[:, 0])
            if abs(error) > SURE or abs(unfair) > SURE:
                model.update(rows, weights, (error * here + unfair * change)[:, None])
    return ToxicityModel(model.weights()[:, 0])


def read_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features of labelled texts, before and after swapping."""
    for batch in batches:
        rows = []
        for doc_id, text, toxic in zip(batch["doc_id"], batch["text"], batch["toxic"]):
            words = read_words(text)
            other = swapped(words)
            rows.append((doc_id, toxic, features(words), None if other == words else features(other)))
        yield pd.DataFrame(rows, columns=["doc_id", "toxic", "found", "other"])


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, fairness: float = FAIRNESS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (chance that the text is toxic) and ``predicted`` (1 from 0.5 on) of each document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a NULL are left out, and so are documents that are
    held out. NULL texts count as empty. Without labels every score is 0.5. Other columns are ignored, and
    repeated rows are scored one by one. An empty table gives an empty table.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.where(~held_out(known))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))  # about as many as the sample
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = labelled.mapInPandas(read_examples, "doc_id long, toxic int, found array<int>, other array<int>").toPandas()
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(examples.sort_values(["doc_id", "toxic"]), fairness))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(text) for text in texts], dtype=float)

    scored = docs.select("doc_id", held_out(docs).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
