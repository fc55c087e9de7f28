"""Quality classifier: ordinal regression on graded ratings.

Ratings are ordered grades, cut from one scale of quality by thresholds. A text's place on the scale is the sum of
its features' weights, and the chance that its grade is above a step is the logistic function of how far it lies
beyond the step's threshold. The features are hashed words, repeated beginnings of words, which show a word in all
its inflections, and the text's shape in coarse steps. The model gives an expected grade for ranking and the chance
of the highest grade for selection.

Features are computed in tasks. The driver fits the model on those of about ``sample`` rated texts, chosen by a hash
of the id, with at most ``1 << BITS`` numbers for each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrake.llm.linear import Ftrl

BITS = 20
WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5)  # characters
SAMPLE = 10_000
EPOCHS = 25
SURE = 0.01
RATE, L1 = 2.0, 80.0
FIRST_HIGHEST, FIRST_GAP = -3.0, 5.0  # thresholds to start from: texts without known features have the highest grade


def shape(text: str, words: list[str]) -> list[str]:
    """Shares of white space, marks, capitals and distinct words, in steps."""
    n = max(len(text), 1)
    letters = max(sum(map(len, words)), 1)
    capitals = sum(map(str.isupper, text)) if text.upper() != text.lower() else 0
    shares = {
        "marks": 1 - (letters + text.count(" ") + text.count("\n")) / n,
        "capitals": capitals / letters,
        "distinct": len(set(words)) / max(len(words), 1),
    }
    return [f"<{name} {int(share * 20)}>" for name, share in shares.items()]


def repeated_beginnings(words: list[str]) -> list[str]:
    """Beginnings that two or more longer words share, once for each power of two that their number reaches."""
    counts = Counter()
    for n in BEGINNINGS:
        counts.update([word[:n] for word in words if len(word) > n])
    return [f"<{start} {power}>" for start, count in counts.items() if count > 1 for power in range(1, count.bit_length())]


def features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words, of repeated beginnings and of the text's shape."""
    text = text or ""
    words = WORD.findall(text)
    lower = [word.lower() for word in words]
    names = {*lower, *repeated_beginnings(lower), *shape(text, words)}
    return np.unique(np.array([zlib.crc32(name.encode("utf-8", "surrogatepass")) for name in names], np.uint32) >> np.uint32(32 - BITS))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """``weights`` by feature, and ascending ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, text: str | None) -> np.ndarray:
        """Chance that the grade is above each step."""
        return logistic(self.weights[features(text)].sum() - self.thresholds)


def thresholds(first: float, gaps: np.ndarray) -> np.ndarray:
    """Ascending whatever the numbers: each lies above the one before by the exponential of a gap."""
    return first + np.append(0.0, np.exp(gaps).cumsum())


def fit_grades(rated: pd.DataFrame, grades: int) -> GradeModel:
    """Learn from ``found`` (features) and ``grade`` (0 to ``grades`` - 1) by the likelihood of each grade.

    Features of a single text get no weight, and texts are passed over while their grade is likely within ``SURE``.
    """
    found = [np.asarray(rows, int) for rows in rated["found"]]
    shared = np.flatnonzero(np.bincount(np.concatenate([np.empty(0, int), *found]), minlength=1 << BITS) > 1)
    places = np.full(1 << BITS, -1)
    places[shared] = np.arange(len(shared))
    found = [place[place >= 0] for place in (places[rows] for rows in found)]
    model = Ftrl(len(shared), 1, rate=RATE, l1=L1)
    weights = model.weights()
    first, gaps = FIRST_HIGHEST - FIRST_GAP * (grades - 2), np.full(grades - 2, np.log(FIRST_GAP))
    random = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for i in random.permutation(len(found)):
            grade, now = rated["grade"].iloc[i], weights.take(found[i], axis=0)
            above = np.concatenate([[1.0], logistic(now.sum() - thresholds(first, gaps)), [0.0]])
            reached, passed = above[grade], above[grade + 1]
            if reached - passed > 1 - SURE:
                continue
            model.update(found[i], now, np.full((len(now), 1), reached + passed - 1))
            weights[found[i]] = model.weights(found[i])
            slopes = np.zeros(grades + 1)  # of the loss by each threshold, with one more at either end
            slopes[grade] += reached * (1 - reached) / max(reached - passed, 1e-9)
            slopes[grade + 1] -= passed * (1 - passed) / max(reached - passed, 1e-9)
            later = slopes[1:-1][::-1].cumsum()[::-1]  # a gap moves all thresholds after it
            step = 0.05 / (1 + epoch)
            first -= step * np.clip(later[0], -1, 1)
            gaps = gaps - step * np.clip(later[1:] * np.exp(gaps), -1, 1)
    learned = np.zeros(1 << BITS)
    learned[shared] = weights[:, 0]
    return GradeModel(learned, thresholds(first, gaps))


def read_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["doc_id", "grade"]].assign(found=[features(text) for text in batch["text"]])


def grade_documents(docs: DataFrame, ratings: DataFrame, grades: int, sample: int = SAMPLE, least_chance: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_chance`` and ``kept`` of each document.

    ``ratings`` has ``doc_id`` and ``grade``; rows with a NULL are left out. ``kept``: the highest grade
    has at least the chance ``least_chance``. NULL texts count as empty. Without ratings every grade
    is about as likely. Other columns are ignored, and repeated rows are judged one by one.
    """
    known = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rated = texts.mapInPandas(read_features, "doc_id long, grade int, found array<int>").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(fit_grades(rated.sort_values(["doc_id", "grade"]), grades))

    @F.pandas_udf("expected_grade double, top_chance double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        above = [shared.value.chances(text) for text in texts]
        return pd.DataFrame({"expected_grade": [x.sum() for x in above], "top_chance": [x[-1] for x in above]}, dtype=float)

    graded = docs.select("doc_id", grade("text").alias("found")).select("doc_id", "found.*")
    return graded.withColumn("kept", F.col("top_chance") >= least_chance)
