"""Language identification from character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three characters. A sparse multinomial logistic
regression learns from texts whose language is known, and a temperature fitted on texts kept aside
turns its scores into honest probabilities.

Document frequencies count every text to learn from. The regression itself is fitted on the driver,
on about ``sample_per_language`` texts of each language; more would not change four hundred thousand
weights much. Sampling is by a hash of the id, so reruns learn the same model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.llm.linear import Ftrl

UNKNOWN = "und"
BITS = 16
FEATURES = 1 << BITS
SAMPLE_PER_LANGUAGE = 1000
EPOCHS = 3


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters occurs in the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    runs, hashed = chars * np.uint32(2654435761), []
    for n in range(1, 4):
        hashed.append(runs >> np.uint32(32 - BITS))
        runs = (runs[:-1] ^ chars[n:]) * np.uint32(2246822519) + np.uint32(n)
    return np.bincount(np.concatenate(hashed), minlength=FEATURES)


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their values, scaled to length 1."""
    counts = gram_counts(text)
    found = np.flatnonzero(counts)
    values = counts[found] * idf[found]
    return found, values / max(float(np.sqrt(values @ values)), 1e-12)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of texts that hold each feature, and of all texts at the end."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[:-1] += gram_counts(text) > 0
            total[-1] += len(batch)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"feature": found, "n": total[found]})

    rows = texts.select("text").mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(FEATURES + 1, np.int64)
    out[rows["feature"]] = rows["n"]
    return out


def softmax(scores: np.ndarray) -> np.ndarray:
    exponents = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exponents / exponents.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` has a row per feature and one for the constant term, a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        found, values = tf_idf(text, self.idf)
        return values @ self.weights[found] + self.weights[-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def best_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature under which held-back texts' languages are most likely."""
    if not len(truth):
        return 1.0

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(softmax(scores / temperature)[np.arange(len(truth)), truth], 1e-12)).mean()

    return float(min(np.geomspace(0.02, 5, 60), key=loss))


def fit_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with a NULL text or language are left out."""
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES + 1, 0)))
    frequencies = document_frequencies(known)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_per_language / n))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(chance < F.try_element_at(shares, F.col("lang"))).select("text", "lang").toPandas()
    languages = list(counts)
    truth = np.array([languages.index(lang) for lang in sample["lang"]], int)
    order = np.random.default_rng(0).permutation(sample["text"].argsort().to_numpy())
    kept_back, learned = order[: len(order) // 5], order[len(order) // 5 :]
    model = Ftrl(FEATURES + 1, len(languages))
    vectors = {}
    for i in learned:
        found, values = tf_idf(sample["text"][i], idf)
        vectors[i] = np.append(found, FEATURES), np.append(values, 1.0)
    for _ in range(EPOCHS):
        for i in learned:
            found, values = vectors[i]
            weights = model.weights(found)
            error = softmax(values @ weights)
            error[truth[i]] -= 1
            model.update(found, weights, np.outer(values, error))
    fitted = LanguageModel(languages, idf, model.weights())
    held = [fitted.scores(sample["text"][i]) for i in kept_back]
    fitted.temperature = best_temperature(np.array(held), truth[kept_back])
    return fitted


def identify(docs: DataFrame, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` computed from the column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(docs["text"])


def held_out(docs: DataFrame, folds: int = 5) -> Column:
    """True for about one document in ``folds``, by a checksum of the id; nothing is learned from these."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % folds == 0, F.lit(False))


def predict_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of each document, by a model learned from the rest.

    NULL texts and texts without a letter are ``und`` with score 0, as are all texts if no language is
    known. Other columns are ignored. Repeated rows get the same prediction.
    """
    model = fit_languages(docs.where(~held_out(docs)), sample_per_language)
    return docs.select("doc_id", held_out(docs).alias("held_out"), identify(docs, model).alias("found")).select("doc_id", "held_out", "found.*")
