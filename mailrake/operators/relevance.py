"""Relevance of texts to a few search terms (BM25)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrake.session import materialize

SATURATION, LENGTH_SHARE = 1.2, 0.75


def score_relevance(texts: DataFrame, key: str, terms: list[str]) -> DataFrame:
    """``key``, ``n_terms`` (distinct terms found) and ``score`` of each text with at least one of the ``terms``.

    ``texts`` has ``counts``: the number of words, then how often each term occurs. Texts are written once as these few
    numbers; sums over all of them, one row, weigh rare terms higher and long texts lower.
    """
    counted = materialize(texts.select(key, "counts"), "term-counts")
    frequencies = [F.count_if(F.get("counts", i + 1) > 0) for i in range(len(terms))]
    n, words, *found_in = counted.agg(F.count(F.lit(1)), F.sum(F.get("counts", 0)), *frequencies).first()
    mean = (words or 0) / max(n, 1) or 1.0
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.get("counts", 0) / mean)
    score, n_terms = F.lit(0.0), F.lit(0)
    for i, df in enumerate(found_in):
        tf = F.get("counts", i + 1)
        score += math.log(1 + (n - df + 0.5) / (df + 0.5)) * tf * (SATURATION + 1) / (tf + norm)
        n_terms += F.when(tf > 0, 1).otherwise(0)
    return counted.select(key, n_terms.cast("long").alias("n_terms"), score.alias("score")).where("n_terms > 0")
