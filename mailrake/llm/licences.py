"""Find licence statements in texts by diagonal voting.

Every run of two words of every document is joined to the runs of two words of the licence
phrases. A hit at word ``p`` of a document and word ``q`` of a phrase votes for the diagonal
``p - q``, where a full copy of the phrase would start. Votes are summed by diagonal, neighbouring
diagonals of a longer phrase are merged (a word added or left out moves the rest by one), and a
span counts once enough different runs of the phrase support it. Phrases to be found word for word
need all their runs on one diagonal.

The phrases are constants of the caller, a few hundred runs of words, so they are broadcast.
Document texts are never shuffled, only votes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrake.llm.text import ascii_lower, gram_hashes, let, words
from mailrake.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
K = 2
DRIFT = 3  # words that may be added or left out between parts of a longer phrase


@dataclass(frozen=True)
class Phrase:
    """Words to look for, lower-case and separated by spaces.

    ``exact``: word for word. ``base``: if exact, its places are counted and reported.
    """

    label: str
    text: str
    exact: bool = True
    base: bool = True


NAMES = (
    Phrase("mit", "mit license"),
    Phrase("apache", "apache license"),
    Phrase("gpl", "general public license"),
)
# Other names in use, as in "CC BY-NC 4.0", "BSD-3-Clause" or "SPDX-License-Identifier: ISC". Bare "CC BY"
# needs a word beside it that tells it from "sent in CC by mistake".
OTHER_NAMES = tuple(
    Phrase(label, text, base=False)
    for label, texts in {
        "mit": ("mit licence", "mit licensed", "identifier mit"),
        "apache": ("apache licence", "apache licensed", "identifier apache"),
        "gpl": ("general public licence", "gnu gpl", "gpl license", "gpl licence", "gpl v2", "gpl v3", "gpl 2 0", "gpl 3 0", "lgpl 2 1", "lgpl 3 0", "agpl 3 0"),
        "bsd": ("bsd license", "bsd licence", "bsd licensed", "bsd style license", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause", "2 clause bsd", "3 clause bsd", "identifier 0bsd"),
        "mpl": ("mozilla public license", "mozilla public licence", "mpl 1 1", "mpl 2 0"),
        "cc": (
            *("cc by nc", "cc by nd", "cc by sa", "cc by 1 0", "cc by 2 0", "cc by 2 5", "cc by 3 0", "cc by 4 0", "under cc by", "cc by license", "cc by licence"),
            *("creative commons attribution", "creative commons license", "creative commons licence", "creative commons zero", "cc0 1 0"),
        ),
        "isc": ("isc license", "isc licence", "isc licensed", "identifier isc"),
    }.items()
    for text in texts
)
# Opening sentences of the licences' own texts and notices.
NOTICES = (
    Phrase("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", False),
    Phrase("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", False),
    Phrase("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", False),
    Phrase("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", False),
    Phrase("mpl", "this source code form is subject to the terms of the mozilla public license", False),
    Phrase("cc", "this work is licensed under a creative commons attribution", False),
    Phrase("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", False),
)


def phrase_runs(spark: SparkSession, phrases: tuple[Phrase, ...]) -> DataFrame:
    """One row per run of two words of each phrase: hash, words and position."""
    rows = [(i, p.label, p.exact, p.exact and p.base, len(p.text.split()), p.text) for i, p in enumerate(phrases)]
    table = spark.createDataFrame(rows, "phrase int, label string, exact boolean, base boolean, length int, text string")
    split = table.withColumn("parts", F.split("text", " "))
    runs = split.select("phrase", "label", "exact", "base", "length", "parts", F.posexplode(let(F.col("parts"), lambda w: gram_hashes(w, K))).alias("q", "hash"))
    return runs.withColumn("run", F.slice("parts", F.col("q") + 1, K)).drop("parts")


def licence_spans(docs: DataFrame, phrases: tuple[Phrase, ...] = NAMES + OTHER_NAMES + NOTICES, min_share: float = 0.8) -> DataFrame:
    """``doc_id``, ``label``, ``base``, ``start`` and ``stop`` (words, from 0) and ``share`` of each span found.

    ``share`` is the part of the phrase's runs that the span holds. Of neighbouring diagonals, those around the one
    with the most runs make up a span. NULL texts have no words,
    rows without an id are left out, and rows that repeat an id count as one document.
    """
    texts = docs.where("doc_id is not null").select("doc_id", words(ascii_lower(F.col("text")), SEPARATORS).alias("words"))
    rolling = texts.select("doc_id", "words", F.posexplode(let(F.col("words"), lambda w: gram_hashes(w, K))).alias("p", "hash"))
    runs = F.broadcast(phrase_runs(docs.sparkSession, phrases))
    same = (rolling["hash"] == runs["hash"]) & (F.slice(rolling["words"], rolling["p"] + 1, K) == runs["run"])
    votes = rolling.join(runs, same).select("doc_id", "phrase", "label", "exact", "base", "length", "p", "q", (F.col("p") - F.col("q")).alias("diagonal"))
    phrase = ["doc_id", "phrase", "label", "exact", "base", "length"]
    diagonals = votes.groupBy(*phrase, "diagonal").agg(F.collect_set("q").alias("runs"), F.min("p").alias("start"), F.max("p").alias("stop"))
    diagonals = materialize(diagonals, "diagonals")  # used twice, and small beside the texts
    exact = diagonals.where("exact").where(F.size("runs") == F.col("length") - (K - 1))
    by_diagonal = Window.partitionBy("doc_id", "phrase").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT, F.lit(True))
    numbered = diagonals.where("not exact").withColumn("band", F.sum(new.cast("int")).over(by_diagonal))
    band = Window.partitionBy("doc_id", "phrase", "band")
    best = F.max(F.struct(F.size("runs"), -F.col("diagonal"))).over(band)["col2"]
    around = numbered.withColumn("best", -best).where(2 * F.abs(F.col("diagonal") - F.col("best")) <= F.col("length"))
    merged = around.groupBy(*phrase, "band").agg(
        F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"), F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    share = F.size("runs") / (F.col("length") - (K - 1))
    columns = ["doc_id", "label", "base", "start", (F.col("stop") + K).alias("stop"), share.alias("share")]
    return exact.select(*columns).unionByName(merged.select(*columns).where(F.col("share") >= min_share))


def scan_licences(docs: DataFrame, phrases: tuple[Phrase, ...] = NAMES + OTHER_NAMES + NOTICES) -> DataFrame:
    """One row per document: words, places where licences are named, their labels and a score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases marked as ``base``,
    ``labels`` of all. ``score`` is the largest share of a phrase found, 0 without any. NULL texts have no words and
    no licences. Repeated rows are reported one by one. An empty table gives an empty table.
    """

    def joined(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    def named(value: Column) -> Column:
        return F.when(F.col("base"), value)

    found = licence_spans(docs, phrases).groupBy("doc_id").agg(
        F.count(named(F.lit(1))).alias("n_base"),
        F.min(named(F.col("start"))).alias("first_word"),
        F.max(named(F.col("start"))).alias("last_word"),
        F.collect_set(named(F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"),
        F.max("share").alias("share"),
    )
    sizes = docs.select("doc_id", F.size(words(ascii_lower(F.col("text")), SEPARATORS)).cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.col("all")).alias("labels"),
        F.coalesce("share", F.lit(0.0)).alias("score"),
    )
