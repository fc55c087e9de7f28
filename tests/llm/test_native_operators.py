"""Line dedup, quality rules and licence scans against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

from mailrake.llm.licences import NOTICES, scan_licences
from mailrake.llm.line_dedup import drop_shared_lines
from mailrake.llm.quality_rules import judge_quality
from tests.llm.conftest import by_id

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(docs):
    return {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()}


def test_line_dedup(docs, cluttered):
    found = texts(docs)
    holders = defaultdict(set)
    key = lambda line: line.strip(WHITE).translate(LOWER)
    for i, text in found.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    rows = {r["doc"]["doc_id"]: r for r in drop_shared_lines(cluttered(docs)).collect()}
    assert rows.keys() == found.keys()
    for i, text in found.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        assert (rows[i]["n_lines"], rows[i]["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert hashlib.sha256(rows[i]["text"].encode()).digest() == hashlib.sha256("\n".join(kept).encode()).digest()


def test_line_dedup_over_three_documents(spark):
    rows = [(1, "a shared sentence"), (2, "a shared sentence\nb"), (3, "x\nA SHARED sentence "), (4, "two only here"), (5, "two only here")]
    out = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=3)
    assert {r["doc"]["doc_id"]: r["text"] for r in out.collect()} == {1: "a shared sentence", 2: "b", 3: "x", 4: "two only here", 5: "two only here"}


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures(docs, cluttered):
    rows = by_id(judge_quality(cluttered(docs)))
    found = texts(docs)
    assert rows.keys() == found.keys()
    for i, text in found.items():
        r, want = rows[i], measures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_licence_names(docs, cluttered):
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    rows = by_id(scan_licences(cluttered(docs)))
    found = texts(docs)
    assert rows.keys() == found.keys()
    for i, text in found.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(p, label) for name, label in names.items() for n in [name.split()] for p in range(len(words)) if words[p : p + len(n)] == n]
        r = rows[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))
        assert 0 <= r["score"] <= 1


def test_other_licence_names(spark):
    lines = {
        "Licensed under CC BY-NC 4.0.": "cc",
        "Photos: CC BY 4.0": "cc",
        "This text is available under CC BY.": "cc",
        "Creative Commons Attribution-ShareAlike 3.0": "cc",
        "BSD 3-Clause License": "bsd",
        "SPDX-License-Identifier: BSD-2-Clause": "bsd",
        "Mozilla Public License": "mpl",
        "SPDX-License-Identifier: MPL-2.0": "mpl",
        "Released under the ISC licence.": "isc",
        "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: MIT": "mit",
        "GPL-3.0-or-later": "gpl",
        "It was sent in CC by mistake.": "",
    }
    out = by_id(scan_licences(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    assert {line: out[i]["labels"] for i, line in enumerate(lines)} == lines
    assert all((r["n_base"], r["first_word"], r["base_labels"], r["score"]) == (0, None, "", float(r["labels"] != "")) for r in out.values())


def test_licence_notice_with_changed_words(spark):
    notice = (
        "Permission is hereby granted, free of charge, to any given person obtaining a copy of this software "
        "and the associated documentation files, to deal in it."
    )
    other = "Permission to leave is hereby refused to any person without a copy of this form."
    out = by_id(scan_licences(spark.createDataFrame([(1, f"Some words first. {notice}"), (2, other)], "doc_id long, text string")))
    assert (out[1]["labels"], out[1]["n_base"], out[1]["base_labels"]) == ("mit", 0, "")
    assert out[1]["score"] >= 0.8
    assert (out[2]["labels"], out[2]["score"]) == ("", 0.0)


def test_licence_notice_after_its_own_beginning(spark):
    notice = next(phrase.text for phrase in NOTICES if phrase.label == "mit")
    docs = spark.createDataFrame([(1, "permission is not " * 20 + notice), (2, "permission is not " * 20)], "doc_id long, text string")
    assert [(r["labels"], r["score"]) for r in scan_licences(docs).orderBy("doc_id").collect()] == [("mit", 1.0), ("", 0.0)]
