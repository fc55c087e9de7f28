"""Quoted messages on hand-written bodies, and relevance against plain Python. All texts are made up for the tests."""

import math

from mailrake.functions.text import body_words
from mailrake.operators.messages import messages
from mailrake.operators.quotes import quotes
from mailrake.plans.content import ranked_search
from mailrake.session import table

NAMES = ["attribution", "quoted_from", "quoted_sent", "quoted_to", "quoted_cc", "quoted_subject", "quoted_text"]
BODIES = {
    "I agree.\n\n -----Original Message-----\nFrom:  Ann B\n  (sales)\nSent: Monday\nTo: a,\n\tb\nSubject: Re: x\n From: later\n\nOld text.\n\n"
    "> -----Original Message-----\n\t------ original message\nNo header here.\n": [
        (None, "Ann B (sales)", "Monday", "a, b", None, "Re: x", "Old text.\n\n> -----Original Message-----"),
        (None, None, None, None, None, None, "No header here."),
    ],
    "---------------------- Forwarded by A B on 05/14/2001 ---------------------------\r\nA B <a@x.example>\r\n05/14/2001 04:39 PM\r\nto: c\r\ncc:\r\n \t\r\nbody\r\n": [
        ("A B <a@x.example> 05/14/2001 04:39 PM", None, None, "c", "", None, "body"),
    ],
    "-----Original Message-----\nSubject: last": [(None, None, None, None, None, "last", "")],
    "-----Original Message-----": [(None, None, None, None, None, None, "")],
    "----Original Message----\nFrom: x": [],
    "": [],
    "-----Forwarded by me\nTo: " + "someone@x.example,\n " * 30000 + "\n\n" + "text " * 50000: None,
}


def test_quotes(spark):
    rows = spark.createDataFrame(list(enumerate(BODIES)), "i int, body string")
    found = {r["i"]: [tuple(q[name] for name in NAMES) for q in r["q"]] for r in rows.select("i", quotes(rows["body"]).alias("q")).collect()}
    for i, expected in enumerate(BODIES.values()):
        if expected is None:
            assert len(found[i]) == 1 and found[i][0][6].startswith("text text")
        else:
            assert found[i] == expected


def test_relevance(spark, data_root):
    mail = table(spark, f"{data_root}/odd", "mail_messages")
    texts = {}
    for r in messages(mail, ["subject", "body"]).select("message_key", body_words("subject").alias("s"), body_words("body").alias("b")).collect():
        texts[r["message_key"]] = r["s"] + r["b"]
    n, mean = len(texts), sum(map(len, texts.values())) / len(texts)
    expected = {}
    terms = {"the", "contract", "gas", "nowhere"}
    df = {t: sum(t in words for words in texts.values()) for t in terms}
    for key, words in texts.items():
        found = {t: words.count(t) for t in terms if t in words}
        score = sum(
            math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean)) for t, tf in found.items()
        )
        if found:
            expected[key] = len(found), round(score, 9)
    got = ranked_search(spark, f"{data_root}/odd", "The gas CONTRACT, nowhere the")
    assert {r["message_key"]: (r["n_terms"], round(r["score"], 9)) for r in got.collect()} == expected
    assert len(expected) > 10
    assert ranked_search(spark, f"{data_root}/odd", "nowhere").count() == 0
