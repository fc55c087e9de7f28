"""Transcripts, productions, lost messages and leaks. All people and messages are made up for the tests."""

import datetime
import random

import pytest

from mailrake.plans.review import discovery_production, leak_reach, lost_message_traces, thread_transcripts


def mail(file, headers, body="hello"):
    return file, "\n".join(headers) + "\n\n" + body


def write(spark, folder, messages):
    spark.createDataFrame(messages, "file string, message string").write.parquet(f"{folder}/mail_messages.parquet")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("review"))
    write(spark, folder, [
        mail("a/in/1", ["Message-ID: <1>", "From: Ann@x.example", "To: bob@x.example", "Date: Mon, 14 May 2001 16:00:00 +0200"], "The AUDIT is due. \r\n"),
        mail("b/in/1", ["Message-ID: <1>", "From: Ann@x.example", "To: bob@x.example", "Date: Mon, 14 May 2001 16:00:00 +0200"], "other copy"),
        mail("a/in/2", ["Message-ID: <2>", "In-Reply-To: <1>", "From: bob@x.example", "To: law@x.example"], "fine\n-----Original Message-----\nFrom: Ann\n\nThe audit"),
        mail("a/in/3", ["Message-ID: <3>", "References: <1> <gone>", "To: ann@x.example", "Date: Mon, 14 May 2001 13:00:00 +0000"], ""),
        mail("a/in/4", ["Message-ID: <4>", "In-Reply-To: <gone> <bad>", "From: eve@x.example", "To: ann@x.example, ann@x.example", "Date: Tue, 15 May 2001 13:00:00 +0000"], "auditor"),
        mail("a/in/5", ["Message-ID: <bad>", 'From: "eve@x.example'], "audit"),
        mail("a/in/6", ["Subject: settlement", "From: eve@x.example", "Date: Sun, 1 Jul 2001 00:00:00 +0000"]),
        ("a/in/7", None),
        ("a/in/7", None),
    ])
    owners = [(1, "a", "Ann", "ann@x.example", [], "Sales", None), (2, "l", "Law", "lawyer@x.example", ["LAW@x.example"], "Legal", None)]
    schema = "owner_id long, mailbox string, display_name string, address string, aliases array<string>, department string, left_at timestamp"
    spark.createDataFrame(owners, schema).write.parquet(f"{folder}/mailbox_owners.parquet")
    return folder


def test_transcripts(spark, tables):
    found = {r["thread_id"]: (r["n_messages"], r["transcript"]) for r in thread_transcripts(spark, tables).collect()}
    assert found == {
        "<1>": (3, "2001-05-14 13:00:00 ?\n\n\n2001-05-14 14:00:00 ann@x.example\nThe AUDIT is due.\n\n? bob@x.example\nfine"),
        "<4>": (1, "2001-05-15 13:00:00 eve@x.example\nauditor"),
        "file:a/in/6": (1, "2001-07-01 00:00:00 eve@x.example\nhello"),
    }


def test_production(spark, tables, scratch):
    found = [tuple(r) for r in discovery_production(spark, tables, f"{scratch}/out").orderBy("production_no").collect()]
    assert found == [(1, "<3>", "<1>", False, False, ["a"]), (2, "<1>", "<1>", True, False, ["a", "b"]), (3, "<2>", "<1>", False, True, ["a"])]
    texts = {r["production_no"]: r["text"] for r in spark.read.parquet(f"{scratch}/out/texts").collect()}
    assert set(texts) == {1, 2} and texts[2].endswith("The AUDIT is due. \r\n")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/withheld").collect()] == [(3, None, "bob@x.example", ["law@x.example"])]


def test_lost_messages(spark, tables):
    found = {r["lost_id"]: tuple(r)[1:] for r in lost_message_traces(spark, tables).select("lost_id", "status", "n_messages", "n_replies", "sent_before", "people").collect()}
    people = ["ann@x.example", "eve@x.example"]
    assert {k: v[:3] + v[4:] for k, v in found.items()} == {"<gone>": ("missing", 2, 1, people), "<bad>": ("unreadable", 1, 1, people)}
    assert found["<bad>"][3] - found["<gone>"][3] == datetime.timedelta(days=1)


def reach(messages, source, start):
    """Earliest arrivals by going through all messages in time order; those of one moment can't follow each other."""
    first = {}
    for when in sorted({m[1] for m in messages}):
        now = [m for m in messages if m[1] == when and (m[2] == source and when >= start or first.get(m[2], (when,))[0] < when)]
        for key, _, sender, to in sorted(now):
            for address in to:
                if address != source:
                    first.setdefault(address, (when, key, sender))
    return first


def test_leak_against_time_order(spark, tmp_path):
    rng = random.Random(5)
    names = [f"p{i}@x.example" for i in range(40)]
    messages = [(f"<{i:03}>", rng.randrange(120), rng.choice(names), rng.sample(names, rng.randrange(1, 4))) for i in range(150)]
    rows = [mail(f"a/{key}", [f"Message-ID: {key}", f"From: {sender}", f"To: {', '.join(to)}", f"Date: 1 Jan 2001 {when // 60:02}:{when % 60:02} +0000"]) for key, when, sender, to in messages]
    write(spark, str(tmp_path), rows)
    expected = reach(messages, names[0], 10)
    found = leak_reach(spark, str(tmp_path), source=names[0], start="2001-01-01 00:10:00")
    minutes = "cast((unix_seconds(reached_at) - unix_seconds(timestamp'2001-01-01 00:00:00')) / 60 as int)"
    assert {r[0]: tuple(r)[1:] for r in found.selectExpr("address", minutes, "message_key", "carrier").collect()} == expected
    assert len(expected) > 10
    assert leak_reach(spark, str(tmp_path), source="nobody@x.example").count() == 0
