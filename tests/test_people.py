"""Persons, missing mail and the anonymous log. All people and messages are made up for the tests."""

import hashlib

import pytest

from mailrake.plans.people import anonymous_mail_log, mailbox_completeness, person_identities


def mail(file, headers):
    return file, "\n".join(headers) + "\n\nhello"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("people"))
    many = ", ".join(f"Ann Lee <ann{i}@x.example>" for i in range(300))
    messages = [
        mail("doe-j/sent/1.", ["Message-ID: <1>", "From: John Doe <JD@x.example>", 'To: "Roe, Jane" <jane@x.example>, bob@y.example', "Date: Mon, 14 May 2001 16:00:00 +0000"]),
        mail("roe-j/inbox/1.", ["Message-ID: <1>", "From: John Doe <jd@x.example>", "To: other@x.example"]),
        mail("doe-j/sent/2.", ["Message-ID: <2>", "In-Reply-To: <1>", "From: jane@x.example", "To: john@home.example, John@Home.example", "cc: jd@x.example"]),
        mail("roe-j/sent/3.", ["Message-ID: <3>", "From: Jane  Roe <roe@z.example>", f"To: {many}"]),
        mail("roe-j/sent/4.", ["Message-ID: <4>", "From: Bob <bob@z.example>"]),
        mail("roe-j/sent/5.", ["Message-ID: <5>", "From: Bob <bob@y.example>"]),
        mail("roe-j/bad/6.", ["Message-ID: <6>", 'From: "jd@x.example']),
    ]
    spark.createDataFrame(messages, "file string, message string").write.parquet(f"{folder}/mail_messages.parquet")
    owners = [
        (1, "doe-j", "John Doe", "jd@x.example", ["John@home.example"], "Sales", None),
        (2, "roe-j", "Jane Roe", "jane@x.example", [], None, None),
        (3, "new-n", "Nil New", "nil@x.example", [], None, None),
    ]
    schema = "owner_id long, mailbox string, display_name string, address string, aliases array<string>, department string, left_at timestamp"
    spark.createDataFrame(owners, schema).write.parquet(f"{folder}/mailbox_owners.parquet")
    return folder


def test_persons(spark, tables):
    found = {r["address"]: (r["person_id"], r["n_addresses"], r["main_name"]) for r in person_identities(spark, tables).collect()}
    assert found["jd@x.example"] == ("jd@x.example", 2, "john doe") and found["john@home.example"] == ("jd@x.example", 2, None)
    assert found["roe@z.example"] == ("jane@x.example", 2, "jane roe") == found["jane@x.example"]
    assert found["bob@y.example"] == ("bob@y.example", 1, "bob") and found["bob@z.example"][1] == 1  # one word is no full name
    assert {found[f"ann{i}@x.example"] for i in range(300)} == {("ann0@x.example", 300, "ann lee")}
    assert len(found) == 306


def test_completeness(spark, tables, scratch):
    found = [tuple(r) for r in mailbox_completeness(spark, tables, f"{scratch}/out").orderBy("owner_id").collect()]
    assert found == [(1, "doe-j", 2, 2, 0), (2, "roe-j", 2, 1, 1), (3, "new-n", 0, 0, 0)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/missing").collect()] == [(2, "<2>")]


def test_log_without_names(spark, tables, scratch):
    def pseudonym(text):
        return hashlib.sha256(("pepper" + text).encode()).hexdigest()

    log = anonymous_mail_log(spark, tables, f"{scratch}/log", salt="pepper")
    rows = [tuple(r) for r in log.collect()]
    second = [r for r in rows if r[0] == pseudonym("<2>")]
    sender, home, own = (pseudonym(f"{name}@{host}.example") for name, host in (("jane", "x"), ("john", "home"), ("jd", "x")))
    assert sorted(second, key=str) == sorted([(pseudonym("<2>"), pseudonym("<1>"), None, sender, "To", home), (pseudonym("<2>"), pseudonym("<1>"), None, sender, "CC", own)], key=str)
    assert [r[4:] for r in rows if r[0] == pseudonym("<4>")] == [(None, None)]
    assert len(rows) == 2 + 2 + 300 + 2 and not any("example" in str(value) for row in rows for value in row)
