"""Hand-written parsing cases: headers, addresses, subjects, dates and the e-mail row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailrake.functions.addresses import FIRST_COMMENT, address_items
from mailrake.functions.dates import parse_date_header
from mailrake.operators import extract as X
from mailrake.session import zone_session

# Invented messages; addresses use the reserved example domains.
GOLDEN_1 = (
    "Message-ID: <1@example.com>\n"
    "Date: Mon, 1 Jan 2024 16:39:00 -0700 (MST)\n"
    "From: ash@example.com\n"
    "To: bo@example.com, cy@example.com\n"
    "Subject:\n"
    "X-To: Someone Else\n"
    "\n"
    "cc: decoy@example.com\n"
)
GOLDEN_2 = (
    "Message-ID: <2@example.com>\n"
    "Date: not a date\n"
    "From: bo@example.com\n"
    "To: ash@example.com\n"
    "Cc: cy@example.com\n"
    'Subject: Re: plan, "final"\n'
    "\n"
    "Agreed."
)


def frame(spark, *messages, zone="UTC"):
    s = zone_session(spark, zone)
    rows = [(f"box/sent/{i}.", m) for i, m in enumerate(messages, 1)]
    return s.createDataFrame(rows, "file string, message string")


def one(df, col):
    return [r[col] for r in df.orderBy("file").collect()]


def test_golden_pair_in_kolkata(spark):
    rows = X.extract_emails(frame(spark, GOLDEN_1, GOLDEN_2, zone="Asia/Kolkata")).orderBy("file").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("ash@example.com", "bo@example.com; cy@example.com", "", "", "", "Tue Jan 02 05:09:00 IST 2024", False),
        ("bo@example.com", "ash@example.com", "cy@example.com", "", 'Re: plan, "final"', "", False),
    ]


def test_sent_date_default_zone(spark):
    msg = "Date: Mon, 1 Jan 2024 23:39:00 +0000\nFrom: a@example.com\n\nx"
    assert one(X.extract_emails(frame(spark, msg)), "sent_date") == ["Mon Jan 01 23:39:00 UTC 2024"]


@pytest.mark.parametrize(
    "value,expected",
    [
        ("TO: a@example.com,\n\tb@example.com", "a@example.com; b@example.com"),
        ("To: team: a@example.com, b@example.com;", "a@example.com; b@example.com"),
        ("To: undisclosed-recipients:;", ""),
        ('To: "Doe, Sam" <s@example.com>', '"Doe, Sam" <s@example.com>'),
        ('To: "Sam Doe" <s@example.com>', "Sam Doe <s@example.com>"),
        ("To: <s@example.com>", "s@example.com"),
        ("To: b@example.com (Bo)", "Bo <b@example.com>"),
        ('To: "" <b@example.com> (Bo)', "Bo <b@example.com>"),
        (r'To: "Bo \"B\" Doe" <b@example.com>', r'"Bo \"B\" Doe" <b@example.com>'),
        ("To: a@example.com\ncc: x@example.com\nTo: c@example.com", "a@example.com; c@example.com"),
        ("To:", ""),
    ],
)
def test_address_lists(spark, value, expected):
    msg = "From: z@example.com\n" + value + "\n\nbody"
    assert one(X.extract_emails(frame(spark, msg)), "to_list") == [expected]


def test_recipient_rows(spark):
    msg = 'From: z@example.com\nTo: "Q, R" <q@example.com>, s@example.com (Sam)\nCc: t@example.com\nBcc: u@example.com\n\nb'
    rows = X.extract_recipients(frame(spark, msg)).collect()
    got = [(r.kind, r.pos, r.name, r.address, r.rendered) for r in rows]
    assert got == [
        ("To", 1, "Q, R", "q@example.com", '"Q, R" <q@example.com>'),
        ("To", 2, "Sam", "s@example.com", "Sam <s@example.com>"),
        ("CC", 1, None, "t@example.com", "t@example.com"),
        ("BCC", 1, None, "u@example.com", "u@example.com"),
    ]


def test_sender_falls_back_to_sender_header(spark):
    msg = "Sender: S@Example.com\nTo: a@example.com\n\nb"
    r = X.extract_sender(frame(spark, msg)).collect()[0]
    assert (r.sender, r.source, r.sender_address) == ("S@Example.com", "Sender", "s@example.com")


def test_parse_errors_blank_the_row(spark):
    bad = 'From: a@example.com\nTo: "open <x@example.com\n\nb'
    rows = X.extract_emails(frame(spark, bad, None)).collect()
    for r in rows:
        assert r.parse_error is True
        assert [r[c] for c in X.SIX] == [""] * 6
    q = X.quarantine_malformed(frame(spark, bad, None)).orderBy("file").collect()
    assert [(r.reason, r.header) for r in q] == [("unclosed_delimiter", "to"), ("null_message", None)]


def test_headers_only_message_and_empty_message(spark):
    rows = X.extract_headers(frame(spark, "From: a@example.com\nSubject: hi", "", "\nFrom: x@y.example")).collect()
    assert [(r.file, r.pos, r.name, r.value) for r in rows] == [
        ("box/sent/1.", 1, "From", "a@example.com"),
        ("box/sent/1.", 2, "Subject", "hi"),
    ]


def test_header_unfolding_and_crlf(spark):
    msg = "Subject: one\r\n two\r\nTo : a@example.com \t\r\nno colon line\r\n: empty name\r\n\r\nbody"
    rows = X.extract_headers(frame(spark, msg)).collect()
    assert [(r.pos, r.name, r.value) for r in rows] == [(1, "Subject", "one two"), (2, "To", "a@example.com")]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("=?UTF-8?B?Q2Fmw6k=?=", "Café"),
        ("=?iso-8859-1?Q?Caf=E9_au?= =?iso-8859-1?Q?_lait?=", "Café au lait"),
        ("=?x-none?Q?a?=", "=?x-none?Q?a?="),
        ("Re: FW: a, \"b\": c", "Re: FW: a, \"b\": c"),
        ("=?utf-8?q?bad=ZZ?=", "=?utf-8?q?bad=ZZ?="),
        ("x =?utf-8?b?w6k=?= y", "x é y"),
    ],
)
def test_subject_decoding(spark, raw, expected):
    msg = f"Subject: {raw}\n\nb"
    assert one(X.extract_subject(frame(spark, msg)), "subject") == [expected]


def test_missing_subject_is_null_then_empty(spark):
    df = frame(spark, "From: a@example.com\n\nb")
    assert one(X.extract_subject(df), "subject") == [None]
    assert one(X.extract_emails(df), "subject") == [""]


@pytest.mark.parametrize(
    "value,instant,offset",
    [
        ("Mon, 14 May 2001 16:39:00 -0700 (PDT)", dt.datetime(2001, 5, 14, 23, 39), -420),
        ("1 Jan 24 16:39 PST", dt.datetime(2024, 1, 2, 0, 39), -480),
        ("14  may  1999 01:02:03 +0530", dt.datetime(1999, 5, 13, 19, 32, 3), 330),
        ("Tue, 1 Jan 80 00:00:00 GMT", dt.datetime(1980, 1, 1), 0),
        ("31 Feb 2024 00:00:00 +0000", None, None),
        ("not a date", None, None),
        ("", None, None),
        ("Mon, 14 May 2001 25:00:00 +0000", None, None),
        ("14 May 2001 10:00:00 +0075", None, None),
        ("14,May,2001,10,00,00,+0000", None, None),
    ],
)
def test_dates(spark, value, instant, offset):
    r = X.parse_sent_date(frame(spark, f"Date: {value}\n\nb")).collect()[0]
    assert (r.sent_at, r.offset_minutes) == (instant, offset)


def test_first_date_wins_and_missing_date(spark):
    msg = "Date: 1 Jan 2001 00:00:00 +0000\nDate: 2 Jan 2001 00:00:00 +0000\n\nb"
    rows = X.parse_sent_date(frame(spark, msg, "From: a@example.com\n\nb")).orderBy("file").collect()
    assert [r.sent_at for r in rows] == [dt.datetime(2001, 1, 1), None]


def test_date_header_is_evaluated_once(spark):
    df = spark.createDataFrame([("1 Jan 2001 00:00:00 +0000",)], "header string")
    plan = df.select(parse_date_header(F.col("header"))["sent_at"])._jdf.queryExecution().analyzed().toString()
    assert plan.splitlines()[0].count("header#") == 1


def test_display_name_is_not_parsed_again_for_each_part_of_its_rendering(spark):
    df = spark.createDataFrame([(["Bo <b@example.com>"],)], "lists array<string>")
    plan = df.select(address_items(F.col("lists")))._jdf.queryExecution().analyzed().toString()
    assert plan.count(FIRST_COMMENT) <= 4
