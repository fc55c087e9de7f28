"""Dump record assembly and CSV export cleaning."""

import os

import pytest
from pyspark.sql import functions as F

from mailrake.plans.jobs import dump_records
from mailrake.sources.dumps import records_from_files, records_from_lines, records_from_text, unwrap
from mailrake.sources.exports import clean_export_lines, split_csv_fields

# An invented dump file: a comment preamble, the header, three records (one broken) and CRLF ends.
DUMP = [
    "# exported for testing",
    "",
    '"file","message"',
    '"box-a/inbox/1.","Message-ID: <1@example.com>',
    "From: a@example.com",
    'Subject: say ""hi""',
    "",
    'bye"',
    '"box-a/not-a-start/ inside body"',
    'end of body"\r',
    '"box-b/sent/2.","From: b@example.com',
    "",
    'text" trailing junk',
    '"box-a/inbox/3.","Message-ID: <3@example.com>',
    "",
    'last"',
]


def lines_frame(spark, lines, path="dumps/x.txt"):
    return spark.createDataFrame([(path, i + 1, l) for i, l in enumerate(lines)], "dump_path string, line_no long, line string")


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 5, 1000])
def test_records_do_not_depend_on_chunking(spark, chunk_lines):
    recs = records_from_lines(lines_frame(spark, DUMP), chunk_lines=chunk_lines).orderBy("record_no").collect()
    assert [r.record_no for r in recs] == [1, 2, 3, 4]
    assert recs[0].record.startswith('"box-a/inbox/1.","Message-ID')
    assert recs[1].record == '"box-a/not-a-start/ inside body"\nend of body"'
    assert recs[3].record == '"box-a/inbox/3.","Message-ID: <3@example.com>\n\nlast"'


def test_unwrap_and_quarantine(spark):
    recs = records_from_lines(lines_frame(spark, DUMP))
    good, bad = unwrap(recs)
    g = good.orderBy("record_no").collect()
    assert [(r.record_no, r.file) for r in g] == [(1, "box-a/inbox/1."), (4, "box-a/inbox/3.")]
    assert g[0].message == 'Message-ID: <1@example.com>\nFrom: a@example.com\nSubject: say "hi"\n\nbye'
    assert sorted(r.record_no for r in bad.collect()) == [2, 3]


def test_text_records_match_line_records(spark):
    content = "\n".join(DUMP)
    df = spark.createDataFrame([(content,)], "content string")
    from_text = df.select(F.posexplode(records_from_text(F.col("content")))).collect()
    from_lines = records_from_lines(lines_frame(spark, DUMP)).orderBy("record_no").collect()
    assert [r.col for r in from_text] == [r.record for r in from_lines]


def test_empty_and_markerless_files(spark):
    recs = records_from_lines(lines_frame(spark, ["", "no marker here", '"file","message"']))
    assert recs.count() == 0
    df = spark.createDataFrame([("",), ("just text",)], "content string")
    assert [r.n for r in df.select(F.size(records_from_text(F.col("content"))).alias("n")).collect()] == [0, 0]


def test_text_is_cut_into_records_once(spark):
    mark = '"box-a/inbox/'
    rows = [(f'{mark}1.","a"\r\n{mark}2.","b"\r',), (f'\n{mark}3.","c"',), (None,)]
    found = spark.createDataFrame(rows, "content string").select(records_from_text(F.col("content")).alias("records"))
    assert [r.records for r in found.collect()] == [[f'{mark}1.","a"', f'{mark}2.","b"'], [f'{mark}3.","c"'], []]
    assert found._jdf.queryExecution().analyzed().toString().splitlines()[0].count("content#") == 1


def test_marker_mid_line_does_not_split(spark):
    recs = records_from_lines(lines_frame(spark, ['"box-a/i/1.","x', 'see "box-a/i/2." here"']))
    assert recs.count() == 1


def test_text_files_read_from_storage(spark, scratch):
    path = os.path.join(scratch, "dump.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(DUMP * 50))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        recs = records_from_files(spark, path)
        assert recs.count() == 4 * 50
        nums = sorted(r.record_no for r in recs.collect())
        assert nums == list(range(1, 201))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sample_dumps_are_split_invariant(spark, sf01):
    lines = spark.read.parquet(os.path.join(sf01, "dump_lines.parquet"))
    a = dump_records(lines).select("dump_path", "record_no", "status", "file", F.sha2("message", 256).alias("h"))
    b = records_from_lines(lines, chunk_lines=7)
    good_b, _ = unwrap(b)
    left = sorted((r.dump_path, r.record_no, r.file, r.h) for r in a.filter("status = 'good'").collect())
    right = sorted(
        (r.dump_path, r.record_no, r.file, r.h)
        for r in good_b.select("dump_path", "record_no", "file", F.sha2("message", 256).alias("h")).collect()
    )
    assert left == right and len(left) > 0


@pytest.mark.parametrize(
    "line,fields",
    [
        ('a,b,"","","x, y",d', ["a", "b", "", "", "x, y", "d"]),
        ("a,b", ["a", "b"]),
        ('"\\"Doe, J\\" <j@example.com>",b', ['"Doe, J" <j@example.com>', "b"]),
        ('"quoted"tail,next', ["quoted", "next"]),
        ('"never closed, still', ["never closed, still"]),
        ("a,,c,", ["a", "", "c", ""]),
        ('"back\\\\slash",x ', ["back\\slash", "x "]),
    ],
)
def test_csv_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "l string")
    assert df.select(split_csv_fields(F.col("l")).alias("f")).collect()[0].f == fields


def test_clean_export_lines(spark):
    header = "From,To,CC,BCC,Subject,Sent-Date"
    lines = [header, "a,b,,,s,d", "", header, "a,b,,,s,d", "short,row\r", '"","","","","",""', header]
    df = spark.createDataFrame([("e.csv", i + 1, l) for i, l in enumerate(lines)], "export_path string, line_no long, line string")
    rows = clean_export_lines(df).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 5, 6, 7]
    assert rows[2].short is True and (rows[2].from_list, rows[2].to_list, rows[2].subject) == ("short", "row", "")
    assert [rows[3][c] for c in ["from_list", "to_list", "cc_list", "bcc_list", "subject", "sent_date"]] == [""] * 6
    assert all(r[c] is not None for r in rows for c in r.__fields__)
