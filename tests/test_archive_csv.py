"""From folders of text files to one clean CSV data set. All messages and values are made up for the tests."""

import os
import re

import pytest

from mailrake.plans.jobs import archive_to_clean_csv
from mailrake.sinks.csv import append_exact_csv, read_exact_csv
from mailrake.sources.dumps import dump_file_records
from mailrake.sources.exports import SIX

MARK = '"smith-a/'
HEADER = "From,To,CC,BCC,Subject,Sent-Date\n"


def record(i, subject="hello"):
    return f'"smith-a/sent/{i}.","From: a{i}@x.example\nTo: b@x.example\nSubject: {subject}\nDate: Mon, 14 May 2001 16:39:00 -0700\n\nSay ""hi""\n{"text " * (i % 50)}"\n'


@pytest.fixture()
def folders(scratch):
    dumps, exports = f"{scratch}/dumps", f"{scratch}/exports"
    os.makedirs(dumps), os.makedirs(exports)
    texts = {
        "plain.txt": '"file","message"\n' + "".join(record(i) for i in range(200)),
        "preamble.txt": '# a comment\n\n"file","message"\n' + record(1, "a, b") + record(2),
        "no-header.txt": record(3, 'back\\slash\\') + '"smith-a/sent/4.","cut off',
        "windows.txt": ('"file","message"\n' + record(5) + record(6)).replace("\n", "\r\n"),
        "empty.txt": "",
        "header-only.txt": '"file","message"\n',
    }
    for name, text in texts.items():
        with open(f"{dumps}/{name}", "w", newline="") as file:
            file.write(text)
    with open(f"{exports}/old.csv", "w", newline="") as file:
        file.write(HEADER + 'c@x.example,"","","","a \\"b\\", c",x\n' + HEADER + '"",,,,"abc\\\n' + ' d , e ,"","",f\\,""\n')
    return dumps, exports


@pytest.mark.parametrize("split", [300, 4096, 1 << 27])
def test_literal_marker_gives_the_records_of_the_pattern(spark, folders, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        literal = dump_file_records(spark, folders[0], MARK)
        assert "Exchange" not in literal._jdf.queryExecution().executedPlan().toString()
        by_pattern = dump_file_records(spark, folders[0], re.compile("\"[a-z]+-[a-z]+/"))
        assert sorted(literal.collect()) == sorted(by_pattern.collect())
        assert literal.count() == 206
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_runs_add_rows_and_keep_every_value(spark, folders, scratch):
    first = archive_to_clean_csv(spark, *folders, f"{scratch}/out", marker=MARK)
    rows = [tuple(row) for row in first.collect()]
    assert len(rows) == 205 + 3
    subjects = [row[4] for row in rows]
    assert {"a, b", "back\\slash\\", 'a "b", c', "abc\\", "f\\"} <= set(subjects)
    assert (" d ", " e ", "", "", "f\\", "") in rows
    assert ("a1@x.example", "b@x.example", "", "", "a, b", "Mon May 14 23:39:00 UTC 2001") in rows
    again = archive_to_clean_csv(spark, *folders, f"{scratch}/out")
    assert sorted(map(tuple, again.collect())) == sorted(rows * 2)
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2
    for name in os.listdir(f"{scratch}/out/csv"):
        if name.startswith("part-"):
            with open(f"{scratch}/out/csv/{name}") as file:
                assert file.read().count("From") == 1


def test_any_value_reads_back(spark, scratch):
    values = ["a", "", ",", '"', '\\"', "\\", '"\\', "a\nb", "a\r\nb", "\r", " x ", "\t", '""x', "'", "#", "é ", "a\\\\", '\n"', "\\n"]
    rows = [tuple(values[(i + j * 7) % len(values)] for j in range(6)) for i in range(len(values))]
    append_exact_csv(spark.createDataFrame(rows, ", ".join(f"{name} string" for name in SIX)), f"{scratch}/csv")
    assert sorted(map(tuple, read_exact_csv(spark, f"{scratch}/csv", line_breaks=True).collect())) == sorted(rows)


def test_nothing_to_write(spark, scratch):
    os.makedirs(f"{scratch}/none")
    with open(f"{scratch}/none/empty.txt", "w"):
        pass
    assert archive_to_clean_csv(spark, f"{scratch}/none", f"{scratch}/none", f"{scratch}/out").count() == 0
