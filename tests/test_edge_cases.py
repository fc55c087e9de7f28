"""Hand-written expectations for line ends, CSV fields, group labels, words and loop limits."""

import glob

import pytest
from pyspark.sql import functions as F

from mailrake.functions.addresses import address_items
from mailrake.functions.text import body_words
from mailrake.operators.graph import connected_components
from mailrake.plans.parsing import extract_emails, quarantine_malformed
from mailrake.sinks.csv import write_csv_files
from mailrake.sources.dumps import read_dump_lines, strip_cr
from mailrake.sources.exports import SIX, clean_export_lines, split_csv_fields


def values(spark, rows, column):
    return [r[0] for r in spark.createDataFrame([(x,) for x in rows], "x string").select(column(F.col("x"))).collect()]


def test_empty_first_fields(spark):
    lines = [",b,c", ",,", ",x@y", "a", "", '"a,b",,"c"tail,d']
    assert values(spark, lines, split_csv_fields) == [["", "b", "c"], ["", "", ""], ["", "x@y"], ["a"], [""], ["a,b", "", "c", "d"]]


def test_clean_export_binds_fields_by_position(spark):
    lines = ["From,To,CC,BCC,Subject,Sent-Date", ',b@x.example,,"","Re: a, b",now', "From,To,CC,BCC,Subject,Sent-Date"]
    df = spark.createDataFrame([("e", i, x) for i, x in enumerate(lines)], "export_path string, line_no long, line string")
    assert [tuple(r[c] for c in SIX) for r in clean_export_lines(df).collect()] == [("", "b@x.example", "", "", "Re: a, b", "now")]


def test_one_carriage_return_is_stripped(spark):
    assert values(spark, ["a\r\r", "a\r", "a", "\rb"], strip_cr) == ["a\r", "a", "a", "\rb"]


def test_only_line_feeds_end_lines(spark, scratch):
    with open(f"{scratch}/dump.txt", "w", newline="") as file:
        file.write("a\rb\r\nc\n")
    assert sorted(r["line"] for r in read_dump_lines(spark, f"{scratch}/dump.txt").collect()) == ["a\rb\r", "c"]


def test_group_labels_are_dropped(spark):
    value = ['"team a": a@x.example, b@x.example;', 'team: "Last, First" <c@x.example>;']
    found = values(spark, value, lambda c: F.transform(address_items(F.array(c)), lambda a: a["address"]))
    assert found == [["a@x.example", "b@x.example"], ["c@x.example"]]


def test_words_are_found_before_lower_casing(spark):
    assert values(spark, ["İstanbul, 2001!", None, "--"], body_words) == [["i̇stanbul", "2001"], [], []]


@pytest.mark.parametrize("order_by", [(), ("subject",)])
def test_exact_number_of_files(spark, scratch, order_by):
    rows = spark.createDataFrame([[str(i)] * 6 for i in range(8)], ", ".join(f"{c} string" for c in SIX))
    write_csv_files(rows, f"{scratch}/csv", n_files=8, order_by=order_by)
    assert len(glob.glob(f"{scratch}/csv/*.csv")) == 8


def test_unfinished_components_fail(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_iter=1)


def test_quarantine_writes_both_tables(spark, sf001, scratch):
    bad = quarantine_malformed(spark, sf001, out_dir=f"{scratch}/out")
    good = spark.read.parquet(f"{scratch}/out/emails")
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == bad.count()
    assert good.count() + bad.count() == extract_emails(spark, sf001).count()
