"""CSV and Parquet sinks: exact bytes, empty batches, compaction and month partitions."""

import glob
import os

from mailrake.sinks.csv import merge_csv_export, read_csv_export, write_csv_append, write_csv_files
from mailrake.sinks.parquet import write_partitioned

SIX = "from_list string, to_list string, cc_list string, bcc_list string, subject string, sent_date string"


def rows(spark, data):
    return spark.createDataFrame(data, SIX)


def csv_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    return [open(p, encoding="utf-8").read() for p in parts]


def test_empty_frame_writes_nothing(spark, scratch):
    out = os.path.join(scratch, "csv")
    assert write_csv_append(rows(spark, []), out) is False
    assert not os.path.exists(out)


def test_csv_bytes(spark, scratch):
    out = os.path.join(scratch, "csv")
    data = [("a@example.com", "b@example.com; c@example.com", "", "", 'Re: plan, "final"', "")]
    write_csv_files(rows(spark, data), out, n_files=1)
    (text,) = csv_text(out)
    assert text == (
        "From,To,CC,BCC,Subject,Sent-Date\n"
        'a@example.com,b@example.com; c@example.com,"","","Re: plan, \\"final\\"",""\n'
    )


def test_two_appends_then_merge_in_order(spark, scratch):
    src = os.path.join(scratch, "appended")
    first = [(f"a{i}", "t", "", "", f"s{i:02d}", "") for i in range(10)]
    second = [(f"b{i}", "t", "", "", f"s{i + 10:02d}", " padded ") for i in range(4)]
    write_csv_append(rows(spark, first), src)
    write_csv_append(rows(spark, second).repartition(2), src)
    dst = os.path.join(scratch, "merged")
    back = merge_csv_export(spark, src, dst, n_files=3, order_by=["subject"])
    texts = csv_text(dst)
    assert len(texts) == 3
    assert all(t.count("From,To,CC,BCC,Subject,Sent-Date") == 1 for t in texts)
    subjects = [line.split(",")[4] for t in texts for line in t.splitlines()[1:]]
    assert subjects == [f"s{i:02d}" for i in range(14)]
    assert sorted(tuple(r) for r in back.collect()) == sorted(first + second)
    assert os.path.exists(src)


def test_read_back_normalises_empty(spark, scratch):
    out = os.path.join(scratch, "csv")
    write_csv_files(rows(spark, [(None, "", '""', "x", "y", "z")]), out)
    assert [tuple(r) for r in read_csv_export(spark, out).collect()] == [("", "", "", "x", "y", "z")]


def test_partitioned_rerun_overwrites_only_its_months(spark, scratch):
    out = os.path.join(scratch, "pq")
    df = spark.createDataFrame([("a", "2001-01"), ("b", "2001-02")], "v string, month string")
    write_partitioned(df, out, "month")
    write_partitioned(spark.createDataFrame([("c", "2001-02")], "v string, month string"), out, "month")
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("v", "month").collect())
    assert got == [("a", "2001-01"), ("c", "2001-02")]


def test_merged_file_is_read_in_splits(spark, scratch):
    """Values with quotes, commas, backslashes and lone carriage returns stay whole where a file is split; only line breaks prevent splits."""
    data = [(f"a{i}@x.example", 'say "hi", b', "c\\d", "mid\rdle", f"{i}" * 9, "end\r") for i in range(400)]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    for name, extra, split in (("plain", [], True), ("broken", [("two\nlines", "", "", "", "", "")], False)):
        src, dst = f"{scratch}/{name}", f"{scratch}/{name}-merged"
        write_csv_append(rows(spark, data + extra), src)
        back = merge_csv_export(session, src, dst)
        assert sorted(tuple(r) for r in back.collect()) == sorted(data + extra)
        assert (back.rdd.getNumPartitions() > 1) == split
