"""Streaming jobs: many micro-batches, stops and restarts give the one-batch result."""

import os

import pyarrow.parquet as pq
import pytest

from mailrake.streaming import jobs as S
from mailrake.streaming.landing import read_batches


def stage(src, folder, n_slices, first=0, last=None):
    """Write landing rows, in arrival order, as Parquet slices with increasing file times."""
    table = pq.read_table(src).sort_by([("arrived_at", "ascending"), ("path", "ascending")])
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // n_slices)
    last = n_slices if last is None else last
    for i in range(first, last):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"slice-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


JOBS = [
    "incremental_ingest",
    "stream_sender_counts",
    "stream_new_correspondents",
    "stream_dedup_redeliveries",
    "stream_dedup_messages",
    "stream_mailbox_arrivals",
    "stream_late_mail_windows",
    "upsert_message_table",
]


@pytest.mark.parametrize("job", JOBS)
def test_restarts_match_single_batch(spark, data_root, scratch, job):
    src = os.path.join(data_root, "odd", "landing_files.parquet")
    fn = getattr(S, job)
    once = rows(fn(spark, None, out_dir=os.path.join(scratch, "once"), landing=src.replace(".parquet", ".parque[t]")))

    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    stage(src, landing, 7, 0, 3)
    fn(spark, None, out_dir=out, landing=landing, max_files_per_trigger=1)
    stage(src, landing, 7, 3, 7)
    twice = rows(fn(spark, None, out_dir=out, landing=landing, max_files_per_trigger=2))
    again = rows(fn(spark, None, out_dir=out, landing=landing, max_files_per_trigger=2))
    assert twice == once
    assert again == once
    assert len(once) > 0


def test_ingest_reads_each_path_once(spark, data_root, scratch):
    src = os.path.join(data_root, "odd", "landing_files.parquet")
    landing = os.path.join(scratch, "landing")
    stage(src, landing, 5)
    got = S.incremental_ingest(spark, None, out_dir=os.path.join(scratch, "o"), landing=landing, max_files_per_trigger=1)
    keys = [(r.path, r.record_no) for r in got.collect()]
    assert len(keys) == len(set(keys))
    table = pq.read_table(src).to_pandas()
    assert {p for p, _ in keys} <= set(table["path"])


def test_late_windows_run(spark, data_root, scratch):
    src = os.path.join(data_root, "odd", "landing_files.parquet")
    landing = os.path.join(scratch, "landing")
    stage(src, landing, 4)
    out = os.path.join(scratch, "o")
    first = rows(S.stream_late_mail_windows(spark, None, out_dir=out, landing=landing, max_files_per_trigger=1))
    again = rows(S.stream_late_mail_windows(spark, None, out_dir=out, landing=landing, max_files_per_trigger=1))
    assert first == again
    assert all(r[2] > 0 for r in first)


def test_late_mail_is_told_by_its_own_delay(spark, scratch):
    # Messages made up for the test: sent an hour before arrival, two days before, and delivered again.
    def delivery(path, arrived, sent):
        return path, arrived, f'"file","message"\n"doe-j/inbox/1.","Message-ID: <1@example.com>\nDate: {sent}\nFrom: a@example.com\n\nhello"\n'

    deliveries = [
        delivery("landing/doe-j/1", "2001-05-10 12:00:00", "Thu, 10 May 2001 11:00:00 +0000"),
        delivery("landing/doe-j/2", "2001-05-10 12:00:00", "Tue, 8 May 2001 11:00:00 +0000"),
        delivery("landing/doe-j/1", "2001-05-10 13:00:00", "Thu, 10 May 2001 11:00:00 +0000"),
    ]
    table = spark.createDataFrame(deliveries, "path string, arrived_at string, content string")
    table.withColumn("arrived_at", table["arrived_at"].cast("timestamp")).coalesce(1).write.parquet(f"{scratch}/landing")
    got = S.stream_late_mail_windows(spark, None, out_dir=f"{scratch}/out", landing=f"{scratch}/landing")
    assert [(str(r["window_start"]), r["n_messages"]) for r in got.collect()] == [("2001-05-10 11:00:00", 1)]


def test_only_missing_batches_count_as_none(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    for name in ("missing", "empty"):
        assert read_batches(spark, f"{tmp_path}/{name}", "path STRING").isEmpty()
    spark.range(1).write.parquet(f"{tmp_path}/mixed/batch_id=1")
    spark.range(1).write.parquet(f"{tmp_path}/mixed/other=1")
    with pytest.raises(Exception, match="CONFLICTING_PARTITION_COLUMN_NAMES"):
        read_batches(spark, f"{tmp_path}/mixed", "path STRING")
