"""Traffic and time reports against pandas recomputations from the per-message parse."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailrake.operators import extract as X
from mailrake.plans import approx, models, timeline, traffic
from mailrake.plans.parsing import dedupe_by_message_id


@pytest.fixture(scope="module")
def base(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    mail = spark.read.parquet(os.path.join(tables, "mail_messages.parquet")).dropDuplicates(["file"])
    reps = dedupe_by_message_id(spark, tables).select("message_key", "file")
    rows = mail.join(reps, "file")
    sender = X.extract_sender(rows, keep=("message_key",)).toPandas()
    rec = X.extract_recipients(rows, keep=("message_key",)).toPandas()
    rec["address"] = rec["address"].str.strip().str.lower()
    sent = X.parse_sent_date(rows, keep=("message_key",)).select(
        "message_key", F.col("sent_at").cast("string").alias("sent_at")
    ).toPandas()
    sent["sent_at"] = pd.to_datetime(sent["sent_at"])
    msgs = sender.merge(sent, on="message_key")
    return tables, msgs, rec


def frame(df, cols):
    return df.select(*cols).toPandas().sort_values(cols).reset_index(drop=True)


def same(got, want, cols):
    g = got[cols].sort_values(cols).reset_index(drop=True)
    w = want[cols].sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_sender_volume(spark, base):
    tables, msgs, rec = base
    m = msgs.dropna(subset=["sender_address"])
    n_rec = rec.groupby("message_key").size().rename("n_r")
    m = m.join(n_rec, on="message_key").fillna({"n_r": 0})
    want = m.groupby("sender_address").agg(
        n_messages=("message_key", "size"), n_recipients=("n_r", "sum"), n_dated=("sent_at", "count")
    ).reset_index().rename(columns={"sender_address": "sender"})
    got = traffic.sender_volume(spark, tables).toPandas()
    same(got, want, ["sender", "n_messages", "n_recipients", "n_dated"])


def test_communication_edges_and_pairs(spark, base):
    tables, msgs, rec = base
    j = rec.merge(msgs.dropna(subset=["sender_address"])[["message_key", "sender_address"]], on="message_key")
    j = j.rename(columns={"sender_address": "sender", "address": "recipient"})
    per = j.groupby(["message_key", "sender", "recipient"]).agg(
        t=("kind", lambda k: int((k == "To").any())),
        c=("kind", lambda k: int((k == "CC").any())),
        b=("kind", lambda k: int((k == "BCC").any())),
    ).reset_index()
    want = per.groupby(["sender", "recipient"]).agg(
        n_messages=("message_key", "size"), n_to=("t", "sum"), n_cc=("c", "sum"), n_bcc=("b", "sum")
    ).reset_index()
    got = traffic.communication_edges(spark, tables).toPandas()
    same(got, want, ["sender", "recipient", "n_messages", "n_to", "n_cc", "n_bcc"])

    e = want[want.sender != want.recipient]
    d = {(r.sender, r.recipient): r.n_messages for r in e.itertuples()}
    pairs = {}
    for (s, r), n in d.items():
        a, b = min(s, r), max(s, r)
        pairs.setdefault((a, b), [0, 0])[0 if s == a else 1] += n
    recip = sorted((a, b, x, y) for (a, b), (x, y) in pairs.items() if x > 0 and y > 0)
    got_recip = sorted(tuple(r) for r in traffic.reciprocal_pairs(spark, tables).collect())
    assert got_recip == recip
    top = sorted(((x + y, a, b, x, y) for (a, b), (x, y) in pairs.items()), key=lambda t: (-t[0], t[1], t[2]))[:20]
    got_top = [(r.n_messages, r.a, r.b, r.a_to_b, r.b_to_a) for r in traffic.top_correspondent_pairs(spark, tables).orderBy("rank").collect()]
    assert got_top == top


def test_recipient_reports(spark, base):
    tables, msgs, rec = base
    want = rec.drop_duplicates(["message_key", "address", "kind"]).groupby(["address", "kind"]).size().rename("n_messages").reset_index()
    same(traffic.recipient_volume(spark, tables).toPandas(), want, ["address", "kind", "n_messages"])
    rec = rec.assign(domain=rec.address.map(lambda a: a.rsplit("@", 1)[1] if "@" in a else ""))
    dom = rec.groupby("domain").agg(n_messages=("message_key", "nunique"), n_addresses=("address", "nunique")).reset_index()
    same(traffic.recipient_domain_volume(spark, tables).toPandas(), dom, ["domain", "n_messages", "n_addresses"])
    counts = rec.drop_duplicates(["message_key", "address"]).groupby("address").size()
    exact = counts.sort_values(ascending=False)
    got = approx.approx_top_recipients(spark, tables).toPandas()
    twentieth = exact.iloc[19]
    assert set(exact[exact >= 1.1 * twentieth].index) <= set(got.address)
    for r in got.itertuples():
        assert abs(r.n_est - counts[r.address]) <= 0.02 * counts[r.address]


def test_time_reports(spark, base):
    tables, msgs, rec = base
    m = msgs.dropna(subset=["sent_at"])
    daily = m.groupby(m.sent_at.dt.date).agg(n_messages=("message_key", "size"), n_senders=("sender_address", "nunique"))
    daily = daily.reset_index().rename(columns={"sent_at": "day"})
    got = timeline.daily_volume(spark, tables).toPandas()
    same(got, daily, ["day", "n_messages", "n_senders"])
    s = m.dropna(subset=["sender_address"]).assign(month=lambda x: x.sent_at.dt.strftime("%Y-%m"))
    first = s.groupby("sender_address").month.min()
    act = s.groupby("month").agg(n_active=("sender_address", "nunique"), n_messages=("message_key", "size"))
    new = s.assign(f=s.sender_address.map(first)).query("f == month").groupby("month").sender_address.nunique()
    act["n_new"] = new.reindex(act.index).fillna(0).astype(int)
    same(timeline.monthly_active_senders(spark, tables).toPandas(), act.reset_index(), ["month", "n_active", "n_new", "n_messages"])
    per = s.groupby(["month", "sender_address"]).size().rename("n").reset_index()
    per = per.sort_values(["month", "n", "sender_address"], ascending=[True, False, True])
    per["rank"] = per.groupby("month").cumcount() + 1
    top = per[per["rank"] <= 3].rename(columns={"sender_address": "sender", "n": "n_messages"})
    same(timeline.monthly_top_senders(spark, tables).toPandas(), top, ["month", "rank", "sender", "n_messages"])
    est = approx.approx_distinct_senders(spark, tables).toPandas().set_index("month").n_senders_est
    for month, n in act.n_active.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_rolling_counts(spark, base):
    tables, msgs, rec = base
    m = msgs.dropna(subset=["sent_at", "sender_address"]).assign(day=lambda x: x.sent_at.dt.normalize())
    daily = m.groupby(["sender_address", "day"]).size().rename("n_day").reset_index()
    out = []
    for r in daily.itertuples():
        sel = daily[(daily.sender_address == r.sender_address) & (daily.day <= r.day) & (daily.day >= r.day - pd.Timedelta(days=6))]
        out.append(sel.n_day.sum())
    daily["n_7d"] = out
    daily["day"] = daily.day.dt.date
    daily = daily.rename(columns={"sender_address": "sender"})
    same(timeline.rolling_sender_counts(spark, tables).toPandas(), daily, ["sender", "day", "n_day", "n_7d"])


def test_folder_model_learns_predictable_folders(spark):
    import random

    rnd = random.Random(9)
    topics = {"legal": ["contract", "clause", "counsel"], "trading": ["gas", "power", "desk"], "inbox": ["lunch", "hello", "thanks"]}
    rows = []
    for i in range(600):
        folder = rnd.choice(sorted(topics))
        words = [rnd.choice(topics[folder]) for _ in range(5)] + [rnd.choice(["the", "a", "of"]) for _ in range(5)]
        rows.append((f"m{i}", folder, words, "test" if i % 5 == 0 else "train"))
    data = spark.createDataFrame(rows, "message_key string, folder string, tokens array<string>, split string")
    p = models.train_folder_classifier(data).toPandas()
    test = p[p.split == "test"]
    assert (test.folder == test.predicted_folder).mean() > 0.95


def test_folder_classifier_on_archive(spark, data_root):
    """Folders in the sample archive are close to independent of content, so the model can
    only be held to the majority-folder rate there (within two points)."""
    tables = os.path.join(data_root, "sf0.1")
    p = models.folder_classifier(spark, tables).toPandas()
    test = p[p.split == "test"]
    train = p[p.split == "train"]
    assert len(test) > 0 and len(train) > len(test)
    assert p.message_key.is_unique
    majority = train.folder.value_counts().idxmax()
    baseline = (test.folder == majority).mean()
    accuracy = (test.folder == test.predicted_folder).mean()
    assert accuracy >= baseline - 0.02


def test_topic_clusters_assign_every_message_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    t = models.topic_clusters(spark, tables).toPandas()
    assert t.message_key.is_unique
    assert t.groupby("topic").size().to_dict() == t.groupby("topic").topic_size.first().to_dict()
    assert all(len(w) > 0 for w in t.top_words)


def test_body_length_quantiles_within_rank_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    from mailrake.operators.messages import messages

    mail = spark.read.parquet(os.path.join(tables, "mail_messages.parquet"))
    m = messages(mail, ["body"]).select(
        F.substring_index("file", "/", 1).alias("mailbox"), F.coalesce(F.length("body"), F.lit(0)).alias("n")
    ).toPandas()
    got = approx.approx_body_length_quantiles(spark, tables).toPandas().set_index("mailbox")
    for mailbox, g in m.groupby("mailbox"):
        lengths = sorted(g.n)
        n = len(lengths)
        row = got.loc[mailbox]
        assert row.n_messages == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = row[col]
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks, (mailbox, col)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (mailbox, col, value)


def test_message_table_round_trip(spark, data_root, scratch):
    from mailrake.plans import tables

    sf = os.path.join(data_root, "sf0.01")
    t = tables.message_table(spark, sf, out_dir=os.path.join(scratch, "messages"))
    dedupe = dedupe_by_message_id(spark, sf)
    got = sorted((r.message_key, r.file, r.n_rows, r.n_mailboxes) for r in t.collect())
    want = sorted(tuple(r) for r in dedupe.collect())
    assert got == want
    months = {r.month for r in t.select("month").distinct().collect()}
    dated = t.filter(F.col("sent_at").isNotNull()).select(F.date_format("sent_at", "yyyy-MM").alias("m"), "month").collect()
    assert all(r.m == r.month for r in dated)
    assert "__none__" in months or t.filter(F.col("sent_at").isNull()).count() == 0


def test_heatmap_in_another_zone(spark, base):
    tables, msgs, rec = base
    local = msgs.dropna(subset=["sent_at"]).sent_at.dt.tz_localize("UTC").dt.tz_convert("Asia/Kolkata")
    want = pd.DataFrame({"weekday": local.dt.dayofweek + 1, "hour": local.dt.hour}).groupby(["weekday", "hour"]).size()
    want = want.rename("n_messages").reset_index()
    got = timeline.weekday_hour_heatmap(spark, tables, zone="Asia/Kolkata").toPandas()
    same(got, want, ["weekday", "hour", "n_messages"])
