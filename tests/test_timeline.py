"""Sessions against a brute-force sort of each sender's messages."""

import datetime as dt
import random

from mailrake.plans.timeline import reply_latency, sessions


def brute(rows, gap):
    out = []
    by = {}
    for s, t in rows:
        by.setdefault(s, []).append(t)
    for s, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap * 60:
                out.append((s, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((s, start, prev, n))
    return sorted(out)


def test_sessions_cross_midnight_and_ties(spark):
    rnd = random.Random(2)
    base = dt.datetime(2001, 1, 1, 22, 0)
    rows = []
    for s in ["hot@example.com", "b@example.com", "c@example.com"]:
        t = base
        for _ in range(300 if s.startswith("hot") else 40):
            t += dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 90, 600, 1500, 3000]))
            rows.append((s, t))
    rows.append(("c@example.com", dt.datetime(2001, 1, 3, 23, 50)))
    rows.append(("c@example.com", dt.datetime(2001, 1, 4, 0, 10)))
    df = spark.createDataFrame(rows, "sender string, sent_at timestamp")
    got = sorted(tuple(r) for r in sessions(df, 30).select("sender", "session_start", "session_end", "n_messages").collect())
    assert got == brute(rows, 30)


def test_reply_latency_parses_mail_once(spark, scratch):
    def mail(key, minute, parent=None):
        # Invented messages; addresses use the reserved example domain.
        ids = (f"Message-ID: {key}\n" if key else "") + (f"In-Reply-To: {parent}\n" if parent else "")
        return f"{ids}Date: 1 Jan 2001 00:{minute:02d}:00 +0000\nFrom: {minute}@example.com\n\nbody"

    rows = [
        ("a/1", mail("<1>", 0)),
        ("b/1", mail("<1>", 0)),
        ("a/2", mail("<2>", 5, "<1>")),
        ("a/2", mail("<2>", 5, "<1>")),
        ("a/3", mail("<3>", 7, "<3>")),
        ("a/4", mail("<4>", 9, "<gone>")),
        (None, mail(None, 10, "<1>")),
        ("a/5", mail(None, 11, "<2>")),
        ("a/6", None),
    ]
    spark.createDataFrame(rows, "file string, message string").write.parquet(f"{scratch}/mail_messages.parquet")
    found = reply_latency(spark, scratch)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("<2>", "<1>", 300, "5@example.com", "0@example.com"),
        ("file:a/5", "<2>", 360, "11@example.com", "5@example.com"),
    ]
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final
