"""Reply tracking over a landing folder of text files. All messages are made up for the tests."""

import os

from mailrake.streaming.keyed import track_replies


def text(*messages):
    """A dump file; each message is (id, ids in In-Reply-To, minute of sending)."""
    out = '"file","message"\n'
    for i, (message_id, answered, minute) in enumerate(messages):
        headers = f"From: a@x.example\nDate: Mon, 14 May 2001 16:{minute:02}:00 +0000\n" if minute is not None else "From: a@x.example\n"
        headers += f"Message-ID: {message_id}\n" if message_id else ""
        headers += f"In-Reply-To: {answered}\n" if answered else ""
        out += f'"doe-j/inbox/{i}.","{headers}\nhello"\n'
    return out


FILES = {
    "doe-j/1.txt": text(("<a>", None, 1), ("<b>", "<a>", 5), (None, "<a> and <zz>", 3)),
    "doe-j/2.txt": text(("<c>", "<a> <c> <d>", None), ("<b>", "<a>", 4)),
    "a b+c/3.txt": text(("<d>", None, 9), ("<e>", "<d>", 2), ("<f>", "<E>", 2)),
    "doe-j/4.txt": text(("<a>", None, 1), (None, None, None)) + '"doe-j/cut',
}
EXPECTED = [
    ("<a>", 3, "16:03"),
    ("<b>", 0, None),
    ("<c>", 0, None),
    ("<d>", 2, "16:02"),
    ("<e>", 0, None),
    ("<f>", 0, None),
    ("doe-j/1.txt:3", 0, None),
    ("doe-j/4.txt:2", 0, None),
]


def land(folder, names, time=1_000_000):
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as file:
            file.write(FILES[name])
        os.utime(path, (time + i, time + i))


def found(df):
    return sorted((r["message_key"], r["n_replies"], r["first_reply_at"] and r["first_reply_at"].strftime("%H:%M")) for r in df.collect())


def test_order_batches_and_restarts_change_nothing(spark, scratch):
    names = list(FILES)
    land(f"{scratch}/one", names)
    assert found(track_replies(spark, f"{scratch}/one", f"{scratch}/out-one")) == EXPECTED
    os.makedirs(f"{scratch}/two")
    assert found(track_replies(spark, f"{scratch}/two", f"{scratch}/out-two", 1)) == []
    for i, part in enumerate((names[:1:-1], names[:1], names[1:2], [])):
        land(f"{scratch}/two", part, 1_000_000 + 10 * i)
        last = found(track_replies(spark, f"{scratch}/two", f"{scratch}/out-two", 1))
    assert last == EXPECTED


def test_many_small_files_share_a_batch(spark, scratch):
    os.makedirs(f"{scratch}/many")
    for i in range(1100):
        with open(f"{scratch}/many/{i}.txt", "w") as file:
            file.write(text((f"<{i}>", f"<{i - 1}>", 1)))
    rows = found(track_replies(spark, f"{scratch}/many", f"{scratch}/out"))
    assert rows == sorted((f"<{i}>", int(i < 1099), "16:01" if i < 1099 else None) for i in range(1100))
    assert [name for name in os.listdir(f"{scratch}/out/_checkpoint/commits") if name.isdigit()] == ["0"]
