"""The word index, mbox files and the typed table of exports. All people and messages are made up for the tests."""

import glob
import mailbox
from urllib.parse import unquote

from mailrake.plans.conversion import export_to_mail_table, mailbox_to_mbox
from mailrake.plans.word_index import find_phrase, search_index, word_positions

MAIL = [
    ("ann/1", "Message-ID: <1>\nSubject: Gas price\nFrom: Ann <ann@x.example>\nDate: Tue, 1 May 2001 05:09:00 +0000\n\nThe gas price, the GAS price.\r\nFrom here on\r>From there\nFromage"),
    ("ann/1", "Message-ID: <1>\nSubject: Gas price\nFrom: Ann <ann@x.example>\nDate: Tue, 1 May 2001 05:09:00 +0000\n\nThe gas price, the GAS price.\r\nFrom here on\r>From there\nFromage"),
    ("bob/2", 'From: "broken\n\nno end\n'),
    ("bob/3", ""),
    ("bob/4", None),
]


def write_mail(spark, folder):
    spark.createDataFrame(MAIL, "file string, message string").write.parquet(f"{folder}/mail_messages.parquet")


def test_index_and_phrases(spark, tmp_path):
    write_mail(spark, tmp_path)
    rows = {(r["word"], r["field"]): r["positions"] for r in search_index(spark, str(tmp_path), f"{tmp_path}/index").collect()}
    assert rows["gas", "subject"] == [1] and rows["gas", "body"] == [2, 5] and rows["from", "body"] == [7, 10]
    for field, size in (("subject", 2), ("body", 12)):
        assert sorted(p for (_, f), positions in rows.items() if f == field for p in positions) == list(range(1, size + 1))

    def places(phrase):
        return sorted((r["field"], r["position"]) for r in find_phrase(spark, f"{tmp_path}/index", phrase).collect())

    assert places("GAS price") == [("body", 2), ("body", 5), ("subject", 1)]
    assert places("the gas price the gas") == [("body", 1)] and places("price gas") == places("...") == []


def test_mbox_files_open_in_mail_programs(spark, tmp_path):
    write_mail(spark, tmp_path)
    rows = {r["file"]: (r["mailbox"], r["entry"]) for r in mailbox_to_mbox(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert rows["bob/2"] == ("bob", 'From MAILER-DAEMON Thu Jan  1 00:00:00 1970\nFrom: "broken\n\nno end\n\n')
    assert rows["ann/1"][1].startswith("From ann@x.example Tue May  1 05:09:00 2001\nMessage-ID: <1>\n")
    assert rows["ann/1"][1].endswith("\n>From here on\n>>From there\nFromage\n\n") and len(rows) == 2
    files = {unquote(path.split("mailbox=")[1].split("/")[0]): path for path in glob.glob(f"{tmp_path}/out/mbox/mailbox=*/part-*")}
    for name, path in files.items():
        assert open(path, newline="").read() == "".join(entry for box, entry in rows.values() if box == name)
    assert [m["Subject"] for m in mailbox.mbox(files["ann"])] == ["Gas price"] and set(files) == {"ann", "bob"}


def test_export_table(spark, tmp_path):
    header = "From,To,CC,BCC,Subject,Sent-Date"
    row = '"\\"Lee; Ann\\" <Ann@x.example>; bob@x.example;; Bob@x.example","a (b",,,hi, Tue May 15 05:09:00 PST 2001 '
    other = 'c@x.example,,,,hi,Tue Feb 30 05:09:00 IST 2001'
    files = {
        "twice-two": [header, row, row, header, row, row + "\r", header, row, row, header, row, row],
        "not-repeated": [header, row, other, header, other, row],
        "headers": [header] * 4,
        "odd-end": [header, other, header, other, header],
    }
    lines = [(name, 10 * i + 3, line) for name, texts in files.items() for i, line in enumerate(texts)]
    spark.createDataFrame(lines, "export_path string, line_no long, line string").write.parquet(f"{tmp_path}/export_lines.parquet")
    found = export_to_mail_table(spark, str(tmp_path)).selectExpr("*", "string(sent_at) as printed").collect()
    rows = {(r["export_path"], r["line_no"]): r for r in found}
    assert sorted(rows) == [("not-repeated", 13), ("not-repeated", 23), ("not-repeated", 43), ("not-repeated", 53), ("odd-end", 13), ("odd-end", 33), ("twice-two", 13), ("twice-two", 23)]
    first = rows["twice-two", 13]
    assert first["from_addresses"] == ["Ann@x.example", "bob@x.example", "Bob@x.example"] and first["to_addresses"] == first["cc_addresses"] == []
    assert first["printed"] == "2001-05-14 23:39:00" and first["subject"] == "hi"
    assert rows["odd-end", 13]["printed"] is None


def test_word_positions_need_no_aggregation(spark):
    texts = [("m1", "body", ["b", "a", "b", "é"]), ("m2", "body", []), ("m2", "subject", ["b"]), ("m1", "subject", ["a", "a"])]
    found = word_positions(spark.createDataFrame(texts, "message_key string, field string, words array<string>").coalesce(1))
    assert sorted((r["message_key"], r["field"], r["word"], r["positions"]) for r in found.collect()) == [
        ("m1", "body", "a", [2]), ("m1", "body", "b", [1, 3]), ("m1", "body", "é", [4]), ("m1", "subject", "a", [1, 2]), ("m2", "subject", "b", [1])
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Sort" not in plan and "Exchange" not in plan
