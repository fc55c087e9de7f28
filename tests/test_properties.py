"""Property tests: render then parse is the identity, parsing never drops or fails a row,
and writing the six columns as CSV then cleaning the lines gives them back."""

import glob
import os
import re
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mailrake.operators import extract as X
from mailrake.sinks.csv import write_csv_files
from mailrake.sources.exports import SIX, clean_export_lines

SPECIALS = re.compile(r'[()<>@,;:\\".\[\]]')

names = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('abcXYZ ,.;:"\\()<>@[]é')), min_size=1, max_size=12).filter(
        lambda s: s.strip() != "" and s == s.strip() and "  " not in s
    ),
)
locals_ = st.text(alphabet=st.sampled_from(list("abcdefxyz0123._+-")), min_size=1, max_size=8)
address_lists = st.lists(st.tuples(names, locals_), min_size=1, max_size=6)


def render(name, address):
    if name is None:
        return address
    quoted = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{quoted}" <{address}>'


def expected(name, address):
    if name is None:
        return address
    if SPECIALS.search(name):
        return '"' + name.replace("\\", "\\\\").replace('"', '\\"') + '" <' + address + ">"
    return f"{name} <{address}>"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(address_lists, min_size=1, max_size=25))
def test_rendered_lists_parse_back(spark, batch):
    rows = []
    for i, items in enumerate(batch):
        value = ", ".join(render(n, f"{a}@example.com") for n, a in items)
        rows.append((f"m/{i}", f"From: z@example.com\nTo: {value}\n\nbody"))
    df = spark.createDataFrame(rows, "file string, message string")
    got = {r.file: r for r in X.extract_emails(df).collect()}
    for i, items in enumerate(batch):
        r = got[f"m/{i}"]
        assert r.parse_error is False
        assert r.to_list == "; ".join(expected(n, f"{a}@example.com") for n, a in items)
    rec = X.extract_recipients(df).collect()
    assert sorted((r.file, r.pos, r.name, r.address) for r in rec) == sorted(
        (f"m/{i}", p + 1, n, f"{a}@example.com") for i, items in enumerate(batch) for p, (n, a) in enumerate(items)
    )


# Arbitrary text, including unbalanced quotes, brackets, NUL and line breaks, made up for the test.
noise = st.text(alphabet=st.sampled_from(list('ab:;,"<>()\\=?\r\n\t \x00é')), max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), noise), min_size=1, max_size=40))
def test_every_row_survives_parsing(spark, texts):
    rows = [(f"f/{i}", t if t is None else "To: " + t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file string, message string")
    out = X.extract_emails(df).collect()
    assert sorted(r.file for r in out) == sorted(f for f, _ in rows)
    for r in out:
        assert all(r[c] is not None for c in X.SIX)
        if r.parse_error:
            assert all(r[c] == "" for c in X.SIX)


cells = st.text(alphabet=st.sampled_from(list('ab ,"\\;@é')), max_size=10)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[cells] * 6), min_size=1, max_size=30))
def test_csv_write_then_clean_round_trip(spark, scratch, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SIX))
    out = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    write_csv_files(df, out, n_files=1)
    (part,) = glob.glob(os.path.join(out, "part-*.csv"))
    with open(part, encoding="utf-8") as fh:
        lines = fh.read().split("\n")[:-1]
    line_df = spark.createDataFrame(
        [("e.csv", i + 1, l) for i, l in enumerate(lines)], "export_path string, line_no long, line string"
    )
    cleaned = clean_export_lines(line_df)
    header = "From,To,CC,BCC,Subject,Sent-Date"
    # Cleaning normalises the two-character text "" to the empty string, as it does NULL.
    kept = [tuple("" if c == '""' else c for c in r) for r in rows if ",".join(r) != header]
    assert sorted(tuple(r[c] for c in SIX) for r in cleaned.collect()) == sorted(kept)
