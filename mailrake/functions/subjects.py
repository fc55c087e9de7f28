"""Subjects: RFC 2047 encoded words and reply/forward prefixes.

Encoded words ``=?charset?B?text?=`` (base64) and ``=?charset?Q?text?=`` (``_`` is a space,
``=XX`` a byte) are decoded from the named charset. White space between two adjacent encoded
words is dropped. A word with an unknown charset or bad bytes stays as written.

Charset tables live in Python's codec registry, which the JVM cannot reach, so decoding is
one Arrow-batched pandas UDF. It only receives subjects that contain ``=?``; every other
row passes NULL and the subject is kept as it is, JVM-side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODED_WORD = r"=\?([^?\s]+)\?([BbQq])\?([^?\s]*)\?="
# Reply and forward prefixes that subject normalisation strips.
PREFIX_WORDS = ["re", "fwd", "fw"]
_ONE_PREFIX = r"\s*(" + "|".join(PREFIX_WORDS) + r") *:\s*"
PREFIX_RUN = r"(?i)^(?:" + _ONE_PREFIX + r")+"


def _make_decoder():
    """Build the decoder as a closure, so it is shipped to Python workers by value and
    works even where executors cannot import this package."""

    def decode_word(charset, encoding, text):
        import base64
        import binascii
        import codecs

        try:
            codecs.lookup(charset)
        except LookupError:
            return None
        try:
            if encoding in "Bb":
                raw = base64.b64decode(text.encode("ascii"), validate=True)
            else:
                out = bytearray()
                i = 0
                while i < len(text):
                    ch = text[i]
                    if ch == "_":
                        out.append(0x20)
                    elif ch == "=":
                        pair = text[i + 1 : i + 3]
                        if len(pair) != 2 or any(c not in "0123456789abcdefABCDEF" for c in pair):
                            return None
                        out.append(int(pair, 16))
                        i += 2
                    else:
                        out.extend(ch.encode("ascii"))
                    i += 1
                raw = bytes(out)
            return raw.decode(charset)
        except (binascii.Error, UnicodeError, ValueError, LookupError):
            return None

    def decode_text(s, pattern=ENCODED_WORD):
        import re

        if s is None or s != s:
            return None
        out = []
        pos = 0
        last_was_word = False
        for m in re.finditer(pattern, s):
            gap = s[pos : m.start()]
            if not (last_was_word and gap != "" and gap.isspace()):
                out.append(gap)
            decoded = decode_word(m.group(1), m.group(2), m.group(3))
            out.append(m.group(0) if decoded is None else decoded)
            pos = m.end()
            last_was_word = True
        out.append(s[pos:])
        return "".join(out)

    return decode_text


decode_subject_text = _make_decoder()


def _make_batch_udf():
    decode_text = _make_decoder()

    def decode_batch(subjects: pd.Series) -> pd.Series:
        return subjects.map(decode_text)

    return F.pandas_udf(decode_batch, "string")


_decode_batch = None


def decode_encoded_words(subject: Column) -> Column:
    """Decoded subject; rows without ``=?`` never leave the JVM."""
    global _decode_batch
    if _decode_batch is None:
        _decode_batch = _make_batch_udf()
    encoded = subject.contains("=?")
    return F.when(encoded, _decode_batch(F.when(encoded, subject))).otherwise(subject)


def subject_prefixes(subject: Column) -> Column:
    """``STRUCT<kind STRING, depth INT, key STRING>`` for a decoded subject.

    depth counts stacked ``re``/``fw``/``fwd`` prefixes; kind is the first one, ``none`` or
    ``missing`` (NULL subject); key is the normalised subject: prefixes stripped, trimmed,
    white-space runs made one space, lower-cased.
    """
    run = F.regexp_extract(subject, PREFIX_RUN, 0)
    depth = F.size(F.regexp_extract_all(run, F.lit("(?i)" + _ONE_PREFIX), 1))
    first = F.lower(F.regexp_extract(run, "(?i)^" + _ONE_PREFIX, 1))
    rest = F.substr(subject, F.length(run) + 1)
    key = F.lower(F.regexp_replace(F.regexp_replace(rest, r"^\s+|\s+$", ""), r"\s+", " "))
    kind = F.when(subject.isNull(), F.lit("missing")).when(depth == 0, F.lit("none")).otherwise(first)
    return F.struct(
        kind.alias("kind"),
        F.when(subject.isNull(), F.lit(0)).otherwise(depth).cast("int").alias("depth"),
        key.alias("key"),
    )


def normalized_subject(subject: Column) -> Column:
    """Subject with reply/forward prefixes stripped, white space collapsed and lower-cased."""
    return subject_prefixes(subject)["key"]
