"""Header block extraction.

A message is a header block, an empty line, then the body. Line ends ``\\r\\n`` and ``\\r``
count as ``\\n``. A header line that starts with a space or tab continues the previous one
(folding). Each unfolded line with a colon is one header ``name: value``.

Headers are kept as ``ARRAY<STRUCT<pos INT, name STRING, lname STRING, value STRING>>`` rather
than a map, because names repeat (a second ``cc:``) and order matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_TYPE = "array<struct<pos:int,name:string,lname:string,value:string>>"


def normalize_newlines(c: Column) -> Column:
    """Make every line end ``\\n``."""
    return F.regexp_replace(c, r"\r\n?", "\n")


# One line end: CRLF, a lone CR or LF.
_EOL = r"(?:\r\n|\r(?!\n)|\n)"
# The head of a message: an empty first line, or the header block (group 1) and the line
# end that closes it followed by the empty line. The lazy scan stops at the first empty
# line, so the body is never scanned.
HEAD = rf"(?s)^(?:{_EOL}|(.*?){_EOL}{_EOL})"


def header_block(c: Column) -> Column:
    """Text before the first empty line (line ends made ``\\n``), or the whole text if there is none."""
    block = F.when(c.rlike(HEAD), F.regexp_extract(c, HEAD, 1)).otherwise(c)
    return normalize_newlines(block)


def message_body(c: Column) -> Column:
    """Text after the first empty line with line ends made ``\\n``; NULL when there is none."""
    head_len = F.length(F.regexp_extract(c, HEAD, 0))
    return F.when(c.rlike(HEAD), normalize_newlines(F.substr(c, head_len + 1)))


def header_fields(c: Column) -> Column:
    """All headers of a message in block order, numbered from 1.

    name: text before the first colon without trailing spaces/tabs; value: text after it
    without leading spaces/tabs and trailing white space. Lines without a colon or with an
    empty name are skipped. A NULL message gives an empty array.
    """
    unfolded = F.regexp_replace(header_block(c), r"\n(?=[ \t])", "")
    lines = F.split(unfolded, "\n")
    parsed = F.transform(
        lines,
        lambda line: F.struct(
            line.contains(":").alias("has_colon"),
            F.regexp_replace(F.substring_index(line, ":", 1), r"[ \t]+$", "").alias("name"),
            F.regexp_replace(F.regexp_extract(line, r"(?s)^[^:]*:(.*)$", 1), r"^[ \t]+|\s+$", "").alias("value"),
        ),
    )
    kept = F.filter(parsed, lambda h: h["has_colon"] & (h["name"] != F.lit("")))
    numbered = F.transform(
        kept,
        lambda h, i: F.struct(
            (i + 1).cast("int").alias("pos"),
            h["name"].alias("name"),
            F.lower(h["name"]).alias("lname"),
            h["value"].alias("value"),
        ),
    )
    return F.coalesce(numbered, F.array().cast(HEADER_TYPE))


def header_values(headers: Column, *names: str) -> Column:
    """Values of the headers whose name matches one of ``names`` (case-insensitive), in order."""
    wanted = [n.lower() for n in names]
    return F.transform(F.filter(headers, lambda h: h["lname"].isin(wanted)), lambda h: h["value"])


def first_value(headers: Column, name: str) -> Column:
    """Value of the first header named ``name``; NULL when there is none."""
    return F.get(header_values(headers, name), 0)
