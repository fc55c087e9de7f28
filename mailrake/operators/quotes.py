"""Earlier messages inside a body: quoted below a reply, or forwarded.

Mail programs put a line such as ``-----Original Message-----`` or ``---- Forwarded by ... ----`` before them, maybe
an attribution, a few header lines and an empty line. All patterns are applied by splitting, which takes linear
time and no deep recursion, however long a body or its lists of recipients are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailrake.functions.text import let

SEPARATOR = r"(?i)\n[ \t]*-{5,}+ *(?:Original Message|Forwarded by)[^\n]*"
LABELS = ("From", "Sent", "To", "cc", "Subject")
BEFORE_LABEL = rf"(?i)\n(?=[ \t]*(?:{'|'.join(LABELS)}):)"
EMPTY_LINE = r"\n[ \t]*(?:\n|\z)"
WHITE = r"[ \t\r\n]+"


def _one_line(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, WHITE, " "))


def _label(lines: Column, label: str) -> Column:
    """The value of the first of the header ``lines`` (with what continues them) that has the label; NULL without one."""
    start = rf"(?i)\A[ \t]*{label}:"
    return _one_line(F.regexp_replace(F.get(F.filter(lines, lambda line: line.rlike(start)), 0), start, ""))


def _quote(text: Column) -> Column:
    """One quote, from after its separator."""
    parts = F.split(text, BEFORE_LABEL, 2)
    header_and_text = F.split(F.get(parts, 1), EMPTY_LINE, 2)
    has_header = F.size(parts) > 1
    attribution = F.nullif(_one_line(F.get(parts, 0)), F.lit(""))
    rest = F.when(has_header, F.coalesce(F.get(header_and_text, 1), F.lit(""))).otherwise(text)

    def fields(lines: Column) -> Column:
        return F.struct(
            F.when(has_header, attribution).alias("attribution"),
            *[_label(lines, label).alias(f"quoted_{label.lower()}") for label in LABELS],
            F.btrim(rest, F.lit(" \t\r\n")).alias("quoted_text"),
        )

    return let(F.split(F.get(header_and_text, 0), BEFORE_LABEL), fields)


def _lines(body: Column) -> Column:
    return F.concat(F.lit("\n"), F.regexp_replace(body, r"\r\n?", "\n"))


def own_text(body: Column) -> Column:
    """A body up to the first message that it quotes, with line ends ``\\n`` and outer white space removed; NULL for a NULL body."""
    return F.btrim(F.get(F.split(_lines(body), SEPARATOR, 2), 0), F.lit(" \t\r\n"))


def quotes(body: Column) -> Column:
    """The quotes of a body in order, as an array of structs; empty without separators, NULL for a NULL body."""
    pieces = F.split(_lines(body), SEPARATOR)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), _quote)
