"""Concatenated six-column CSV exports.

Exports were appended in chunks, each with its own header line, so the header repeats.
Cleaning drops every line equal to the file's first line, drops empty lines, splits the
rest quote-aware and pads short rows.

CSV dialect of the exports: comma separator; a field may be double-quoted, and inside quotes
``\\"`` is a quote and ``\\\\`` a backslash; text after a closing quote up to the next comma is
ignored; an unclosed quote runs to the end of the line; unquoted text is kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrake.sources.dumps import strip_cr

SIX = ["from_list", "to_list", "cc_list", "bcc_list", "subject", "sent_date"]
# Header names of the six-column CSV, in column order.
CSV_HEADER = ["From", "To", "CC", "BCC", "Subject", "Sent-Date"]

_QUOTED_BODY = r'"((?:[^"\\]++|\\.|\\\z)*+)'  # a backslash at the line's end stands for itself
# One field after its comma (the line gets one in front): quoted (with ignored tail) or plain.
CSV_FIELD = r'(?s),("(?:[^"\\]++|\\.|\\\z)*+(?:"[^,]*+)?|[^,]*+)'


def normalize_empty(c: Column) -> Column:
    """NULL, the empty string and the two-character text ``""`` all become ``""``."""
    return F.when(F.coalesce(c, F.lit("")).isin("", '""'), F.lit("")).otherwise(c)


def _field_value(f: Column) -> Column:
    inner = F.regexp_extract(f, "(?s)^" + _QUOTED_BODY, 1)
    return F.when(f.startswith('"'), F.regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(f)


def split_csv_fields(line: Column) -> Column:
    """Fields of one CSV line as ``ARRAY<STRING>`` with quotes and escapes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1), _field_value)


def clean_export_lines(
    lines: DataFrame, path: str = "export_path", order: str = "line_no", line: str = "line"
) -> DataFrame:
    """Cleaned rows of concatenated exports: ``(path, order, six columns, short)``.

    The header of a file is its first line; it is found with one small aggregation per file
    (one row per file) and joined back, so no file is ever gathered into one task. Adaptive
    execution measures that table once its shuffle is written and broadcasts it when small;
    otherwise its skew-join handling splits the rows of a very large file.
    """
    base = lines.select(F.col(path).alias("_p"), F.col(order).alias("_o"), strip_cr(F.col(line)).alias("_l"))
    headers = base.groupBy("_p").agg(F.min_by("_l", "_o").alias("_header"))
    data = base.join(headers, "_p").filter((F.col("_l") != F.col("_header")) & (F.col("_l") != F.lit("")))
    fields = data.withColumn("_f", split_csv_fields(F.col("_l")))
    return fields.select(
        F.col("_p").alias(path),
        F.col("_o").alias(order),
        *[normalize_empty(F.get(F.col("_f"), i)).alias(name) for i, name in enumerate(SIX)],
        (F.size("_f") < 6).alias("short"),
    )
