"""RFC 5322 style Date headers.

Accepted: an optional English weekday and comma; a day of one or two digits; an English
month abbreviation in any case; a year of four digits or two (00-49 mean 20xx, 50-99 mean
19xx); ``hh:mm`` with optional ``:ss``; a zone ``+hhmm``/``-hhmm`` or one of the names below;
an optional trailing ``(comment)``. Runs of spaces count as one; the weekday is not checked.
Impossible dates (31 Feb) and anything else give NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailrake.functions.text import let

# Named zones and their offsets in minutes east of UTC.
ZONE_OFFSETS = {
    "UT": 0, "GMT": 0,
    "EST": -300, "EDT": -240,
    "CST": -360, "CDT": -300,
    "MST": -420, "MDT": -360,
    "PST": -480, "PDT": -420,
}
# English month abbreviations in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

DATE_PATTERN = (
    r"(?i)^(?:(?:" + "|".join(WEEKDAYS) + r") ?, ?)?"
    r"(\d{1,2}) (" + "|".join(MONTHS) + r") (\d{4}|\d{2}) "
    r"(\d{2}):(\d{2})(?::(\d{2}))? "
    r"([+-]\d{4}|" + "|".join(ZONE_OFFSETS) + r")"
    r"(?: ?\([^)]*\))?$"
)

# Printed form of a sent date, e.g. 'Mon Jan 01 23:39:00 UTC 2024', in the session zone.
SENT_DATE_FORMAT = "EEE MMM dd HH:mm:ss zzz yyyy"



def _month_numbers() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(m), F.lit(i + 1)) for i, m in enumerate(MONTHS)))


def _zone_minutes() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(z), F.lit(m)) for z, m in ZONE_OFFSETS.items()))


def parse_date_header(value: Column) -> Column:
    """``STRUCT<sent_at TIMESTAMP, offset_minutes INT>``; both NULL when unparsable."""
    v = F.trim(F.regexp_replace(value, " +", " "))
    date = F.get(F.regexp_extract_all(v, F.lit(DATE_PATTERN), F.lit(0)), 0)
    parts = F.split(F.regexp_replace(date, DATE_PATTERN, "$1,$2,$3,$4,$5,$6,$7"), ",")
    return let(parts, _instant)


def _instant(parts: Column) -> Column:
    """The result of :func:`parse_date_header` from the groups of ``DATE_PATTERN``; NULL stands for no match."""
    day, month, year, hour, minute, second, zone = (F.get(parts, i) for i in range(7))
    y = year.cast("int")
    full_year = F.when(F.length(year) == 4, y).when(y < 50, y + 2000).otherwise(y + 1900)
    numeric = zone.rlike(r"^[+-]\d{4}$")
    hh = F.substring(zone, 2, 2).cast("int")
    mm = F.substring(zone, 4, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(numeric & (mm < 60), sign * (hh * 60 + mm)).when(~numeric, _zone_minutes()[F.upper(zone)])
    local = F.try_to_timestamp(
        F.format_string(
            "%04d-%02d-%02d %s:%s:%s +0000",
            full_year,
            _month_numbers()[F.lower(month)],
            day.cast("int"),
            hour,
            minute,
            F.when(second == "", F.lit("00")).otherwise(second),
        ),
        F.lit("yyyy-MM-dd HH:mm:ss Z"),
    )
    sent_at = F.when(parts.isNotNull(), F.timestamp_seconds(F.unix_seconds(local) - offset.cast("long") * 60))
    return let(
        sent_at,
        lambda at: F.struct(
            at.alias("sent_at"), F.when(at.isNotNull(), offset).cast("int").alias("offset_minutes")
        ),
    )


def format_sent_date(ts: Column) -> Column:
    """Print an instant like ``Tue May 15 05:09:00 IST 2001`` in the session zone; NULL gives ``""``."""
    return F.coalesce(F.date_format(ts, SENT_DATE_FORMAT), F.lit(""))
