"""Body text: words, mentioned addresses and phone numbers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are maximal runs of Unicode letters or decimal digits.
WORD = r"[\p{L}\p{Nd}]++"
# A mentioned address: local part, '@', dot-separated labels ending in a label of 2+ letters.
MENTION = r"[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}"
# A phone number: three digits, '-', four digits, not touching other digits.
PHONE = r"(?<!\d)\d{3}-\d{4}(?!\d)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, and not again for each element inside another array function."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def body_words(body: Column) -> Column:
    """Lower-cased words of a text, in order; NULL text gives an empty array.

    Words are found before lower-casing, which can add characters that are no letters.
    """
    found = F.array_join(F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(WORD), 0), " ")
    return F.array_remove(F.split(F.lower(found), " "), "")


def mention_regex() -> str:
    return MENTION
