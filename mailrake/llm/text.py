"""Text expressions shared by the corpus operators.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return; words are maximal runs of anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside another array function an expression is computed again for each element; bound
    as the variable of a one-element array it is computed a single time.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. Pure ASCII text, the common case, takes the faster ``lower``."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column, separators: str = WHITE_RUN) -> Column:
    """The words of a text in order; NULL gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def indices(n: Column) -> Column:
    """0, 1, ..., n - 1; empty when n is not positive."""
    empty = F.array().cast("array<int>")
    return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(empty)


def gram_hashes(items: Column, k: int) -> Column:
    """64-bit hashes of all runs of ``k`` items, in order. ``items`` must be bound (see :func:`let`)."""
    return F.transform(indices(F.size(items) - (k - 1)), lambda i: F.xxhash64(F.slice(items, i + 1, k)))
