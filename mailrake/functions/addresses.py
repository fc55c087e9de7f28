"""Address lists: tokenising, group syntax, display names and rendering.

A list value is split at commas outside double quotes, (comments) and <angle brackets>.
Group syntax ``label: a, b;`` yields its members; ``undisclosed-recipients:;`` yields none.
Each item becomes ``STRUCT<name STRING, address STRING, rendered STRING>``:

* address: the text in ``<>`` if any, else the item without comments, trimmed;
* name: the display text before ``<`` without outer quotes and backslash escapes, or else
  the comment text; NULL if empty;
* rendered: ``address`` or ``name <address>``, the name quoted (with ``\\"`` and ``\\\\``
  escapes) only when it contains one of ``()<>@,;:\\".[]``.

Everything is a regular expression evaluated in the JVM. Possessive quantifiers keep the
Java matcher iterative, so lists of thousands of addresses do not exhaust the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailrake.functions.text import let

ITEM_TYPE = "array<struct<name:string,address:string,rendered:string>>"

# Atoms that may contain commas, colons or semicolons without ending an item.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_COMMENT = r"\([^)]*+\)"
_ANGLE = r"<[^>]*+>"

# A value whose delimiters are all closed is a sequence of closed atoms and plain characters.
CLOSED_VALUE = rf"(?s)^(?:{_QUOTED}|{_COMMENT}|{_ANGLE}|[^\"(<]++)*+$"
# Group labels (team: or "team a" (all):) and group terminators (";") outside atoms; atoms are kept via $1.
GROUP_SYNTAX = rf"(?s)(?:{_QUOTED}|{_COMMENT}|[^,\"(<>:;@]++)++:|({_QUOTED}|{_COMMENT}|{_ANGLE})|;"
# One list item: a maximal run of atoms and characters other than a comma.
LIST_ITEM = rf"(?s)(?:{_QUOTED}|{_COMMENT}|{_ANGLE}|[^,\"(<]++)++"
# The same for rendered lists, whose items end at semicolons.
RENDERED_ITEM = rf"(?s)(?:{_QUOTED}|{_COMMENT}|{_ANGLE}|[^;\"(<]++)++"
# Text in the first angle bracket outside quotes and comments, and the display text before it.
ANGLE_ADDR = rf"(?s)^(?:{_QUOTED}|{_COMMENT}|[^\"(<]++)*+<([^>]*+)>"
DISPLAY = rf"(?s)^((?:{_QUOTED}|{_COMMENT}|[^\"(<]++)*+)<"
FIRST_COMMENT = rf"(?s)^(?:{_QUOTED}|{_ANGLE}|[^\"(<]++)*+\(([^)]*+)\)"
# Characters that force a display name into quotes when rendered.
NAME_SPECIALS = r'[()<>@,;:\\".\[\]]'
_WS = r"^\s+|\s+$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _WS, "")


def has_unclosed_delimiter(value: Column) -> Column:
    """True when ``value`` has an unclosed double quote, parenthesis or angle bracket."""
    return ~value.rlike(CLOSED_VALUE)


def _item(item: Column) -> Column:
    has_angle = item.rlike(ANGLE_ADDR)
    address = F.when(has_angle, _trim(F.regexp_extract(item, ANGLE_ADDR, 1))).otherwise(
        _trim(F.regexp_replace(item, _COMMENT, ""))
    )
    display = _trim(F.when(has_angle, F.regexp_extract(item, DISPLAY, 1)).otherwise(F.lit("")))
    comment = _trim(F.regexp_extract(item, FIRST_COMMENT, 1))
    name = F.coalesce(let(let(display, _unquoted), _filled), let(comment, _filled))
    rendered = let(name, lambda n: F.when(n.isNull(), address).otherwise(F.concat(_shown(n), F.lit(" <"), address, F.lit(">"))))
    return F.struct(name.alias("name"), address.alias("address"), rendered.alias("rendered"))


def _unquoted(display: Column) -> Column:
    """Display text without outer quotes and backslash escapes, trimmed."""
    inner = F.regexp_replace(F.regexp_extract(display, r'(?s)^"(.*)"$', 1), r"\\(.)", "$1")
    return _trim(F.when(display.rlike(r'(?s)^".*"$'), inner).otherwise(display))


def _filled(text: Column) -> Column:
    return F.when(text != "", text)


def _shown(name: Column) -> Column:
    """A display name as rendered: in quotes if it has special characters."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(name, r'(["\\])', r"\\$1"), F.lit('"'))
    return F.when(name.rlike(NAME_SPECIALS), quoted).otherwise(name)


def address_items(values: Column) -> Column:
    """Parse an array of header values (one kind, header order) into address items."""
    joined = F.array_join(values, ",")
    flat = F.regexp_replace(joined, GROUP_SYNTAX, "$1")
    items = F.filter(F.transform(F.regexp_extract_all(flat, F.lit(LIST_ITEM), 0), _trim), lambda s: s != F.lit(""))
    return F.coalesce(F.transform(items, _item), F.array().cast(ITEM_TYPE))


def render_items(items: Column) -> Column:
    """Join rendered items with ``"; "``; an empty list gives ``""``."""
    return F.coalesce(F.array_join(F.transform(items, lambda a: a["rendered"]), "; "), F.lit(""))


def rendered_addresses(value: Column) -> Column:
    """The addresses of a list that :func:`render_items` wrote; none if it is empty or has an unclosed delimiter."""
    items = F.filter(F.transform(F.regexp_extract_all(value, F.lit(RENDERED_ITEM), 0), _trim), lambda s: s != F.lit(""))
    addresses = F.transform(items, lambda item: _item(item)["address"])
    return F.when(has_unclosed_delimiter(value), F.array().cast("array<string>")).otherwise(addresses)
