"""Column expressions for parsing raw messages; all of them are JVM-side except subject decoding."""

from mailrake.functions.addresses import address_items, has_unclosed_delimiter, render_items
from mailrake.functions.dates import format_sent_date, parse_date_header
from mailrake.functions.headers import (
    first_value,
    header_block,
    header_fields,
    header_values,
    message_body,
    normalize_newlines,
)
from mailrake.functions.subjects import decode_encoded_words, normalized_subject, subject_prefixes
from mailrake.functions.text import body_words, mention_regex

__all__ = [
    "address_items",
    "body_words",
    "decode_encoded_words",
    "first_value",
    "format_sent_date",
    "has_unclosed_delimiter",
    "header_block",
    "header_fields",
    "header_values",
    "mention_regex",
    "message_body",
    "normalize_newlines",
    "normalized_subject",
    "parse_date_header",
    "render_items",
    "subject_prefixes",
]
