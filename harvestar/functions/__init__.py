"""Column expressions for cleaning and parsing publisher text. All run inside the JVM."""

from harvestar.functions.text import (
    blank_to,
    blank_to_null,
    format_place,
    normalize_label,
    plain_number,
    strip_thousands,
    strip_ws,
)
from harvestar.functions.numbers import (
    first_integer,
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_int,
    parse_long,
    starts_with_digit,
)
from harvestar.functions.dates import parse_day

__all__ = [
    "blank_to",
    "blank_to_null",
    "first_integer",
    "format_place",
    "is_decimal_text",
    "is_integer_text",
    "normalize_label",
    "parse_day",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "plain_number",
    "starts_with_digit",
    "strip_thousands",
    "strip_ws",
]
