"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match Unicode white space (tabs, no-break spaces, ideographic space);
# plain trim() only removes ASCII spaces.
_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Removes white space of any kind at both ends; inner text is unchanged."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def strip_thousands(c: str | Column) -> Column:
    """Deletes thousands separators: ``1,234,000`` becomes ``1234000``."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """An empty cell becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def blank_to(c: str | Column, default: str) -> Column:
    """A blank (after trimming) or NULL cell becomes ``default``; other text is trimmed."""
    return F.coalesce(F.nullif(strip_ws(c), F.lit("")), F.lit(default))


def normalize_label(c: str | Column) -> Column:
    """Label form used to find spelling variants: trimmed, inner white space runs made one
    space, lower-cased."""
    return F.lower(F.regexp_replace(strip_ws(c), _INNER_WS, " "))


def format_place(county: str | Column, state: str | Column) -> Column:
    """Geocoder lookup text ``"<county>, <state>"``; NULL when either part is NULL."""
    return F.concat(_col(county), F.lit(", "), _col(state))


def plain_number(c: str | Column, decimals: int = 10) -> Column:
    """Prints a number with no exponent and no trailing zeros: 3995512000, 2, 3.3.

    Rounds to ``decimals`` places. NULL stays NULL.
    """
    value = _col(c).cast("double")
    text = F.format_string(f"%.{decimals}f", value)
    text = F.regexp_replace(text, r"(\.[0-9]*[1-9])0+$|\.0+$", "$1")
    return F.when(value.isNull(), F.lit(None).cast("string")).when(text == "-0", F.lit("0")).otherwise(text)
