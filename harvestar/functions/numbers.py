"""Number parsing expressions.

Casting text straight to a number is too lenient for publisher data (Java reads ``12d`` as
12.0), and throws under ANSI mode. These expressions first test the whole text against a
pattern and only then cast, so text that is not a number gives NULL. Patterns end in ``\\z``,
as ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with_digit(c: str | Column) -> Column:
    """True when the text starts with 0-9; NULL text gives NULL (a filter drops it)."""
    return _col(c).rlike("^[0-9]")


def is_decimal_text(c: str | Column) -> Column:
    """True when the whole text is a plain decimal number (sign, digits, one point)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c: str | Column) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Whole-text decimal to DOUBLE, else NULL."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Whole-text integer to INT (leading zeros dropped), else NULL; out of range gives NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def parse_long(c: str | Column) -> Column:
    """Whole-text integer to BIGINT, else NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def first_integer(c: str | Column) -> Column:
    """First run of digits 0-9 in the text as INT; NULL when none or above the 32-bit range.

    ``SIZE (1,000 TO 1,999)`` gives 1 and ``NAICS (111234)`` gives 111234.
    """
    return F.regexp_substr(_col(c), F.lit("[0-9]+")).try_cast("int")
