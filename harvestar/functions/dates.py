"""Date parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestar.functions.text import strip_ws

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
US_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_day(c: str | Column) -> Column:
    """Trading-day text to DATE.

    Accepts ``YYYY-MM-DD``, ``YYYY-MM-DD 00:00:00`` and ``MM/DD/YYYY`` after trimming; the
    date must exist in the calendar. Anything else gives NULL.
    """
    text = strip_ws(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(text.rlike(ISO_DAY), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
        .when(text.rlike(US_DAY), F.try_to_date(text, "MM/dd/yyyy"))
    )
