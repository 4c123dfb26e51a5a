"""Calendar buckets for dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def week_start(col: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_c(col), "week")


def month_start(col: Column | str) -> Column:
    return F.trunc(_c(col), "month")


def quarter_start(col: Column | str) -> Column:
    return F.trunc(_c(col), "quarter")


def month_name(col: Column | str) -> Column:
    """English month name, capitalised ('January')."""
    return F.date_format(_c(col), "MMMM")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (day ignored)."""
    a, b = _c(later), _c(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
