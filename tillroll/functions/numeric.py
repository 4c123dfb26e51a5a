"""Numeric helpers: banker's rounding and NULL-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves to even.

    Spark's ``round`` rounds halves up, and ``bround`` on doubles rounds the
    decimal expansion of the binary value, so 1.015 gives 1.02. Scaling and
    ``rint`` reproduces the usual floating-point behaviour (1.015 gives 1.01).
    """
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.rint(c.cast("double"))
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_change(value: Column, base: Column) -> Column:
    """Percentage change ``(value / base - 1) * 100``; NULL on a zero base."""
    return (safe_ratio(value, base) - F.lit(1.0)) * F.lit(100.0)
