"""Joins that keep large texts from being moved for nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def having(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is among the distinct long values of ``ids`` (one column, stored).

    The ids are counted: up to a million (about 50 MB) are sent to all
    executors, so the rows stay where they are; more are joined by shuffle.
    """
    known = ids.toDF(column)
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    return rows.join(known, column, "left_semi")


def hash_limit(wanted: int, total: int) -> int:
    """The signed 64-bit hash up to which about ``wanted`` of ``total`` evenly hashed values lie; all if there are fewer."""
    share = min(wanted / max(total, 1), 1.0)
    return min(int((2 * share - 1) * 2.0 ** 63), (1 << 63) - 1)
