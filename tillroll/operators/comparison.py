"""Finding the lines in which two large tables differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_differences(left: DataFrame, right: DataFrame, parts: list[str],
                         names: tuple[str, str] = ("left_rows", "right_rows")) -> DataFrame:
    """Rows that occur more often in one table than in the other, with both counts.

    Both tables have the same columns; nulls equal nulls. Tables that should be
    equal mostly are, so few rows need to move: the tables are first compared by
    a checksum for each value of the first column of ``parts``, then for each
    combination with the next one, and so on, and only differing parts are
    compared row by row. A checksum is the sum of 64-bit row hashes, whatever
    the order of rows.
    """
    columns = left.columns
    rows = (left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
            .withColumn("_sum", F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)") * F.col("_side")))
    for depth in range(1, len(parts) + 1):
        keys = parts[:depth]
        differing = (rows.groupBy(*keys).agg(F.sum("_sum").alias("difference"), F.sum("_side").alias("surplus"))
                     .where("difference <> 0 OR surplus <> 0").select(*[F.col(key).alias(f"_{key}") for key in keys]))
        same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
        rows = rows.join(differing, same, "left_semi")
    counts = [F.count_if(F.col("_side") == side).alias(name) for side, name in zip((1, -1), names)]
    return rows.groupBy(*columns).agg(*counts).where(F.col(names[0]) != F.col(names[1]))
