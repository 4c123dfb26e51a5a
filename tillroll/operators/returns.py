"""Tying returned goods to the sales that they reverse."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ship_by_value

ship_by_value(__name__)

MATCH_SCHEMA = "return_key long, units_returned long, day int, sale_key long, sale_day int"


def _latest_large_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk each customer's and product's lines backwards in time.

    Returns wait in a heap by their units. A sale serves every waiting return
    that is not larger than itself, so each return gets the latest sale that
    fits, and every line is handled once.
    """
    group, waiting = None, []

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
        columns = list(zip(*found)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["return_key", "units_returned", "day", "sale_key", "sale_day"])

    for batch in batches:
        found = []
        for customer, code, day, is_return, key, units in zip(*(column.to_pylist() for column in batch.columns)):
            if group != (customer, code):
                found += [(returned, size, then, None, None) for size, returned, then in waiting]
                group, waiting = (customer, code), []
            if is_return:
                heappush(waiting, (-units, key, day))
            else:
                while waiting and waiting[0][0] <= units:
                    size, returned, then = heappop(waiting)
                    found.append((returned, size, then, key, day))
        yield batch_of(found)
    yield batch_of([(returned, size, then, None, None) for size, returned, then in waiting])


def match_returns(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each return with the sale that it most likely reverses.

    That is the latest sale of the same stock code to the same customer, on or
    before the day of the return, of at least as many units; of several on one
    day, the one with the smallest ``sales_key``. One sale may answer several
    returns. Returns one row per return line: ``return_key``,
    ``units_returned``, ``sale_key``, ``sale_date`` and ``days_to_return``, the
    last three null without such a sale, as for anonymous returns and products
    missing from the catalogue.

    Sales and returns are shuffled once, by customer and stock code, and sorted
    backwards in time. Lines that no return follows are dropped before Python
    sees them, which leaves a few in a hundred.
    """
    lines = (fact.join(products.select("product_key", "stock_code"), "product_key", "left")
             .select("customer_key", "stock_code", F.unix_date("date_key").alias("day"), "is_return", "sales_key",
                     F.col("quantity").cast("long").alias("units")))
    known = F.col("customer_key").isNotNull() & F.col("stock_code").isNotNull()
    backwards = [F.desc("day"), F.desc("is_return"), F.asc("sales_key")]
    later = Window.partitionBy("customer_key", "stock_code").orderBy(*backwards)
    followed = (lines.where(known).withColumn("followed", F.max("is_return").over(
                    later.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .where("followed").drop("followed")
                .sortWithinPartitions("customer_key", "stock_code", *backwards))
    matched = followed.mapInArrow(_latest_large_enough, MATCH_SCHEMA)
    unknown = lines.where(~known & F.col("is_return")).select(
        F.col("sales_key").alias("return_key"), (-F.col("units")).alias("units_returned"), "day",
        F.lit(None).cast("long").alias("sale_key"), F.lit(None).cast("int").alias("sale_day"))
    return matched.unionByName(unknown).select(
        "return_key", "units_returned", "sale_key", F.date_from_unix_date("sale_day").alias("sale_date"),
        (F.col("day") - F.col("sale_day")).alias("days_to_return"))
