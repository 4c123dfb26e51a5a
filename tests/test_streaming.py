"""Streaming feed jobs: final results equal the batch answer, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, rows_of_spark
from tillroll.sources.tables import schema_of
from tillroll.streaming import feed, returns

T0 = dt.datetime(2024, 1, 1, 9, 0)


def _row(inv, code, qty, day, price, load_day, cust="12345.0"):
    return (inv, code, "THING", qty, T0 + dt.timedelta(days=day), price, cust, "UK",
            T0 + dt.timedelta(days=load_day))


# Made-up feed lines: repeats within and across files, late loads, a return,
# an adjustment and an anonymous sale.
FILES = [
    [_row("100", "A1", 2, 0, 1.5, 0), _row("100", "A1", 2, 0, 1.5, 0), _row("100", "B2", 1, 0, 3.0, 0),
     _row("101", "A1", 5, 0, 1.5, 0, None)],
    [_row("102", "A1", 1, 1, 1.5, 1), _row("C900", "A1", -1, 1, 1.5, 1),
     _row("100", "C3", 4, 0, 2.0, 1)],
    [_row("102", "A1", 1, 1, 1.5, 1), _row("A5", "ADJ", 1, 2, -10.0, 2),
     _row("103", "B2", 3, 2, 3.0, 2), _row("099", "B2", 1, 0, 3.0, 30)],
    [_row("104", "A1", 2, 3, 1.5, 33), _row("099", "B2", 1, 0, 3.0, 30)],
]


def _land(folder, files, first=0):
    """Write each list of rows as one feed file, oldest modification time first."""
    os.makedirs(f"{folder}/landing", exist_ok=True)
    names = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
             "customer_id", "country", "loaded_at"]
    types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.timestamp("us"), pa.float64(),
             pa.string(), pa.string(), pa.timestamp("us")]
    for i, rows in enumerate(files, start=first):
        cols = list(zip(*rows))
        table = pa.table({n: pa.array(list(c), t) for n, c, t in zip(names, cols, types)})
        path = f"{folder}/landing/f{i:03d}.parquet"
        pq.write_table(table, path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))


def _all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], schema_of("staging_transactions"))


def test_dedup_resumes_without_loss_or_repeats(spark, scratch_dir):
    _land(scratch_dir, FILES[:2])
    args = (f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    feed.stream_feed_dedup(spark, *args, max_files_per_trigger=1).awaitTermination()
    _land(scratch_dir, FILES[2:], first=2)
    feed.stream_feed_dedup(spark, *args, max_files_per_trigger=1).awaitTermination()
    got = rows_of_spark(feed.read_distinct_feed(spark, f"{scratch_dir}/sink"))
    assert_same_rows(got, rows_of_spark(_all_rows(spark).distinct()))


def test_daily_revenue_equals_batch_totals(spark, scratch_dir):
    _land(scratch_dir, FILES[:3])
    args = (f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    feed.live_daily_revenue(spark, *args, max_files_per_trigger=1).awaitTermination()
    _land(scratch_dir, FILES[3:], first=3)
    feed.live_daily_revenue(spark, *args, max_files_per_trigger=1).awaitTermination()
    got = rows_of_spark(feed.read_daily_totals(spark, f"{scratch_dir}/sink"))
    batch = feed.daily_totals(feed._partials(feed.counted_sales(_all_rows(spark).distinct())))
    want = rows_of_spark(batch.select("sale_date", "invoices", "lines", "units", "revenue"))
    assert_same_rows(got, want)
    day0 = [r for r in got if r[0] == "2024-01-01"][0]
    assert day0[1:4] == (3, 5, 13)  # invoices 099, 100, 101; the late 099 line counted once


def test_files_out_of_load_order_lose_nothing(spark, scratch_dir):
    # Made-up loads, months apart, that land newest first, with a stop in between.
    files = [[_row(str(900 + i), "A1", 1, i, 1.5, 60 * i), _row("900", "A1", 1, 0, 1.5, 0)] for i in range(4)][::-1]
    args = (f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    _land(scratch_dir, files[:2])
    feed.stream_feed_dedup(spark, *args, max_files_per_trigger=1).awaitTermination()
    _land(scratch_dir, files[2:], first=2)
    feed.stream_feed_dedup(spark, *args, max_files_per_trigger=1).awaitTermination()
    want = spark.createDataFrame([r for f in files for r in f], schema_of("staging_transactions")).distinct()
    assert_same_rows(rows_of_spark(feed.read_distinct_feed(spark, f"{scratch_dir}/sink")), rows_of_spark(want))


def test_replayed_batch_leaves_same_totals(spark, scratch_dir):
    # Prices whose sum depends on the order of the lines.
    lines = [_row("700", f"P{i}", 3, 5, price, 5) for i, price in enumerate([0.1, 1e9, 0.2, 0.3, 7.7, 1e-3, 2e8, 0.7])]
    frames = [spark.createDataFrame(rows, schema_of("staging_transactions")).coalesce(1)
              for rows in (FILES[0], lines, lines[::-1])]
    apply = feed._upsert_batch(f"{scratch_dir}/sink")
    apply(frames[0], 0)
    apply(frames[1], 1)
    first = sorted(rows_of_spark(feed.read_daily_totals(spark, f"{scratch_dir}/sink")))
    apply(frames[2], 1)
    again = sorted(rows_of_spark(feed.read_daily_totals(spark, f"{scratch_dir}/sink")))
    assert_same_rows(again, first)
    assert [row[1:4] for row in again if row[0] == "2024-01-06"] == [(1, 8, 24)]


def test_return_checks_are_corrected_by_late_lines(spark, scratch_dir):
    # Made-up lines: a return before its sale arrives, a repeat, a second return that nothing covers.
    files = [[_row("C1", "A1 ", -2, 5, 1.5, 5), _row("C9", "A1", -1, 5, 1.5, 5, None)],
             [_row("100", "A1", 3, 1, 1.5, 9), _row("100", "A1", 3, 1, 1.5, 9), _row("C1", "A1 ", -2, 5, 1.5, 5)],
             [_row("C2", "A1", -2, 8, 1.5, 10), _row("101", "A1", 9, 9, 1.5, 10)]]
    args = (f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")

    def results():
        returns.live_return_check(spark, *args, max_files_per_trigger=1).awaitTermination()
        return sorted((r.stock_code, r.invoice_date.day, r.units_returned, r.units_left, r.covered)
                      for r in returns.read_checked_returns(spark, args[1]).collect())

    _land(scratch_dir, files[:1])
    assert results() == [("A1", 6, 2, -2, False)]
    _land(scratch_dir, files[1:], first=1)
    assert results() == [("A1", 6, 2, 1, True), ("A1", 9, 2, -1, False)]


def test_products_never_returned_are_not_summed_up(spark):
    # Made-up movements: B2 was never returned, D4 is not in the newest batch.
    rows = [("1", "A1", T0, -1, 1, 0), ("1", "A1", T0, 3, 0, 1), ("1", "B2", T0, 4, 0, 1), ("1", "D4", T0, -1, 1, 0)]
    moves = spark.createDataFrame(rows, returns.MOVES_SCHEMA)
    assert [(r.stock_code, r.since) for r in returns.returned_products(moves, 1).collect()] == [("A1", T0)]


def test_return_checks_match_sql(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/staging_transactions.parquet").repartition(3).write.parquet(f"{scratch_dir}/landing")
    returns.live_return_check(spark, f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt",
                              max_files_per_trigger=1).awaitTermination()
    assert_matches_sql(returns.read_checked_returns(spark, f"{scratch_dir}/sink"), sf0001, returns.LIVE_RETURN_CHECK_SQL)
