"""Forecasting: SQL for the series and splits, model laws, and backtest rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, rows_of_spark
from tillroll.operators import forecast as ops
from tillroll.operators.smoothing import fit_damped
from tillroll.plans import forecast


@pytest.mark.parametrize("name", ["top_products_by_quantity", "weekly_demand",
                                  "fill_weekly_gaps", "rolling_origin_splits", "naive_forecast"])
def test_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(forecast, name)(spark, sf001), sf001,
                       getattr(forecast, name.upper() + "_SQL"),
                       ordered=name == "top_products_by_quantity")


def test_series_on_odd_rows(spark, odd):
    assert_matches_sql(forecast.fill_weekly_gaps(spark, odd), odd, forecast.FILL_WEEKLY_GAPS_SQL)


def _series(spark, values_by_key, start=dt.date(2021, 3, 1)):
    rows = [(k, start + dt.timedelta(days=7 * i), i, int(v))
            for k, vals in values_by_key.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "product_key long, week_start date, week_index int, "
                                       "weekly_qty long")


def test_gap_fill_hand_case(spark):
    weekly = spark.createDataFrame([(1, dt.date(2024, 1, 1), 5), (1, dt.date(2024, 1, 22), -2)],
                                   "product_key long, week_start date, weekly_qty long")
    got = [r.weekly_qty for r in ops.fill_weekly_gaps(weekly).orderBy("week_start").collect()]
    assert got == [5, 0, 0, -2]


def test_model_laws(spark):
    pattern = [int(x) for x in 50 + 10 * np.sin(np.arange(52) / 5)]
    series = _series(spark, {1: [7] * 60, 2: pattern * 3, 3: [7] * 110, 4: list(range(103)),
                             5: list(range(104))})
    fc = ops.forecast_series(series, mode="auto").collect()
    by = {}
    for r in fc:
        by.setdefault(r.product_key, []).append(r)
    assert all(abs(r.forecast - 7) < 1e-9 for r in by[1] + by[3])
    want = (pattern * 4)[156:164]
    got = [r.forecast for r in sorted(by[2], key=lambda r: r.horizon)]
    assert np.allclose(got, want, rtol=1e-6)
    assert {r.model_used for r in by[4]} == {ops.TREND_ONLY}
    assert {r.model_used for r in by[5]} == {ops.HOLT_WINTERS}
    seasonal = ops.forecast_series(series, mode="seasonal").select("product_key").distinct()
    assert {r.product_key for r in seasonal.collect()} == {2, 3, 5}
    trend = sorted((r.horizon, r.forecast) for r in
                   ops.forecast_series(series, mode="trend").filter("product_key = 4").collect())
    steps = np.diff([f for _, f in trend])
    assert np.all(steps >= 0) and np.all(np.diff(steps) <= 1e-9)


def test_trend_forecast_limit_and_monotone():
    y = np.array([3, 8, 5, 9, 12, 10, 15, 14, 18, 17, 21, 19], dtype=float)
    fc = fit_damped(y, 0, 3000).forecast
    d = np.diff(fc)
    assert np.all(d >= -1e-12) or np.all(d <= 1e-12)
    assert abs(fc[-1] - fc[-2]) < 1e-6


def test_split_lengths(spark):
    for n, want in ((106, [102, 94, 86]), (110, [106, 98, 90])):
        splits = ops.rolling_origin_splits(_series(spark, {1: [1] * n}))
        got = sorted({(r.offset, r.train_len) for r in splits.collect()})
        assert [t for _, t in got] == want
    short = ops.rolling_origin_splits(_series(spark, {1: [1] * 5}))
    assert {r.offset for r in short.collect()} == set()


def test_backtest_mixed_and_rules(spark):
    rng = np.random.default_rng(3)
    series = _series(spark, {1: rng.poisson(30, 110).tolist(), 2: [5] * 40})
    splits = ops.rolling_origin_splits(series)
    folds = ops.backtest_folds(ops.fold_forecasts(splits))
    by = {(r.product_key, r.offset): r for r in folds.collect()}
    assert by[(1, 2)].model_used == ops.HOLT_WINTERS and by[(1, 10)].model_used == ops.TREND_ONLY
    products = spark.createDataFrame([(1, "A", "X"), (2, "B", "Y")],
                                     "product_key long, stock_code string, description string")
    res = {r.product_key: r for r in ops.backtest_results(folds, products).collect()}
    assert res[1].model_used == "Mixed" and res[2].model_used == ops.TREND_ONLY
    assert res[2].avg_naive_mae == 0.0 and res[2].beat_wins == 0 and res[2].beat_total == 3
    for r in res.values():
        assert r.beat_wins <= r.beat_total
    # later weeks do not change a fold
    longer = _series(spark, {1: rng.poisson(30, 110).tolist()})
    a = ops.fold_forecasts(ops.rolling_origin_splits(longer)).filter("offset = 18")
    cut = longer.filter("week_index < 110 - 18 + 5")
    tail = longer.filter("week_index >= 110 - 18 + 5").withColumn("weekly_qty", F.lit(999).cast("long"))
    b_series = cut.unionByName(tail)
    b = ops.fold_forecasts(ops.rolling_origin_splits(b_series)).filter("offset = 18")
    assert sorted(rows_of_spark(a.drop("train_len"))) == sorted(rows_of_spark(b.drop("train_len")))


def test_end_to_end_jobs(spark, sf001, scratch_dir):
    stored = forecast.demand_forecast(spark, sf001, output_dir=f"{scratch_dir}/fc",
                                      mart_dir=scratch_dir)
    fc = stored.filter("type = 'forecast'")
    assert fc.filter("quantity < 0").count() == 0
    assert fc.groupBy("product_key").count().filter("count != 8").count() == 0
    actual = stored.filter("type = 'actual'").select("product_key", "week_start",
                                                     F.col("quantity").cast("long"))
    assert sorted(rows_of_spark(actual)) == sorted(rows_of_spark(
        forecast.fill_weekly_gaps(spark, sf001).select("product_key", "week_start", "weekly_qty")))
    res = forecast.forecast_backtest(spark, sf001, output_dir=f"{scratch_dir}/bt")
    summary = forecast.backtest_summary(spark, sf001).first()
    assert summary.products == res.count() <= 20
    assert summary.products_beating_naive <= summary.products
    naive = forecast.naive_forecast(spark, sf001).groupBy("product_key", "offset").agg(
        F.avg("abs_error").alias("e")).groupBy("product_key").agg(F.avg("e").alias("m"))
    want = {r.product_key: round(r.m, 2) for r in naive.collect()}
    assert {r.product_key: r.avg_naive_mae for r in res.collect()} == pytest.approx(want)
    errs = forecast.backtest_errors(spark, sf001)
    assert errs.filter("model_rmse < 0 or naive_rmse < 0").count() == 0
