"""Demand forecasting and backtest jobs, the forecast file and the forecast mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import forecast as ops
from tillroll.plans._common import tables
from tillroll.sources import load_mart, mart_location, read_csv, write_csv

FORECAST_FILE_SCHEMA = (
    "product_key BIGINT, week_start DATE, type STRING, quantity DECIMAL(12,2), "
    "stock_code STRING, description STRING"
)
FACT_FORECAST_SCHEMA = FORECAST_FILE_SCHEMA
BACKTEST_FILE_SCHEMA = (
    "product_key BIGINT, stock_code STRING, description STRING, model_used STRING, "
    "avg_model_mae DOUBLE, avg_naive_mae DOUBLE, beat_wins BIGINT, beat_total BIGINT"
)


def _series(spark, warehouse, n=20, ties="product_key") -> tuple[DataFrame, DataFrame]:
    fact, products, dates = tables(spark, warehouse, "fact_sales", "dim_product", "dim_date")
    top = ops.top_products_by_quantity(fact, products, n, ties)
    return ops.fill_weekly_gaps(ops.weekly_demand(fact, dates, top)), products


def top_products_by_quantity(spark: SparkSession, warehouse: str | None, n: int = 20) -> DataFrame:
    fact, products = tables(spark, warehouse, "fact_sales", "dim_product")
    return ops.top_products_by_quantity(fact, products, n)


def weekly_demand(spark: SparkSession, warehouse: str | None, n: int = 20) -> DataFrame:
    fact, products, dates = tables(spark, warehouse, "fact_sales", "dim_product", "dim_date")
    return ops.weekly_demand(fact, dates, ops.top_products_by_quantity(fact, products, n))


def fill_weekly_gaps(spark: SparkSession, warehouse: str | None, n: int = 20) -> DataFrame:
    return _series(spark, warehouse, n)[0]


def holt_winters_forecast(spark: SparkSession, warehouse: str | None, n: int = 20,
                          horizon: int = 8, period: int = 52) -> DataFrame:
    """Seasonal damped-trend forecasts for series with two full seasons."""
    fc = ops.forecast_series(_series(spark, warehouse, n)[0], horizon=horizon, period=period,
                             mode="seasonal")
    return fc.select("product_key", "week_start", "horizon", "forecast")


def damped_trend_forecast(spark: SparkSession, warehouse: str | None, n: int = 20,
                          horizon: int = 8) -> DataFrame:
    fc = ops.forecast_series(_series(spark, warehouse, n)[0], horizon=horizon, mode="trend")
    return fc.select("product_key", "week_start", "horizon", "forecast")


def demand_forecast(spark: SparkSession, warehouse: str | None, n: int = 20, horizon: int = 8,
                    output_dir: str | None = None, mart_dir: str | None = None,
                    ties: str = "product_key") -> DataFrame:
    """Forecast the top products, save actuals and forecasts, load ``fact_forecast``.

    The stacked rows go to a headered CSV (``output_dir``, default
    ``forecast_file`` under the session warehouse), are read back with the
    declared schema (a missing file fails the read) and loaded into the mart.
    """
    series, products = _series(spark, warehouse, n, ties)
    forecasts = ops.forecast_series(series, horizon=horizon)
    stacked = ops.forecast_table(series, forecasts, products)
    path = output_dir or mart_location(spark, "forecast_file")
    write_csv(stacked, path, order_by=["product_key", "type", "week_start"])
    reread = read_csv(spark, path, FORECAST_FILE_SCHEMA)
    stored, _ = load_mart(reread, "fact_forecast", FACT_FORECAST_SCHEMA, mart_dir)
    return stored


def _splits(spark, warehouse, n=20, offsets=(2, 10, 18), test_len=2):
    series, products = _series(spark, warehouse, n)
    return ops.rolling_origin_splits(series, offsets, test_len), products


def rolling_origin_splits(spark: SparkSession, warehouse: str | None, n: int = 20,
                          offsets=(2, 10, 18), test_len: int = 2) -> DataFrame:
    return _splits(spark, warehouse, n, offsets, test_len)[0].select(
        "product_key", "offset", "week_start", "role", "weekly_qty")


def naive_forecast(spark: SparkSession, warehouse: str | None, n: int = 20) -> DataFrame:
    return ops.naive_forecast(_splits(spark, warehouse, n)[0])


def backtest_folds(spark: SparkSession, warehouse: str | None, n: int = 20) -> DataFrame:
    splits, _ = _splits(spark, warehouse, n)
    return ops.backtest_folds(ops.fold_forecasts(splits)).select(
        "product_key", "offset", "train_len", "model_used", "model_mae", "naive_mae", "beat")


def backtest_errors(spark: SparkSession, warehouse: str | None, n: int = 20) -> DataFrame:
    splits, _ = _splits(spark, warehouse, n)
    return ops.backtest_errors(ops.fold_forecasts(splits))


def _results(spark, warehouse, n=20) -> DataFrame:
    splits, products = _splits(spark, warehouse, n)
    return ops.backtest_results(ops.backtest_folds(ops.fold_forecasts(splits)), products)


def forecast_backtest(spark: SparkSession, warehouse: str | None, n: int = 20,
                      output_dir: str | None = None) -> DataFrame:
    """Backtest per product against the naive forecast; saved as a headered CSV.

    Returns the saved file read back with its declared schema.
    """
    path = output_dir or mart_location(spark, "backtest_results")
    write_csv(_results(spark, warehouse, n), path, order_by=["product_key"])
    return read_csv(spark, path, BACKTEST_FILE_SCHEMA)


def backtest_summary(spark: SparkSession, warehouse: str | None, n: int = 20) -> DataFrame:
    return ops.backtest_summary(_results(spark, warehouse, n))


_TOP = """
  SELECT f.product_key, p.stock_code, p.description, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY ALL ORDER BY total_quantity DESC, f.product_key LIMIT 20
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = _TOP

WEEKLY_DEMAND_SQL = """
SELECT f.product_key, CAST(date_trunc('week', f.date_key) AS DATE) AS week_start,
       CAST(sum(f.quantity) AS BIGINT) AS weekly_qty
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
WHERE f.product_key IN (SELECT product_key FROM (""" + _TOP + """))
GROUP BY ALL
"""

FILL_WEEKLY_GAPS_SQL = """
WITH w AS (""" + WEEKLY_DEMAND_SQL + """),
s AS (SELECT product_key, min(week_start) AS a, max(week_start) AS b FROM w GROUP BY 1),
g AS (SELECT product_key, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_start FROM s)
SELECT g.product_key, g.week_start,
       CAST(row_number() OVER (PARTITION BY g.product_key ORDER BY g.week_start) - 1 AS INTEGER) AS week_index,
       CAST(coalesce(w.weekly_qty, 0) AS BIGINT) AS weekly_qty
FROM g LEFT JOIN w ON g.product_key = w.product_key AND g.week_start = w.week_start
"""

ROLLING_ORIGIN_SPLITS_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS n FROM (""" + FILL_WEEKLY_GAPS_SQL + """)),
o AS (SELECT * FROM (VALUES (2), (10), (18)) t("offset")),
f AS (SELECT s.*, o."offset", n - o."offset" - 2 AS train_len FROM s, o WHERE n - o."offset" - 2 >= 2)
SELECT product_key, CAST("offset" AS INTEGER) AS "offset", week_start,
       CASE WHEN week_index < train_len THEN 'train' ELSE 'test' END AS role, weekly_qty
FROM f WHERE week_index < train_len + 2
"""

NAIVE_FORECAST_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS n FROM (""" + FILL_WEEKLY_GAPS_SQL + """)),
o AS (SELECT * FROM (VALUES (2), (10), (18)) t("offset")),
f AS (SELECT s.*, o."offset", n - o."offset" - 2 AS train_len FROM s, o WHERE n - o."offset" - 2 >= 2),
last AS (SELECT product_key, "offset", weekly_qty AS naive FROM f WHERE week_index = train_len - 1)
SELECT f.product_key, CAST(f."offset" AS INTEGER) AS "offset", f.week_start, f.weekly_qty AS actual,
       last.naive, abs(f.weekly_qty - last.naive) AS abs_error
FROM f JOIN last ON f.product_key = last.product_key AND f."offset" = last."offset"
WHERE f.week_index >= f.train_len AND f.week_index < f.train_len + 2
"""
