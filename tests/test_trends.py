"""Sales trends against SQL and the hand cases for gaps and unknown countries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import aggregates_from_scan, assert_matches_sql, duck, rows_of_duck, rows_of_spark
from tillroll.operators import trends as ops
from tillroll.plans import trends

NAMES = ["enrich_sales", "sales_totals", "daily_sales", "monthly_trend", "quarterly_trend",
         "seasonality", "seasonality_flags", "top_products_by_revenue", "top_countries",
         "business_kpis", "returns_by_product"]
ORDERED = {"top_products_by_revenue", "top_countries"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(trends, name)(spark, sf001), sf001,
                       getattr(trends, name.upper() + "_SQL"), ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["daily_sales", "monthly_trend", "seasonality_flags",
                                  "top_products_by_revenue", "business_kpis",
                                  "returns_by_product"])
def test_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(trends, name)(spark, odd), odd,
                       getattr(trends, name.upper() + "_SQL"), ordered=name in ORDERED)


def test_daily_totals_equal_sales_totals(spark, sf001):
    daily = trends.daily_sales(spark, sf001).agg(F.sum("revenue"), F.sum("units"), F.sum("lines"))
    total = trends.sales_totals(spark, sf001).select("revenue", "units", "lines")
    assert rows_of_spark(daily) == rows_of_spark(total)


def test_seasonality_sorts_no_sales_lines(spark, sf0001):
    assert {*aggregates_from_scan(trends.seasonality(spark, sf0001))} == {"HashAggregate"}


def test_marts_and_report(spark, sf001, scratch_dir):
    monthly = trends.sales_trend_mart(spark, sf001, mart_dir=scratch_dir)
    assert_matches_sql(monthly, sf001, trends.SALES_TREND_MART_SQL)
    stored = spark.read.parquet(f"{scratch_dir}/fact_sales_seasonality")
    assert_matches_sql(stored, sf001, trends.SEASONALITY_FLAGS_SQL)
    written = trends.sales_trend_report(spark, sf001, report_dir=f"{scratch_dir}/report")
    got = {r.table_name: r.rows for r in written.collect()}
    assert got["seasonality"] == 12 and got["top_countries"] <= 10
    assert set(got) == {"monthly_trend", "quarterly_trend", "seasonality", "top_products",
                        "top_countries"}


def _fact(spark, rows):
    return spark.createDataFrame(rows, "sales_key long, product_key long, store_key long, "
                                       "date_key date, quantity int, unit_price int, is_return boolean"
                                 ).withColumn("unit_price", F.col("unit_price").cast("decimal(12,2)"))


def test_missing_month_shifts_base(spark):
    fact = _fact(spark, [(1, 1, 1, dt.date(2024, 1, 5), 1, 100, False),
                         (2, 1, 1, dt.date(2024, 3, 5), 1, 150, False)])
    out = ops.monthly_trend(ops.sales_lines(fact, fact.select("date_key"))).orderBy("month_start")
    assert [r.mom_change_pct for r in out.collect()] == [None, 50.0]


def test_unknown_country_counts_in_total_only(spark):
    fact = _fact(spark, [(1, 1, 1, dt.date(2024, 1, 5), 1, 60, False),
                         (2, 1, 9, dt.date(2024, 1, 5), 1, 40, False)])
    stores = spark.createDataFrame([(1, "X")], "store_key long, country string")
    out = ops.top_countries(ops.sales_lines(fact, stores=stores)).collect()
    assert [(r.country, r.revenue_share_pct) for r in out] == [("X", 60.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outlier_days_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(trends.revenue_outlier_days(spark, path), path, trends.REVENUE_OUTLIER_DAYS_SQL)


def test_outlier_days_hand_case(spark):
    """Revenue 10, 12, 11, 500 and, after a gap of 40 days, 10: the median is 11, the spread 1."""
    sales = [(1, 0, 10), (1, 1, 12), (1, 2, 5), (1, 2, 6), (1, 3, 500), (1, 43, 10), (2, 0, 1), (2, 5, 900)]
    fact = spark.createDataFrame([(p, dt.date(2023, 1, 1) + dt.timedelta(d), q, False) for p, d, q in sales],
                                 "product_key long, date_key date, quantity int, is_return boolean")
    rows = ops.revenue_outlier_days(fact.withColumn("unit_price", F.lit(1).cast("decimal(12,2)"))).orderBy("product_key", "date_key")
    got = [(float(r.trailing_revenue), float(r.typical_revenue), float(r.spread), r.is_outlier) for r in rows.collect()]
    assert got == [(10, 11, 1, False), (22, 11, 1, False), (33, 11, 1, False), (533, 11, 1, True), (10, 11, 1, False),
                   (1, 450.5, 449.5, False), (901, 450.5, 449.5, False)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cube_matches_sql_with_close_customer_counts(spark, request, folder):
    path = request.getfixturevalue(folder)
    keys = ("month_start", "country", "base_code")
    want = {row[:3]: row[3:] for row in rows_of_duck(duck(path), trends.REVENUE_CUBE_SQL)}
    got = {row[:3]: row[3:] for row in rows_of_spark(trends.revenue_cube(spark, path).select(*keys, "revenue", "units", "customers"))}
    assert got.keys() == want.keys()
    for key, (revenue, units, customers) in got.items():
        assert abs(revenue - want[key][0]) < 0.005 and units == want[key][1]
        assert abs(customers - want[key][2]) <= max(1, 0.05 * want[key][2])
