"""Sales trend, seasonality and headline-figure jobs, and the trend marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import trends as ops
from tillroll.plans._common import tables
from tillroll.plans.baskets import STOCK_CODE_PREFIX_SQL
from tillroll.sources import export_report, load_mart, mart_location

FACT_SALES_MONTHLY_SCHEMA = (
    "year_month DATE, revenue DECIMAL(14,2), units BIGINT, mom_change_pct DECIMAL(12,2), "
    "yoy_change_pct DECIMAL(12,2)"
)
FACT_SALES_SEASONALITY_SCHEMA = (
    "month_name STRING, month_number INT, total_revenue DECIMAL(14,2), total_units BIGINT, "
    "avg_monthly_revenue DECIMAL(14,2), revenue_share_pct DECIMAL(6,2), seasonality_flag STRING"
)


def _lines(spark, warehouse, dates=False, products=False, stores=False) -> DataFrame:
    fact, d, p, s = tables(spark, warehouse, "fact_sales", "dim_date", "dim_product", "dim_store")
    return ops.sales_lines(fact, d if dates else None, p if products else None,
                           s if stores else None)


def enrich_sales(spark: SparkSession, warehouse: str | None) -> DataFrame:
    fact, d, p, s = tables(spark, warehouse, "fact_sales", "dim_date", "dim_product", "dim_store")
    return ops.enrich_sales(fact, d, p, s)


def sales_totals(spark: SparkSession, warehouse: str | None) -> DataFrame:
    (fact,) = tables(spark, warehouse, "fact_sales")
    return ops.sales_totals(fact)


def daily_sales(spark: SparkSession, warehouse: str | None) -> DataFrame:
    fact, dates = tables(spark, warehouse, "fact_sales", "dim_date")
    return ops.daily_sales(fact, dates)


def monthly_trend(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.monthly_trend(_lines(spark, warehouse, dates=True))


def quarterly_trend(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.quarterly_trend(_lines(spark, warehouse, dates=True))


def seasonality(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.seasonality(_lines(spark, warehouse, dates=True))


def seasonality_flags(spark: SparkSession, warehouse: str | None, k: int = 3) -> DataFrame:
    return ops.seasonality_flags(ops.seasonality(_lines(spark, warehouse, dates=True)), k)


def top_products_by_revenue(spark: SparkSession, warehouse: str | None, n: int = 10) -> DataFrame:
    return ops.top_products_by_revenue(_lines(spark, warehouse, products=True), n)


def top_countries(spark: SparkSession, warehouse: str | None, n: int = 10) -> DataFrame:
    return ops.top_countries(_lines(spark, warehouse, stores=True), n)


def returns_by_product(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Units sold and returned per catalogue product, with the return rate."""
    fact, products = tables(spark, warehouse, "fact_sales", "dim_product")
    return ops.returns_by_product(fact, products)


def business_kpis(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.business_kpis(_lines(spark, warehouse, dates=True, products=True, stores=True))


def revenue_cube(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Revenue, units and customers by month, country and base product, with every subtotal."""
    return ops.revenue_cube(*tables(spark, warehouse, "fact_sales", "dim_product", "dim_store"))


def revenue_outlier_days(spark: SparkSession, warehouse: str | None, k: int = 5) -> DataFrame:
    """Days on which a product's revenue is far from usual, such as bulk orders."""
    return ops.revenue_outlier_days(*tables(spark, warehouse, "fact_sales"), k)


def sales_trend_mart(spark: SparkSession, warehouse: str | None,
                     mart_dir: str | None = None) -> DataFrame:
    """Full refresh of ``fact_sales_monthly`` and ``fact_sales_seasonality``.

    Returns the stored monthly mart; the seasonality mart is written alongside.
    """
    lines = _lines(spark, warehouse, dates=True)
    monthly, _ = load_mart(ops.monthly_mart_rows(ops.monthly_trend(lines)),
                           "fact_sales_monthly", FACT_SALES_MONTHLY_SCHEMA, mart_dir)
    load_mart(ops.seasonality_flags(ops.seasonality(lines)), "fact_sales_seasonality",
              FACT_SALES_SEASONALITY_SCHEMA, mart_dir)
    return monthly


def sales_trend_report(spark: SparkSession, warehouse: str | None,
                       report_dir: str | None = None, n: int = 10) -> DataFrame:
    """Write the five trend tables as one bundle; returns each table's stored row count.

    The bundle lands in ``report_dir`` (default: ``sales_trend_report`` under
    the session's warehouse folder), one headered CSV folder per table.
    """
    target = report_dir or mart_location(spark, "sales_trend_report")
    lines_d = _lines(spark, warehouse, dates=True)
    bundle = {
        "monthly_trend": ops.monthly_trend(lines_d),
        "quarterly_trend": ops.quarterly_trend(lines_d),
        "seasonality": ops.seasonality_flags(ops.seasonality(lines_d)),
        "top_products": ops.top_products_by_revenue(_lines(spark, warehouse, products=True), n),
        "top_countries": ops.top_countries(_lines(spark, warehouse, stores=True), n),
    }
    written = export_report(bundle, target)
    summaries = [spark.read.option("header", True).csv(path)
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(name).alias("table_name"), F.lit(path).alias("location"), "rows")
                 for name, path in written.items()]
    out = summaries[0]
    for more in summaries[1:]:
        out = out.unionByName(more)
    return out


_LINES = """
  SELECT f.sales_key, f.quantity, f.quantity * f.unit_price AS revenue, d.date_key
  FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
  WHERE NOT f.is_return
"""

ENRICH_SALES_SQL = """
SELECT f.sales_key, f.quantity * f.unit_price AS revenue, f.quantity, p.stock_code, p.description,
       s.country, d.date_key, CAST(date_trunc('month', d.date_key) AS DATE) AS month_start,
       CAST(date_trunc('quarter', d.date_key) AS DATE) AS quarter_start,
       CAST(year(d.date_key) AS INTEGER) AS year, monthname(d.date_key) AS month_name
FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_store s ON f.store_key = s.store_key
WHERE NOT f.is_return
"""

SALES_TOTALS_SQL = """
SELECT count(*) AS lines, sum(quantity * unit_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales WHERE NOT is_return
"""

DAILY_SALES_SQL = """
SELECT date_key, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM (""" + _LINES + """) GROUP BY date_key
"""


def _trend_sql(unit: str, name: str, lags: dict[str, int]) -> str:
    cols = ",\n".join(
        f"  (CAST(revenue AS DOUBLE) / nullif(CAST(lag(revenue, {k}) OVER (ORDER BY {name}) AS DOUBLE), 0)"
        f" - 1) * 100 AS {col}" for col, k in lags.items())
    return f"""
WITH p AS (
  SELECT CAST(date_trunc('{unit}', date_key) AS DATE) AS {name}, sum(revenue) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM ({_LINES}) WHERE date_key IS NOT NULL GROUP BY 1)
SELECT {name}, revenue, units,
{cols}
FROM p
"""


MONTHLY_TREND_SQL = _trend_sql("month", "month_start", {"mom_change_pct": 1, "yoy_change_pct": 12})
QUARTERLY_TREND_SQL = _trend_sql("quarter", "quarter_start",
                                 {"qoq_change_pct": 1, "yoy_change_pct": 4})

SEASONALITY_SQL = """
WITH l AS (""" + _LINES + """)
SELECT CAST(month(date_key) AS INTEGER) AS month_number, min(monthname(date_key)) AS month_name,
       sum(revenue) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
       count(DISTINCT year(date_key)) AS year_count,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT year(date_key)) AS avg_monthly_revenue,
       CAST(sum(revenue) AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM l) * 100 AS revenue_share_pct
FROM l WHERE date_key IS NOT NULL GROUP BY 1
"""

SEASONALITY_FLAGS_SQL = """
WITH s AS (""" + SEASONALITY_SQL + """),
r AS (SELECT *, row_number() OVER (ORDER BY revenue_share_pct DESC, month_number) AS t,
             row_number() OVER (ORDER BY revenue_share_pct ASC, month_number) AS b FROM s)
SELECT month_name, month_number, CAST(total_revenue AS DECIMAL(14,2)) AS total_revenue, total_units,
       CAST(round_even(avg_monthly_revenue, 2) AS DECIMAL(14,2)) AS avg_monthly_revenue,
       CAST(round_even(revenue_share_pct, 2) AS DECIMAL(6,2)) AS revenue_share_pct,
       CASE WHEN t <= 3 THEN 'Top 3 Peak' WHEN b <= 3 THEN 'Bottom 3 Trough' ELSE 'Regular' END
         AS seasonality_flag
FROM r
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH l AS (
  SELECT coalesce(p.stock_code, 'UNKNOWN') || ' - ' || coalesce(p.description, 'UNKNOWN') AS product_label,
         f.quantity, f.quantity * f.unit_price AS revenue
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key WHERE NOT f.is_return)
SELECT product_label, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM l) * 100 AS revenue_share_pct
FROM l GROUP BY 1 ORDER BY revenue DESC, product_label LIMIT 10
"""

TOP_COUNTRIES_SQL = """
WITH l AS (
  SELECT s.country, f.quantity, f.quantity * f.unit_price AS revenue
  FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key WHERE NOT f.is_return)
SELECT country, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM l) * 100 AS revenue_share_pct
FROM l WHERE country IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, country LIMIT 10
"""

BUSINESS_KPIS_SQL = """
WITH q AS (""" + QUARTERLY_TREND_SQL + """),
bq AS (SELECT quarter_start, revenue FROM q ORDER BY revenue DESC, quarter_start LIMIT 1),
fl AS (""" + SEASONALITY_FLAGS_SQL + """),
tp AS (""" + TOP_PRODUCTS_BY_REVENUE_SQL + """ ),
tc AS (""" + TOP_COUNTRIES_SQL + """ ),
tot AS (SELECT sum(quantity * unit_price) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units
        FROM fact_sales WHERE NOT is_return)
SELECT tot.total_revenue, tot.total_units, bq.quarter_start AS best_quarter_start,
       bq.revenue AS best_quarter_revenue,
       (SELECT string_agg(month_name, ', ' ORDER BY month_number) FROM fl
        WHERE seasonality_flag = 'Top 3 Peak') AS peak_months,
       (SELECT string_agg(month_name, ', ' ORDER BY month_number) FROM fl
        WHERE seasonality_flag = 'Bottom 3 Trough') AS trough_months,
       (SELECT product_label FROM tp ORDER BY revenue DESC, product_label LIMIT 1) AS top_product,
       (SELECT revenue_share_pct FROM tp ORDER BY revenue DESC, product_label LIMIT 1) AS top_product_share,
       (SELECT country FROM tc ORDER BY revenue DESC, country LIMIT 1) AS top_country,
       (SELECT revenue_share_pct FROM tc ORDER BY revenue DESC, country LIMIT 1) AS top_country_share
FROM tot, bq
"""

SALES_TREND_MART_SQL = """
WITH m AS (""" + MONTHLY_TREND_SQL + """)
SELECT month_start AS year_month, CAST(revenue AS DECIMAL(14,2)) AS revenue, units,
       CAST(round_even(mom_change_pct, 2) AS DECIMAL(12,2)) AS mom_change_pct,
       CAST(round_even(yoy_change_pct, 2) AS DECIMAL(12,2)) AS yoy_change_pct
FROM m
"""

RETURNS_BY_PRODUCT_SQL = """
SELECT f.product_key, p.stock_code, p.description,
       CAST(coalesce(sum(CASE WHEN NOT f.is_return THEN f.quantity END), 0) AS BIGINT) AS sold_units,
       CAST(coalesce(sum(CASE WHEN f.is_return THEN -f.quantity END), 0) AS BIGINT) AS returned_units,
       count(*) FILTER (WHERE f.is_return) AS return_lines,
       CAST(coalesce(sum(CASE WHEN f.is_return THEN -f.quantity END), 0) AS DOUBLE)
         / nullif(coalesce(sum(CASE WHEN NOT f.is_return THEN f.quantity END), 0), 0) AS return_rate
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY ALL
"""

REVENUE_CUBE_SQL = """
SELECT date_trunc('month', f.date_key)::DATE AS month_start, coalesce(s.country, 'Unspecified') AS country,
       coalesce(p.prefix, 'UNKNOWN') AS base_code, sum(f.quantity * f.unit_price) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units, count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN (""" + STOCK_CODE_PREFIX_SQL + """) p USING (product_key) LEFT JOIN dim_store s USING (store_key)
WHERE NOT f.is_return
GROUP BY CUBE (month_start, coalesce(s.country, 'Unspecified'), coalesce(p.prefix, 'UNKNOWN'))
"""

REVENUE_OUTLIER_DAYS_SQL = """
WITH daily AS (
  SELECT product_key, date_key, sum(quantity * unit_price) AS revenue FROM fact_sales WHERE NOT is_return GROUP BY ALL),
middle AS (SELECT product_key, list_sort(list(revenue)) AS r, count(*) AS n FROM daily GROUP BY ALL),
typical AS (
  SELECT product_key, CAST((r[(n + 1) // 2] + r[(n + 2) // 2]) * 0.5 AS DECIMAL(34,3)) AS typical_revenue FROM middle),
away AS (SELECT d.*, typical_revenue, abs(revenue - typical_revenue) AS off FROM daily d JOIN typical USING (product_key)),
spreads AS (
  SELECT product_key, CAST((r[(n + 1) // 2] + r[(n + 2) // 2]) * 0.5 AS DECIMAL(35,4)) AS spread
  FROM (SELECT product_key, list_sort(list(off)) AS r, count(*) AS n FROM away GROUP BY ALL))
SELECT product_key, date_key, revenue,
       sum(revenue) OVER (PARTITION BY product_key ORDER BY date_key RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
         AS trailing_revenue, typical_revenue, spread, off > 5 * spread AS is_outlier
FROM away JOIN spreads USING (product_key)
"""
