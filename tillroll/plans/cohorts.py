"""Cohort retention jobs and the retention mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cohorts as ops
from tillroll.plans._common import tables
from tillroll.sources import load_mart

FACT_COHORT_RETENTION_SCHEMA = (
    "cohort_month DATE, period_number INT, customers_active BIGINT, "
    "customers_initial BIGINT, retention_pct DECIMAL(6,2)"
)


def _assigned(spark, warehouse, with_customers=False) -> DataFrame:
    fact, dates, customers = tables(spark, warehouse, "fact_sales", "dim_date", "dim_customer")
    return ops.cohort_assign(fact, dates, customers if with_customers else None)


def cohort_assign(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Each customer's cohort month and the periods in which it bought."""
    return _assigned(spark, warehouse)


def cohort_activity(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.cohort_activity(_assigned(spark, warehouse))


def cohort_sizes(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.cohort_sizes(ops.cohort_activity(_assigned(spark, warehouse)))


def cohort_matrix(spark: SparkSession, warehouse: str | None, periods=range(13)) -> DataFrame:
    """Report grid; counts only customers known to the customer dimension."""
    return ops.cohort_matrix(ops.cohort_activity(_assigned(spark, warehouse, True)), periods)


def cohort_concentration(spark: SparkSession, warehouse: str | None,
                         min_invoices: int = 20) -> DataFrame:
    fact, customers, dates = tables(spark, warehouse, "fact_sales", "dim_customer", "dim_date")
    return ops.cohort_concentration(fact, customers, dates, min_invoices)


def monthly_active_customers_approx(spark: SparkSession, warehouse: str | None,
                                    rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month (exact for small months)."""
    (fact,) = tables(spark, warehouse, "fact_sales")
    return ops.monthly_active_customers_approx(fact, rsd)


def cohort_retention_mart(spark: SparkSession, warehouse: str | None,
                          mart_dir: str | None = None) -> DataFrame:
    """Full refresh of ``fact_cohort_retention``; returns the stored mart."""
    retention = ops.cohort_retention(ops.cohort_activity(_assigned(spark, warehouse)))
    stored, _ = load_mart(retention, "fact_cohort_retention", FACT_COHORT_RETENTION_SCHEMA,
                          mart_dir)
    return stored


COHORT_ASSIGN_SQL = """
WITH cm AS (
  SELECT DISTINCT f.customer_key, CAST(date_trunc('month', f.date_key) AS DATE) AS order_month
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  WHERE NOT f.is_return AND f.customer_key IS NOT NULL)
SELECT customer_key, order_month, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month,
       CAST(12 * (year(order_month) - year(min(order_month) OVER (PARTITION BY customer_key)))
            + month(order_month) - month(min(order_month) OVER (PARTITION BY customer_key)) AS INTEGER)
         AS period_number
FROM cm
"""

COHORT_ACTIVITY_SQL = """
SELECT cohort_month, period_number, count(DISTINCT customer_key) AS customers_active
FROM (""" + COHORT_ASSIGN_SQL + """) GROUP BY cohort_month, period_number
"""

COHORT_SIZES_SQL = """
SELECT cohort_month, customers_active AS customers FROM (""" + COHORT_ACTIVITY_SQL + """)
WHERE period_number = 0
"""

COHORT_RETENTION_MART_SQL = """
WITH a AS (""" + COHORT_ACTIVITY_SQL + """)
SELECT cohort_month, period_number, customers_active,
       max(CASE WHEN period_number = 0 THEN customers_active END) OVER (PARTITION BY cohort_month)
         AS customers_initial,
       CAST(round_even(customers_active * 100.0 / max(CASE WHEN period_number = 0 THEN customers_active END)
         OVER (PARTITION BY cohort_month), 2) AS DECIMAL(6,2)) AS retention_pct
FROM a
"""

COHORT_MATRIX_SQL = """
WITH cm AS (
  SELECT DISTINCT f.customer_key, CAST(date_trunc('month', f.date_key) AS DATE) AS order_month
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_customer c ON f.customer_key = c.customer_key
  WHERE NOT f.is_return),
p AS (
  SELECT customer_key, order_month, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month FROM cm),
a AS (
  SELECT cohort_month, CAST(12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month) AS INTEGER) AS period_number,
         count(*) AS n FROM p GROUP BY ALL),
r AS (
  SELECT cohort_month, period_number,
         round_even(n * 100.0 / max(CASE WHEN period_number = 0 THEN n END) OVER (PARTITION BY cohort_month), 1) AS pct
  FROM a)
SELECT cohort_month,
""" + ",\n".join(f"       max(CASE WHEN period_number = {p} THEN pct END) AS p{p}" for p in range(13)) + """
FROM r GROUP BY cohort_month
"""

COHORT_CONCENTRATION_SQL = """
WITH c AS (
  SELECT f.customer_key, CAST(date_trunc('month', min(f.date_key)) AS DATE) AS cohort_month,
         count(DISTINCT f.invoice) AS frequency
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.date_key = d.date_key
  WHERE NOT f.is_return GROUP BY f.customer_key)
SELECT cohort_month, count(*) AS customers, count(*) FILTER (WHERE frequency >= 20) AS high_frequency,
       count(*) FILTER (WHERE frequency >= 20) / count(*) AS share
FROM c GROUP BY cohort_month
"""

MONTHLY_ACTIVE_CUSTOMERS_EXACT_SQL = """
SELECT CAST(date_trunc('month', date_key) AS DATE) AS month_start,
       count(DISTINCT customer_key) AS active_customers
FROM fact_sales WHERE NOT is_return AND customer_key IS NOT NULL GROUP BY 1
"""
