"""Jobs over returned goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import returns as ops
from tillroll.plans._common import tables


def match_returns_to_sales(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Every return line with the latest earlier sale large enough to cover it."""
    return ops.match_returns(*tables(spark, warehouse, "fact_sales", "dim_product"))


MATCH_RETURNS_TO_SALES_SQL = """
WITH lines AS (SELECT f.*, p.stock_code FROM fact_sales f LEFT JOIN dim_product p USING (product_key)),
fitting AS (
  SELECT r.sales_key AS return_key, s.sales_key AS sale_key, s.date_key AS sale_date,
         row_number() OVER (PARTITION BY r.sales_key ORDER BY s.date_key DESC, s.sales_key) AS place
  FROM lines r JOIN lines s ON s.customer_key = r.customer_key AND s.stock_code = r.stock_code
   AND s.date_key <= r.date_key AND s.quantity >= -r.quantity
  WHERE r.is_return AND NOT s.is_return)
SELECT r.sales_key AS return_key, -CAST(r.quantity AS BIGINT) AS units_returned, m.sale_key, m.sale_date,
       CAST(r.date_key - m.sale_date AS INTEGER) AS days_to_return
FROM fact_sales r LEFT JOIN fitting m ON m.return_key = r.sales_key AND m.place = 1
WHERE r.is_return
"""
