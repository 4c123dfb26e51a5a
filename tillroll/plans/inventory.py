"""Inventory jobs: weekly panel, reorder policy, positions and the inventory mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import inventory as ops
from tillroll.plans._common import tables
from tillroll.sources import bulk_load

log = logging.getLogger("tillroll")

FACT_INVENTORY_SCHEMA = (
    "product_key BIGINT, store_key BIGINT, date_key DATE, stock_on_hand INT, reorder_point INT"
)


def _weekly(spark, warehouse) -> DataFrame:
    fact, dates = tables(spark, warehouse, "fact_sales", "dim_date")
    return ops.weekly_net_units(fact, dates)


def weekly_net_units(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return _weekly(spark, warehouse)


def active_combos(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Pairs with positive net units; the excluded count is logged."""
    weekly = _weekly(spark, warehouse)
    counts = ops.combo_counts(weekly).first()
    log.info("active combos: %d kept, %d excluded", counts.kept_pairs, counts.excluded_pairs)
    return ops.active_combos(weekly)


def dense_panel(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.dense_panel(_weekly(spark, warehouse))


def reorder_policy(spark: SparkSession, warehouse: str | None, cover=(6, 2, 4)) -> DataFrame:
    return ops.reorder_policy(_weekly(spark, warehouse), cover)


def safety_stock(spark: SparkSession, warehouse: str | None, z: float = 1.65,
                 lead_weeks: int = 2) -> DataFrame:
    return ops.safety_stock(_weekly(spark, warehouse), z, lead_weeks)


def inventory_timeline(spark: SparkSession, warehouse: str | None,
                       product_key: int | None = None, store_key: int | None = None) -> DataFrame:
    """One pair's weekly demand and stock; by default the pair selling the most."""
    weekly = _weekly(spark, warehouse)
    if product_key is None or store_key is None:
        top = (ops.active_combos(weekly)
               .orderBy(F.desc("total_units"), "product_key", "store_key").first())
        product_key, store_key = top.product_key, top.store_key
    return ops.inventory_timeline(weekly, product_key, store_key)


def periodic_review_inventory(spark: SparkSession, warehouse: str | None, products: int = 300,
                              stores: int = 10, cycle: int = 4) -> DataFrame:
    """Stock of the top products in the top stores under a 4-weekly review."""
    return ops.periodic_review_inventory(_weekly(spark, warehouse), products, stores, cycle)


def inventory_positions_load(spark: SparkSession, warehouse: str | None,
                             mart_dir: str | None = None, batch_rows: int = 500_000) -> DataFrame:
    """Weekly stock for every kept pair, bulk-loaded into ``fact_inventory_v2``.

    The mart is written as a full refresh in files of at most ``batch_rows``
    rows; kept and excluded pair counts and the verified row count are logged.
    """
    weekly = _weekly(spark, warehouse)
    stored, report = bulk_load(ops.inventory_positions(weekly), "fact_inventory_v2",
                               FACT_INVENTORY_SCHEMA, batch_rows, mart_dir)
    counts = ops.combo_counts(weekly).first()
    log.info("fact_inventory_v2: %d rows, %d pairs kept, %d excluded", report.stored_rows,
             counts.kept_pairs, counts.excluded_pairs)
    return stored


WEEKLY_NET_UNITS_SQL = """
SELECT f.product_key, f.store_key, CAST(date_trunc('week', f.date_key) AS DATE) AS week_start,
       CAST(sum(f.quantity) AS BIGINT) AS net_units
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY ALL
"""

ACTIVE_COMBOS_SQL = """
SELECT product_key, store_key, sum(net_units) AS total_units, count(*) AS active_weeks
FROM (""" + WEEKLY_NET_UNITS_SQL + """)
WHERE product_key IS NOT NULL AND store_key IS NOT NULL
GROUP BY ALL HAVING sum(net_units) > 0
"""

_PANEL = """
WITH w AS (""" + WEEKLY_NET_UNITS_SQL + """),
k AS (SELECT product_key, store_key FROM (""" + ACTIVE_COMBOS_SQL + """)),
kw AS (SELECT w.* FROM w JOIN k USING (product_key, store_key)),
ax AS (SELECT week_start, CAST(row_number() OVER (ORDER BY week_start) AS INTEGER) AS week_index
       FROM (SELECT DISTINCT week_start FROM kw)),
panel AS (
  SELECT k.product_key, k.store_key, ax.week_start, ax.week_index,
         CAST(coalesce(kw.net_units, 0) AS BIGINT) AS net_units
  FROM k CROSS JOIN ax
  LEFT JOIN kw ON kw.product_key = k.product_key AND kw.store_key = k.store_key
              AND kw.week_start = ax.week_start),
pol AS (
  SELECT product_key, store_key, avg(net_units) AS mean_units,
         CAST(round_even(avg(net_units) * 6, 0) AS INTEGER) AS opening_stock,
         CAST(round_even(avg(net_units) * 2, 0) AS INTEGER) AS reorder_point,
         CAST(round_even(avg(net_units) * 4, 0) AS INTEGER) AS restock_qty
  FROM panel GROUP BY ALL)
"""

DENSE_PANEL_SQL = _PANEL + "SELECT * FROM panel"

REORDER_POLICY_SQL = _PANEL + "SELECT * FROM pol"

INVENTORY_POSITIONS_SQL = """
WITH RECURSIVE """ + _PANEL.strip()[len("WITH"):] + """,
pp AS (SELECT panel.*, pol.reorder_point, pol.restock_qty, pol.opening_stock
       FROM panel JOIN pol USING (product_key, store_key)),
r(product_key, store_key, week_index, s) AS (
  SELECT product_key, store_key, 1, opening_stock FROM pol
  UNION ALL
  SELECT r.product_key, r.store_key, r.week_index + 1,
         CASE WHEN greatest(r.s - pp.net_units, 0) < pp.reorder_point
              THEN greatest(r.s - pp.net_units, 0) + pp.restock_qty
              ELSE greatest(r.s - pp.net_units, 0) END
  FROM r JOIN pp ON pp.product_key = r.product_key AND pp.store_key = r.store_key
                AND pp.week_index = r.week_index + 1)
SELECT r.product_key, r.store_key, pp.week_start AS date_key, CAST(r.s AS INTEGER) AS stock_on_hand,
       pp.reorder_point
FROM r JOIN pp ON pp.product_key = r.product_key AND pp.store_key = r.store_key
              AND pp.week_index = r.week_index
"""
