"""Inventory positions: SQL (recursive CTE), the hand cases and the stock laws."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, rows_of_spark
from tillroll.operators import inventory as ops
from tillroll.plans import inventory


@pytest.mark.parametrize("name", ["weekly_net_units", "active_combos", "reorder_policy"])
def test_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(inventory, name)(spark, sf001), sf001,
                       getattr(inventory, name.upper() + "_SQL"))


def test_dense_panel_matches_sql(spark, sf0001):
    assert_matches_sql(inventory.dense_panel(spark, sf0001), sf0001, inventory.DENSE_PANEL_SQL)


def test_positions_match_recursive_sql(spark, sf0001, odd):
    for folder in (odd,):
        fact, dates = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("fact_sales", "dim_date"))
        pos = ops.inventory_positions(ops.weekly_net_units(fact, dates))
        assert_matches_sql(pos, folder, inventory.INVENTORY_POSITIONS_SQL)


def test_hand_case():
    units = np.array([[4, 12, 10, 0, -6, 40, -20, 0]])
    r = ops.simulate_stock(units)
    assert r["mean"][0] == 5 and (r["opening"][0], r["rp"][0], r["restock"][0]) == (30, 10, 20)
    assert r["stock"][0].tolist() == [30, 18, 28, 28, 34, 20, 40, 40]
    r = ops.simulate_stock(np.array([[5, 0, 0, 0]]))  # mean 1.25
    assert (r["opening"][0], r["rp"][0], r["restock"][0]) == (8, 2, 5)


def _weekly(spark, rows):
    return spark.createDataFrame(
        [(p, s, dt.date(2024, 1, 1) + dt.timedelta(days=7 * w), u) for p, s, w, u in rows],
        "product_key long, store_key long, week_start date, net_units long")


def test_axis_excludes_unkept_weeks_and_laws(spark):
    weekly = _weekly(spark, [(1, 1, 0, 4), (1, 1, 2, 6), (2, 1, 1, 3), (2, 1, 3, -5),
                             (3, 1, 5, 9), (None, 1, 6, 10)])
    panel = ops.dense_panel(weekly)
    weeks = sorted({r.week_index for r in panel.collect()})
    assert weeks == [1, 2, 3]  # weeks 0, 2 and 5 only: pair 2 is not kept
    assert panel.count() == 6
    pos = ops.inventory_positions(weekly)
    assert pos.filter("stock_on_hand < 0").count() == 0
    timeline = ops.inventory_timeline(weekly, 1, 1).orderBy("week_start").collect()
    assert [r.net_units for r in timeline] == [4, 6, 0]
    assert all(abs(r.mean_units - 10 / 3) < 1e-12 for r in timeline)


def test_zero_reorder_point_never_restocks(spark):
    weekly = _weekly(spark, [(1, 1, 0, 1), (1, 1, 5, 0), (2, 1, 1, 40), (2, 1, 2, 1),
                             (2, 1, 3, 1), (2, 1, 4, 1)])
    got = {(r.product_key, r.date_key): r for r in ops.inventory_positions(weekly).collect()}
    one = [r for (p, _), r in sorted(got.items()) if p == 1]
    assert {r.reorder_point for r in one} == {0}
    assert [r.stock_on_hand for r in one] == [1] * len(one)


def test_safety_stock(spark):
    weekly = _weekly(spark, [(1, 1, 0, 4), (1, 1, 1, 12), (1, 1, 2, 10), (1, 1, 3, 0),
                             (1, 1, 4, -6), (1, 1, 5, 40), (1, 1, 6, -20), (1, 1, 7, 0)])
    r = ops.safety_stock(weekly).first()
    units = np.array([4, 12, 10, 0, -6, 40, -20, 0])
    assert abs(r.demand_stddev - units.std(ddof=1)) < 1e-9
    assert abs(r.safety_stock - 1.65 * units.std(ddof=1) * np.sqrt(2)) < 1e-9
    stock = [30, 18, 28, 28, 34, 20, 40, 40]
    want = np.mean([units[t] > stock[t - 1] for t in range(1, 8)])
    assert abs(r.stockout_share - want) < 1e-12


def test_load_verifies_and_repeats(spark, sf0001, scratch_dir):
    first = inventory.inventory_positions_load(spark, sf0001, mart_dir=scratch_dir, batch_rows=1000)
    rows = sorted(rows_of_spark(first))
    files = [f for f in spark.read.parquet(f"{scratch_dir}/fact_inventory_v2").inputFiles()]
    assert len(files) >= len(rows) // 1000
    again = inventory.inventory_positions_load(spark, sf0001, mart_dir=scratch_dir)
    assert sorted(rows_of_spark(again)) == rows


def test_periodic_review_rules(spark, sf0001):
    r = ops.simulate_periodic_review(np.array([[4, 12, 10, 0, -6, 40, -20, 0, 3]]), 6, 4)
    assert r["target"][0] == 29  # mean 43 / 9, times 6 = 28.67, rounded
    stock = r["stock"][0].tolist()
    want, s = [r["target"][0]], r["target"][0]
    for t, u in enumerate([12, 10, 0, -6, 40, -20, 0, 3], start=1):
        s = max(s - u, 0)
        if t % 4 == 0:
            s = max(s, r["target"][0])
        want.append(s)
    assert stock == want
    out = inventory.periodic_review_inventory(spark, sf0001, products=5, stores=2)
    assert out.select("product_key").distinct().count() <= 5
    assert out.select("store_key").distinct().count() <= 2
    assert out.filter("stock_on_hand < 0").count() == 0
    pairs = out.groupBy("product_key", "store_key").count().select("count").distinct().collect()
    assert len(pairs) == 1  # every pair spans the same week axis


def test_one_bulk_order_leaves_stock_flat(spark):
    rows = ops.periodic_review_inventory(_weekly(spark, [
        (1, 1, 0, 4), (1, 1, 2, 6), (1, 1, 5, 2), (2, 1, 3, 500)])).collect()
    assert {r.stock_on_hand for r in rows if r.product_key == 2} == {0}
    assert [r.target_stock for r in rows if r.product_key == 1] == [18] * 4


@pytest.mark.parametrize("job", [inventory.dense_panel, inventory.reorder_policy, inventory.safety_stock,
                                 inventory.periodic_review_inventory])
def test_no_shuffle_by_week(spark, sf0001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(" in plan
    assert not re.search(r"hashpartitioning\(week_", plan)
