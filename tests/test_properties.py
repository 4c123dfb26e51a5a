"""Property tests (Hypothesis) and physical-plan checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import inventory as inv
from tillroll.operators import rfm as rfm_ops
from tillroll.operators.smoothing import fit_damped
from tillroll.plans import cohorts, forecast, inventory, rfm, trends


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=2, max_size=40))
def test_scores_agree_with_qcut(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "k int, v double")
    edges = rfm_ops.quantile_edges(df, "v")
    got = [r.s for r in df.select("k", rfm_ops.quantile_score(F.col("v"), edges).alias("s"))
           .orderBy("k").collect()]
    bins = pd.qcut(pd.Series(values, dtype=float), 5, labels=False, duplicates="drop")
    if bins.isna().any() or int(bins.max()) == 0:
        want = [3] * len(values)  # every value in one bin: the neutral score
    else:
        top = int(bins.max())
        want = [int(round(b * 4 / top + 1)) for b in bins]
    assert got == want
    assert all(1 <= s <= 5 for s in got)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=-20, max_value=60), min_size=6, max_size=6),
                min_size=1, max_size=8))
def test_stock_is_never_negative(units):
    # Only pairs with positive total net units are kept and simulated.
    units = [row for row in units if sum(row) > 0]
    assume(units)
    r = inv.simulate_stock(np.array(units, dtype=np.int64))
    assert (r["stock"] >= 0).all()
    no_restock = r["rp"] == 0
    for row, stock in zip(np.array(units)[no_restock], r["stock"][no_restock]):
        expected, s = [stock[0]], stock[0]
        for u in row[1:]:
            s = max(s - u, 0)
            expected.append(s)
        assert stock.tolist() == expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=500, allow_nan=False), min_size=3, max_size=60))
def test_trend_forecast_is_finite_and_damped(values):
    fc = fit_damped(np.array(values), 0, 40).forecast
    assert np.isfinite(fc).all()
    steps = np.diff(fc)
    assert np.all(np.abs(steps[1:]) <= np.abs(steps[:-1]) + 1e-9)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    a = sorted(map(tuple, rfm.rfm_mart_refresh(spark, sf0001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, rfm.rfm_mart_refresh(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [rfm.rfm_segment_counts, cohorts.cohort_activity,
                                   trends.monthly_trend, trends.business_kpis])
def test_relational_jobs_stay_in_the_jvm(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("build", [inventory.dense_panel, inventory.safety_stock,
                                   forecast.damped_trend_forecast])
def test_python_only_through_arrow_batches(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    assert "BatchEvalPython" not in plan
