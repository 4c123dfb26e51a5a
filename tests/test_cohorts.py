"""Cohort retention against SQL, the hand case and the retention laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from tillroll.operators import cohorts as ops
from tillroll.plans import cohorts


@pytest.mark.parametrize("name", ["cohort_assign", "cohort_activity", "cohort_sizes",
                                  "cohort_matrix", "cohort_concentration"])
def test_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(cohorts, name)(spark, sf001), sf001,
                       getattr(cohorts, name.upper() + "_SQL"))


def test_mart_matches_sql_and_laws(spark, sf001, scratch_dir):
    mart = cohorts.cohort_retention_mart(spark, sf001, mart_dir=scratch_dir)
    assert_matches_sql(mart, sf001, cohorts.COHORT_RETENTION_MART_SQL)
    assert mart.filter("period_number = 0 and retention_pct != 100.00").count() == 0
    assert mart.filter("customers_active > customers_initial").count() == 0


def test_odd_rows(spark, odd):
    assert_matches_sql(cohorts.cohort_activity(spark, odd), odd, cohorts.COHORT_ACTIVITY_SQL)
    assert_matches_sql(cohorts.cohort_matrix(spark, odd), odd, cohorts.COHORT_MATRIX_SQL)


def test_hand_case(spark):
    # A buys in December and February; B buys in December and returns in January.
    fact = spark.createDataFrame([
        (1, 1, dt.date(2023, 12, 5), False), (2, 1, dt.date(2024, 2, 7), False),
        (3, 2, dt.date(2023, 12, 9), False), (4, 2, dt.date(2024, 1, 3), True),
    ], "sales_key long, customer_key long, date_key date, is_return boolean")
    dates = fact.select("date_key")
    activity = ops.cohort_activity(ops.cohort_assign(fact, dates))
    got = {(r.period_number, float(r.retention_pct))
           for r in ops.cohort_retention(activity).collect()}
    assert got == {(0, 100.0), (2, 50.0)}
    wide = ops.cohort_matrix(activity, periods=range(3)).first()
    assert (wide.p0, wide.p1, wide.p2) == (100.0, None, 50.0)
    assigned = ops.cohort_assign(fact, dates)
    zero = assigned.groupBy("customer_key").agg(F.count_if(F.col("period_number") == 0).alias("n"))
    assert {r.n for r in zero.collect()} == {1}


def test_monthly_active_customers_within_error(spark, sf001, odd):
    from tests.helpers import duck
    for folder in (sf001, odd):
        got = {r.month_start.isoformat(): r.active_customers for r in
               cohorts.monthly_active_customers_approx(spark, folder).collect()}
        want = {m.isoformat(): n for m, n in
                duck(folder).execute(cohorts.MONTHLY_ACTIVE_CUSTOMERS_EXACT_SQL).fetchall()}
        assert set(got) == set(want)
        for month, n in want.items():
            if n <= 100:
                assert got[month] == n
            else:
                assert abs(got[month] - n) <= 0.05 * n


def test_approx_counts_are_exact_for_small_months(spark):
    fact = spark.createDataFrame(
        [(i, i % 37, dt.date(2024, 1 + i % 3, 1 + i % 27), False) for i in range(400)],
        "sales_key long, customer_key long, date_key date, is_return boolean")
    got = {r.month_start.month: r.active_customers
           for r in ops.monthly_active_customers_approx(fact).collect()}
    assert all(v <= 37 for v in got.values()) and len(got) == 3
    want = {m: len({i % 37 for i in range(400) if 1 + i % 3 == m}) for m in (1, 2, 3)}
    assert got == want
