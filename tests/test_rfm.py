"""RFM segmentation against SQL, hand-sized cases and the scoring laws."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, rows_of_spark
from tillroll.operators import rfm as ops
from tillroll.plans import rfm


def test_metrics_match_sql(spark, sf001):
    assert_matches_sql(rfm.rfm_metrics(spark, sf001), sf001, rfm.RFM_METRICS_SQL)


def test_scores_match_sql(spark, sf001):
    assert_matches_sql(rfm.rfm_scores(spark, sf001), sf001, rfm.RFM_SCORES_SQL)


def test_mart_refresh_matches_sql_and_is_repeatable(spark, sf001, scratch_dir):
    first = rfm.rfm_mart_refresh(spark, sf001, mart_dir=scratch_dir)
    assert_matches_sql(first, sf001, rfm.RFM_MART_SQL)
    first_rows = rows_of_spark(first)
    schema = [f.simpleString() for f in first.schema.fields]
    again = rows_of_spark(rfm.rfm_mart_refresh(spark, sf001, mart_dir=scratch_dir))
    assert sorted(again) == sorted(first_rows)
    assert schema == [
        "customer_key:bigint", "recency:int", "frequency:int", "monetary:decimal(18,2)",
        "r_score:int", "f_score:int", "m_score:int", "rfm_score:string", "segment:string"]


@pytest.mark.parametrize("name", ["RFM_SEGMENT_COUNTS", "RFM_TOP_CUSTOMERS",
                                  "RFM_LAPSED_CUSTOMERS", "RFM_SUMMARY"])
def test_reports_match_sql(spark, sf001, name):
    fn = getattr(rfm, name.lower())
    ordered = name != "RFM_SUMMARY"
    assert_matches_sql(fn(spark, sf001), sf001, getattr(rfm, name + "_SQL"), ordered=ordered)


def test_summary_on_odd_rows(spark, odd):
    assert_matches_sql(rfm.rfm_summary(spark, odd), odd, rfm.RFM_SUMMARY_SQL)
    assert_matches_sql(rfm.rfm_mart_refresh(spark, odd), odd, rfm.RFM_MART_SQL)


def _score(spark, values, reverse=False):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "k int, v double")
    edges = ops.quantile_edges(df, "v")
    out = df.select("k", ops.quantile_score(F.col("v"), edges, reverse).alias("s"))
    return [s for _, s in sorted(rows_of_spark(out))]


def test_tied_edges_collapse(spark):
    values = [1, 1, 1, 1, 2, 3, 4, 5, 6, 20]
    assert _score(spark, values) == [1, 1, 1, 1, 2, 2, 4, 4, 5, 5]
    want = pd.qcut(pd.Series(values), 5, labels=False, duplicates="drop")
    top = want.max()
    assert _score(spark, values) == [int(round(b * 4 / top + 1)) for b in want]


def test_constant_column_scores_three(spark):
    assert _score(spark, [3, 3, 3]) == [3, 3, 3]


def test_scores_agree_with_pandas_qcut(spark):
    values = [5, 1, 7, 7, 7, 2, 9, 11, 3, 3, 15, 0, 8, 8, 22, 4]
    want = pd.qcut(pd.Series(values), 5, labels=False, duplicates="drop")
    top = want.max()
    assert _score(spark, values) == [int(round(b * 4 / top + 1)) for b in want]
    assert _score(spark, values, reverse=True) == [int(round((top - b) * 4 / top + 1)) for b in want]


def test_segment_rules_over_all_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    got = dict(df.groupBy(ops.segment_expr().alias("s")).count().collect())
    assert got == {"Champions": 8, "At Risk": 8, "Loyal Customers": 19, "Can't Lose Them": 6,
                   "New Customers": 20, "Lost": 8,
                   "Need Attention / Potential Loyalist": 56}
    at = df.filter("r_score = 2 and f_score = 4 and m_score = 4").select(ops.segment_expr())
    assert at.first()[0] == "At Risk"


def test_metrics_rules_on_built_rows(spark):
    fact = spark.createDataFrame([
        (1, 1, 10, 1, dt.date(2024, 1, 1), 2, 5, False, "100"),
        (2, 1, 10, 1, dt.date(2024, 1, 5), 1, 5, False, "101"),
        (3, 1, 10, 1, dt.date(2024, 1, 5), 1, 5, False, None),
        (4, 2, 10, 1, dt.date(2024, 1, 3), 1, 5, True, "C1"),    # return: ignored
        (5, 2, 10, 1, dt.date(2024, 1, 2), 3, 5, False, "102"),
        (6, None, 10, 1, dt.date(2024, 1, 9), 1, 5, False, None),  # anonymous
        (7, 3, 10, 1, dt.date(2024, 1, 9), 1, 5, False, "103"),   # not in dim_customer
        (8, 2, 10, 1, dt.date(2024, 1, 8), 1, 5, False, "104"),   # date not in dim_date
    ], "sales_key long, customer_key long, product_key long, store_key long, date_key date, "
       "quantity int, unit_price int, is_return boolean, invoice string"
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(12,2)"))
    customers = spark.createDataFrame([(1, "1"), (2, "2")], "customer_key long, customer_id string")
    dates = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3, 5, 9)], "date_key date")
    got = {r.customer_key: r for r in ops.rfm_metrics(fact, customers, dates).collect()}
    assert got[1].recency == 0 and got[1].frequency == 2 and float(got[1].monetary) == 20.0
    assert got[2].recency == 3 and got[2].frequency == 1 and float(got[2].monetary) == 15.0
    assert set(got) == {1, 2}


@pytest.mark.parametrize("n", [1, 2, 5, 11, 97])
def test_exact_quantiles_match_numpy(spark, n):
    import numpy as np
    rng = np.random.default_rng(n)
    values = rng.integers(0, 20, n).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = sorted((r.k, r.edge) for r in ops.exact_quantile_table(df, "v", partitions=3).collect())
    want = np.quantile(values, ops.QUINTILES)
    assert [e for _, e in got] == pytest.approx(list(want), abs=1e-12)


def _assert_bins_within_allowed_error(df, values, accuracy):
    """A value's bin differs by one at most, and only between an exact edge and its approximate one."""
    import numpy as np
    exact = np.unique(np.quantile(values, ops.QUINTILES))
    approx = np.array(df.select(ops.quantile_edges(df, "v", accuracy=accuracy)).first()[0])
    assert len(exact) == len(approx)
    bins = [np.searchsorted(edges[1:], values) for edges in (exact, approx)]
    between = np.any([(values >= min(pair)) & (values <= max(pair)) for pair in zip(exact, approx)], axis=0)
    moved = bins[0] != bins[1]
    assert (between[moved]).all() and abs(bins[0] - bins[1]).max() <= 1


@pytest.mark.parametrize("shares", [(0.2, 0.0), (0.199, 0.0), (0.201, 0.0), (0.25, 0.3), (0.0, 0.2), (0.0, 0.41), (0.0, 0.0), (1.0, 0.0)])
def test_approximate_edges_tie_where_exact_edges_do(spark, shares):
    import numpy as np
    rows = 4000
    values = np.sort(np.random.default_rng(3).uniform(10, 1000, rows))
    # The smallest values tie, and a run from the second quintile on.
    values[:int(shares[0] * rows)] = 10.0
    start = int(0.4 * rows)
    values[start:start + int(shares[1] * rows)] = values[start]
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    for accuracy in (100, 1000):
        _assert_bins_within_allowed_error(df, values, accuracy)


def test_approximate_scores_stay_within_the_allowed_error(spark, sf001):
    exact = {r.customer_key: r for r in rfm.rfm_scores(spark, sf001).collect()}
    approx = {r.customer_key: r for r in rfm.rfm_scores_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(exact[k].r_score == r.r_score and exact[k].f_score == r.f_score for k, r in approx.items())
    monetary = rfm.rfm_metrics(spark, sf001).select(F.col("monetary").cast("double").alias("v"))
    _assert_bins_within_allowed_error(monetary, monetary.toPandas()["v"].to_numpy(), 1000)
