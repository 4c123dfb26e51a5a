"""Churn probabilities rank customers well and depend on the past alone."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators.churn import predict_churn, visit_days
from tillroll.plans.rfm import churn_prediction, rfm_metrics


def ranking(score: pd.Series, churned: pd.Series) -> float:
    """Share of pairs of a churned and a loyal customer in which the churned one scores higher."""
    ranks = score.rank()
    lost, kept = churned.sum(), (~churned).sum()
    return (ranks[churned].sum() - lost * (lost + 1) / 2) / (lost * kept)


def warehouse(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("fact_sales", "dim_customer", "dim_date")]


def test_ranks_as_well_as_absence(spark, sf001):
    fact, customers, dates = warehouse(spark, sf001)
    rows = churn_prediction(spark, sf001).toPandas().set_index("customer_key")
    days = visit_days(fact, customers, dates).toPandas().set_index("customer_key").days
    as_of = max(max(d) for d in days) - dt.timedelta(90)
    before = days[days.map(min) <= as_of]
    assert sorted(rows.index) == sorted(before.index)
    absence = before.map(lambda d: (as_of - max(x for x in d if x <= as_of)).days)
    churned = before.map(lambda d: not any(0 < (x - as_of).days <= 90 for x in d))
    assert (rows.churned == churned[rows.index]).all() and rows.churn_probability.between(0, 1).all()
    assert ranking(rows.churn_probability, rows.churned) >= ranking(absence[rows.index], rows.churned)
    assert rfm_metrics(spark, sf001).count() >= len(rows)


def test_later_rows_change_no_probability(spark, sf0001):
    fact, customers, dates = warehouse(spark, sf0001)
    as_of = dt.date(2023, 6, 30)
    whole = predict_churn(fact, customers, dates, as_of)
    cut = predict_churn(fact.where(F.col("date_key") <= F.lit(as_of)).repartition(5), customers, dates, as_of)
    chances = [{r.customer_key: r.churn_probability for r in rows.collect()} for rows in (whole, cut)]
    assert chances[0] == chances[1] and len(chances[0]) > 20
    assert {r.churned for r in cut.collect()} == {True}


@pytest.mark.parametrize("as_of, customers_seen", [("2021-03-20", None), ("2000-01-01", 0)])
def test_without_history_absence_decides(spark, sf0001, as_of, customers_seen):
    rows = churn_prediction(spark, sf0001, as_of).collect()
    assert customers_seen is None or len(rows) == customers_seen
    assert all(0 < r.churn_probability < 1 for r in rows)
