"""Which customers will not come back: a model fitted to their earlier behaviour."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rfm import scored_sales
from tillroll.session import checkpoint_dir

# Without history to learn from, a longer absence makes churn likelier and nothing else matters.
PRIOR = {"bias": 0.0, "absence": 1.0, "visits": 0.0, "tenure": 0.0, "recent_visits": 0.0, "overdue": 0.0}
PRIOR_WEIGHT = 1.0
# Sums are taken over whole millionths: they are exact, so the order of rows changes nothing.
UNIT = 1e6
ROUNDS = 12


def visit_days(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Each known customer's days with purchases, sorted; one array per customer, bounded by the calendar."""
    return (scored_sales(fact, dates).groupBy("customer_key").agg(F.sort_array(F.collect_set("date_key")).alias("days"))
            .join(customers.select("customer_key"), "customer_key", "left_semi"))


def _behaviour(visits: DataFrame, cutoff: Column, horizon: int) -> DataFrame:
    """What each customer had done by ``cutoff``, on logarithmic scales, and whether they then stayed away.

    Only days up to the cutoff enter the inputs; customers without any have no row.
    """
    known = (visits.withColumn("cutoff", cutoff)
             .withColumn("past", F.filter("days", lambda day: day <= F.col("cutoff"))).where(F.size("past") > 0))
    last, first = F.element_at("past", -1), F.element_at("past", 1)
    absence, tenure, visits_made = F.datediff("cutoff", last), F.datediff("cutoff", first), F.size("past")
    recent = F.size(F.filter("past", lambda day: day > F.date_sub("cutoff", horizon)))
    usual_gap = (F.datediff(last, first) + horizon) / visits_made
    back = F.exists("days", lambda day: (day > F.col("cutoff")) & (day <= F.date_add("cutoff", horizon)))
    return known.select(
        "customer_key", (~back).alias("churned"), F.lit(1.0).alias("bias"), F.log1p(absence).alias("absence"),
        F.log1p(visits_made).alias("visits"), F.log1p(tenure).alias("tenure"), F.log1p(recent).alias("recent_visits"),
        F.log1p(absence / usual_gap).alias("overdue"))


def _probability(weights: np.ndarray) -> Column:
    score = sum((F.col(name) * float(weight) for name, weight in zip(PRIOR, weights)), F.lit(0.0))
    return 1 / (1 + F.exp(-score))


def fit_churn(examples: DataFrame) -> np.ndarray:
    """Weights of a logistic model, by Newton's method.

    In each round Spark sums gradient and curvature over all examples; only
    these 27 numbers reach the driver. The prior keeps weights finite where
    everyone or no one churned, and decides where there are no examples.
    """
    names = list(PRIOR)
    prior = np.array(list(PRIOR.values()))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    weights = np.zeros(len(names))
    for _ in range(ROUNDS):
        rows = examples.withColumn("p", _probability(weights))
        error, spread = F.col("p") - F.col("churned").cast("double"), F.col("p") * (1 - F.col("p"))
        terms = [error * F.col(name) for name in names] + [spread * F.col(names[i]) * F.col(names[j]) for i, j in pairs]
        sums = np.array([total or 0 for total in rows.agg(*[F.sum((term * UNIT).cast("long")) for term in terms]).first()]) / UNIT
        gradient = sums[:len(names)] + PRIOR_WEIGHT * (weights - prior)
        curvature = PRIOR_WEIGHT * np.eye(len(names))
        for (i, j), value in zip(pairs, sums[len(names):]):
            curvature[i, j] += value
            curvature[j, i] = curvature[i, j]
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict_churn(fact: DataFrame, customers: DataFrame, dates: DataFrame, as_of: dt.date | str | None = None,
                  horizon: int = 90, periods: int = 4) -> DataFrame:
    """Probability that each customer buys nothing in the ``horizon`` days after ``as_of``.

    ``as_of`` is by default ``horizon`` days before the latest purchase. The
    model learns from what the same customers did in the ``periods`` windows of
    ``horizon`` days that end on ``as_of`` or earlier, given their behaviour
    before each window, so later purchases change no probability.

    Returns ``customer_key``, ``churn_probability`` and ``churned``, the actual
    outcome, for all known customers with a purchase up to ``as_of``.
    """
    checkpoint_dir(fact.sparkSession)
    visits = visit_days(fact, customers, dates).checkpoint()
    if as_of is None:
        as_of = visits.select(F.date_sub(F.max(F.element_at("days", -1)), horizon)).first()[0]
    as_of = F.lit(as_of).cast("date")
    windows = F.array(*[F.date_sub(as_of, horizon * period) for period in range(1, periods + 1)])
    examples = _behaviour(visits.withColumn("window", F.explode(windows)), F.col("window"), horizon).checkpoint()
    return _behaviour(visits, as_of, horizon).select(
        "customer_key", _probability(fit_churn(examples)).alias("churn_probability"), "churned")
