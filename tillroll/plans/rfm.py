"""RFM segmentation jobs: metrics, scores, segments and the RFM mart."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import rfm as ops
from tillroll.operators.churn import predict_churn
from tillroll.plans._common import tables
from tillroll.sources import load_mart

log = logging.getLogger("tillroll")

FACT_RFM_SCHEMA = (
    "customer_key BIGINT, recency INT, frequency INT, monetary DECIMAL(18,2), "
    "r_score INT, f_score INT, m_score INT, rfm_score STRING, segment STRING"
)


def _metrics(spark, warehouse, as_of=None) -> DataFrame:
    fact, customers, dates = tables(spark, warehouse, "fact_sales", "dim_customer", "dim_date")
    return ops.rfm_metrics(fact, customers, dates, as_of=as_of)


def _segments(spark, warehouse, accuracy=None) -> DataFrame:
    return ops.rfm_segments(ops.rfm_scores(_metrics(spark, warehouse), accuracy=accuracy))


def rfm_metrics(spark: SparkSession, warehouse: str | None,
                as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every buying customer."""
    return _metrics(spark, warehouse, as_of)


def rfm_summary(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Min, max and mean of each RFM metric, customer count and anchor date."""
    return ops.rfm_summary(_metrics(spark, warehouse))


def rfm_scores(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Exact quintile scores with tied edges collapsed."""
    return ops.rfm_scores(_metrics(spark, warehouse)).select(
        "customer_key", "r_score", "f_score", "m_score", "rfm_score")


def rfm_scores_approx(spark: SparkSession, warehouse: str | None,
                      accuracy: int = 1000) -> DataFrame:
    """Quintile scores from approximate edges (rank error about 1/accuracy).

    For customer tables too large for exact quantiles: ``percentile_approx``
    merges fixed-size sketches instead of gathering every distinct value.
    """
    return ops.rfm_scores(_metrics(spark, warehouse), accuracy=accuracy).select(
        "customer_key", "r_score", "f_score", "m_score", "rfm_score")


def churn_prediction(spark: SparkSession, warehouse: str | None, as_of: dt.date | str | None = None) -> DataFrame:
    """Each customer's probability of not buying again within 90 days, and what happened."""
    return predict_churn(*tables(spark, warehouse, "fact_sales", "dim_customer", "dim_date"), as_of=as_of)


def rfm_segment_counts(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.rfm_segment_counts(_segments(spark, warehouse))


def rfm_top_customers(spark: SparkSession, warehouse: str | None, n: int = 10) -> DataFrame:
    return ops.rfm_top_customers(_segments(spark, warehouse), n)


def rfm_lapsed_customers(spark: SparkSession, warehouse: str | None, n: int = 10) -> DataFrame:
    return ops.rfm_lapsed_customers(_segments(spark, warehouse), n)


def rfm_mart_refresh(spark: SparkSession, warehouse: str | None,
                     mart_dir: str | None = None) -> DataFrame:
    """Score and segment every buying customer; full refresh of ``fact_rfm``.

    Returns the stored mart after checking its row count against the rows
    written.
    """
    stored, report = load_mart(_segments(spark, warehouse), "fact_rfm", FACT_RFM_SCHEMA,
                               mart_dir)
    log.info("fact_rfm refreshed: %d customers", report.stored_rows)
    return stored


# Plain SQL for the same results, used by the tests as an independent check.
RFM_METRICS_SQL = """
WITH m AS (
  SELECT f.customer_key, max(f.date_key) AS last_purchase,
         count(DISTINCT f.invoice) AS frequency,
         sum(f.quantity * f.unit_price) AS monetary
  FROM fact_sales f
  JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.date_key = d.date_key
  WHERE NOT f.is_return
  GROUP BY f.customer_key)
SELECT customer_key, last_purchase,
       CAST(date_diff('day', last_purchase, (SELECT max(last_purchase) FROM m)) AS INTEGER) AS recency,
       CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(18,2)) AS monetary
FROM m
"""

RFM_SCORES_SQL = """
WITH m AS (""" + RFM_METRICS_SQL + """),
e AS (
  SELECT list_sort(list_distinct(quantile_cont(recency, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS re,
         list_sort(list_distinct(quantile_cont(frequency, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS fe,
         list_sort(list_distinct(quantile_cont(CAST(monetary AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS me
  FROM m),
b AS (
  SELECT m.customer_key,
         len(re) - 2 AS rb, len(list_filter(re[2:], lambda x: x < recency)) AS rv,
         len(fe) - 2 AS fb, len(list_filter(fe[2:], lambda x: x < frequency)) AS fv,
         len(me) - 2 AS mb, len(list_filter(me[2:], lambda x: x < CAST(monetary AS DOUBLE))) AS mv
  FROM m, e),
s AS (
  SELECT customer_key,
         CASE WHEN rb <= 0 THEN 3 ELSE CAST(round_even((rb - rv) * 4.0 / rb + 1, 0) AS INTEGER) END AS r_score,
         CASE WHEN fb <= 0 THEN 3 ELSE CAST(round_even(fv * 4.0 / fb + 1, 0) AS INTEGER) END AS f_score,
         CASE WHEN mb <= 0 THEN 3 ELSE CAST(round_even(mv * 4.0 / mb + 1, 0) AS INTEGER) END AS m_score
  FROM b)
SELECT customer_key, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
FROM s
"""

RFM_MART_SQL = """
WITH m AS (""" + RFM_METRICS_SQL + """),
s AS (""" + RFM_SCORES_SQL + """)
SELECT m.customer_key, CAST(m.recency AS INTEGER) AS recency, CAST(m.frequency AS INTEGER) AS frequency,
       m.monetary, s.r_score, s.f_score, s.m_score, s.rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
            WHEN r_score BETWEEN 2 AND 4 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
            WHEN r_score = 1 AND f_score <= 3 AND m_score >= 4 THEN 'Can''t Lose Them'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
            ELSE 'Need Attention / Potential Loyalist' END AS segment
FROM m JOIN s ON m.customer_key = s.customer_key
"""

RFM_SEGMENT_COUNTS_SQL = """
SELECT segment, count(*) AS customers FROM (""" + RFM_MART_SQL + """) GROUP BY segment
ORDER BY customers DESC, segment
"""

RFM_TOP_CUSTOMERS_SQL = """
SELECT * FROM (""" + RFM_MART_SQL + """) ORDER BY monetary DESC, customer_key LIMIT 10
"""

RFM_LAPSED_CUSTOMERS_SQL = """
SELECT * FROM (""" + RFM_MART_SQL + """) ORDER BY recency DESC, customer_key LIMIT 10
"""

RFM_SUMMARY_SQL = """
WITH m AS (""" + RFM_METRICS_SQL + """)
SELECT 'recency' AS metric, round_even(min(recency)::DOUBLE, 2) AS min_value,
       round_even(max(recency)::DOUBLE, 2) AS max_value, round_even(avg(recency)::DOUBLE, 2) AS mean_value,
       count(*) AS customers, max(last_purchase) AS anchor_date FROM m
UNION ALL
SELECT 'frequency', round_even(min(frequency)::DOUBLE, 2), round_even(max(frequency)::DOUBLE, 2),
       round_even(avg(frequency)::DOUBLE, 2), count(*), max(last_purchase) FROM m
UNION ALL
SELECT 'monetary', round_even(min(monetary)::DOUBLE, 2), round_even(max(monetary)::DOUBLE, 2),
       round_even(avg(monetary)::DOUBLE, 2), count(*), max(last_purchase) FROM m
"""
