"""Skewed input: one customer with half of all lines and one huge basket.

The input is built by the test from the smallest sample: its sales fact gets
extra lines for a single wholesale customer (as many lines again as the
whole fact) and one invoice holding every catalogue item. Results must still
equal the plain-SQL statements of the same queries.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from tillroll.plans import baskets, cohorts, inventory, rfm


@pytest.fixture(scope="module")
def skewed(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    for name in ("dim_customer", "dim_product", "dim_store", "dim_date", "staging_transactions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    fact = spark.read.parquet(f"{sf0001}/fact_sales.parquet")
    hot = fact.select(F.min("customer_key")).first()[0]
    top_key = fact.select(F.max("sales_key")).first()[0]
    copies = (fact.filter(F.col("date_key").isNotNull())
              .withColumn("sales_key", F.col("sales_key") + top_key + 1)
              .withColumn("customer_key", F.lit(hot).cast("bigint"))
              .withColumn("invoice", F.concat(F.lit("9"), F.col("invoice"))))
    products = spark.read.parquet(f"{sf0001}/dim_product.parquet")
    day = fact.select(F.max("date_key")).first()[0]
    bulk = products.select(
        (F.col("product_key") + 2 * top_key + 2).alias("sales_key"),
        F.lit(hot).cast("bigint").alias("customer_key"), "product_key",
        F.lit(1).cast("bigint").alias("store_key"), F.lit(day).alias("date_key"),
        F.lit(3).alias("quantity"), F.lit(1).cast("decimal(12,2)").alias("unit_price"),
        F.lit(False).alias("is_return"), F.lit("999999").alias("invoice"))
    fact.unionByName(copies).unionByName(bulk.select(*fact.columns)) \
        .write.parquet(f"{folder}/fact_sales.parquet")
    assert os.path.isdir(f"{folder}/fact_sales.parquet")
    return folder


def test_rfm_and_cohorts_under_skew(spark, skewed):
    assert_matches_sql(rfm.rfm_mart_refresh(spark, skewed), skewed, rfm.RFM_MART_SQL)
    assert_matches_sql(cohorts.cohort_activity(spark, skewed), skewed,
                       cohorts.COHORT_ACTIVITY_SQL)


def test_baskets_under_skew(spark, skewed):
    assert_matches_sql(baskets.item_support(spark, skewed), skewed, baskets.ITEM_SUPPORT_SQL)
    assert_matches_sql(baskets.pair_counts(spark, skewed, 2), skewed, baskets._pairs_sql(2))


def test_inventory_under_skew(spark, skewed):
    assert_matches_sql(inventory.reorder_policy(spark, skewed), skewed,
                       inventory.REORDER_POLICY_SQL)
