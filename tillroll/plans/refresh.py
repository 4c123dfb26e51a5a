"""Rebuilding the whole warehouse from the raw feed."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import baskets, cohorts, forecast, inventory, rfm, trends
from tillroll.plans._common import tables
from tillroll.plans.warehouse import write_star_schema
from tillroll.sources import mart_location
from tillroll.sources.versions import current_folder, new_version, publish

log = logging.getLogger("tillroll")

# What is added up over each table, to compare versions and to reconcile tables with each other.
CONTROL_TOTALS = {
    "fact_sales": "quantity * unit_price",
    "fact_rfm": "monetary",
    "fact_cohort_retention": "customers_active",
    "fact_sales_monthly": "revenue",
    "fact_sales_seasonality": "total_revenue",
    "product_pairs": "co_occurrence_count",
    "fact_forecast": "CASE WHEN type = 'actual' THEN quantity END",
    "fact_inventory": "stock_on_hand",
}


def refresh_warehouse(spark: SparkSession, warehouse: str | None, mart_dir: str | None = None) -> DataFrame:
    """Build the star schema and every mart from the feed, then publish them together.

    Only ``staging_transactions`` of ``warehouse`` is read. All tables go to a
    new version folder under ``mart_dir`` (default: ``refreshed`` under the
    session warehouse); each is written in full and checked against the rows
    computed. The last step publishes the version, so a run that fails leaves
    the one before in use. ``current_folder`` in ``tillroll.sources.versions``
    finds it, and all jobs take it as their ``warehouse``. Old versions stay
    until their owner removes them.

    Returns per table its stored rows and a control total. Monthly and seasonal
    revenue must equal the fact's, or nothing is published.
    """
    root = mart_dir or mart_location(spark, "refreshed")
    version = new_version()
    folder = f"{root.rstrip('/')}/{version}"
    (staging,) = tables(spark, warehouse, "staging_transactions")
    fact = write_star_schema(staging, folder, suffix=".parquet")["fact_sales"]
    monthly = trends.sales_trend_mart(spark, folder, mart_dir=folder)
    stored = {
        "fact_sales": fact,
        "fact_rfm": rfm.rfm_mart_refresh(spark, folder, mart_dir=folder),
        "fact_cohort_retention": cohorts.cohort_retention_mart(spark, folder, mart_dir=folder),
        "fact_sales_monthly": monthly,
        "fact_sales_seasonality": spark.read.parquet(mart_location(spark, "fact_sales_seasonality", folder)),
        "product_pairs": baskets.market_basket_pairs(spark, folder, output_dir=f"{folder}/product_pairs"),
        "fact_forecast": forecast.demand_forecast(spark, folder, output_dir=f"{folder}/forecast_file", mart_dir=folder,
                                                  ties="stock_code"),
        "fact_inventory": inventory.inventory_positions_load(spark, folder, mart_dir=folder),
    }
    report = reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.expr(CONTROL_TOTALS[name]).cast("decimal(23,2)")).alias("total"))
        .select(F.lit(name).alias("table_name"), "row_count",
                F.coalesce("total", F.lit(0)).cast("decimal(33,2)").alias("control_total"))
        for name, table in stored.items()])
    report.write.parquet(f"{folder}/refresh_report")
    report = spark.read.parquet(f"{folder}/refresh_report")
    sold = fact.where(~F.col("is_return")).agg(F.sum(F.col("quantity") * F.col("unit_price"))).first()[0] or 0
    totals = {row.table_name: row.control_total for row in report.collect()}
    if not totals["fact_sales_monthly"] == totals["fact_sales_seasonality"] == sold:
        raise RuntimeError(f"revenue of {version} does not add up: {totals}, sales {sold}")
    publish(spark, root, version)
    log.info("warehouse version %s published", version)
    return report


def published_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of the version in use under ``root``."""
    folder = current_folder(spark, root)
    if folder is None:
        raise ValueError(f"no version is published under {root}")
    return spark.read.parquet(f"{folder}/refresh_report")
