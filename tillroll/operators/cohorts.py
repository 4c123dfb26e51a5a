"""Monthly acquisition cohorts and retention.

A customer's cohort is the month of its first non-return purchase; a period
is the number of calendar months since. Plan shape: each customer's distinct
purchase months are gathered with one shuffle by customer (the set is bounded
by the calendar, however many lines the customer has), the first month is
read off that set, and the set is exploded back into (customer, month) rows.
Everything after that works on cohort x period counts, which are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, months_between_starts, round_half_even


def cohort_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Non-return lines with a customer on known dates."""
    return (fact.filter(~F.col("is_return") & F.col("customer_key").isNotNull())
                .join(dates.select("date_key"), "date_key", "left_semi"))


def cohort_assign(fact: DataFrame, dates: DataFrame,
                  customers: DataFrame | None = None) -> DataFrame:
    """One row per customer and purchase month: cohort month and period.

    With ``customers`` only those listed there count; they are joined once a
    customer is one row.
    """
    per_customer = (
        cohort_sales(fact, dates)
        .groupBy("customer_key")
        .agg(F.collect_set(month_start("date_key")).alias("months"))
    )
    if customers is not None:
        per_customer = per_customer.join(customers.select("customer_key"), "customer_key", "left_semi")
    return (per_customer
            .select("customer_key", F.array_min("months").alias("cohort_month"),
                    F.explode("months").alias("order_month"))
            .select("customer_key", "order_month", "cohort_month",
                    months_between_starts("order_month", "cohort_month").alias("period_number")))


def cohort_activity(assigned: DataFrame) -> DataFrame:
    """Distinct active customers per cohort and period.

    ``assigned`` holds one row per (customer, month), so a row count per cohort
    and period is the distinct customer count, with no distinct aggregate.
    """
    return (assigned.groupBy("cohort_month", "period_number")
            .agg(F.count(F.lit(1)).alias("customers_active")))


def cohort_sizes(activity: DataFrame) -> DataFrame:
    return (activity.filter(F.col("period_number") == 0)
            .select("cohort_month", F.col("customers_active").alias("customers")))


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Long form: active, initial and retention percentage (2 dp, half even)."""
    initial = F.max(F.when(F.col("period_number") == 0, F.col("customers_active"))).over(
        Window.partitionBy("cohort_month"))
    with_initial = activity.withColumn("customers_initial", initial)
    pct = F.col("customers_active").cast("double") / F.col("customers_initial") * 100.0
    return with_initial.select(
        "cohort_month", "period_number", "customers_active", "customers_initial",
        round_half_even(pct, 2).cast("decimal(6,2)").alias("retention_pct"))


def cohort_matrix(activity: DataFrame, periods=range(13)) -> DataFrame:
    """Wide form: one column pN per period with retention to 1 dp; NULL if none."""
    periods = list(periods)
    initial = F.max(F.when(F.col("period_number") == 0, F.col("customers_active"))).over(
        Window.partitionBy("cohort_month"))
    pct = round_half_even(F.col("customers_active").cast("double") / initial * 100.0, 1)
    long = activity.filter(F.col("period_number").isin(periods) | (F.col("period_number") == 0)) \
        .select("cohort_month", "period_number", pct.alias("pct"))
    wide = long.groupBy("cohort_month").pivot("period_number", periods).agg(F.first("pct"))
    return wide.select("cohort_month",
                       *[F.col(f"`{p}`").cast("double").alias(f"p{p}") for p in periods])


def cohort_concentration(fact: DataFrame, customers: DataFrame, dates: DataFrame,
                         min_invoices: int = 20) -> DataFrame:
    """Share of each cohort made up of accounts with at least ``min_invoices``."""
    per_customer = (
        cohort_sales(fact, dates)
        .groupBy("customer_key")
        .agg(month_start(F.min("date_key")).alias("cohort_month"),
             F.count_distinct("invoice").alias("frequency"))
        .join(customers.select("customer_key"), "customer_key", "left_semi")
    )
    return (per_customer.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("frequency") >= min_invoices).alias("high_frequency"))
            .withColumn("share", F.col("high_frequency").cast("double") / F.col("customers")))


def monthly_active_customers_approx(fact: DataFrame, rsd: float = 0.01,
                                    exact_below: int = 200) -> DataFrame:
    """Approximate distinct buying customers per month.

    Each month gets a HyperLogLog++ estimate (relative standard deviation
    ``rsd``), which merges fixed-size sketches however many customers there
    are. Months whose estimate is under ``exact_below`` are recounted exactly
    from their own rows (a semi join on those few months), so small months
    are exact. No estimate exceeds the month's row count.
    """
    rows = (fact.filter(~F.col("is_return") & F.col("customer_key").isNotNull())
            .select(month_start("date_key").alias("month_start"), "customer_key"))
    est = rows.groupBy("month_start").agg(
        F.approx_count_distinct("customer_key", rsd).alias("estimate"),
        F.count(F.lit(1)).alias("row_count"))
    small = est.filter(F.col("estimate") < exact_below).select("month_start")
    exact = (rows.join(small, "month_start", "left_semi").groupBy("month_start")
             .agg(F.count_distinct("customer_key").alias("exact")))
    return (est.join(exact, "month_start", "left")
            .select("month_start",
                    F.least(F.coalesce("exact", "estimate"), F.col("row_count"))
                    .cast("bigint").alias("active_customers")))
