"""Sales trend and seasonality over non-return lines.

Dimensions are left-joined, so every non-return line counts in the grand
totals even when its date, product or country is unknown; such lines form no
group of their own. Only the dimensions a report needs are joined (Catalyst
does not remove an unused outer join). The dimensions are small (calendar
days, catalogue, countries) and are broadcast by the planner's size check.
Grand totals are scalar subqueries; windows run only over aggregated months or
quarters, never over lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    month_name, month_start, pct_change, product_label, quarter_start, round_half_even,
    safe_ratio, stock_code_prefix,
)


# The mart's flags for the strongest and weakest months, however many are flagged.
PEAK, TROUGH = "Top 3 Peak", "Bottom 3 Trough"


def sales_lines(fact: DataFrame, dates: DataFrame | None = None,
                products: DataFrame | None = None, stores: DataFrame | None = None) -> DataFrame:
    """Non-return lines with revenue and the requested dimension attributes."""
    lines = fact.filter(~F.col("is_return")).select(
        "sales_key", "product_key", "store_key", F.col("date_key").alias("fact_date"),
        (F.col("quantity") * F.col("unit_price")).alias("revenue"), "quantity")
    if dates is not None:
        lines = lines.join(dates.select(F.col("date_key")),
                           lines["fact_date"] == F.col("date_key"), "left")
    if products is not None:
        lines = lines.join(products.select("product_key", "stock_code", "description"),
                           "product_key", "left")
    if stores is not None:
        lines = lines.join(stores.select("store_key", "country"), "store_key", "left")
    return lines


def enrich_sales(fact: DataFrame, dates: DataFrame, products: DataFrame,
                 stores: DataFrame) -> DataFrame:
    """Non-return lines with revenue, product, country and calendar attributes."""
    lines = sales_lines(fact, dates, products, stores)
    d = F.col("date_key")
    return lines.select(
        "sales_key", "revenue", "quantity", "stock_code", "description", "country", d,
        month_start(d).alias("month_start"), quarter_start(d).alias("quarter_start"),
        F.year(d).alias("year"), month_name(d).alias("month_name"))


def sales_totals(fact: DataFrame) -> DataFrame:
    lines = sales_lines(fact)
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
                     F.sum("quantity").cast("bigint").alias("units"))


def daily_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per dim_date day; lines whose date is unknown share one NULL-day row."""
    return (sales_lines(fact, dates).groupBy("date_key")
            .agg(F.sum("revenue").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


def _period_trend(lines: DataFrame, start: Column, name: str, lags: dict[str, int]) -> DataFrame:
    per = (lines.filter(F.col("date_key").isNotNull())
           .groupBy(start.alias(name))
           .agg(F.sum("revenue").alias("revenue"),
                F.sum("quantity").cast("bigint").alias("units")))
    w = Window.orderBy(name)  # over periods (months or quarters), not lines
    return per.select(name, "revenue", "units",
                      *[pct_change(F.col("revenue"), F.lag("revenue", k).over(w)).alias(col)
                        for col, k in lags.items()])


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Monthly revenue and units; change against 1 and 12 months with rows."""
    return _period_trend(lines, month_start("date_key"), "month_start",
                         {"mom_change_pct": 1, "yoy_change_pct": 12})


def quarterly_trend(lines: DataFrame) -> DataFrame:
    return _period_trend(lines, quarter_start("date_key"), "quarter_start",
                         {"qoq_change_pct": 1, "yoy_change_pct": 4})


def grand_revenue(lines: DataFrame) -> Column:
    """Revenue over all lines (unknown dimensions included), as a scalar."""
    return lines.select(F.sum("revenue")).scalar()


def seasonality(lines: DataFrame) -> DataFrame:
    """Per calendar month across years: totals, years, average, share."""
    grand = grand_revenue(lines)
    per = (lines.filter(F.col("date_key").isNotNull())
           .groupBy(F.month("date_key").alias("month_number"))
           .agg(month_name(F.min("date_key")).alias("month_name"),
                F.sum("revenue").alias("total_revenue"),
                F.sum("quantity").cast("bigint").alias("total_units"),
                F.count_distinct(F.year("date_key")).alias("year_count")))
    return per.select(
        F.col("month_number").cast("int").alias("month_number"), "month_name",
        "total_revenue", "total_units", "year_count",
        (F.col("total_revenue").cast("double") / F.col("year_count")).alias("avg_monthly_revenue"),
        (F.col("total_revenue").cast("double") / grand.cast("double") * 100.0)
        .alias("revenue_share_pct"))


def seasonality_flags(season: DataFrame, k: int = 3) -> DataFrame:
    """Flag the ``k`` peak and trough months by unrounded share; round for the mart."""
    top = F.row_number().over(Window.orderBy(F.desc("revenue_share_pct"), "month_number"))
    bottom = F.row_number().over(Window.orderBy(F.asc("revenue_share_pct"), "month_number"))
    ranked = season.select("*", top.alias("top_rank"), bottom.alias("bottom_rank"))
    flag = (F.when(F.col("top_rank") <= k, F.lit(PEAK))
             .when(F.col("bottom_rank") <= k, F.lit(TROUGH))
             .otherwise(F.lit("Regular")))
    return ranked.select(
        "month_name", "month_number",
        F.col("total_revenue").cast("decimal(14,2)").alias("total_revenue"), "total_units",
        round_half_even("avg_monthly_revenue", 2).cast("decimal(14,2)").alias("avg_monthly_revenue"),
        round_half_even("revenue_share_pct", 2).cast("decimal(6,2)").alias("revenue_share_pct"),
        flag.alias("seasonality_flag"))


def _top_by_revenue(lines: DataFrame, key: Column, name: str, n: int) -> DataFrame:
    grand = grand_revenue(lines)
    per = (lines.groupBy(key.alias(name))
           .agg(F.sum("revenue").alias("revenue"),
                F.sum("quantity").cast("bigint").alias("units")))
    return (per.filter(F.col(name).isNotNull())
            .select(name, "revenue", "units",
                    (F.col("revenue").cast("double") / grand.cast("double") * 100.0)
                    .alias("revenue_share_pct"))
            .orderBy(F.desc("revenue"), name).limit(n))


def top_products_by_revenue(lines: DataFrame, n: int = 10) -> DataFrame:
    """Products (by code-description label) with the most revenue."""
    return _top_by_revenue(lines, product_label("stock_code", "description"), "product_label", n)


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    return _top_by_revenue(lines, F.col("country"), "country", n)


def business_kpis(lines: DataFrame, k: int = 3) -> DataFrame:
    """One row of headline figures, assembled from small aggregates."""
    quarters = quarterly_trend(lines)
    best_q = (quarters.orderBy(F.desc("revenue"), "quarter_start").limit(1)
              .select(F.struct("quarter_start", "revenue")).scalar())
    flags = seasonality_flags(seasonality(lines), k)

    def months_flagged(label: str) -> Column:
        picked = flags.filter(F.col("seasonality_flag") == label).agg(
            F.array_join(F.transform(
                F.array_sort(F.collect_list(F.struct("month_number", "month_name"))),
                lambda s: s["month_name"]), ", "))
        return picked.scalar()

    top_p = (top_products_by_revenue(lines, 1)
             .select(F.struct("product_label", "revenue_share_pct")).scalar())
    top_c = top_countries(lines, 1).select(F.struct("country", "revenue_share_pct")).scalar()
    totals = lines.agg(F.sum("revenue").alias("total_revenue"),
                       F.sum("quantity").cast("bigint").alias("total_units"))
    return totals.select(
        "total_revenue", "total_units",
        best_q.getField("quarter_start").alias("best_quarter_start"),
        best_q.getField("revenue").alias("best_quarter_revenue"),
        months_flagged(PEAK).alias("peak_months"),
        months_flagged(TROUGH).alias("trough_months"),
        top_p.getField("product_label").alias("top_product"),
        top_p.getField("revenue_share_pct").alias("top_product_share"),
        top_c.getField("country").alias("top_country"),
        top_c.getField("revenue_share_pct").alias("top_country_share"))


def monthly_mart_rows(monthly: DataFrame) -> DataFrame:
    """Monthly trend rounded for the mart (2 dp, halves to even)."""
    return monthly.select(
        F.col("month_start").alias("year_month"),
        F.col("revenue").cast("decimal(14,2)").alias("revenue"), "units",
        round_half_even("mom_change_pct", 2).cast("decimal(12,2)").alias("mom_change_pct"),
        round_half_even("yoy_change_pct", 2).cast("decimal(12,2)").alias("yoy_change_pct"))


def returns_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: units sold, units returned, return lines and return rate.

    Sold units are the non-return quantities, returned units the negated
    return quantities; the rate is returned / sold (NULL when nothing sold).
    The fact is aggregated per product before the (catalogue-sized) join.
    """
    per = (fact.groupBy("product_key")
           .agg(F.sum(F.when(~F.col("is_return"), F.col("quantity"))).cast("bigint")
                .alias("sold_units"),
                F.sum(F.when(F.col("is_return"), -F.col("quantity"))).cast("bigint")
                .alias("returned_units"),
                F.count_if("is_return").alias("return_lines")))
    per = per.select("product_key", F.coalesce("sold_units", F.lit(0)).alias("sold_units"),
                     F.coalesce("returned_units", F.lit(0)).alias("returned_units"),
                     "return_lines")
    return (per.join(products.select("product_key", "stock_code", "description"), "product_key")
            .select("product_key", "stock_code", "description", "sold_units", "returned_units",
                    "return_lines",
                    safe_ratio(F.col("returned_units"), F.col("sold_units")).alias("return_rate")))


def revenue_cube(fact: DataFrame, products: DataFrame, stores: DataFrame, precision: int = 14) -> DataFrame:
    """Revenue, units and buying customers by month, country and base product, with every subtotal.

    In subtotals the columns summed over are NULL; unknown countries and
    products are 'Unspecified' and 'UNKNOWN'. Customers are counted with
    mergeable sketches, which are built once per group of lines and united for
    every higher level, so the fact is read once and no customer is counted
    twice. At ``precision`` 14 their relative standard error is 0.8 %; small
    counts are exact.
    """
    base = fact.where(~F.col("is_return")).groupBy(
        F.trunc("date_key", "month").alias("month_start"), "store_key", "product_key").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"), F.sum("quantity").alias("units"),
        F.hll_sketch_agg("customer_key", precision).alias("buyers"))
    codes = products.select("product_key", stock_code_prefix("stock_code").alias("base_code"))
    named = (base.join(codes, "product_key", "left").join(stores.select("store_key", "country"), "store_key", "left")
             .fillna({"base_code": "UNKNOWN", "country": "Unspecified"}))
    return named.cube("month_start", "country", "base_code").agg(
        F.sum("revenue").cast("decimal(33,2)").alias("revenue"), F.sum("units").cast("bigint").alias("units"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"))


def _middle(ordered: Column, decimals: str) -> Column:
    """Median of a sorted array of decimals, exact also between two values."""
    size = F.size(ordered)
    low, high = (F.element_at(ordered, F.floor((size + more) / 2).cast("int")) for more in (1, 2))
    return ((low + high) * F.lit(Decimal("0.5"))).cast(decimals)


def revenue_outlier_days(fact: DataFrame, k: int = 5, days: int = 28) -> DataFrame:
    """Each product's daily revenue, its trailing sum, and whether the day is far from usual.

    A day is an outlier if it lies more than ``k`` times the median absolute
    deviation from the product's median day. ``trailing_revenue`` covers the day
    and the calendar days before it, ``days`` in all; days without sales add
    nothing. Medians are taken over one array per product, which the calendar
    bounds; a product's lines are summed by day before they are gathered.
    """
    daily = fact.where(~F.col("is_return")).groupBy("product_key", "date_key").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(33,2)").alias("revenue"))
    trailing = (Window.partitionBy("product_key").orderBy(F.unix_date("date_key")).rangeBetween(1 - days, 0))
    summed = daily.withColumn("trailing_revenue", F.sum("revenue").over(trailing).cast("decimal(33,2)"))
    products = (summed.groupBy("product_key").agg(
                    F.collect_list(F.struct("date_key", "revenue", "trailing_revenue")).alias("days"))
                .withColumn("typical_revenue", _middle(F.array_sort("days.revenue"), "decimal(34,3)"))
                .withColumn("spread", _middle(F.array_sort(F.transform(
                    "days.revenue", lambda revenue: F.abs(revenue - F.col("typical_revenue")))), "decimal(35,4)")))
    away = F.abs(F.col("revenue") - F.col("typical_revenue"))
    return (products.select("product_key", "typical_revenue", "spread", F.explode("days").alias("day"))
            .select("product_key", "day.*", "typical_revenue", "spread")
            .select("product_key", "date_key", "revenue", "trailing_revenue", "typical_revenue", "spread",
                    (away > F.col("spread") * F.lit(Decimal(k))).alias("is_outlier")))
