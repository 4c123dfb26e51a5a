"""Attributes that change over time: product texts and the period in which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import strip_blanks
from tillroll.operators.warehouse import FEED_COLUMNS


def product_text_periods(staging: DataFrame) -> DataFrame:
    """One row per stock code and period in which its text stayed the same.

    Texts are stripped and in upper case; missing and empty ones do not count.
    A day's text is the one on most distinct feed rows, at a tie the smaller
    one. A period lasts until the day before another text appears; a text that
    returns gets a new period. Returns ``stock_code``, ``description``,
    ``valid_from`` and ``valid_to`` (null for the last period).
    """
    text = F.upper(strip_blanks("description"))
    by_day = (staging.select(*FEED_COLUMNS).distinct()
              .groupBy("stock_code", F.to_date("invoice_date").alias("day"), text.alias("description"))
              .agg(F.count(F.lit(1)).alias("rows")).where("description <> ''")
              .groupBy("stock_code", "day").agg(F.min(F.struct((-F.col("rows")).alias("order"), "description")).alias("best")))
    in_time = Window.partitionBy("stock_code").orderBy("day")
    starts = (by_day.select("stock_code", "day", "best.description")
              .withColumn("before", F.lag("description").over(in_time))
              .where("before IS NULL OR before <> description"))
    return starts.select("stock_code", "description", F.col("day").alias("valid_from"),
                         F.date_sub(F.lead("day").over(in_time), 1).alias("valid_to"))


def dated_texts(fact: DataFrame, products: DataFrame, periods: DataFrame) -> DataFrame:
    """Every sales line with its product's text on that day.

    A stock code's periods are one array, bounded by the calendar, so lines are
    joined by product alone and look their day up in place. Lines without a
    product, or from before its first text, have nulls.
    """
    texts = periods.groupBy("stock_code").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "description"))).alias("periods"))
    known = products.select("product_key", "stock_code").join(texts, "stock_code", "left")
    then = F.filter("periods", lambda period: period["valid_from"] <= F.col("date_key"))
    return (fact.select("sales_key", "product_key", "date_key").join(known, "product_key", "left")
            .withColumn("period", F.when(F.size(then) > 0, F.element_at(then, -1)))
            .select("sales_key", "stock_code", "period.description", "period.valid_from", "period.valid_to"))
