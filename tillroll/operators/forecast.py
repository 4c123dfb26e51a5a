"""Weekly demand series, per-series forecasts and rolling-origin backtests.

Plan shape: the top-n products by net units come from a distributed top-k
(``TakeOrderedAndProject``) over per-product totals, and that n-row result
filters the fact through a broadcast semi join (its size is n by
construction). Weekly net units are aggregated per product and Monday week,
gaps are filled with ``sequence``, and each series (or each backtest fold) is
fitted in its own group by ``applyInPandas``. A group is one weekly series, so
its size follows the calendar, not the number of sales lines.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import round_half_even, week_start
from tillroll.operators.smoothing import fit_damped, seasonal_or_trend
from tillroll.session import ship_by_value

HOLT_WINTERS = "Holt-Winters"
TREND_ONLY = "Double Exp (Trend-only)"


def top_products_by_quantity(fact: DataFrame, products: DataFrame, n: int = 20,
                             ties: str = "product_key") -> DataFrame:
    """The n products with the most net units (returns netted in); ties go to the smaller ``ties`` column."""
    totals = (fact.groupBy("product_key")
              .agg(F.sum("quantity").cast("bigint").alias("total_quantity")))
    return (totals.join(products.select("product_key", "stock_code", "description"),
                        "product_key")
            .select("product_key", "stock_code", "description", "total_quantity")
            .orderBy(F.desc("total_quantity"), ties).limit(n))


def weekly_demand(fact: DataFrame, dates: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Net units per product and Monday week, for the products in ``keys``.

    ``keys`` is a small, bounded key list (a top-n result) and is broadcast.
    """
    rows = fact.join(dates.select("date_key"), "date_key", "left_semi")
    if keys is not None:
        rows = rows.join(F.broadcast(keys.select("product_key")), "product_key", "left_semi")
    return (rows.groupBy("product_key", week_start("date_key").alias("week_start"))
            .agg(F.sum("quantity").cast("bigint").alias("weekly_qty")))


def fill_weekly_gaps(weekly: DataFrame, key: str = "product_key") -> DataFrame:
    """Every Monday between each series' first and last week; missing weeks are 0."""
    spans = weekly.groupBy(key).agg(F.min("week_start").alias("first"),
                                    F.max("week_start").alias("last"))
    grid = spans.select(key, F.posexplode(
        F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_index", "week_start"))
    return (grid.join(weekly, [key, "week_start"], "left")
            .select(key, "week_start", F.col("week_index").cast("int").alias("week_index"),
                    F.coalesce("weekly_qty", F.lit(0)).cast("bigint").alias("weekly_qty")))


def _forecaster(keys: list[str], horizon: int, period: int, mode: str):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_index")
        y = pdf["weekly_qty"].to_numpy(dtype=float)
        if mode == "seasonal":
            if len(y) < 2 * period:
                return pd.DataFrame(columns=[*keys, "week_start", "horizon", "forecast",
                                             "model_used"])
            used, fc = HOLT_WINTERS, fit_damped(y, period, horizon).forecast
        elif mode == "trend":
            used, fc = TREND_ONLY, fit_damped(y, 0, horizon).forecast
        else:
            used, f = seasonal_or_trend(y, period, horizon)
            fc = f.forecast
        last = pd.Timestamp(pdf["week_start"].iloc[-1]).date()
        out = {k: [pdf[k].iloc[0]] * horizon for k in keys}
        out.update({
            "week_start": [last + dt.timedelta(days=7 * h) for h in range(1, horizon + 1)],
            "horizon": np.arange(1, horizon + 1, dtype="int32"),
            "forecast": fc.astype(float),
            "model_used": [used] * horizon,
        })
        return pd.DataFrame(out)
    return fit


def forecast_series(series: DataFrame, keys=("product_key",), horizon: int = 8,
                    period: int = 52, mode: str = "auto") -> DataFrame:
    """Forecast each series ``horizon`` weeks past its last week.

    ``mode`` is 'seasonal' (series shorter than two seasons get no rows),
    'trend', or 'auto' (seasonal with two full seasons, else trend-only).
    Forecasts are not clipped here.
    """
    keys = list(keys)
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                        for f in series.schema.fields if f.name in keys)
    schema = f"{key_ddl}, week_start date, horizon int, forecast double, model_used string"
    return (series.select(*keys, "week_start", "week_index", "weekly_qty")
            .groupBy(*keys).applyInPandas(_forecaster(keys, horizon, period, mode), schema))


def forecast_table(series: DataFrame, forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Stack actual weeks and forecasts (floored at 0, 2 dp) with product text."""
    actual = series.select("product_key", "week_start", F.lit("actual").alias("type"),
                           F.col("weekly_qty").cast("decimal(12,2)").alias("quantity"))
    predicted = forecasts.select(
        "product_key", "week_start", F.lit("forecast").alias("type"),
        round_half_even(F.greatest(F.col("forecast"), F.lit(0.0)), 2)
        .cast("decimal(12,2)").alias("quantity"))
    return (actual.unionByName(predicted)
            .join(products.select("product_key", "stock_code", "description"),
                  "product_key", "left")
            .select("product_key", "week_start", "type", "quantity", "stock_code", "description"))


def rolling_origin_splits(series: DataFrame, offsets=(2, 10, 18), test_len: int = 2,
                          min_train: int = 2) -> DataFrame:
    """Train and test weeks per series and origin, counted back from the end.

    For a series of N weeks and an offset o, the first N - o - test_len weeks
    train and the next ``test_len`` test; folds with fewer than ``min_train``
    training weeks are skipped.
    """
    n_weeks = F.count(F.lit(1)).over(Window.partitionBy("product_key"))
    with_n = series.withColumn("n_weeks", n_weeks)
    folds = with_n.select("*", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset"))
    train_len = F.col("n_weeks") - F.col("offset") - test_len
    role = (F.when(F.col("week_index") < train_len, F.lit("train"))
             .when(F.col("week_index") < train_len + test_len, F.lit("test")))
    return (folds.filter(train_len >= min_train)
            .select("product_key", F.col("offset").cast("int").alias("offset"), "week_start",
                    role.alias("role"), "weekly_qty", "week_index",
                    train_len.cast("int").alias("train_len"))
            .filter(F.col("role").isNotNull()))


def naive_forecast(splits: DataFrame) -> DataFrame:
    """Each test week predicted by the last training week's value."""
    last_train = (splits.filter(F.col("role") == "train")
                  .groupBy("product_key", "offset")
                  .agg(F.max_by("weekly_qty", "week_index").alias("naive")))
    return (splits.filter(F.col("role") == "test").join(last_train, ["product_key", "offset"])
            .select("product_key", "offset", "week_start",
                    F.col("weekly_qty").alias("actual"), "naive",
                    F.abs(F.col("weekly_qty") - F.col("naive")).alias("abs_error")))


def fold_forecasts(splits: DataFrame, horizon: int = 2, period: int = 52) -> DataFrame:
    """Refit the forecast model on each fold's training weeks; forecast its tests.

    The model is seasonal when the fold has two full seasons of training
    weeks, else trend-only; forecasts are floored at 0.
    """
    train = splits.filter(F.col("role") == "train")
    fc = forecast_series(train, keys=("product_key", "offset"), horizon=horizon,
                         period=period, mode="auto")
    naive = naive_forecast(splits)
    return (naive.join(fc.select("product_key", "offset", "week_start", "model_used",
                                 F.greatest("forecast", F.lit(0.0)).alias("model")),
                       ["product_key", "offset", "week_start"])
            .join(splits.filter(F.col("role") == "test")
                  .select("product_key", "offset", "week_start", "train_len"),
                  ["product_key", "offset", "week_start"]))


def backtest_folds(fold_fc: DataFrame) -> DataFrame:
    """Model and naive MAE per fold, and whether the model won (strict)."""
    err_m = F.abs(F.col("actual") - F.col("model"))
    err_n = F.abs(F.col("actual") - F.col("naive")).cast("double")
    out = (fold_fc.groupBy("product_key", "offset")
           .agg(F.first("train_len").alias("train_len"), F.first("model_used").alias("model_used"),
                F.avg(err_m).alias("model_mae"), F.avg(err_n).alias("naive_mae")))
    return out.withColumn("beat", F.col("model_mae") < F.col("naive_mae"))


def backtest_errors(fold_fc: DataFrame) -> DataFrame:
    """RMSE, and MAPE over weeks with non-zero actuals, per fold."""
    em = F.col("actual") - F.col("model")
    en = (F.col("actual") - F.col("naive")).cast("double")
    nz = F.col("actual") != 0

    def ape(e: Column) -> Column:
        return F.when(nz, F.abs(e) / F.abs(F.col("actual")) * 100.0)

    return (fold_fc.groupBy("product_key", "offset")
            .agg(F.sqrt(F.avg(em * em)).alias("model_rmse"),
                 F.sqrt(F.avg(en * en)).alias("naive_rmse"),
                 F.avg(ape(em)).alias("model_mape"), F.avg(ape(en)).alias("naive_mape")))


def backtest_results(folds: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: mean MAEs (2 dp), folds won and the model label or 'Mixed'."""
    per = (folds.groupBy("product_key")
           .agg(F.count_distinct("model_used").alias("models"), F.min("model_used").alias("model"),
                round_half_even(F.avg("model_mae"), 2).alias("avg_model_mae"),
                round_half_even(F.avg("naive_mae"), 2).alias("avg_naive_mae"),
                F.count_if("beat").alias("beat_wins"), F.count(F.lit(1)).alias("beat_total")))
    return (per.join(products.select("product_key", "stock_code", "description"),
                     "product_key", "left")
            .select("product_key", "stock_code", "description",
                    F.when(F.col("models") == 1, F.col("model")).otherwise(F.lit("Mixed"))
                    .alias("model_used"),
                    "avg_model_mae", "avg_naive_mae", "beat_wins", "beat_total"))


def backtest_summary(results: DataFrame) -> DataFrame:
    """Products backtested, and those whose rounded model MAE is strictly lower."""
    return results.agg(F.count(F.lit(1)).alias("products"),
                       F.count_if(F.col("avg_model_mae") < F.col("avg_naive_mae"))
                       .alias("products_beating_naive"))


ship_by_value(__name__)
