"""Weekly inventory positions per product and store.

Stock is a running balance that no window frame can express (it is floored at
zero and topped up when it crosses a reorder point), so the recurrence runs
in a vectorised pandas UDF: each Arrow batch holds many product-store pairs,
their sparse weekly histories are expanded into a pairs x weeks matrix, and
the weeks are stepped through with one NumPy operation per week for the whole
batch.

Plan shape: weekly net units are aggregated per (product, store, week) with
map-side combining, one shuffle by (product, store) computes each pair's
total through a window and keeps the pairs with positive totals, the week
axis (distinct weeks of the kept pairs, bounded by the calendar) is one array,
and each pair's history is gathered into one row (at most one entry per
axis week). Dense rows are produced only at the end, by exploding arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StructField, StructType,
)

from tillroll.functions import week_start
from tillroll.session import ship_by_value

PAIR = ["product_key", "store_key"]

SIMULATION_TYPE = StructType([
    StructField("units", ArrayType(LongType())),
    StructField("stock", ArrayType(IntegerType())),
    StructField("mean_units", DoubleType()),
    StructField("opening_stock", IntegerType()),
    StructField("reorder_point", IntegerType()),
    StructField("restock_qty", IntegerType()),
    StructField("demand_stddev", DoubleType()),
    StructField("stockout_share", DoubleType()),
])


def weekly_net_units(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Net units (returns netted in) per product, store and Monday week."""
    return (fact.join(dates.select("date_key"), "date_key", "left_semi")
            .groupBy("product_key", "store_key", week_start("date_key").alias("week_start"))
            .agg(F.sum("quantity").cast("bigint").alias("net_units")))


def kept_weekly(weekly: DataFrame) -> DataFrame:
    """Weekly rows of pairs (neither key NULL) whose total net units are positive."""
    w = Window.partitionBy(*PAIR)
    return (weekly.filter(F.col("product_key").isNotNull() & F.col("store_key").isNotNull())
            .withColumn("total_units", F.sum("net_units").over(w))
            .withColumn("active_weeks", F.count(F.lit(1)).over(w))
            .filter(F.col("total_units") > 0))


def active_combos(weekly: DataFrame) -> DataFrame:
    return (weekly.filter(F.col("product_key").isNotNull() & F.col("store_key").isNotNull())
            .groupBy(*PAIR)
            .agg(F.sum("net_units").alias("total_units"),
                 F.count(F.lit(1)).alias("active_weeks"))
            .filter(F.col("total_units") > 0))


def combo_counts(weekly: DataFrame) -> DataFrame:
    """One row: kept and excluded product-store pairs."""
    totals = (weekly.filter(F.col("product_key").isNotNull() & F.col("store_key").isNotNull())
              .groupBy(*PAIR).agg(F.sum("net_units").alias("t")))
    return totals.agg(F.count_if(F.col("t") > 0).alias("kept_pairs"),
                      F.count_if(F.col("t") <= 0).alias("excluded_pairs"))


def week_axis(kept: DataFrame) -> Column:
    """The kept pairs' distinct weeks in order, as one array that the calendar bounds.

    It is a scalar subquery, so rows find their weeks in place and nothing is
    joined or shuffled by week.
    """
    return kept.select(F.sort_array(F.collect_set("week_start"))).scalar()


def pair_histories(weekly: DataFrame) -> DataFrame:
    """One row per kept pair with its sparse weeks (numbered from 1) and the axis ``weeks``."""
    kept = kept_weekly(weekly)
    hist = (kept.groupBy(*PAIR)
            .agg(F.array_sort(F.collect_list(F.struct("week_start", "net_units"))).alias("h"))
            .withColumn("weeks", week_axis(kept)))
    place = F.transform("h.week_start", lambda week: F.array_position(F.col("weeks"), week).cast("int"))
    return hist.select(*PAIR, "weeks", F.size("weeks").alias("n_weeks"), place.alias("idx"),
                       F.col("h.net_units").alias("units"))


def simulate_stock(units: np.ndarray, cover=(6, 2, 4)) -> dict:
    """Reorder-point policy over a pairs x weeks matrix of net units.

    Opening stock, reorder point and restock size are the mean weekly units
    times ``cover``, rounded half to even. Week 1 holds the opening stock (its
    demand is not subtracted); each later week stock drops by that week's net
    units, floored at 0, and one restock is added if it is below the reorder
    point. Net returns raise stock.
    """
    n_pairs, n_weeks = units.shape
    mean = units.sum(axis=1) / n_weeks
    opening, rp, restock = (np.rint(mean * c).astype(np.int64) for c in cover)
    stock = np.empty((n_pairs, n_weeks), dtype=np.int64)
    s = opening.copy()
    stock[:, 0] = s
    for t in range(1, n_weeks):
        s = np.maximum(s - units[:, t], 0)
        s = np.where(s < rp, s + restock, s)
        stock[:, t] = s
    std = units.std(axis=1, ddof=1) if n_weeks > 1 else np.full(n_pairs, np.nan)
    if n_weeks > 1:
        share = (units[:, 1:] > stock[:, :-1]).mean(axis=1)
    else:
        share = np.full(n_pairs, np.nan)
    return {"mean": mean, "opening": opening, "rp": rp, "restock": restock,
            "stock": stock, "std": std, "share": share}


def _dense(idx: pd.Series, units: pd.Series, n_weeks: pd.Series) -> np.ndarray:
    width = int(n_weeks.max())
    lengths = idx.map(len).to_numpy()
    rows = np.repeat(np.arange(len(idx)), lengths)
    cols = np.concatenate(idx.to_numpy()).astype(np.int64) - 1 if len(idx) else np.array([], int)
    vals = np.concatenate(units.to_numpy()).astype(np.int64) if len(idx) else np.array([], int)
    dense = np.zeros((len(idx), width), dtype=np.int64)
    dense[rows, cols] = vals
    return dense


def _simulation_udf(cover):
    @pandas_udf(SIMULATION_TYPE)
    def simulate(idx: pd.Series, units: pd.Series, n_weeks: pd.Series) -> pd.DataFrame:
        dense = _dense(idx, units, n_weeks)
        r = simulate_stock(dense, cover)
        return pd.DataFrame({
            "units": list(dense), "stock": list(r["stock"].astype(np.int32)),
            "mean_units": r["mean"], "opening_stock": r["opening"].astype(np.int32),
            "reorder_point": r["rp"].astype(np.int32), "restock_qty": r["restock"].astype(np.int32),
            "demand_stddev": r["std"], "stockout_share": r["share"],
        })
    return simulate


def simulated_pairs(weekly: DataFrame, cover=(6, 2, 4)) -> DataFrame:
    """One row per kept pair with policy, dense arrays, statistics and the axis."""
    sim = pair_histories(weekly).select(*PAIR, "weeks", _simulation_udf(cover)("idx", "units", "n_weeks").alias("r"))
    return sim.select(*PAIR, "weeks", "r.*")


def _by_week(pairs: DataFrame, columns: list[str], *arrays: str) -> DataFrame:
    """One row per pair and week, with the week's entry of ``weeks`` and the other arrays."""
    rows = pairs.select(*PAIR, *columns, F.posexplode(F.arrays_zip("weeks", *arrays)).alias("pos", "z"))
    return rows.select(*PAIR, *columns, F.col("z.weeks").alias("week_start"),
                       (F.col("pos") + 1).cast("int").alias("week_index"), *[f"z.{name}" for name in arrays])


def _explode(sim: DataFrame) -> DataFrame:
    return _by_week(sim, ["mean_units", "reorder_point"], "units", "stock").withColumnsRenamed(
        {"units": "net_units", "stock": "stock_on_hand"})


def dense_panel(weekly: DataFrame) -> DataFrame:
    """Every kept pair x every axis week, net units zero-filled."""
    # The week -> units map is built once per pair, then looked up per week.
    with_map = pair_histories(weekly).select(*PAIR, "weeks", "n_weeks", F.map_from_arrays("idx", "units").alias("by_week"))
    units = F.transform(F.sequence(F.lit(1), F.col("n_weeks")),
                        lambda i: F.coalesce(F.element_at(F.col("by_week"), i), F.lit(0).cast("bigint")))
    return _by_week(with_map.withColumn("net_units", units), [], "net_units")


def reorder_policy(weekly: DataFrame, cover=(6, 2, 4)) -> DataFrame:
    """Mean weekly units over the axis and the rounded policy per kept pair."""
    hist = pair_histories(weekly)
    mean = (F.aggregate("units", F.lit(0).cast("bigint"), lambda a, x: a + x).cast("double")
            / F.col("n_weeks"))
    out = hist.select(*PAIR, mean.alias("mean_units"))
    names = ("opening_stock", "reorder_point", "restock_qty")
    return out.select(*PAIR, "mean_units",
                      *[F.rint(F.col("mean_units") * float(c)).cast("int").alias(n)
                        for c, n in zip(cover, names)])


def inventory_positions(weekly: DataFrame, cover=(6, 2, 4)) -> DataFrame:
    """Weekly stock on hand and reorder point for every kept pair and axis week."""
    return _explode(simulated_pairs(weekly, cover)).select(*PAIR, F.col("week_start").alias("date_key"),
                                      "stock_on_hand", "reorder_point")


def inventory_timeline(weekly: DataFrame, product_key: int, store_key: int,
                       cover=(6, 2, 4)) -> DataFrame:
    """One pair's weeks: demand, stock, reorder point and mean demand."""
    sim = simulated_pairs(weekly, cover)
    one = sim.filter((F.col("product_key") == product_key) & (F.col("store_key") == store_key))
    return _explode(one).select("week_start", "net_units", "stock_on_hand",
                                      "reorder_point", "mean_units")


def safety_stock(weekly: DataFrame, z: float = 1.65, lead_weeks: int = 2,
                 cover=(6, 2, 4)) -> DataFrame:
    """Volatility-based safety stock and the share of weeks short of demand."""
    sim = simulated_pairs(weekly, cover)
    return sim.select(*PAIR, "demand_stddev",
                      (F.lit(z) * F.col("demand_stddev") * F.lit(float(np.sqrt(lead_weeks))))
                      .alias("safety_stock"), "stockout_share")


PERIODIC_TYPE = StructType([
    StructField("units", ArrayType(LongType())),
    StructField("stock", ArrayType(IntegerType())),
    StructField("target_stock", IntegerType()),
])


def simulate_periodic_review(units: np.ndarray, target_weeks: float = 6.0,
                             cycle: int = 4) -> dict:
    """Order-up-to policy reviewed every ``cycle`` weeks.

    The target is the mean weekly units times ``target_weeks``, rounded half to
    even. Week 1 opens at the target; each later week stock drops by that
    week's net units (floored at 0), and on review weeks (1, 1 + cycle, ...)
    it is raised back to the target if below it. A pair whose whole history is
    one week's order says nothing about usual demand: the order is left out of
    the mean, so the pair holds no stock, in that week neither.
    """
    n_pairs, n_weeks = units.shape
    usual = np.where((units != 0).sum(axis=1) > 1, units.sum(axis=1), 0)
    target = np.rint(usual / n_weeks * target_weeks).astype(np.int64)
    stock = np.empty((n_pairs, n_weeks), dtype=np.int64)
    s = target.copy()
    stock[:, 0] = s
    for t in range(1, n_weeks):
        s = np.maximum(s - units[:, t], 0)
        if t % cycle == 0:
            s = np.maximum(s, target)
        stock[:, t] = s
    return {"stock": stock, "target": target}


def _periodic_udf(target_weeks: float, cycle: int):
    @pandas_udf(PERIODIC_TYPE)
    def simulate(idx: pd.Series, units: pd.Series, n_weeks: pd.Series) -> pd.DataFrame:
        dense = _dense(idx, units, n_weeks)
        r = simulate_periodic_review(dense, target_weeks, cycle)
        return pd.DataFrame({"units": list(dense), "stock": list(r["stock"].astype(np.int32)),
                             "target_stock": r["target"].astype(np.int32)})
    return simulate


def top_keys(weekly: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` keys with the most net units (ties: smaller key)."""
    return (weekly.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("net_units").alias("total")).orderBy(F.desc("total"), key)
            .limit(n).select(key))


def periodic_review_inventory(weekly: DataFrame, products: int = 300, stores: int = 10,
                              cycle: int = 4, target_weeks: float = 6.0) -> DataFrame:
    """Weekly stock of the top products in the top stores under periodic review.

    The top lists have at most ``products`` and ``stores`` keys, so they are
    broadcast into semi joins. Kept pairs and the week axis follow the same
    rules as the reorder-point positions, over these pairs only.
    """
    chosen = (weekly.join(F.broadcast(top_keys(weekly, "product_key", products)), "product_key",
                          "left_semi")
              .join(F.broadcast(top_keys(weekly, "store_key", stores)), "store_key", "left_semi"))
    sim = pair_histories(chosen).select(*PAIR, "weeks", _periodic_udf(target_weeks, cycle)("idx", "units", "n_weeks")
                                        .alias("r")).select(*PAIR, "weeks", "r.*")
    return _by_week(sim, ["target_stock"], "units", "stock").select(
        *PAIR, "week_start", "week_index", F.col("units").alias("net_units"), F.col("stock").alias("stock_on_hand"),
        "target_stock", ((F.col("week_index") - 1) % cycle == 0).alias("review_week"))


ship_by_value(__name__)
