"""Sets of three or more items that are often bought together.

Sets grow by one item at a time, in the order of the item ids. A basket holds
each frequent set once, beside the later items that may still join it, so the
items that can follow a set are counted without listing combinations that are
rare already. All counts combine before they are shuffled, and no task gets all
baskets of a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import item_counts, label
from tillroll.session import checkpoint_dir


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Sets of three or more items that at least ``least`` baskets hold: ``items``, ``baskets``.

    ``baskets`` has ``common_items``, each basket's distinct item ids in
    ascending order. Every step adds one item and stores what is left, until no
    set grows; there are as many steps as the largest set has items.
    """
    checkpoint_dir(baskets.sparkSession)
    spark = baskets.sparkSession
    found = spark.createDataFrame([], "items array<long>, baskets long")
    # ``later``: the basket's items that are frequent together with ``held`` and come after it.
    grown = baskets.select(F.array().cast("array<long>").alias("held"), F.col("common_items").alias("later"))
    size = 1
    while True:
        rest = F.slice("later", F.col("place") + 2, F.size("later"))
        grown = (grown.select("held", "later", F.posexplode("later").alias("place", "item"))
                 .select(F.array_append("held", F.col("item")).alias("held"), rest.alias("later")).where("size(later) > 0"))
        size += 1
        counts = (grown.select("held", F.explode("later").alias("item")).groupBy("held", "item")
                  .agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least).checkpoint())
        if counts.isEmpty():
            return found
        if size >= 3:
            found = found.unionByName(counts.select(F.array_append("held", F.col("item")).alias("items"), "baskets"))
        # One row per set, with at most the catalogue's items.
        follow = counts.groupBy("held").agg(F.collect_list("item").alias("frequent"))
        grown = (grown.join(follow, "held").select("held", F.array_intersect("later", "frequent").alias("later"))
                 .where("size(later) > 1").checkpoint())


def product_bundles(baskets: DataFrame, items: DataFrame, min_count: int = 10, min_share: float = 0.001) -> DataFrame:
    """Frequent sets with their items' labels, support and lift.

    A set is listed if at least ``min_count`` baskets and at least the share
    ``min_share`` of all baskets hold all its items. Lift is its support divided
    by the product of its items' supports.
    """
    total = baskets.count()
    least = max(min_count, int(min_share * total))
    sets = frequent_sets(baskets, least).where(F.col("baskets") / F.lit(max(total, 1)) >= min_share)
    supported = items.join(item_counts(baskets), "item_id").select(
        F.col("item_id").alias("item"), F.struct("stock_code", "description").alias("place"),
        label("stock_code", "description").alias("label"), (F.col("baskets") / total).alias("share"))
    named = (sets.select("items", "baskets", F.explode("items").alias("item")).join(supported, "item")
             .groupBy("items", "baskets").agg(F.array_sort(F.collect_list(F.struct("place", "label", "share"))).alias("parts")))
    support = F.col("baskets") / F.lit(total)
    expected = F.aggregate("parts.share", F.lit(1.0), lambda product, share: product * share)
    return named.select(F.array_join("parts.label", " | ").alias("bundle"), F.size("items").alias("n_items"), "baskets",
                        support.alias("support"), (support / expected).alias("lift"))
