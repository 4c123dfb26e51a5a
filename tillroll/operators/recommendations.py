"""Products that a customer has not bought yet but that go with what they have.

The recommendation is a sparse product: customers by items times items by
items, where a sum of products gives way to the largest confidence. A frequent
item has thousands of partners, so the full product is far larger than either
table. Each item's best partners come first: they give every customer a score
that the last recommended product reaches at least, and of the longer lists only
partners that reach it too are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import (
    catalogue_items, id_baskets, item_counts, item_dictionary, pair_id_counts,
)
from tillroll.session import checkpoint_dir

# Partners of each bought item from which a customer's least score is found.
FIRST_RANKS = 3


def _level(rank: Column) -> Column:
    """Number of binary digits: ranks 1, 2-3, 4-7, 8-15 ... share a level."""
    return F.length(F.bin(rank))


def item_partners(basket_df: DataFrame, items: DataFrame, min_count: int = 10) -> DataFrame:
    """For each item its partners, ranked by confidence.

    Returns ``item_id``, ``partner`` (the other item's id), ``confidence``
    (baskets with both / baskets with the item) and ``rank`` from 1; ties go to
    the smaller stock code, then description.
    """
    pairs = pair_id_counts(basket_df, min_count)
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("partner"), "co_occurrence_count"),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("partner"), "co_occurrence_count"))).alias("p")).select("p.*")
    partners = items.withColumnRenamed("item_id", "partner")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("confidence"), "stock_code", "description")
    return (both_ways.join(item_counts(basket_df), "item_id").join(partners, "partner")
            .withColumn("confidence", F.col("co_occurrence_count") / F.col("baskets"))
            .select("item_id", "partner", "confidence", F.row_number().over(best_first).alias("rank")))


def customer_items(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Known customers with the distinct items of their sales, as an array bounded by the catalogue.

    ``same_code`` holds all items of the catalogue with the item's stock code.
    """
    catalogue = catalogue_items(products).select("product_key", "item_id", "stock_code")
    alike = catalogue.groupBy("stock_code").agg(F.sort_array(F.collect_set("item_id")).alias("same_code"))
    bought = fact.where(~F.col("is_return") & F.col("customer_key").isNotNull()).select("customer_key", "product_key")
    return (bought.join(catalogue.join(alike, "stock_code"), "product_key").groupBy("customer_key")
            .agg(F.collect_set(F.struct("item_id", "same_code")).alias("bought"))
            .select("customer_key", "bought.item_id", F.array_distinct(F.flatten("bought.same_code")).alias("had")))


def _not_had(scores: DataFrame, customers: DataFrame) -> DataFrame:
    had = customers.select("customer_key", F.explode("had").alias("partner"))
    return scores.join(had, ["customer_key", "partner"], "left_anti")


def candidate_scores(customers: DataFrame, partners: DataFrame, n: int = 10) -> DataFrame:
    """Scores (``customer_key``, ``partner``, ``score``) that hold each customer's ``n`` best, and few others.

    Of the partners ranked above a recommended one, fewer than ``n`` are
    recommended and the others carry a code that the customer has. So only
    partners up to rank ``n`` plus the number of such items matter, and of
    these only those that reach the customer's ``n``-th best score over the
    first partners of all items. They are joined by level, where each level
    holds twice as many ranks as the one before, and a level whose first
    partner does not reach that score is not read.
    """
    best = F.max("confidence").alias("score")
    bought = customers.select("customer_key", (F.size("had") + n).alias("limit"), F.explode("item_id").alias("item_id"))
    first = (bought.join(partners.where(F.col("rank") <= FIRST_RANKS), "item_id")
             .groupBy("customer_key", "partner").agg(best))
    by_score = Window.partitionBy("customer_key").orderBy(F.desc("score"))
    least = (_not_had(first, customers).withColumn("place", F.row_number().over(by_score)).where(F.col("place") == n)
             .select("customer_key", F.col("score").alias("least")))
    levelled = partners.withColumn("level", _level(F.col("rank")))
    levels = levelled.groupBy("item_id", "level").agg(F.max("confidence").alias("highest"))
    # Customers with fewer than n candidates so far have no least score.
    wanted = (bought.join(least, "customer_key", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))
              .join(levels, "item_id").where((F.col("level") <= _level(F.col("limit"))) & (F.col("highest") >= F.col("least")))
              .drop("highest"))
    scores = (wanted.join(levelled, ["item_id", "level"])
              .where((F.col("rank") <= F.col("limit")) & (F.col("confidence") >= F.col("least")))
              .groupBy("customer_key", "partner").agg(best))
    return _not_had(scores, customers)


def recommend_products(fact: DataFrame, products: DataFrame, n: int = 10, min_count: int = 10) -> DataFrame:
    """The ``n`` best products for every customer, among those not yet bought.

    A candidate's score is its largest confidence over the customer's items.
    Stock codes that the customer has bought are left out under any description.
    Returns ``customer_key``, ``position`` from 1, ``stock_code``,
    ``description`` and ``score``; ties go to the smaller stock code, then
    description. Customers without candidates have no row.
    """
    checkpoint_dir(fact.sparkSession)
    items = item_dictionary(products)
    # Both are read several times.
    partners = item_partners(id_baskets(fact, products, min_lines=min_count), items, min_count).checkpoint()
    customers = customer_items(fact, products).checkpoint()
    best_first = Window.partitionBy("customer_key").orderBy(F.desc("score"), "stock_code", "description")
    return (candidate_scores(customers, partners, n)
            .join(items.withColumnRenamed("item_id", "partner"), "partner")
            .withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= n)
            .select("customer_key", "position", "stock_code", "description", "score"))
