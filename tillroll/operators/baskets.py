"""Market-basket association: item and pair support, lift, variant detection.

An item is the stripped ``(stock_code, description)`` of a product, with a
missing description read as 'UNKNOWN'; a basket is the distinct items of one
non-return invoice. Only baskets of two or more items count, for N and for
every support.

Plan shape:

0. An item's id is a hash of its code and description, checked for collisions
   when labels are looked up. Labels are joined back only to final results.
1. Lines -> baskets: one shuffle by invoice. ``collect_set`` deduplicates on
   the map side, and a basket can hold at most one entry per catalogue item.
2. Item support: explode baskets and count per item (partially aggregated
   before the shuffle, so a popular item is not a hot key).
3. Pair counts: an item on fewer than ``min_count`` lines cannot be in a
   frequent pair, so it never enters the arrays from which pairs are made.
   Each basket emits its pairs where it lies, one item after the other, and
   they are counted map-side before the one shuffle by pair. Even a basket
   with the whole catalogue is a stream of pairs, never a list of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import VARIANT_STOP_WORDS, stock_code_prefix, strip_blanks, word_tokens


def item_struct() -> Column:
    return F.struct(F.col("stock_code"), F.col("description"))


def catalogue_items(products: DataFrame) -> DataFrame:
    """Each product's item (stripped code and description) and the item's id.

    Item identity depends only on the product, so the clean-up runs over the
    catalogue, not over sales lines.
    """
    clean = products.select(
        "product_key",
        strip_blanks("stock_code").alias("stock_code"),
        strip_blanks(F.coalesce(F.col("description"), F.lit("UNKNOWN"))).alias("description"))
    return clean.withColumn("item_id", F.xxhash64("stock_code", "description"))


def item_dictionary(products: DataFrame) -> DataFrame:
    """item_id -> (stock_code, description), one row per item; fails if two items share an id."""
    items = catalogue_items(products).groupBy("item_id").agg(
        F.min(item_struct()).alias("item"), F.max(item_struct()).alias("last"))
    same = F.when(F.col("item") == F.col("last"), F.col("item")).otherwise(
        F.raise_error(F.lit("two items have the same id")).cast("struct<stock_code: string, description: string>"))
    return items.select("item_id", same.alias("item")).select("item_id", "item.stock_code", "item.description")


def basket_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Non-return lines with an invoice, as (invoice, stock_code, description)."""
    lines = (fact.filter(~F.col("is_return") & F.col("invoice").isNotNull())
                 .select("invoice", "product_key"))
    return (lines.join(catalogue_items(products), "product_key")
            .select("invoice", "stock_code", "description"))


def baskets(fact: DataFrame, products: DataFrame, min_items: int = 2) -> DataFrame:
    """Distinct items per invoice, sorted by code then description."""
    per_invoice = (basket_lines(fact, products).groupBy("invoice")
                   .agg(F.array_sort(F.collect_set(item_struct())).alias("items")))
    return (per_invoice.select("invoice", "items", F.size("items").cast("int").alias("n_items"))
            .filter(F.col("n_items") >= min_items))


def id_baskets(fact: DataFrame, products: DataFrame, min_items: int = 2, min_lines: int = 0) -> DataFrame:
    """Multi-item baskets as arrays of item ids (for counting).

    ``items`` are all items of the basket; ``common_items`` those on at least
    ``min_lines`` sales lines, which are all that can be in that many baskets.
    """
    lines = (fact.filter(~F.col("is_return") & F.col("invoice").isNotNull())
                 .select("invoice", "product_key"))
    items = catalogue_items(products).select("product_key", "item_id")
    if min_lines > 1:
        sold = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines"))
        counts = items.join(sold, "product_key").groupBy("item_id").agg(F.sum("lines").alias("lines"))
        items = items.join(counts, "item_id").select("product_key", "item_id", "lines")
    else:
        items = items.withColumn("lines", F.lit(min_lines))
    common = F.when(F.col("lines") >= min_lines, F.col("item_id"))
    per_invoice = (lines.join(items, "product_key").groupBy("invoice")
                   .agg(F.collect_set("item_id").alias("items"), F.sort_array(F.collect_set(common)).alias("common_items")))
    return (per_invoice.select("invoice", "items", "common_items", F.size("items").cast("int").alias("n_items"))
            .filter(F.col("n_items") >= min_items))


def basket_count(basket_df: DataFrame) -> Column:
    """N, the number of multi-item baskets, as a scalar."""
    return basket_df.select(F.count(F.lit(1))).scalar()


def item_support(basket_df: DataFrame, items: DataFrame) -> DataFrame:
    """Baskets containing each item, as a count and as a share of N."""
    n = basket_count(basket_df)
    return (item_counts(basket_df).join(items, "item_id")
            .select("stock_code", "description", "baskets",
                    (F.col("baskets").cast("double") / n.cast("double")).alias("support")))


def item_counts(basket_df: DataFrame) -> DataFrame:
    """(item_id, baskets): multi-item baskets containing each item id."""
    return (basket_df.select(F.explode("items").alias("item_id"))
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("baskets")))


def pair_id_counts(basket_df: DataFrame, min_count: int = 10) -> DataFrame:
    """(a, b, co_occurrence_count) over item ids, a < b, for pairs in >= min_count baskets."""
    later = F.slice("common_items", F.col("place") + 2, F.size("common_items"))
    pairs = (basket_df.select("common_items", F.posexplode("common_items").alias("place", "a"))
             .select("a", F.explode(later).alias("b")))
    return (pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("co_occurrence_count"))
            .filter(F.col("co_occurrence_count") >= min_count))


def _labelled(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add both items' columns as ``<name>_a`` and ``<name>_b``; side a has the smaller code, then description."""
    columns = [c for c in items.columns if c != "item_id"]
    sides = [items.select(F.col("item_id").alias(side), F.struct(*columns).alias(f"item_{side}")) for side in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").withColumns({
        "first": F.least("item_a", "item_b"), "second": F.greatest("item_a", "item_b")})
    return both.select("co_occurrence_count", *[F.col(f"{whole}.{c}").alias(f"{c}_{side}")
                                                for whole, side in (("first", "a"), ("second", "b")) for c in columns])


def pair_counts(basket_df: DataFrame, items: DataFrame, min_count: int = 10) -> DataFrame:
    """Baskets containing each unordered item pair, for pairs in >= min_count."""
    return _labelled(pair_id_counts(basket_df, min_count), items).select(
        "stock_code_a", "description_a", "stock_code_b", "description_b", "co_occurrence_count")


def is_variant_pair(code_a: Column, desc_a: Column, code_b: Column, desc_b: Column,
                    stop_words=VARIANT_STOP_WORDS) -> Column:
    """Same base code (4+ characters), or same words once colour/size words go."""
    pa, pb = stock_code_prefix(code_a), stock_code_prefix(code_b)
    stop = F.array(*[F.lit(w) for w in stop_words])
    wa = F.array_sort(F.array_except(word_tokens(desc_a), stop))
    wb = F.array_sort(F.array_except(word_tokens(desc_b), stop))
    same_prefix = (pa == pb) & (F.length(pa) >= 4)
    same_words = (F.size(wa) > 0) & (wa == wb)
    return same_prefix | same_words


def label(code: str, desc: str) -> Column:
    return F.concat(F.col(code), F.lit(" - "), F.col(desc))


def classify_pairs(pairs: DataFrame, stop_words=VARIANT_STOP_WORDS) -> DataFrame:
    """Add pair_type: 'Variant' or 'Cross-Category'."""
    variant = is_variant_pair(F.col("stock_code_a"), F.col("description_a"),
                              F.col("stock_code_b"), F.col("description_b"), stop_words)
    return pairs.withColumn(
        "pair_type", F.when(variant, F.lit("Variant")).otherwise(F.lit("Cross-Category")))


def pair_lift(basket_df: DataFrame, items: DataFrame, min_count: int = 10) -> DataFrame:
    """Frequent pairs with supports, lift and type, labelled 'code - description'."""
    n = basket_count(basket_df).cast("double")
    supported = items.join(item_counts(basket_df), "item_id").select("item_id", "stock_code", "description", "baskets")
    pairs = classify_pairs(_labelled(pair_id_counts(basket_df, min_count), supported))
    supports = pairs.select(
        label("stock_code_a", "description_a").alias("product_a"),
        label("stock_code_b", "description_b").alias("product_b"),
        "co_occurrence_count",
        (F.col("baskets_a") / n).alias("support_a"),
        (F.col("baskets_b") / n).alias("support_b"),
        (F.col("co_occurrence_count") / n).alias("support_ab"),
        "pair_type")
    lift = F.col("support_ab") / (F.col("support_a") * F.col("support_b"))
    return supports.select("product_a", "product_b", "co_occurrence_count", "support_a",
                           "support_b", "support_ab", lift.alias("lift"), "pair_type")


def pair_confidence(lifted: DataFrame) -> DataFrame:
    """Directional confidence: P(b in basket | a in basket) and the reverse."""
    return lifted.select(
        "product_a", "product_b", "support_ab", "lift",
        (F.col("support_ab") / F.col("support_a")).alias("confidence_a_to_b"),
        (F.col("support_ab") / F.col("support_b")).alias("confidence_b_to_a"))


def ranked_pairs(lifted: DataFrame, pair_type: str, n: int | None = None) -> DataFrame:
    """Pairs of one type by descending lift (ties by labels); top ``n`` if given."""
    out = (lifted.filter(F.col("pair_type") == pair_type)
           .orderBy(F.desc("lift"), "product_a", "product_b"))
    return out.limit(n) if n is not None else out
