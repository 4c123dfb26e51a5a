"""Market-basket jobs: baskets, supports, pairs, and the saved pair lists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets as ops
from tillroll.operators import bundles
from tillroll.operators.recommendations import recommend_products
from tillroll.plans._common import tables
from tillroll.session import checkpoint_dir
from tillroll.sources import mart_location, read_csv, write_csv

log = logging.getLogger("tillroll")

PAIR_FILE_SCHEMA = (
    "product_a STRING, product_b STRING, co_occurrence_count BIGINT, support_a DOUBLE, "
    "support_b DOUBLE, support_ab DOUBLE, lift DOUBLE, pair_type STRING"
)


def _baskets(spark, warehouse, min_count: int = 0) -> tuple[DataFrame, DataFrame]:
    """(multi-item baskets of item ids, item dictionary)."""
    fact, products = tables(spark, warehouse, "fact_sales", "dim_product")
    return ops.id_baskets(fact, products, min_lines=min_count), ops.item_dictionary(products)


def basket_contents(spark: SparkSession, warehouse: str | None) -> DataFrame:
    fact, products = tables(spark, warehouse, "fact_sales", "dim_product")
    return ops.baskets(fact, products)


def item_support(spark: SparkSession, warehouse: str | None) -> DataFrame:
    return ops.item_support(*_baskets(spark, warehouse))


def pair_counts(spark: SparkSession, warehouse: str | None, min_count: int = 10) -> DataFrame:
    return ops.pair_counts(*_baskets(spark, warehouse, min_count), min_count)


def classify_pairs(spark: SparkSession, warehouse: str | None, min_count: int = 10) -> DataFrame:
    pairs = ops.classify_pairs(ops.pair_counts(*_baskets(spark, warehouse, min_count), min_count))
    return pairs.select(ops.label("stock_code_a", "description_a").alias("product_a"),
                        ops.label("stock_code_b", "description_b").alias("product_b"),
                        "co_occurrence_count", "pair_type")


def pair_confidence(spark: SparkSession, warehouse: str | None, min_count: int = 10) -> DataFrame:
    return ops.pair_confidence(ops.pair_lift(*_baskets(spark, warehouse, min_count), min_count))


def variant_pairs(spark: SparkSession, warehouse: str | None, min_count: int = 10,
                  n: int | None = None) -> DataFrame:
    return ops.ranked_pairs(ops.pair_lift(*_baskets(spark, warehouse, min_count), min_count), "Variant", n)


def cross_category_pairs(spark: SparkSession, warehouse: str | None, min_count: int = 10,
                         n: int | None = None) -> DataFrame:
    return ops.ranked_pairs(ops.pair_lift(*_baskets(spark, warehouse, min_count), min_count),
                            "Cross-Category", n)


def product_bundles(spark: SparkSession, warehouse: str | None, min_count: int = 10, min_share: float = 0.001) -> DataFrame:
    """Sets of three or more products to offer together."""
    return bundles.product_bundles(*_baskets(spark, warehouse, min_count), min_count, min_share)


def stock_code_prefix(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Base code of every catalogue entry."""
    (products,) = tables(spark, warehouse, "dim_product")
    return products.select("product_key", "stock_code",
                           ops.stock_code_prefix("stock_code").alias("prefix"))


def market_basket_pairs(spark: SparkSession, warehouse: str | None, min_count: int = 10,
                        output_dir: str | None = None) -> DataFrame:
    """Score and classify frequent pairs; save variant and cross-category lists.

    Each list is written by descending lift as a headered CSV folder under
    ``output_dir`` (default: ``market_basket`` under the session warehouse).
    The baskets are built once (checkpointed) and the pairs computed once and
    cached for the two writes; the saved lists are read back and returned.
    """
    checkpoint_dir(spark)
    # Baskets feed N, the item supports and the pair counts: built once and
    # written as a reliable checkpoint rather than rebuilt from the fact.
    basket_df, items = _baskets(spark, warehouse, min_count)
    basket_df = basket_df.checkpoint()
    target = output_dir or mart_location(spark, "market_basket")
    n_baskets = basket_df.count()
    log.info("market basket: %d multi-item baskets", n_baskets)
    lifted = ops.pair_lift(basket_df, items, min_count).persist()
    order = [F.desc("lift"), "product_a", "product_b"]
    write_csv(lifted.filter(F.col("pair_type") == "Variant"), f"{target}/variant_pairs", order)
    write_csv(lifted.filter(F.col("pair_type") == "Cross-Category"),
              f"{target}/cross_category_pairs", order)
    lifted.unpersist()
    return read_csv(spark, [f"{target}/variant_pairs", f"{target}/cross_category_pairs"],
                    PAIR_FILE_SCHEMA)


def product_recommendations(spark: SparkSession, warehouse: str | None, n: int = 10, min_count: int = 10) -> DataFrame:
    """For each customer the best products not yet bought, by what others buy together."""
    return recommend_products(*tables(spark, warehouse, "fact_sales", "dim_product"), n, min_count)


_ITEMS = """
  SELECT DISTINCT f.invoice,
         regexp_replace(p.stock_code, '^\\s+|\\s+$', '', 'g') AS stock_code,
         regexp_replace(coalesce(p.description, 'UNKNOWN'), '^\\s+|\\s+$', '', 'g') AS description
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  WHERE NOT f.is_return AND f.invoice IS NOT NULL
"""

_MULTI = """
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY invoice) AS k FROM (""" + _ITEMS + """)) WHERE k >= 2
"""

BASKET_CONTENTS_SQL = """
SELECT invoice, list_sort(list({'stock_code': stock_code, 'description': description})) AS items,
       CAST(count(*) AS INTEGER) AS n_items
FROM (""" + _MULTI + """) GROUP BY invoice
"""

ITEM_SUPPORT_SQL = """
WITH m AS (""" + _MULTI + """)
SELECT stock_code, description, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT invoice) FROM m) AS support
FROM m GROUP BY stock_code, description
"""


def _pairs_sql(min_count: int = 10) -> str:
    return """
WITH m AS (""" + _MULTI + """)
SELECT a.stock_code AS stock_code_a, a.description AS description_a,
       b.stock_code AS stock_code_b, b.description AS description_b, count(*) AS co_occurrence_count
FROM m a JOIN m b ON a.invoice = b.invoice
 AND (a.stock_code < b.stock_code OR (a.stock_code = b.stock_code AND a.description < b.description))
GROUP BY ALL HAVING count(*) >= """ + str(min_count)


PAIR_COUNTS_SQL = _pairs_sql()

STOCK_CODE_PREFIX_SQL = """
WITH u AS (SELECT product_key, stock_code,
                  upper(regexp_replace(stock_code, '^\\s+|\\s+$', '', 'g')) AS u FROM dim_product)
SELECT product_key, stock_code,
       CASE WHEN regexp_full_match(u, '([0-9]{4,5}|[A-Z0-9]+?)[A-Z]{1,2}')
            THEN regexp_extract(u, '^([0-9]{4,5}|[A-Z0-9]+?)[A-Z]{1,2}$', 1) ELSE u END AS prefix
FROM u
"""


def _variant_words_sql() -> str:
    from tillroll.functions import VARIANT_STOP_WORDS
    return "[" + ", ".join(f"'{w}'" for w in VARIANT_STOP_WORDS) + "]"


def _prefix_sql(code: str) -> str:
    u = f"upper({code})"
    return (f"CASE WHEN regexp_full_match({u}, '([0-9]{{4,5}}|[A-Z0-9]+?)[A-Z]{{1,2}}') "
            f"THEN regexp_extract({u}, '^([0-9]{{4,5}}|[A-Z0-9]+?)[A-Z]{{1,2}}$', 1) ELSE {u} END")


def _words_sql(desc: str) -> str:
    return (f"list_sort(list_distinct(list_filter(regexp_extract_all(upper({desc}), "
            f"'[\\p{{L}}\\p{{N}}_]+'), lambda t: NOT list_contains({_variant_words_sql()}, t))))")


def _lift_sql(min_count: int = 10) -> str:
    return """
WITH m AS (""" + _MULTI + """),
n AS (SELECT count(DISTINCT invoice) AS n FROM m),
s AS (SELECT stock_code, description, count(*) AS c FROM m GROUP BY ALL),
p AS (""" + _pairs_sql(min_count) + """),
j AS (
  SELECT p.*, sa.c / n.n AS support_a, sb.c / n.n AS support_b,
         p.co_occurrence_count / n.n AS support_ab,
         """ + _prefix_sql("p.stock_code_a") + """ AS pa,
         """ + _prefix_sql("p.stock_code_b") + """ AS pb,
         """ + _words_sql("p.description_a") + """ AS wa,
         """ + _words_sql("p.description_b") + """ AS wb
  FROM p, n,
       s sa, s sb
  WHERE sa.stock_code = p.stock_code_a AND sa.description = p.description_a
    AND sb.stock_code = p.stock_code_b AND sb.description = p.description_b)
SELECT stock_code_a || ' - ' || description_a AS product_a,
       stock_code_b || ' - ' || description_b AS product_b,
       co_occurrence_count, support_a, support_b, support_ab,
       support_ab / (support_a * support_b) AS lift,
       CASE WHEN (pa = pb AND length(pa) >= 4) OR (len(wa) > 0 AND wa = wb)
            THEN 'Variant' ELSE 'Cross-Category' END AS pair_type
FROM j
"""


MARKET_BASKET_PAIRS_SQL = _lift_sql()
CLASSIFY_PAIRS_SQL = ("SELECT product_a, product_b, co_occurrence_count, pair_type FROM ("
                      + MARKET_BASKET_PAIRS_SQL + ")")
PAIR_CONFIDENCE_SQL = ("SELECT product_a, product_b, support_ab, lift, support_ab / support_a AS "
                       "confidence_a_to_b, support_ab / support_b AS confidence_b_to_a FROM ("
                       + MARKET_BASKET_PAIRS_SQL + ")")
VARIANT_PAIRS_SQL = ("SELECT * FROM (" + MARKET_BASKET_PAIRS_SQL + ") WHERE pair_type = 'Variant' "
                     "ORDER BY lift DESC, product_a, product_b")
CROSS_CATEGORY_PAIRS_SQL = ("SELECT * FROM (" + MARKET_BASKET_PAIRS_SQL + ") WHERE pair_type = "
                            "'Cross-Category' ORDER BY lift DESC, product_a, product_b")


def _recommendations_sql(n: int = 10, min_count: int = 10) -> str:
    return """
WITH m AS (""" + _MULTI + """),
s AS (SELECT stock_code, description, count(*) AS c FROM m GROUP BY ALL),
p AS (""" + _pairs_sql(min_count) + """),
rules AS (
  SELECT stock_code_a AS code, description_a AS text, stock_code_b AS stock_code, description_b AS description,
         co_occurrence_count AS n FROM p
  UNION ALL SELECT stock_code_b, description_b, stock_code_a, description_a, co_occurrence_count FROM p),
bought AS (
  SELECT DISTINCT f.customer_key, regexp_replace(p.stock_code, '^\\s+|\\s+$', '', 'g') AS code,
         regexp_replace(coalesce(p.description, 'UNKNOWN'), '^\\s+|\\s+$', '', 'g') AS text
  FROM fact_sales f JOIN dim_product p USING (product_key) WHERE NOT f.is_return AND f.customer_key IS NOT NULL),
scored AS (
  SELECT b.customer_key, r.stock_code, r.description, max(r.n / s.c) AS score
  FROM bought b JOIN rules r USING (code, text) JOIN s ON s.stock_code = b.code AND s.description = b.text
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_key = b.customer_key AND o.code = r.stock_code)
  GROUP BY ALL),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, stock_code, description) AS INTEGER)
         AS position FROM scored)
SELECT customer_key, position, stock_code, description, score FROM placed WHERE position <= """ + str(n)


PRODUCT_RECOMMENDATIONS_SQL = _recommendations_sql()
