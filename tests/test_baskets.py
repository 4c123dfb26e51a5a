"""Market-basket operators against SQL, a brute-force count and hand cases."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, rows_of_spark
from tillroll.operators import baskets as ops
from tillroll.plans import baskets


def test_contents_and_support_match_sql(spark, sf001):
    assert_matches_sql(baskets.basket_contents(spark, sf001), sf001, baskets.BASKET_CONTENTS_SQL)
    assert_matches_sql(baskets.item_support(spark, sf001), sf001, baskets.ITEM_SUPPORT_SQL)


@pytest.mark.parametrize("min_count", [2, 3, 10])
def test_pair_counts_match_sql(spark, sf001, min_count):
    assert_matches_sql(baskets.pair_counts(spark, sf001, min_count), sf001,
                       baskets._pairs_sql(min_count))


def test_odd_rows(spark, odd):
    assert_matches_sql(baskets.basket_contents(spark, odd), odd, baskets.BASKET_CONTENTS_SQL)
    assert_matches_sql(baskets.pair_counts(spark, odd, 2), odd, baskets._pairs_sql(2))
    assert_matches_sql(baskets.stock_code_prefix(spark, odd), odd, baskets.STOCK_CODE_PREFIX_SQL)


def test_prefix_matches_sql(spark, sf001):
    assert_matches_sql(baskets.stock_code_prefix(spark, sf001), sf001,
                       baskets.STOCK_CODE_PREFIX_SQL)


def test_prefix_hand_cases(spark):
    df = spark.createDataFrame([(c,) for c in ["84559a", "22879", "DCGSSBOY", "DCGSSGIRL",
                                               "POST", " 85123A "]], "c string")
    got = [r[0] for r in df.select(ops.stock_code_prefix("c")).collect()]
    assert got == ["84559", "22879", "DCGSSB", "DCGSSGI", "PO", "85123"]


def _brute_force(basket_lists, min_count):
    """Brute-force count straight from the definition, in plain Python."""
    multi = [sorted(set(b)) for b in basket_lists if len(set(b)) >= 2]
    items = Counter(i for b in multi for i in b)
    pairs = Counter(p for b in multi for p in itertools.combinations(b, 2))
    return len(multi), items, {p: c for p, c in pairs.items() if c >= min_count}


def _fact(spark, basket_lists):
    rows, products, keys = [], [], {}
    for inv, items in enumerate(basket_lists):
        for code, desc in items:
            if (code, desc) not in keys:
                keys[(code, desc)] = len(keys)
                products.append((keys[(code, desc)], code, desc))
            rows.append((len(rows), str(inv), keys[(code, desc)], False))
    fact = spark.createDataFrame(rows, "sales_key long, invoice string, product_key long, "
                                       "is_return boolean")
    prods = spark.createDataFrame(products, "product_key long, stock_code string, description string")
    return fact, prods


@pytest.mark.parametrize("min_lines", [0, 3])
def test_pairs_equal_brute_force(spark, min_lines):
    import random
    rng = random.Random(7)
    catalogue = [(f"{10000 + i}", f"ITEM {i}") for i in range(25)]
    lists = [[rng.choice(catalogue) for _ in range(rng.randint(1, 8))] for _ in range(300)]
    lists.append(catalogue)  # one large basket holding every item
    fact, prods = _fact(spark, lists)
    n, items, pairs = _brute_force(lists, 3)
    bdf, items_df = ops.id_baskets(fact, prods, min_lines=min_lines), ops.item_dictionary(prods)
    got = ops.pair_counts(bdf, items_df, 3)
    want = [(a[0], a[1], b[0], b[1], c) for (a, b), c in pairs.items()]
    assert_same_rows(rows_of_spark(got), want)
    sup = {(r.stock_code, r.description): r.baskets
           for r in ops.item_support(bdf, items_df).collect()}
    assert sup == dict(items)
    lifted = ops.pair_lift(bdf, items_df, 3)
    for r in lifted.collect():
        assert r.co_occurrence_count <= min(r.support_a, r.support_b) * n + 1e-9
        assert abs(r.lift - r.support_ab / (r.support_a * r.support_b)) < 1e-9 * r.lift
    conf = ops.pair_confidence(lifted)
    for r in conf.collect():
        assert 0 < r.confidence_a_to_b <= 1 and 0 < r.confidence_b_to_a <= 1


def test_lift_hand_case(spark):
    a, b, c = ("1", "A"), ("2", "B"), ("3", "C")
    fact, prods = _fact(spark, [[a, a, b], [a, b], [a, c], [b, c], [a]])
    lifted = ops.pair_lift(ops.id_baskets(fact, prods), ops.item_dictionary(prods), 1)
    row = lifted.filter("product_a = '1 - A' and product_b = '2 - B'").first()
    assert row.co_occurrence_count == 2 and row.support_ab == 0.5
    assert abs(row.lift - 8 / 9) < 1e-12


def test_classification_cases(spark):
    variant, cross = "Variant", "Cross-Category"
    cases = [("100", "RED MUG", "200", "BLUE MUG", variant), ("100", "RED", "200", "BLUE", cross),
             ("84559A", "X", "84559B", "Y", variant), ("DCGSSBOY", "A", "DCGSSGIRL", "B", cross),
             ("10000A", "pink café set", "20000", "Café Large", variant), ("POST", "P", "POSTA", "Q", cross)]
    df = spark.createDataFrame(cases, "stock_code_a string, description_a string, "
                                      "stock_code_b string, description_b string, expected string")
    for row in ops.classify_pairs(df).collect():
        assert row.pair_type == row.expected, row


def test_saved_lists(spark, sf001, scratch_dir):
    out = baskets.market_basket_pairs(spark, sf001, min_count=2, output_dir=scratch_dir)
    n_var = out.filter(F.col("pair_type") == "Variant").count()
    saved = spark.read.option("header", True).csv(f"{scratch_dir}/variant_pairs")
    assert saved.count() == n_var
    lifts = [float(r.lift) for r in saved.collect()]
    assert lifts == sorted(lifts, reverse=True)


@pytest.mark.parametrize("name", ["classify_pairs", "pair_confidence", "variant_pairs",
                                  "cross_category_pairs"])
def test_scored_pairs_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(baskets, name)(spark, sf001), sf001,
                       getattr(baskets, name.upper() + "_SQL"),
                       ordered=name in ("variant_pairs", "cross_category_pairs"))


def test_saved_pairs_match_sql(spark, odd, scratch_dir):
    assert_matches_sql(baskets.market_basket_pairs(spark, odd, output_dir=scratch_dir), odd,
                       baskets.MARKET_BASKET_PAIRS_SQL)
