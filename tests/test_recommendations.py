"""Recommended products against SQL over whole tables and against a direct search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import assert_matches_sql
from tillroll.operators.recommendations import candidate_scores, recommend_products
from tillroll.plans.baskets import _recommendations_sql, product_recommendations


@pytest.mark.parametrize("n, min_count", [(10, 10), (3, 2)])
def test_matches_sql(spark, sf0001, odd, n, min_count):
    for folder in (sf0001, odd):
        assert_matches_sql(product_recommendations(spark, folder, n, min_count), folder, _recommendations_sql(n, min_count))


def test_equals_brute_force(spark):
    """Invented sales of 18 products under 12 codes, with popular ones, returns and anonymous lines."""
    pick = random.Random(8)
    products = [(key, f"{key % 12:02}", f"text {key}") for key in range(18)]
    label = {key: (code, text) for key, code, text in products}
    rows = [(invoice % 97 or None, key, str(invoice) if invoice % 9 else None, pick.random() < .03)
            for invoice in range(400) for key in {min(pick.randrange(18), pick.randrange(18)) for _ in range(pick.randint(1, 5))}]
    fact = spark.createDataFrame(rows, "customer_key long, product_key long, invoice string, is_return boolean")
    baskets, bought = {}, {}
    for customer, key, invoice, returned in rows:
        if not returned and invoice:
            baskets.setdefault(invoice, set()).add(label[key])
        if not returned and customer:
            bought.setdefault(customer, set()).add(label[key])
    multi = [basket for basket in baskets.values() if len(basket) > 1]
    single = Counter(item for basket in multi for item in basket)
    pairs = Counter(pair for basket in multi for pair in combinations(sorted(basket), 2))
    want = []
    for customer, items in bought.items():
        scores: dict[tuple, float] = {}
        for pair, count in pairs.items():
            for item, other in (pair, pair[::-1]):
                if count >= 3 and item in items and other[0] not in {code for code, _ in items}:
                    scores[other] = max(scores.get(other, 0), count / single[item])
        best = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:4]
        want += [(customer, place + 1, *other, score) for place, (other, score) in enumerate(best)]
    catalogue = spark.createDataFrame(products, "product_key long, stock_code string, description string")
    assert sorted(map(tuple, recommend_products(fact, catalogue, 4, 3).collect())) == sorted(want)
    assert len(want) > 40


def test_long_partner_lists_are_not_read_to_the_end(spark):
    """Invented customers with 60 items each, whose 200 partners have falling confidence."""
    customers = spark.range(5).selectExpr("id AS customer_key", "sequence(0L, 59L) AS item_id", "sequence(0L, 59L) AS had")
    partners = spark.range(60).selectExpr("id AS item_id", "explode(sequence(1, 200)) AS rank").selectExpr(
        "item_id", "100 + (item_id * 7 + rank) % 400 AS partner", "1D / (rank + item_id) AS confidence", "rank")
    rows = candidate_scores(customers, partners, 10).collect()
    for customer in range(5):
        scores = sorted((r.score for r in rows if r.customer_key == customer), reverse=True)
        assert scores[0] == 1 and 10 <= len(scores) < 60


def test_no_sales(spark, sf0001):
    fact, products = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("fact_sales", "dim_product"))
    assert recommend_products(fact.limit(0), products).count() == 0
