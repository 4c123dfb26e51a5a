"""Frequent item sets against counting every combination."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from tillroll.operators.bundles import frequent_sets, product_bundles
from tillroll.plans import baskets as plans


def test_sets_equal_brute_force(spark):
    pick = random.Random(2)
    # Few items, so that sets of up to five are frequent; one basket holds all of them.
    baskets = [sorted({min(int(pick.expovariate(0.25)), 11) for _ in range(pick.randint(1, 9))}) for _ in range(300)] + [list(range(12))]
    counted = Counter(part for basket in baskets for size in range(3, len(basket) + 1)
                      for part in itertools.combinations(basket, size))
    df = spark.createDataFrame([(b,) for b in baskets], "common_items array<long>")
    got = {tuple(sorted(r["items"])): r.baskets for r in frequent_sets(df, 12).collect()}
    want = {part: n for part, n in counted.items() if n >= 12}
    assert got == want and max(map(len, want)) >= 4
    assert frequent_sets(df, 1000).count() == 0 and frequent_sets(df.limit(0), 1).count() == 0


def test_support_and_lift_of_a_bundle(spark):
    items = spark.createDataFrame([(1, "B", "cup"), (2, "A", "tray"), (3, "C", "pot"), (4, "D", "lid")],
                                  "item_id long, stock_code string, description string")
    rows = [([1, 2, 3],)] * 2 + [([1, 4],)] * 2
    df = spark.createDataFrame([(r[0], r[0]) for r in rows], "items array<long>, common_items array<long>")
    row, = product_bundles(df, items, min_count=2).collect()
    assert (row.bundle, row.n_items, row.baskets, row.support, row.lift) == ("A - tray | B - cup | C - pot", 3, 2, 0.5, 2.0)
    assert product_bundles(df, items, min_count=2, min_share=0.6).count() == 0
    assert product_bundles(df.limit(0), items).count() == 0


def test_every_part_of_a_bundle_is_listed(spark, sf0001):
    found = {tuple(r.bundle.split(" | ")): r.baskets for r in plans.product_bundles(spark, sf0001, min_count=4).collect()}
    for bundle, count in found.items():
        if len(bundle) > 3:
            assert all(found[part] >= count for part in itertools.combinations(bundle, len(bundle) - 1))
