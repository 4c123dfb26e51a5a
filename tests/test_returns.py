"""Returns are tied to the latest sale that covers them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.helpers import assert_matches_sql
from tillroll.operators.returns import match_returns
from tillroll.plans.returns import MATCH_RETURNS_TO_SALES_SQL, match_returns_to_sales

FACT = "sales_key long, customer_key long, product_key long, date_key date, quantity int, is_return boolean"


def day(number: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=number)


def test_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(match_returns_to_sales(spark, folder), folder, MATCH_RETURNS_TO_SALES_SQL)


def test_equals_brute_force(spark):
    pick = random.Random(4)
    # Few customers, products and days, so that ties and repeated sales are common. Product 2 is product 1 under a new key.
    codes = {0: "a", 1: "b", 2: "b", 3: "c"}
    rows = []
    for key in range(1500):
        returned = pick.random() < .4
        rows.append((key, pick.choice([None, 1, 2, 3]), pick.choice([0, 1, 2, 3, 9]), day(pick.randrange(25)),
                     -pick.randint(1, 12) if returned else pick.randint(1, 12), returned))
    products = spark.createDataFrame(list(codes.items()), "product_key long, stock_code string")
    got = {r.return_key: tuple(r)[1:] for r in match_returns(spark.createDataFrame(rows, FACT), products).collect()}
    want = {}
    for key, customer, product, when, quantity, returned in rows:
        if returned:
            fitting = [(-s[3].toordinal(), s[0], s[3]) for s in rows
                       if not s[5] and None is not customer == s[1] and codes.get(product) == codes.get(s[2], "-")
                       and s[3] <= when and s[4] >= -quantity]
            _, sale, sold = min(fitting, default=(None, None, None))
            want[key] = (-quantity, sale, sold, sold and (when - sold).days)
    assert got == want


@pytest.mark.parametrize("rows, sale", [
    ([(1, 5, 0, day(1), 9, False), (2, 5, 0, day(3), 2, False)], 1),
    ([(1, 5, 0, day(9), 9, False)], None), ([(1, 6, 0, day(1), 9, False)], None),
    ([(7, 5, 0, day(4), 4, False), (3, 5, 0, day(4), 4, False)], 3)])
def test_hand_cases(spark, rows, sale):
    """Four units come back on day 4: too small, later and foreign sales do not count."""
    fact = spark.createDataFrame([*rows, (99, 5, 0, day(4), -4, True)], FACT)
    products = spark.createDataFrame([(0, "a")], "product_key long, stock_code string")
    (row,) = match_returns(fact, products).collect()
    assert (row.return_key, row.sale_key) == (99, sale)
