"""Dated product texts and the comparison of feed and fact, against SQL and hand cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from tillroll.operators.comparison import multiset_differences
from tillroll.operators.history import dated_texts, product_text_periods
from tillroll.sources.tables import SCHEMAS


def test_a_text_that_returns_gets_a_new_period(spark):
    """Invented feed: day 4 holds two texts equally often, repeated deliveries count once, blanks do not count."""
    texts = [(1, "Mug "), (2, " MUG"), (3, None), (3, "  "), (4, "CUP"), (4, "BOWL"), (4, "BOWL"), (6, "mug")]
    rows = [("1", "a", text, 1, dt.datetime(2023, 1, day), 1.0, None, "X", dt.datetime(2023, 2, 1)) for day, text in texts]
    periods = product_text_periods(spark.createDataFrame(rows, SCHEMAS["staging_transactions"]))
    day = lambda number: dt.date(2023, 1, number)
    assert sorted(map(tuple, periods.collect()), key=lambda row: row[2]) == [
        ("a", "MUG", day(1), day(3)), ("a", "BOWL", day(4), day(5)), ("a", "MUG", day(6), None)]
    fact = spark.createDataFrame([(i, 1 if i < 9 else 2, dt.date(2022, 12, 31) + dt.timedelta(i)) for i in range(10)],
                                 "sales_key long, product_key long, date_key date")
    products = spark.createDataFrame([(1, "a")], "product_key long, stock_code string")
    found = {row.sales_key: row.description for row in dated_texts(fact, products, periods).collect()}
    assert [found[i] for i in range(10)] == [None, "MUG", "MUG", "MUG", "BOWL", "BOWL", "MUG", "MUG", "MUG", None]


def test_planted_differences_are_found(spark):
    left = [(day, who, day * who if who else None) for day in range(20) for who in (None, 1, 2, 3)] * 2
    right = left[:-2] + [(3, 1, 99), (3, None, None), (77, 5, None)]
    right.remove((8, 2, 16))
    schema = "day int, who int, value int"
    found = multiset_differences(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["day", "who"])
    counts = Counter(left), Counter(right)
    want = {(*row, counts[0][row], counts[1][row]) for row in {*left, *right} if counts[0][row] != counts[1][row]}
    assert {tuple(row) for row in found.collect()} == want and len(want) == 6
    same = spark.createDataFrame(left, schema)
    assert multiset_differences(same, same.repartition(5), ["day", "who"]).count() == 0
