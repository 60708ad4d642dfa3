"""Prices in force, against DuckDB and on a small made-up history."""

import os

import pytest

from helpers import assert_same_rows, tables_dir
from tillroll.plans.prices import PRICE_IN_FORCE_AT_SALE_SQL, price_in_force_at_sale, query_price_in_force_at_sale

COLS = "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, UnitPrice double, CustomerID bigint, Country string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_same_rows_as_an_as_of_join(spark, scale):
    if not os.path.isdir(tables_dir(scale)):
        pytest.skip("no such tables")
    assert_same_rows(query_price_in_force_at_sale(spark, tables_dir(scale)), PRICE_IN_FORCE_AT_SALE_SQL, tables_dir(scale))


def test_prices_that_return_and_lines_without_a_price(spark):
    # made-up sales of one code, a minute apart; two share minute 3
    prices = [(1, 2.0), (2, 2.0), (3, 3.0), (3, 1.0), (4, None), (5, 2.0), (6, 0.0)]
    rows = [(str(i), "K1", None, 1, f"1/1/24 9:{m:02}", p, None, None) for i, (m, p) in enumerate(prices)]
    found = {int(r.InvoiceNo): (r.price_in_force, r.in_force_since and r.in_force_since.minute) for r in price_in_force_at_sale(spark.createDataFrame(rows, COLS)).collect()}
    assert found == {0: (None, None), 1: (2.0, 1), 2: (2.0, 1), 3: (2.0, 1), 4: (3.0, 3), 5: (3.0, 3), 6: (2.0, 5)}
