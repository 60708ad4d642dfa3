"""Demand forecasts and invoices entered twice, against DuckDB and on small made-up sales."""

import os

import pytest

from helpers import assert_same_rows, tables_dir
from tillroll.plans import double_entries, forecast

COLS = "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, UnitPrice double, CustomerID bigint, Country string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (forecast.query_monthly_demand_forecast, forecast.MONTHLY_DEMAND_FORECAST_SQL),
        (double_entries.query_invoices_entered_twice, double_entries.INVOICES_ENTERED_TWICE_SQL),
    ],
    ids=["forecast", "double_entries"],
)
def test_same_rows_as_reference_sql(spark, query, sql, scale):
    if not os.path.isdir(tables_dir(scale)):
        pytest.skip("no such tables")
    assert_same_rows(query(spark, tables_dir(scale)), sql, tables_dir(scale))


def test_months_without_sales_and_new_codes(spark):
    units = spark.createDataFrame([("A", 10, 8), ("A", 12, 4), ("A", 13, 7), ("B", 13, 5), ("C", 12, 3)], "stock_code string, month int, units long")
    found = {r.stock_code: tuple(r)[1:] for r in forecast.monthly_demand_forecast(units).collect()}
    # made-up sales of 8, 0 and 4 units: a factor of 0.5 leaves errors of 64 and 0
    assert found == {"A": (3, 4.0, 7), "C": (1, 3.0, 0)}


def test_invoices_entered_again_in_any_order(spark):
    # made-up invoices (number, day, lines) of one customer
    invoices = [("1", 1, "ABB"), ("2", 3, "BAB"), ("3", 9, "BBA"), ("4", 17, "ABB"), ("5", 3, "AB"), ("6", 3, "aBB")]
    rows = []
    for number, day, codes in invoices:
        rows += [(number, code, None, 2, f"1/{day}/24 9:0{i}", 1.5, 7, None) for i, code in enumerate(codes)]
    found = double_entries.invoices_entered_twice(spark.createDataFrame(rows, COLS)).collect()
    assert sorted(tuple(r) for r in found) == [("2", 7, "1", 3, 9.0), ("3", 7, "2", 3, 9.0)]
