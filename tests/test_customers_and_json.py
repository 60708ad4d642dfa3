"""Customer scores, returns and price histories, and delivered JSON files."""

import json
from collections import defaultdict

import pyarrow as pa
from helpers import assert_same_rows, tables_dir
from tillroll.plans import customers
from tillroll.plans.warehouse import warehouse_star


def test_price_history_and_scores_match_sql(spark):
    folder = tables_dir("sf0.001")
    history = customers.query_stock_code_price_history(spark, folder)
    assert_same_rows(history, customers.STOCK_CODE_PRICE_HISTORY_SQL, folder)
    assert history.agg({"members": "sum"}).first()[0] == warehouse_star(spark, folder).dim_product.count()
    assert_same_rows(customers.query_customer_rfm_scores(spark, folder), customers.CUSTOMER_RFM_SCORES_SQL, folder)


def test_returns_take_the_latest_earlier_sales(spark):
    folder = tables_dir("sf0.001")
    star = warehouse_star(spark, folder)
    found = customers.query_match_returns_to_sales(spark, folder).collect()
    minute = {r.datetime_id: r.datetime for r in star.dim_datetime.collect() if r.datetime}
    returned, left = {}, defaultdict(dict)
    for r in star.clean.collect():
        if r.CustomerID is None or r.StockCode is None or r.InvoiceDate not in minute:
            continue
        key = (r.CustomerID, r.StockCode)
        if r.Quantity and r.Quantity < 0 and (r.InvoiceNo or "").startswith("C"):
            returned[(minute[r.InvoiceDate], r.InvoiceNo, r.InvoiceDate, *key)] = -r.Quantity
        elif r.Quantity and r.Quantity > 0 and r.UnitPrice and r.UnitPrice > 0:
            left[key][(minute[r.InvoiceDate], r.InvoiceNo is not None, r.InvoiceNo or "", r.InvoiceDate)] = r.Quantity
    expected = set()
    for (when, invoice, date, *key), units in sorted(returned.items()):
        for sale in sorted(left[tuple(key)], reverse=True):
            taken = min(units, left[tuple(key)][sale])
            if sale[0] <= when and taken:
                left[tuple(key)][sale] -= taken
                units -= taken
                expected.add((*key, invoice, date, sale[2] or None, sale[3], taken))
        if units:
            expected.add((*key, invoice, date, None, None, units))
    assert {tuple(r)[:7] for r in found} == expected and len(found) == len(expected) > 0


def test_returns_find_sales_of_earlier_batches():
    # made-up sales and a return of one customer and code, cut into batches of one row
    names = ["CustomerID", "StockCode", "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice"]
    moves = [(1, "K1", "10", "d1", 3, 2.0), (1, "K1", None, "d2", 1, 5.0), (1, "K1", "C1", "d3", -6, 2.0), (1, "K2", "C2", "d3", -1, 2.0)]
    batches = pa.Table.from_pylist([dict(zip(names, m, strict=True)) for m in moves]).to_batches(max_chunksize=1)
    found = [tuple(r.values()) for b in customers.take_latest_sales(iter(batches)) for r in b.to_pylist()]
    assert found == [
        (1, "K1", "C1", "d3", None, "d2", 1, 5.0),
        (1, "K1", "C1", "d3", "10", "d1", 3, 6.0),
        (1, "K1", "C1", "d3", None, None, 2, None),
        (1, "K2", "C2", "d3", None, None, 1, None),
    ]
