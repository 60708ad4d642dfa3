"""A hand-written set of thirteen invoice lines with the result of every model worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.keys import customer_key
from tillroll.operators.quality import QualityGateError
from tillroll.plans import pipeline
from tillroll.plans.models import build_star
from tillroll.plans.reports import report_customer_invoices, report_product_invoices, report_year_invoices

RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
    "UnitPrice double, CustomerID bigint, Country string"
)
# Invented lines: repeats, a key conflict, a cancellation, a guest line, a zero price,
# an unhandled date length, a NULL date and a NULL stock code.
LINES = [
    ("1001", "A1", "BLUE MUG", 4, "3/7/21 9:05", 2.5, 7, "France"),
    ("1001", "A1", "BLUE MUG", 4, "3/7/21 9:05", 2.5, 7, "France"),
    ("1001", "A1", "BLUE MUG", 9, "3/7/21 9:05", 2.5, 7, "France"),
    ("1001", "B2", "TEA TOWEL", 2, "3/7/21 9:05", 4.0, 7, "France"),
    ("1002", "A1", "BLUE MUG", 6, "03/07/2021 14:30", 3.0, 8, "Germany"),
    ("1003", "B2", "TEA TOWEL", 1, "12/31/99 23:59", 4.0, 7, "EIRE"),
    ("C1004", "A1", "BLUE MUG", -4, "3/8/21 10:00", 2.5, 7, "France"),
    ("1005", "B2", "TEA TOWEL", 3, "3/9/21 11:00", 4.0, None, "France"),
    ("1005", "B2", "TEA TOWEL", 5, "3/9/21 11:00", 4.0, None, "France"),
    ("1006", "C3", "SAMPLE", 1, "3/9/21 11:00", 0.0, 8, "Germany"),
    ("1007", "D4", None, 5, "3/10/2021 10:15", 1.5, 9, "Namibia"),
    ("1008", "A1", "BLUE MUG", 1, None, 2.5, 7, "France"),
    ("1009", None, "POSTAGE", 1, "3/7/21 9:05", 5.0, 7, "France"),
]
COUNTRY_SCHEMA = "id int, iso string, name string, nicename string, iso3 string, numcode int, phonecode int"
# Invented lookup rows, each seeded twice.
COUNTRIES = [
    (1, "FR", "FRANCE", "France", "FRA", 250, 33),
    (2, "DE", "GERMANY", "Germany", "DEU", 276, 49),
    (3, "NA", "NAMIBIA", "Namibia", "NAM", 516, 264),
] * 2


@pytest.fixture(scope="module")
def star(spark):
    raw = spark.createDataFrame(LINES, RAW_SCHEMA)
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    return raw, countries, build_star(raw, countries)


def test_clean_views(star):
    _, _, s = star
    assert s.clean.count() == 10
    assert s.countries.count() == 3
    kept = {(r.InvoiceNo, r.StockCode, r.Quantity) for r in s.clean.collect()}
    assert ("1001", "A1", 4) in kept and ("1001", "A1", 9) not in kept
    assert ("1005", "B2", 3) in kept and ("1005", "B2", 5) not in kept


def test_dim_customer(star):
    _, _, s = star
    rows = s.dim_customer.collect()
    assert len(rows) == 4
    by_country = {r.country: r.iso for r in rows}
    assert by_country["EIRE"] is None and by_country["Namibia"] == "NA"
    keys = {r.customer_id for r in rows}
    assert "5544b6bff812b783446661aa4b629109" in keys
    spark = s.clean.sparkSession
    key = spark.range(1).select(customer_key(F.lit(7).cast("bigint"), F.lit("France"))).first()[0]
    assert key == "5544b6bff812b783446661aa4b629109"


def test_dim_product(star):
    _, _, s = star
    got = sorted((r.stock_code, r.price) for r in s.dim_product.collect())
    assert got == [("A1", 2.5), ("A1", 3.0), ("B2", 4.0), ("D4", 1.5)]


def test_dim_datetime(star):
    _, _, s = star
    rows = {r.datetime_id: r for r in s.dim_datetime.collect()}
    assert len(rows) == 6
    assert rows["3/7/21 9:05"].datetime == dt.datetime(2021, 3, 7, 9, 5) and rows["3/7/21 9:05"].weekday == 0
    assert rows["03/07/2021 14:30"].datetime == dt.datetime(2021, 7, 3, 14, 30)
    assert rows["03/07/2021 14:30"].weekday == 6
    assert rows["12/31/99 23:59"].year == 1999
    late = rows["3/10/2021 10:15"]
    assert late.datetime is None and late.year is None and late.weekday is None


def test_fact(star):
    _, _, s = star
    got = sorted((r.invoice_id, r.total) for r in s.fact.collect())
    assert got == [("1001", 8.0), ("1001", 10.0), ("1002", 18.0), ("1003", 4.0), ("1007", 7.5)]


def test_reports(star):
    _, _, s = star
    customers = {tuple(r) for r in report_customer_invoices(s.fact, s.dim_customer).collect()}
    assert customers == {
        ("France", "FR", 2, 18.0),
        ("Germany", "DE", 1, 18.0),
        ("Namibia", "NA", 1, 7.5),
        ("EIRE", None, 1, 4.0),
    }
    products = {(r.stock_code, r.total_quantity_sold) for r in report_product_invoices(s.fact, s.dim_product).collect()}
    assert products == {("A1", 6), ("D4", 5), ("A1", 4), ("B2", 3)}
    months = [tuple(r) for r in report_year_invoices(s.fact, s.dim_datetime).collect()]
    assert months == [(1999, 12, 1, 4.0), (2021, 3, 1, 18.0), (2021, 7, 1, 18.0), (None, None, 1, 7.5)]


def test_all_twenty_checks_pass(spark, star, tmp_path):
    raw, countries, _ = star
    results = pipeline.build_warehouse(raw, countries, str(tmp_path / "wh"))
    assert [r.check_no for r in results] == list(range(1, 21))
    assert all(r.outcome == "pass" for r in results)
    # a rerun replaces every table with the same content
    again = pipeline.build_warehouse(raw, countries, str(tmp_path / "wh"))
    assert [(r.check_no, r.observed) for r in again] == [(r.check_no, r.observed) for r in results]
    assert spark.read.parquet(str(tmp_path / "wh" / "fct_invoices")).count() == 5


def test_null_country_top_seller_stops_the_job(spark, tmp_path):
    # invented: a big sale by a known customer whose country text is missing
    lines = LINES + [("1010", "A1", "BLUE MUG", 100, "3/7/21 9:05", 2.5, 11, None)]
    raw = spark.createDataFrame(lines, RAW_SCHEMA)
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    with pytest.raises(QualityGateError) as err:
        pipeline.build_warehouse(raw, countries, str(tmp_path / "wh"))
    bad = [r for r in err.value.results if r.outcome != "pass"]
    assert [r.check_no for r in bad] == [16]
    assert all(r.outcome == "pass" for r in err.value.results if r.check_no <= 15)
