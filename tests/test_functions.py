"""Edge cases of the column functions: keys, price text, date rules, file names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_datetime, weekday_sunday_zero
from tillroll.functions.keys import double_text, surrogate_key


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_key_ignores_hyphen_placement(spark):
    a = one(spark, surrogate_key(F.lit("A-B"), F.lit("C")))
    b = one(spark, surrogate_key(F.lit("A"), F.lit("B-C")))
    assert a == b


def test_key_tells_null_from_empty(spark):
    a = one(spark, surrogate_key(F.lit(None).cast("string"), F.lit("x")))
    b = one(spark, surrogate_key(F.lit(""), F.lit("x")))
    assert a != b


@pytest.mark.parametrize(
    "value,text",
    [(3.0, "3.0"), (0.42, "0.42"), (1e7, "10000000.0"), (12345678.5, "12345678.5"), (0.0001, "0.0001"),
     (1.5e-5, "0.000015"), (-2.5e8, "-250000000.0"), (253.02, "253.02"), (0.0, "0.0")],
)
def test_price_text(spark, value, text):
    assert one(spark, double_text(F.lit(value).cast("double"))) == text


@pytest.mark.parametrize(
    "spelling,expected",
    [
        ("1/1/68 0:00", dt.datetime(2068, 1, 1, 0, 0)),
        ("1/1/69 0:00", dt.datetime(1969, 1, 1, 0, 0)),
        ("3/7/23 9:05", dt.datetime(2023, 3, 7, 9, 5)),
        ("07/03/2023 09:05", dt.datetime(2023, 3, 7, 9, 5)),
        ("12/31/99 23:59", dt.datetime(1999, 12, 31, 23, 59)),
        ("31/02/2021 09:05", None),
        ("30/02/2024 10:15", None),
        ("1/4/2011 10:00", None),
        ("2023-03-07 09:05:00", None),
        ("10/4/2023 12:16", None),
        (None, None),
    ],
)
def test_date_rules(spark, spelling, expected):
    assert one(spark, parse_invoice_datetime(F.lit(spelling).cast("string"))) == expected


def test_strict_dates_raise(spark):
    with pytest.raises(Exception, match="does not parse"):
        spark.range(1).select(parse_invoice_datetime(F.lit("31/02/2021 09:05"), strict=True)).collect()


def test_daylight_saving_gap_is_kept(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        assert one(spark, parse_invoice_datetime(F.lit("28/03/2021 01:30"))) == dt.datetime(2021, 3, 28, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekday_sunday_is_zero(spark):
    assert one(spark, weekday_sunday_zero(F.lit(dt.datetime(2021, 3, 7)).cast("timestamp_ntz"))) == 0
    assert one(spark, weekday_sunday_zero(F.lit(dt.datetime(2021, 3, 13)).cast("timestamp_ntz"))) == 6
