"""Customers shared by periods: exact for few customers, within the stated error for many."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from helpers import assert_same_rows, tables_dir
from tillroll.plans.shared_customers import CUSTOMERS_SHARED_BY_MONTHS_SQL, query_customers_shared_by_months, shared_between


def test_months_equal_exact_counts(spark):
    folder = tables_dir("sf0.001")
    assert_same_rows(query_customers_shared_by_months(spark, folder), CUSTOMERS_SHARED_BY_MONTHS_SQL, folder)


def test_any_two_periods(spark):
    # made-up purchases: customer c buys on days c % 50 to c % 50 + 9 of the year
    start = date(2024, 1, 1)
    bought = spark.range(100_000).select(F.col("id").cast("string").alias("c"), F.explode(F.sequence(F.col("id") % 50, F.col("id") % 50 + 9)).alias("d"))
    daily = bought.groupBy(F.date_add(F.lit(start), F.col("d").cast("int")).alias("day")).agg(F.theta_sketch_agg("c", 14).alias("customers"))

    def days(first, last):
        return start + timedelta(first), start + timedelta(last)

    def buyers(first, last):
        return {c for c in range(50) if c <= last and c + 9 >= first}

    for a, b in [((0, 20), (21, 50)), ((5, 5), (0, 58)), ((0, 30), (20, 40)), ((0, 3), (40, 45)), ((0, 3), (300, 301))]:
        either, both = shared_between(daily, days(*a), days(*b)).first()
        want = 2000 * len(buyers(*a) | buyers(*b)), 2000 * len(buyers(*a) & buyers(*b))
        assert abs(either - want[0]) <= 0.05 * want[0] and abs(both - want[1]) <= 0.05 * want[0]
