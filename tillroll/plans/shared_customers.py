"""Customers who bought in both of two periods, estimated from stored summaries of each day.

A day's summary is a theta sketch of its customers. Sketches of days add up to
those of months or any other period, and two of them tell how many customers the
periods share, without reading the invoice lines again. A sketch holds up to
2**14 hashes: below that many customers results are exact, above it they are off
by about 1 % of the customers of both periods together.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.models import STAR_SCHEMA_CTES, Star
from tillroll.plans.warehouse import warehouse_star
from tillroll.session import run_folder
from tillroll.sources.tables import write_table

SKETCH_BITS = 14


def daily_customers(star: Star) -> DataFrame:
    """day and a sketch of the customers who bought on it, from all dated lines of the fact."""
    days = star.dim_datetime.where("datetime is not null").select("datetime_id", F.to_date("datetime").alias("day"))
    return star.fact.join(days, "datetime_id").groupBy("day").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def _counts(first: str, second: str) -> list[Column]:
    either = F.theta_sketch_estimate(F.theta_union(first, second, SKETCH_BITS))
    both = F.theta_sketch_estimate(F.theta_intersection(first, second))
    return [either.cast("long").alias("customers_either"), both.cast("long").alias("customers_both")]


def shared_between(daily: DataFrame, first: tuple[date, date], second: tuple[date, date]) -> DataFrame:
    """One row: customers_either and customers_both of two periods, each given by its first and last day. They may overlap."""
    def within(period: tuple[date, date]) -> Column:
        return F.theta_union_agg(F.when(F.col("day").between(*map(F.lit, period)), F.col("customers")), SKETCH_BITS)

    return daily.agg(within(first).alias("first"), within(second).alias("second")).select(*_counts("first", "second"))


def customers_shared_by_months(daily: DataFrame) -> DataFrame:
    """customers_either and customers_both for every two months with sales, the earlier one first."""
    months = daily.groupBy(F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers"))
    # each month is listed with all months, which are few; the sketches then join by month
    names = daily.agg(F.collect_set(F.trunc("day", "month")).alias("months")).select(F.explode("months").alias("first"), "months")
    pairs = names.select("first", F.explode("months").alias("second")).where("first < second")
    pairs = pairs.join(months.withColumnsRenamed({"month": "first", "customers": "a"}), "first")
    pairs = pairs.join(months.withColumnsRenamed({"month": "second", "customers": "b"}), "second")
    parts = [part(c).cast("long").alias(f"{c}_{name}") for c in ("first", "second") for name, part in (("year", F.year), ("month", F.month))]
    return pairs.select(*parts, *_counts("a", "b"))


def query_customers_shared_by_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = write_table(daily_customers(warehouse_star(spark, tables_dir)), f"{run_folder(spark, 'shared-customers')}/daily")
    return customers_shared_by_months(daily)


# Reference SQL (DuckDB): exact counts.
CUSTOMERS_SHARED_BY_MONTHS_SQL = STAR_SCHEMA_CTES + """,
buyers AS (
  SELECT DISTINCT date_trunc('month', d.datetime) AS month, f.customer_id
  FROM fct_invoices f JOIN dim_datetime d USING (datetime_id) WHERE d.datetime IS NOT NULL),
months AS (SELECT month, count(*) AS n FROM buyers GROUP BY 1),
shared AS (SELECT a.month AS first, b.month AS second, count(*) AS n FROM buyers a JOIN buyers b USING (customer_id) GROUP BY 1, 2)
SELECT CAST(year(a.month) AS BIGINT) AS first_year, CAST(month(a.month) AS BIGINT) AS first_month,
       CAST(year(b.month) AS BIGINT) AS second_year, CAST(month(b.month) AS BIGINT) AS second_month,
       a.n + b.n - coalesce(s.n, 0) AS customers_either, coalesce(s.n, 0) AS customers_both
FROM months a JOIN months b ON a.month < b.month LEFT JOIN shared s ON s.first = a.month AND s.second = b.month
"""
