"""The three reports read by dashboards: top markets, top products, monthly revenue.

Each report first reduces the fact to one row per dimension key (two-phase
aggregation: partial per partition, final after the shuffle, so a country
holding a third of all lines costs one partial row per partition), then joins
that much smaller table to the dimension and aggregates again. The full fact
never crosses the network for a join, even when a dimension is too large to
broadcast.
Top-ten cuts break ties on the group keys so the same ten come out under any
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.relational import top_k
from tillroll.plans.models import STAR_SCHEMA_CTES
from tillroll.plans.warehouse import warehouse_star

TOP_K = 10


def country_revenue_groups(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and revenue per (country, iso) over the whole fact; NULLs form groups.

    The fact is first reduced to one row per customer key, so only that many
    rows meet the dimension in the join, however large the dimension is.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.count("invoice_id").alias("n"), F.sum("total").alias("revenue")
    )
    joined = per_customer.join(customers, "customer_id", "inner")
    return joined.groupBy("country", "iso").agg(
        F.sum("n").cast("bigint").alias("total_invoices"),
        F.sum("revenue").alias("total_revenue"),
    )


def report_customer_invoices(fact: DataFrame, customers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` countries by revenue, with line counts and the country code.

    ``total_invoices`` counts fact lines, not distinct invoices.
    """
    groups = country_revenue_groups(fact, customers)
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("iso").asc_nulls_last(),
    ]
    return top_k(groups, order, k).select("country", "iso", "total_invoices", "total_revenue")


def product_unit_groups(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product member; the fact is reduced to one row per product key before the join."""
    per_product = fact.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    joined = per_product.join(products, "product_id", "inner")
    return joined.groupBy("product_id", "stock_code", "description").agg(
        F.sum("units").cast("bigint").alias("total_quantity_sold")
    )


def report_product_invoices(fact: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` product members by units sold; ties broken by product_id."""
    order = [F.col("total_quantity_sold").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    return top_k(product_unit_groups(fact, products), order, k)


def report_year_invoices(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct invoices and revenue per calendar month, ordered by year then month.

    Lines whose date did not parse form the (NULL, NULL) month, listed last.
    """
    per_invoice = fact.groupBy("datetime_id", "invoice_id").agg(F.sum("total").alias("revenue"))
    joined = per_invoice.join(dates.select("datetime_id", "year", "month"), "datetime_id", "inner")
    return (
        joined.groupBy("year", "month")
        .agg(
            F.count_distinct("invoice_id").alias("num_invoices"),
            F.sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    )


def query_report_customer_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = warehouse_star(spark, tables_dir)
    return report_customer_invoices(star.fact, star.dim_customer)


def query_report_product_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = warehouse_star(spark, tables_dir)
    return report_product_invoices(star.fact, star.dim_product)


def query_report_year_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = warehouse_star(spark, tables_dir)
    return report_year_invoices(star.fact, star.dim_datetime)


# Reference SQL (DuckDB) for the reports, over the star-schema expressions.
REPORT_CUSTOMER_INVOICES_SQL = STAR_SCHEMA_CTES + """
SELECT c.country, c.iso, count(f.invoice_id) AS total_invoices, sum(f.total) AS total_revenue
FROM fct_invoices f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.country, c.iso
ORDER BY total_revenue DESC, c.country ASC NULLS LAST, c.iso ASC NULLS LAST
LIMIT 10
"""

REPORT_PRODUCT_INVOICES_SQL = STAR_SCHEMA_CTES + """
SELECT p.product_id, p.stock_code, p.description, CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold
FROM fct_invoices f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.stock_code, p.description
ORDER BY total_quantity_sold DESC, p.product_id ASC
LIMIT 10
"""

REPORT_YEAR_INVOICES_SQL = STAR_SCHEMA_CTES + """
SELECT d.year, d.month, count(DISTINCT f.invoice_id) AS num_invoices, sum(f.total) AS total_revenue
FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
GROUP BY d.year, d.month
ORDER BY d.year ASC NULLS LAST, d.month ASC NULLS LAST
"""
