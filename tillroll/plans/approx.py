"""Approximate summaries for dashboards over very large facts.

* Distinct counts use HyperLogLog sketches of 2**14 registers, merged across
  partitions in one pass: a relative standard error under 1%. A sketch lists its
  values until there are many, so small counts (where a dashboard reader notices
  an off-by-one) come out exact.
  The fact is counted per pair of keys first, so joins meet invoices, not lines.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group);
  with the default accuracy the rank error is at most 1/10000 of the group's
  lines and every answer is a value present in the group.
* Heavy hitters (stock codes carrying at least 1% of units) are computed with
  an exact two-phase aggregation: the number of stock codes is bounded by the
  catalogue, and partial aggregation ships one row per code per partition, so
  an exact answer costs less than a sketch would save.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.models import STAR_SCHEMA_CTES, Star
from tillroll.plans.warehouse import warehouse_star

SKETCH_BITS = 14
QUANTILE_ACCURACY = 10000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct(df: DataFrame, groups: Sequence[str], value: str, out: str) -> DataFrame:
    """Per group: an estimate of distinct non-NULL ``value``s, and the exact sum of ``n`` as ``lines``."""
    sketch = F.hll_sketch_agg(value, F.lit(SKETCH_BITS))
    return df.groupBy(*groups).agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias(out), F.sum("n").cast("bigint").alias("lines")
    )


def approx_distinct_customers_by_month(star: Star) -> DataFrame:
    """Estimated distinct customers and exact lines per (year, month) of the fact (NULL month included)."""
    counted = star.fact.groupBy("datetime_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(star.dim_datetime.select("datetime_id", "year", "month"), "datetime_id")
    return approx_distinct(joined, ["year", "month"], "customer_id", "customers")


def approx_distinct_invoices_by_country(star: Star) -> DataFrame:
    """Estimated distinct invoices and exact lines per (country, iso) group."""
    counted = star.fact.groupBy("customer_id", "invoice_id").agg(F.count(F.lit(1)).alias("n"))
    return approx_distinct(counted.join(star.dim_customer, "customer_id"), ["country", "iso"], "invoice_id", "invoices")


def approx_unit_price_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile unit price of sold lines per country."""
    sold = clean.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    q = F.percentile_approx("UnitPrice", [0.5, 0.9, 0.99], accuracy)
    return (
        sold.groupBy(F.col("Country").alias("country"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "country",
            F.col("lines").cast("bigint"),
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def top_stock_codes(star: Star, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Stock codes carrying at least ``min_share`` of all units sold, with units and share."""
    units = (
        star.fact.join(star.dim_product.select("product_id", "stock_code"), "product_id")
        .groupBy("stock_code")
        .agg(F.sum("quantity").alias("units"))
    )
    # one number: total units over the (catalogue-sized) per-code table
    total = units.agg(F.sum("units")).first()[0] or 0
    if total == 0:
        return units.where(F.lit(False)).select("stock_code", F.col("units").cast("bigint"), F.lit(0.0).alias("share"))
    return units.where(F.col("units") >= F.lit(min_share * total)).select(
        "stock_code", F.col("units").cast("bigint").alias("units"), (F.col("units") / F.lit(float(total))).alias("share")
    )


def query_approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(warehouse_star(spark, tables_dir))


def query_approx_distinct_invoices_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_invoices_by_country(warehouse_star(spark, tables_dir))


def query_approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unit_price_quantiles(warehouse_star(spark, tables_dir).clean)


def query_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_stock_codes(warehouse_star(spark, tables_dir))


# Reference SQL (DuckDB): the exact answer, which the heavy-hitter query returns.
APPROX_TOP_PRODUCTS_SQL = STAR_SCHEMA_CTES + """,
u AS (
  SELECT p.stock_code, sum(f.quantity) AS units
  FROM fct_invoices f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.stock_code)
SELECT stock_code, CAST(units AS BIGINT) AS units, units / (SELECT sum(units) FROM u) AS share
FROM u WHERE units >= 0.01 * (SELECT sum(units) FROM u)
"""
