"""The price that was in force when goods were sold, to find discounts, mistyped prices and the worth of lines without a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_datetime
from tillroll.plans.models import DEDUPE_KEY, STAR_SCHEMA_CTES
from tillroll.plans.warehouse import warehouse_star


def price_in_force_at_sale(clean: DataFrame) -> DataFrame:
    """Each dated sale of a stock code with the code's latest earlier price, and since when that price held.

    A code's price at a minute is the highest positive unit price among its sales
    of that minute; sales never count for their own minute. ``in_force_since`` is
    the first minute of the unbroken run of equal prices. Both are NULL where there
    is no earlier price.

    Sales are first reduced to one row per code and minute. Prices are carried
    forward in one pass over these rows in order of time, so no sale is compared
    with a range of prices, and each sale then finds its minute by an equality join.
    """
    sales = clean.select(*DEDUPE_KEY, "Quantity", "UnitPrice", parse_invoice_datetime("InvoiceDate").alias("minute"))
    sales = sales.where("Quantity > 0 and StockCode is not null and minute is not null")
    minutes = sales.groupBy("StockCode", "minute").agg(F.max(F.when(F.col("UnitPrice") > 0, F.col("UnitPrice"))).alias("price"))
    earlier = Window.partitionBy("StockCode").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("price_in_force", F.last("price", ignorenulls=True).over(earlier))
    changed = F.col("price").isNotNull() & ~F.col("price").eqNullSafe(F.col("price_in_force"))
    minutes = minutes.withColumn("changed", F.when(changed, F.col("minute")))
    minutes = minutes.withColumn("in_force_since", F.last("changed", ignorenulls=True).over(earlier))
    found = sales.join(minutes.select("StockCode", "minute", "price_in_force", "in_force_since"), ["StockCode", "minute"])
    return found.select(*DEDUPE_KEY, "Quantity", "UnitPrice", "price_in_force", "in_force_since")


def query_price_in_force_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_in_force_at_sale(warehouse_star(spark, tables_dir).clean)


# Reference SQL (DuckDB): an as-of join of sales with the starts of minutes that set a price.
PRICE_IN_FORCE_AT_SALE_SQL = STAR_SCHEMA_CTES + """,
sales AS (
  SELECT c.*, f.ts AS minute FROM clean_retail c JOIN date_fields f ON c.InvoiceDate = f.d
  WHERE c.Quantity > 0 AND c.StockCode IS NOT NULL AND f.ts IS NOT NULL),
prices AS (SELECT StockCode, minute, max(UnitPrice) AS price FROM sales WHERE UnitPrice > 0 GROUP BY 1, 2),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY minute)
            - row_number() OVER (PARTITION BY StockCode, price ORDER BY minute) AS island FROM prices),
runs AS (SELECT *, min(minute) OVER (PARTITION BY StockCode, price, island) AS since FROM numbered)
SELECT s.InvoiceNo, s.StockCode, s.InvoiceDate, s.CustomerID, s.Quantity, s.UnitPrice,
       r.price AS price_in_force, r.since AS in_force_since
FROM sales s ASOF LEFT JOIN runs r ON s.StockCode = r.StockCode AND s.minute > r.minute
"""
