"""Customers and prices over time: scores, returns matched to sales, price histories."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_datetime
from tillroll.operators.relational import global_rank
from tillroll.plans.audits import quarantine_reason
from tillroll.plans.models import STAR_SCHEMA_CTES, Star
from tillroll.plans.warehouse import warehouse_star
from tillroll.session import run_folder


def stock_code_price_history(star: Star) -> DataFrame:
    """Each stock code's unit prices in the order they first appeared, with the product members each accounts for.

    A price first appears in the month of its earliest readable invoice date;
    prices without one come last, and ties go by lower price.
    """
    priced = star.clean.where(F.col("StockCode").isNotNull() & (F.col("UnitPrice") > 0))
    spellings = priced.select("StockCode", "UnitPrice", "InvoiceDate").distinct()
    dates = star.dim_datetime.select(F.col("datetime_id").alias("InvoiceDate"), "datetime")
    first = spellings.join(dates, "InvoiceDate", "left").groupBy(
        F.col("StockCode").alias("stock_code"), F.col("UnitPrice").alias("price")
    )
    months = first.agg(F.date_trunc("month", F.min("datetime")).alias("month_start"))
    members = star.dim_product.groupBy("stock_code", "price").agg(F.count(F.lit(1)).alias("members"))
    order = Window.partitionBy("stock_code").orderBy(F.col("month_start").asc_nulls_last(), "price")
    return months.join(members, ["stock_code", "price"]).select(
        "stock_code",
        "price",
        F.row_number().over(order).cast("bigint").alias("position"),
        F.year("month_start").cast("bigint").alias("year"),
        F.month("month_start").cast("bigint").alias("month"),
        "members",
    )


def customer_totals(star: Star) -> DataFrame:
    """Last day, number of invoices and exact revenue of every customer.

    Lines are summed up per invoice before they meet the dates, so the join moves and sorts invoices only.
    """
    dates = star.dim_datetime.where(F.col("datetime").isNotNull()).select(
        F.col("datetime_id").alias("InvoiceDate"), F.to_date("datetime").alias("day")
    )
    exact = (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(38,10)")
    invoices = star.clean.where(quarantine_reason().isNull()).groupBy("CustomerID", "InvoiceNo", "InvoiceDate")
    return invoices.agg(F.sum(exact).alias("exact")).join(dates, "InvoiceDate").groupBy("CustomerID").agg(
        F.max("day").alias("last_day"), F.count_distinct("InvoiceNo").alias("invoices"), F.sum("exact").alias("exact")
    )


def customer_rfm_scores(star: Star, folder: str) -> DataFrame:
    """Recency, frequency and revenue of every customer, each with a score from 1 (worst) to 5 (best).

    A score is 1 + floor(5 * w / n) for n customers of whom w do strictly
    worse, so equal customers share a score. Lines count if they are sales with
    a readable date; returns are not netted. Revenue is summed exactly and
    compared in cents. Ranks are taken over ranges of values, never in one task.
    """
    customers = customer_totals(star)
    customers.write.mode("overwrite").parquet(f"{folder}/customers")
    customers = star.clean.sparkSession.read.schema(customers.schema).parquet(f"{folder}/customers")
    n, latest = customers.agg(F.count(F.lit(1)), F.max("last_day")).first()
    scored = customers.select(
        "CustomerID",
        F.date_diff(F.lit(latest).cast("date"), "last_day").cast("bigint").alias("recency_days"),
        "invoices",
        F.col("exact").cast("double").alias("revenue"),
        F.round("exact", 2).alias("cents"),
    )
    measures = (("r_score", "recency_days", True), ("f_score", "invoices", False), ("m_score", "cents", False))
    for score, value, most_is_worst in measures:
        scored = global_rank(scored, value, f"{folder}/{score}", rank_col="place", descending=most_is_worst)
        scored = scored.withColumn(score, (1 + F.floor(5 * (F.col("place") - 1) / F.lit(max(n, 1)))).cast("int")).drop("place")
    return scored.drop("cents")


RETURN_MATCHES = """CustomerID bigint, StockCode string, return_invoice string, return_date string,
 sale_invoice string, sale_date string, units bigint, value double"""
MATCH_FIELDS = pa.schema(
    [("CustomerID", pa.int64()), ("StockCode", pa.string()), ("return_invoice", pa.string()), ("return_date", pa.string())]
    + [("sale_invoice", pa.string()), ("sale_date", pa.string()), ("units", pa.int64()), ("value", pa.float64())]
)


def match_returns_to_sales(star: Star) -> DataFrame:
    """The sales that each customer's returned units came from: the latest ones not yet returned.

    Earlier returns are served first. Each takes units from sales of the same
    customer and stock code that are no later than itself, latest first. Units
    that find no sale form a row without one.
    """
    lines = star.clean.where(F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull())
    returned = (F.col("Quantity") < 0) & F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    sold = (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
    keys = ["CustomerID", "StockCode"]
    moves = lines.where(returned | sold).join(lines.where(returned).select(*keys).distinct(), keys, "left_semi")
    moves = moves.select(*keys, "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice", parse_invoice_datetime("InvoiceDate").alias("minute"))
    # At the same minute sales come before returns.
    order = [*keys, "minute", F.col("Quantity") < 0, "InvoiceNo", "InvoiceDate"]
    moves = moves.where("minute is not null").repartition(*keys).sortWithinPartitions(*order)
    return moves.drop("minute").mapInArrow(take_latest_sales, RETURN_MATCHES)


def take_latest_sales(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matches of sales and returns that come customer by customer, code by code and in order of time.

    Sales wait on a stack, latest on top. Only those of one customer and code are held at a time.
    """
    key, waiting = None, []
    for batch in batches:
        found = []
        for customer, code, invoice, date, quantity, price in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (customer, code) != key:
                key, waiting = (customer, code), []
            if quantity > 0:
                waiting.append([quantity, price, invoice, date])
                continue
            left = -quantity
            while left and waiting:
                sale = waiting[-1]
                units = min(left, sale[0])
                found.append((customer, code, invoice, date, sale[2], sale[3], units, units * sale[1]))
                left, sale[0] = left - units, sale[0] - units
                if not sale[0]:
                    waiting.pop()
            if left:
                found.append((customer, code, invoice, date, None, None, left, None))
        columns = zip(*found, strict=True) if found else [()] * len(MATCH_FIELDS)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MATCH_FIELDS, strict=True)], schema=MATCH_FIELDS)


def query_stock_code_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_code_price_history(warehouse_star(spark, tables_dir))


def query_customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rfm_scores(warehouse_star(spark, tables_dir), run_folder(spark, "rfm"))


def query_match_returns_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_returns_to_sales(warehouse_star(spark, tables_dir))


# Reference SQL (DuckDB).
STOCK_CODE_PRICE_HISTORY_SQL = STAR_SCHEMA_CTES + """,
months AS (
  SELECT c.StockCode AS stock_code, c.UnitPrice AS price, date_trunc('month', min(d.datetime)) AS first_month
  FROM clean_retail c LEFT JOIN dim_datetime d ON c.InvoiceDate = d.datetime_id
  WHERE c.StockCode IS NOT NULL AND c.UnitPrice > 0 GROUP BY 1, 2),
members AS (SELECT stock_code, price, count(*) AS members FROM dim_product GROUP BY 1, 2)
SELECT stock_code, price, row_number() OVER (PARTITION BY stock_code ORDER BY first_month NULLS LAST, price) AS position,
       CAST(year(first_month) AS BIGINT) AS year, CAST(month(first_month) AS BIGINT) AS month, members
FROM months JOIN members USING (stock_code, price)
"""

CUSTOMER_RFM_SCORES_SQL = STAR_SCHEMA_CTES + """,
c AS (
  SELECT l.CustomerID, max(CAST(d.datetime AS DATE)) AS last_day, count(DISTINCT l.InvoiceNo) AS invoices,
         sum(CAST(l.Quantity * l.UnitPrice AS DECIMAL(38, 10))) AS exact
  FROM clean_retail l JOIN dim_datetime d ON l.InvoiceDate = d.datetime_id
  WHERE l.Quantity > 0 AND l.StockCode IS NOT NULL AND l.UnitPrice > 0 AND l.CustomerID IS NOT NULL
    AND d.datetime IS NOT NULL
  GROUP BY 1),
r AS (SELECT *, date_diff('day', last_day, (SELECT max(last_day) FROM c)) AS recency_days, (SELECT count(*) FROM c) AS n FROM c)
SELECT CustomerID, recency_days, invoices, CAST(exact AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // n AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(exact, 2)) - 1) // n AS INTEGER) AS m_score
FROM r
"""
