"""Sales that were probably entered again under another invoice number, which reports count twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_datetime
from tillroll.plans.audits import quarantine_reason
from tillroll.plans.models import STAR_SCHEMA_CTES
from tillroll.plans.warehouse import warehouse_star


def invoices_entered_twice(clean: DataFrame) -> DataFrame:
    """Invoices whose customer has one with the same lines at most seven days earlier, and the last such one.

    Only lines that reach the fact and have a date count. Lines are the same if
    stock code, quantity and unit price are, in any order and each equally often.

    An invoice is reduced to two sums of 64-bit hashes of its lines, so even one with
    very many lines is never held in memory, and invoices are compared by sorting.
    """
    lines = clean.withColumn("minute", parse_invoice_datetime("InvoiceDate"))
    lines = lines.where(quarantine_reason().isNull() & F.col("InvoiceNo").isNotNull() & F.col("minute").isNotNull())
    line = ["StockCode", "Quantity", "UnitPrice"]
    invoices = lines.groupBy("InvoiceNo", "CustomerID").agg(
        F.min("minute").alias("time"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("revenue"),
        F.sum(F.xxhash64(*line).cast("decimal(20,0)")).alias("content"),
        F.sum(F.xxhash64(F.lit("again"), *line).cast("decimal(20,0)")).alias("content_again"),
    )
    alike = Window.partitionBy("CustomerID", "lines", "content", "content_again").orderBy("time", "InvoiceNo")
    invoices = invoices.withColumn("earlier", F.lag(F.struct("InvoiceNo", "time")).over(alike))
    found = invoices.where(F.col("time") <= F.col("earlier.time") + F.expr("interval 7 days"))
    return found.select("InvoiceNo", "CustomerID", F.col("earlier.InvoiceNo").alias("earlier_invoice"), "lines", "revenue")


def query_invoices_entered_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices_entered_twice(warehouse_star(spark, tables_dir).clean)


# Reference SQL (DuckDB): invoices joined on sorted lists of their lines.
INVOICES_ENTERED_TWICE_SQL = STAR_SCHEMA_CTES + """,
invoices AS (
  SELECT InvoiceNo, CustomerID, min(f.ts) AS time, count(*) AS lines, sum(Quantity * UnitPrice) AS revenue,
         list_sort(list(StockCode || ' ' || Quantity || ' ' || UnitPrice)) AS content
  FROM clean_retail c JOIN date_fields f ON c.InvoiceDate = f.d
  WHERE Quantity > 0 AND StockCode IS NOT NULL AND UnitPrice > 0 AND CustomerID IS NOT NULL
    AND InvoiceNo IS NOT NULL AND f.ts IS NOT NULL
  GROUP BY InvoiceNo, CustomerID)
SELECT b.InvoiceNo, b.CustomerID, arg_max(a.InvoiceNo, (a.time, a.InvoiceNo)) AS earlier_invoice,
       any_value(b.lines) AS lines, any_value(b.revenue) AS revenue
FROM invoices b JOIN invoices a ON a.CustomerID = b.CustomerID AND a.content = b.content
 AND (a.time, a.InvoiceNo) < (b.time, b.InvoiceNo) AND b.time <= a.time + INTERVAL 7 DAY
GROUP BY b.InvoiceNo, b.CustomerID
"""
