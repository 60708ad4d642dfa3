"""Removes the numbers of customers who haven't been seen for a long time, without changing any report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.models import read_inputs
from tillroll.plans.pipeline import build_reports
from tillroll.plans.warehouse import materialize_star
from tillroll.session import run_folder
from tillroll.sources.tables import remove_folder, write_table, write_tables

#: Customers last seen more than this many days before the newest line have lapsed.
DAYS_KEPT = 365


def lapsed_customers(raw: DataFrame, days: int = DAYS_KEPT) -> DataFrame:
    """CustomerID of everyone whose lines all arrived more than ``days`` days of 24 hours before the newest line."""
    newest = raw.agg(F.max(F.unix_micros("ingested_at"))).scalar()
    seen = raw.where("CustomerID is not null").groupBy("CustomerID").agg(F.max(F.unix_micros("ingested_at")).alias("last"))
    return seen.where(newest - F.col("last") > days * 86_400_000_000).select("CustomerID")


def forget_lapsed_customers(raw: DataFrame, target: str, days: int = DAYS_KEPT) -> DataFrame:
    """Write the raw lines to ``target`` with a stand-in number for each lapsed customer, and return the written table.

    All lines stay, repeats included. ``replaced`` tells whether a line's number is a
    stand-in. Stand-ins are higher than all numbers in the table and are given out in
    a random order, so they say nothing about the old ones. The list that links both
    is written beside the target while the job runs, because a random order can't be
    worked out twice, and is removed at the end, also after an error.

    A NULL CustomerID stays NULL. An empty table gives an empty one.
    """
    spark, links = raw.sparkSession, run_folder(raw.sparkSession, "stand-ins")
    try:
        drawn = write_table(lapsed_customers(raw, days).withColumn("draw", F.rand()), f"{links}/drawn")
        highest = F.greatest(raw.agg(F.max("CustomerID")).scalar(), F.lit(0))
        numbered = drawn.orderBy("draw", "CustomerID").select("CustomerID", (F.monotonically_increasing_id() + 1).alias("place"))
        numbered = write_table(numbered, f"{links}/numbered").select("CustomerID", (F.col("place") + highest).alias("stand_in"))
        found = raw.join(numbered, "CustomerID", "left")
        number = F.coalesce("stand_in", "CustomerID").alias("CustomerID")
        columns = [number if c == "CustomerID" else F.col(c) for c in raw.columns]
        return write_table(found.select(*columns, F.col("stand_in").isNotNull().alias("replaced")), target)
    finally:
        remove_folder(spark, links)


def forget_and_rebuild(raw: DataFrame, countries: DataFrame, folder: str, days: int = DAYS_KEPT) -> DataFrame:
    """Write a raw table without lapsed customers' numbers under ``folder``, and the star schema and reports made from it."""
    kept = forget_lapsed_customers(raw, f"{folder}/invoice_lines", days)
    write_tables(build_reports(materialize_star(kept, countries, folder)), folder)
    return kept


def query_forget_lapsed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forget_and_rebuild(*read_inputs(spark, tables_dir), run_folder(spark, "retention"))
