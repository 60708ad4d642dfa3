"""Plans that only appear with large inputs: no broadcasts, and one key holding a third of the rows."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, tables_dir
from tillroll.plans import analytics, models, reports
from tillroll.plans.warehouse import materialize_star
from tillroll.sources.tables import write_table


@pytest.fixture
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_star_and_reports_with_sort_merge_joins(spark, tmp_path, no_broadcast):
    folder = tables_dir("sf0.001")
    raw, countries = models.read_inputs(spark, folder)
    star = materialize_star(raw, countries, str(tmp_path / "wh"))
    fact_plan = models.fct_invoices(star.clean, star.dim_datetime, star.dim_product, star.dim_customer)
    assert "SortMergeJoin" in fact_plan._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(star.fact, models.FCT_INVOICES_SQL, folder)
    assert_same_rows(reports.report_customer_invoices(star.fact, star.dim_customer),
                     reports.REPORT_CUSTOMER_INVOICES_SQL, folder)
    assert_same_rows(reports.report_year_invoices(star.fact, star.dim_datetime),
                     reports.REPORT_YEAR_INVOICES_SQL, folder)
    assert_same_rows(analytics.monthly_revenue_by_country(star), analytics.MONTHLY_REVENUE_BY_COUNTRY_SQL, folder)


def test_hot_dedupe_key_keeps_one_survivor(spark):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/invoice_lines.parquet")
    n = raw.count()
    # made-up repeats of one invoice line, as many as half the table, with varying wording and quantity
    hot = spark.range(n // 2).select(
        F.lit("HOT1").alias("InvoiceNo"), F.lit("K0007").alias("StockCode"),
        F.concat(F.lit("BAG "), (F.col("id") % 97).cast("string")).alias("Description"),
        (F.col("id") % 13 + 1).alias("Quantity"), F.lit("3/7/23 9:05").alias("InvoiceDate"),
        F.lit(0.42).alias("UnitPrice"), F.lit(13005).cast("bigint").alias("CustomerID"),
        F.lit("Veldmark").alias("Country"), F.lit("landing/hot.csv").alias("source_file"),
        F.current_timestamp().alias("ingested_at"),
    )
    skewed = raw.unionByName(hot).repartition(8)
    clean = models.clean_retail(skewed)
    survivors = clean.where(F.col("InvoiceNo") == "HOT1").collect()
    assert len(survivors) == 1
    assert (survivors[0].Description, survivors[0].Quantity) == ("BAG 0", 1)
    assert clean.count() == models.clean_retail(raw).count() + 1


def test_tables_store_each_hashed_key_once(spark, tmp_path):
    keys = spark.range(0, 400_000, 1, 1).selectExpr("md5(string(id * 7919 % (1000 + id div 10))) as product_id")
    assert write_table(keys, str(tmp_path / "keys")).distinct().count() > 30_000
    assert sum(f.stat().st_size for f in (tmp_path / "keys").glob("*.parquet")) < 4_000_000
