"""Laws of the audits that have no single reference answer."""

import math

from helpers import tables_dir
from tillroll.plans import audits, models, warehouse


def test_delivery_reconciliation_adds_up(spark):
    folder = tables_dir("sf0.01")
    recon = audits.query_delivery_reconciliation(spark, folder).collect()
    raw = spark.read.parquet(f"{folder}/invoice_lines.parquet")
    star = warehouse.warehouse_star(spark, folder)
    assert sum(r.raw_lines for r in recon) == raw.count()
    assert sum(r.clean_lines for r in recon) == star.clean.count()
    assert all(r.raw_lines == r.clean_lines + r.repeats_dropped for r in recon)
    quarantined = audits.quarantine_invalid_lines(star.clean).count()
    assert sum(r.fact_lines for r in recon) == star.clean.count() - quarantined
    # without key collisions every line that passes the rules reaches the fact once
    assert audits.surrogate_key_collisions(star).count() == 0
    fact_revenue = star.fact.groupBy().sum("total").first()[0]
    assert math.isclose(sum(r.fact_revenue for r in recon), fact_revenue, rel_tol=1e-9)


def test_revenue_reconciliation_agrees(spark):
    r = audits.query_revenue_reconciliation(spark, tables_dir("sf0.01")).first()
    assert math.isclose(r.fact_revenue, r.month_revenue, rel_tol=1e-9)
    assert math.isclose(r.fact_revenue, r.country_revenue, rel_tol=1e-9)


def test_dedupe_is_idempotent_and_order_free(spark):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/invoice_lines.parquet")
    once = models.clean_retail(raw)
    twice = models.clean_retail(once)
    shuffled = models.clean_retail(raw.repartition(7).sortWithinPartitions("Country"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_audits_follow_the_fact_where_a_display_name_repeats(spark, tmp_path):
    folder = tables_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/invoice_lines.parquet")
    countries = spark.read.parquet(f"{folder}/country_lookup.parquet")
    name = raw.where("Country is not null").groupBy("Country").count().orderBy("count", ascending=False).first().Country
    again = countries.where(countries.nicename == name).limit(1).selectExpr("id + 10000 AS id", "iso", "name", "nicename", "iso3", "numcode", "phonecode")
    star = warehouse.materialize_star(raw, countries.union(again), str(tmp_path))
    facts = star.fact.groupBy().agg({"*": "count", "total": "sum"}).first()
    recon = audits.delivery_reconciliation(raw, star.countries).collect()
    assert sum(r.fact_lines for r in recon) == facts["count(1)"] > star.clean.where(audits.quarantine_reason().isNull()).count()
    assert math.isclose(sum(r.fact_revenue for r in recon), facts["sum(total)"], rel_tol=1e-9)
    dated = star.fact.join(star.dim_datetime.where("datetime is not null"), "datetime_id")
    late = audits.late_revenue_by_month(raw, star.clean, star.countries).collect()
    assert sum(r.lines for r in late) == dated.count()


def test_dedupe_audit_moves_each_line_once(spark):
    plan = audits.query_dedupe_audit(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
