"""Plan shape: JVM-only expressions, pushed filters, no cartesian products, broadcast only when proven small."""

import math

from helpers import duckdb_rows, tables_dir
from tillroll.operators.relational import first_per_key, first_per_key_unsorted, star_join
from tillroll.plans import analytics, approx, customers, reports, warehouse
from tillroll.plans.models import STAR_SCHEMA_CTES, clean_retail, fct_invoices, read_inputs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_plans_have_no_python_or_cartesian(spark):
    folder = tables_dir("sf0.001")
    star = warehouse.warehouse_star(spark, folder)
    for df in [star.fact, reports.report_customer_invoices(star.fact, star.dim_customer),
               analytics.monthly_revenue_by_country(star), analytics.daily_revenue_trailing_week(star)]:
        text = plan_text(df)
        assert "Python" not in text and "Cartesian" not in text and "BroadcastNestedLoop" not in text


def test_dedupe_limits_rows_before_the_shuffle(spark):
    raw, _ = read_inputs(spark, tables_dir("sf0.001"))
    df = clean_retail(raw)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_dedupe_sorts_lines_once(spark):
    df = clean_retail(read_inputs(spark, tables_dir("sf0.001"))[0])
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    # the second part of the union is for hot keys, of which there are none here
    usual, hot = final.split("Union", 1)[1].split("\n      +- ", 1)
    assert usual.count("Sort [") == 1 and "EmptyRelation" in hot


def test_hot_keys_and_others_give_the_same_first_rows(spark):
    rows = [(k, v) for k in (None, "a", "b") for v in (3, None, 1)] + [("hot", v) for v in range(50, 0, -1)]
    df = spark.createDataFrame(rows, "k string, v int")
    expected = sorted(first_per_key(df, ["k"], ["v"]).collect(), key=str)
    assert len(expected) == 4
    for hot_rows in (0, 10, 1000):
        assert sorted(first_per_key_unsorted(df, ["k"], ["v"], hot_rows).collect(), key=str) == expected


def test_large_tables_are_sorted_in_more_parts_than_the_session_has(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(100 * usual).selectExpr("id div 2 as k", "id as v")
    firsts = first_per_key_unsorted(df, ["k"], ["v"], rows_per_task=25)
    assert f", {4 * usual})" in plan_text(firsts).split("REPARTITION_BY_NUM")[0]
    assert firsts.where("v = 2 * k").count() == firsts.count() == 50 * usual


def test_lines_of_an_invoice_stay_in_one_partition(spark):
    lines = spark.range(400).selectExpr("id div 20 as invoice", "id % 10 as code", "id as v")
    firsts = first_per_key_unsorted(lines, ["invoice", "code"], ["v"], rows_per_task=10, together=["invoice"])
    parts = firsts.selectExpr("invoice", "v", "spark_partition_id() as part").collect()
    assert len(parts) == 200 and len({(r.invoice, r.part) for r in parts}) == 20
    assert all(r.v % 20 < 10 for r in parts)


def test_large_dimensions_shuffle_only_keys_of_the_fact(spark, tmp_path):
    fact = spark.createDataFrame([(k, v) for k in ("a", "b", "c", None) for v in range(3)], "k string, v int")
    dim = spark.createDataFrame([("a",), ("b",), ("b",), ("d",), (None,)], "k string")
    joined = star_join(fact, [(dim, "k")], str(tmp_path), many_members=1)
    assert sorted(joined.select("k", "v").collect()) == sorted(star_join(fact, [(dim, "k")]).select("k", "v").collect())
    assert joined.count() == 9 and "Exchange hashpartitioning" not in plan_text(joined)


def test_fact_joins_broadcast_written_dimensions(spark):
    star = warehouse.warehouse_star(spark, tables_dir("sf0.001"))
    fact = fct_invoices(star.clean, star.dim_datetime, star.dim_product, star.dim_customer)
    text = plan_text(fact)
    assert text.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in text
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,0)" in text


def test_report_scan_reads_only_needed_columns(spark):
    star = warehouse.warehouse_star(spark, tables_dir("sf0.001"))
    df = reports.report_year_invoices(star.fact, star.dim_datetime)
    schemas = [part.split(">")[0] for part in plan_text(df).split("ReadSchema: struct<")[1:]]
    assert schemas and all("product_id" not in s and "customer_id" not in s for s in schemas)


def test_approx_distinct_bounds(spark):
    folder = tables_dir("sf0.01")
    got = {(r.country, r.iso): (r.invoices, r.lines) for r in approx.query_approx_distinct_invoices_by_country(spark, folder).collect()}
    _, rows = duckdb_rows(
        STAR_SCHEMA_CTES + "SELECT c.country, c.iso, count(DISTINCT f.invoice_id), count(*) FROM fct_invoices f "
        "JOIN dim_customer c USING (customer_id) GROUP BY 1, 2", folder)
    assert len(rows) == len(got)
    for country, iso, exact, lines in rows:
        est, n = got[(country, iso)]
        assert n == lines and abs(est - exact) <= 0.05 * exact


def test_customers_by_month_exact_when_small(spark):
    folder = tables_dir("sf0.01")
    got = {(r.year, r.month): (r.customers, r.lines) for r in approx.query_approx_distinct_customers_by_month(spark, folder).collect()}
    _, rows = duckdb_rows(
        STAR_SCHEMA_CTES + "SELECT d.year, d.month, count(DISTINCT f.customer_id), count(*) FROM fct_invoices f "
        "JOIN dim_datetime d USING (datetime_id) GROUP BY 1, 2", folder)
    for y, m, exact, lines in rows:
        est, n = got[(y, m)]
        assert n == lines and abs(est - exact) <= 0.05 * exact
        if exact < 100:
            assert est == exact


def test_price_quantiles_rank_error(spark):
    folder = tables_dir("sf0.01")
    got = {r.country: r for r in approx.query_approx_unit_price_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(
        STAR_SCHEMA_CTES + "SELECT Country, list(UnitPrice ORDER BY UnitPrice) FROM clean_retail "
        "WHERE Quantity > 0 AND UnitPrice > 0 GROUP BY 1", folder)
    assert len(rows) == len(got)
    for country, prices in rows:
        r, n = got[country], len(prices)
        assert r.lines == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(prices) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def last_join_meets_groups(df) -> bool:
    """Whether the left side of the topmost join is grouped already, so that no single lines are joined."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return ":- Aggregate" in plan[plan.index("Join Inner"):].splitlines()[1]


def test_dates_meet_invoices_for_customer_scores(spark):
    star = warehouse.warehouse_star(spark, tables_dir("sf0.001"))
    assert last_join_meets_groups(customers.customer_totals(star))


def test_products_meet_lines_summed_up_by_country(spark):
    star = warehouse.warehouse_star(spark, tables_dir("sf0.001"))
    assert last_join_meets_groups(analytics.top_products_per_country(star))


def test_dates_meet_invoices_for_distinct_customers(spark):
    star = warehouse.warehouse_star(spark, tables_dir("sf0.001"))
    assert last_join_meets_groups(approx.approx_distinct_customers_by_month(star))
