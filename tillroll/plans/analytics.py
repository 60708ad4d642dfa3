"""Analytics over the star schema: baskets, customers, calendars, countries and products.

All queries read the materialised star schema (:mod:`tillroll.plans.warehouse`).
Aggregations are two-phase hash aggregates, so hot groups (a country with a
third of all lines, the best-selling stock code) are combined per partition
before any shuffle. Windows are only used over already-aggregated rows whose
partitions are bounded (months of one country, products of one country,
months of one customer); the global ranking uses range partitioning instead
of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import epoch_micros_utc, parse_invoice_datetime
from tillroll.operators.relational import global_rank, top_k_per_group
from tillroll.plans.models import STAR_SCHEMA_CTES, Star
from tillroll.plans.reports import country_revenue_groups, report_year_invoices
from tillroll.plans.warehouse import warehouse_star
from tillroll.session import run_folder

MICROS_PER_DAY = 86_400_000_000


def _star(spark: SparkSession, tables_dir: str) -> Star:
    return warehouse_star(spark, tables_dir)


def _dated_fact(star: Star) -> DataFrame:
    """Fact rows with their parsed minute and calendar parts, unparsed dates dropped."""
    dates = star.dim_datetime.where(F.col("datetime").isNotNull())
    return star.fact.join(dates, "datetime_id", "inner")


# --- per invoice -----------------------------------------------------------------


def invoice_summary(star: Star) -> DataFrame:
    """One row per invoice in the fact: lines, units and revenue."""
    return star.fact.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total").alias("revenue"),
    )


def basket_size_distribution(star: Star) -> DataFrame:
    """How many invoices have each number of fact lines, with their revenue."""
    per_invoice = star.fact.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("revenue")
    )
    return per_invoice.groupBy("lines").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("revenue").alias("revenue")
    )


# --- per country -------------------------------------------------------------------


def country_revenue_all(star: Star) -> DataFrame:
    """Every (country, iso) group's lines, revenue and share of all revenue."""
    groups = country_revenue_groups(star.fact, star.dim_customer)
    # one number over the (small) group table; shares divide by it
    grand = groups.agg(F.sum("total_revenue")).first()[0]
    share = F.col("total_revenue") / F.lit(grand) if grand else F.lit(None).cast("double")
    return groups.select("country", "iso", "total_invoices", "total_revenue", share.alias("share"))


def monthly_revenue_by_country(star: Star) -> DataFrame:
    """Distinct invoices and revenue per (year, month, country)."""
    per_invoice = star.fact.groupBy("datetime_id", "customer_id", "invoice_id").agg(
        F.sum("total").alias("revenue")
    )
    joined = per_invoice.join(star.dim_datetime.select("datetime_id", "year", "month"), "datetime_id").join(
        star.dim_customer.select("customer_id", "country"), "customer_id"
    )
    return joined.groupBy("year", "month", "country").agg(
        F.count_distinct("invoice_id").alias("num_invoices"),
        F.sum("revenue").alias("total_revenue"),
    )


def running_revenue_by_country(star: Star) -> DataFrame:
    """Cumulative revenue of each country, month by month (parsed months only)."""
    monthly = monthly_revenue_by_country(star).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    w = (
        Window.partitionBy("country")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "year",
        "month",
        "country",
        F.col("total_revenue").alias("revenue"),
        F.sum("total_revenue").over(w).alias("cumulative"),
    )


def top_products_per_country(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product members by units within each country.

    Customers seldom buy a product twice, so lines are summed up by country, and only then meet the products.
    Product keys are hex digests and move as bytes, in half the space.
    """
    lines = star.fact.select("customer_id", F.unhex("product_id").alias("product"), "quantity")
    sold = lines.join(star.dim_customer.select("customer_id", "country"), "customer_id")
    sold = sold.groupBy("country", "product").agg(F.sum("quantity").alias("q"))
    joined = sold.select("country", F.lower(F.hex("product")).alias("product_id"), "q").join(star.dim_product, "product_id")
    units = joined.groupBy("country", "product_id", "stock_code", "description").agg(
        F.sum("q").cast("bigint").alias("units")
    )
    ranked = top_k_per_group(
        units, ["country"], [F.col("units").desc(), F.col("product_id").asc()], k
    )
    return ranked.select(
        "country", F.col("rank").cast("int").alias("rank"), "product_id", "stock_code", "description", "units"
    )


# --- per customer ------------------------------------------------------------------


def customer_revenue_ranking(star: Star, folder: str) -> DataFrame:
    """Every customer member's invoices, units and revenue, ranked by revenue (ties share).

    Ranks compare revenue summed exactly in decimal (each line total to 1e-10),
    so equal revenues tie whatever order the partitions summed them in.
    """
    totals = star.fact.groupBy("customer_id").agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("total").cast("decimal(38,10)")).alias("__exact"),
    )
    ranked = global_rank(totals, "__exact", folder)
    return ranked.select(
        "customer_id", "invoices", "units", F.col("__exact").cast("double").alias("revenue"), "rank"
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """Active customers per first-purchase month and months since it."""
    pairs = star.fact.select("customer_id", "datetime_id").distinct()
    dates = star.dim_datetime.where(F.col("datetime").isNotNull())
    months = (
        pairs.join(dates, "datetime_id")
        .select("customer_id", (F.col("year") * 12 + F.col("month") - 1).alias("ym"))
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_ym", F.min("ym").over(w))
    cells = with_cohort.groupBy("cohort_ym", (F.col("ym") - F.col("cohort_ym")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    sizes = cells.where(F.col("months_since") == 0).select("cohort_ym", F.col("customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_ym").select(
        F.floor(F.col("cohort_ym") / 12).cast("bigint").alias("cohort_year"),
        (F.col("cohort_ym") % 12 + 1).cast("bigint").alias("cohort_month"),
        F.col("months_since").cast("bigint").alias("months_since"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
    )


def repeat_purchase_gaps(star: Star) -> DataFrame:
    """For customers with two or more invoices: first and last purchase and the mean gap in days."""
    dated = _dated_fact(star).where(F.col("invoice_id").isNotNull())
    invoice_time = dated.groupBy("invoice_id").agg(F.min("datetime").alias("invoice_time"))
    pairs = dated.select("customer_id", "invoice_id").distinct()
    per_customer = (
        pairs.join(invoice_time, "invoice_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.min("invoice_time").alias("first_purchase"),
            F.max("invoice_time").alias("last_purchase"),
        )
        .where(F.col("invoices") >= 2)
    )
    span_days = (epoch_micros_utc("last_purchase") - epoch_micros_utc("first_purchase")) / F.lit(
        float(MICROS_PER_DAY)
    )
    return per_customer.select(
        "customer_id",
        F.col("invoices").cast("bigint").alias("invoices"),
        "first_purchase",
        "last_purchase",
        (span_days / (F.col("invoices") - 1)).alias("mean_gap_days"),
    )


# --- per calendar -------------------------------------------------------------------


def _per_date_invoice(star: Star) -> DataFrame:
    """Fact lines and revenue per (date spelling, invoice), joined to parsed dates only."""
    per_invoice = star.fact.groupBy("datetime_id", "invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("revenue")
    )
    dates = star.dim_datetime.where(F.col("datetime").isNotNull())
    return per_invoice.join(dates, "datetime_id", "inner")


def weekday_hour_activity(star: Star) -> DataFrame:
    """Invoices, lines and revenue by weekday (0 = Sunday) and hour."""
    return _per_date_invoice(star).groupBy("weekday", "hour").agg(
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").alias("revenue"),
    )


def daily_revenue_trailing_week(star: Star) -> DataFrame:
    """Revenue per day with the total over that day and the six before it.

    Each day's revenue is fanned out to the seven days whose trailing window
    holds it and summed there, so no single-partition window is needed.
    """
    daily = (
        _per_date_invoice(star)
        .groupBy(F.to_date("datetime").alias("date"))
        .agg(F.count_distinct("invoice_id").alias("invoices"), F.sum("revenue").alias("revenue"))
    )
    fanned = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", 6))).alias("date"), "revenue"
    )
    weekly = fanned.groupBy("date").agg(F.sum("revenue").alias("week_revenue"))
    return daily.join(weekly, "date", "inner").select("date", "invoices", "revenue", "week_revenue")


def month_over_month_growth(star: Star) -> DataFrame:
    """Monthly revenue beside the previous calendar month's and the growth rate."""
    months = report_year_invoices(star.fact, star.dim_datetime).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    cur = months.select(
        "year", "month", (F.col("year") * 12 + F.col("month")).alias("ym"), F.col("total_revenue").alias("revenue")
    )
    prev = months.select(
        (F.col("year") * 12 + F.col("month") + 1).alias("ym"), F.col("total_revenue").alias("previous")
    )
    joined = cur.join(prev, "ym", "left")
    growth = F.when(F.col("previous").isNull() | (F.col("previous") == 0), F.lit(None).cast("double")).otherwise(
        F.col("revenue") / F.col("previous") - 1
    )
    return joined.select("year", "month", "revenue", "previous", growth.alias("growth"))


def cancellation_summary_monthly(star: Star) -> DataFrame:
    """Cancelled invoices (InvoiceNo starting with C), units and value per invoice month."""
    cancelled = star.clean.where(F.col("InvoiceNo").startswith("C"))
    ts = parse_invoice_datetime("InvoiceDate")
    neg_qty = -F.col("Quantity")
    return (
        cancelled.select(
            F.year(ts).cast("bigint").alias("year"),
            F.month(ts).cast("bigint").alias("month"),
            "InvoiceNo",
            neg_qty.alias("units"),
            (neg_qty * F.col("UnitPrice")).alias("value"),
        )
        .groupBy("year", "month")
        .agg(
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("value").alias("value"),
        )
    )


# --- products ------------------------------------------------------------------------


def price_variants_per_stock_code(star: Star) -> DataFrame:
    """Stock codes with two or more product members: prices, wordings and price range."""
    return (
        star.dim_product.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_distinct("price").alias("prices"),
            F.count_distinct("description").alias("descriptions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("members") >= 2)
    )


def customers_in_many_countries(star: Star) -> DataFrame:
    """Customer numbers seen with two or more country texts (NULL counts as one)."""
    per_pair = (
        star.clean.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_customer = per_pair.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("countries"),
        F.array_sort(F.collect_list("Country")).alias("names"),
        F.sum("lines").alias("lines"),
    )
    return per_customer.where(F.col("countries") >= 2).select(
        "CustomerID",
        F.col("countries").cast("bigint").alias("countries"),
        "names",
        F.col("lines").cast("bigint").alias("lines"),
    )


def invoice_stock_codes(star: Star) -> DataFrame:
    """Distinct (invoice_id, stock_code) pairs of the fact's product members."""
    return (
        star.fact.where(F.col("invoice_id").isNotNull())
        .join(star.dim_product.select("product_id", "stock_code"), "product_id")
        .select("invoice_id", "stock_code")
        .distinct()
    )


def _pair_counts(baskets: DataFrame) -> DataFrame:
    a = baskets.select("invoice_id", F.col("stock_code").alias("code_a"))
    b = baskets.select("invoice_id", F.col("stock_code").alias("code_b"))
    return (
        a.join(b, "invoice_id")
        .where(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )


def product_pairs_bought_together(star: Star, folder: str, k: int = 100, start: int = 256) -> DataFrame:
    """The ``k`` stock-code pairs that share the most invoices (ties by code_a, code_b).

    Exact, without forming every pair of every invoice: a pair's count is at
    most the invoice count (support) of either code, so only codes whose
    support can still reach the k-th best pair count are paired. Candidates
    are the codes with support at least the ``m``-th largest support; ``m``
    starts at ``start`` and doubles until the best support left outside is
    below the k-th best pair count found inside (or no code is left outside).
    """
    spark = star.fact.sparkSession
    baskets = invoice_stock_codes(star)
    baskets.write.mode("overwrite").parquet(f"{folder}/baskets")
    baskets = spark.read.parquet(f"{folder}/baskets")
    support = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("support"))
    support.write.mode("overwrite").parquet(f"{folder}/support")
    support = spark.read.parquet(f"{folder}/support")
    order = [F.col("invoices").desc(), F.col("code_a").asc(), F.col("code_b").asc()]
    m = start
    while True:
        threshold = support.orderBy(F.col("support").desc()).limit(m).agg(F.min("support")).first()[0]
        if threshold is None:
            return spark.createDataFrame([], "code_a string, code_b string, invoices bigint")
        inside = support.where(F.col("support") >= threshold).select("stock_code")
        rows = _pair_counts(baskets.join(inside, "stock_code")).orderBy(*order).limit(k).collect()
        kth = rows[-1]["invoices"] if len(rows) == k else 0
        outside_best = support.where(F.col("support") < threshold).agg(F.max("support")).first()[0]
        if outside_best is None or outside_best < kth:
            return spark.createDataFrame(
                [(r["code_a"], r["code_b"], r["invoices"]) for r in rows],
                "code_a string, code_b string, invoices bigint",
            )
        m *= 2


# --- query entry points ------------------------------------------------------------


def query_invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_summary(_star(spark, tables_dir))


def query_country_revenue_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_revenue_all(_star(spark, tables_dir))


def query_monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_by_country(_star(spark, tables_dir))


def query_top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_country(_star(spark, tables_dir))


def query_customer_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_revenue_ranking(_star(spark, tables_dir), run_folder(spark, "customer-rank"))


def query_customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_cohort_retention(_star(spark, tables_dir))


def query_weekday_hour_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_hour_activity(_star(spark, tables_dir))


def query_daily_revenue_trailing_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue_trailing_week(_star(spark, tables_dir))


def query_cancellation_summary_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellation_summary_monthly(_star(spark, tables_dir))


def query_price_variants_per_stock_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_variants_per_stock_code(_star(spark, tables_dir))


def query_customers_in_many_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_in_many_countries(_star(spark, tables_dir))


def query_basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_size_distribution(_star(spark, tables_dir))


def query_repeat_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_purchase_gaps(_star(spark, tables_dir))


def query_product_pairs_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_pairs_bought_together(_star(spark, tables_dir), run_folder(spark, "pairs"))


def query_running_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_revenue_by_country(_star(spark, tables_dir))


def query_month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_over_month_growth(_star(spark, tables_dir))


# Reference SQL (DuckDB) for the analytics, over the star-schema expressions.
INVOICE_SUMMARY_SQL = STAR_SCHEMA_CTES + """
SELECT invoice_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(total) AS revenue
FROM fct_invoices GROUP BY invoice_id
"""

COUNTRY_REVENUE_ALL_SQL = STAR_SCHEMA_CTES + """,
g AS (
  SELECT c.country, c.iso, count(f.invoice_id) AS total_invoices, sum(f.total) AS total_revenue
  FROM fct_invoices f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.country, c.iso)
SELECT country, iso, total_invoices, total_revenue,
       total_revenue / (SELECT sum(total_revenue) FROM g) AS share
FROM g
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = STAR_SCHEMA_CTES + """
SELECT d.year, d.month, c.country, count(DISTINCT f.invoice_id) AS num_invoices, sum(f.total) AS total_revenue
FROM fct_invoices f
JOIN dim_datetime d ON f.datetime_id = d.datetime_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY d.year, d.month, c.country
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = STAR_SCHEMA_CTES + """,
u AS (
  SELECT c.country, p.product_id, p.stock_code, p.description, CAST(sum(f.quantity) AS BIGINT) AS units
  FROM fct_invoices f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.country, p.product_id, p.stock_code, p.description),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY units DESC, product_id ASC) AS INTEGER) AS rank
  FROM u)
SELECT country, rank, product_id, stock_code, description, units FROM r WHERE rank <= 10
"""

CUSTOMER_REVENUE_RANKING_SQL = STAR_SCHEMA_CTES + """,
t AS (
  SELECT customer_id, count(DISTINCT invoice_id) AS invoices, CAST(sum(quantity) AS BIGINT) AS units,
         sum(CAST(total AS DECIMAL(38, 10))) AS exact
  FROM fct_invoices GROUP BY customer_id)
SELECT customer_id, invoices, units, CAST(exact AS DOUBLE) AS revenue,
       CAST(rank() OVER (ORDER BY exact DESC NULLS LAST) AS BIGINT) AS rank
FROM t
"""

CUSTOMER_COHORT_RETENTION_SQL = STAR_SCHEMA_CTES + """,
m AS (
  SELECT DISTINCT f.customer_id, d.year * 12 + d.month - 1 AS ym
  FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
  WHERE d.datetime IS NOT NULL),
c AS (SELECT customer_id, min(ym) AS cym FROM m GROUP BY customer_id),
cells AS (
  SELECT c.cym, m.ym - c.cym AS months_since, count(*) AS customers
  FROM m JOIN c USING (customer_id) GROUP BY c.cym, m.ym - c.cym)
SELECT CAST(floor(cells.cym / 12) AS BIGINT) AS cohort_year, CAST(cells.cym % 12 + 1 AS BIGINT) AS cohort_month,
       CAST(cells.months_since AS BIGINT) AS months_since, CAST(cells.customers AS BIGINT) AS customers,
       CAST(s.size AS BIGINT) AS cohort_size
FROM cells JOIN (SELECT cym AS scym, customers AS size FROM cells WHERE months_since = 0) s ON cells.cym = s.scym
"""

WEEKDAY_HOUR_ACTIVITY_SQL = STAR_SCHEMA_CTES + """
SELECT d.weekday, d.hour, count(DISTINCT f.invoice_id) AS invoices, count(*) AS lines, sum(f.total) AS revenue
FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
WHERE d.datetime IS NOT NULL
GROUP BY d.weekday, d.hour
"""

DAILY_REVENUE_TRAILING_WEEK_SQL = STAR_SCHEMA_CTES + """,
daily AS (
  SELECT CAST(d.datetime AS DATE) AS date, count(DISTINCT f.invoice_id) AS invoices, sum(f.total) AS revenue
  FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
  WHERE d.datetime IS NOT NULL GROUP BY 1)
SELECT a.date, a.invoices, a.revenue, sum(b.revenue) AS week_revenue
FROM daily a JOIN daily b ON b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.date, a.invoices, a.revenue
"""

CANCELLATION_SUMMARY_MONTHLY_SQL = STAR_SCHEMA_CTES + """,
cx AS (
  SELECT r.*, f.ts FROM clean_retail r LEFT JOIN date_fields f ON r.InvoiceDate = f.d
  WHERE r.InvoiceNo LIKE 'C%')
SELECT CAST(year(ts) AS BIGINT) AS year, CAST(month(ts) AS BIGINT) AS month,
       count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines,
       CAST(sum(-Quantity) AS BIGINT) AS units, sum(-Quantity * UnitPrice) AS value
FROM cx GROUP BY 1, 2
"""

PRICE_VARIANTS_PER_STOCK_CODE_SQL = STAR_SCHEMA_CTES + """
SELECT stock_code, count(*) AS members, count(DISTINCT price) AS prices,
       count(DISTINCT description) AS descriptions, min(price) AS min_price, max(price) AS max_price
FROM dim_product GROUP BY stock_code HAVING count(*) >= 2
"""

CUSTOMERS_IN_MANY_COUNTRIES_SQL = STAR_SCHEMA_CTES + """
SELECT CustomerID, CAST(count(DISTINCT coalesce(Country, chr(0) || 'null')) AS BIGINT) AS countries,
       list_sort(list_distinct(list(Country) FILTER (WHERE Country IS NOT NULL))) AS names,
       count(*) AS lines
FROM clean_retail WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
HAVING count(DISTINCT coalesce(Country, chr(0) || 'null')) >= 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = STAR_SCHEMA_CTES + """
SELECT lines, count(*) AS invoices, sum(revenue) AS revenue
FROM (SELECT invoice_id, count(*) AS lines, sum(total) AS revenue FROM fct_invoices GROUP BY invoice_id)
GROUP BY lines
"""

REPEAT_PURCHASE_GAPS_SQL = STAR_SCHEMA_CTES + """,
dated AS (
  SELECT f.customer_id, f.invoice_id, d.datetime
  FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
  WHERE d.datetime IS NOT NULL AND f.invoice_id IS NOT NULL),
it AS (SELECT invoice_id, min(datetime) AS t FROM dated GROUP BY invoice_id),
pc AS (
  SELECT p.customer_id, count(*) AS invoices, min(it.t) AS first_purchase, max(it.t) AS last_purchase
  FROM (SELECT DISTINCT customer_id, invoice_id FROM dated) p JOIN it USING (invoice_id)
  GROUP BY p.customer_id HAVING count(*) >= 2)
SELECT customer_id, CAST(invoices AS BIGINT) AS invoices, first_purchase, last_purchase,
       (epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000.0 / (invoices - 1) AS mean_gap_days
FROM pc
"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = STAR_SCHEMA_CTES + """,
b AS (
  SELECT DISTINCT f.invoice_id, p.stock_code
  FROM fct_invoices f JOIN dim_product p ON f.product_id = p.product_id
  WHERE f.invoice_id IS NOT NULL)
SELECT x.stock_code AS code_a, y.stock_code AS code_b, count(*) AS invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.stock_code < y.stock_code
GROUP BY 1, 2
ORDER BY invoices DESC, code_a, code_b
LIMIT 100
"""

RUNNING_REVENUE_BY_COUNTRY_SQL = STAR_SCHEMA_CTES + """,
m AS (
  SELECT d.year, d.month, c.country, sum(f.total) AS revenue
  FROM fct_invoices f
  JOIN dim_datetime d ON f.datetime_id = d.datetime_id
  JOIN dim_customer c ON f.customer_id = c.customer_id
  WHERE d.year IS NOT NULL AND d.month IS NOT NULL
  GROUP BY d.year, d.month, c.country)
SELECT year, month, country, revenue,
       sum(revenue) OVER (PARTITION BY country ORDER BY year, month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM m
"""

MONTH_OVER_MONTH_GROWTH_SQL = STAR_SCHEMA_CTES + """,
m AS (
  SELECT d.year, d.month, d.year * 12 + d.month AS ym, sum(f.total) AS revenue
  FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
  WHERE d.year IS NOT NULL AND d.month IS NOT NULL
  GROUP BY d.year, d.month)
SELECT a.year, a.month, a.revenue, b.revenue AS previous,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE a.revenue / b.revenue - 1 END AS growth
FROM m a LEFT JOIN m b ON b.ym = a.ym - 1
"""
