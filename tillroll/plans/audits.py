"""Audits that explain the data: what is missing, repeated, dropped, unmatched or colliding.

These are the questions a data team asks when a check fails or a number looks
wrong. Each one is a grouped aggregation over the raw table or a layer of the
star schema; wide profiles (one metric per column) are computed in one pass
and unpivoted, rather than one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_rule, parse_invoice_datetime, utc_date
from tillroll.functions.keys import customer_key
from tillroll.operators.quality import duplicates
from tillroll.operators.relational import first_per_key, repartition_to_sort
from tillroll.plans.models import (
    DEDUPE_KEY,
    DEDUPE_ORDER,
    RAW_COLUMNS,
    RAW_TABLE,
    STAR_SCHEMA_CTES,
    Star,
)
from tillroll.plans.reports import country_revenue_groups, report_year_invoices
from tillroll.plans.warehouse import warehouse_star
from tillroll.session import read_table

KEY_LIKE_COLUMNS = ["InvoiceNo", "StockCode", "InvoiceDate", "CustomerID"]


def raw_missing_counts(raw: DataFrame) -> DataFrame:
    """NULL count of every column of the raw table, beside the row count."""
    cols = raw.columns
    wide = raw.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
    return wide.select(
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, missing)"),
        F.col("__rows").alias("rows"),
    ).select("column_name", F.col("missing").cast("bigint"), F.col("rows").cast("bigint"))


def raw_duplicate_counts(raw: DataFrame, columns=KEY_LIKE_COLUMNS) -> DataFrame:
    """For each key-like column: values held by two or more rows, and the rows holding them.

    One pass: every row is fanned out to (column, value) pairs, counted per
    pair with map-side combining, then summarised per column.
    """
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    values = raw.select(F.expr(f"stack({len(columns)}, {stacked}) AS (column_name, value)")).where(
        F.col("value").isNotNull()
    )
    counts = values.groupBy("column_name", "value").count()
    repeated = counts.where(F.col("count") >= 2)
    summary = repeated.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("duplicated"), F.sum("count").alias("repeated_rows")
    )
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("duplicated"), F.lit(0)).cast("bigint").alias("duplicated"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def failed_rows_negative_total(clean: DataFrame) -> DataFrame:
    """Clean lines whose Quantity times UnitPrice is below zero, with that total."""
    total = (F.col("Quantity") * F.col("UnitPrice")).cast("double")
    return clean.where(total < 0).select(*RAW_COLUMNS, total.alias("total"))


def _digest(columns: list[str]) -> F.Column:
    """A 128-bit digest of some columns: equal exactly when they hold equal values, NULLs included."""
    texts = [F.col(c).cast("string") if c != "UnitPrice" else (F.col(c) + 0.0).cast("string") for c in columns]
    return F.unhex(F.md5(F.concat(*(F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary")))


def dedupe_audit(raw: DataFrame) -> DataFrame:
    """Per delivery file (and a NULL-file row for the whole table): rows, distinct rows, distinct keys.

    One scan and one narrow shuffle: each line is reduced to digests of its row
    and of its dedupe key. Equal rows have equal keys, so once the lines are dealt
    by key, rows and keys are counted where they are, per file and for the whole
    table, and only these counts move again.
    """
    digests = raw.select("source_file", _digest(RAW_COLUMNS).alias("row"), _digest(DEDUPE_KEY).alias("key"))
    lines = repartition_to_sort(digests, raw.count(), ["key"]).groupBy("key", "source_file", "row").agg(F.count(F.lit(1)).alias("n"))
    whole = lines.groupBy("key", "row").agg(F.sum("n").alias("n")).withColumn("source_file", F.lit(None).cast("string"))

    def counts(rows: DataFrame) -> DataFrame:
        keys = rows.groupBy("key", "source_file").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        return keys.groupBy("source_file").agg(
            F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_keys")
        )

    summary = counts(lines).union(counts(whole))
    return summary.select(
        "source_file",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("distinct_keys")).cast("bigint").alias("key_conflicts"),
    )


def unmatched_countries(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Country texts of clean lines that equal no lookup display name, with lines, customers, revenue."""
    names = countries.select(F.col("nicename").alias("Country")).distinct()
    unmatched = clean.join(names, "Country", "left_anti")
    sale = (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
    return unmatched.groupBy(F.col("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("CustomerID").alias("customers"),
        F.coalesce(F.sum(F.when(sale, F.col("Quantity") * F.col("UnitPrice"))), F.lit(0.0)).alias("revenue"),
    )


def quarantine_reason() -> F.Column:
    """The first rule that keeps a clean line out of the fact, NULL when none does."""
    q, d, s, p, c = (F.col(x) for x in ["Quantity", "InvoiceDate", "StockCode", "UnitPrice", "CustomerID"])
    return (
        F.when(q.isNull() | (q <= 0), F.lit("quantity_not_positive"))
        .when(d.isNull(), F.lit("no_date"))
        .when(s.isNull(), F.lit("no_stock_code"))
        .when(p.isNull() | (p <= 0), F.lit("price_not_positive"))
        .when(c.isNull(), F.lit("no_customer"))
    )


def quarantine_invalid_lines(clean: DataFrame) -> DataFrame:
    """Clean lines that do not reach the fact, with the first failing reason."""
    return (
        clean.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select(*DEDUPE_KEY, "Quantity", "UnitPrice", "reason")
    )


def write_quarantine(star: Star, folder: str | None = None) -> DataFrame:
    """Write the quarantined lines beside the fact and return a reader of them."""
    target = folder or star.folder
    if target is None:
        raise ValueError("no folder to write the quarantine table to")
    path = f"{target}/quarantine_invalid_lines"
    quarantine_invalid_lines(star.clean).write.mode("overwrite").parquet(path)
    return star.clean.sparkSession.read.parquet(path)


def date_format_profile(raw: DataFrame) -> DataFrame:
    """Invoice-date spellings by length: the rule that reads them, lines, spellings, unparsed."""
    spellings = raw.groupBy("InvoiceDate").agg(F.count(F.lit(1)).alias("n"))
    parsed = spellings.select(
        F.length("InvoiceDate").cast("int").alias("length"),
        date_rule("InvoiceDate").alias("rule"),
        "InvoiceDate",
        "n",
        (F.col("InvoiceDate").isNotNull() & parse_invoice_datetime("InvoiceDate").isNull()).alias("bad"),
    )
    return parsed.groupBy("length", "rule").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count("InvoiceDate").cast("bigint").alias("spellings"),
        F.count_if(F.col("bad")).cast("bigint").alias("unparsed"),
    )


def datetime_spelling_collisions(dates: DataFrame) -> DataFrame:
    """Minutes spelled more than one way, with their spellings in byte order."""
    return (
        dates.where(F.col("datetime").isNotNull())
        .groupBy("datetime")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.array_sort(F.collect_list("datetime_id")).alias("examples"),
        )
        .where(F.col("spellings") >= 2)
        .select("datetime", F.col("spellings").cast("bigint"), "examples")
    )


def surrogate_key_collisions(star: Star) -> DataFrame:
    """Product and customer keys shared by two or more distinct natural tuples."""
    products = (
        star.dim_product.groupBy("product_id", "stock_code", "description", "price")
        .count()
        .groupBy(F.col("product_id").alias("key"))
        .agg(F.count(F.lit(1)).alias("members"))
        .select(F.lit("product").alias("dimension"), "key", "members")
    )
    customers = (
        star.clean.where(F.col("CustomerID").isNotNull())
        .select("CustomerID", "Country")
        .distinct()
        .groupBy(customer_key("CustomerID", "Country").alias("key"))
        .agg(F.count(F.lit(1)).alias("members"))
        .select(F.lit("customer").alias("dimension"), "key", "members")
    )
    both = products.unionByName(customers)
    return both.where(F.col("members") >= 2).select("dimension", "key", F.col("members").cast("bigint"))


def fact_copies(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``copies``: how often a line that reaches the fact appears there.

    The fact holds a line once for each lookup row with its country's display
    name, and once where there is none.
    """
    names = countries.where(F.col("nicename").isNotNull()).groupBy(F.col("nicename").alias("Country"))
    matches = names.agg(F.count(F.lit(1)).alias("copies"))
    return lines.join(matches, "Country", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))


def delivery_reconciliation(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Follow each delivery file's rows from raw to clean to fact.

    A clean line is credited to the earliest delivery (least ingested_at, then
    file name) holding an identical raw row: the dedupe order is extended with
    those two columns, which keeps the same surviving values. Per file:
    raw_lines, clean_lines (survivors credited to it), repeats_dropped,
    fact_lines (rows of the fact that credited survivors give) and
    fact_revenue (their Quantity times UnitPrice).
    """
    survivors = first_per_key(raw, DEDUPE_KEY, DEDUPE_ORDER + ["ingested_at", "source_file"])
    reaches_fact = quarantine_reason().isNull()
    credited = fact_copies(survivors, countries).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("clean_lines"),
        F.sum(F.when(reaches_fact, F.col("copies"))).alias("fact_lines"),
        F.coalesce(
            F.sum(F.when(reaches_fact, F.col("Quantity") * F.col("UnitPrice") * F.col("copies"))), F.lit(0.0)
        ).alias("fact_revenue"),
    )
    delivered = raw.groupBy("source_file").agg(
        F.min("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("raw_lines")
    )
    joined = delivered.join(credited, "source_file", "left")
    clean_lines = F.coalesce(F.col("clean_lines"), F.lit(0))
    return joined.select(
        "source_file",
        "ingested_at",
        F.col("raw_lines").cast("bigint"),
        clean_lines.cast("bigint").alias("clean_lines"),
        (F.col("raw_lines") - clean_lines).cast("bigint").alias("repeats_dropped"),
        F.coalesce(F.col("fact_lines"), F.lit(0)).cast("bigint").alias("fact_lines"),
        F.coalesce(F.col("fact_revenue"), F.lit(0.0)).alias("fact_revenue"),
    )


def revenue_reconciliation(star: Star) -> DataFrame:
    """Fact revenue beside the sums of the monthly and country groups (before any top-ten cut)."""
    spark = star.fact.sparkSession
    fact = star.fact.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("r")).first()
    month = report_year_invoices(star.fact, star.dim_datetime).agg(F.sum("total_revenue")).first()[0]
    country = country_revenue_groups(star.fact, star.dim_customer).agg(F.sum("total_revenue")).first()[0]
    return spark.createDataFrame(
        [(fact["n"], fact["r"], month, country)],
        "fact_lines bigint, fact_revenue double, month_revenue double, country_revenue double",
    )


def country_lookup_conformance(countries: DataFrame) -> DataFrame:
    """Whether the deduplicated lookup can serve as a join target: unique names and codes, filled columns."""
    spark = countries.sparkSession
    missing = countries.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ["id", "iso", "nicename", "phonecode"]]
    ).first()
    rows = [(c, "duplicates", int(duplicates(countries, c).first()[0])) for c in ["nicename", "iso", "iso3"]]
    rows += [(c, "missing", missing[c]) for c in ["id", "iso", "nicename", "phonecode"]]
    rows = [(c, k, int(v), "pass" if v == 0 else "fail") for c, k, v in rows]
    return spark.createDataFrame(rows, "column_name string, check string, observed bigint, outcome string")


# Days after a month's last day within which its regular delivery is expected.
MONTH_CLOSE_GRACE_DAYS = 7


def late_revenue_by_month(raw: DataFrame, clean: DataFrame, countries: DataFrame, grace_days: int = MONTH_CLOSE_GRACE_DAYS) -> DataFrame:
    """Per invoice month: revenue of lines that reach the fact, and how much of it arrived after the month closed.

    A clean line is credited with the first arrival (least ingested_at) of its
    dedupe key; it is late when that arrival's UTC date is more than
    ``grace_days`` after the last day of its invoice month, i.e. after the
    month's regular delivery. Shows how much a month's report changes after it
    is first published. Lines with unreadable dates have no month and are left out.
    """
    first_arrival = raw.groupBy(*DEDUPE_KEY).agg(F.min("ingested_at").alias("first_arrival"))
    fa = first_arrival.select(*[F.col(k).alias(f"__fa_{k}") for k in DEDUPE_KEY], "first_arrival")
    sold = fact_copies(clean.where(quarantine_reason().isNull()), countries)
    cond = [sold[k].eqNullSafe(fa[f"__fa_{k}"]) for k in DEDUPE_KEY]
    ts = parse_invoice_datetime("InvoiceDate")
    lines = sold.join(fa, cond, "inner").select(
        F.year(ts).cast("bigint").alias("year"),
        F.month(ts).cast("bigint").alias("month"),
        "copies",
        (F.col("Quantity") * F.col("UnitPrice") * F.col("copies")).alias("revenue"),
        (utc_date("first_arrival") > F.date_add(F.last_day(F.to_date(ts)), grace_days)).alias("late"),
    ).where(F.col("year").isNotNull())
    return lines.groupBy("year", "month").agg(
        F.sum("copies").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("copies"))), F.lit(0)).alias("late_lines"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("revenue"))), F.lit(0.0)).alias("late_revenue"),
    ).withColumn("late_share", F.col("late_revenue") / F.col("revenue"))


# --- query entry points ------------------------------------------------------------


def query_raw_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_missing_counts(read_table(spark, tables_dir, RAW_TABLE))


def query_raw_duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_duplicate_counts(read_table(spark, tables_dir, RAW_TABLE))


def query_failed_rows_negative_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_rows_negative_total(warehouse_star(spark, tables_dir).clean)


def query_dedupe_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_audit(read_table(spark, tables_dir, RAW_TABLE))


def query_unmatched_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = warehouse_star(spark, tables_dir)
    return unmatched_countries(star.clean, star.countries)


def query_quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = warehouse_star(spark, tables_dir)
    return write_quarantine(star)


def query_date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_format_profile(read_table(spark, tables_dir, RAW_TABLE))


def query_datetime_spelling_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datetime_spelling_collisions(warehouse_star(spark, tables_dir).dim_datetime)


def query_surrogate_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surrogate_key_collisions(warehouse_star(spark, tables_dir))


def query_delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_reconciliation(read_table(spark, tables_dir, RAW_TABLE), warehouse_star(spark, tables_dir).countries)


def query_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reconciliation(warehouse_star(spark, tables_dir))


def query_late_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_TABLE)
    star = warehouse_star(spark, tables_dir)
    return late_revenue_by_month(raw, star.clean, star.countries)


def query_country_lookup_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_lookup_conformance(warehouse_star(spark, tables_dir).countries)


# Reference SQL (DuckDB) for the audits.
RAW_MISSING_COUNTS_SQL = """
SELECT column_name, CAST(missing AS BIGINT) AS missing, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'InvoiceNo' AS column_name, count(*) - count(InvoiceNo) AS missing, count(*) AS rows FROM invoice_lines
  UNION ALL SELECT 'StockCode', count(*) - count(StockCode), count(*) FROM invoice_lines
  UNION ALL SELECT 'Description', count(*) - count(Description), count(*) FROM invoice_lines
  UNION ALL SELECT 'Quantity', count(*) - count(Quantity), count(*) FROM invoice_lines
  UNION ALL SELECT 'InvoiceDate', count(*) - count(InvoiceDate), count(*) FROM invoice_lines
  UNION ALL SELECT 'UnitPrice', count(*) - count(UnitPrice), count(*) FROM invoice_lines
  UNION ALL SELECT 'CustomerID', count(*) - count(CustomerID), count(*) FROM invoice_lines
  UNION ALL SELECT 'Country', count(*) - count(Country), count(*) FROM invoice_lines
  UNION ALL SELECT 'source_file', count(*) - count(source_file), count(*) FROM invoice_lines
  UNION ALL SELECT 'ingested_at', count(*) - count(ingested_at), count(*) FROM invoice_lines)
"""

RAW_DUPLICATE_COUNTS_SQL = """
WITH v AS (
  SELECT 'InvoiceNo' AS column_name, InvoiceNo AS value FROM invoice_lines
  UNION ALL SELECT 'StockCode', StockCode FROM invoice_lines
  UNION ALL SELECT 'InvoiceDate', InvoiceDate FROM invoice_lines
  UNION ALL SELECT 'CustomerID', CAST(CustomerID AS VARCHAR) FROM invoice_lines),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT names.column_name,
       CAST(count(c.value) FILTER (WHERE c.n >= 2) AS BIGINT) AS duplicated,
       CAST(coalesce(sum(c.n) FILTER (WHERE c.n >= 2), 0) AS BIGINT) AS repeated_rows
FROM (VALUES ('InvoiceNo'), ('StockCode'), ('InvoiceDate'), ('CustomerID')) names(column_name)
LEFT JOIN c ON c.column_name = names.column_name
GROUP BY names.column_name
"""

FAILED_ROWS_NEGATIVE_TOTAL_SQL = STAR_SCHEMA_CTES + """
SELECT *, CAST(Quantity * UnitPrice AS DOUBLE) AS total FROM clean_retail WHERE Quantity * UnitPrice < 0
"""

DEDUPE_AUDIT_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                                       UnitPrice, CustomerID, Country FROM invoice_lines x
                                WHERE x.source_file = o.source_file)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode, InvoiceDate, CustomerID
                                FROM invoice_lines x WHERE x.source_file = o.source_file)) AS distinct_keys
  FROM invoice_lines o GROUP BY source_file
  UNION ALL
  SELECT NULL, (SELECT count(*) FROM invoice_lines),
         (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                                       UnitPrice, CustomerID, Country FROM invoice_lines)),
         (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode, InvoiceDate, CustomerID FROM invoice_lines)))
SELECT source_file, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(distinct_keys AS BIGINT) AS distinct_keys, CAST(rows - distinct_rows AS BIGINT) AS exact_repeats,
       CAST(distinct_rows - distinct_keys AS BIGINT) AS key_conflicts
FROM f
"""

UNMATCHED_COUNTRIES_SQL = STAR_SCHEMA_CTES + """
SELECT Country AS country, count(*) AS lines, count(DISTINCT CustomerID) AS customers,
       coalesce(sum(CASE WHEN Quantity > 0 AND UnitPrice > 0 THEN Quantity * UnitPrice END), 0.0) AS revenue
FROM clean_retail r
WHERE NOT EXISTS (SELECT 1 FROM clean_country c WHERE c.nicename = r.Country)
GROUP BY Country
"""

QUARANTINE_INVALID_LINES_SQL = STAR_SCHEMA_CTES + """
SELECT InvoiceNo, StockCode, InvoiceDate, CustomerID, Quantity, UnitPrice,
  CASE WHEN Quantity IS NULL OR Quantity <= 0 THEN 'quantity_not_positive'
       WHEN InvoiceDate IS NULL THEN 'no_date'
       WHEN StockCode IS NULL THEN 'no_stock_code'
       WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'price_not_positive'
       WHEN CustomerID IS NULL THEN 'no_customer' END AS reason
FROM clean_retail
WHERE Quantity IS NULL OR Quantity <= 0 OR InvoiceDate IS NULL OR StockCode IS NULL
   OR UnitPrice IS NULL OR UnitPrice <= 0 OR CustomerID IS NULL
"""

DATETIME_SPELLING_COLLISIONS_SQL = STAR_SCHEMA_CTES + """
SELECT datetime, count(*) AS spellings, list_sort(list(datetime_id)) AS examples
FROM dim_datetime WHERE datetime IS NOT NULL
GROUP BY datetime HAVING count(*) >= 2
"""

SURROGATE_KEY_COLLISIONS_SQL = STAR_SCHEMA_CTES + """
SELECT 'product' AS dimension, product_id AS key, count(*) AS members
FROM (SELECT DISTINCT product_id, stock_code, description, price FROM dim_product)
GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'customer', customer_id, count(*)
FROM (SELECT DISTINCT md5(CAST(CustomerID AS VARCHAR) || '-' ||
                          coalesce(Country, '_dbt_utils_surrogate_key_null_')) AS customer_id, CustomerID, Country
      FROM clean_retail WHERE CustomerID IS NOT NULL)
GROUP BY customer_id HAVING count(*) >= 2
"""

REVENUE_RECONCILIATION_SQL = STAR_SCHEMA_CTES + """
SELECT (SELECT count(*) FROM fct_invoices) AS fact_lines,
       (SELECT sum(total) FROM fct_invoices) AS fact_revenue,
       (SELECT sum(f.total) FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id) AS month_revenue,
       (SELECT sum(f.total) FROM fct_invoices f JOIN dim_customer c ON f.customer_id = c.customer_id) AS country_revenue
"""

COUNTRY_LOOKUP_CONFORMANCE_SQL = STAR_SCHEMA_CTES + """,
checks AS (
  SELECT 'nicename' AS column_name, 'duplicates' AS "check",
         (SELECT count(*) FROM (SELECT nicename FROM clean_country WHERE nicename IS NOT NULL
                                GROUP BY nicename HAVING count(*) > 1)) AS observed
  UNION ALL SELECT 'iso', 'duplicates', (SELECT count(*) FROM (SELECT iso FROM clean_country WHERE iso IS NOT NULL
                                GROUP BY iso HAVING count(*) > 1))
  UNION ALL SELECT 'iso3', 'duplicates', (SELECT count(*) FROM (SELECT iso3 FROM clean_country WHERE iso3 IS NOT NULL
                                GROUP BY iso3 HAVING count(*) > 1))
  UNION ALL SELECT 'id', 'missing', (SELECT count(*) - count(id) FROM clean_country)
  UNION ALL SELECT 'iso', 'missing', (SELECT count(*) - count(iso) FROM clean_country)
  UNION ALL SELECT 'nicename', 'missing', (SELECT count(*) - count(nicename) FROM clean_country)
  UNION ALL SELECT 'phonecode', 'missing', (SELECT count(*) - count(phonecode) FROM clean_country))
SELECT column_name, "check", CAST(observed AS BIGINT) AS observed,
       CASE WHEN observed = 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM checks
"""

DATE_FORMAT_PROFILE_SQL = STAR_SCHEMA_CTES + """
SELECT CAST(length(r.InvoiceDate) AS INTEGER) AS length,
  CASE WHEN r.InvoiceDate IS NULL THEN NULL
       WHEN length(r.InvoiceDate) = 16 THEN 'day_first'
       WHEN length(r.InvoiceDate) <= 14 THEN 'month_first'
       ELSE 'none' END AS rule,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT r.InvoiceDate) AS BIGINT) AS spellings,
  CAST(count(DISTINCT CASE WHEN f.ts IS NULL THEN r.InvoiceDate END) AS BIGINT) AS unparsed
FROM invoice_lines r LEFT JOIN date_fields f ON r.InvoiceDate = f.d
GROUP BY 1, 2
"""

LATE_REVENUE_BY_MONTH_SQL = STAR_SCHEMA_CTES + """,
fa AS (
  SELECT InvoiceNo, StockCode, InvoiceDate, CustomerID, min(ingested_at) AS first_arrival
  FROM invoice_lines GROUP BY ALL),
lines AS (
  SELECT year(f.ts) AS year, month(f.ts) AS month, r.Quantity * r.UnitPrice AS revenue,
         CAST(timezone('UTC', a.first_arrival) AS DATE) > last_day(CAST(f.ts AS DATE)) + 7 AS late
  FROM clean_retail r
  JOIN fa a ON r.InvoiceNo IS NOT DISTINCT FROM a.InvoiceNo AND r.StockCode IS NOT DISTINCT FROM a.StockCode
           AND r.InvoiceDate IS NOT DISTINCT FROM a.InvoiceDate AND r.CustomerID IS NOT DISTINCT FROM a.CustomerID
  JOIN date_fields f ON r.InvoiceDate = f.d
  LEFT JOIN clean_country c ON r.Country = c.nicename
  WHERE r.Quantity > 0 AND r.StockCode IS NOT NULL AND r.UnitPrice > 0 AND r.CustomerID IS NOT NULL
    AND f.ts IS NOT NULL)
SELECT CAST(year AS BIGINT) AS year, CAST(month AS BIGINT) AS month, count(*) AS lines,
       count(*) FILTER (WHERE late) AS late_lines, sum(revenue) AS revenue,
       coalesce(sum(revenue) FILTER (WHERE late), 0.0) AS late_revenue,
       coalesce(sum(revenue) FILTER (WHERE late), 0.0) / sum(revenue) AS late_share
FROM lines GROUP BY 1, 2
"""
