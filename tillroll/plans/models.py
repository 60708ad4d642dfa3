"""The star schema: cleaned views, three dimensions and the invoice-line fact.

Every model is a pure function from DataFrames to a DataFrame; writes happen in
:mod:`tillroll.plans.pipeline`. Grains:

* ``clean_retail``: one raw line per (InvoiceNo, StockCode, InvoiceDate, CustomerID)
* ``clean_country``: one lookup row per country id
* ``dim_customer``: one member per (CustomerID, Country), per matching lookup row
* ``dim_product``: one member per (StockCode, Description, UnitPrice) with a positive price
* ``dim_datetime``: one member per invoice-date spelling
* ``fct_invoices``: one row per positive-quantity clean line per matching dimension rows

Natural columns are made distinct before any key is hashed or any date is
parsed, so each member is hashed and parsed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_parts, line_total, parse_invoice_datetime
from tillroll.functions.keys import customer_key, product_key
from tillroll.operators.relational import first_per_key, first_per_key_unsorted, lookup_left_join, star_join
from tillroll.session import read_table

# The eight columns of an invoice line, in delivery order.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]
# A repeated invoice line shares these four columns.
DEDUPE_KEY = ["InvoiceNo", "StockCode", "InvoiceDate", "CustomerID"]
# The lines of one invoice share these of them.
INVOICE_KEY = ["InvoiceNo", "InvoiceDate", "CustomerID"]
# Among lines of one key, the survivor is the first in this order (ascending, NULLs last).
DEDUPE_ORDER = ["Description", "Quantity", "UnitPrice", "Country"]

COUNTRY_COLUMNS = ["id", "iso", "name", "nicename", "iso3", "numcode", "phonecode"]
COUNTRY_ORDER = ["iso", "name", "nicename", "iso3", "numcode", "phonecode"]

RAW_TABLE = "invoice_lines"
COUNTRY_TABLE = "country_lookup"


def clean_retail(raw: DataFrame) -> DataFrame:
    """Remove repeated invoice lines: one raw line per dedupe key, raw values unchanged.

    Lines that share a key but differ in quantity or price are dropped, never
    summed. No other filter applies.
    """
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw invoice lines lack columns: {', '.join(missing)}")
    return first_per_key_unsorted(raw.select(*RAW_COLUMNS), DEDUPE_KEY, DEDUPE_ORDER, together=INVOICE_KEY)


def clean_country(countries: DataFrame) -> DataFrame:
    """Undo repeated seeding of the country lookup: one row per id."""
    return first_per_key(countries.select(*COUNTRY_COLUMNS), ["id"], COUNTRY_ORDER)


def dim_customer(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer members: distinct (CustomerID, Country) with a key and the country code.

    ``iso`` comes from the lookup row whose display name equals the country
    text exactly; NULL when none does.
    """
    members = clean.where(F.col("CustomerID").isNotNull()).select("CustomerID", "Country").distinct()
    keyed = members.select(
        customer_key("CustomerID", "Country").alias("customer_id"),
        F.col("Country").alias("country"),
    )
    return lookup_left_join(keyed, countries, "country", "nicename", ["iso"]).select(
        "customer_id", "country", "iso"
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """Product members: distinct (StockCode, Description, UnitPrice) with a positive price."""
    members = (
        clean.where(F.col("StockCode").isNotNull() & (F.col("UnitPrice") > 0))
        .select("StockCode", "Description", "UnitPrice")
        .distinct()
    )
    return members.select(
        product_key("StockCode", "Description", "UnitPrice").alias("product_id"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("UnitPrice").alias("price"),
    )


def dim_datetime(clean: DataFrame, strict: bool = False) -> DataFrame:
    """Date members: each distinct invoice-date spelling with its minute and parts."""
    spellings = clean.where(F.col("InvoiceDate").isNotNull()).select("InvoiceDate").distinct()
    parsed = spellings.select(
        F.col("InvoiceDate").alias("datetime_id"),
        parse_invoice_datetime("InvoiceDate", strict=strict).alias("datetime"),
    )
    return parsed.select("datetime_id", "datetime", *calendar_parts("datetime"))


def fact_lines(clean: DataFrame, *extra: str) -> DataFrame:
    """Positive-quantity clean lines with their dimension keys and line total, and any ``extra`` columns."""
    return clean.where(F.col("Quantity") > 0).select(
        F.col("InvoiceNo").alias("invoice_id"),
        F.col("InvoiceDate").alias("datetime_id"),
        product_key("StockCode", "Description", "UnitPrice").alias("product_id"),
        customer_key("CustomerID", "Country").alias("customer_id"),
        F.col("Quantity").alias("quantity"),
        line_total("Quantity", "UnitPrice").alias("total"),
        *extra,
    )


def fct_invoices(
    clean: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame, folder: str | None = None
) -> DataFrame:
    """Invoice-line fact: lines kept once per matching date, product and customer member.

    ``folder`` is for dimensions that are written already, see :func:`star_join`.
    """
    joined = star_join(
        fact_lines(clean),
        [(dates, "datetime_id"), (products, "product_id"), (customers, "customer_id")],
        folder,
    )
    return joined.select("invoice_id", "datetime_id", "product_id", "customer_id", "quantity", "total")


@dataclass
class Star:
    """The cleaned views, dimensions and fact of one build."""

    clean: DataFrame
    countries: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_datetime: DataFrame
    fact: DataFrame
    # Folder the layers were written to, when materialised.
    folder: str | None = None


def build_star(raw: DataFrame, countries: DataFrame, strict: bool = False) -> Star:
    """Lazily define every model of the star schema from the raw inputs."""
    clean = clean_retail(raw)
    lookup = clean_country(countries)
    customers = dim_customer(clean, lookup)
    products = dim_product(clean)
    dates = dim_datetime(clean, strict=strict)
    fact = fct_invoices(clean, dates, products, customers)
    return Star(clean, lookup, customers, products, dates, fact)


def read_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw invoice lines and the country lookup from a folder of tables."""
    return read_table(spark, tables_dir, RAW_TABLE), read_table(spark, tables_dir, COUNTRY_TABLE)


def star_from_tables(spark: SparkSession, tables_dir: str) -> Star:
    raw, countries = read_inputs(spark, tables_dir)
    return build_star(raw, countries)


def query_clean_retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_retail(read_table(spark, tables_dir, RAW_TABLE))


def query_clean_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_country(read_table(spark, tables_dir, COUNTRY_TABLE))


# Reference SQL (DuckDB) for the star schema over views named invoice_lines and
# country_lookup. Each statement below starts with these common table expressions.
STAR_SCHEMA_CTES = """
WITH clean_retail AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY InvoiceNo, StockCode, InvoiceDate, CustomerID
      ORDER BY Description ASC NULLS LAST, Quantity ASC NULLS LAST,
               UnitPrice ASC NULLS LAST, Country ASC NULLS LAST) AS rn
    FROM invoice_lines) WHERE rn = 1
),
clean_country AS (
  SELECT id, iso, name, nicename, iso3, numcode, phonecode
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY iso ASC NULLS LAST, name ASC NULLS LAST, nicename ASC NULLS LAST,
               iso3 ASC NULLS LAST, numcode ASC NULLS LAST, phonecode ASC NULLS LAST) AS rn
    FROM country_lookup) WHERE rn = 1
),
dim_customer AS (
  SELECT md5(CAST(m.CustomerID AS VARCHAR) || '-' ||
             coalesce(m.Country, '_dbt_utils_surrogate_key_null_')) AS customer_id,
         m.Country AS country, c.iso AS iso
  FROM (SELECT DISTINCT CustomerID, Country FROM clean_retail WHERE CustomerID IS NOT NULL) m
  LEFT JOIN clean_country c ON m.Country = c.nicename
),
dim_product AS (
  SELECT md5(StockCode || '-' || coalesce(Description, '_dbt_utils_surrogate_key_null_') || '-' ||
             CAST(UnitPrice AS VARCHAR)) AS product_id,
         StockCode AS stock_code, Description AS description, UnitPrice AS price
  FROM (SELECT DISTINCT StockCode, Description, UnitPrice FROM clean_retail
        WHERE StockCode IS NOT NULL AND UnitPrice > 0)
),
date_spellings AS (
  SELECT DISTINCT InvoiceDate AS d FROM clean_retail WHERE InvoiceDate IS NOT NULL
),
date_fields AS (
  SELECT d,
    CASE
      WHEN length(d) = 16 AND regexp_matches(d, '^\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{1,2}$')
        THEN try_strptime(d, '%d/%m/%Y %H:%M')
      WHEN length(d) <= 14 AND regexp_matches(d, '^\\d{1,2}/\\d{1,2}/\\d{1,2} \\d{1,2}:\\d{1,2}$')
        THEN try_strptime(
          CAST(CASE WHEN CAST(split_part(split_part(d, ' ', 1), '/', 3) AS INTEGER) < 69
                    THEN 2000 ELSE 1900 END
               + CAST(split_part(split_part(d, ' ', 1), '/', 3) AS INTEGER) AS VARCHAR)
          || '-' || lpad(split_part(d, '/', 1), 2, '0')
          || '-' || lpad(split_part(d, '/', 2), 2, '0')
          || ' ' || lpad(split_part(split_part(d, ' ', 2), ':', 1), 2, '0')
          || ':' || lpad(split_part(split_part(d, ' ', 2), ':', 2), 2, '0'),
          '%Y-%m-%d %H:%M')
      ELSE NULL
    END AS ts
  FROM date_spellings
),
dim_datetime AS (
  SELECT d AS datetime_id, ts AS datetime,
         CAST(year(ts) AS BIGINT) AS year, CAST(month(ts) AS BIGINT) AS month,
         CAST(day(ts) AS BIGINT) AS day, CAST(hour(ts) AS BIGINT) AS hour,
         CAST(minute(ts) AS BIGINT) AS minute, CAST(dayofweek(ts) AS BIGINT) AS weekday
  FROM date_fields
),
fact_lines AS (
  SELECT InvoiceNo AS invoice_id, InvoiceDate AS datetime_id,
         md5(coalesce(StockCode, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(Description, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(CAST(UnitPrice AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS product_id,
         md5(coalesce(CAST(CustomerID AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(Country, '_dbt_utils_surrogate_key_null_')) AS customer_id,
         Quantity AS quantity, CAST(Quantity * UnitPrice AS DOUBLE) AS total
  FROM clean_retail WHERE Quantity > 0
),
fct_invoices AS (
  SELECT f.invoice_id, f.datetime_id, f.product_id, f.customer_id, f.quantity, f.total
  FROM fact_lines f
  JOIN dim_datetime d ON f.datetime_id = d.datetime_id
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_customer c ON f.customer_id = c.customer_id
)
"""

CLEAN_RETAIL_SQL = STAR_SCHEMA_CTES + "SELECT * FROM clean_retail"
CLEAN_COUNTRY_SQL = STAR_SCHEMA_CTES + "SELECT * FROM clean_country"
DIM_CUSTOMER_SQL = STAR_SCHEMA_CTES + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = STAR_SCHEMA_CTES + "SELECT * FROM dim_product"
DIM_DATETIME_SQL = STAR_SCHEMA_CTES + "SELECT * FROM dim_datetime"
FCT_INVOICES_SQL = STAR_SCHEMA_CTES + "SELECT * FROM fct_invoices"
