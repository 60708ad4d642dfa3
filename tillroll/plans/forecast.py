"""Units that each stock code will probably sell in the current month, to decide what to reorder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.models import STAR_SCHEMA_CTES, Star
from tillroll.plans.warehouse import warehouse_star

#: Smoothing factors that are tried for each stock code.
FACTORS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def monthly_units(star: Star) -> DataFrame:
    """stock_code, month (numbered from year 0) and units of all dated lines of the fact.

    The fact is summed up before each join, so joins meet keys and not lines.
    """
    month = (F.year("datetime") * 12 + F.month("datetime") - 1).alias("month")
    months = star.dim_datetime.where("datetime is not null").select("datetime_id", month)
    units = F.sum("units").alias("units")
    sold = star.fact.groupBy("datetime_id", "product_id").agg(F.sum("quantity").alias("units"))
    sold = sold.join(months, "datetime_id").groupBy("product_id", "month").agg(units)
    return sold.join(star.dim_product.select("product_id", "stock_code"), "product_id").groupBy("stock_code", "month").agg(units)


def smoothed(series: Column, factor: Column) -> Column:
    """error, factor and level of simple exponential smoothing: the level starts at the first value and moves towards each next one."""

    def step(state: Column, value: Column) -> Column:
        gap = value - state["level"]
        return F.struct((state["error"] + gap * gap).alias("error"), (state["level"] + factor * gap).alias("level"))

    start = F.struct(F.lit(0.0).alias("error"), series[0].alias("level"))
    later = F.slice(series, F.lit(2), F.size(series))
    return F.aggregate(later, start, step, lambda s: F.struct(s["error"], factor.alias("factor"), s["level"]))


def monthly_demand_forecast(units: DataFrame) -> DataFrame:
    """A forecast for the latest month of each stock code sold before it, from its months so far.

    Months without sales count as 0. The factor is the one whose levels were closest
    to the months that followed them (least squares; the lowest among those within a
    millionth of it). ``units_so_far`` is what the latest month has already sold.
    """
    current = units.agg(F.max("month").alias("current")).scalar()
    earlier = F.col("month") < F.col("current")
    codes = units.withColumn("current", current).groupBy("stock_code", "current").agg(
        F.min(F.when(earlier, F.col("month"))).alias("first"),
        F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"),
    )
    sold_in = lambda month: F.coalesce(F.try_element_at("sold", month), F.lit(0))
    series = F.transform(F.sequence("first", F.col("current") - 1), lambda m: sold_in(m).cast("double"))
    codes = codes.where("first is not null").withColumn("series", series)
    codes = codes.withColumn("tried", F.transform(F.array(*map(F.lit, FACTORS)), lambda a: smoothed(F.col("series"), a)))
    least = F.array_min(F.transform("tried", lambda t: t["error"]))
    best = F.filter("tried", lambda t: t["error"] <= least * (1 + 1e-6))[0]
    return codes.select(
        "stock_code",
        F.size("series").cast("long").alias("months"),
        best["level"].alias("forecast"),
        sold_in(F.col("current")).alias("units_so_far"),
    )


def query_monthly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_demand_forecast(monthly_units(warehouse_star(spark, tables_dir)))


# Reference SQL (DuckDB): one recursion over the months for all codes and factors.
MONTHLY_DEMAND_FORECAST_SQL = STAR_SCHEMA_CTES.replace("WITH", "WITH RECURSIVE", 1) + """,
units AS (
  SELECT p.stock_code, d.year * 12 + d.month AS m, sum(f.quantity)::BIGINT AS units
  FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id JOIN dim_product p ON f.product_id = p.product_id
  WHERE d.datetime IS NOT NULL GROUP BY 1, 2),
latest AS (SELECT max(m) AS m FROM units),
codes AS (SELECT stock_code, min(m) AS first FROM units WHERE m < (SELECT m FROM latest) GROUP BY 1),
series AS (
  SELECT c.stock_code, c.first, g.m, coalesce(u.units, 0)::DOUBLE AS units
  FROM codes c JOIN (SELECT unnest(range((SELECT min(m) FROM units), (SELECT m FROM latest))) AS m) g ON g.m >= c.first
  LEFT JOIN units u ON u.stock_code = c.stock_code AND u.m = g.m),
levels AS (
  SELECT s.stock_code, s.m, a.k / 10.0::DOUBLE AS a, s.units AS level, 0::DOUBLE AS error
  FROM series s, range(1, 10) a(k) WHERE s.m = s.first
  UNION ALL
  SELECT l.stock_code, s.m, l.a, l.level + l.a * (s.units - l.level), l.error + (s.units - l.level) ** 2
  FROM levels l JOIN series s ON s.stock_code = l.stock_code AND s.m = l.m + 1),
final AS (SELECT *, min(error) OVER (PARTITION BY stock_code) AS least FROM levels WHERE m = (SELECT m FROM latest) - 1)
SELECT c.stock_code, (SELECT m FROM latest) - c.first AS months, f.level AS forecast, coalesce(u.units, 0) AS units_so_far
FROM codes c JOIN (SELECT stock_code, arg_min(level, a) AS level FROM final WHERE error <= least * (1 + 1e-6) GROUP BY 1) f
  ON f.stock_code = c.stock_code
LEFT JOIN units u ON u.stock_code = c.stock_code AND u.m = (SELECT m FROM latest)
"""
