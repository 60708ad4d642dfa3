"""Deliveries whose quantities or prices are spread differently from all earlier ones, such as prices in another currency.

Each delivery is summarised once: at most ``POINTS`` values per column, with the
number of lines up to each. A new delivery is compared with the stored summaries,
so earlier lines are never read again. Summaries keep ranks, not widths, so they
are as exact for cents as for thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.models import RAW_TABLE
from tillroll.session import read_table, run_folder
from tillroll.sources.tables import table_exists

COLUMNS = ("Quantity", "UnitPrice")

#: Values kept per summary. A share read from a delivery's summary is off by less than 1 / POINTS,
#: one from several deliveries together by less than 2 / POINTS, a distance by less than 3 / POINTS.
POINTS = 400


def thin_out(counts: DataFrame, group: list[str]) -> DataFrame:
    """Keep the values at which a group's running share passes a multiple of 1 / POINTS; each takes the count since the last.

    ``counts`` has the columns of ``group``, value and count; counts of kept values
    add up to the group's total.
    """
    ordered = Window.partitionBy(*group).orderBy("value")
    running = counts.withColumn("upto", F.sum("count").over(ordered)).withColumn("total", F.sum("count").over(Window.partitionBy(*group)))
    passes = F.expr(f"total > 0 and upto * {POINTS} div greatest(total, 1) > (upto - count) * {POINTS} div greatest(total, 1)")
    kept = running.where(passes).withColumn("count", F.col("upto") - F.coalesce(F.lag("upto").over(ordered), F.lit(0)))
    return kept.select(*group, "value", "count")


def summarise_deliveries(lines: DataFrame) -> DataFrame:
    """source_file, column_name, arrived, n and points (value, count) for each delivery and column; NULL values don't count.

    Lines are first counted per distinct value, so only those are sorted.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in COLUMNS)))
    counts = lines.select("source_file", "ingested_at", values.alias("v")).groupBy("source_file", "v.column_name", "v.value")
    counts = counts.agg(F.count("v.value").alias("count"), F.min("ingested_at").alias("arrived"))
    key = ["source_file", "column_name"]
    points = thin_out(counts.where("value is not null").drop("arrived"), key).groupBy(key).agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("points"))
    totals = counts.groupBy(key).agg(F.min("arrived").alias("arrived"), F.sum("count").alias("n"))
    return totals.join(points, key, "left")


def store_summaries(lines: DataFrame, store: str) -> DataFrame:
    """Add summaries of those deliveries in ``lines`` that the table at ``store`` lacks, and return the table.

    A delivery is summarised when it is first seen, so pass all of its lines at once.
    A run that stopped before its files were committed is simply run again.
    """
    spark = lines.sparkSession
    if table_exists(spark, store):
        lines = lines.join(spark.read.parquet(store).select("source_file").distinct(), "source_file", "left_anti")
    summarise_deliveries(lines).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def delivery_drift(summaries: DataFrame) -> DataFrame:
    """Greatest distance between a delivery's distribution and that of all earlier deliveries together, per column.

    Deliveries come in order of arrival, ties by name. ``allowed`` is 0.05 plus twice
    the root of 1/n + 1/earlier_n, and a greater distance is a ``fail``. Without values
    on either side, both are NULL and the outcome is ``pass``.

    Earlier deliveries are taken in blocks of 1, 2, 4 and so on that share a summary,
    so each delivery meets a few blocks and not every delivery before it.
    """
    order = Window.partitionBy("column_name").orderBy("arrived", "source_file")
    before = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = summaries.select("*", (F.row_number().over(order) - 1).alias("position"), F.coalesce(before, F.lit(0)).alias("earlier_n"))
    levels = max(1, summaries.select("source_file").distinct().count().bit_length())
    own = numbered.select("column_name", "position", F.inline("points"))
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    blocks = own.select("*", level).withColumn("block", F.expr("shiftright(position, level)")).where("block % 2 = 0")
    key = ["column_name", "level", "block"]
    blocks = thin_out(blocks.groupBy(*key, "value").agg(F.sum("count").alias("count")), key)
    wanted = numbered.select("column_name", "position", level).withColumn("block", F.expr("shiftright(position, level) - 1")).where("block >= 0 and block % 2 = 0")
    earlier = wanted.join(blocks, key).select("column_name", "position", "value", F.lit(0).alias("own"), F.col("count").alias("earlier"))
    both = own.select("column_name", "position", "value", F.col("count").alias("own"), F.lit(0).alias("earlier")).union(earlier)
    both = both.groupBy("column_name", "position", "value").agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier"))
    upto = Window.partitionBy("column_name", "position").orderBy("value")
    both = both.select("column_name", "position", F.sum("own").over(upto).alias("own"), F.sum("earlier").over(upto).alias("earlier"))
    totals = numbered.where("n > 0 and earlier_n > 0").select("column_name", "position", "n", "earlier_n")
    gap = F.abs(F.col("own") / F.col("n") - F.col("earlier") / F.col("earlier_n"))
    distances = both.join(totals, ["column_name", "position"]).groupBy("column_name", "position").agg(F.max(gap).alias("distance"))
    found = numbered.join(distances, ["column_name", "position"], "left")
    allowed = F.when(F.col("distance").isNotNull(), 0.05 + 2 * F.sqrt(1 / F.nullif("n", F.lit(0)) + 1 / F.nullif("earlier_n", F.lit(0))))
    found = found.withColumn("allowed", allowed).withColumn("outcome", F.when(F.col("distance") > F.col("allowed"), "fail").otherwise("pass"))
    return found.select("source_file", "column_name", "n", "earlier_n", "distance", "allowed", "outcome")


def query_delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_drift(store_summaries(read_table(spark, tables_dir, RAW_TABLE), f"{run_folder(spark, 'drift')}/summaries"))
