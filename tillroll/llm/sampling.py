"""Bounded random samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labels have their sizes on the driver and on every executor; more than this is an error.
MOST_CLASSES = 10_000


def sample_per_class(rows: DataFrame, label_column: str, rows_per_class: int, weight_column: str | None = None) -> DataFrame:
    """About ``rows_per_class`` rows of each label, all of them where there are fewer.

    A row's hash over all its columns decides, so the sample doesn't depend on
    partitioning, and rows are picked where they are read. Pass an id column
    along, or copies go in or out together. Rows without a label are left out.
    ``weight_column`` names a column to add: how many rows of its label a row stands for.
    """
    sizes = rows.where(F.col(label_column).isNotNull()).groupBy(label_column).agg(F.count("*").alias("_rows"))
    known = sizes.limit(MOST_CLASSES + 1).collect()
    if len(known) > MOST_CLASSES:
        raise ValueError(f"more than {MOST_CLASSES} labels in {label_column}")
    sizes = F.broadcast(rows.sparkSession.createDataFrame(known, sizes.schema))
    share = F.pmod(F.xxhash64(*rows.columns, F.lit(17)), F.lit(1 << 31)) / float(1 << 31)
    weight = [F.greatest(F.lit(1.0), F.col("_rows") / rows_per_class).alias(weight_column)] if weight_column else []
    return rows.join(sizes, label_column).where(share * F.col("_rows") < rows_per_class).select(*rows.columns, *weight)
