"""Python functions over Arrow batches, with this package importable on the workers."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` for functions of this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Jobs started with the package installed everywhere don't need it; jobs
    started from a checkout or a notebook do.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        target = Path(tempfile.mkdtemp(prefix="package-")) / _PACKAGE.name
        sc.addPyFile(shutil.make_archive(str(target), "zip", _PACKAGE.parent, _PACKAGE.name))
        _shipped.add(sc.applicationId)
