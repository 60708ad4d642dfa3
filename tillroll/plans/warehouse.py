"""Materialised star schema shared by the reports and analytics queries.

``clean_retail`` feeds all three dimensions and the fact; written once, it is
deduplicated once. Dimensions are written before the fact so that the fact's
joins are planned against real file sizes: small dimensions are broadcast, and
for large ones only the fact's distinct keys are shuffled.

Within one Spark application each layer of a given input folder is built once,
when a query first needs it, and reused by all others unless the input files
change.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.models import (
    COUNTRY_TABLE,
    RAW_TABLE,
    Star,
    clean_country,
    clean_retail,
    dim_customer,
    dim_datetime,
    dim_product,
    fct_invoices,
)
from tillroll.session import read_table, run_folder, table_path
from tillroll.sources.tables import file_signature, write_table, write_tables

_lock = threading.Lock()
_built: dict[tuple, SharedStar] = {}


def materialize_star(
    raw: DataFrame, countries: DataFrame, folder: str, strict: bool = False
) -> Star:
    """Write every layer of the star schema under ``folder`` and return readers of them."""
    first = write_tables({"clean_retail": clean_retail(raw), "clean_country": clean_country(countries)}, folder)
    clean, lookup = first["clean_retail"], first["clean_country"]
    dims = write_tables(
        {
            "dim_customer": dim_customer(clean, lookup),
            "dim_product": dim_product(clean),
            "dim_datetime": dim_datetime(clean, strict=strict),
        },
        folder,
    )
    customers, products, dates = dims["dim_customer"], dims["dim_product"], dims["dim_datetime"]
    fact = write_table(fct_invoices(clean, dates, products, customers, f"{folder}/fact_keys"), f"{folder}/fct_invoices")
    return Star(clean, lookup, customers, products, dates, fact, folder)


class SharedStar:
    """The star schema of a folder of tables, each layer written when it is first asked for.

    Has the attributes of :class:`Star`. A query that needs the product
    dimension alone never reads the country lookup, and one that needs the
    lookup alone never reads the invoice lines.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str):
        self.spark, self.tables_dir, self.folder = spark, tables_dir, folder
        self._lock, self._layers = threading.RLock(), {}

    def _layer(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if name not in self._layers:
                self._layers[name] = write_table(build(), f"{self.folder}/{name}")
            return self._layers[name]

    @property
    def clean(self) -> DataFrame:
        return self._layer("clean_retail", lambda: clean_retail(read_table(self.spark, self.tables_dir, RAW_TABLE)))

    @property
    def countries(self) -> DataFrame:
        return self._layer("clean_country", lambda: clean_country(read_table(self.spark, self.tables_dir, COUNTRY_TABLE)))

    @property
    def dim_customer(self) -> DataFrame:
        return self._layer("dim_customer", lambda: dim_customer(self.clean, self.countries))

    @property
    def dim_product(self) -> DataFrame:
        return self._layer("dim_product", lambda: dim_product(self.clean))

    @property
    def dim_datetime(self) -> DataFrame:
        return self._layer("dim_datetime", lambda: dim_datetime(self.clean))

    @property
    def fact(self) -> DataFrame:
        return self._layer(
            "fct_invoices",
            lambda: fct_invoices(
                self.clean, self.dim_datetime, self.dim_product, self.dim_customer, f"{self.folder}/fact_keys"
            ),
        )


def warehouse_star(spark: SparkSession, tables_dir: str) -> SharedStar:
    """The star schema of the raw tables in ``tables_dir``, shared by all queries of an application."""
    inputs = [file_signature(spark, table_path(tables_dir, t)) for t in (RAW_TABLE, COUNTRY_TABLE)]
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), *inputs)
    with _lock:
        if key not in _built:
            _built[key] = SharedStar(spark, tables_dir, run_folder(spark, "star"))
        return _built[key]


def query_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_star(spark, tables_dir).dim_customer


def query_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_star(spark, tables_dir).dim_product


def query_dim_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_star(spark, tables_dir).dim_datetime


def query_fct_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_star(spark, tables_dir).fact
