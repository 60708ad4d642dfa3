"""End-to-end batch jobs: source check, star schema, transform checks, reports, report checks.

``build_warehouse`` runs the whole chain as one Spark application. Each layer
is written as Parquet tables under a warehouse folder, replacing earlier
content, and each gate stops the job before the next layer is written when a
check fails or errors. ``clean_retail`` is written once and read by the three
dimensions and the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.quality import (
    REPORT_CHECKS,
    SOURCE_CHECKS,
    TRANSFORM_CHECKS,
    CheckResult,
    QualityGateError,
    gate,
    results_frame,
    run_checks,
)
from tillroll.plans.models import RAW_TABLE, Star, read_inputs
from tillroll.plans.reports import report_customer_invoices, report_product_invoices, report_year_invoices
from tillroll.plans.warehouse import materialize_star, warehouse_star
from tillroll.session import run_folder
from tillroll.sources.tables import write_tables



def source_checks(raw: DataFrame) -> list[CheckResult]:
    """Check 1: the raw table has the required columns with the required types."""
    return run_checks({RAW_TABLE: raw}, SOURCE_CHECKS)


def transform_checks(star: Star) -> list[CheckResult]:
    """Checks 2 to 15 on the three dimensions and the fact."""
    tables = {
        "dim_customer": star.dim_customer,
        "dim_datetime": star.dim_datetime,
        "dim_product": star.dim_product,
        "fct_invoices": star.fact,
    }
    return run_checks(tables, TRANSFORM_CHECKS)


def build_reports(star: Star) -> dict[str, DataFrame]:
    return {
        "report_customer_invoices": report_customer_invoices(star.fact, star.dim_customer),
        "report_product_invoices": report_product_invoices(star.fact, star.dim_product),
        "report_year_invoices": report_year_invoices(star.fact, star.dim_datetime),
    }


def report_checks(reports: dict[str, DataFrame]) -> list[CheckResult]:
    """Checks 16 to 20 on the three reports."""
    return run_checks(reports, REPORT_CHECKS)


def transform_stage(raw: DataFrame, countries: DataFrame, folder: str, strict: bool = False) -> tuple[Star, list[CheckResult]]:
    """Write the cleaned views, dimensions and fact under ``folder``, then gate on checks 2-15.

    Raises :class:`QualityGateError` naming the failed checks; nothing
    downstream should run then.
    """
    star = materialize_star(raw, countries, folder, strict=strict)
    return star, gate(transform_checks(star))


def report_stage(star: Star, folder: str) -> tuple[dict[str, DataFrame], list[CheckResult]]:
    """Write the three reports under ``folder``, then gate on checks 16-20.

    The report tables stay written when a check fails.
    """
    written = write_tables(build_reports(star), folder)
    return written, gate(report_checks(written))


def build_warehouse(raw: DataFrame, countries: DataFrame, folder: str, strict: bool = False) -> list[CheckResult]:
    """Run the whole batch job into ``folder`` and return the 20 check results.

    Raises :class:`QualityGateError` at the first failing gate; its
    ``results`` hold the results of every suite that ran.
    """
    results: list[CheckResult] = []

    def stage(new: Sequence[CheckResult]) -> None:
        results.extend(new)
        if any(r.outcome != "pass" for r in new):
            raise QualityGateError(results)

    stage(source_checks(raw))
    star = materialize_star(raw, countries, folder, strict=strict)
    stage(transform_checks(star))
    written = write_tables(build_reports(star), folder)
    stage(report_checks(written))
    return results


def _results_or_failures(spark: SparkSession, run) -> DataFrame:
    try:
        results = run()
    except QualityGateError as err:
        results = err.results
    return results_frame(spark, results)


def query_build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check results of a full warehouse build (failing gates stop later suites)."""
    raw, countries = read_inputs(spark, tables_dir)
    folder = run_folder(spark, "warehouse")
    return _results_or_failures(spark, lambda: build_warehouse(raw, countries, folder))


def query_transform_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check results of the transform stage, after writing its six tables."""
    raw, countries = read_inputs(spark, tables_dir)
    folder = run_folder(spark, "transform")
    return _results_or_failures(spark, lambda: transform_stage(raw, countries, folder)[1])


def query_report_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check results of the report stage over the materialised star schema."""
    star = warehouse_star(spark, tables_dir)
    folder = run_folder(spark, "reports")
    return _results_or_failures(spark, lambda: report_stage(star, folder)[1])


def query_check_suite_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = read_inputs(spark, tables_dir)
    return results_frame(spark, source_checks(raw))


def query_check_suite_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_frame(spark, transform_checks(warehouse_star(spark, tables_dir)))


def query_check_suite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_frame(spark, report_checks(build_reports(warehouse_star(spark, tables_dir))))
