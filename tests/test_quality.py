"""Each kind of check passes on good input and fails on a bad one."""

import pytest

from tillroll.operators.quality import (
    SOURCE_CHECKS,
    Check,
    QualityGateError,
    failed_rows,
    gate,
    run_checks,
)

RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
    "UnitPrice double, CustomerID bigint, Country string"
)


def test_source_check_passes_and_fails(spark):
    good = spark.createDataFrame([], RAW_SCHEMA)
    assert run_checks({"invoice_lines": good}, SOURCE_CHECKS)[0].outcome == "pass"
    no_country = good.drop("Country")
    r = run_checks({"invoice_lines": no_country}, SOURCE_CHECKS)[0]
    assert (r.outcome, r.observed) == ("fail", 1.0)
    int_quantity = good.withColumn("Quantity", good.Quantity.cast("int"))
    assert run_checks({"invoice_lines": int_quantity}, SOURCE_CHECKS)[0].outcome == "fail"
    no_description = good.drop("Description")
    assert run_checks({"invoice_lines": no_description}, SOURCE_CHECKS)[0].outcome == "pass"


def test_missing_counts_nulls_not_empty_strings(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "c string")
    r = run_checks({"t": df}, [Check(1, "s", "t", "missing", column="c")])[0]
    assert (r.observed, r.outcome) == (1.0, "fail")


def test_duplicates_count_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "c string")
    r = run_checks({"t": df}, [Check(1, "s", "t", "duplicates", column="c")])[0]
    assert (r.observed, r.outcome) == (1.0, "fail")


def test_range(spark):
    df = spark.createDataFrame([(-1,), (0,), (6,), (7,), (None,)], "w long")
    r = run_checks({"t": df}, [Check(1, "s", "t", "range", column="w", lo=0, hi=6)])[0]
    assert (r.observed, r.outcome) == (2.0, "fail")


def test_minimum_bounds(spark):
    df = spark.createDataFrame([(0.0,), (3.0,)], "p double")
    ge = run_checks({"t": df}, [Check(1, "s", "t", "min", column="p", op="ge", bound=0.0)])[0]
    gt = run_checks({"t": df}, [Check(2, "s", "t", "min", column="p", op="gt", bound=0.0)])[0]
    assert (ge.outcome, gt.outcome) == ("pass", "fail")
    empty = spark.createDataFrame([], "p double")
    r = run_checks({"t": empty}, [Check(3, "s", "t", "min", column="p", op="gt", bound=0.0)])[0]
    assert (r.observed, r.outcome) == (None, "pass")


def test_failed_rows(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (None,)], "total double")
    r = run_checks({"t": df}, [Check(1, "s", "t", "failed_rows", predicate="total < 0")])[0]
    assert (r.observed, r.outcome) == (1.0, "fail")
    assert failed_rows(df, "total < 0").count() == 1


def test_missing_table_or_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "x long")
    results = run_checks(
        {"t": df},
        [Check(1, "s", "t", "missing", column="y"), Check(2, "s", "absent", "missing", column="x")],
    )
    assert [r.outcome for r in results] == ["error", "error"]
    with pytest.raises(QualityGateError, match="check 1"):
        gate(results)
