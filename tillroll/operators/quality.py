"""Data-quality checks and the gates between warehouse layers.

A check is a declarative rule on one table. A set of checks is one query that
scans each table once: NULL counts, out-of-range counts, minimums and failed-row
counts are folded into a single ``agg``; duplicate counts need their own grouped
pass; schema checks read only the schema. Only the per-check results (a few rows)
reach the driver.

Each result row is ``(check_no, suite, table_name, column_name, observed,
outcome)`` where outcome is ``pass``, ``fail`` or ``error`` (a missing table or
column).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_no", T.IntegerType()),
        T.StructField("suite", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
    ]
)

# Type names used in check definitions and the Spark types they require.
TYPE_NAMES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Check:
    """One rule on one table.

    kind is one of:

    * ``schema``: ``columns`` (name, type name) pairs must exist with that type;
      observed is the number missing or mistyped
    * ``missing``: observed is the NULL count of ``column``
    * ``duplicates``: observed is the number of distinct non-NULL values of
      ``column`` held by two or more rows
    * ``range``: observed is the number of non-NULL values outside [lo, hi]
    * ``min``: observed is the minimum; fails when it is below ``bound``
      (``op="ge"``) or not above it (``op="gt"``); a NULL minimum passes
    * ``failed_rows``: observed is the number of rows satisfying ``predicate``
    """

    check_no: int
    suite: str
    table: str
    kind: str
    column: str | None = None
    columns: tuple = field(default_factory=tuple)
    lo: float | None = None
    hi: float | None = None
    op: str = "ge"
    bound: float = 0.0
    predicate: str | None = None


@dataclass
class CheckResult:
    check_no: int
    suite: str
    table_name: str
    column_name: str | None
    observed: float | None
    outcome: str

    def as_tuple(self) -> tuple:
        return (self.check_no, self.suite, self.table_name, self.column_name, self.observed, self.outcome)


class QualityGateError(RuntimeError):
    """Raised when a gate finds failed or errored checks; carries every result."""

    def __init__(self, results: Sequence[CheckResult]):
        self.results = list(results)
        bad = [r for r in self.results if r.outcome != "pass"]
        listing = "; ".join(
            f"check {r.check_no} {r.table_name}.{r.column_name or '*'} {r.outcome} (observed {r.observed})"
            for r in bad
        )
        super().__init__(f"{len(bad)} quality check(s) did not pass: {listing}")


def _schema_mismatches(df: DataFrame, columns: Sequence[tuple[str, str]]) -> int:
    fields = {f.name: f.dataType for f in df.schema.fields}
    bad = 0
    for name, type_name in columns:
        if fields.get(name) != TYPE_NAMES[type_name]:
            bad += 1
    return bad


def _metric(check: Check, i: int):
    if check.kind == "failed_rows":
        return F.count_if(F.coalesce(F.expr(check.predicate), F.lit(False))).cast("double").alias(f"m{i}")
    c = F.col(check.column)
    if check.kind == "missing":
        return F.count_if(c.isNull()).cast("double").alias(f"m{i}")
    if check.kind == "range":
        return F.count_if(c.isNotNull() & ~c.between(check.lo, check.hi)).cast("double").alias(f"m{i}")
    if check.kind == "min":
        return F.min(c).cast("double").alias(f"m{i}")
    raise ValueError(f"not a scan metric: {check.kind}")


def _outcome(check: Check, observed: float | None) -> str:
    if check.kind == "min":
        if observed is None:
            return "pass"
        ok = observed > check.bound if check.op == "gt" else observed >= check.bound
        return "pass" if ok else "fail"
    return "pass" if observed == 0 else "fail"


def duplicates(df: DataFrame, column: str) -> DataFrame:
    """One row: how many distinct non-NULL values of ``column`` two or more rows hold."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.agg(F.count_if(F.col("count") > 1).cast("double").alias("observed"))


def run_checks(tables: Mapping[str, DataFrame | None], checks: Sequence[Check]) -> list[CheckResult]:
    """Evaluate ``checks`` against ``tables`` (name to DataFrame) in one query, with one scan per table.

    Tables that aren't written yet are computed on the way; what they have in
    common, such as a dedupe that several models read, is shuffled once.
    """
    results: dict[int, CheckResult] = {}

    def put(ch: Check, observed, outcome):
        results[ch.check_no] = CheckResult(ch.check_no, ch.suite, ch.table, ch.column, observed, outcome)

    by_table: dict[str, list[Check]] = {}
    for ch in checks:
        by_table.setdefault(ch.table, []).append(ch)
    parts: list[DataFrame] = []
    for name, group in by_table.items():
        df, scanned = tables.get(name), []
        for ch in group:
            if df is None or (ch.column is not None and ch.column not in df.columns):
                put(ch, None, "error")
            elif ch.kind == "schema":
                n = float(_schema_mismatches(df, ch.columns))
                put(ch, n, "pass" if n == 0 else "fail")
            elif ch.kind == "duplicates":
                parts.append(duplicates(df, ch.column).select(F.lit(ch.check_no).alias("check_no"), "observed"))
            else:
                scanned.append(ch)
        if scanned:
            row = df.agg(*[_metric(ch, i) for i, ch in enumerate(scanned)])
            metrics = [F.struct(F.lit(ch.check_no).alias("check_no"), F.col(f"m{i}").alias("observed")) for i, ch in enumerate(scanned)]
            parts.append(row.select(F.inline(F.array(*metrics))))
    by_number = {ch.check_no: ch for ch in checks}
    for row in reduce(DataFrame.unionAll, parts).collect() if parts else []:
        put(by_number[row.check_no], row.observed, _outcome(by_number[row.check_no], row.observed))
    return [results[ch.check_no] for ch in checks]


def results_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """The results as a DataFrame, ordered by check number."""
    rows = sorted((r.as_tuple() for r in results), key=lambda t: t[0])
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def gate(results: Sequence[CheckResult]) -> list[CheckResult]:
    """Stop the job with :class:`QualityGateError` unless every check passed."""
    if any(r.outcome != "pass" for r in results):
        raise QualityGateError(results)
    return list(results)


# The configured suites: one source check, fourteen transform checks and five
# report checks, numbered 1 to 20.
SOURCE_CHECKS = [
    Check(
        1,
        "sources",
        "invoice_lines",
        "schema",
        columns=(
            ("InvoiceNo", "string"),
            ("StockCode", "string"),
            ("Quantity", "bigint"),
            ("InvoiceDate", "string"),
            ("UnitPrice", "double"),
            ("CustomerID", "bigint"),
            ("Country", "string"),
        ),
    ),
]

TRANSFORM_CHECKS = [
    Check(2, "transform", "dim_customer", "schema", columns=(("customer_id", "string"), ("country", "string"))),
    Check(3, "transform", "dim_customer", "duplicates", column="customer_id"),
    Check(4, "transform", "dim_customer", "missing", column="customer_id"),
    Check(5, "transform", "dim_datetime", "schema", columns=(("datetime_id", "string"), ("datetime", "timestamp"))),
    Check(6, "transform", "dim_datetime", "range", column="weekday", lo=0, hi=6),
    Check(7, "transform", "dim_datetime", "duplicates", column="datetime_id"),
    Check(8, "transform", "dim_datetime", "missing", column="datetime_id"),
    Check(
        9,
        "transform",
        "dim_product",
        "schema",
        columns=(("product_id", "string"), ("description", "string"), ("price", "double")),
    ),
    Check(10, "transform", "dim_product", "duplicates", column="product_id"),
    Check(11, "transform", "dim_product", "missing", column="product_id"),
    Check(12, "transform", "dim_product", "min", column="price", op="ge", bound=0.0),
    Check(
        13,
        "transform",
        "fct_invoices",
        "schema",
        columns=(
            ("invoice_id", "string"),
            ("datetime_id", "string"),
            ("product_id", "string"),
            ("customer_id", "string"),
            ("quantity", "bigint"),
            ("total", "double"),
        ),
    ),
    Check(14, "transform", "fct_invoices", "missing", column="invoice_id"),
    Check(15, "transform", "fct_invoices", "failed_rows", predicate="total < 0"),
]

REPORT_CHECKS = [
    Check(16, "report", "report_customer_invoices", "missing", column="country"),
    Check(17, "report", "report_customer_invoices", "min", column="total_invoices", op="gt", bound=0.0),
    Check(18, "report", "report_product_invoices", "missing", column="stock_code"),
    Check(19, "report", "report_product_invoices", "min", column="total_quantity_sold", op="gt", bound=0.0),
    Check(20, "report", "report_year_invoices", "min", column="num_invoices", op="ge", bound=0.0),
]

ALL_CHECKS = SOURCE_CHECKS + TRANSFORM_CHECKS + REPORT_CHECKS


def failed_rows(df: DataFrame, predicate: str) -> DataFrame:
    """The rows a failed-rows check reports: those where ``predicate`` is true."""
    return df.where(F.coalesce(F.expr(predicate), F.lit(False)))
