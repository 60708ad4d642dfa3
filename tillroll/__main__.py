"""Command line: build the warehouse, run one query, or ingest delivered CSV files.

    python -m tillroll build  --tables DIR --warehouse DIR
    python -m tillroll query  NAME --tables DIR [--out DIR]
    python -m tillroll ingest --landing DIR --archive DIR --table DIR --quarantine DIR --checkpoint DIR

Run it with ``spark-submit`` on a cluster (the session comes from the
submitted configuration) or plainly with Python for a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillroll.operators.quality import QualityGateError
from tillroll.plans import analytics, approx, audits, models, pipeline, reports, warehouse
from tillroll.sources import deliveries, landing


def _queries() -> dict:
    """Every ``query_*`` function of the batch modules, by its name without the prefix."""
    found = {}
    for module in (models, warehouse, reports, pipeline, analytics, audits, approx, deliveries, landing):
        for attr in dir(module):
            if attr.startswith("query_"):
                found[attr.removeprefix("query_")] = getattr(module, attr)
    return found


def _session() -> SparkSession:
    """The session the launcher configured (``spark-submit`` settings, or local defaults)."""
    spark = (
        SparkSession.builder.appName("tillroll")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build and check the star schema and reports")
    b.add_argument("--tables", required=True, help="folder with invoice_lines.parquet and country_lookup.parquet")
    b.add_argument("--warehouse", required=True, help="folder the layers are written to")
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name", choices=sorted(_queries()))
    q.add_argument("--tables", required=True)
    q.add_argument("--out", help="write the result here as Parquet instead of printing it")
    i = sub.add_parser("ingest", help="load every delivered CSV file now in the landing folder once")
    for opt in ("landing", "archive", "table", "quarantine", "checkpoint"):
        i.add_argument(f"--{opt}", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "build":
        raw, countries = models.read_inputs(spark, args.tables)
        try:
            results = pipeline.build_warehouse(raw, countries, args.warehouse)
        except QualityGateError as err:
            print(err, file=sys.stderr)
            return 1
        for r in results:
            print(r.check_no, r.suite, r.table_name, r.column_name or "", r.observed, r.outcome)
        return 0
    if args.command == "query":
        df = _queries()[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0
    from tillroll.streaming.ingest import ingest_and_archive

    ingest_and_archive(spark, args.landing, args.archive, args.table, args.quarantine, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
