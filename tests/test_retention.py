"""Lapsed customers get stand-in numbers, and all reports stay as they are."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

from helpers import normalise, tables_dir
from tillroll.plans.models import build_star, read_inputs
from tillroll.plans.pipeline import build_reports
from tillroll.plans.retention import forget_and_rebuild, forget_lapsed_customers
from tillroll.session import checkpoint_root


def test_lines_and_reports_stay_the_same(spark, tmp_path):
    raw, countries = read_inputs(spark, tables_dir("sf0.001"))
    kept = forget_and_rebuild(raw, countries, str(tmp_path), days=200)
    assert kept.columns == [*raw.columns, "replaced"]
    before, after = raw.collect(), kept.collect()
    newest, last = max(r.ingested_at for r in before), {}
    for r in before:
        last[r.CustomerID] = max(r.ingested_at, last.get(r.CustomerID, r.ingested_at))
    lapsed = {c for c, at in last.items() if c is not None and newest - at > timedelta(days=200)}
    others = lambda r: tuple(r[c] for c in raw.columns if c != "CustomerID")
    stand_ins = {r.CustomerID for r in after if r.replaced}
    assert len(stand_ins) == len(lapsed) > 10 and not stand_ins & set(last)
    assert Counter((others(r), None if r.CustomerID in lapsed else r.CustomerID, r.CustomerID in lapsed) for r in before) == Counter(
        (others(r), None if r.replaced else r.CustomerID, r.replaced) for r in after
    )
    # lines of one customer keep one number
    def lines_by_customer(rows):
        found = defaultdict(Counter)
        for r in rows:
            found[r.CustomerID][others(r)] += 1
        return Counter(frozenset(lines.items()) for lines in found.values())

    assert lines_by_customer(r for r in before if r.CustomerID in lapsed) == lines_by_customer(r for r in after if r.replaced)
    for name, report in build_reports(build_star(raw, countries)).items():
        # product keys hold no customer number, so even the keys stay
        assert normalise(report.collect(), 4) == normalise(spark.read.parquet(str(tmp_path / name)).collect(), 4)
    assert not list(Path(checkpoint_root(spark), "tillroll").glob("stand-ins-*"))


def test_a_customer_of_exactly_a_year_stays(spark, tmp_path):
    # made-up lines: customer 1 was last seen 365 days before the newest line, customer 2 a second earlier
    newest = datetime(2024, 12, 31, 12)
    rows = [(1, newest - timedelta(days=365)), (2, newest - timedelta(days=365, seconds=1)), (2, newest - timedelta(days=400)), (None, newest)]
    schema = "CustomerID long, ingested_at timestamp"
    found = forget_lapsed_customers(spark.createDataFrame(rows, schema), os.path.join(tmp_path, "lines")).collect()
    assert sorted((r.replaced, r.CustomerID or 0) for r in found) == [(False, 0), (False, 1), (True, 3), (True, 3)]
    assert forget_lapsed_customers(spark.createDataFrame([], schema), os.path.join(tmp_path, "none")).count() == 0
