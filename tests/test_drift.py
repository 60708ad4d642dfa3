"""Drift between deliveries, against distances worked out from all values."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tillroll.plans.drift import delivery_drift, store_summaries

COLS = "source_file string, ingested_at timestamp, Quantity long, UnitPrice double"


def exact_distance(own, earlier):
    at = np.concatenate([own, earlier])
    return np.abs(np.searchsorted(np.sort(own), at, "right") / len(own) - np.searchsorted(np.sort(earlier), at, "right") / len(earlier)).max()


@pytest.mark.parametrize("factor", [1.0, 0.0037])
def test_distances_and_outcomes(spark, tmp_path, factor):
    # made-up deliveries: the sixth has prices in another currency, the fourth no prices at all
    rng, lines = random.Random(3), []
    for d in range(11):
        for _ in range(rng.randint(300, 1500)):
            price = round(rng.lognormvariate(1, 1), 2) * (1.9 if d == 5 else 1) * factor
            lines.append((f"file{d:02}", datetime(2024, 1, 1) + timedelta(days=d), rng.choice([1, 1, 1, 2, 6, 12, None]), None if d == 3 else price))
    table = spark.createDataFrame(lines, COLS)
    store = str(tmp_path / "summaries")
    store_summaries(table.where("source_file < 'file07'"), store)
    summaries = store_summaries(table, store)
    assert summaries.count() == 22 and store_summaries(table, store).count() == 22
    found = {(r.source_file, r.column_name): r for r in delivery_drift(summaries).collect()}
    assert len(found) == 22
    for c, column in ((2, "Quantity"), (3, "UnitPrice")):
        for d in range(11):
            row, own = found[f"file{d:02}", column], [x[c] for x in lines if x[0] == f"file{d:02}" and x[c] is not None]
            earlier = [x[c] for x in lines if x[0] < f"file{d:02}" and x[c] is not None]
            assert (row.n, row.earlier_n) == (len(own), len(earlier))
            if own and earlier:
                assert abs(row.distance - exact_distance(np.array(own), np.array(earlier))) < 0.0075
                assert row.allowed == pytest.approx(0.05 + 2 * (1 / len(own) + 1 / len(earlier)) ** 0.5)
            else:
                assert row.distance is None and row.allowed is None
            assert row.outcome == ("fail" if (d, column) == (5, "UnitPrice") else "pass")


def test_no_deliveries(spark, tmp_path):
    assert delivery_drift(store_summaries(spark.createDataFrame([], COLS), str(tmp_path / "summaries"))).count() == 0
