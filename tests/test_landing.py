"""Landing-zone operators: JSON round trips, create-if-absent, per-file loading and seeding."""

import json
from threading import Barrier

import pytest

from helpers import tables_dir
from tillroll.plans.models import query_clean_retail
from tillroll.sources.tables import create_if_absent, move_each

RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
    "UnitPrice double, CustomerID bigint, Country string, source_file string, ingested_at timestamp"
)


def test_create_if_absent(spark, tmp_path):
    path = str(tmp_path / "t")
    assert create_if_absent(spark.range(2), path) is True
    assert create_if_absent(spark.range(5), path) is False
    assert spark.read.parquet(path).count() == 2
    # a table that another tool wrote, without a marker file, is left alone
    other = tmp_path / "other"
    other.mkdir()
    (other / "data.parquet").write_bytes(b"PAR1")
    assert create_if_absent(spark.range(3), str(other)) is False
    assert [p.name for p in other.iterdir()] == ["data.parquet"]
    # an interrupted write leaves no table
    broken = spark.range(3).selectExpr("id", "raise_error('stop')")
    with pytest.raises(Exception, match="stop"):
        create_if_absent(broken, str(tmp_path / "half"))
    assert create_if_absent(spark.range(3), str(tmp_path / "half")) is True
    assert spark.read.parquet(str(tmp_path / "half")).count() == 3


def test_moves_run_side_by_side():
    both = Barrier(2)
    moved = []

    def move(name: str) -> None:
        both.wait(timeout=20)
        moved.append(name)

    move_each(move, iter(["a", "b"]))
    assert sorted(moved) == ["a", "b"]
