"""The command line builds the warehouse and runs named queries."""

from helpers import tables_dir
from tillroll.__main__ import main


def test_build_and_query(spark, tmp_path, capsys):
    folder = tables_dir("sf0.001")
    assert main(["build", "--tables", folder, "--warehouse", str(tmp_path / "wh")]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 20 and all(line.endswith("pass") for line in lines)
    assert main(["query", "report_year_invoices", "--tables", folder, "--out", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    assert spark.read.parquet(str(tmp_path / "wh" / "report_year_invoices")).count() > 0
