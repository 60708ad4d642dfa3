"""File readers by URI, on small files the test writes itself."""

import json

from tillroll.sources import files as FS

SCHEMA = FS.RETAIL_CSV_SCHEMA


def write(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_csv_scan_quotes_spaces_and_na(spark, tmp_path):
    # made-up delivery
    write(tmp_path / "in" / "a.csv", b'InvoiceNo,Description,Quantity,Country\n1,"a ""q"", b",3,NA\n2, padded ,4,France\n')
    rows = FS.csv_scan(spark, str(tmp_path / "in")).orderBy("InvoiceNo").collect()
    assert rows[0].Description == 'a "q", b' and rows[0].Country == "NA"
    assert rows[1].Description == " padded "
    assert dict(FS.csv_scan(spark, str(tmp_path / "in")).dtypes)["Quantity"] == "bigint"


def test_csv_skip_malformed_is_independent_of_projection(spark, tmp_path):
    # made-up delivery: a good line, too few fields, too many fields, text in a number
    body = (
        b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        b"1,K1,MUG,2,3/7/23 9:05,2.5,7,France\n"
        b"2,K2,MUG,2,3/7/23 9:05\n"
        b"3,K3,MUG,2,3/7/23 9:05,2.5,7,France,extra\n"
        b"4,K4,MUG,twelve,3/7/23 9:05,2.5,7,France\n"
    )
    write(tmp_path / "in" / "a.csv", body)
    good, rejects = FS.csv_skip_malformed(spark, str(tmp_path / "in"), SCHEMA, str(tmp_path / "parsed"))
    assert good.count() == 1 and rejects.count() == 3
    assert good.select("InvoiceNo").count() == 1
    assert good.count() + rejects.count() == 4


def test_repair_utf8_files(spark, tmp_path):
    # made-up bytes: a Latin-1 pound sign and accented letter
    write(tmp_path / "in" / "a.txt", b"A\xa3B\nCR\xe9ME\r\nplain\n")
    rows = FS.repair_utf8_files(spark, str(tmp_path / "in")).collect()
    texts = sorted((r.text, r.repaired) for r in rows)
    assert texts == sorted([("A�B", True), ("CR�ME", True), ("plain", False)])


def test_json_file_wrap(spark, tmp_path):
    body = '[{"InvoiceNo": "1", "Description": "CRÈME \\"JAR\\""}]\n{truncated'
    write(tmp_path / "in" / "a.json", body.encode())
    write(tmp_path / "in" / "b.json", b"")
    rows = {r.source_uri.rsplit("/", 1)[-1]: r for r in FS.json_file_wrap(spark, str(tmp_path / "in")).collect()}
    assert json.loads(rows["a.json"].wrapped) == body and rows["a.json"].chars == len(body)
    assert "b.json" not in rows  # empty files yield no row from Spark's file sources
