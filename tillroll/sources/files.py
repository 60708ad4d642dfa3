"""Readers of delivered files by URI: CSV with or without a schema, CSV split into
good rows and rejects, UTF-8 repair of text files, and whole-file JSON wrapping.

Any Hadoop-compatible URI works (local paths, ``hdfs://``, ``s3a://`` with the
connector on the classpath). Large CSV files are split across tasks by Spark's
reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# The retail columns with the types the source check requires.
RETAIL_CSV_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)


def _csv_reader(spark: SparkSession, header: bool, multiline: bool, options: dict):
    reader = (
        spark.read.option("header", header)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader


def csv_scan(
    spark: SparkSession,
    uri: str,
    schema: T.StructType | str | None = None,
    header: bool = True,
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Read CSV files; without a schema, types are inferred and integers widened to bigint.

    Quoted fields may hold commas and doubled quotes; fields keep their outer
    spaces; the text ``NA`` stays text.
    """
    reader = _csv_reader(spark, header, multiline, options)
    if schema is not None:
        return reader.schema(schema).csv(uri)
    df = reader.option("inferSchema", True).csv(uri)
    return df.select(
        *[
            F.col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, T.IntegerType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_skip_malformed(
    spark: SparkSession,
    uri: str,
    schema: T.StructType,
    folder: str,
    header: bool = True,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files against ``schema`` and split them into good rows and rejected lines.

    A line is rejected when it has too few or too many fields or a value that
    does not fit its column's type. Every column is parsed and written to
    ``folder`` before the split, so which lines are rejected never depends on
    the columns a later query selects.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    parsed = (
        _csv_reader(spark, header, False, options)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(with_corrupt)
        .csv(uri)
        .withColumn("source_uri", F.col("_metadata.file_path"))
    )
    parsed.write.mode("overwrite").parquet(folder)
    frozen = spark.read.parquet(folder)
    good = frozen.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejects = frozen.where(F.col(CORRUPT).isNotNull()).select("source_uri", F.col(CORRUPT).alias("line"))
    return good, rejects


def repair_utf8_files(spark: SparkSession, uri: str) -> DataFrame:
    """The lines of text files with invalid UTF-8 replaced by U+FFFD (never transcoded).

    Returns ``source_uri``, ``text`` and ``repaired`` (whether the line held
    invalid bytes). The text reader keeps each line's raw bytes, so the repair
    sees exactly what was delivered.
    """
    lines = spark.read.text(uri, lineSep="\n")
    raw = F.col("value")
    return lines.select(
        F.col("_metadata.file_path").alias("source_uri"),
        F.regexp_replace(F.make_valid_utf8(raw), r"\r\z", "").alias("text"),
        (~F.is_valid_utf8(raw)).alias("repaired"),
    )


def json_file_wrap(spark: SparkSession, uri: str) -> DataFrame:
    """Each file's whole text as one JSON string document, valid JSON or not.

    Spark's file sources yield no row for an empty file; list files with
    :func:`tillroll.sources.landing.list_files` to account for those.
    """
    files = spark.read.text(uri, wholetext=True).withColumn("__arr", F.to_json(F.array("value")))
    return files.select(
        F.col("_metadata.file_path").alias("source_uri"),
        F.expr("substring(__arr, 2, length(__arr) - 2)").alias("wrapped"),
        F.length("value").cast("bigint").alias("chars"),
    )
