"""Intermediate tables of one run, in the session's shared checkpoint folder.

Long jobs cut their lineage by writing a table and reading it back: a lost
executor then costs a few tasks, not the whole chain. Only tables that the
same workspace wrote are ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder holding the intermediate tables of one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._written: dict[str, str] = {}
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows once and return a DataFrame that reads them back.

        The shuffle files behind them go at once; otherwise those of all steps
        would fill the disks until the driver happens to collect its garbage.
        """
        self._count += 1
        path = f"{self.folder}/{self._count:03d}-{name}"
        usual = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, usual)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        """Remove tables that this workspace wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(conf).delete(path, True)
