"""Session settings and shared working folders.

Jobs that must write intermediate tables (materialised layers, streaming
checkpoints, JSON sinks) write under the cluster's shared checkpoint folder,
read from the session's ``spark.checkpoint.dir`` setting. Only when that
setting is absent, as on a laptop or in tests, is a private local folder
created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "tillroll") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TILLROLL_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_fallback_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the session's checkpoint folder.

    When the session names none (local runs and tests), a private folder is
    created once per application and registered as the checkpoint folder; on
    a cluster a missing setting is an error, since a machine-local folder would
    not be shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _fallback_roots.get(sc.applicationId)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder; jobs write intermediate tables there"
            )
        root = tempfile.mkdtemp(prefix="tillroll-")
        _fallback_roots[sc.applicationId] = root
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tillroll/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read a named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
