"""Table reads and writes: materialised layers, create-if-absent tables and views.

Tables are Parquet folders. A layer written here is read back at once, so the
next layer's plan starts from files with real sizes (which lets the planner
broadcast small dimensions) and from a short lineage (which survives lost
executors without recomputing upstream layers).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, SparkSession


#: Hashed keys don't compress. A dictionary that holds all keys of a task's rows stores each once, not once a row.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(32 << 20)}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a reader of the written files."""
    df.write.mode("overwrite").options(**COMPACT).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(tasks: Mapping[str, Callable[[], object]], max_workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions from separate threads and return their results by name.

    Spark schedules jobs from several threads side by side, so independent
    writes and checks overlap their driver-side planning and share the
    cluster's cores instead of queueing.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables under ``folder`` concurrently; return readers by name."""
    return run_concurrently({name: (lambda n=name, df=df: write_table(df, f"{folder}/{n}")) for name, df in tables.items()})


def _path(spark: SparkSession, path: str):
    """A path and its file system, whichever store it is in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path`` in full: its folder holds Spark's commit marker."""
    p, fs = _path(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(p))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave a commit marker in a folder that holds nothing else, for :func:`table_exists` to find."""
    p, fs = _path(spark, f"{path}/_SUCCESS")
    fs.create(p, True).close()


def move_file(spark: SparkSession, file: str, source: str, target: str) -> None:
    """Move a file, given by its URI, to the place under ``target`` that it has under ``source``.

    Nothing happens if the file has left or its new place is taken.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root, _ = _path(spark, source)
    inside = fs.makeQualified(root).toUri().relativize(p.toUri()).getPath()
    new, _ = _path(spark, f"{target}/{inside}")
    if fs.exists(p) and not fs.exists(new):
        fs.mkdirs(new.getParent())
        if not fs.rename(p, new):
            raise OSError(f"could not move {file} to {new}")


def move_each(move: Callable[[object], None], items: Iterable[object], at_once: int = 16) -> None:
    """Call ``move`` for each item, several at a time: a rename waits for the store, not for this process.

    Items are taken a thousand at a time. The first error stops the rest.
    """
    with ThreadPoolExecutor(at_once) as pool:
        for some in batched(items, 1000):
            list(pool.map(move, some))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, leaving out those that start with ``_`` or ``.``."""
    p, fs = _path(spark, path)
    found = [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []
    return sorted(name for name in found if name[0] not in "_.")


def empty_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """URI and modification time (ms) of the empty files below a folder, which Spark's readers leave out."""
    p, fs = _path(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        f = found.next()
        if not f.getLen() and f.getPath().getName()[0] not in "_.":
            files.append((f.getPath().toUri().toString(), f.getModificationTime()))
    return files


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made itself."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def move_folder(spark: SparkSession, source: str, target: str, missing_only: bool = False) -> None:
    """Move a folder that this run wrote to ``target``.

    A target that exists is an error, or with ``missing_only`` a reason to leave the folder where it is.
    """
    p, fs = _path(spark, source)
    new, _ = _path(spark, target)
    if fs.exists(new):
        if missing_only:
            return
        raise FileExistsError(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(p, new):
        raise OSError(f"could not move {source} to {target}")


def create_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` as a new table at ``path`` unless there are files already.

    Returns True when the table was created and False when it existed, in which
    case nothing is written, appended or merged, whichever tool wrote it. The
    table is written beside its place and moved there when it is complete, so an
    interrupted write leaves no table.
    """
    spark = df.sparkSession
    p, fs = _path(spark, path)
    if fs.exists(p):
        if any(f.getPath().getName()[0] not in "_." for f in fs.listStatus(p)):
            return False
        # an empty folder can't be replaced by a move; Spark fills it when all rows are written
        df.write.mode("append").parquet(path)
        return True
    staging = f"{p.getParent()}/_staging-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    move_folder(spark, staging, path)
    return True


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL without writing it."""
    df.createOrReplaceTempView(name)
    return df


def discard_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def file_signature(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file of a table, in any store, for change detection."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return ()
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        f = found.next()
        files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(files))
