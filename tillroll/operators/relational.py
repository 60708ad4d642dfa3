"""Relational building blocks usable on any table.

Design notes for large inputs:

* ``first_per_key`` is a ``row_number`` window filtered to 1. Spark plans it
  with a partial ``WindowGroupLimit`` before the shuffle, so a hot key sends at
  most one row per map partition across the network. That limit sorts every
  input partition; ``first_per_key_unsorted`` keeps it for hot keys only.
* Joins carry no broadcast hints: the planner and adaptive execution choose from
  the sizes in bytes that they know.
* ``top_k`` is ``orderBy().limit()``, planned as ``TakeOrderedAndProject``:
  each partition keeps its own k best rows, so only k rows per partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import write_table


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first under ``order_by``; NULL keys group together.

    String entries of ``order_by`` sort ascending with NULLs last. Columns of
    ``df`` are returned unchanged.
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    rn = "__first_per_key_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


#: Keys are counted in this many groups; a group with more rows than a task sorts in seconds holds a hot key.
KEY_GROUPS = 1 << 16
HOT_ROWS = 1 << 20
#: As many rows of an invoice line's width are sorted in about a hundred megabytes.
ROWS_PER_TASK = 1 << 19


def repartition_to_sort(df: DataFrame, rows: int, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, which has ``rows`` rows, dealt by ``keys`` into parts that a task sorts in memory.

    The session's number of shuffle partitions holds unless it is too small for
    the table; tasks would then spill all they sort.
    """
    parts = -(-rows // rows_per_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if parts > usual else df.repartition(*keys)


def first_per_key_unsorted(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    hot_rows: int = HOT_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
    together: Sequence[str] | None = None,
) -> DataFrame:
    """``first_per_key`` for large tables whose keys seldom repeat: rows are sorted once, after the shuffle.

    Dropping repeats before the shuffle means sorting each input partition,
    which spills as much as the shuffle writes and drops next to nothing. Only
    keys with more than about ``hot_rows`` rows need it, so that no task gets all
    of them; a count of the key columns finds these. ``df`` is counted at once
    and then read twice, and must give the same rows each time.

    ``together`` names those of the ``keys`` whose equal values stay in one partition
    (all by default). Related rows side by side take less space when written, and
    are combined before later shuffles.
    """
    together = together or keys
    group = F.pmod(F.xxhash64(*together), F.lit(KEY_GROUPS))
    name = "__key_group"
    hot = F.broadcast(df.groupBy(group.alias(name)).count().where(F.col("count") > hot_rows).select(name))
    rows = df.withColumn(name, group)
    spread = repartition_to_sort(rows.join(hot, name, "left_anti").drop(name), df.count(), together, rows_per_task)
    repeated = rows.join(hot, name, "left_semi").drop(name)
    return first_per_key(spread, keys, order_by).union(first_per_key(repeated, keys, order_by))


def lookup_left_join(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` of ``lookup`` where ``df[left_on]`` equals ``lookup[right_on]`` exactly.

    Rows without a match get NULLs; a row matching several lookup rows appears
    once per match.
    """
    right = lookup.select(F.col(right_on).alias("__lookup_key"), *[F.col(c) for c in columns])
    joined = df.join(right, df[left_on] == right["__lookup_key"], "left")
    return joined.drop("__lookup_key")


#: Keys of a dimension with more members may be too many to broadcast.
MANY_MEMBERS = 1 << 16


def star_join(
    fact: DataFrame, dims: Sequence[tuple[DataFrame, str]], folder: str | None = None, many_members: int = MANY_MEMBERS
) -> DataFrame:
    """Inner-join a fact to each dimension on its key, keeping fact columns only.

    A fact row appears once per matching dimension row, as inner joins do.

    Joining a large dimension shuffles the whole fact, though nearly every key
    has just one member. Given a ``folder`` to write to, and dimensions that are
    written already, only the fact's distinct keys are shuffled to find those that
    have none or several; the fact then meets these few.
    """
    out = fact
    for dim, key in dims:
        if folder and dim.count() > many_members:
            out = _join_by_exceptions(out, _keys_to_adjust(fact, dim, key, f"{folder}/{key}"), key)
        else:
            out = out.join(dim.select(F.col(key)), key, "inner")
    return out


def _keys_to_adjust(fact: DataFrame, dim: DataFrame, key: str, path: str) -> DataFrame:
    """The fact's keys that don't have exactly one member, with their number; written, so that joins know their size."""
    members = dim.groupBy(key).agg(F.count(F.lit(1)).alias("__members"))
    used = fact.where(F.col(key).isNotNull()).select(key).distinct()
    counted = used.join(members, key, "left").select(key, F.coalesce("__members", F.lit(0)).cast("int").alias("__members"))
    return write_table(counted.where("__members != 1"), path)


def _join_by_exceptions(fact: DataFrame, odd: DataFrame, key: str) -> DataFrame:
    """Each row of ``fact`` with a key as often as ``odd`` says, or once."""
    found = fact.where(F.col(key).isNotNull()).join(odd, key, "left").where("__members is null or __members > 0")
    times = F.array_repeat(F.lit(0), F.coalesce("__members", F.lit(1)))
    return found.withColumn("__copy", F.explode(times)).drop("__copy", "__members")


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows under ``order``; give a total order so ties are stable."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(
    df: DataFrame,
    value_col: str,
    folder: str,
    rank_col: str = "rank",
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Competition rank of every row by ``value_col`` (ties share a rank), without a single-task window.

    Rows are range-partitioned on the value, so equal values land in the same
    range and ranges are ordered. The range assignment is written under
    ``folder`` to freeze it, each range's row count (one row per range) gives
    its offset, and a rank within each range plus the offset is the global
    rank: 1 + the number of rows with a strictly better value.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    pid = "__range_id"
    ranged = df.repartitionByRange(n, order).withColumn(pid, F.spark_partition_id())
    ranged.write.mode("overwrite").parquet(folder)
    frozen = spark.read.parquet(folder)
    counts = sorted((r[pid], r["count"]) for r in frozen.groupBy(pid).count().collect())
    offsets, running = [], 0
    for p, c in counts:
        offsets.append((p, running))
        running += c
    offset_df = F.broadcast(spark.createDataFrame(offsets, f"{pid} int, __offset long"))
    local = F.rank().over(Window.partitionBy(pid).orderBy(order))
    return (
        frozen.join(offset_df, pid, "inner")
        .withColumn(rank_col, (F.col("__offset") + local).cast("bigint"))
        .drop(pid, "__offset")
    )
