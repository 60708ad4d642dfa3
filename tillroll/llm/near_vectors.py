"""Near-duplicate vectors by cosine, found in sorted passes.

In each pass every vector gets the signs of its projections on random
directions, joined into one code. Sorting by code brings similar vectors close
together, and each vector is compared with its neighbours within a window of
fixed length. Different directions give each pass another order, so a pair
missed in one pass meets in others. How many passes that takes depends on how
many vectors there are and how densely they lie, and is worked out from a
sample; see ``spread_of``. The links of all passes together form the
groups; inside a group all pairs are compared once more, block by block, so
that links are counted in full however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.components import connected_components
from tillroll.llm.workspace import Workspace
from tillroll.session import read_table

LEAST_PASSES = 16
CODE_BITS = 48
WINDOW = 512

#: Expected share of pairs exactly at the limit that meet in no pass.
MISSED = 1e-4

#: Vectors of each length from which their centre and density are estimated.
SAMPLE = 1000

#: Codes are numbered within cells of equal first bits, so no task numbers a whole pass.
CELL_BITS = 12


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not NULL or zero, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vector_groups(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """One row per vector: how many others it is linked with, and its group.

    Two vectors of equal length are linked if their cosine, in double precision,
    is at least ``cosine``. Returns ``id_column``, n_links (other rows linked
    directly), component_id (smallest id reachable by links, itself included)
    and kept (it is that smallest id).

    NULL and zero vectors and those with NULL or non-finite components are
    linked with nothing. Repeated rows are linked with each other. A NULL id
    joins its group but never names it, and is never kept. An empty table gives
    an empty result; other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "near-vectors")
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    given = given.select("id", "vector", F.when(usable("vector"), F.xxhash64("vector")).alias("node"))
    distinct = given.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("id")
    )
    distinct = work.save(distinct.withColumn("length", F.size("vector")), "distinct")

    windows = neighbour_windows(distinct, spread_of(distinct, cosine))
    near = _in_groups(windows.join(distinct.select("node", "vector"), "node"), ["length", "pass", "window"], _links(cosine), "a long, b long")
    roots = connected_components(near.distinct(), work, "groups")

    grouped = distinct.join(roots, "node")
    blocks = grouped.groupBy("root").agg(F.ceil(F.count("*") / WINDOW).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.least(i, own) * F.col("blocks") + F.greatest(i, own))
    dealt = grouped.join(blocks, "root").select(
        "root", F.explode(meets).alias("pair"), own.alias("block"), (own * F.col("blocks") + own).alias("own_pair"), "node", "copies", "vector"
    )
    counted = _in_groups(dealt, ["root", "pair"], _counts(cosine), "node long, n_links long")
    counted = counted.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    named = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    found = distinct.select("node", "copies", "id").join(roots, "node", "left").join(named, "root", "left").join(counted, "node", "left")
    found = work.save(
        found.select(
            "node",
            (F.coalesce("n_links", "copies") - 1).alias("n_links"),
            F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        ),
        "found",
    )
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return given.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def spread_of(distinct: DataFrame, cosine: float) -> dict[int, tuple[np.ndarray, int]]:
    """For each length of vectors, the centre of their directions and the passes needed to miss no more than ``MISSED``."""
    sizes = distinct.groupBy("length").agg(F.count("*").alias("rows"))
    share = F.pmod("node", F.lit(1 << 31)) / float(1 << 31)
    sample = distinct.join(F.broadcast(sizes), "length").where(share * F.col("rows") < SAMPLE)
    found = sample.select("length", "rows", "node", "vector").toArrow().sort_by([("length", "ascending"), ("node", "ascending")])
    lengths, rows, vectors = np.asarray(found["length"]), np.asarray(found["rows"]), found["vector"].combine_chunks()
    out = {}
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        x = _directions(np.asarray(vectors.take(pa.array(own)).flatten()).reshape(len(own), int(length)))
        out[int(length)] = x.mean(axis=0), passes_needed(x, int(rows[own[0]]), cosine)
    return out


def passes_needed(sample: np.ndarray, rows: int, cosine: float) -> int:
    """Passes after which a pair at the limit is expected to have met, but for a share of ``MISSED``.

    Two vectors agree in each bit of their codes with a chance given by the
    angle between them, seen from the centre. So the sample tells how many
    unlinked vectors share a vector's first bits, and with that the chance that
    a neighbour at the limit lies within a window of it. Linked vectors don't
    count: where they fill a window, they join the group all the same.
    """
    linked = sample @ sample.T >= cosine
    x = sample - sample.mean(axis=0)
    size = np.maximum(np.linalg.norm(x, axis=1), 1e-9)
    agree = np.where(linked, 0, 1 - np.arccos(np.clip(x @ x.T / np.outer(size, size), -1, 1)) / np.pi)
    near = 1 - np.arccos(np.clip(1 - (1 - cosine) / size**2, -1, 1)) / np.pi
    meets, sharing, kept = np.zeros(len(x)), (~linked).astype(float), np.ones(len(x))
    for _ in range(CODE_BITS + 1):
        meets = np.maximum(meets, kept * np.minimum(1, WINDOW / np.maximum(rows * sharing.mean(axis=1), 1)))
        sharing, kept = sharing * agree, kept * near
    enough = LEAST_PASSES
    while ((1 - meets) ** enough).mean() > MISSED:
        enough += 1 + enough // 16
    return enough


def _directions(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, whatever their size."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_windows(distinct: DataFrame, spread: dict[int, tuple[np.ndarray, int]]) -> DataFrame:
    """(length, pass, window, node): every node in two overlapping windows of each pass's order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            lengths = np.asarray(batch["length"])
            for length in np.unique(lengths).tolist():
                centre, passes = spread[length]
                own = np.flatnonzero(lengths == length)
                part = batch.take(pa.array(own))
                nodes = np.asarray(part["node"])
                x = _directions(np.asarray(part["vector"].flatten()).reshape(len(own), length)) - centre
                for number in range(passes):
                    if (length, number) not in drawn:
                        drawn[length, number] = np.random.default_rng([7, number]).standard_normal((length, CODE_BITS))
                    codes = (x @ drawn[length, number] > 0) @ (1 << np.arange(CODE_BITS - 1, -1, -1, dtype=np.int64))
                    same = [pa.array(np.full(len(own), value, np.int32)) for value in (length, number)]
                    yield pa.RecordBatch.from_arrays([pa.array(nodes), *same, pa.array(codes)], ["node", "length", "pass", "code"])

    codes = map_batches(distinct.select("node", "length", "vector"), encode, "node long, length int, pass int, code long")
    codes = codes.withColumn("cell", F.shiftright("code", CODE_BITS - CELL_BITS))
    cells = codes.groupBy("length", "pass", "cell").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("length", "pass").orderBy("cell")) - F.col("rows")
    cells = cells.select("length", "pass", "cell", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "pass", "cell").orderBy("code", F.xxhash64("node", "pass")))
    placed = codes.withColumn("place", place).join(cells, ["length", "pass", "cell"])
    window = F.floor((F.col("before") + F.col("place")) / WINDOW)
    return placed.select("length", "pass", F.explode(F.array(window, window - 1)).alias("window"), "node")


def _in_groups(rows: DataFrame, keys: list[str], function: Callable[[list[dict]], dict], schema: str) -> DataFrame:
    """Apply a function to the rows of each group, which are few enough for one task by construction."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in batches:
            columns = {name: batch[name].to_pylist() for name in batch.schema.names if name != "vector"}
            offsets, values = np.asarray(batch["vector"].offsets), np.asarray(batch["vector"].values)
            for i, own in enumerate(zip(*(columns[k] for k in keys), strict=True)):
                if own != key:
                    if group:
                        yield pa.RecordBatch.from_pydict(function(group))
                    key, group = own, []
                group.append({n: c[i] for n, c in columns.items()} | {"vector": values[offsets[i] : offsets[i + 1]]})
        if group:
            yield pa.RecordBatch.from_pydict(function(group))

    return map_batches(rows.repartition(*keys).sortWithinPartitions(*keys), apply, schema)


def _cosines(group: list[dict]) -> np.ndarray:
    x = _directions(np.stack([row["vector"] for row in group]))
    return x @ x.T


def _links(least: float) -> Callable[[list[dict]], dict]:
    """A star over each set of vectors of a window that links join."""

    def link(group: list[dict]) -> dict:
        near, nodes = _cosines(group) >= least, np.array([row["node"] for row in group])
        label = np.full(len(nodes), -1)
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            if label[i] < 0:
                reached = front = np.arange(len(nodes)) == i
                while front.any():
                    front = near[front].any(axis=0) & ~reached
                    reached = reached | front
                label[reached] = i
        joined = np.flatnonzero((label >= 0) & (label != np.arange(len(nodes))))
        return {"a": pa.array(nodes[joined], pa.int64()), "b": pa.array(nodes[label[joined]], pa.int64())}

    return link


def _counts(least: float) -> Callable[[list[dict]], dict]:
    """For each vector, the linked rows in the other block, or in its own (itself included) where a block meets itself."""

    def count(group: list[dict]) -> dict:
        near, blocks = _cosines(group) >= least, np.array([row["block"] for row in group])
        np.fill_diagonal(near, True)
        if group[0]["pair"] != group[0]["own_pair"]:
            near &= blocks[:, None] != blocks
        links = near @ np.array([row["copies"] for row in group], dtype=np.int64)
        return {"node": pa.array([row["node"] for row in group], pa.int64()), "n_links": pa.array(links, pa.int64())}

    return count


def query_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings at a cosine of 0.95."""
    return near_vector_groups(read_table(spark, tables_dir, "embeddings"))
