"""Connected components of a graph given as a table of links.

Alternating star operations: the large-star step links every node's larger
neighbours to its smallest neighbour, the small-star step links its smaller
neighbours to the smallest of them. Both keep connectivity and end in one star
per component, after a number of passes that grows with the logarithm of the
longest path. Every step is a grouping with partial aggregation and a join, so
a node with millions of links is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.workspace import Workspace

LINKS = "a long, b long"


def connected_components(links: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """(node, root) for every node with a link; root is the component's smallest node.

    ``links`` has long columns a and b. Loops, repeated links and either
    direction are allowed; links with a NULL end are ignored. Without links the
    result is empty.
    """
    links = links.where("a != b")
    stars = work.save(map_batches(links, _forest, LINKS).distinct(), f"{name}-0")
    seen, step = None, 0
    while (mark := _fingerprint(stars)) != seen:
        seen, step = mark, step + 1
        stars = work.save(_small_star(_large_star(stars)), f"{name}-{step}")
        work.discard(f"{name}-{step - 1}")
    roots = stars.select("b").distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))


def _fingerprint(stars: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    row = stars.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.pmod(hashed, F.lit(1 << 31)))).first()
    return tuple(row)


def _large_star(stars: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of the node and its neighbours; a > b."""
    both = stars.union(stars.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them; a > b."""
    least = stars.groupBy("a").agg(F.min("b").alias("root"))
    moved = stars.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", "root")).distinct()


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one partition's links by stars over the same components, so later passes move less."""
    parent: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            union(parent, a, b)
    pairs = [(a, root) for a in parent if (root := find(parent, a)) != a]
    if pairs:
        a, b = zip(*pairs, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def find(parent: dict[int, int], x: int) -> int:
    """The root of x, shortening the path to it."""
    root = x
    while (up := parent.get(root, root)) != root:
        root = up
    while x != root:
        parent[x], x = root, parent.get(x, x)
    return root


def union(parent: dict[int, int], a: int, b: int) -> None:
    """Put a and b under the smaller of their two roots."""
    a, b = find(parent, a), find(parent, b)
    parent[max(a, b)] = parent.setdefault(min(a, b), min(a, b))
