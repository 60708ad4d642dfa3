"""Components of similar texts: MinHash banding, then exact comparison of whole sets.

1. Every text becomes a set of 64-bit members (word or character shingles),
   MinHash minima of the set, and a key per band. Texts with equal sets share
   one node from here on, so thousands of copies cost one comparison.
2. Nodes with a common band key may be similar. Each is linked to the smallest
   node of the bucket, and the components of these candidate links are clusters
   outside of which no similar pair lies.
3. Clusters are compared exactly. A large cluster is dealt into blocks, so no
   task holds all of it, and one of its nodes is sent to every block. Nodes that
   join it there are joined with each other. Only the others then visit all
   other blocks, so a large group of near copies costs linear work. Within a
   block signatures rule out most pairs, full sets decide the rest, and two
   nodes already joined through others need no comparison.
4. The components of the confirmed links are the result.

Nothing is capped: a bucket or cluster of any size is compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.components import connected_components
from tillroll.llm.minhash import MinHasher, short_signature
from tillroll.llm.words import mix
from tillroll.llm.workspace import Workspace

#: Column of texts -> (index of the first text, members, first member of each text) for slices of it.
SetMaker = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]

#: Band keys are grouped in this many parts, each small enough for a task even where a table has billions of keys.
KEY_PARTS = 1 << 12

BLOCK_BYTES = 1 << 24
BLOCK_NODES = 128
MOST_SMALL_BLOCKS = 32

#: Nodes at home in a block, joined with the cluster's first member or not, and nodes that visit it.
JOINED, APART, VISITING = 0, 1, 2


@dataclass(frozen=True)
class Likeness:
    """What counts as similar, and how thoroughly to search for it.

    Two sets are linked when 100 * |A and B| >= percent * |A or B|.
    """

    percent: int = 80
    bands: int = 40
    rows: int = 6

    def hasher(self) -> MinHasher:
        return MinHasher(self.bands, self.rows)

    def least_estimate(self) -> float:
        """Agreement of signatures that a linked pair falls short of once in millions of cases."""
        s = self.percent / 100
        return s - 5 * (s * (1 - s) / (self.bands * self.rows)) ** 0.5


def sign_texts(texts: DataFrame, make_sets: SetMaker, likeness: Likeness) -> DataFrame:
    """(id, text_hash, node, n_members, bands) for each row of (id, text); node is NULL for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = likeness.hasher()
        for batch in batches:
            for first, values, firsts in make_sets(batch["text"]):
                sizes = np.diff(firsts)
                full = sizes > 0
                nodes, keys = np.zeros(len(sizes), np.int64), np.zeros((0, hasher.bands), np.int64)
                if full.any():
                    nodes[full] = set_nodes(values, firsts[:-1][full])
                    keys = hasher.band_keys(hasher.minima(values, firsts))
                offsets = np.concatenate([[0], np.cumsum(full * hasher.bands)]).astype(np.int32)
                part = batch.slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        part["text_hash"],
                        pa.array(nodes, mask=~full),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                    ],
                    ["id", "text_hash", "node", "n_members", "bands"],
                )

    hashed = texts.select("id", F.xxhash64("text").alias("text_hash"), "text")
    return map_batches(hashed, sign, "id long, text_hash long, node long, n_members long, bands array<long>")


_KEYS = "part int, nodes binary, keys binary"


def band_rows(texts: DataFrame, make_sets: SetMaker, likeness: Likeness) -> DataFrame:
    """The key of every band of each row of (node, text), packed by parts; a batch's repeated nodes count once.

    Members may repeat and come in any order, as their minima stay the same.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = likeness.hasher()
        for batch in batches:
            names, at = np.unique(np.asarray(batch["node"]), return_index=True)
            text = batch["text"].take(pa.array(at))
            nodes, keys = [np.zeros(0, np.int64)], [np.zeros((0, hasher.bands), np.int64)]
            for first, values, firsts in make_sets(text):
                full = names[first : first + len(firsts) - 1][np.diff(firsts) > 0]
                if len(full):
                    nodes.append(full)
                    keys.append(hasher.band_keys(hasher.minima(values, firsts)))
            yield _packed(np.repeat(np.concatenate(nodes), hasher.bands), np.concatenate(keys).ravel())

    return map_batches(texts, sign, _KEYS)


def packed_bands(signed: DataFrame) -> DataFrame:
    """The keys of (node, bands), packed by parts like those of ``band_rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.asarray(batch["bands"].value_lengths())
            yield _packed(np.repeat(np.asarray(batch["node"]), counts), np.asarray(batch["bands"].flatten()))

    return map_batches(signed.where("node is not null").select("node", "bands"), pack, _KEYS)


def _packed(nodes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row for each part that has keys, with these and their nodes: far fewer rows to move than one for each key."""
    parts = keys & (KEY_PARTS - 1)
    order = np.argsort(parts.astype(np.uint16), kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    offsets = pa.py_buffer((np.append(starts, len(keys)) * 8).astype(np.int32))
    columns = [pa.Array.from_buffers(pa.binary(), len(found), [None, offsets, pa.py_buffer(x[order])]) for x in (nodes, keys)]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *columns], ["part", "nodes", "keys"])


def set_nodes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, equal for equal sets."""
    return mix(np.add.reduceat(mix(values + np.uint64(1)), starts)).view(np.int64)


def similar_nodes(members: DataFrame, fetch: Callable[[DataFrame], DataFrame], make_sets: SetMaker, likeness: Likeness, work: Workspace) -> DataFrame:
    """(node, root) for every node that is linked with another.

    ``members`` holds the keys of each node's bands, see ``band_rows``. ``fetch``
    takes (node, cluster) for nodes that share a key with others, and returns
    (cluster, node, text), one row for each.
    """
    clusters = connected_components(candidate_links(members), work, "clusters")
    texts = work.save(fetch(clusters.withColumnRenamed("root", "cluster")), "texts")
    links = confirmed_links(texts, make_sets, likeness, work)
    return connected_components(links, work, "similar")


def candidate_links(members: DataFrame) -> DataFrame:
    """Each node linked to the smallest node that shares a band key with it.

    Signing the texts is the dearest step and its keys are the largest table, so
    they are made and shuffled once.
    """

    def link(part: pa.Table) -> pa.Table:
        nodes, keys = (np.frombuffer(b"".join(part[c].to_pylist()), np.int64) for c in ("nodes", "keys"))
        order = np.argsort(keys)
        nodes, keys = nodes[order], keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        least = np.repeat(np.minimum.reduceat(nodes, starts), np.diff(np.append(starts, len(keys))))
        return pa.table({"a": nodes[nodes != least], "b": least[nodes != least]})

    return members.groupBy("part").applyInArrow(link, "a long, b long").distinct()


def confirmed_links(texts: DataFrame, make_sets: SetMaker, likeness: Likeness, work: Workspace) -> DataFrame:
    """Links (a, b) that join all nodes of a cluster whose full sets are similar enough, directly or through others."""
    blocks = texts.groupBy("cluster").agg(
        F.greatest(
            F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES),
            F.least(F.ceil(F.count("*") / BLOCK_NODES), F.lit(MOST_SMALL_BLOCKS)),
        ).alias("blocks"),
        F.min("node").alias("guest"),
    )
    # few clusters are large; written, their number is known, and the texts needn't be shuffled to meet them
    large = work.save(blocks.where("blocks > 1"), "large-clusters")
    own = F.when(F.col("blocks").isNull(), F.lit(0).cast("long")).otherwise(F.pmod(F.xxhash64("node"), "blocks"))
    dealt = texts.join(large, "cluster", "left").withColumn("block", own)
    dealt = dealt.withColumns({"label": F.col("node"), "role": F.lit(None).cast("int")})
    homes = dealt.select(*_MEMBER)
    guests = dealt.where("node = guest").withColumn("block", F.explode(_other_blocks())).select(*_MEMBER)
    # nodes that are joined with a smaller one in their block, each with the smallest
    joined = work.save(_joined_in_blocks(homes.union(guests), make_sets, likeness), "joined")
    labels = joined.groupBy("node").agg(F.min("label").alias("found"))
    dealt = dealt.where("blocks is not null").join(labels, "node", "left").withColumn("label", F.coalesce("found", "node"))
    visited = dealt.where("label != guest").select("cluster").distinct()
    dealt = dealt.join(visited, "cluster", "left_semi")
    homes = dealt.withColumn("role", F.when(F.col("label") == F.col("guest"), JOINED).otherwise(APART)).select(*_MEMBER)
    guests = dealt.where("label != guest").withColumns({"block": F.explode(_other_blocks()), "role": F.lit(VISITING)}).select(*_MEMBER)
    links = joined.union(_joined_in_blocks(homes.union(guests), make_sets, likeness))
    return work.save(links.select(F.col("node").alias("a"), F.col("label").alias("b")).distinct(), "links")


_MEMBER = ["cluster", "block", "node", "label", "role", "text"]


def _other_blocks() -> Column:
    return F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: i != F.col("block"))


def _joined_in_blocks(members: DataFrame, make_sets: SetMaker, likeness: Likeness) -> DataFrame:
    """(node, label) for the nodes of each block that get a new label: the smallest among those joined by similarity.

    Nodes that have the same label already are joined. Nodes with a role are
    compared only where no other block compares them, see ``left_to_compare``.
    """
    together = members.repartition("cluster", "block").sortWithinPartitions("cluster", "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = likeness.hasher()
        for nodes, names, roles, sets in _groups(batches, make_sets):
            first: dict[int, int] = {}
            labels = np.array([first.setdefault(name, i) for i, name in enumerate(names)])
            compared = None if roles[0] is None else left_to_compare(np.array(nodes), np.array(roles))
            linked_pairs(sets, likeness, hasher, labels, compared)
            names = np.array(names, dtype=np.int64)
            least = np.full(len(labels), np.iinfo(np.int64).max)
            np.minimum.at(least, labels, names)
            new = least[labels] != names
            if new.any():
                # a new label joins all that had the old one, so one node of each old label is enough
                old, at = np.unique(names[new], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(old), pa.array(least[labels][new][at])], ["node", "label"])

    return map_batches(together, compare, "node long, label long")


def _groups(batches: Iterator[pa.RecordBatch], make_sets: SetMaker) -> Iterator[tuple[list, list, list, list]]:
    """Nodes, labels, roles and sets of each (cluster, block), whose rows lie together; a repeated node counts once."""
    key, nodes = None, {}
    for batch in batches:
        keys = list(zip(batch["cluster"].to_pylist(), batch["block"].to_pylist(), strict=True))
        names, labels, roles = (batch[c].to_pylist() for c in ("node", "label", "role"))
        for first, values, firsts in make_sets(batch["text"]):
            for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True), first):
                if keys[i] != key:
                    if len(nodes) > 1:
                        yield list(nodes), *map(list, zip(*nodes.values(), strict=True))
                    key, nodes = keys[i], {}
                nodes.setdefault(names[i], (labels[i], roles[i], values[a:b]))
    if len(nodes) > 1:
        yield list(nodes), *map(list, zip(*nodes.values(), strict=True))


def left_to_compare(nodes: np.ndarray, roles: np.ndarray) -> Callable[[int], np.ndarray]:
    """For a node of a block, which others it must meet here.

    Those at home in one block have met. A visitor meets them, but of two nodes
    that visit each other's blocks only the smaller one counts as a visitor.
    """

    def others(x: int) -> np.ndarray:
        if roles[x] == VISITING:
            return (roles == JOINED) | ((roles == APART) & (nodes > nodes[x]))
        return (roles == VISITING) & ((roles[x] == JOINED) | (nodes < nodes[x]))

    return others


def linked_pairs(
    sets: list[np.ndarray],
    likeness: Likeness,
    hasher: MinHasher,
    labels: np.ndarray | None = None,
    compared: Callable[[int], np.ndarray] | None = None,
) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets joined by similarity, found without comparing joined ones.

    Sets outside the largest component so far are compared, one at a time,
    with all sets of other components; whatever is then left lies inside it.
    ``labels`` gives sets that are joined already the same number, that of one of
    them, and is brought up to date. ``compared`` leaves out pairs that are compared
    elsewhere.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    signatures = None
    if n > 2:
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        signatures = short_signature(hasher.minima(np.concatenate(sets), firsts))
    labels = np.arange(n) if labels is None else labels
    if n == 2 and compared is None:
        # most clusters are pairs, and need no search
        if labels[0] == labels[1] or not _similar(sets[1], sets[:1], likeness.percent)[0]:
            return []
        labels[:] = labels[1]
        return [(1, 0)]
    waiting, pairs = np.ones(n, dtype=bool), []
    while True:
        largest = np.bincount(labels, minlength=n).argmax()
        rest = np.flatnonzero(waiting & (labels != largest))
        if not len(rest):
            return pairs
        x = rest[0]
        waiting[x] = False
        near = (100 * np.minimum(sizes, sizes[x]) >= likeness.percent * np.maximum(sizes, sizes[x])) & (labels != labels[x])
        others = np.flatnonzero(near if compared is None else near & compared(x))
        if signatures is not None and len(others):
            alike = (signatures[others] == signatures[x]).mean(axis=1)
            keep = alike >= likeness.least_estimate()
            others = others[keep][np.argsort(-alike[keep], kind="stable")]
        step = 4
        while len(others):
            now, others = others[:step], others[step:]
            step *= 4
            for y in now[_similar(sets[x], [sets[i] for i in now], likeness.percent)]:
                if labels[y] != labels[x]:
                    pairs.append((int(x), int(y)))
                    labels[labels == labels[y]] = labels[x]
            others = others[labels[others] != labels[x]]


def _similar(one: np.ndarray, many: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sorted sets ``many`` are similar to ``one``, by their full members."""
    sizes = np.array([len(s) for s in many])
    joined = np.concatenate(many)
    at = np.minimum(np.searchsorted(one, joined), len(one) - 1)
    common = np.add.reduceat((one[at] == joined).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (sizes + len(one) - common)
