"""Benchmark items found inside longer documents.

MinHash compares sets of like size, and a test item is far shorter than most
documents that quote it. So items are partitioned by size, and for each size
class a document is cut into overlapping windows about twice as long as the
items. A window that holds an item has a high similarity with it and shares
one of many minima; the item's shingles are then looked up in the document's
full set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.words import distinct_sets, mix, shingle_hashes, text_slices, word_hashes
from tillroll.session import read_table

MINIMA = 64
SMALLEST_CLASS = 3
FILTER_BITS = 20

#: Benchmark text sent to the workers at a time, in bytes; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20


class ItemIndex:
    """Minima of a block of benchmark items, by size class, with their full sets."""

    def __init__(self, texts: list[str], words: int = 5, percent: int = 80):
        self.words, self.percent = words, percent
        rng = np.random.default_rng(3)
        self.factors = rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
        self.sets: list[np.ndarray] = []
        for _, data, offsets in text_slices(pa.array(texts, pa.string())):
            values, firsts = distinct_sets(*shingle_hashes(*word_hashes(data, offsets), words))
            self.sets += [values[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        by_class: dict[int, list[int]] = defaultdict(list)
        for i, members in enumerate(self.sets):
            if len(members):
                by_class[max(SMALLEST_CLASS, int(len(members) - 1).bit_length())].append(i)
        self.classes = {c: self._class_keys(items) for c, items in sorted(by_class.items())}

    def _class_keys(self, items: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the items' minima, the item of each, and a table of the keys' first bits."""
        hashed = [(self.sets[i] >> np.uint64(32)).astype(np.uint32) for i in items]
        minima = np.array([[(h * a).min() for a in self.factors] for h in hashed])
        keys = minimum_keys(minima).ravel()
        order = np.argsort(keys, kind="stable")
        maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        maybe[(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        return keys[order], np.repeat(items, MINIMA)[order], maybe

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, shared shingles) for every item that a text contains."""
        for first, data, offsets in text_slices(column):
            shingles, firsts = shingle_hashes(*word_hashes(data, offsets), self.words)
            for text, items in sorted(self._candidates(shingles, firsts).items()):
                held = np.unique(shingles[firsts[text] : firsts[text + 1]])
                for item in sorted(items):
                    wanted = self.sets[item]
                    at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                    shared = int((held[at] == wanted).sum())
                    if 100 * shared >= self.percent * len(wanted):
                        yield first + text, item, shared

    def _candidates(self, shingles: np.ndarray, firsts: np.ndarray) -> dict[int, set[int]]:
        """Texts with a window that shares a minimum with an item of the window's size class."""
        found: dict[int, set[int]] = defaultdict(set)
        if not len(shingles) or not self.classes:
            return found
        size, last = SMALLEST_CLASS, max(self.classes)
        starts, texts = block_starts(firsts, 1 << size)
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = np.stack([np.minimum.reduceat(keys * a, starts) for a in self.factors], axis=1)
        while True:
            if size in self.classes:
                windows = minima.copy()
                joined = np.flatnonzero(texts[1:] == texts[:-1])
                windows[joined] = np.minimum(minima[joined], minima[joined + 1])
                self._look_up(windows, texts, self.classes[size], found)
            if size == last:
                return found
            size += 1
            order = np.arange(len(texts)) - np.searchsorted(texts, texts)
            pairs = np.flatnonzero(order % 2 == 0)
            minima, texts = np.minimum.reduceat(minima, pairs, axis=0), texts[pairs]

    def _look_up(self, windows: np.ndarray, texts: np.ndarray, keys_of: tuple, found: dict[int, set[int]]) -> None:
        keys, items, maybe = keys_of
        own = minimum_keys(windows)
        row, column = np.nonzero(maybe[(own >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        hits = own[row, column]
        low, high = np.searchsorted(keys, hits, "left"), np.searchsorted(keys, hits, "right")
        for i in np.flatnonzero(high > low):
            found[int(texts[row[i]])].update(items[low[i] : high[i]].tolist())


def minimum_keys(minima: np.ndarray) -> np.ndarray:
    """A 64-bit key for each minimum and the hash function it belongs to."""
    return mix(minima.astype(np.uint64) << np.uint64(8) | np.arange(MINIMA, dtype=np.uint64))


def block_starts(firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's blocks of ``length`` shingles begin, and the text of each block."""
    blocks = -(-np.diff(firsts) // length)
    texts = np.repeat(np.arange(len(blocks)), blocks)
    within = np.arange(len(texts)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return firsts[texts] + within * length, texts


def _item_blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the benchmark, in blocks small enough to send to every worker."""
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(text_column).alias("text")).dropna(subset=["text"])
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = size // BLOCK_BYTES + 1
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).collect()
        rows.sort(key=lambda row: (row.item is None, row.item, row.text))
        yield [row.item for row in rows], [row.text for row in rows]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    A document contains an item if it has at least ``percent`` of the item's
    distinct runs of ``words`` words (letters A-Z as a-z), anywhere in its whole
    text. An item with fewer words is contained only in a text that is just
    that item. Returns ``id_column``, ``item_column``, n_shared and n_item
    (shingles in common and in the item).

    NULL, empty and blank texts contain nothing and are contained nowhere.
    Repeated documents and items each give their own rows, NULL ids stay NULL,
    and other columns are ignored. Without documents or items the result is
    empty.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, item long, n_shared long, n_item long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, items in _item_blocks(benchmark, item_column, "text"):

        def search(batches: Iterator[pa.RecordBatch], ids=ids, items=items) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, words, percent)
            for batch in batches:
                if hits := list(index.search(batch["text"])):
                    rows, which, shared = zip(*hits, strict=True)
                    sizes = [len(index.sets[i]) for i in which]
                    columns = [pa.array([ids[i] for i in which]), pa.array(shared), pa.array(sizes)]
                    columns = [batch["id"].take(pa.array(rows)), *(c.cast(pa.int64()) for c in columns)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "item", "n_shared", "n_item"])

        if items:
            found = found.union(map_batches(texts, search, schema))
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def without_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The rows of ``docs``, all columns, whose text contains no benchmark item; see ``find_benchmark_items``."""
    for _, items in _item_blocks(benchmark, item_column, "text"):

        def keep(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, words, percent)
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                clean[[row for row, _, _ in index.search(batch[text_column])]] = False
                yield batch.filter(pa.array(clean))

        if items:
            docs = map_batches(docs, keep, docs.schema)
    return docs


def query_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item quoted in any document."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
