"""The documents that match a text best, ranked by their words.

Documents are searched where they are read, a few hundred thousand postings at a
time. The postings of each term carry their share of the score, its impact, and
a sparse table finds the greatest impact in any range of documents at once. The
sum of these maxima over a query's terms bounds the score of every document in
an interval. The interval with the highest bound is split at the document with
the greatest impact in it, that document is scored, and the two rest intervals
get their own bounds. Once ten documents beat all bounds left, nothing else in
that part of the corpus can enter the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.spans import TERMS, span_hashes, spans
from tillroll.llm.words import text_slices
from tillroll.session import read_table

#: Query text sent to the workers at a time, in bytes; more takes more passes over the documents.
BLOCK_BYTES = 16 << 20

#: Postings searched at a time; more need more memory, fewer more searches.
POSTINGS = 1 << 19

#: Intervals split at a time.
WIDTH = 256

#: How much longer documents weigh less, in percent.
LENGTH_PERCENT = 75

_NO_ID = np.iinfo(np.int64).max
_RESULT = "query long, doc long, score long"


class Queries:
    """The terms of a block of query texts: each distinct term's hash, and each query's terms with their counts."""

    def __init__(self, texts: list[str]):
        hashes, sizes = [], []
        for _, data, offsets in text_slices(pa.array(texts, pa.string())):
            starts, _, firsts = spans(data, offsets, TERMS)
            hashes.append(span_hashes(data, starts, TERMS))
            sizes.append(np.diff(firsts))
        self.hashes, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        parts = np.split(numbers, np.cumsum(np.concatenate(sizes))[:-1])
        self.terms = [np.unique(p, return_counts=True) for p in parts]

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and count of every query term that a text holds, by text and term, and each text's length in terms."""
        starts, _, firsts = spans(data, offsets, TERMS)
        hashes = span_hashes(data, starts, TERMS)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        lengths = np.diff(firsts)
        known = np.flatnonzero(self.hashes[at] == hashes) if len(self.hashes) else np.zeros(0, np.int64)
        text = np.repeat(np.arange(len(lengths)), lengths)[known]
        keys, counts = np.unique(text * np.int64(len(self.hashes)) + at[known], return_counts=True)
        return keys // max(len(self.hashes), 1), keys % max(len(self.hashes), 1), counts, lengths


@dataclass
class Statistics:
    """Documents with terms, terms in all documents, and a weight for each query term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each posting adds to a score: the rarer the term and the more of the text it makes up, the more."""
        scale = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * self.documents // max(self.terms, 1)
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * scale))


class Postings:
    """The postings of a range of documents, by term and document, with a sparse table of their greatest impacts."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, ids: np.ndarray):
        """``doc`` numbers the documents by their place in ``ids``, which must be ascending."""
        order = np.lexsort((doc, term))
        self.ids, self.count = ids, len(ids)
        self.keys, self.doc, self.impact = (term * np.int64(self.count) + doc)[order], doc[order], impact[order]
        levels, step = [np.arange(len(order), dtype=np.int32)], 1
        longest = int(np.bincount(term).max(initial=0))
        while 2 * step <= longest:
            a, b = levels[-1][:-step], levels[-1][step:]
            levels.append(np.where(self.impact[a] >= self.impact[b], a, b))
            step *= 2
        self.starts = np.cumsum([0] + [len(level) for level in levels[:-1]])
        self.table = np.concatenate(levels)

    def greatest_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each range of postings, the one with the greatest impact. Ranges must not be empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        a = self.table[self.starts[level] + low]
        b = self.table[self.starts[level] + high - (1 << level)]
        return np.where(self.impact[a] >= self.impact[b], a, b)

    def best(self, terms: np.ndarray, counts: np.ndarray, most: int, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The best (-score, id) of ``known`` and these documents, at most ``most``, best first."""
        low = np.searchsorted(self.keys, terms * np.int64(self.count))
        high = np.searchsorted(self.keys, (terms + 1) * np.int64(self.count))
        held = high > low
        terms, counts, low, high = terms[held], counts[held], low[held][None, :], high[held][None, :]
        bound, split = self._bounds(counts, low, high)
        first = np.zeros(1, dtype=np.int64)
        while len(bound):
            # an interval counts only if its best document could still get in, by score and then by id
            if len(known) == most:
                score, worst = -known[-1][0], known[-1][1]
                open_ = (bound > score) | ((bound == score) & (self.ids[first] < worst))
                bound, split, low, high, first = bound[open_], split[open_], low[open_], high[open_], first[open_]
            if len(bound) > WIDTH:
                order = np.argpartition(-bound, WIDTH)
            else:
                order = np.arange(len(bound))
            now, later = order[:WIDTH], order[WIDTH:]
            if not len(now):
                break
            doc, a, b = split[now], low[now], high[now]
            at = np.searchsorted(self.keys, terms * np.int64(self.count) + doc[:, None])
            match = (at < b) & (self.doc[np.minimum(at, len(self.doc) - 1)] == doc[:, None])
            scores = (np.where(match, self.impact[np.minimum(at, len(self.doc) - 1)], 0) * counts).sum(axis=1)
            good = scores > 0
            known = sorted(known + list(zip((-scores[good]).tolist(), self.ids[doc[good]].tolist(), strict=True)))[:most]
            new_low, new_high = np.concatenate([a, at + match]), np.concatenate([at, b])
            new_first = np.concatenate([first[now], doc + 1])
            new_bound, new_split = self._bounds(counts, new_low, new_high)
            full = new_bound > 0
            bound, split = np.concatenate([bound[later], new_bound[full]]), np.concatenate([split[later], new_split[full]])
            low, high = np.concatenate([low[later], new_low[full]]), np.concatenate([high[later], new_high[full]])
            first = np.concatenate([first[later], new_first[full]])
        return known

    def _bounds(self, counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the sum of its terms' greatest impacts, and the document with the greatest of them."""
        row, column = np.nonzero(high > low)
        at = self.greatest_in(low[row, column], high[row, column])
        impact = np.zeros(low.shape, dtype=np.int64)
        impact[row, column] = self.impact[at] * counts[column]
        place = np.zeros(low.shape, dtype=np.int64)
        place[row, column] = self.doc[at]
        if not impact.shape[1]:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return impact.sum(axis=1), place[np.arange(len(low)), impact.argmax(axis=1)]


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    most: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
    query_text_column: str = "text",
    postings: int = POSTINGS,
) -> DataFrame:
    """The ``most`` best documents for each query text: ``query_column``, rank, ``id_column`` and score.

    Terms are longest runs of letters and digits, where all characters outside
    ASCII count as letters and A-Z as a-z. A document scores for each term of the
    query, repeats included: more for terms that few documents hold, for terms it
    holds often, and if it is short. Equal scores are ranked by ascending id.

    Only scores above 0 are returned. NULL, empty and blank texts hold no terms, so
    they are never found and find nothing. Repeated documents and queries each
    count for themselves, documents with a NULL id come last among equal scores,
    other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    wanted = queries.select(F.col(query_column).alias("item"), F.col(query_text_column).cast("string").alias("text"))
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    kind = wanted.schema["item"].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"item {kind}, rank int, doc long, score long")
    for block in range(blocks):
        rows = wanted.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)).collect()
        if rows:
            found = _search(texts, Queries([r.text for r in rows]), most, postings)
            order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            names = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(rows)], f"query long, item {kind}")
            ranked = ranked.union(found.join(F.broadcast(names), "query").select("item", "rank", "doc", "score"))
    return ranked.withColumnsRenamed({"item": query_column, "doc": id_column})


def corpus_statistics(texts: DataFrame, queries: Queries) -> Statistics:
    """Counts over all documents: one scan, of which every task returns a few numbers a query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = np.zeros(len(queries.hashes), np.int64), 0, 0
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                _, term, _, lengths = queries.postings(data, offsets)
                holding += np.bincount(term, minlength=len(holding))
                documents, terms = documents + int((lengths > 0).sum()), terms + int(lengths.sum())
        held = np.flatnonzero(holding)
        names, values = np.concatenate([[-2, -1], held]), np.concatenate([[documents, terms], holding[held]])
        yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(values.astype(np.int64))], ["term", "n"])

    counted = map_batches(texts, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(counted["term"].to_pylist(), counted["n"].to_pylist(), strict=True))
    documents = counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(queries.hashes))]
    return Statistics(documents, counts.get(-1, 0), np.array(weights, dtype=np.int64))


def _search(texts: DataFrame, queries: Queries, most: int, postings: int) -> DataFrame:
    """The best documents of every task for each query, by its number."""
    statistics = corpus_statistics(texts, queries)
    shared = texts.sparkSession.sparkContext.broadcast((queries, statistics))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, statistics = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.terms]
        parts: list[tuple] = []
        held = 0

        def search_parts() -> None:
            ids = np.concatenate([p[0] for p in parts])
            firsts = np.cumsum([0] + [len(p[0]) for p in parts])
            doc, term, impact = (np.concatenate([p[i] + (first if i == 1 else 0) for p, first in zip(parts, firsts, strict=False)]) for i in (1, 2, 3))
            order = np.argsort(ids, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            part = Postings(place[doc], term, impact, ids[order])
            for number, (terms, counts) in enumerate(queries.terms):
                best[number] = part.best(terms, counts, most, best[number])

        for batch in batches:
            all_ids = batch["id"].fill_null(_NO_ID).to_numpy()
            for first, data, offsets in text_slices(batch["text"]):
                doc, term, count, lengths = queries.postings(data, offsets)
                if len(doc):
                    parts.append((all_ids[first : first + len(lengths)], doc, term, statistics.impacts(term, count, lengths[doc])))
                    held += len(doc)
                if held >= postings:
                    search_parts()
                    parts, held = [], 0
        if parts:
            search_parts()
        rows = [(number, doc, -score) for number, found in enumerate(best) for score, doc in found]
        if rows:
            number, doc, score = (np.array(c, dtype=np.int64) for c in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(doc, mask=doc == _NO_ID), pa.array(score)], ["query", "doc", "score"])

    return map_batches(texts, search, _RESULT)


def query_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
