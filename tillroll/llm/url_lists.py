"""Block and allow lists for web addresses, checked exactly without joining the pages with the lists.

A Bloom filter alone would also hit addresses that aren't listed. A cascade of
them hits none: the first level holds the listed keys, the second those keys of
the corpus that the first takes for listed, the third the listed keys that the
second holds by mistake, and so on until no mistake is left. For every key that
occurs in the corpus, the first level that lacks it tells whether it is listed.
The levels are a few bytes a listed key, so every task gets a copy, and pages
are judged where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.words import mix
from tillroll.llm.workspace import Workspace
from tillroll.session import read_table

#: Bits of a level for each key in it, and how many of them a key sets.
BITS_PER_KEY, PROBES = 12, 8

#: Levels are sent to every task; a list of more keys is an error. At 12 bits a key this is 150 MB.
MOST_KEYS = 100_000_000

#: Rules differ in how many labels their hosts have and how long their paths are. Each combination
#: is looked up for each page; a list with more is an error.
MOST_SHAPES = 10_000

BLOCK, ALLOW = "block", "allow"

#: Lists of the built-in query: rules and their verdicts.
DEFAULT_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASHES = "h1 long, h2 long"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


@dataclass
class Cascade:
    """Bloom filters that hold listed keys and mistaken ones in turn."""

    levels: list[np.ndarray]

    def listed(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether each key, given by its two hashes, is listed. Exact for keys of the corpus."""
        result = np.zeros(len(h1), dtype=bool)
        left = np.arange(len(h1))
        for number, bits in enumerate(self.levels):
            held = _held(bits, number, h1[left], h2[left])
            result[left] = (number % 2 == 1) ^ held
            left = left[held]
        return result


def _positions(size: int, level: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """The bits of each key at a level, one row for each probe."""
    a = mix(h1.astype(np.uint64) + np.uint64(level))
    b = mix(h2.astype(np.uint64) + np.uint64(level)) | np.uint64(1)
    return (a + np.arange(PROBES, dtype=np.uint64)[:, None] * b) % np.uint64(size)


def _held(bits: np.ndarray, level: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    at = _positions(64 * len(bits), level, h1, h2)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)


def build_cascade(listed: DataFrame, corpus: DataFrame, work: Workspace, name: str, bits_per_key: int = BITS_PER_KEY) -> Cascade:
    """A cascade for the keys of ``listed`` that is exact for all keys of ``corpus``.

    Both have the columns h1 and h2, two hashes of a key. Only the corpus keys
    that the first level holds, the listed ones and a few in a thousand others, are
    shuffled, to tell them apart. Without listed keys there are no levels. Below
    four bits a key the levels would hardly shrink.
    """
    inside = work.save(listed.select("h1", "h2").distinct(), f"{name}-listed")
    cascade = Cascade([])
    outside = corpus.select("h1", "h2")
    while size := inside.count():
        if size > MOST_KEYS:
            raise ValueError(f"more than {MOST_KEYS} keys in a list")
        cascade.levels.append(_filter_bits(inside, len(cascade.levels), max(1, -(-size * bits_per_key // 64))))
        mistaken = _passing(outside, cascade.levels[-1], len(cascade.levels) - 1)
        if len(cascade.levels) == 1:
            mistaken = mistaken.distinct().join(inside, ["h1", "h2"], "left_anti")
        inside, outside = work.save(mistaken, f"{name}-{len(cascade.levels)}"), inside
    return cascade


def _filter_bits(keys: DataFrame, level: int, words: int) -> np.ndarray:
    """The 64-bit words of a filter that holds the keys."""

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_positions(64 * words, level, *(batch[c].to_numpy() for c in ("h1", "h2"))))
            word, starts = np.unique(at >> np.uint64(6), return_index=True)
            if len(word):
                bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), starts)
                yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    found = map_batches(keys, positions, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(words, dtype=np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _passing(keys: DataFrame, bits: np.ndarray, level: int) -> DataFrame:
    """The keys that a level holds."""
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_held(shared.value, level, *(batch[c].to_numpy() for c in ("h1", "h2")))))

    return map_batches(keys, test, _HASHES)


def judge_urls(
    pages: DataFrame, rules: DataFrame, work: Workspace, url_column: str = "url", bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """The pages with the host and path of their address, the rule that decides on it, and the verdict.

    ``rules`` has the columns rule, such as ``example.com/de/``, and verdict,
    ``block`` or ``allow``. A rule fits its host and all hosts below it if the
    path starts with the rule's. Of several the longest wins, then the one with
    the longer host; a rule that is listed both ways blocks. A page that no rule
    fits is on no list: its rule is NULL and it is allowed. Rules that are NULL
    or have no host are ignored.

    An address that is NULL or lacks ``://`` has an empty host and path, which no
    rule fits. Repeated pages each keep their row. Added are host, path, rule and
    verdict, in place of columns of the same names.
    """
    parts = F.split("rule", "/", 2)
    rules = rules.where("rule is not null and rule not like '/%' and rule != ''").select(
        F.concat(F.translate(parts[0], _UPPER, _LOWER), F.substring("rule", F.length(parts[0]) + 1, F.length("rule"))).alias("key"),
        F.size(F.split(parts[0], r"\.")).alias("labels"),
        (F.length("rule") - F.length(parts[0])).alias("path_length"),
        "verdict",
    )
    shapes = rules.select("labels", "path_length").distinct().limit(MOST_SHAPES + 1).collect()
    if len(shapes) > MOST_SHAPES:
        raise ValueError(f"rules have more than {MOST_SHAPES} combinations of host labels and path length")
    pages = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    keyed = pages.withColumn("_keys", _fitting_keys(shapes))
    corpus = keyed.select(F.explode("_keys").alias("key")).select(*_hashes("key"))
    lists = [
        build_cascade(rules.where(F.col("verdict") == v).select(*_hashes("key")), corpus, work, v, bits_per_key) for v in (BLOCK, ALLOW)
    ]
    shared = pages.sparkSession.sparkContext.broadcast(lists)
    keyed = keyed.withColumn("_h1", F.transform("_keys", lambda k: F.xxhash64(k))).withColumn(
        "_h2", F.transform("_keys", lambda k: F.xxhash64(k, F.lit(1)))
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h1, h2 = (batch[c].flatten().to_numpy() for c in ("_h1", "_h2"))
            firsts = np.concatenate([[0], np.cumsum(batch["_h1"].value_lengths().to_numpy())])
            found = [cascade.listed(h1, h2) for cascade in shared.value]
            hits = np.flatnonzero(found[0] | found[1])
            first = np.searchsorted(hits, firsts[:-1])
            hits = np.append(hits, len(h1))
            any_hit = hits[first] < firsts[1:]
            number = pa.array(hits[first] - firsts[:-1], pa.int32(), mask=~any_hit)
            blocked = pa.array(any_hit & np.append(found[0], False)[hits[first]])
            kept = batch.drop_columns(["_h1", "_h2"])
            yield kept.append_column("_number", number).append_column("_blocked", blocked)

    schema = keyed.drop("_h1", "_h2").schema.add("_number", "integer").add("_blocked", "boolean")
    judged = map_batches(keyed, judge, schema)
    return judged.withColumns(
        {"rule": F.get("_keys", F.col("_number")), "verdict": F.when(F.col("_blocked"), BLOCK).otherwise(ALLOW)}
    ).drop("_keys", "_number", "_blocked")


def _fitting_keys(shapes: list) -> Column:
    """The rules that would fit a host and path, longest first, as far as rules of their shape exist."""
    keys = [
        F.when(
            (F.col("host") != "") & (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
        )
        for labels, length in sorted(shapes, reverse=True)
    ]
    if not keys:
        return F.array().cast("array<string>")
    # of equally long keys the one with more host labels was built first
    ranked = F.transform(F.array(*keys), lambda k, i: F.struct((-F.length(k)).alias("n"), i.alias("i"), k.alias("key")))
    return F.transform(F.array_sort(F.filter(ranked, lambda r: r["key"].isNotNull())), lambda r: r["key"])


def _hashes(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")]


def query_url_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict under the default rules."""
    pages = read_table(spark, tables_dir, "pages")
    judged = judge_urls(pages, spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string"), Workspace(spark, "url-lists"))
    return judged.select("page_id", "host", "path", "rule", "verdict")
