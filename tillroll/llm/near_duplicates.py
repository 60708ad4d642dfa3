"""Near-duplicate documents: groups linked by the overlap of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.similar_sets import Likeness, SetMaker, packed_bands, sign_texts, similar_nodes
from tillroll.llm.words import distinct_sets, shingle_hashes, text_slices, word_hashes
from tillroll.llm.workspace import Workspace
from tillroll.session import read_table


def word_shingle_sets(size: int) -> SetMaker:
    """Sets of each text's runs of ``size`` words."""

    def make(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for first, data, offsets in text_slices(column):
            yield first, *distinct_sets(*shingle_hashes(*word_hashes(data, offsets), size))

    return make


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, likeness: Likeness = Likeness()
) -> DataFrame:
    """One row per document: its shingle count and the group of near-duplicates it belongs to.

    Words are runs of characters other than white space, letters A-Z as a-z. A
    document's set holds its distinct runs of ``words`` words; one with fewer
    words has its whole sequence as its only member. Two documents are linked
    when their sets are similar enough (see ``Likeness``), and linked documents
    form groups.

    Returns ``id_column``, n_shingles, component_id (the smallest id in the
    group, itself included) and kept (it is that smallest id). A NULL, empty or
    blank text has no shingles and is linked with nothing. Repeated rows each
    get their own row. A NULL id joins its group but never names it; a group of
    NULL ids alone has component_id NULL, and such rows are never kept. An
    empty table gives an empty result; other columns are ignored.
    """
    signed, roots, work = _linked(docs, id_column, text_column, words, likeness)
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id")).join(roots, "node", "left")
    nodes = nodes.select("node", "id", F.coalesce("root", "node").alias("root"))
    named = work.save(nodes.join(nodes.groupBy("root").agg(F.min("id").alias("component_id")), "root"), "named")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return signed.select("id", "node", "n_members").join(named.select("node", "component_id"), "node", "left").select(
        F.col("id").alias(id_column),
        F.col("n_members").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, likeness: Likeness = Likeness()
) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group; see ``near_duplicate_groups``.

    The document with the smallest id stays, one with a NULL id only where the
    group has no other. Rows repeated with id and text stay once, blank texts
    included; apart from that a document without words is in no group and stays.
    """
    signed, roots, work = _linked(docs, id_column, text_column, words, likeness)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    firsts = signed.where("node is not null").groupBy("node").agg(F.min(order).alias("first")).join(roots, "node", "left")
    leads = firsts.groupBy(F.coalesce("root", "node").alias("root")).agg(F.min("first").alias("lead"))
    wordless = signed.where("node is null").select("id", "text_hash").distinct()
    kept = leads.select("lead.id", "lead.text_hash").union(wordless)
    kept = work.save(kept.select(F.xxhash64("id", "text_hash").alias("key")).distinct(), "kept")
    key = F.xxhash64(F.col(id_column).cast("long"), F.xxhash64(text_column))
    keyed = docs.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)), key.alias("key")).join(kept, "key")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.withColumn("copy", copy).where("copy = 1").select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)))


def _linked(
    docs: DataFrame, id_column: str, text_column: str, words: int, likeness: Likeness
) -> tuple[DataFrame, DataFrame, Workspace]:
    """Signed texts, and the root of every node that is linked with another."""
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    make_sets = word_shingle_sets(words)
    signed = work.save(sign_texts(texts, make_sets, likeness), "signed")

    def fetch(clusters: DataFrame) -> DataFrame:
        picks = signed.select("node", "id", "text_hash").join(clusters, "node").groupBy("cluster", "node")
        picks = picks.agg(F.min(F.struct("id", "text_hash")).alias("pick"))
        hashed = texts.select("id", "text", F.xxhash64("text").alias("text_hash"))
        same = (hashed.text_hash == F.col("pick.text_hash")) & hashed.id.eqNullSafe(F.col("pick.id"))
        return hashed.join(picks, same).select("cluster", "node", "text")

    return signed, similar_nodes(packed_bands(signed), fetch, make_sets, likeness, work), work


def query_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2)
