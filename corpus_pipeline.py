"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir), works on everything the stage
before it kept, and returns documents; the last adds the epoch of each use.
``run`` applies them in order and writes every stage's result once, so a lost
executor never sets the job back by more than part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import without_benchmark_items
from tillroll.llm.language import UNDETERMINED, identify_languages, train_language_model
from tillroll.llm.line_duplicates import remove_similar_lines
from tillroll.llm.mixing import documents_mix, language_weights
from tillroll.llm.near_duplicates import without_near_duplicates
from tillroll.llm.workspace import Workspace
from tillroll.session import read_table

LANGUAGE_WEIGHTS = {"en": 2, "de": 1, "fr": 1, "es": 1}


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no language (NULL, empty or without a letter), and name the language where it is missing.

    A language that is given stays. If none is given anywhere, there is nothing
    to learn from, and the documents stay without one.
    """
    model = train_language_model(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat earlier lines of the corpus, and drop documents that consist of nothing else."""
    found = remove_similar_lines(docs).where("n_removed < n_lines or n_removed = 0")
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return without_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix sources so that languages meet their weights."""
    return documents_mix(docs, language_weights(docs, LANGUAGE_WEIGHTS))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", keep_first_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the documents table."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
