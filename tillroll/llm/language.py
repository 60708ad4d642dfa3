"""Language identification in two steps: family first, then the language within it.

Texts become relative frequencies of hashed character trigrams (over UTF-8
bytes, A-Z as a-z). Linear support vector machines vote one against one, first
between language families, then only between the languages of the chosen
family, so closely related languages are told apart by machines trained on
nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches, ship_package
from tillroll.llm.linear import squared_hinge_machine
from tillroll.llm.sampling import sample_per_class
from tillroll.llm.words import text_slices
from tillroll.session import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 13
TEXTS_AT_ONCE = 256

#: Languages that are easily confused, by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "mk", "pl", "cs", "sk"),
    "finnic": ("fi", "et"),
    "turkic": ("tr", "az", "kk", "uz"),
    "malayic": ("id", "ms"),
    "indic": ("hi", "mr", "ne", "bn", "pa", "gu", "ur"),
}


@dataclass
class LanguageModel:
    """Pairwise linear machines between families and between the languages of each family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    rivals: dict[str, list[tuple[int, int]]] = field(default_factory=dict)
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    biases: dict[str, np.ndarray] = field(default_factory=dict)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) of each row of trigram frequencies."""
        names = list(self.families)
        chosen, certainty = self._vote("", len(names), features)
        languages = np.empty(len(features), dtype=object)
        for i, name in enumerate(names):
            rows = np.flatnonzero(chosen == i)
            if len(rows):
                members = np.array(self.families[name], dtype=object)
                best, inner = self._vote(name, len(members), features[rows])
                languages[rows] = members[best]
                certainty[rows] = np.minimum(certainty[rows], inner)
        return languages, certainty

    def _vote(self, level: str, n: int, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if n == 1:
            return np.zeros(len(features), np.int64), np.ones(len(features))
        margins = features @ self.weights[level] + self.biases[level]
        votes, least = np.zeros((len(features), n)), np.full((len(features), n), np.inf)
        for k, (a, b) in enumerate(self.rivals[level]):
            m = margins[:, k]
            votes[:, a] += m > 0
            votes[:, b] += m <= 0
            least[:, a] = np.minimum(least[:, a], m)
            least[:, b] = np.minimum(least[:, b], -m)
        best = (votes + 0.5 * np.tanh(np.clip(least, -9, 9))).argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * np.clip(least[np.arange(len(best)), best], -9, 9)))


def trigram_frequencies(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(index of the first text, one row of relative trigram frequencies per text) for slices of a text column."""
    for start in range(0, len(column), TEXTS_AT_ONCE):
        for first, data, offsets in text_slices(column.slice(start, TEXTS_AT_ONCE)):
            n = len(offsets) - 1
            codes = data.astype(np.uint32)
            codes[(data >= 65) & (data <= 90)] += 32
            grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
            grams = (grams * np.uint32(2654435761)) >> np.uint32(19)
            lengths = np.diff(offsets)
            cells = grams.astype(np.int64) + np.repeat(np.arange(n) * BUCKETS, lengths)[: len(grams)]
            ends = np.concatenate([offsets[1:] - 1, offsets[1:] - 2])
            inside = np.ones(len(cells), dtype=bool)
            inside[ends[(ends >= 0) & (ends < len(cells))]] = False
            counts = np.bincount(cells[inside], minlength=n * BUCKETS).reshape(n, BUCKETS)
            yield start + first, (counts / np.maximum(lengths - 2, 1)[:, None]).astype(np.float32)


def train_language_model(
    labelled: DataFrame, text_column: str = "text", label_column: str = "lang", rows_per_language: int = 1000
) -> LanguageModel:
    """Fit on a random sample of about ``rows_per_language`` whole texts of each language.

    Rows without a text or label are left out. The sample is the only thing
    that reaches the driver, as trigram counts.
    """
    sample = sample_per_class(labelled.dropna(subset=[text_column, label_column]), label_column, rows_per_language)
    sample = sample.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("label"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features in trigram_frequencies(batch["text"]):
                cells = [np.flatnonzero(row) for row in features]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["label"].slice(first, len(features)),
                        pa.array([c.astype(np.uint16).tobytes() for c in cells], pa.binary()),
                        pa.array([row[c].tobytes() for row, c in zip(features, cells, strict=True)], pa.binary()),
                    ],
                    ["label", "cells", "shares"],
                )

    found = map_batches(sample, describe, "label string, cells binary, shares binary").collect()
    found.sort(key=lambda row: (row.label, bytes(row.cells), bytes(row.shares)))
    features = np.zeros((len(found), BUCKETS), dtype=np.float32)
    for i, row in enumerate(found):
        features[i, np.frombuffer(row.cells, np.uint16)] = np.frombuffer(row.shares, np.float32)
    labels = np.array([row.label for row in found], dtype=object)
    return fit_machines(features, labels)


def fit_machines(features: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """The machines of every level, from trigram frequencies and their languages."""
    model, family_of = LanguageModel(), {lang: family for family, langs in FAMILIES.items() for lang in langs}
    for lang in sorted(set(labels)):
        model.families.setdefault(family_of.get(lang, lang), []).append(lang)
    groups = np.array([family_of.get(lang, lang) for lang in labels], dtype=object)
    levels = {"": (groups, list(model.families))} | {name: (labels, langs) for name, langs in model.families.items()}
    for level, (classes, names) in levels.items():
        pairs = list(combinations(range(len(names)), 2))
        if pairs:
            fitted = []
            for a, b in pairs:
                rows = (classes == names[a]) | (classes == names[b])
                fitted.append(squared_hinge_machine(features[rows], np.where(classes[rows] == names[a], 1.0, -1.0)))
            model.rivals[level] = pairs
            model.weights[level] = np.stack([w for w, _ in fitted], axis=1)
            model.biases[level] = np.array([b for _, b in fitted])
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", columns: list[str] | None = None
) -> DataFrame:
    """All rows of ``docs`` with lang_pred and lang_score (0 to 1) added to its columns, or to the ``columns`` named.

    The whole text is read. A text that is NULL or has no letter gets ``und``
    and score 0, and so does every text if the model has learned no language.
    Existing columns of these two names are replaced. An empty table gives an
    empty result.
    """
    names = [c for c in columns or docs.columns if c not in ("lang_pred", "lang_score")]
    lettered = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    ship_package(docs.sparkSession)

    # texts go to Python alone and only once; the other columns wait in Spark
    @F.arrow_udf("lang_pred string, lang_score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            languages, scores = [], []
            for _, features in trigram_frequencies(batch) if model.families else ():
                found, certainty = model.predict(features)
                languages.extend(found)
                scores.extend(certainty)
            readable = batch.is_valid().to_pylist() if model.families else [False] * len(batch)
            found = [languages[i] if ok else UNDETERMINED for i, ok in enumerate(readable)]
            sure = [float(scores[i]) if ok else 0.0 for i, ok in enumerate(readable)]
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sure, pa.float64())], ["lang_pred", "lang_score"])

    return docs.select(F.struct(*names).alias("row"), predict(lettered).alias("found")).select("row.*", "found.*")


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept out of training: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def query_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    found = identify_languages(docs, model, columns=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
