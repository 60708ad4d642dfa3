"""Toxicity categories predicted by a chain of linear classifiers.

Categories are predicted in a given order. Each classifier sees which telling
words a text holds and the probabilities of all earlier categories, so it can
use that categories go together. While fitting, those probabilities come from
models that haven't seen the row (out-of-fold), as they will in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.linear import accelerated_descent
from tillroll.llm.sampling import sample_per_class
from tillroll.llm.words import text_slices, word_hashes
from tillroll.session import read_table

BUCKET_BITS = 18
FOLDS = 4

#: Chi-squared score below which a word's link with a category is likely chance, given how many words there are.
LEAST_SCORE = 18.0

#: Letters and bytes of other scripts stay, everything else separates words.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[65:91] = np.arange(65, 91)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class WordModel:
    """A logistic model of one category: weights of telling words, then of earlier categories, then the bias."""

    buckets: np.ndarray
    weights: np.ndarray

    def predict(self, rows: np.ndarray, buckets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probability for each text; (rows, buckets) lists the distinct word buckets of each."""
        at = np.minimum(np.searchsorted(self.buckets, buckets), len(self.buckets) - 1) if len(self.buckets) else buckets * 0
        known = self.buckets[at] == buckets if len(self.buckets) else np.zeros(len(buckets), bool)
        n_words, n_earlier = len(self.buckets), earlier.shape[1]
        total = np.bincount(rows[known], self.weights[at[known]], minlength=len(earlier))
        total = total + earlier @ self.weights[n_words : n_words + n_earlier] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


@dataclass
class ToxicityChain:
    """Models of the categories in order, each with the probability from which it counts as present."""

    categories: list[str]
    models: list[WordModel]
    thresholds: list[float]

    def predict(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        """One row per text, one column of probabilities per category."""
        found = np.zeros((n, 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(rows, buckets, found)])
        return found


def word_buckets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(index of the first text, number of texts, text and bucket of each distinct word) for slices of a column."""
    for first, data, offsets in text_slices(column):
        words, firsts = word_hashes(_LETTERS[data], offsets)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)).astype(np.uint64)
        cells = np.sort(rows << np.uint64(BUCKET_BITS) | words >> np.uint64(64 - BUCKET_BITS))
        cells = cells[np.diff(cells, prepend=np.uint64(2**64 - 1)) != 0] if len(cells) else cells
        buckets = (cells & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)
        yield first, len(offsets) - 1, (cells >> np.uint64(BUCKET_BITS)).astype(np.int64), buckets


def fit_words(
    rows: np.ndarray, buckets: np.ndarray, earlier: np.ndarray, y: np.ndarray, weights: np.ndarray, words: int = 1024
) -> WordModel:
    """Logistic regression on the ``words`` word buckets that tell most about y, and on earlier probabilities.

    ``weights`` says how many texts each one stands for.
    """
    size, n, positive = 1 << BUCKET_BITS, len(y), y.sum()
    with_word = np.bincount(buckets, minlength=size)
    with_both = np.bincount(buckets, y[rows], minlength=size)
    expected = with_word * positive / max(n, 1)
    spread = expected * (1 - positive / max(n, 1)) * (1 - with_word / max(n, 1)) + 0.5
    score = (with_both - expected) ** 2 / spread
    telling = np.argsort(-score, kind="stable")[:words]
    chosen = np.sort(telling[score[telling] >= LEAST_SCORE])
    at = np.searchsorted(chosen, buckets)
    known = np.flatnonzero((at < len(chosen)) & (chosen[np.minimum(at, len(chosen) - 1)] == buckets)) if len(chosen) else []
    x = np.zeros((n, len(chosen) + earlier.shape[1] + 1), dtype=np.float32)
    x[rows[known], at[known]] = 1
    x[:, len(chosen) : -1] = earlier
    x[:, -1] = 1
    share = (weights / weights.sum()).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        probe = x.T @ (share * (x @ (probe / np.linalg.norm(probe))))
    slope = float(np.linalg.norm(probe)) * 0.3 + 1e-3
    shrink = np.full(x.shape[1], 1e-3, np.float32)
    shrink[-1] = 0

    def gradient(w: np.ndarray) -> np.ndarray:
        return x.T @ ((1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y).astype(np.float32) * share) + shrink * w

    return WordModel(chosen, accelerated_descent(gradient, np.zeros(x.shape[1], np.float32), 1 / slope, 150))


def fit_chain(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray, weights: np.ndarray, categories: list[str]) -> ToxicityChain:
    """Fit every category in order, feeding each the out-of-fold probabilities of those before it."""
    n = len(labels)
    fold = np.random.default_rng(5).permutation(n) % FOLDS
    unseen, models, thresholds = np.zeros((n, 0)), [], []
    for k in range(len(categories)):
        y, guess = labels[:, k].astype(np.float64), np.zeros(n)
        for f in range(FOLDS):
            train, test = fold != f, fold == f
            new = np.cumsum(train) - 1
            own = train[rows]
            model = fit_words(new[rows[own]], buckets[own], unseen[train], y[train], weights[train])
            guess[test] = model.predict(rows, buckets, unseen)[test]
        models.append(fit_words(rows, buckets, unseen, y, weights))
        thresholds.append(best_threshold(guess, y, weights))
        unseen = np.column_stack([unseen, guess])
    return ToxicityChain(categories, models, thresholds)


def best_threshold(guess: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """The probability from which counting rows as positive balances precision and recall best."""
    order = np.argsort(-guess, kind="stable")
    right = np.cumsum((y * weights)[order])
    score = 2 * right / (np.cumsum(weights[order]) + max((y * weights).sum(), 1))
    return float(guess[order][score.argmax()]) if len(y) else 0.5


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    rows_per_class: int = 4000,
) -> ToxicityChain:
    """Fit on about ``rows_per_class`` whole texts with and as many without the last category.

    ``categories`` names 0/1 columns of ``labels``, in the order of the chain.
    The sample is drawn from the labels and, being that small, sent to where the
    texts are. Each row weighs as much as the labelled rows it stands for, so
    probabilities and thresholds hold for the table's own share of the category,
    however large it is. Rows without an id or text or with a NULL label are left out.
    Only the sample's word buckets reach the driver. Without any labelled text
    every probability is one half and nothing counts as toxic.
    """
    chosen = labels.select(id_column, *categories).dropna()
    chosen = sample_per_class(chosen, categories[-1], rows_per_class, "_weight").distinct()
    sample = docs.select(id_column, text_column).dropna().join(F.broadcast(chosen), id_column)
    labels = F.array(*(F.col(c).cast("int") for c in categories))
    sample = sample.select(F.col(text_column).alias("text"), labels.alias("labels"), F.col("_weight").alias("weight"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, rows, buckets in word_buckets(batch["text"]):
                parts = np.split(buckets.astype(np.int32), np.searchsorted(rows, np.arange(1, n)))
                words = pa.array([p.tobytes() for p in parts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["labels"].slice(first, n), batch["weight"].slice(first, n), words], ["labels", "weight", "words"])

    found = map_batches(sample, describe, "labels array<int>, weight double, words binary").collect()
    if not found:
        return ToxicityChain(categories, [WordModel(np.zeros(0, np.int64), np.zeros(k + 1)) for k in range(len(categories))], [1.0] * len(categories))
    found.sort(key=lambda row: (bytes(row.words), row.labels))
    parts = [np.frombuffer(row.words, np.int32) for row in found]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    labels, weights = np.array([row.labels for row in found]), np.array([row.weight for row in found])
    return fit_chain(rows, np.concatenate(parts).astype(np.int64), labels, weights, categories)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: its id, a probability per category (p_<name>) and whether the category is present (is_<name>).

    Whole texts are scored. A NULL text counts as an empty one, which holds no
    telling word. Repeated rows and NULL ids stay, an empty table gives an empty
    result, other columns are ignored.
    """
    names = [f"p_{c}" for c in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, rows, buckets in word_buckets(batch["text"]):
                found = chain.predict(rows, buckets, n)
                columns = [pa.array(found[:, k]) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, n), *columns], ["id", *names])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scored = map_batches(texts, score, ", ".join(["id long", *(f"{c} double" for c in names)]))
    present = [(F.col(p) >= t).alias(f"is_{c}") for p, c, t in zip(names, chain.categories, chain.thresholds, strict=True)]
    return scored.select(F.col("id").alias(id_column), *names, *present)


def query_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a chain that first predicts its quality, learned from the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    chain = train_toxicity_chain(docs, read_table(spark, tables_dir, "labels"), ["quality", "toxic"])
    return score_toxicity(docs, chain)
