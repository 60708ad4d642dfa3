"""Personal data in texts: exact patterns, and a sequence model for what has no pattern.

E-mail and IP addresses, card and phone numbers have patterns with checks.
Secrets such as access tokens and passwords look like many other things and are
told by their shape and the words around them, and so are numbers written in a
way that the patterns don't cover: a linear-chain conditional random field,
fitted on a small labelled table, labels every word of every text.

Most words can't be anything but plain ones, whatever their neighbours are.
They are recognised by their scores alone, for a whole slice of texts at once,
and the search for the best labels runs over the short stretches between them.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.secret_examples import labelled_words
from tillroll.llm.spans import WORDS, span_hashes, spans
from tillroll.llm.words import text_slices
from tillroll.session import read_table

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *PATTERN_KINDS, "secret")
FEATURES = 1 << 17

#: Descriptions of distinct words that a task keeps for the texts that follow.
KNOWN_WORDS = 200_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CAPITAL_INSIDE = re.compile(r"(?<=[a-z])[A-Z]")
_CORE = re.compile(r"\+?[^\W_](?:.*[^\W_]=*)?", re.DOTALL)

Span = tuple[int, int]


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind that has a pattern, leftmost first and without overlap within a kind.

    A match that fails its kind's check is dropped, and the search goes on
    behind it. Every search takes time in proportion to the text, whatever it holds.
    """
    return {"email": _emails(text), "ip": _ips(text), "card": _cards(text), "phone": _phones(text)}


def _emails(text: str) -> list[Span]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at - _LOCAL_END.match(text[done:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    return found


def _ips(text: str) -> list[Span]:
    return [m.span() for m in _IP.finditer(text) if all(_at_most_255(p) for p in m.groups())]


def _at_most_255(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 3 or len(value) == 3 and value <= "255"


def _cards(text: str) -> list[Span]:
    found = []
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19:
            if _passes_luhn(digits):
                found.append(m.span())
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _phones(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15] if "+" in text else []


def describe(word: str) -> tuple[int, ...]:
    """Numbers for a word's shape, plain form and size, which its neighbours' features use, then its own features."""
    plain = word.strip("\"'.,;:()[]{}<>*#$%&!|").lower()
    if word.isalpha():
        digits, letters = 0, len(word)
    else:
        digits, letters = sum(map(str.isdigit, word)), sum(map(str.isalpha, word))
    capitals = 0 if word.islower() else min(len(_CAPITAL_INSIDE.findall(word)), 4)
    size, number = min(len(word).bit_length(), 8), _number(plain)
    own = _own_features(word_shape(word), size, min(digits, 20), min(letters, 3), capitals)
    return own[0], number, size, (0 if digits else number) % FEATURES, *own[1:]


@lru_cache(maxsize=100_000)
def _own_features(shape: str, size: int, digits: int, letters: int, capitals: int) -> tuple[int, ...]:
    named = [
        f"shape {shape}",
        f"size {size} {digits > 2} {letters > 2}",
        f"mixed {digits > 0 and letters > 0} {size}",
        f"digits {digits}",
        f"capitals inside {capitals} {size}",
        "any",
    ]
    return _number(shape), *(_number(f) % FEATURES for f in named)


def _number(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def word_shape(word: str) -> str:
    """Runs of character classes: A, a, 9 or the symbol itself; long alternations are cut to their first classes."""
    if word.isalpha():
        return "A" if word.isupper() else "a"
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", word))
    return shape if len(shape) <= 8 else "mixed" + "".join(sorted(set(shape)))[:8]


def word_features(words: list[str]) -> np.ndarray:
    """Feature numbers of each word of a sentence: its own and those of the words beside it."""
    described = np.array([describe(w) for w in words], dtype=np.int64).reshape(len(words), -1)
    return np.column_stack([described[:, 3:], *beside(described, np.array([0, len(words)]))])


def beside(described: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
    """Features from neighbours, for the words of many texts: shapes on both sides, and the two words before with the size."""
    text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    shape, plain, size = described.T[:3]

    def moved(values: np.ndarray, by: int) -> np.ndarray:
        out = np.ones(len(values), dtype=np.int64)
        to, of = (slice(by, None), slice(None, -by)) if by > 0 else (slice(None, by), slice(-by, None))
        out[to] = np.where(text_of[to] == text_of[of], values[of], 1)
        return out

    last, last_but_one = 11 * moved(plain, 1) + 3, 13 * moved(plain, 2) + 4
    shapes = [3 * moved(shape, 1) + 5 * shape + 1, 7 * shape + 9 * moved(shape, -1) + 2]
    return [f % FEATURES for f in (*shapes, last, last_but_one, last + 977 * (size + 1), last_but_one + 983 * (size + 1))]


class WordTagger:
    """A linear-chain conditional random field over ``LABELS``."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def tag(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The most likely labels of each sequence of word features."""
        if not sequences:
            return []
        firsts = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
        return np.split(self.best_labels(self.scores(np.concatenate(sequences)), firsts), firsts[1:-1])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of every label at every word, from the word's features alone."""
        return sum(self.weights[column] for column in features.T)

    def best_labels(self, scores: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The labels with the highest total for each sequence; ``firsts`` holds where each begins, and the end.

        A word whose score for "none" leads by more than any steps from and to its
        neighbours could make up is "none" in the best sequence. The stretches
        between such words depend on nothing else and are solved by Viterbi's method.
        """
        n, labels = len(scores), np.zeros(len(scores), dtype=np.int64)
        into = np.maximum((self.steps - self.steps[:, :1]).max(axis=0), 0)
        out_of = np.maximum((self.steps - self.steps[:1]).max(axis=1), 0)
        open_words = np.flatnonzero((scores[:, :1] - scores <= into + out_of)[:, 1:].any(axis=1))
        if not len(open_words):
            return labels
        text_of = np.searchsorted(firsts, open_words, side="right") - 1
        begins = np.concatenate([[True], (np.diff(open_words) > 1) | (np.diff(text_of) > 0)])
        heads, tails = open_words[begins], open_words[np.append(begins[1:], True)]
        scores = scores.copy()
        after_plain = heads[heads > firsts[text_of[begins]]]
        scores[after_plain] += self.steps[0]
        before_plain = tails[tails + 1 < firsts[text_of[begins] + 1]]
        scores[before_plain] += self.steps[:, 0]
        order = np.argsort(heads - tails, kind="stable")
        for part in np.split(order, range(256, len(order), 256)):
            self._solve(scores, heads[part], tails[part] - heads[part] + 1, labels)
        return labels

    def _solve(self, scores: np.ndarray, heads: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> None:
        """Viterbi's method on several stretches at once, the longest first; writes into ``labels``."""
        best, back = scores[heads], []
        for t in range(1, lengths[0]):
            going = np.count_nonzero(lengths > t)
            options = best[:going, :, None] + self.steps
            back.append(options.argmax(axis=1))
            best[:going] = options.max(axis=1) + scores[heads[:going] + t]
        now = best.argmax(axis=1)
        for t in range(lengths[0] - 1, -1, -1):
            going = np.count_nonzero(lengths > t)
            labels[heads[:going] + t] = now[:going]
            if t:
                now[:going] = back[t - 1][np.arange(going), now[:going]]


def train_tagger(table: Iterable[tuple[int, str, str]], steps: int = 150, penalty: float = 0.02) -> WordTagger:
    """Fit by gradient ascent on the likelihood of a small table of (sentence, word, label), in reading order."""
    sentences: dict[int, list[tuple[str, int]]] = defaultdict(list)
    for sentence, word, label in table:
        sentences[sentence].append((word, LABELS.index(label)))
    features = [word_features([w for w, _ in s]) for s in sentences.values()]
    labels = [np.array([k for _, k in s]) for s in sentences.values()]
    size, all_labels = len(LABELS), np.concatenate(labels)
    used, all_features = np.unique(np.concatenate(features), return_inverse=True)
    all_features = all_features.reshape(-1, features[0].shape[1])
    order = np.argsort(all_features, axis=None, kind="stable")
    word_of, begins = order // all_features.shape[1], np.searchsorted(all_features.ravel()[order], np.arange(len(used)))
    lengths = np.array([len(s) for s in labels])
    inside = np.arange(lengths.max()) < lengths[:, None]
    taken = np.zeros((size, size))
    for own in labels:
        np.add.at(taken, (own[:-1], own[1:]), 1)
    tagger = WordTagger(np.zeros((len(used), size)), np.zeros((size, size)))
    speed_w, speed_s = np.full((len(used), size), 1e-6), np.full((size, size), 1e-6)
    for _ in range(steps):
        scores = np.zeros((*inside.shape, size))
        scores[inside] = tagger.scores(all_features)
        on, between = _marginals(scores, inside, tagger.steps)
        gap = -on[inside]
        gap[np.arange(len(gap)), all_labels] += 1
        grad_w = np.add.reduceat(gap[word_of], begins)
        for w, grad, speed in ((tagger.weights, grad_w, speed_w), (tagger.steps, taken - between, speed_s)):
            grad -= penalty * w
            speed += grad**2
            w += 0.3 * grad / np.sqrt(speed)
    weights = np.zeros((FEATURES, size))
    weights[used] = tagger.weights
    return WordTagger(weights, tagger.steps)


def _marginals(scores: np.ndarray, inside: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and expected number of each step between labels (forward-backward)."""
    n, longest, size = scores.shape
    level = scores - scores.max(axis=2, keepdims=True)
    local, move = np.exp(level), np.exp(steps)
    ahead = np.zeros((n, longest, size))
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        a = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    behind, between = np.ones((n, longest, size)), np.zeros((size, size))
    for t in range(longest - 2, -1, -1):
        now = inside[:, t + 1, None]
        b = (local[:, t + 1] * behind[:, t + 1]) @ move.T
        behind[:, t] = np.where(now, b / b.sum(axis=1, keepdims=True), 1)
        pair = ahead[:, t, :, None] * move * (local[:, t + 1] * behind[:, t + 1])[:, None, :]
        between += (pair / pair.sum(axis=(1, 2), keepdims=True))[inside[:, t + 1]].sum(axis=0)
    on = ahead * behind
    return on / on.sum(axis=2, keepdims=True), between


def tagged_spans(column: pa.Array, tagger: WordTagger, known: dict[int, tuple[int, ...]]) -> dict[int, list[tuple[str, int, int]]]:
    """For each text that has any, the kind and code-point span of all that the tagger labels as personal.

    Neighbouring words of one kind are one span; each secret is a word of its own.
    ``known`` holds descriptions of words by their hash and is added to.
    """
    found: dict[int, list[tuple[str, int, int]]] = defaultdict(list)
    for first, data, offsets in text_slices(column):
        starts, lengths, firsts = spans(data, offsets, WORDS)
        if not len(starts):
            continue
        distinct, at, which = np.unique(span_hashes(data, starts, WORDS), return_index=True, return_inverse=True)
        word = lambda i: data[starts[i] : starts[i] + lengths[i]].tobytes().decode("utf-8", "replace")
        if len(known) > KNOWN_WORDS:
            known.clear()
        for value, i in zip(distinct.tolist(), at.tolist(), strict=True):
            if value not in known:
                known[value] = describe(word(i))
        described = np.array([known[value] for value in distinct.tolist()], dtype=np.int64)
        scores = tagger.scores(described[:, 3:])[which] + tagger.scores(np.column_stack(beside(described[which, :3], firsts)))
        labels = tagger.best_labels(scores, firsts)
        private = np.flatnonzero(labels)
        if not len(private):
            continue
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        previous = (-1, -1)
        for i, text in zip(private.tolist(), (np.searchsorted(firsts, private, side="right") - 1).tolist(), strict=True):
            core, kind = _CORE.search(word(i)), LABELS[labels[i]]
            if core:
                start = int(points[starts[i]] - points[offsets[text]]) + core.start()
                own = found[first + text]
                if kind != "secret" and previous == (text, i - 1) and own[-1][0] == kind:
                    start = own.pop()[1]
                own.append((kind, start, int(points[starts[i]] - points[offsets[text]]) + core.end()))
                previous = (text, i)
    return found


def could_be(kind: str, text: str) -> bool:
    """Whether a tagged span can be of its kind: cards have 13 to 19 digits and pass Luhn's check, phones 7 to 15."""
    digits = re.sub(r"[^0-9]", "", text) if kind in ("card", "phone") else ""
    return {"card": 13 <= len(digits) <= 19 and _passes_luhn(digits), "phone": 7 <= len(digits) <= 15}.get(kind, True)


def without_overlap(spans: list[tuple[str, int, int]], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Those of ``spans`` that share no character with any of ``taken``; the former are in order and don't overlap."""
    starts, ends, hit = [s for _, s, _ in spans], [e for _, _, e in spans], set()
    for _, start, end in taken if spans else ():
        hit.update(range(bisect_right(ends, start), bisect_left(starts, end)))
    return [s for i, s in enumerate(spans) if i not in hit]


def find_personal_data(
    docs: DataFrame, tagger: WordTagger, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per text with the spans of personal data in it.

    Returns ``id_column``, patterns (spans with a pattern, as an array of kind,
    start, end) and tagged (spans found by the tagger that touch none of those and
    could be of their kind).
    Positions count code points, the end is exclusive, kinds come in the order
    email, ip, card, phone. A NULL or empty text has no spans. Repeated rows and
    NULL ids stay, an empty table gives an empty result, other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words: dict[int, tuple[int, ...]] = {}
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                extra, patterns, tagged = tagged_spans(batch["text"], tagger, known_words), [], []
                for i, text in enumerate(batch["text"].to_pylist()):
                    own = [(k, a, b) for k, found in pattern_spans(text or "").items() for a, b in found]
                    patterns.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
                    free = [s for s in without_overlap(extra.get(i, []), own) if could_be(s[0], text[s[1] : s[2]])]
                    tagged.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in free])
                columns = [batch["id"], pa.array(patterns, pa.list_(span)), pa.array(tagged, pa.list_(span))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "patterns", "tagged"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    listed = "array<struct<kind: string, start: int, end: int>>"
    return map_batches(texts, search, f"id long, patterns {listed}, tagged {listed}").withColumnRenamed("id", id_column)


def _is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def query_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data by kind and all spans, for every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), train_tagger(labelled_words()))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("patterns", lambda s: s["kind"])
    counts = [(F.size("patterns") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS]
    base = F.sha2(listed(F.col("patterns")).cast("binary"), 256)
    every = F.concat("patterns", "tagged")
    by_kind = F.concat(*(F.array_sort(F.filter(every, partial(_is_kind, kind))) for kind in LABELS[1:]))
    return found.select("doc_id", *counts, base.alias("base_sha256"), listed(by_kind).alias("spans"))
