"""Words, shingles and components against plain Python."""

import random

import numpy as np
import pyarrow as pa
from brute import sentence, shingles

from tillroll.llm.components import connected_components
from tillroll.llm.words import distinct_sets, shingle_hashes, text_slices, word_hashes
from tillroll.llm.workspace import Workspace

TEXTS = ["", None, " \t\n", "one", "Two two TWO", "a\x0bb\x0cc\rd", "é É x", "\x1cx y", "x" * 700_000, "end "]


def test_words_and_shingles_match_plain_splitting():
    rng = random.Random(1)
    texts = TEXTS + [sentence(rng, n) for n in range(40)] + ["the the " * 90_000]
    counts, sizes, names = [], [], {}
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words, firsts = word_hashes(data, offsets)
        counts += np.diff(firsts).tolist()
        values, at = distinct_sets(*shingle_hashes(words, firsts, 2))
        sizes += np.diff(at).tolist()
    assert counts == [len((t or "").encode().lower().split()) for t in texts]
    assert sizes == [len(shingles(t, 2)) for t in texts]
    for word in ("abc", "ABC", "acb", "cab", "ab", "abcabc"):
        data = np.frombuffer(word.encode(), np.uint8)
        names.setdefault(int(word_hashes(data, np.array([0, len(data)]))[0][0]), set()).add(word.lower())
    assert len(names) == 5 and all(len(same) == 1 for same in names.values())


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 300) if i % 50] + [(1000, 1000 + i) for i in range(200)] + [(5, 5), (7, None)]
    links += [(b, a) for a, b in rng.sample([x for x in links if None not in x], 40)]
    rng.shuffle(links)
    frame = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {row.node: row.root for row in connected_components(frame, Workspace(spark, "test")).collect()}
    expected = {i: (i - 1) // 50 * 50 + 1 for i in range(1, 301)} | {1000 + i: 1000 for i in range(200)}
    assert found == expected
    nothing = spark.createDataFrame([], "a long, b long")
    assert connected_components(nothing, Workspace(spark, "test")).count() == 0
