import random

import numpy as np

from tillroll.llm.periodic_runs import find_periodic_runs, periodic_runs
from tillroll.llm.words import mix


def every_run(words: list) -> list[tuple[int, int, int]]:
    """(start, end, period) by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(24, 3 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random) -> list[int]:
    """Random words in which some stretches repeat, often with loops inside loops."""
    kinds, n = rng.choice([1, 2, 3, 5, 50]), rng.choice([0, 5, 24, 25, 40, 100, 200, 300])
    words = [rng.randrange(kinds) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n > 10 else 0):
        a = rng.randrange(n)
        period = rng.randint(1, max(1, (n - a) // rng.choice([1, 3, 4, 6])))
        for i in range(a, rng.randint(a, n)):
            words[i] = words[a + (i - a) % period]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(1)
    for _ in range(400):
        texts = [looping(rng) for _ in range(rng.randint(1, 4))]
        firsts = np.cumsum([0] + [len(t) for t in texts])
        words = mix(np.array([w for t in texts for w in t], dtype=np.uint64) + np.uint64(5))
        want = [(s + f, e + f, q) for t, f in zip(texts, firsts.tolist()) for s, e, q in every_run(t)]
        assert list(zip(*(a.tolist() for a in periodic_runs(words, firsts)))) == want


def test_long_text_of_one_word_with_a_break():
    words = np.full(100_000, 9, dtype=np.uint64)
    words[50_000] = 7
    start, end, period = periodic_runs(words, np.array([0, len(words)]))
    assert (start.tolist(), end.tolist(), period.tolist()) == ([0, 50_001], [50_000, 100_000], [1, 1])


def test_runs_and_collapsed_text(spark):
    menu = "home news shop about "
    rows = [
        (1, "start " + menu * 8 + "end", "x"),
        (1, "start " + menu * 8 + "end", "x"),
        (None, "no loop here", None),
        (3, None, "y"),
        (4, " \t ", "y"),
        (5, "Ja ja " * 5, "y"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    assert find_periodic_runs(docs).count() == 6
    assert [tuple(r) for r in found[1].runs] == [(1, 32, 4)]
    assert found[1].collapsed == "start home news shop about end"
    assert found[None].collapsed == "no loop here" and found[None].runs == []
    assert (found[3].n_words, found[3].collapsed) == (0, "") == (found[4].n_words, found[4].collapsed)
    assert found[5].runs == []
    assert find_periodic_runs(docs.limit(0)).count() == 0
