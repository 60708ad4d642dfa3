import math
import random
import re
from collections import Counter

import pytest
from brute import sentence

from tillroll.llm.ranked_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs: list, items: list, most: int = 10) -> set:
    """Item, rank, document and score by scoring all documents."""
    held = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        found = []
        for doc, counts in held:
            m = 25 + 75 * counts.total() * n_docs // max(n_terms, 1)
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                found.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:most], 1)}
    return out


@pytest.mark.parametrize("postings", [1, 300, 1 << 19])
def test_ranks_equal_scoring_every_document(spark, postings):
    rng = random.Random(postings)
    pool = [sentence(rng, 1) for _ in range(60)] + ["Ärger", "ärger", "B2B", "x_y"]
    texts = [" ".join(rng.choices(pool, k=rng.choice([1, 3, 10, 60, 400]))) for _ in range(300)]
    texts += [texts[7]] * 40 + [None, "", " .,- ", "THE end"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows + [(None, "the end the end", "x")], "doc_id long, text string, score string")
    items = [(i, rng.choice(texts[:300])) for i in range(12)] + [(12, texts[7]), (13, "THE the end"), (14, None), (15, "."), (16, "unseen")]
    found = rank_documents(docs.repartition(3), spark.createDataFrame(items, "item_id int, text string"), postings=postings)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == every_score(rows + [(None, "the end the end")], items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
