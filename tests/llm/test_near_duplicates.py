"""Near-duplicate documents, lines and vectors against comparing all pairs."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from brute import changed, groups, sentence, shingles

from tillroll.llm import near_vectors
from tillroll.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tillroll.llm.near_vectors import near_vector_groups
from tillroll.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, id string, node int, text_hash string"


def documents() -> list[tuple]:
    """Chains and stars of changed copies, a group larger than a block, exact copies and odd rows."""
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        text = sentence(rng, 60)
        for _ in range(6):
            texts.append(text)
            text = changed(rng, text, rng.randint(1, 4))
    base = sentence(rng, 80)
    texts += [changed(rng, base, rng.randint(1, 6)) for _ in range(150)] + [base] * 20
    texts += ["one", "ONE", "one two", "", None, " \n\t", "x" * 300_000, "x" * 300_000 + " y", "the " * 50_000]
    rng.shuffle(texts)
    return [(i, text, "other", 1, None) for i, text in enumerate(texts)]


def test_saved_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}

    before, counts = shuffled(), spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count()
    saved = Workspace(spark, "counts").save(counts, "counts")
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert shuffled() <= before and saved.count() == 7


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_all_pairs(spark, words):
    rows = documents()
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), words=words).collect()
    sets = [shingles(text, words) for _, text, *_ in rows]
    roots = groups(sets)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (i, len(s), roots[i], roots[i] == i) for i, s in enumerate(sets)
    ]
    rest = without_near_duplicates(spark.createDataFrame(rows, SCHEMA), words=words)
    assert rest.columns == ["doc_id", "text", "id", "node", "text_hash"]
    assert sorted(r.doc_id for r in rest.collect()) == sorted(set(roots))


def test_odd_documents(spark):
    text = "a text of some words that is repeated"
    rows = [(1, text, "", 1, ""), (1, text, "", 1, ""), (None, text, "", 1, ""), (None, "alone among texts", "", 1, ""), (2, None, "", 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 4, 1, True), (1, 4, 1, True), (None, 4, 1, False), (None, 1, None, False), (2, 0, 2, True)], key=str
    )
    assert sorted((str(r.doc_id), r.text) for r in without_near_duplicates(docs).collect() if r.text) == [("1", text), ("None", "alone among texts")]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    vectors = [c + 0.12 * rng.standard_normal(16) for c in centres for _ in range(5)]
    hot = rng.standard_normal(16)
    vectors += [hot + 0.05 * rng.standard_normal(16) for _ in range(700)] + [hot] * 30 + [3 * hot]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    roots = np.arange(len(x))
    while (new := np.array([roots[row].min() for row in near])).tolist() != roots.tolist():
        roots = new
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(vectors)] + [(len(x) + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == roots.tolist()
    assert [found[len(x) + i].n_links for i in range(7)] == [0, 0, 0, 0, 0, 1, 1]
    assert found[len(x) + 6].component_id == len(x) + 5 and not found[len(x) + 6].kept


def test_pairs_in_a_dense_direction_are_found(spark, monkeypatch):
    # Windows this small make the table as large, in windows, as one of a few hundred thousand vectors.
    monkeypatch.setattr(near_vectors, "WINDOW", 8)
    rng = np.random.default_rng(8)
    x = rng.standard_normal((4_000, 64)) + 1.5
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal((1_000, 64))
    aside -= (aside * x[:1_000]).sum(axis=1, keepdims=True) * x[:1_000]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.concatenate([x, 0.951 * x[:1_000] + (1 - 0.951**2) ** 0.5 * aside])
    links = np.concatenate([(x[i : i + 1000] @ x.T >= 0.95).sum(axis=1) - 1 for i in range(0, len(x), 1000)])
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.FixedSizeListArray.from_arrays(x.ravel(), 64).cast(pa.list_(pa.float64()))})
    found = near_vector_groups(spark.createDataFrame(table)).toArrow().sort_by("vec_id")
    assert links.sum() >= 2_000
    assert np.flatnonzero(np.asarray(found["n_links"]) != links).tolist() == []


def test_a_long_chain_of_changes_over_several_blocks(spark):
    # neighbours are similar, distant ones are not, so most of the group never meets its first member
    rng = random.Random(8)
    text, texts = sentence(rng, 60), []
    for i in range(260):
        texts.append(text)
        text = changed(rng, text, 30 if i % 90 == 89 else rng.randint(1, 3))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, words=2).collect()}
    assert [found[i] for i in range(len(texts))] == groups([shingles(t, 2) for t in texts])
