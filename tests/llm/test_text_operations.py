"""Token counts, personal data, benchmark items, languages and toxicity on rows built here."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from brute import SYLLABLES, changed, sentence, shingles
from pyspark.sql import functions as F

from tillroll.llm.contamination import find_benchmark_items, without_benchmark_items
from tillroll.llm.language import LanguageModel, identify_languages, train_language_model
from tillroll.llm.personal_data import LABELS, WordTagger, find_personal_data, pattern_spans, query_personal_data, train_tagger, word_features
from tillroll.llm.secret_examples import labelled_words
from tillroll.llm.token_counts import bytes_within, token_prefixes, tokens_within, truncated
from tillroll.llm.toxicity import score_toxicity, train_toxicity_chain

DOCS = "doc_id long, text string, id string, lang string"


def test_token_counts_of_whole_texts_and_prefixes(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = ["", None, "Hello, World's  end\n\tnow", "a\x1cb  c d", "é É ΣΑΣ 123 4.5", "x<|endoftext|>y <|startoftext|>", "ab" * 3000]
    texts += [sentence(random.Random(6), 50), " lead", "trail ", "😀 ok".encode("utf-16", "surrogatepass").decode("utf-16")]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    found = token_prefixes(docs, file).join(docs.select("doc_id", "text"), "doc_id")
    found = found.select("*", tokens_within(12).alias("early"), bytes_within(4).alias("room"), truncated(F.col("text"), 4).alias("cut"))
    for row in found.collect():
        raw = (texts[row.doc_id] or "").encode()
        assert (row.n_bytes, row.n_tokens) == (len(raw), count(raw.decode()))
        assert row.tokens_at == [count(raw[:end].decode()) for end in row.word_ends]
        ends = [end for end in row.word_ends if end <= 12]
        assert row.early == (count(raw[: ends[-1]].decode()) if ends else 0)
        assert row.cut == (None if texts[row.doc_id] is None else raw[: row.room].decode()) and count(row.cut or "") <= 4


def test_patterns_match_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "1", "25", "300", ".", ".", "@", "-", " ", "+", "é"], k=rng.randint(0, 40)))
        found = pattern_spans(text)
        assert found["email"] == [m.span() for m in email.finditer(text)]
        assert found["ip"] == [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    # The numbers below are made up for the test.
    found = pattern_spans("Call +1 (640) 555-0953, pay 4111 1111-1111 1111 or 4111111111111112. +123")
    assert found == {"email": [], "ip": [], "card": [(28, 47)], "phone": [(5, 22)]}
    for long in ("a" * 400_000, "1" * 400_000, "1." * 200_000, "a@" * 200_000, "+1" * 200_000):
        pattern_spans(long)


def test_secrets_are_found_by_shape_and_context(spark):
    tagger = train_tagger(labelled_words())
    table, right, total = {}, 0, 0
    for number, word, label in labelled_words(200, seed=5):
        table.setdefault(number, []).append((word, label))
    tagged = tagger.tag([word_features([w for w, _ in s]) for s in table.values()])
    for labels, words in zip(tagged, table.values(), strict=True):
        right += sum(LABELS[k] == label for k, (_, label) in zip(labels, words, strict=True))
        total += len(words)
    assert right / total > 0.97
    # The secret is made up for the test.
    value = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(1, f'é the key token = "{value}" and version 4.0.', "", ""), (2, "nothing in 2024 here", "", ""), (3, None, "", ""), (None, "", "", "")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, DOCS), tagger).collect()}
    assert [tuple(s) for s in found[1].tagged] == [("secret", 19, 59)] and rows[0][1][19:59] == value
    assert len(found) == 4 and not any(found[i].tagged or found[i].patterns for i in (2, 3, None))


def test_secrets_without_digits_are_found_and_talk_about_them_is_not(spark):
    # The secrets are made up for the test.
    secrets = ["correcthorsebatterystaple", "QWhrTzzLkPqRsTuVwXyZaBcD", "abcdefqwertyzxcvbn"]
    texts = [f"the password is {secrets[0]}", f'api_key = "{secrets[1]}"', f"token: {secrets[2]} and version 4.0"]
    plain = ["the password is required for the key", "see getUserName and https://example.com/de/page", "a | b | c"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts + plain)], DOCS)
    found = {r.doc_id: r.tagged for r in find_personal_data(docs, train_tagger(labelled_words())).collect()}
    assert [[texts[i][s.start : s.end] for s in found[i]] for i in range(3)] == [[s] for s in secrets]
    assert not any(found[i] for i in (3, 4, 5))


@pytest.mark.parametrize("lead", [0, 2, 6])
def test_best_labels_equal_those_of_all_sequences(lead):
    rng, size = np.random.default_rng(lead), len(LABELS)
    tagger = WordTagger(np.zeros((1, size)), rng.normal(size=(size, size)))
    lengths = rng.integers(0, 6, 40)
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    scores = rng.normal(size=(firsts[-1], size)) * 2
    scores[:, 0] += lead * rng.integers(0, 2, len(scores))
    found = tagger.best_labels(scores, firsts)
    for a, b in itertools.pairwise(firsts):
        total = lambda path, a=a: sum(scores[a + i, k] for i, k in enumerate(path)) + sum(tagger.steps[p] for p in itertools.pairwise(path))
        assert tuple(found[a:b]) == max(itertools.product(range(size), repeat=b - a), key=total)


def test_numbers_and_digests_match_plain_expressions(spark, tmp_path):
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    rng, texts = random.Random(12), [None, ""]
    for _ in range(400):
        texts.append("".join(rng.choices([*"0123456789" * 3, " ", "-", "+", "a", "é", "(", ". ", " x@y.example "], k=rng.randint(10, 80))))
    expected = {}
    for i, text in enumerate(texts):
        known = pattern_spans(text or "")
        assert known["card"] == [m.span() for m in card.finditer(text or "") if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        assert known["phone"] == [m.span() for m in phone.finditer(text or "") if 8 <= len(digits(m)) <= 15]
        expected[i] = [f"{kind}:{a}:{b}" for kind, spans in known.items() for a, b in spans]
    assert sum("card" in " ".join(e) for e in expected.values()) > 5
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = query_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base, spans = expected[row.doc_id], [s.split(":") for s in row.spans.split(",") if s]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(",")) | {""} and row.n_card + row.n_phone + row.n_email + row.n_ip == len(base)
        assert spans == sorted(spans, key=lambda s: (LABELS.index(s[0]), int(s[1])))


def test_benchmark_items_in_documents(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (5, 6, 12, 30, 60, 200)] + ["too short", None, "", sentence(rng, 12)]
    texts = []
    for item in items[:6]:
        words = item.split(" ")
        half = len(words) // 2
        texts += [sentence(rng, 3000) + " " + item + " " + sentence(rng, 500), item.upper(), changed(rng, item, len(words) // 25)]
        texts += [" ".join(words[: half + 1]), sentence(rng, 50) + " " + " ".join(words[:half]) + " cut " + " ".join(words[half:])]
    texts += ["Too short", "too short a text", None, "", sentence(rng, 300)]
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if item and 100 * len(shingles(text, 5) & shingles(item, 5)) >= 80 * len(shingles(item, 5))
    }
    docs = spark.createDataFrame([(d, t, "", "") for d, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) >= 12
    clean = without_benchmark_items(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0 == find_benchmark_items(docs.limit(0), benchmark).count()


def test_languages_of_held_out_texts(spark):
    endings = {"en": ["th", "ing", "ly"], "de": ["ung", "sch", "keit"], "fr": ["eau", "aux", "ois"], "es": ["ción", "ado", "rr"], "xx": ["zq", "kw", "vj"]}
    rng = random.Random(9)
    text = lambda lang: " ".join(rng.choice(SYLLABLES) + rng.choice(endings[lang]) for _ in range(rng.randint(8, 60)))
    rows = [(i, text(lang), "", lang) for i in range(60) for lang in endings]
    model = train_language_model(spark.createDataFrame([*rows, (0, None, "", "en"), (1, "x", "", None)], DOCS))
    fresh = [(i, text(lang), "", lang) for i in range(40) for lang in endings] + [(1, None, "", "none"), (2, "12 !?", "", "none"), (3, "", "", "none")]
    found = identify_languages(spark.createDataFrame(fresh, DOCS), model)
    assert found.columns == ["doc_id", "text", "id", "lang", "lang_pred", "lang_score"]
    found = found.collect()
    assert all(0 <= r.lang_score <= 1 for r in found) and len(found) == len(fresh)
    assert {r.lang_pred for r in found if r.lang == "none"} == {"und"}
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * 200
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(fresh, DOCS), LanguageModel()).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    # Stand-ins for toxic words, made up for the test.
    rng, toxic = random.Random(10), ["grumbok", "snarfel", "dworp"]

    def row(i: int) -> tuple:
        rude, poor = rng.random() < 0.3, rng.random() < 0.3
        words = sentence(rng, rng.randint(20, 300)).split(" ") + [rng.choice(toxic)] * rude + ["blah"] * poor
        rng.shuffle(words)
        return i, " ".join(words) + "!", int(poor), int(rude or (poor and i % 2))

    schema = "doc_id long, text string, poor int, toxic int"
    rows = spark.createDataFrame([row(i) for i in range(500)] + [(501, None, 1, 1), (502, "x", None, 1), (None, "y", 1, 1)], schema)
    chain = train_toxicity_chain(rows.select("doc_id", "text"), rows.drop("text"), ["poor", "toxic"])
    fresh = [row(i) for i in range(200)]
    found = {r.doc_id: r for r in score_toxicity(spark.createDataFrame([*fresh, (None, None, 0, 0)], schema), chain).collect()}
    assert len(found) == 201 and not found[None].is_toxic
    assert all(found[i].is_toxic for i, text, *_ in fresh if any(w in text for w in toxic))
    assert not any(found[i].is_toxic for i, text, poor, _ in fresh if not poor and not any(w in text for w in toxic))
    unfitted = train_toxicity_chain(rows, rows.limit(0), ["poor", "toxic"])
    assert not any(r.is_toxic for r in score_toxicity(spark.createDataFrame(fresh, schema), unfitted).collect())


def test_toxicity_threshold_fits_the_whole_table(spark):
    # Stand-ins for toxic words, made up for the test: one is always toxic, the other in a quarter of its texts.
    rng = random.Random(14)
    words = ["grumbok"] * 200 + ["snarfel"] * 400 + [""] * 2400
    rows = [(i, f"{sentence(rng, 20)} {word}", int(i < 300)) for i, word in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = train_toxicity_chain(docs.drop("toxic"), docs.drop("text"), ["toxic"], rows_per_class=300)
    found = {r.doc_id: r for r in score_toxicity(docs, chain).collect()}
    assert all(found[i].is_toxic for i in range(200))
    assert sum(found[i].is_toxic for i in range(200, 3000)) < 40
    assert abs(sum(r.p_toxic for r in found.values()) / len(rows) - 0.1) < 0.03


@pytest.mark.parametrize("operation", ["tokens", "personal"])
def test_empty_tables(spark, operation):
    docs = spark.createDataFrame([], DOCS)
    if operation == "tokens":
        assert token_prefixes(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    else:
        assert find_personal_data(docs, train_tagger(labelled_words(40), steps=5)).count() == 0
