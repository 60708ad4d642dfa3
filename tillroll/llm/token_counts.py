"""Exact token counts of texts and of every prefix of them that ends with a word.

A tokenizer that drops white space treats words independently, so the count
of a prefix is the count of the prefix one word shorter plus that of its last
word. Each distinct word is encoded once per worker; after that a text costs a
table look-up per word, and the stored prefix counts answer how much of a text
fits a budget without encoding anything again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.session import read_table

#: Words remembered by a worker, and the longest word worth remembering, in bytes.
REMEMBERED_WORDS = 1 << 20
REMEMBERED_BYTES = 64
ROWS_PER_BATCH = 512


class WordCounts(dict):
    """Token count of each word met so far, by the word's UTF-8 bytes."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.count(["a", "b"]) != self.count(["a \n\t b "]):
            raise ValueError("this tokenizer encodes white space; words can't be counted one by one")

    def count(self, texts: list[str]) -> int:
        return sum(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def __missing__(self, word: bytes) -> int:
        n = len(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False))
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


def token_prefixes(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: its size, its token count and the count at the end of each of its words.

    The counts are those of the ``tokenizers`` library for the given .json
    file, without added special tokens, truncation or padding. The file is read
    where the job is started and sent to the workers.

    Returns ``id_column``, n_bytes (UTF-8), n_tokens, word_ends (byte offset of
    the end of each word; words are separated by ASCII white space) and
    tokens_at (tokens from the start of the text to there). A NULL text counts
    as an empty one: no bytes, tokens or words. Repeated rows and NULL ids are
    kept as they are, an empty table gives an empty result, and other columns
    are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCounts(tokenizer_json)
        for whole in batches:
            for start in range(0, len(whole), ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
                words = [text.split() for text in texts]
                ends = [word_ends(text, own) for text, own in zip(texts, words, strict=True)]
                tokens = [np.fromiter(accumulate(map(known.__getitem__, own)), np.int32, len(own)) for own in words]
                offsets = np.concatenate([[0], np.cumsum([len(own) for own in words])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"],
                        pa.array(map(len, texts), pa.int64()),
                        pa.array([int(t[-1]) if len(t) else 0 for t in tokens], pa.int64()),
                        pa.ListArray.from_arrays(offsets, np.concatenate(ends)),
                        pa.ListArray.from_arrays(offsets, np.concatenate(tokens)),
                    ],
                    ["id", "n_bytes", "n_tokens", "word_ends", "tokens_at"],
                )

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counted = map_batches(texts, count, "id long, n_bytes long, n_tokens long, word_ends array<int>, tokens_at array<int>")
    return counted.withColumnRenamed("id", id_column)


def word_ends(text: bytes, words: list[bytes]) -> np.ndarray:
    """Byte offset at which each of the text's words ends."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | (data - np.uint8(9) <= 4)
    last = ~space
    last[:-1] &= space[1:]
    ends = np.flatnonzero(last).astype(np.int32) + np.int32(1)
    assert len(ends) == len(words)
    return ends


def tokens_within(n_bytes: int | Column) -> Column:
    """Tokens of the whole words in the first ``n_bytes`` bytes, from a row of ``token_prefixes``."""
    words = F.size(F.filter("word_ends", lambda end: end <= n_bytes))
    return F.when(words > 0, F.element_at("tokens_at", words)).otherwise(0)


def bytes_within(n_tokens: int | Column) -> Column:
    """Length in bytes of the longest run of first words with at most ``n_tokens`` tokens."""
    words = F.size(F.filter("tokens_at", lambda tokens: tokens <= n_tokens))
    return F.when(words > 0, F.element_at("word_ends", words)).otherwise(0)


def truncated(text: Column, n_tokens: int | Column) -> Column:
    """The text cut after the last word that keeps it within ``n_tokens`` tokens."""
    return F.substring(text.cast("binary"), F.lit(1), bytes_within(n_tokens)).cast("string")


def query_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether each exceeds a context of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = token_prefixes(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
