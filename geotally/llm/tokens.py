"""Count the tokens of texts as a byte-pair tokenizer would give them.

Texts are split into pre-tokens, and all new pre-tokens of an Arrow batch are
merged together: their symbols lie in one ragged array, and in each step every
sequence applies its own lowest-rank pair wherever it occurs.  The symbols
that survive are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from geotally.llm.staging import read_table

MAX_TOKENS = 2048
#: pre-tokens whose counts a task remembers
REMEMBERED = 500_000
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Token counts for a word-level BPE file in the format of ``tokenizers``.

    The file's own normalizer and split pattern are used; strings of added
    tokens inside a text count as one token each, as the library's default.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], dtype=np.int64)
        self.base = len(vocab)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.ascii_words = regex.compile(split["pattern"]["Regex"]).findall
        self.split = Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"]).pre_tokenize_str
        added = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.added = regex.compile("|".join(added)) if added else None
        self.index: dict[str, int] = {}
        self.counts = np.zeros(0, dtype=np.int64)

    def words(self, text: str) -> list[str]:
        """Pre-tokens; the library itself says which rare characters are letters."""
        return self.ascii_words(text) if text.isascii() else [w for w, _ in self.split(text)]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        if len(self.index) > REMEMBERED:
            self.index, self.counts = {}, np.zeros(0, dtype=np.int64)
        index, numbers = self.index, []
        totals = np.zeros(len(texts), dtype=np.int64)
        lengths = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            parts = [text or ""]
            if self.added and text and self.added.search(text):
                parts = self.added.split(text)
                totals[i] = len(parts) - 1
            before = len(numbers)
            for part in parts:
                numbers += [index.setdefault(w, len(index)) for w in self.words(self.normalize(part))]
            lengths[i] = len(numbers) - before
        new = list(index)[len(self.counts):]
        self.counts = np.concatenate([self.counts, self.merge([w.encode() for w in new])])
        sums = np.concatenate([[0], np.cumsum(self.counts[np.array(numbers, dtype=np.int64)])])
        ends = np.cumsum(lengths)
        return totals + sums[ends] - sums[ends - lengths]

    def merge(self, words: list[bytes]) -> np.ndarray:
        """How many symbols are left of each word after all merges."""
        counts = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(counts) - 1
        symbols[ends] = self.final[data[ends]]
        word = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(np.append(rank, NONE), first)
            lowest = np.repeat(lowest, np.diff(np.append(first, len(word))))
            hit = (rank == lowest[:-1]) & (rank != NONE)
            # of overlapping hits, as in "aaa", the first, third and so on apply
            starts = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
            places = np.flatnonzero(hit)
            run = starts[np.searchsorted(starts, places, side="right") - 1] if len(places) else places
            places = places[(places - run) % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            np.subtract.at(counts, word[places], 1)
            keep = lowest != NONE
            keep[places + 1] = False
            symbols, word = symbols[keep], word[keep]
        return counts


def token_counts(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row; a null text is empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counter.count(part.column(2).to_pylist()))],
                    names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counts = docs.select(F.col("doc_id").cast("long"), size, "text").mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under the lower-case word vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
