"""Find benchmark passages in documents, also when their parts are reordered.

Greedy string tiling: a document and a benchmark item share seeds, runs of
``min_match`` equal words found by rolling hashes.  Seeds grow to maximal
matches; the longest match is marked first, what it covers is cut from the
others, and so on.  A document is contaminated by an item when the marked
tiles cover at least ``min_coverage`` of the item's words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.staging import read_table, staged
from geotally.llm.words import PUNCTUATION, runs_hash, text_bytes, word_hashes

MIN_MATCH = 5
MIN_COVERAGE = 0.8
#: benchmark text that goes to the workers at once; more text takes more passes
BLOCK_BYTES = 32 << 20
LEAKS = "doc_id long, item_id long, item_words int, tiled_words int, tiles int, coverage double"


def longest_tiles(at_doc: np.ndarray, at_item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(doc position, item position, length)`` from equal seeds at the given positions."""
    order = np.lexsort((at_doc, at_doc - at_item))
    at_doc, at_item = at_doc[order], at_item[order]
    new = np.ones(len(at_doc), dtype=bool)
    new[1:] = (np.diff(at_doc) != 1) | (np.diff(at_doc - at_item) != 0)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(at_doc))) + min_match - 1
    matches = [(-int(n), int(d), int(i)) for n, d, i in zip(length, at_doc[first], at_item[first])]
    heapq.heapify(matches)
    in_doc, in_item, tiles = set(), set(), []
    while matches:
        n, d, i = heapq.heappop(matches)
        free = [k for k in range(-n) if d + k not in in_doc and i + k not in in_item]
        if len(free) == -n:
            tiles.append((d, i, -n))
            in_doc.update(range(d, d - n))
            in_item.update(range(i, i - n))
            continue
        # the free parts of a match that earlier tiles cut compete again
        for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
            if len(part) >= min_match:
                heapq.heappush(matches, (-len(part), d + int(part[0]), i + int(part[0])))
    return tiles


class PassageIndex:
    """Seeds of benchmark items: sorted hashes with the item and place of each."""

    def __init__(self, item_ids: list, texts: list, min_match: int):
        hashes, first = word_hashes(*text_bytes(pa.array(texts, pa.string())), PUNCTUATION)
        self.item_ids, self.lengths = item_ids, np.diff(first)
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        # an item shorter than a seed is one seed of its own length
        width = np.minimum(self.lengths, min_match)
        for n in np.unique(width[width > 0]).tolist():
            runs = runs_hash(hashes, n)
            items = np.flatnonzero(width == n)
            places = np.concatenate([np.arange(first[i], first[i + 1] - n + 1) for i in items])
            owner = np.searchsorted(first, places, side="right") - 1
            order = np.argsort(runs[places], kind="stable")
            self.seeds[n] = runs[places][order], owner[order], (places - first[owner])[order]

    def leaks(self, words: np.ndarray, first: np.ndarray, min_coverage: float) -> Iterator[tuple]:
        """``(row, item, item words, tiled words, tiles)`` for each contaminated row."""
        for n, (seeds, owner, at_item) in self.seeds.items():
            runs = runs_hash(words, n)
            low = np.searchsorted(seeds, runs)
            found = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == runs)
            row = np.searchsorted(first, found, side="right") - 1
            inside = found + n <= first[row + 1]
            found, row = found[inside], row[inside]
            begin = low[found]
            count = np.searchsorted(seeds, runs[found], side="right") - begin
            pair = np.repeat(np.arange(len(found)), count)
            seed = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            rows, items = row[pair], owner[seed]
            at_doc, at = found[pair], at_item[seed]
            order = np.lexsort((at, items, rows))
            rows, items, at_doc, at = rows[order], items[order], at_doc[order], at[order]
            cuts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(items, prepend=-1))
            if not len(cuts):
                continue
            # words of the item that its seeds can cover at most; most pairs share only a phrase
            ahead = np.minimum(np.diff(at, append=0), n)
            ahead[np.append(cuts[1:], len(at)) - 1] = n
            reach = np.add.reduceat(ahead, cuts) >= min_coverage * self.lengths[items[cuts]]
            for first_, end in zip(cuts[reach].tolist(), np.append(cuts[1:], len(at))[reach].tolist()):
                group = slice(first_, end)
                item = items[first_]
                tiles = longest_tiles(at_doc[group], at[group], n)
                tiled = sum(t[2] for t in tiles)
                if tiled >= min_coverage * self.lengths[item]:
                    yield int(rows[first_]), self.item_ids[item], int(self.lengths[item]), tiled, len(tiles)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                    min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document and benchmark item whose text it contains.

    ``benchmark`` has ``item_id, text``.  Case and ASCII punctuation don't
    count.  The items go to the workers in blocks of about ``block_bytes``;
    each block takes one pass over the documents and no shuffle.  Items or
    documents without words match nothing; repeated rows give repeated rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if blocks == 1:
        return _leaks_of(texts, _index(texts, items, min_match), min_coverage)
    found = []
    for block in range(blocks):
        # neither the driver nor the workers hold more than one block
        index = _index(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), min_match)
        found.append(staged(_leaks_of(texts, index, min_coverage), "leaks"))
        index.destroy()
    return reduce(DataFrame.unionByName, found)


def _index(texts: DataFrame, items: DataFrame, min_match: int) -> Broadcast:
    rows = items.collect()
    return texts.sparkSession.sparkContext.broadcast(
        PassageIndex([r["item_id"] for r in rows], [r["text"] for r in rows], min_match))


def _leaks_of(texts: DataFrame, index: Broadcast, min_coverage: float) -> DataFrame:

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(*text_bytes(batch.column(1)), PUNCTUATION)
            found = list(index.value.leaks(words, first, min_coverage))
            row, item, length, tiled, tiles = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                pa.array(length, pa.int32()), pa.array(tiled, pa.int32()), pa.array(tiles, pa.int32()),
                pa.array(np.array(tiled, float) / np.array(length, float), pa.float64()),
            ], names=["doc_id", "item_id", "item_words", "tiled_words", "tiles", "coverage"])

    return texts.mapInArrow(leaks, LEAKS)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, columns unchanged, that contain no benchmark item."""
    leaked = staged(benchmark_leaks(docs, benchmark, **options).select(
        F.col("doc_id").alias("leaked_id")).distinct(), "leaked")
    return docs.join(leaked, docs["doc_id"].cast("long").eqNullSafe(leaked["leaked_id"]), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the share of the item found."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "benchmark"))
