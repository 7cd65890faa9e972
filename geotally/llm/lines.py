"""Reversible line dedup: an index of the lines that many documents share.

The index holds three tables, all dealt over shards by line key:

* ``holdings``: one row per document and long line in it;
* ``counts``: the exact reference count of each line, with its last document;
* ``filters``: a cuckoo filter per shard of the lines in ``counts``.

A new batch of documents asks the filters which of its lines are known, and
only those look up the exact counts.  Deleting documents lowers the counts and
takes lines without references out of the filters, so an insertion can be
undone.  Every step returns a new index and leaves the old one readable.

A whole corpus is loaded in ``LOADS`` parts, one after the other, each through
the filters of those before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.cuckoo import CuckooFilter
from geotally.llm.screen import split_by_partner
from geotally.llm.staging import read_table, staged

WHITE_SPACE = " \t\n\r\x0b\x0c"
MIN_CHARS = 40
MIN_DOCS = 5
LINES_PER_SHARD = 500_000
LOADS = 3
KEY = ["key_a", "key_b"]
HOLDINGS = "doc_id long, key_a long, key_b long, line_numbers array<int>"


def line_holdings(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document and distinct long line, with the line's places.

    A line's key is a 128-bit hash of the line, stripped of ASCII white space
    and with A-Z lower-cased.
    """
    def holdings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, a, b, places = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found: dict[bytes, list[int]] = {}
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    line = line.strip(WHITE_SPACE)
                    if len(line) >= min_chars:
                        key = hashlib.blake2b(line.encode().lower(), digest_size=16).digest()
                        found.setdefault(key, []).append(number)
                for key, numbers in found.items():
                    ids.append(doc_id)
                    a.append(int.from_bytes(key[:8], "little", signed=True))
                    b.append(int.from_bytes(key[8:], "little", signed=True))
                    places.append(numbers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(places, pa.list_(pa.int32()))], names=["doc_id", *KEY, "line_numbers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(holdings, HOLDINGS)


def _counted(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _shard(shards: int):
    return F.pmod("key_b", F.lit(shards)).cast("int").alias("shard")


def _on_shards(keys: DataFrame, filters: DataFrame, step, schema: str) -> DataFrame:
    return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(step, schema)


def _unsigned(keys: pd.DataFrame) -> np.ndarray:
    return keys["key_a"].to_numpy(dtype=np.int64).view(np.uint64)


def _known(keys: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """The keys that the shard's filter holds (a few unknown ones among them)."""
    if not len(stored) or not len(keys):
        return keys.iloc[:0]
    return keys[CuckooFilter.from_bytes(stored["filter"].iloc[0]).contains(_unsigned(keys))]


def _changed(changes: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """The shard's filter after adding new keys and removing those without references."""
    if not len(changes):
        return stored[["shard", "filter"]]
    cuckoo = CuckooFilter.from_bytes(stored["filter"].iloc[0]) if len(stored) else CuckooFilter.sized_for(0)
    cuckoo.remove(_unsigned(changes[~changes["added"]]))
    added = _unsigned(changes[changes["added"]])
    full = np.count_nonzero(cuckoo.table) + len(added) > 0.85 * cuckoo.table.size
    # an empty filter stands for one that has to be built anew from the exact counts
    data = b"" if full or not cuckoo.insert(added) else cuckoo.to_bytes()
    return pd.DataFrame({"shard": [changes["shard"].iloc[0]], "filter": [data]})


def _built(keys: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"shard": keys["shard"].iloc[:1], "filter": [CuckooFilter.of(_unsigned(keys)).to_bytes()]})


def _filters_of(counts: DataFrame, shards: int) -> DataFrame:
    return counts.select(_shard(shards), "key_a").groupBy("shard").applyInPandas(
        _built, "shard int, filter binary")


@dataclass(frozen=True)
class LineIndex:
    """Lines of a corpus with exact reference counts; see the module's text."""

    holdings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    lines_per_shard: int

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = MIN_CHARS,
              lines_per_shard: int = LINES_PER_SHARD, loads: int = LOADS) -> LineIndex:
        """Index a corpus, loaded in ``loads`` parts of about equal size."""
        holdings = staged(line_holdings(docs, min_chars), "line-holdings")
        parts = [holdings.where(F.pmod(F.xxhash64("doc_id"), F.lit(loads)) == load) for load in range(loads)]
        counts = staged(_counted(parts[0]), "line-counts")
        shards = 1 + counts.count() // lines_per_shard
        index = cls(parts[0], counts, staged(_filters_of(counts, shards), "line-filters"),
                    shards, min_chars, lines_per_shard)
        for part in parts[1:]:
            index = index._add(part)
        return replace(index, holdings=holdings)

    def known_lines(self, lines: DataFrame) -> DataFrame:
        """Exact counts of those ``lines`` (``key_a, key_b``) that the index has."""
        keys = lines.select(_shard(self.shards), *KEY)
        maybe = _on_shards(keys, self.filters, _known, "shard int, key_a long, key_b long")
        return maybe.select(*KEY).join(self.counts, KEY)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents that the index does not hold yet."""
        return self._add(staged(line_holdings(docs, self.min_chars), "line-holdings"))

    def _add(self, batch: DataFrame) -> LineIndex:
        new = staged(_counted(batch), "line-counts")
        known = staged(self.known_lines(new), "line-counts")
        merged = known.unionByName(new).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        counts = self.counts.join(known, KEY, "left_anti").unionByName(merged)
        changes = new.join(known, KEY, "left_anti").withColumn("added", F.lit(True))
        return self._next(self.holdings.unionByName(batch), counts, changes)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take out all documents with the given ``doc_id``."""
        gone = doc_ids.select("doc_id").distinct()
        touched = staged(self.holdings.join(gone, "doc_id", "left_semi").select(*KEY).distinct(), "line-keys")
        holdings = staged(self.holdings.join(gone, "doc_id", "left_anti"), "line-holdings")
        left = staged(_counted(holdings.join(touched, KEY, "left_semi")), "line-counts")
        counts = self.counts.join(touched, KEY, "left_anti").unionByName(left)
        changes = touched.join(left, KEY, "left_anti").withColumn("added", F.lit(False))
        return self._next(holdings, counts, changes)

    def _next(self, holdings: DataFrame, counts: DataFrame, changes: DataFrame) -> LineIndex:
        counts = staged(counts, "line-counts")
        shards = 1 + counts.count() // self.lines_per_shard
        if shards > 2 * self.shards:
            # the shards have outgrown their size: deal all lines over more of them
            return replace(self, holdings=holdings, counts=counts, shards=shards,
                           filters=staged(_filters_of(counts, shards), "line-filters"))
        filters = staged(_on_shards(changes.select(_shard(self.shards), *KEY, "added"), self.filters,
                                    _changed, "shard int, filter binary"), "line-filters")
        full = filters.where(F.length("filter") == 0).select("shard")
        rebuilt = _filters_of(counts.join(full, _shard(self.shards) == full["shard"], "left_semi"), self.shards)
        filters = staged(filters.where(F.length("filter") > 0).unionByName(rebuilt), "line-filters")
        return replace(self, holdings=holdings, counts=counts, filters=filters)

    def clean(self, docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
        """Drop shared lines from documents that the index holds.

        A line held by at least ``min_docs`` documents stays only in the one
        with the largest id.  Returns ``document`` (the input row as a struct),
        ``kept`` (the remaining text), ``n_lines`` and ``n_dropped``.
        """
        shared = self.counts.where(F.col("n_docs") >= min_docs).select(*KEY, "last_doc")
        drops = self.holdings.join(shared, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        drops = staged(drops.groupBy("doc_id").agg(F.array_distinct(F.flatten(
            F.collect_list("line_numbers"))).alias("dropped")).withColumnRenamed("doc_id", "dropped_from"), "drops")
        # only documents that lose lines are shuffled, in the same way at every size of the table
        whole, others = (part.select(F.struct(*[part[c] for c in docs.columns]).alias("document")) for part in split_by_partner(
            docs, docs["doc_id"].cast("long"), drops.select("dropped_from")))
        joined = others.join(drops.hint("merge"), F.col("document.doc_id").cast("long").eqNullSafe(F.col("dropped_from")), "left").select(
            "document", "dropped").unionByName(whole.withColumn("dropped", F.lit(None).cast("array<int>")))
        text = F.coalesce("document.text", F.lit(""))
        # a projection of its own, so that a text is split once and not once per line
        split = joined.select("document", "dropped", text.alias("text"), F.split(text, "\n", -1).alias("lines"))
        places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
        return split.select(
            "document",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(places, lambda i: F.col("lines")[i]), "\n")).alias("kept"),
            F.size("lines").cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """All documents, columns unchanged, without the lines that many of them share.

    Null texts become empty.  Rows with the same id count as documents of
    their own, but lose the same lines; a null id is never the largest.
    """
    cleaned = LineIndex.build(docs, min_chars).clean(docs, min_docs)
    return cleaned.select(*[F.col("kept").alias(c) if c == "text" else F.col(f"document.`{c}`").alias(c)
                            for c in docs.columns])


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many were dropped as shared, and the kept text's SHA-256."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return LineIndex.build(docs).clean(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
