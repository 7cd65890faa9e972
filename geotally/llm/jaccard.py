"""Exact Jaccard join of documents on word shingles, by parity sketches.

A document's shingle hashes are dealt to ``k`` sketch words, each the XOR of
its hashes.  A shingle that only one of two sets has changes exactly one word,
so the number of words that differ is a lower bound of the symmetric
difference.  Sets that are similar enough differ in at most ``d`` shingles,
where ``d`` follows from their sizes; with more than ``d`` words, at least one
is equal (the pigeonhole principle).  Sizes fall into bands that hold one ``k``
each, and a set also joins the band above its own.

Equal words give groups of candidates.  A second sketch, of two to four bits a
shingle, rejects most pairs in them: each shingle flips one bit, so the Hamming
distance is a lower bound of the symmetric difference as well.  The sets
themselves decide on the pairs that remain.  Members of a group are first
compared with the one that is in most groups, as the original of near copies
is; after that only members in different components are compared with each
other.  So no link between components is
missed, and groups of near copies don't expand into all pairs.

A word that very many sets share is known from a sample of the sets.  Its group
is dealt to all tasks, as it needs no single task to see it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.components import connected_components
from geotally.llm.screen import split_by_partner
from geotally.llm.staging import read_table, staged
from geotally.llm.words import mixed, shingle_sets

#: one in so many sets is searched for words that very many sets share
SAMPLED = 64
#: a word is hot when at least so many sets of the sample have it, and one in ``HOT_SHARE`` of them
HOT_SETS = 16
HOT_SHARE = 1000
#: hot words that are split, the most frequent first; further ones have a task each, as all others
HOT_WORDS = 10_000
#: partners of one set that are compared in one task's group
PARTNERS = 2000
#: members of a candidate group whose pairs are tested at once; larger groups are cut into blocks
BLOCK = 2000


@dataclass(frozen=True)
class Similarity:
    """Sets link when ``100 * intersection >= percent * union`` of ``words``-word shingles.

    At most ``joined`` sketch words of a set take part in the join.  Each is equal in
    linked sets with a probability of at least 0.36, so 64 miss about one link in 10^12,
    and only between long texts; with ``None`` all words join, and none can be missed.
    That shuffles about twice as much.
    """

    words: int = 5
    percent: int = 80
    joined: int | None = 64

    @cached_property
    def bands(self) -> list[int]:
        """First size of each band; a similar larger set is in the same band or the next."""
        sizes = [1]
        while sizes[-1] < 1 << 40:
            sizes.append(sizes[-1] * 100 // self.percent + 1)
        return sizes

    def sketch_size(self, band: int) -> tuple[int, int]:
        """Words of a band's sketches, and how many of them may be left out as weak."""
        largest = self.bands[band + 1] - 1
        differ = (100 - self.percent) * 2 * largest // (100 + self.percent)
        spare = differ // 16 + 1 if differ else 0
        return (differ + 1 + spare if differ else 0), spare

    def link(self, common, size_a, size_b):
        return 100 * common >= self.percent * (size_a + size_b - common)

    def may_link(self, differ, size_a, size_b):
        """Whether sets that differ in at least ``differ`` shingles can link."""
        return (100 + self.percent) * differ <= (100 - self.percent) * (size_a + size_b)


def set_key(shingles: np.ndarray) -> int:
    """One value for equal sets; their identity in the whole join."""
    return int((mixed(shingles).sum() ^ np.bitwise_xor.reduce(shingles)).view(np.int64)) if len(shingles) else 0


def sketch(shingles: np.ndarray, band: int, words: int, spare: int, joined: int) -> np.ndarray:
    """Those of the band's first ``joined`` sketch words that can join.

    Words of fewer than two shingles are weak: many unrelated sets share them.
    Two sets with at most ``spare`` weak words have an equal strong word too,
    so weak words are needed only between sets that both have more.
    """
    place = (shingles % np.uint64(words)).astype(np.int64)
    shingles, place = shingles[place < joined], place[place < joined]
    parity = np.zeros(joined, dtype=np.uint64)
    np.bitwise_xor.at(parity, place, shingles)
    tagged = mixed(parity + (np.arange(joined, dtype=np.uint64) + np.uint64(band << 40)) * np.uint64(0x9E3779B97F4A7C15))
    strong = np.bincount(place, minlength=joined) >= 2
    return tagged[strong] if words > joined or words - strong.sum() <= spare else tagged


def set_words(shingles: np.ndarray, like: Similarity) -> np.ndarray:
    """The joinable sketch words of a set, in its own size band and the next."""
    found = [np.zeros(0, np.uint64)]
    if len(shingles):
        own = int(np.searchsorted(like.bands, len(shingles), side="right")) - 1
        for band in (own, own + 1):
            size, spare = like.sketch_size(band)
            if size and 100 * len(shingles) >= like.percent * like.bands[band]:
                found.append(sketch(shingles, band, size, spare, min(size, like.joined or size)))
    return np.concatenate(found).view(np.int64)


def _pass(docs: DataFrame, function, schema: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(function, schema)


def shingle_profiles(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id, n_shingles, node, sample`` of each row; equal sets have equal nodes.

    ``sample`` holds the sketch words of one set in ``SAMPLED`` and is null for all others.
    """
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, samples = [], [], []
            for shingles in shingle_sets(batch.column(1), like.words):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                samples.append(set_words(shingles, like) if keys[-1] % SAMPLED == 0 else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(samples, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "sample"])

    return _pass(docs, profiles, "doc_id long, n_shingles long, node long, sample array<long>")


def hot_words(profiles: DataFrame) -> list[int]:
    """Sketch words that a large share of all distinct sets have; at most ``HOT_WORDS``."""
    sample = profiles.where("sample is not null and doc_id is not null").groupBy("node").agg(
        F.any_value("sample").alias("sample"))
    least = max(HOT_SETS, sample.count() // HOT_SHARE)
    counts = sample.select(F.explode("sample").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return [r["word"] for r in counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(HOT_WORDS).collect()]


def sketch_words(docs: DataFrame, like: Similarity) -> DataFrame:
    """``word, node``: the joinable sketch words of each distinct set (once per task)."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, found, nodes = set(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(batch.column(1), like.words):
                key = set_key(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                found.append(set_words(shingles, like))
                nodes.append(np.full(len(found[-1]), key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))],
                names=["word", "node"])

    return _pass(docs.where("doc_id is not null"), words, "word long, node long")


def candidate_groups(words: DataFrame, hot: list[int]) -> DataFrame:
    """``grp, node``: the sets that share a sketch word, equal groups once per task.

    Words arrive sorted, so a task holds one batch and one unfinished group.
    The sets of ``hot`` words are dealt to all tasks.
    """
    split = np.array(sorted(hot), dtype=np.int64)
    # one expression in text, as thousands of single literals are slow to build
    dealt = F.when(F.expr(f"word in ({', '.join(f'{w}L' for w in hot)})"), F.xxhash64("node")).otherwise(
        F.col("word")) if hot else F.col("word")

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        word, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            new = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            waiting.append(new)
            if not len(new[0]) or new[0][0] == new[0][-1]:
                continue
            word, node = (np.concatenate(x) for x in zip(*waiting))
            open_from = int(np.searchsorted(word, word[-1]))
            waiting = [(word[open_from:], node[open_from:])]
            yield _shared(word[:open_from], node[:open_from], seen, split)
        if waiting:
            yield _shared(*(np.concatenate(x) for x in zip(*waiting)), seen, split)

    return words.repartition(dealt).sortWithinPartitions("word", "node").mapInArrow(
        groups, "grp long, node long")


def _shared(word: np.ndarray, node: np.ndarray, seen: set[int], split: np.ndarray) -> pa.RecordBatch:
    new = np.ones(len(word), dtype=bool)
    new[1:] = (word[1:] != word[:-1]) | (node[1:] != node[:-1])
    word, node = word[new], node[new]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(word)))
    parts = np.isin(word[first], split)
    shared = (count > 1) | parts
    first, count, parts = first[shared], count[shared], parts[shared]
    member = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    nodes = node[member]
    starts = np.cumsum(count) - count
    # groups with the same members say the same
    names = np.add.reduceat(mixed(nodes.view(np.uint64)), starts).view(np.int64) if len(starts) else starts
    # but a task sees only a part of a split group, which goes by its word
    names = np.where(parts, word[first], names)
    if len(seen) > 1_000_000:
        seen.clear()
    fresh = np.zeros(len(names), dtype=bool)
    for i, name in enumerate(names.tolist()):
        if name not in seen:
            seen.add(name)
            fresh[i] = True
    keep = np.repeat(fresh, count)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(names, count)[keep]), pa.array(nodes[keep])], names=["grp", "node"])


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each bit; a power of two of 64-bit words."""
    words = 1 << max(0, (len(shingles) // 32).bit_length())
    bit = mixed(shingles)
    out = np.zeros(words, dtype=np.uint64)
    np.bitwise_xor.at(out, (bit & np.uint64(words - 1)).astype(np.int64), np.uint64(1) << (bit >> np.uint64(58)))
    return out


def folded(sketch_: np.ndarray, words: int) -> np.ndarray:
    """The same set's sketch with fewer words."""
    return np.bitwise_xor.reduce(sketch_.reshape(-1, words), axis=0)


def shingle_tables(docs: DataFrame, like: Similarity) -> DataFrame:
    """``node, size, bits, shingles`` of each document: its bit sketch and sorted hashes."""
    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), like.words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([bit_sketch(s).tobytes() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "size", "bits", "shingles"])

    return _pass(docs, tables, "node long, size long, bits binary, shingles binary")


def _words_of(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in column]


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.RecordBatch]:
    """Rows of sorted batches, one batch for all rows with the same first ``n_keys`` columns."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([c.to_numpy() for c in batch.columns[:n_keys]], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        if last is not None and (keys[0] != last).any():
            yield pa.concat_batches(waiting)
            waiting = []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            waiting.append(batch.slice(begin, end - begin))
            if end < len(keys):
                yield pa.concat_batches(waiting)
                waiting = []
        last = keys[-1]
    if waiting:
        yield pa.concat_batches(waiting)


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], names=["a", "b"])


def possible_pairs(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Those of the ``pairs`` (``a, b``) that their bit sketches allow to link."""
    for side in ("a", "b"):
        sketches = sets.select(F.col("node").alias(side), F.struct("size", "bits").alias(f"sketch_{side}"))
        pairs = pairs.join(sketches, side)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, size_b = (batch.column(i).to_pylist() for i in (0, 1, 2, 4))
            x, y = _words_of(batch.column(3)), _words_of(batch.column(5))
            yield _pairs([(a[i], b[i]) for i in range(len(a)) if like.may_link(
                _hamming(x[i], y[i]), size_a[i], size_b[i])])

    return pairs.select("a", "b", "sketch_a.*", "sketch_b.*").toDF(
        "a", "b", "size_a", "bits_a", "size_b", "bits_b").mapInArrow(possible, "a long, b long")


def _hamming(x: np.ndarray, y: np.ndarray) -> int:
    words = min(len(x), len(y))
    return int(np.bitwise_count(folded(x, words) ^ folded(y, words)).sum())


def possible_bridges(members: DataFrame, like: Similarity) -> DataFrame:
    """Pairs ``a, b`` of a group's members in different components whose bit sketches allow a link.

    ``members`` has ``grp, n, component, node, size, bits``, ``n`` being the
    size of the group.  A group of more than ``BLOCK`` members is cut into
    blocks, and each pair of blocks is a unit of its own.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    cells = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = cells.select("grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         "own", "component", "node", "size", "bits")

    def bridges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 3):
            i, j = group.column(1)[0].as_py(), group.column(2)[0].as_py()
            own, component, node, size = (group.column(c).to_numpy() for c in range(3, 7))
            bits = _words_of(group.column(7))
            words = min(map(len, bits))
            bits = np.stack([folded(b, words) for b in bits])
            found = []
            for k in range(len(node) - 1):
                rest = np.flatnonzero((component[k + 1:] != component[k]) & ((i == j) | (own[k + 1:] != own[k]))
                                      & (100 * np.minimum(size[k + 1:], size[k])
                                         >= like.percent * np.maximum(size[k + 1:], size[k]))) + k + 1
                if len(rest):
                    differ = np.bitwise_count(bits[rest] ^ bits[k]).sum(axis=1, dtype=np.int64)
                    rest = rest[like.may_link(differ, size[rest], size[k])]
                    found.extend((int(min(node[k], x)), int(max(node[k], x))) for x in node[rest])
            yield _pairs(found)

    return cells.repartition("grp", "i", "j").sortWithinPartitions("grp", "i", "j").mapInArrow(
        bridges, "a long, b long")


def linked_pairs(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Those of the ``pairs`` (``a, b``, distinct) whose sets link.

    A task holds one set ``a`` and streams its partners; a set with many
    partners is copied to several tasks.
    """
    part = F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / PARTNERS))
    counts = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    leaders = counts.select("a", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / PARTNERS) - 1)).alias("part"))
    leaders = leaders.join(sets, leaders["a"] == sets["node"]).select(
        "a", "part", F.lit(None).cast("long").alias("b"), "shingles")
    partners = pairs.join(counts, "a").select("a", part.alias("part"), "b")
    partners = partners.join(sets, partners["b"] == sets["node"]).select("a", "part", "b", "shingles")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, shingles in zip(batch.column(0), batch.column(2), _words_of(batch.column(3))):
                if not b.is_valid:
                    leader = shingles.copy()
                    continue
                at = np.minimum(np.searchsorted(leader, shingles), len(leader) - 1)
                if like.link(int(np.count_nonzero(leader[at] == shingles)), len(leader), len(shingles)):
                    found.append((a.as_py(), b.as_py()))
            yield _pairs(found)

    return leaders.unionByName(partners).repartition("a", "part").sortWithinPartitions(
        "a", "part", F.col("b").asc_nulls_first()).mapInArrow(linked, "a long, b long")


def similar_sets(docs: DataFrame, profiles: DataFrame, like: Similarity) -> DataFrame:
    """Links ``a, b`` between distinct sets that yield the components of all links."""
    groups = staged(candidate_groups(sketch_words(docs, like), hot_words(profiles)).distinct(), "groups")
    chosen = profiles.where("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("chosen"))
    chosen = staged(chosen.join(groups.select("node").distinct(), "node").select("chosen"), "chosen")
    # a few sets more than needed, but no text is shuffled to find them
    _, possible = split_by_partner(docs.select("doc_id", "text"), docs["doc_id"].cast("long"), chosen)
    sets = staged(shingle_tables(possible, like).dropDuplicates(["node"]), "sets")

    spread = groups.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    leaders = groups.join(spread, "node").groupBy("grp").agg(F.max(F.struct("n", "node"))["node"].alias("a"))
    stars = groups.join(leaders, "grp").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    links = staged(linked_pairs(staged(possible_pairs(stars, sets, like), "pairs"), sets, like), "links")

    members = staged(groups.select("grp", "node").join(connected_components(links), "node", "left").select(
        "grp", "node", F.coalesce("component", "node").alias("component")), "members")
    split = members.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                       F.max("component").alias("high")).where("low <> high").select("grp", "n")
    members = members.join(split, "grp").join(sets.select("node", "size", "bits"), "node")
    bridges = staged(possible_bridges(members, like).distinct(), "bridges")
    return links.unionByName(linked_pairs(bridges, sets, like))


def near_copy_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included.  Texts without words link with nothing; rows
    that share an id and a text are one document; a null id has a null
    component and links with nothing.
    """
    profiles = staged(shingle_profiles(docs, like), "profiles")
    components = connected_components(similar_sets(docs, profiles, like))
    known = profiles.join(components, "node", "left").withColumn("group", F.when(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "node")))
    known = staged(known.select("doc_id", "n_shingles", "group"), "grouped")
    smallest = known.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return known.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The documents, columns unchanged, with only the smallest id of each group of near copies."""
    copies = staged(near_copy_groups(docs, like).where("component_id <> doc_id").select(
        F.col("doc_id").alias("copy_id")).distinct(), "copies")
    kept, possible = split_by_partner(docs, docs["doc_id"].cast("long"), copies)
    return kept.unionByName(possible.join(copies, possible["doc_id"].cast("long") == copies["copy_id"], "left_anti"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % the same."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), Similarity(words=4, percent=85))
