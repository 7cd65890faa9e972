"""Link near-identical embeddings with a forest of random-projection trees.

Each tree splits the vectors along random directions at medians, again and
again; vectors near a split go to both sides (spill), so similar ones seldom
part, and hardly ever in all trees.  Vectors are compared within leaves by
exact cosine.  A pair counts only in the first leaf that both share, so link
counts are summed without a table of pairs, and each leaf passes on only a
spanning forest of its links.

The top levels of the trees are fitted on at most ``SAMPLE`` vectors.  In larger
tables each branch below them is fitted in a task of its own, on a fixed share of
all vectors, so the leaves multiply with the table.  All vectors are routed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.components import connected_components
from geotally.llm.staging import read_table, staged

MIN_COSINE = 0.93
TREES = 6
SAMPLE = 20_000
LEAF = 2000
#: levels that the sample can fit
TOP_LEVELS = 10
#: levels of the largest trees, whose thresholds take 100 MB in all; beyond two billion vectors leaves grow
MAX_LEVELS = 20
#: vectors of each leaf that its branch is fitted on
FITTED = 64
#: vectors of one leaf and label that are compared at once; more are cut into blocks
BLOCK = 4000
SEED = 7


@dataclass(frozen=True)
class Tree:
    """Splits in heap order: node ``i`` has the children ``2 i`` and ``2 i + 1``; NaN marks a leaf."""

    directions: np.ndarray
    thresholds: np.ndarray
    spill: float

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, min_cosine: float, rng: np.random.Generator) -> Tree:
        """A tree of ``depth`` levels, of which the first ``TOP_LEVELS`` are split."""
        directions = rng.normal(size=(max(1, depth), sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        # half the typical distance of a barely linked pair along a random direction
        spill = 0.5 * np.sqrt((2 - 2 * min_cosine) / sample.shape[1])
        tree = cls(directions, np.full(2 << depth, np.nan), spill)
        tree.graft(1, tree.medians(sample, 0, min(depth, TOP_LEVELS)))
        return tree

    def medians(self, rows: np.ndarray, top: int, depth: int) -> np.ndarray:
        """Thresholds, in heap order, of a branch that holds ``rows`` and covers the levels ``top`` to ``depth``."""
        thresholds = np.full(1 << (depth - top), np.nan)
        inside = {1: rows}
        for node in range(1, len(thresholds)):
            rows = inside.pop(node, rows[:0])
            if len(rows) < 16:
                continue
            at = rows @ self.directions[top + node.bit_length() - 1]
            cut = float(np.median(at))
            # a clump that would go to both sides stays together
            if np.mean(np.abs(at - cut) <= self.spill) > 0.5:
                continue
            thresholds[node] = cut
            inside[2 * node], inside[2 * node + 1] = rows[at < cut + self.spill], rows[at > cut - self.spill]
        return thresholds

    def graft(self, root: int, thresholds: np.ndarray) -> None:
        """Put a branch's thresholds below the node ``root``."""
        for level in range(len(thresholds).bit_length() - 1):
            self.thresholds[root << level:(root + 1) << level] = thresholds[1 << level:2 << level]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` for each leaf that each vector reaches."""
        row, node = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int64)
        done_rows, done_nodes = [], []
        for direction in self.directions:
            cut = self.thresholds[node]
            leaf = np.isnan(cut)
            done_rows.append(row[leaf])
            done_nodes.append(node[leaf])
            row, node, cut = row[~leaf], node[~leaf], cut[~leaf]
            at = (vectors @ direction)[row]
            left, right = at < cut + self.spill, at > cut - self.spill
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return np.concatenate([*done_rows, row]), np.concatenate([*done_nodes, node])


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # first to a largest component of one, so that squares neither vanish nor overflow
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: finite components that are not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def fit_forest(nodes: DataFrame, min_cosine: float, trees: int = TREES) -> dict[int, list[Tree]]:
    """Trees for each vector length in a sample of the vectors, grown to leaves of some ``LEAF`` vectors."""
    total = nodes.count()
    rows = nodes.select("dims", "embedding").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()
    depth = min(MAX_LEVELS, max(0, int(np.ceil(np.log2(max(1, total) / LEAF)))))
    forest = {}
    for dims in np.unique(rows["dims"].to_numpy()).tolist():
        sample = _matrix(rows.filter(pc.equal(rows["dims"], dims))["embedding"].combine_chunks())
        rng = np.random.default_rng(SEED)
        forest[dims] = [Tree.fit(sample, depth, min_cosine, rng) for _ in range(trees)]
    if depth > TOP_LEVELS:
        for branch in lower_branches(nodes, forest, depth).toLocalIterator():
            forest[branch["dims"]][branch["leaf"] >> 40].graft(
                branch["leaf"] & ((1 << 40) - 1), np.array(branch["thresholds"]))
    return forest


def lower_branches(nodes: DataFrame, forest: dict[int, list[Tree]], depth: int) -> DataFrame:
    """``dims, leaf, thresholds`` of the branch below each leaf on the last of the top levels."""
    fitted = nodes.where(F.pmod(F.xxhash64(F.lit(SEED), "node"), F.lit(max(1, LEAF // FITTED))) == 0)
    shared = nodes.sparkSession.sparkContext.broadcast(
        {dims: [Tree(t.directions, t.thresholds[:2 << TOP_LEVELS], t.spill) for t in trees]
         for dims, trees in forest.items()})
    tops = {dims: [Tree(t.directions[:TOP_LEVELS], t.thresholds[:2 << TOP_LEVELS], t.spill) for t in trees]
            for dims, trees in forest.items()}

    def branch(rows: pa.Table) -> pa.Table:
        dims, leaf = rows["dims"][0].as_py(), rows["leaf"][0].as_py()
        tree = shared.value[dims][leaf >> 40]
        thresholds = tree.medians(_matrix(rows["embedding"].combine_chunks()), TOP_LEVELS, depth)
        return pa.table({"dims": pa.array([dims], pa.int32()), "leaf": pa.array([leaf], pa.int64()),
                         "thresholds": pa.array([thresholds.tolist()], pa.list_(pa.float64()))})

    # a leaf further up is a clump, which no branch would part
    last = F.col("leaf").bitwiseAND((1 << 40) - 1) >= 1 << TOP_LEVELS
    return routed(fitted.select("node", "dims", "embedding"), tops).where(last).groupBy("dims", "leaf").applyInArrow(
        branch, "dims int, leaf long, thresholds array<double>")


def routed(nodes: DataFrame, forest: dict[int, list[Tree]]) -> DataFrame:
    """``nodes`` once for each leaf, with ``leaf`` and all ``leaves`` of the vector."""
    shared = nodes.sparkSession.sparkContext.broadcast(forest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for length in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == length))
                vectors = _matrix(part.column("embedding"))
                trees = shared.value.get(length, [])
                found = [(row, leaf + (number << 40)) for number, tree in enumerate(trees)
                         for row, leaf in [tree.leaves(vectors)]] or [
                             (np.arange(len(vectors)), np.zeros(len(vectors), np.int64))]
                row, leaf = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                offsets = np.searchsorted(row, np.arange(len(vectors) + 1))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(leaf))
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(leaf), lists.take(pa.array(row))],
                    names=[*batch.schema.names, "leaf", "leaves"])

    return nodes.mapInArrow(route, ", ".join(f"{n} {t}" for n, t in nodes.dtypes) + ", leaf long, leaves array<long>")


def compare_leaf(rows: pa.Table, min_cosine: float) -> pa.Table:
    """``node, links, root``: newly found links of each vector, and a linked vector to unite it with."""
    rows = rows.sort_by("node")
    node, copies, own = (rows[c].to_numpy() for c in ("node", "copies", "own"))
    vectors = _matrix(rows["embedding"].combine_chunks())
    leaf = rows["leaf"][0].as_py()
    lists = rows["leaves"].combine_chunks()
    owner = np.repeat(np.arange(len(node)), lists.value_lengths().to_numpy())
    leaves = lists.flatten().to_numpy()
    owner, leaves = owner[leaves < leaf], leaves[leaves < leaf]
    names, place = np.unique(leaves, return_inverse=True)
    earlier = np.zeros((len(node), len(names)), dtype=np.float32)
    earlier[owner, place] = 1
    across = rows["i"][0].as_py() != rows["j"][0].as_py()
    links, label = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
    for at in range(0, len(node), 500):
        block = slice(at, at + 500)
        near = vectors[block] @ vectors.T >= min_cosine
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if across:
            near &= own[block, None] != own[None, :]
        new = near & ~(earlier[block] @ earlier.T > 0)
        links[block] = new @ copies
        for k in np.flatnonzero(near.any(axis=1)).tolist():
            joined = np.unique(np.append(label[near[k]], label[at + k]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    found = (links > 0) | (label != np.arange(len(node)))
    return pa.table({"node": node[found], "links": links[found], "root": node[label][found]})


def near_copies(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``.  Rows with a null label or id, or without a direction
    (null, empty, zero, or with null or non-finite components), link with
    nothing.  Copies count as links of each other.  ``component_id`` is the
    smallest id reachable over links; only the vector with that id is kept.
    """
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & comparable(F.col("embedding"))
    keys = [F.when(usable, F.xxhash64(F.lit(seed), "embedding")).alias(name) for seed, name in ((1, "key_a"), (2, "key_b"))]
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding", *keys)
    known = rows.where("key_a is not null")
    nodes = staged(known.groupBy("label", "key_a", "key_b").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    ).withColumn("dims", F.size("embedding")), "vectors")
    leaves = staged(routed(nodes.select("node", "copies", "label", "dims", "embedding"),
                           fit_forest(nodes, min_cosine)), "leaves")

    cell = ["leaf", "label", "dims"]
    blocks = leaves.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    cells = leaves.join(blocks, cell).withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    found = staged(cells.groupBy(*cell, "i", "j").applyInArrow(
        lambda table: compare_leaf(table, min_cosine), "node long, links long, root long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = nodes.select("label", "key_a", "key_b", "node", "copies").join(links, "node", "left").join(
        components, "node", "left").select(
            "label", "key_a", "key_b", F.coalesce("component", "node").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return rows.drop("embedding").join(classes, ["label", "key_a", "key_b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-identical vectors of the ``embeddings`` table, within each label."""
    return near_copies(read_table(spark, tables_dir, "embeddings"))
