"""A trie of the beginnings that conversations share.

Every distinct sequence of first turns is a node, and the conversations that
start with it are its members.  The trie shows which openings are worth
storing or computing once.

Most conversations differ from all others after a few turns.  A count-min
sketch over the digests of all beginnings finds these tails: where it
estimates a count of one, the count is one, since a sketch never estimates too
low.  Tails become nodes where they are; only beginnings that may be shared are
shuffled and grouped.  The sketch decides how much is shuffled, never what is
returned.

Sums over subtrees need no walk over the trie.  Each node belongs to its
smallest member, and a conversation that owns a node owns all later ones on its
way.  So a conversation adds to its nodes what a smaller one has in common with
it, and one aggregate per node adds that up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.digests import EMPTY_SHA256, running_sha256
from geotally.llm.staging import staged

#: upper bound of the sketch that is sent to all tasks; a fuller sketch screens less
MAX_SKETCH_BYTES = 32 << 20
#: cells of the sketch that one task merges at a time
SLICE = 1 << 20
#: digests that a task counts before it passes them on
FLUSH = 1 << 20
#: neighbouring ids that are joined to one text before a node's ids are hashed
IDS = 4096


def beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn: the conversation's beginning up to there.

    ``a, b`` are its digest, ``before_a, before_b`` that of the turns before,
    ``n_bytes`` is the size of the turn's text, and ``last`` marks whole
    conversations.  A digest is the XOR of hashes of all turns with their places.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "x", "y")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("depth")
    digests = placed.select("conv_id", "depth", "n_bytes", F.lead("depth").over(order).isNull().alias("last"), *[
        F.bit_xor(F.xxhash64(c, "depth")).over(order).alias(d) for c, d in (("x", "a"), ("y", "b"))])
    return digests.select("*", *[F.lag(d, 1, 0).over(order).alias(f"before_{d}") for d in ("a", "b")])


def crowded_cells(rows: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch of the digests, counting to two: which cells hold two or more.

    It has one row of ``width`` cells for ``a`` and one for ``b``, as packed bits.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            a, b = (c.to_numpy().view(np.uint64) % np.uint64(width) for c in batch.columns)
            waiting += [a, b + np.uint64(width)]
            if sum(map(len, waiting)) >= FLUSH:
                yield part_of(waiting)
                waiting = []
        if waiting:
            yield part_of(waiting)

    def part_of(waiting: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(waiting).astype(np.int64), return_counts=True)
        places = (cells % SLICE * 2 + (counts > 1)).astype(np.uint32)
        slices, starts = np.unique(cells // SLICE, return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(slices, pa.int64()), pa.array([p.tobytes() for p in np.split(places, starts[1:])], pa.binary())]
            if len(cells) else [pa.array([], pa.int64()), pa.array([], pa.binary())], names=["slice", "cells"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(SLICE, np.uint8)

        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array(
                [np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary())], names=["slice", "cells"])

        for batch in batches:
            for number, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current:
                    if current is not None:
                        yield bits()
                    current = number
                    counts[:] = 0
                places = np.frombuffer(cells.as_buffer(), np.uint32)
                # a task names each cell once, so no place is repeated here
                counts[places >> 1] = np.minimum(counts[places >> 1] + 1 + (places & 1), 2)
        if current is not None:
            yield bits()

    schema = "slice long, cells binary"
    parts = rows.select("a", "b").mapInArrow(counted, schema)
    slices = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(merged, schema)
    out = np.zeros(-(-2 * width // SLICE) * SLICE // 8, np.uint8)
    for row in slices.toLocalIterator():
        begin = row["slice"] * SLICE // 8
        out[begin:begin + SLICE // 8] = np.frombuffer(row["cells"], np.uint8)
    return out


def with_tails(rows: DataFrame, max_sketch_bytes: int = MAX_SKETCH_BYTES) -> DataFrame:
    """The beginnings with ``alone_from``: the first depth at which their
    conversation is proven to be the only one (null: never)."""
    width = min(max(4 * rows.count(), 1024), 4 * max_sketch_bytes)
    crowded = rows.sparkSession.sparkContext.broadcast(crowded_cells(rows, width))
    names = rows.columns

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = np.zeros(batch.num_rows, dtype=bool)
            for i, name in enumerate(("a", "b")):
                cell = batch.column(names.index(name)).to_numpy().view(np.uint64) % np.uint64(width) + np.uint64(i * width)
                alone |= (crowded.value[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone)], names=[*names, "alone"])

    schema = ", ".join(f"{n} {t}" for n, t in rows.dtypes) + ", alone boolean"
    return rows.mapInArrow(screened, schema).select(*names, F.min(F.when(F.col("alone"), F.col("depth"))).over(
        Window.partitionBy("conv_id")).alias("alone_from"))


def _ends(shared: DataFrame) -> DataFrame:
    """``a, b, sha256``: hash of the ids of all conversations that end at a node."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = shared.where("last").groupBy("a", "b", F.floor(F.col("conv_id") / IDS).alias("block")).agg(ids.alias("ids"))
    return running_sha256(blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block"), ["a", "b"], "ids", ",")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                max_sketch_bytes: int = MAX_SKETCH_BYTES) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further ``conv_id`` values, without turns; they
    are members of the root.  Turns follow by ``turn``, nulls first, and those
    with the same number by role and hash.  Null roles and texts are empty;
    turns without ``conv_id`` are left out; other columns are ignored.  Without
    conversations there are no nodes.

    Returns ``conv_id`` (the smallest member), ``depth`` (0: the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree), ``saved_tokens`` (bytes of text that the subtree's
    members need not store again) and ``ends_sha256`` (hash of the ids of
    members without further turns, ascending, joined by commas).
    """
    rows = staged(with_tails(staged(beginnings(turns), "beginnings"), max_sketch_bytes), "beginnings")
    started = rows.where("depth = 1").select("conv_id", F.lit(False).alias("last"), "alone_from")
    roots = started
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        roots = roots.unionByName(ids.join(started, "conv_id", "left_anti").select(
            "conv_id", F.lit(True).alias("last"), F.lit(None).cast("long").alias("alone_from")))
    zero = F.lit(0).cast("long")
    roots = roots.select("*", *[zero.alias(c) for c in ("depth", "n_bytes", "a", "b", "before_a", "before_b")])
    shared = rows.where("alone_from is null or depth < alone_from").unionByName(roots)

    owned = shared.groupBy("a", "b").agg(F.min("conv_id").alias("owner"), F.min("depth").alias("depth"),
                                         F.every("last").alias("leaf"))
    owned = owned.groupBy("owner").agg(F.min("depth").alias("first"), F.max_by("leaf", "depth").alias("leaf"))
    members = shared.join(owned, shared["conv_id"] == owned["owner"], "left")
    own_from = F.coalesce("first", "alone_from")
    common = F.when(own_from.isNull() | (F.col("depth") < own_from), F.col("n_bytes")).otherwise(0)
    members = members.select(
        "conv_id", "depth", "a", "b", "before_a", "before_b", "last",
        (~F.col("last") & F.coalesce(own_from <= F.col("depth") + 1, F.lit(False))).alias("child"),
        (F.col("alone_from").isNotNull() | F.coalesce("leaf", F.lit(False))).alias("leaf"),
        F.sum(common).over(Window.partitionBy("conv_id").orderBy(F.desc("depth"))).alias("common"))
    nodes = staged(members.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("before_a").alias("before_a"),
        F.min("before_b").alias("before_b"), F.count(F.lit(1)).alias("n_convs"), F.count_if("child").alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum("common").alias("saved_tokens")), "nodes")
    nodes_with_ends = nodes.join(_ends(shared), ["a", "b"], "left").withColumn(
        "ends_sha256", F.coalesce("sha256", F.lit(EMPTY_SHA256)))

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    tails = rows.where("depth >= alone_from").select(
        "conv_id", "depth", "alone_from", "before_a", "before_b", F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(
            F.lit(EMPTY_SHA256)).alias("ends_sha256"))
    own = ["conv_id", "depth"]
    hanging = nodes_with_ends.where("depth > 0").select(*own, "before_a", "before_b", *counts).unionByName(
        tails.where("depth = alone_from").select(*own, "before_a", "before_b", *counts))
    parents = nodes.select(F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    result = [*own, "parent_conv_id", *counts]
    return (hanging.join(parents, ["before_a", "before_b"]).select(*result)
            .unionByName(tails.where("depth > alone_from").withColumn("parent_conv_id", F.col("conv_id")).select(*result))
            .unionByName(nodes_with_ends.where("depth = 0").withColumn(
                "parent_conv_id", F.lit(None).cast("long")).select(*result)))
