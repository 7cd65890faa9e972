"""Repair the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn, or no turns at all.  Each turn can be kept (cost 0), given
to another role (1) or deleted (2), and empty turns can be inserted (5).  Blank
and repeated turns have to go; a truncated turn that stays costs 5 more.

The edits are arcs of a lattice: a node is a place in the conversation and the
last role so far.  An auction finds the cheapest way through it.  Every node
has a price, at most the cost of any arc plus the price at its end.  A path
starts at a node and is extended along an arc whose cost makes up the
difference of the prices; where there is none, the last node's price rises to
the least that an arc offers, and the path gives that node up.  Paths start
from the end of the conversation backwards, keep all prices, and stop at nodes
that earlier ones have settled, so the work is in proportion to the turns.
Settled prices are the costs that remain.  All cheapest ways follow arcs that
are tight, which means that cost and prices agree, and of these the one with the
alphabetically first edits is taken.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED = 5
#: a turn that has to be deleted
GONE = "-"
#: last role so far: none, system, user, assistant
NONE, SYSTEM, USER, ASSISTANT = range(4)
SOUND_PAIRS = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: characters of text that a task gathers before it passes repaired turns on
FLUSH = 8 << 20


def arcs(symbols: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and end of each arc from ``node``, which is four times the place plus the last role.

    A symbol is a turn's role initial, a capital if the turn is truncated.
    """
    place, last = divmod(node, 4)
    needed = ASSISTANT if last == USER else USER
    if place < len(symbols):
        symbol = symbols[place]
        yield "D", DELETE, node + 4
        if symbol != GONE:
            extra = 0 if symbol.islower() else TRUNCATED
            symbol = symbol.lower()
            if symbol == ("a" if last == USER else "u"):
                yield "K", KEEP + extra, 4 * place + 4 + needed
            elif symbol == "s" and last == NONE:
                yield "K", KEEP + extra, 4 * place + 4 + SYSTEM
            yield "R", REROLE + extra, 4 * place + 4 + needed
    yield "I", INSERT, 4 * place + needed


def settled_prices(symbols: str) -> array:
    """The cost that remains from each node of the lattice."""
    end = 4 * len(symbols)
    prices = array("q", bytes(8 * (end + 4)))
    for place in range(end, -1, -4):
        # all later places are settled; at the end, so are the roles a conversation can end with
        settled = {NONE + end, ASSISTANT + end} if place == end else set()
        for start in range(place, place + 4):
            path = [start]
            while path[-1] < place + 4 and path[-1] not in settled:
                node = path[-1]
                offer, _, to = min((cost + prices[to], edit, to) for edit, cost, to in arcs(symbols, node))
                if prices[node] < offer:
                    prices[node] = offer
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(to)
            settled.update(path)
    return prices


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones the alphabetically first."""
    prices = settled_prices(symbols)
    node, edits = 0, []
    while node < 4 * len(symbols) or prices[node]:
        edit, node = min((edit, to) for edit, cost, to in arcs(symbols, node) if prices[node] == cost + prices[to])
        edits.append(edit)
    return prices[0], "".join(edits)


def _turns(turns: DataFrame) -> DataFrame:
    """Turns of conversations, without nulls in role and text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its turns by number, role and text."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def audited(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns follow by ``turn``, nulls first, and those with the same number by
    role and text.  Null roles and texts are empty; turns without
    ``conv_id`` are left out; other columns are ignored.  No turns, no rows.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the number of
    ``blank``, ``duplicate`` and ``truncated`` turns (each counts for the first
    that applies), ``illegal`` (neighbours whose roles can't follow each other),
    ``cost``, and ``audit``: the initials of the edits Keep, Rerole, Delete and Insert.
    A task holds one conversation's audit and turn digests, but no texts.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def audit(conv_id: int, rows: Iterator[tuple]) -> tuple:
        seen, symbols = set(), []
        blanks = duplicates = truncated = illegal = distinct = 0
        first = previous = initial = None
        for _, turn, role, digest, blank, cut in rows:
            if turn is not None and turn != previous:
                distinct += 1
                first, previous = turn if first is None else first, turn
            illegal += initial is not None and initial + role[:1] not in SOUND_PAIRS
            initial = role[:1]
            repeated = (role, digest) in seen
            seen.add((role, digest))
            blanks += blank
            duplicates += repeated and not blank
            truncated += cut and not blank and not repeated
            symbol = initial if initial and initial in "sua" else "o"
            symbols.append(GONE if blank or repeated else symbol.upper() if cut else symbol)
        gaps = previous - first + 1 - distinct if distinct else 0
        cost, edits = cheapest_edits("".join(symbols))
        return conv_id, gaps, blanks, duplicates, truncated, illegal, cost, edits

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            found = audit(conv_id, rows)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found], names=[*names, "audit"])

    text = F.col("text")
    end = F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1)
    facts = _in_order(_turns(turns)).select("conv_id", "turn", "role", F.md5("text").alias("digest"), (end == "").alias("blank"),
                                   (~end.isin("", ".", "!", "?")).alias("cut"))
    return facts.mapInArrow(audits, ", ".join(f"{n} long" for n in names) + ", audit string")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audited``: ``conv_id, place, edit, role, text``.

    ``place`` counts from 0; deleted turns are gone.  The turns of a
    conversation come out together and in order, in one partition.
    """
    names = ["conv_id", "place", "edit", "role", "text"]

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, _, edits = next(rows)
        place, last = 0, ""
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(rows)[1:]
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if last == "u" else "user"
            yield conv_id, place, edit, role, text
            place, last = place + 1, role[:1]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            for row in edited(rows):
                waiting.append(row)
                size += len(row[4]) + 100
                if size > FLUSH:
                    yield batch_of(waiting)
                    waiting, size = [], 0
        yield batch_of(waiting)

    # a conversation's edits come before its turns
    plans = audits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"))
    rows = plans.unionByName(_turns(turns).withColumn("part", F.lit(1)))
    return _in_order(rows, "part").select("conv_id", "role", "text").mapInArrow(edits, "conv_id long, place long, edit string, role string, text string")
