"""Keep rows that have no partner out of a join, so that their texts are not shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.staging import staged

#: bits in one row of the table that is sent to all tasks, and the most rows it has (16 MB)
BITS = 32_768
MAX_ROWS = 4096
BITS_PER_KEY = 16


def split_by_partner(rows: DataFrame, key: Column, partners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut ``rows`` into those whose ``key`` is surely not in ``partners``, and all others.

    ``partners`` has one column of the same type as ``key``.  A table of bits marks
    the hashes of its values.  It is bounded: the more keys beyond some eight
    million, the more rows without a partner stay among the others.  So the
    others still have to be joined, and then the result is exact.
    """
    keys = partners.toDF("key")
    size = min(MAX_ROWS, 1 + keys.count() * BITS_PER_KEY // BITS)

    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(size * BITS))

    marked = keys.select(place(F.col("key")).alias("place")).groupBy(F.floor(F.col("place") / BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % BITS).alias("bits"))
    at = F.col("place") % BITS
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marks = F.coalesce(F.call_function("getbit", byte, (at % 8).cast("int")) == 1, F.lit(False))
    found = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), place(key).alias("place")).withColumn(
        "part", F.floor(F.col("place") / BITS)).join(F.broadcast(staged(marked, "marks")), "part", "left").select(
        "row", marks.alias("marked"))
    return found.where(~F.col("marked")).select("row.*"), found.where("marked").select("row.*")
