"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (columns ``a, b``, longs).

    The component is the smallest node that can be reached.  Each round hangs
    every node's larger neighbours on its smallest one, then every node and
    its smaller neighbours likewise, until only stars are left; the number of
    rounds grows with the logarithm of the longest path.  Only a count and a
    checksum per round reach the driver.
    """
    links = staged(_downward(edges.select("a", "b")), "links")
    state = None
    while state != (state := _checksum(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = _downward(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        hung = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = staged(_downward(hung.unionByName(smallest.withColumnRenamed("m", "b"))), "links")
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
