"""Fingerprints of documents from the words that follow common words.

Common words are spread over all running text, but hardly occur in menus,
tables and other debris.  Each one anchors a spot signature: itself and the next
three content words.  A text's fingerprint is the set of its signatures, and
two texts are as alike as the Jaccard similarity of their sets.

Sets are dealt to partitions by their length, so that only neighbouring ones can
hold sets that are alike enough.  Within them, only sets that share one of their
first signatures are compared.  All of it is SQL functions over columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.staging import staged

#: frequent words of English, German, French and Spanish
COMMON_WORDS = """
a an and are as at be by for from has he in is it of on or that the this to was with
auf das dem den der des die ein eine er es im ist mit nicht sie und von war zu
au ce dans du elle en est et il la le les pas pour que qui sur un une
al con del el las lo los no para por se su una y
""".split()
CHAIN = 3


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "spots") -> DataFrame:
    """``docs`` with the signatures of the column ``text``: distinct 32-bit hashes, ascending.

    Upper and lower case are the same, and only letters and digits count.  At
    the end of a text chains are shorter.  A text without any chain has one
    signature, made of all its words; so do null and empty texts.
    """
    columns = docs.columns
    words = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    # common words are glued to the content word that they precede
    glued = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")),
                             f"(?<= )({'|'.join(sorted(set(COMMON_WORDS)))}) ", "$1_")
    units = docs.select(*columns, F.trim(words).alias("_words"), F.split(F.trim(glued), " ").alias("_units"))
    # projections of their own, so that texts are cut once and not for every word
    content = units.withColumn("_content", F.transform("_units", lambda u: F.substring_index(u, "_", -1)))

    def signature(unit: Column, i: Column) -> Column:
        chain = [F.coalesce(F.get("_content", i + k), F.lit("")) for k in range(1, CHAIN)]
        anchored = (F.instr(unit, "_") > 0) & (F.get("_content", i) != "")
        return F.when(anchored, F.hash(F.substring_index(unit, "_", -2), *chain))

    hashes = content.withColumn("_hashes", F.array_compact(F.transform("_units", signature)))
    spots = F.when(F.size("_hashes") == 0, F.array(F.hash("_words"))).otherwise(F.sort_array(F.array_distinct("_hashes")))
    return hashes.select(*columns, spots.alias(name))


def fingerprint_text(spots: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(spots, lambda s: F.right(
        F.concat(F.lit("0000000"), F.hex(s.cast("long"))), F.lit(8))), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; 0 where their lengths rule out ``least``."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.least(F.size(a), F.size(b)) < least * F.greatest(F.size(a), F.size(b)), 0.0).otherwise(
        shared / (F.size(a) + F.size(b) - shared))


def alike_documents(asked: DataFrame, docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``asked_id, doc_id, likeness``: documents at least ``least`` like those asked for.

    Both tables have ``doc_id, text``; every row of ``docs`` is searched.  A
    document that is asked for does not find itself.  Of documents with equal
    fingerprints one is compared, and the others follow it into the result.
    Rows without ``doc_id`` are left out; empty tables give no rows.
    """
    def prepared(table: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
        found = with_fingerprint(table.where("doc_id is not null").select("doc_id", "text")).select(
            F.col("doc_id").alias(f"{side}_id"), F.xxhash64("spots").alias(side), "spots")
        found = staged(found.distinct(), "fingerprints")
        return found.select(f"{side}_id", side), found.dropDuplicates([side]).select(side, F.col("spots").alias(f"{side}_spots"))

    asked_ids, left = prepared(asked, "asked")
    doc_ids, right = prepared(docs, "found")

    def keys(table: DataFrame, side: str, reach: list[int]) -> DataFrame:
        size = F.size(f"{side}_spots")
        # lengths of one partition differ by at most the factor 1 / least
        partition = F.floor(F.log(size.cast("double")) / -math.log(least) + 1e-9) if least < 1 else size.cast("long")
        first = F.slice(f"{side}_spots", F.lit(1), size - F.ceil(size * least - 1e-9).cast("int") + 1)
        return table.select(side, F.explode(first).alias("signature"), partition.alias("partition")).select(
            side, "signature", F.explode(F.array(*[F.col("partition") + r for r in reach])).alias("partition"))

    pairs = keys(left, "asked", [-1, 0, 1] if least < 1 else [0]).join(
        keys(right, "found", [0]), ["partition", "signature"]).select("asked", "found").distinct()
    alike = pairs.join(left, "asked").join(right, "found").select(
        "asked", "found", likeness(F.col("asked_spots"), F.col("found_spots"), least).alias("likeness"))
    return alike.where(F.col("likeness") >= least).join(asked_ids, "asked").join(doc_ids, "found").where(
        "asked_id <> found_id").select("asked_id", F.col("found_id").alias("doc_id"), "likeness")
