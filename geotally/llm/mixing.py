"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a share of all words in proportion to its weight, but never
more than ``max_repeats`` times what it has; what a full source can't take is
shared among the others by weight.  A document of a source with repetition
rate ``r = target / size`` is emitted ``floor(r)`` times, plus once more with
probability ``r - floor(r)``, decided by a seeded hash of its id, so reruns
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.staging import read_table, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size of each source: rows of ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, take the weights in turn.  Sources fill up in the order of
    ``capacity / weight``; with the first k full, the others' level is (total
    - their capacity) / (remaining weight).  It rises as long as the next
    source is full too and falls after that, so the true level is its largest
    value.  The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    capacity = F.col("source_size") * F.lit(float(max_repeats))
    full_first = Window.orderBy(capacity / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / weight_left)
    return levels.select("source", "source_size", F.least(
        capacity, F.col("weight") * F.max("level").over(everything)).alias("target"))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns ``document`` (the input row as a struct, so its columns can have
    any name), ``size``, ``source_size``, ``target`` and ``copies``.  A null
    text has size 0; null is a source of its own; a source without words gets
    no copies; equal rows get equal decisions.
    """
    targets = staged(source_targets(
        docs.select("source", word_count(F.col("text")).alias("size")), weights, max_repeats), "targets")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    rows = rows.withColumn("size", word_count(F.col("document.text")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64(F.lit(seed), F.col("document.doc_id"),
                     F.when(F.col("document.doc_id").isNull(), F.col("document.text")))
    draw = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    joined = rows.join(targets, F.col("document.source").eqNullSafe(targets["source"]))
    return joined.select("document", "size", "source_size", "target",
                         (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as the plan says, columns unchanged."""
    plan = mixing_plan(docs, weights, max_repeats, seed).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return plan.select("document", copies.alias("copy")).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    plan = mixing_plan(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("document.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))
