"""Clean a corpus for training: five stages from raw documents to the final mix.

Each stage is a function of ``(spark, docs, tables_dir)``.  ``run`` writes
each stage's result to the shared checkpoint folder and reads it back as the
next one's documents.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.llm.jaccard import without_near_copies
from geotally.llm.lines import drop_shared_lines
from geotally.llm.mixing import mix_documents
from geotally.llm.staging import read_table, staged
from geotally.llm.tiling import without_leaks
from geotally.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, rejects go."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def dedupe_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Long lines that many documents share stay in one of them."""
    return drop_shared_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages go."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or thinned so that sources meet their target weights."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedupe_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed training corpus made from the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
