"""Check-in CSV export files on storage.

``read_export_files`` turns a folder of export files into the line table
every export operator works on: ``file_path, line_number, line``.

Files are read with Spark's splittable line reader, so a single large
export is spread over many tasks like any other input.  Exact 1-based line
numbers come from the split layout: each row's position inside its split
(from ``monotonically_increasing_id``, consecutive within a task) plus the
number of lines in the file's earlier splits, a running sum over a table
with one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.operators.joins import lookup_table


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``, with its number.

    Lines end at ``\\n`` only; a carriage return before it stays part of the
    line (the parsers remove it), and a final newline does not start an
    empty last line.  The line reader drops a byte-order mark at the very
    start of a file.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_row"),
                     F.col("value").alias("line")))
    splits = lines.groupBy("file_path", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row"))
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = splits.select("file_path", "_split", "_first_row",
                          F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_base"))
    return (lines.join(lookup_table(bases), ["file_path", "_split"])
            .select("file_path",
                    (F.col("_base") + F.col("_row") - F.col("_first_row") + 1)
                    .cast("bigint").alias("line_number"),
                    "line"))


def read_checkin_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed check-ins from a folder of export files, with or without a
    header line; blank lines are skipped and bad values become null."""
    from geotally.operators.csv_lines import read_checkin_csv
    return read_checkin_csv(read_export_files(spark, path))


def stream_checkin_files(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed check-ins from export files as they land in ``path``.

    A stream cannot number lines across splits, so header lines are
    recognised by content (first field ``user``, byte-order mark ignored)
    wherever they occur, and blank lines are skipped.
    """
    from geotally.functions.text import HEADER_FIRST_FIELD, field, strip_bom
    from geotally.operators.csv_lines import is_blank, typed_csv_fields, with_fields
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("file_path"),
                                     F.col("value").alias("line"))
    split = with_fields(lines)
    typed = typed_csv_fields(F.col("_fields"))
    return (split.where(~is_blank(F.col("_text"))
                        & (strip_bom(field(F.col("_fields"), 0)) != F.lit(HEADER_FIRST_FIELD)))
            .select("file_path", *[c.alias(n) for n, c in typed.items()]))
