"""The check-in history, merged from export files and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators.history import merge_deliveries, rejected_deliveries
from geotally.session import new_work_dir, use_utc
from geotally.sinks.tables import read_latest_version, write_new_version
from geotally.tables import read_table


def write_history(dump: DataFrame, records: DataFrame, root: str) -> None:
    """Write ``root/history`` and ``root/quarantine`` anew from all deliveries.

    Each run writes the next version of both, so a rerun replaces the tables
    and readers never see half of one.
    """
    write_new_version(rejected_deliveries(dump, records), f"{root}/quarantine")
    write_new_version(merge_deliveries(dump, records), f"{root}/history")


def build_checkin_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid check-in of the export files and topics once, with how often each delivered it"""
    use_utc(spark)
    root = new_work_dir(spark, "history")
    write_history(read_table(spark, tables_dir, "dump_lines"), read_table(spark, tables_dir, "checkin_messages"), root)
    return read_latest_version(spark, f"{root}/history")
