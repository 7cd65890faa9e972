"""Temporary views of the parsed inputs, for SQL users.

    register_views(spark, "/data/checkins")
    spark.sql("SELECT location_id, count(*) FROM stamped_checkins GROUP BY 1")

The views are the same DataFrames the jobs use, so SQL over them gets the
same parsing rules, pruning and pushdown.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from geotally.plans import checkins, dumps, messages


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Create or replace the views; returns their names."""
    views = {
        "checkins": checkins.checkins(spark, tables_dir),
        "topic_lines": messages.decode_messages(spark, tables_dir),
        "stamped_checkins": messages.stamped_checkins(spark, tables_dir),
        "plain_checkins": messages.plain_good_lines(spark, tables_dir),
        "plain_rejects": messages.parse_strict(spark, tables_dir).where("reason IS NOT NULL"),
        "export_checkins": dumps.read_checkin_csv(spark, tables_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
