"""Rows with and without partners."""

from pyspark.sql import functions as F

from geotally.llm.screen import split_by_partner
from tests.llm.helpers import odd_docs


def test_no_row_with_a_partner_is_set_apart(spark):
    rows = spark.range(200_000).withColumn("part", F.lit("x"))
    apart, others = split_by_partner(rows, F.col("id"), rows.where("id % 50 = 7").select("id"))
    assert apart.columns == others.columns == rows.columns
    assert others.where("id % 50 = 7").count() == 4000 and apart.where("id % 50 = 7").count() == 0
    # nearly all others are set apart, and no row is lost
    assert others.count() < 20_000 and apart.count() + others.count() == 200_000
    assert apart.unionByName(others).exceptAll(rows).count() == 0


def test_odd_rows_and_empty_tables(spark):
    docs = odd_docs(spark)
    key = docs["doc_id"].cast("long")
    apart, others = split_by_partner(docs, key, docs.select("doc_id").where("doc_id is null"))
    assert others.where("doc_id is null").count() == 2 and apart.count() + others.count() == docs.count()
    apart, others = split_by_partner(docs, key, docs.select("doc_id").limit(0))
    assert (apart.count(), others.count()) == (docs.count(), 0)
    assert [x.count() for x in split_by_partner(docs.limit(0), key, docs.select("doc_id"))] == [0, 0]
