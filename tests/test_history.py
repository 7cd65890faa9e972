"""The merged check-in history, and tables that are rewritten or compacted."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from geotally.plans import history
from tests import plain_parsing as plain


def expected_history(tables):
    """Counts of export lines and topic records per check-in, and the number of rejects."""
    found, rejected = {}, Counter()

    def deliver(parts, place):
        reason = plain.strict_reason(parts, check_time=True)
        if reason:
            rejected[reason] += 1
            return
        key = (plain.to_int(parts[0], 64), plain.check_in_time(parts[1]), plain.to_double(parts[2]),
               plain.to_double(parts[3]), parts[4], plain.to_int(parts[5], 32))
        found.setdefault(key, [0, 0])[place] += 1

    for r in pq.read_table(f"{tables}/dump_lines.parquet").to_pylist():
        line = plain.strip_cr(r["line"])
        parts = plain.csv_fields(line)
        if line.strip() and not (r["line_number"] == 1 and parts[0].lstrip("﻿") == "user"):
            deliver(parts, 0)
    for r in pq.read_table(f"{tables}/checkin_messages.parquet").to_pylist():
        deliver(r["value"].decode(errors="replace").split(","), 1)
    return {(*key, *counts) for key, counts in found.items()}, rejected


def test_delivering_again_changes_only_the_counts(spark, sf001):
    from geotally.operators.history import merge_deliveries
    dump, records = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("dump_lines", "checkin_messages"))
    once, twice = merge_deliveries(dump, records), merge_deliveries(dump.union(dump), records)
    assert once.withColumn("export_lines", once["export_lines"] * 2).exceptAll(twice).count() == 0
    assert merge_deliveries(dump.limit(0), records.limit(0)).count() == 0
