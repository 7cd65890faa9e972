"""Adapters for live services.

These plug into the file-form sinks: ``cassandra_writer`` is a ``writer``
for ``sinks.keyed.write_keyed`` and ``influx_sender`` a ``sender`` for
``sinks.points.write_points``.  Endpoints and credentials are arguments,
taken from the job's configuration; nothing is built in.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from typing import Callable, Iterable

from pyspark.sql import DataFrame


def cassandra_writer(keyspace: str, table: str,
                     options: dict[str, str] | None = None) -> Callable[[DataFrame], None]:
    """Append rows to a wide-column table, where an insert replaces the row
    with the same primary key (needs the Spark Cassandra connector)."""
    def write(rows: DataFrame) -> None:
        (rows.write.format("org.apache.spark.sql.cassandra")
         .options(keyspace=keyspace, table=table, **(options or {}))
         .mode("append").save())
    return write


def influx_request(url: str, org: str, bucket: str, token: str,
                   lines: Iterable[str], precision: str = "ns") -> urllib.request.Request:
    """The HTTP request that writes a batch of line-protocol points."""
    query = urllib.parse.urlencode({"org": org, "bucket": bucket, "precision": precision})
    body = "\n".join(lines).encode("utf-8")
    return urllib.request.Request(
        f"{url.rstrip('/')}/api/v2/write?{query}", data=body, method="POST",
        headers={"Authorization": f"Token {token}",
                 "Content-Type": "text/plain; charset=utf-8"})


def influx_sender(url: str, org: str, bucket: str, token: str,
                  timeout: float = 30.0, retries: int = 3) -> Callable[[Iterable[str]], None]:
    """A ``sender`` posting each batch of points; runs on the executors.

    A point with the same measurement, tags and time overwrites the earlier
    one, so a retried batch does not duplicate points.
    """
    def send(lines: Iterable[str]) -> None:
        batch = list(lines)
        for attempt in range(retries):
            try:
                with urllib.request.urlopen(influx_request(url, org, bucket, token, batch),
                                            timeout=timeout):
                    return
            except OSError:
                if attempt == retries - 1:
                    raise
    return send
