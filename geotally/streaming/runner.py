"""Starting, watching and finishing streaming queries.

Every query gets its own checkpoint folder, so a restart resumes where the
query stopped.  ``run_all`` waits on several queries at once and stops the
others, then raises, as soon as one of them fails: no query fails unseen.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER = "10 seconds"


def start(writer: DataStreamWriter, name: str, checkpoint: str,
          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Start one query with its checkpoint and trigger.

    ``available_now`` processes everything available, then stops: the
    mode for replays, backfills and tests.
    """
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_all(spark: SparkSession, queries: list[StreamingQuery],
            poll_seconds: float = 1.0) -> None:
    """Wait until every query ends; on the first failure stop all and raise.

    Only the given queries are watched, so a failure of an unrelated query
    in the same session does not stop these.
    """
    try:
        while any(q.isActive for q in queries):
            for query in queries:
                if query.isActive:
                    # raises StreamingQueryException when the query failed
                    query.awaitTermination(poll_seconds)
        for query in queries:
            if query.exception() is not None:
                raise RuntimeError(f"streaming query {query.name} failed") from query.exception()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed") from error
