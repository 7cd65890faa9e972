"""SHA-256 of groups of texts that may be larger than a task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def running_sha256(rows: DataFrame, keys: list[str], text: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256`` of each group's texts (null: empty), joined by ``separator``.

    The rows of a group must lie together in one partition, in the order in
    which they are joined.  A task reads them once and keeps one hash state,
    whatever the size of a group.  No rows give no groups.
    """
    n = len(keys)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array([d[i] for d in done], t) for i, t in enumerate(types)]
            return pa.RecordBatch.from_arrays(columns, names=[*keys, "sha256"])

        types = [pa.int64()] * n + [pa.string()]
        for batch in batches:
            done = []
            for *key, value in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    if state is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update((value or "").encode())
            yield batch_of(done)
        if state is not None:
            yield batch_of([(*current, state.hexdigest())])

    return rows.select(*keys, text).mapInArrow(digests, ", ".join(f"{k} long" for k in keys) + ", sha256 string")
