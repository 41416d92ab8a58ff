"""Digests over ordered groups of rows that may be too long to hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_digests(rows: DataFrame, key: str, value: str, separator: str) -> DataFrame:
    """The SHA-256 (lowercase hex) of each key's ``value`` texts joined by ``separator``.

    The rows of a key must lie together in one partition, in the order to join them, as
    ``repartition`` and ``sortWithinPartitions`` leave them. They are read as a stream: no
    group is held in memory. Returns ``key`` and ``sha256``.
    """
    picked = rows.select(key, F.coalesce(F.col(value), F.lit("")).alias("value"))
    glue = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, current, state = None, None, None
        for batch in batches:
            keys, digests = [], []
            kind = batch.column(0).type
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and k == current:
                    state.update(glue)
                else:
                    if state is not None:
                        keys.append(current)
                        digests.append(state.hexdigest())
                    current, state = k, hashlib.sha256()
                state.update(v.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())],
                                             [key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], kind), pa.array([state.hexdigest()])], [key, "sha256"])

    schema = picked.select(key, F.lit("").alias("sha256")).schema
    return picked.mapInArrow(digest, schema)
