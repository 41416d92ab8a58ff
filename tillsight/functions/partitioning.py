"""Parallelism guard for CPU-heavy row work (JSON parsing).

A scan yields one task per Parquet split. A large table has far more splits
than cores and needs nothing. A small table written as a single row group
gives one task, and parsing every basket in it would use one core. Only in
that case are the rows spread round-robin over the session's default
parallelism before the parsing step. The shuffle it adds is bounded by
``SPREAD_BYTES``.

Input that has already been through a shuffle is left alone: its parallelism
comes from the shuffle, and asking for its partition count would make
adaptive execution run the upstream stages early.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tillsight.functions.joins import estimated_bytes

# Larger inputs keep their own splits, so this never shuffles more than that.
SPREAD_BYTES = 256 * 1024 * 1024

# Logical operators that shuffle (or need shuffled input).
_SHUFFLING = {
    "Aggregate", "Join", "Repartition", "RepartitionByExpression", "RebalancePartitions",
    "Window", "Sort", "Deduplicate", "Distinct", "GlobalLimit", "Offset", "Expand",
}
_NODE = re.compile(r"^[\s:+\-!|]*([A-Za-z]+)")


def _shuffles(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed().toString()
    for line in plan.splitlines():
        match = _NODE.match(line)
        if match and match.group(1) in _SHUFFLING:
            return True
    return False


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Spread ``df`` over the default parallelism when its input is a scan with
    fewer splits than that.

    ``source`` is the scan-fed input to inspect when ``df`` itself comes out of
    a shuffle (for example a deduplicated batch): a small source means the
    shuffled result is small as well and would be coalesced into few tasks.
    """
    probe = df if source is None else source
    if estimated_bytes(probe) > SPREAD_BYTES or _shuffles(probe):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if probe.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
