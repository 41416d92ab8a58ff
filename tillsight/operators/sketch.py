"""Approximate top products for very large histories (heavy hitters).

A Misra-Gries style summary keeps at most ``capacity`` counters per task:
each task sums its lines per product with pandas, and whenever it holds more
than ``capacity`` products it subtracts the ``(capacity+1)``-th largest count from
all of them and drops those at or below zero. A summary built this way
under-counts any product by at most ``Q_task / (capacity + 1)``, and summaries
merge by adding counters and pruning again (Agarwal et al., "Mergeable
Summaries", PODS 2012). So only ``capacity`` rows per task cross the shuffle,
whatever the number of distinct product names.

The merged summary's top ``capacity`` names are the candidates: every product
whose share of the total quantity Q exceeds ``2 / (capacity + 1)`` is among them.
The candidates (a bounded table) are broadcast and counted exactly in a second
pass, so listed estimates are exact and the listed set is the true top k up to
products within ``2Q / (capacity + 1)`` of the k-th total.

When no task had to prune (fewer distinct names per task than ``capacity``),
the merged summary already holds every product's exact total, and the second
pass is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.basket import counted_lines
from tillsight.functions.ordering import top_k

DEFAULT_CAPACITY = 2000  # 2 / 2001 < 0.001 of the total quantity
SUMMARY_SCHEMA = "product string, weight bigint, pruned boolean"


def prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest."""
    if len(counts) <= capacity:
        return counts
    threshold = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - threshold
    return reduced[reduced > 0]


def _summarise(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        pruned = False
        for batch in batches:
            part = batch.groupby("product", sort=False)["quantity"].sum()
            counts = counts.add(part, fill_value=0).astype("int64")
            if len(counts) > 2 * capacity:
                counts, pruned = prune(counts, capacity), True
        if len(counts) > capacity:
            counts, pruned = prune(counts, capacity), True
        out = pd.DataFrame({"product": counts.index.astype(str), "weight": counts.values,
                            "pruned": pruned})
        if pruned:
            # A marker row, so a task whose counters all cancelled still reports it pruned.
            out = pd.concat([out, pd.DataFrame({"product": [None], "weight": [0],
                                                "pruned": [True]})])
        yield out
    return run


def merged_summary(lines: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Per product, the summed counters of all task summaries and whether the
    task summaries that held it were pruned (a null product row marks pruning
    with no surviving counter). At most ``capacity + 1`` rows per task."""
    summaries = lines.select("product", "quantity").mapInPandas(_summarise(capacity),
                                                                SUMMARY_SCHEMA)
    return summaries.groupBy("product").agg(F.sum("weight").alias("weight"),
                                            F.max("pruned").alias("pruned"))


def heavy_hitter_candidates(merged: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """At most ``capacity`` product names that include every heavy hitter."""
    return merged.orderBy(F.col("weight").desc(), F.col("product").asc()).limit(capacity).select(
        "product"
    )


def approx_top_products(sales: DataFrame, k: int = 10,
                        capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Up to k products with their (exact) quantity."""
    lines = counted_lines(sales.select("orders_json"))
    # Bounded by capacity rows per task; materialised once for the check below.
    merged = merged_summary(lines, capacity).checkpoint(eager=True)
    order = [F.col("est_quantity").desc(), F.col("product").asc()]
    if not merged.filter(F.col("pruned")).limit(1).count():
        # No task pruned: the merged counters are every product's exact total.
        exact = merged.select("product", F.col("weight").cast("bigint").alias("est_quantity"))
        return top_k(exact, order, k).select("product", "est_quantity")
    candidates = heavy_hitter_candidates(merged.filter(F.col("product").isNotNull()), capacity)
    # The candidate table holds at most ``capacity`` names: a bounded broadcast.
    exact = (
        lines.join(F.broadcast(candidates), "product", "left_semi")
        .groupBy("product")
        .agg(F.sum("quantity").cast("bigint").alias("est_quantity"))
    )
    return top_k(exact, order, k).select("product", "est_quantity")
