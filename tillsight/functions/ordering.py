"""Ranking, paging and listing positions that scale.

* ``top_k`` and ``page`` run as ``TakeOrderedAndProject``: each task keeps its
  own best ``offset + limit`` rows and only those meet in the final task, so the
  last step handles at most ``partitions x (offset + limit)`` rows.
* ``with_position`` numbers a whole listing without moving it into one task:
  the listing is range-partitioned by the sort, written to the shared
  checkpoint folder, and each partition's starting offset comes from a small
  per-partition count (one row per partition, broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import state_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank",
          rank_type: str = "int") -> DataFrame:
    """The first k rows in ``order`` (which must be total), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return _number(head, order, rank_col, 0, rank_type)


def page(df: DataFrame, order: Sequence[Column], page_no: int, limit: int,
         position_col: str = "position") -> DataFrame:
    """Rows at positions (page_no-1)*limit+1 .. page_no*limit of ``order``."""
    if page_no < 1 or limit < 1:
        raise ValueError("page starts at 1 and limit must be positive")
    skip = (page_no - 1) * limit
    head = df.orderBy(*order).offset(skip).limit(limit)
    return _number(head, order, position_col, skip, "bigint")


def _number(head: DataFrame, order: Sequence[Column], name: str, skip: int,
            dtype: str) -> DataFrame:
    # The input is already cut to at most k rows, so a single-partition window is cheap.
    w = Window.orderBy(*order)
    return head.withColumn(name, (F.row_number().over(w) + F.lit(skip)).cast(dtype))


def with_position(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                  dtype: str = "bigint") -> DataFrame:
    """Number every row of ``df`` 1.. in ``order`` (a total order), distributed."""
    spark = df.sparkSession
    state_root(spark)  # makes sure the reliable checkpoint folder is configured
    tagged = (
        df.orderBy(*order)
        .withColumn("_wp_part", F.spark_partition_id())
        .withColumn("_wp_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    starts = (
        tagged.groupBy("_wp_part")
        .agg(F.count(F.lit(1)).alias("_wp_rows"), F.min("_wp_mono").alias("_wp_first"))
        .withColumn(
            "_wp_before",
            F.coalesce(
                F.sum("_wp_rows").over(
                    Window.orderBy("_wp_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
    )
    # One row per partition of the listing: a bounded broadcast.
    offset = F.col("_wp_before") + F.col("_wp_mono") - F.col("_wp_first") + 1
    return (
        tagged.join(F.broadcast(starts), "_wp_part")
        .withColumn(position_col, offset.cast(dtype))
        .drop("_wp_part", "_wp_mono", "_wp_rows", "_wp_first", "_wp_before")
    )
