"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_bucket(id_col: str, buckets: int) -> Column:
    """A row's bucket by the CRC-32 of its id as text; splits training from held-out rows."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % buckets


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_label`` documents of each label.

    The rows are those whose ids hash lowest, so that the sample stays the same from run to
    run. Rows without an id or a label are left out.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = [rows.filter((F.col("label") == v) & F.col("id").isNotNull())
              .orderBy(F.xxhash64("id"), "id").limit(per_label) for v in (0, 1)]
    # At most 2 * per_label short rows.
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "text", "label"))
