"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest. A new batch is first reduced to one row per digest, so a text that
makes up much of the batch is combined before any shuffle. A sort-merge anti
join then finds the digests that the index lacks, and these are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import lower_ascii
from tillsight.session import new_state_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 after lower-casing A-Z; null counts as empty."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256))


def add_to_index(docs: DataFrame, index: str, path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Add the batch's new texts to the table named ``index``, created when absent.

    ``path`` places a new index in a folder; without it the table lies in the
    warehouse. Returns one row per distinct text of the batch, read from shared
    storage: ``digest``, ``keep_id`` (the id that stands for the text: the one in the
    index, else the largest in the batch) and ``group_size`` (rows of the batch).
    """
    spark = docs.sparkSession
    groups = (docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
              .groupBy("digest").agg(F.max("id").alias("keep_id"),
                                     F.count(F.lit(1)).alias("group_size")))
    if spark.catalog.tableExists(index):
        known = spark.table(index).select("digest", F.col("keep_id").alias("known_id"),
                                          F.lit(True).alias("known"))
        groups = groups.join(known.hint("merge"), "digest", "left").select(
            "digest", F.when(F.col("known"), F.col("known_id")).otherwise(F.col("keep_id"))
            .alias("keep_id"), "group_size")
    batch = new_state_dir(spark, "digest-batch")
    groups.write.parquet(batch)
    groups = spark.read.parquet(batch)

    fresh = groups.select("digest", "keep_id")
    if spark.catalog.tableExists(index):
        fresh = fresh.join(spark.table(index).hint("merge"), "digest", "left_anti")
        buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}")
                      .filter("col_name = 'Num Buckets'").first()["data_type"])
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One task per bucket, so that each writes one sorted file.
    writer = (fresh.repartition(buckets, "digest").write.mode("append")
              .bucketBy(buckets, "digest").sortBy("digest"))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(index)
    return groups


def _groups(docs: DataFrame, index: str | None, path: str | None, id_col: str,
            text_col: str) -> DataFrame:
    """What ``add_to_index`` returns. Without an ``index`` the rows of larger ids make a new
    one, the others are added to it like a later batch, and it is dropped again. Its ids are
    then the largest of their texts."""
    if index:
        return add_to_index(docs, index, path, id_col, text_col)
    spark = docs.sparkSession
    index = f"digests_{uuid.uuid4().hex[:12]}"
    middle = docs.agg(F.percentile_approx(id_col, 0.5)).first()[0]
    larger = F.coalesce(F.col(id_col) > F.lit(middle), F.lit(False))
    try:
        halves = [add_to_index(docs.filter(half), index, path, id_col, text_col)
                  for half in (larger, ~larger)]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {index}")
    return halves[0].unionByName(halves[1]).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def find_duplicates(docs: DataFrame, index: str | None = None, path: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with its ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    ``index`` names the table of known texts, to which the new ones are added. Without it the
    rows are compared with each other only, and their ids must be numbers.

    Of equal texts the row with the largest id stays, unless an earlier batch
    brought the text. A null id counts as smaller than any other. Rows that repeat
    an id and a text share one answer. Null and empty texts are equal. Very long texts are
    digested whole.
    """
    groups = _groups(docs, index, path, id_col, text_col)
    rows = docs.select(F.col(id_col), text_digest(F.col(text_col)).alias("digest"))
    return rows.join(groups, "digest").select(
        id_col, "digest", "keep_id", "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_duplicates(docs: DataFrame, index: str | None = None, path: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per text that is new to the index, columns unchanged. Without an
    ``index`` that is one row per text, that of the largest id.

    The rows meet the kept ids by id and digest, so copies of one text spread over
    the tasks. Rows that repeat both are one.
    """
    kept = _groups(docs, index, path, id_col, text_col).select(
        F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id"))
    tagged = docs.withColumn("_text_digest", text_digest(F.col(text_col)))
    same = (F.col("_text_digest") == F.col("_digest")) & \
        F.col(id_col).eqNullSafe(F.col("_keep_id"))
    return (tagged.join(kept, same, "left_semi")
            .dropDuplicates(["_text_digest", id_col]).drop("_text_digest"))
