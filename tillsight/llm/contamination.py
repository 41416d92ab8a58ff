"""Benchmark decontamination: find and remove test passages in training text.

Every benchmark item is cut into windows of ``n`` consecutive words. The
distinct windows form a hash table that is sent to every executor, and each
document is scanned once: the window at each word position is looked up by
hash and compared word for word. Only hits, and one row per document, reach a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.text import broadcast_if_fits, words

WINDOW_WORDS = 10
# What parts words in text that still has its capitals.
SEPARATOR = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW_WORDS, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """Distinct windows with the ids (as text) of the items that hold them.

    An item of fewer than ``n`` words is one window; an item without words has
    none. Items without an id still give windows, but are named nowhere.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"),
                             words(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(n))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        items.select("item", F.explode(
            F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items"))
        .select("window", "items", F.size("window").alias("length"),
                F.xxhash64("window", F.size("window")).alias("key"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Where benchmark windows occur in each document.

    Returns one row per document: its id, ``n_words``, ``n_hit`` (words inside
    any occurrence), ``items`` (sorted ids of the items with occurring
    windows) and ``spans`` (disjoint word ranges that are hit, ends exclusive).
    Null and empty texts have no words. Rows that repeat both id and text give
    one row; other columns of the inputs are ignored.
    """
    windows = benchmark_windows(benchmark, n, item_id_col, item_text_col)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect()) or [n]
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        words(F.col(text_col)).alias("words"))
    places = texts.select("id", "text_hash", "words",
                          F.posexplode_outer("words").alias("position", "word"))
    start = F.coalesce("position", F.lit(0))
    places = places.select("id", "text_hash", "words", start.alias("start"),
                           F.explode(F.array(*map(F.lit, lengths))).alias("size")
                           if len(lengths) > 1 else F.lit(lengths[0]).alias("size"))
    there = F.slice("words", F.col("start") + 1, F.col("size"))
    hits = (
        places.withColumn("hash", F.xxhash64(there, F.col("size")))
        .join(broadcast_if_fits(windows),
              (F.col("hash") == F.col("key")) & (there == F.col("window")), "left")
        # One row stays for each document, hit or not.
        .filter(F.col("key").isNotNull()
                | ((F.col("start") == 0) & (F.col("size") == lengths[0])))
        .select("id", "text_hash", F.size("words").cast("long").alias("n_words"), "start",
                F.when(F.col("key").isNotNull(), F.col("start") + F.col("size"))
                .otherwise(0).alias("end"), "items")
    )
    before = (Window.partitionBy("id", "text_hash").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    span = F.when(F.col("end") > F.col("fresh"), F.struct(F.col("fresh").alias("start"), "end"))
    return (
        hits.withColumn("fresh", fresh)
        .groupBy("id", "text_hash")
        .agg(F.max("n_words").alias("n_words"),
             F.sum(F.greatest(F.col("end") - F.col("fresh"), F.lit(0))).alias("n_hit"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
             F.array_sort(F.collect_list(span)).alias("spans"))
        .select(F.col("id").alias(id_col), "text_hash", "n_words", "n_hit", "items", "spans")
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  n: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
                  **item_columns: str) -> DataFrame:
    """``docs`` without benchmark text, with the same columns.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` keeps
    it and cuts out the hit words with the separators that follow them. Clean
    documents pass unchanged, null and empty texts included.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    found = (find_contamination(docs, benchmark, n, id_col, text_col, **item_columns)
             .filter("n_hit > 0")
             .select(F.col(id_col).alias("_found_id"), F.col("text_hash").alias("_found_hash"),
                     F.col("spans").alias("_found_spans")))
    same = (docs[id_col].eqNullSafe(F.col("_found_id"))
            & (F.xxhash64(docs[text_col]) == F.col("_found_hash")))
    if remove == "documents":
        return docs.join(found, same, "left_anti")
    parts = F.regexp_extract_all(
        F.col(text_col), F.lit(f"[^{SEPARATOR}]+[{SEPARATOR}]*"), F.lit(0))
    outside = F.filter(parts, lambda _, i: ~F.exists(
        "_found_spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    lead = F.regexp_extract(F.col(text_col), f"^[{SEPARATOR}]*", 0)
    cut = F.when(F.col("_found_spans").isNull(), F.col(text_col)).otherwise(
        F.concat(lead, F.array_join(outside, "")))
    return docs.join(found, same, "left").withColumn(text_col, cut).select(*docs.columns)
