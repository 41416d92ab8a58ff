"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, root)`` and reads ``documents`` (doc_id, text), and ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality, toxic) or ``pages`` (page_id, url, html) where it needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    contamination,
    digest_index,
    host_trust,
    licenses,
    line_dedup,
    packing,
    passages,
    personal_data,
    quality,
    simhash,
    toxicity,
)
from tillsight.llm.labels import id_bucket


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark text in each document: words hit, and the items that they come from."""
    found = contamination.find_contamination(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def _count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document, as ``kind:start:end``."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    kinds = F.array(*map(F.lit, [*personal_data.FORMATS, *personal_data.LIKELY]))
    ordered = F.array_sort(F.transform(F.concat("fixed", "likely"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id",
        *[_count_kind("fixed", kind).alias(f"n_{kind}") for kind in personal_data.FORMATS],
        F.sha2(_span_text(F.col("fixed")), 256).alias("base_sha256"),
        _span_text(ordered).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens."""
    packed = packing.pack_documents(_table(spark, root, "documents"))
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _predictions(scored: DataFrame, buckets: int, held_out: int) -> DataFrame:
    return scored.select(
        "doc_id", (id_bucket("doc_id", buckets) == held_out).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality; a fifth of the labels is held out from training."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").filter(id_bucket("doc_id", 5) != 0)
    return _predictions(quality.score_quality(docs, quality.fit_quality(docs, labels)), 5, 0)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity; a quarter of the labels is held out from training."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").filter(id_bucket("doc_id", 4) != 2)
    return _predictions(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), 4, 2)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the document that stands for its text."""
    found = digest_index.find_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in each document."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of each document that repeat an earlier line, exactly or but for one edit."""
    return line_dedup.repeated_lines(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share passages with others, their groups and the ranges to remove."""
    found = passages.repeated_passages(_table(spark, root, "documents"))
    return found.select("doc_id", F.col("component").alias("class_id"),
                        (F.size("repeats") > 0).alias("repeated"), "repeats", "removed")


# Hosts and sections of hosts that are known to be good or bad: host, path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to use each page, by the rule list or by the links of its host."""
    return host_trust.judge_urls(_table(spark, root, "pages"), URL_RULES)
