"""License scan: an exact set-similarity join of text blocks with license templates.

Documents are cut into overlapping blocks of consecutive words. A block meets a
template when it holds at least the template's threshold of its distinct words. The
join is exact without comparing every block with every template:

* Template words are ordered from rare to frequent by the number of documents that
  hold them. With ``k`` of ``m`` words required, a block that meets the template must
  hold one of its ``m - k + 1`` rarest words, the prefix.
* Templates of up to 40 words meet blocks of 80, those of up to 80 words blocks of 160, and so
  on, so a short notice is not pieced together from a long block.
* A block of fewer than ``k`` distinct words cannot meet it (length filter).
* If the template word at position ``p`` of the order is the ``i``-th that the block
  holds, at most ``i + m - p`` words can be shared (positional filter).

Blocks that pass are compared in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import words

# Each block starts this many words after the last and is twice as long, so any
# passage of up to STEP + 1 words lies whole in the block in which it starts. Longer
# templates have blocks of their own, with twice the step or a higher power of two.
STEP = 40


@dataclass(frozen=True)
class Template:
    """``phrase`` templates must also stand word for word; notices need only the
    threshold of their distinct words in one block."""

    label: str
    text: str
    phrase: bool = False
    threshold: float = 0.8


# License names, and paragraphs of the standard notices.
TEMPLATES = (
    Template("gpl", "gnu general public license", True, 1.0),
    Template("apache", "apache license", True, 1.0),
    Template("cc-by", "cc by", True, 1.0),
    Template("mit", "mit license", True, 1.0),
    Template("apache", "you may not use this file except in compliance with the License. "
                       "You may obtain a copy of the License at"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without "
                    "modification, are permitted provided that the following conditions are met"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution "
                      "International License"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy "
                    "of this software and associated documentation files"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("reserved", "All rights reserved."),
    Template("apache", "Unless required by applicable law or agreed to in writing, software "
                       "distributed under the License is distributed on an AS IS BASIS, WITHOUT "
                       "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    Template("bsd", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY "
                    "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED "
                    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
                    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
                    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"),
    Template("gpl", "This program is distributed in the hope that it will be useful, but WITHOUT ANY "
                    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                    "PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose "
                    "with or without fee is hereby granted, provided that the above copyright notice "
                    "and this permission notice appear in all copies."),
    Template("mit", "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
                    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
                    "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
                    "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
                    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
                    "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
)


def block_step(n_words: int) -> int:
    """The step of the blocks that a template of so many words is compared with."""
    step = STEP
    while step < n_words:
        step *= 2
    return step


def template_table(texts: DataFrame, templates: tuple[Template, ...]) -> list[dict]:
    """Templates with their distinct words from rare to frequent in ``texts``."""
    spark = texts.sparkSession
    rows = spark.createDataFrame(
        [(i, t.text) for i, t in enumerate(templates)], "id int, text string"
    ).select("id", words(F.col("text")).alias("words")).collect()
    listed = {r["id"]: r["words"] for r in rows}
    vocabulary = sorted({w for ws in listed.values() for w in ws})
    held = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counts = {r["word"]: r["count"] for r in
              texts.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    out = []
    for i, template in enumerate(templates):
        order = sorted(set(listed[i]), key=lambda w: (counts.get(w, 0), w))
        # Rounded first, so that 0.8 of 15 words is 12 and not 13.
        need = max(1, -int(-round(template.threshold * len(order), 6) // 1))
        out.append({"template": i, "label": template.label, "phrase": template.phrase,
                    "step": block_step(len(listed[i])),
                    "sequence": listed[i], "ordered": order, "need": need,
                    "prefix": order[: len(order) - need + 1]})
    return out


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License evidence in each document.

    Returns one row per document: its id, ``n_words``, ``n_phrases`` (places where a
    phrase template stands word for word), ``first_word`` and ``last_word`` (where the
    first and last of these start, null without any), ``phrase_labels``, ``labels``
    (with those of notices) and ``score`` (the largest share of a met template's words
    found in one block, 0 without any). Null and empty texts have no words, very long ones are
    read whole. Rows that repeat both id and text give one row; other columns are ignored.
    Templates may have any length, up to whole license texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        words(F.col(text_col)).alias("words"))
    table = template_table(texts, templates)
    rare = {step: F.array(*map(F.lit, sorted({w for t in table if t["step"] == step
                                              for w in t["prefix"]})))
            for step in sorted({t["step"] for t in table})}
    index = docs.sparkSession.createDataFrame(
        [(w, t["step"], p, t["template"], t["label"], t["phrase"], t["sequence"], t["ordered"], t["need"])
         for t in table for p, w in enumerate(t["prefix"])],
        "word string, step int, place int, template int, label string, phrase boolean, "
        "sequence array<string>, ordered array<string>, need int")

    n = F.size("words")

    def blocks(step: int) -> Column:
        """The blocks that hold a rare word of a template with this step, and these words."""
        cut = F.transform(F.sequence(F.lit(0), n - 1, F.lit(step)), lambda i: F.struct(
            F.lit(step).alias("step"), i.alias("start"), F.slice("words", i + 1, 2 * step).alias("words")))
        held = F.transform(cut, lambda b: b.withField("rare", F.array_intersect(b["words"], rare[step])))
        return F.when(F.arrays_overlap("words", rare[step]), F.filter(
            held, lambda b: F.size(b["rare"]) > 0)).otherwise(F.array())

    cut = texts.select("id", "text_hash", n.cast("long").alias("n_words"), F.explode_outer(
        F.concat(*map(blocks, rare))).alias("block"))
    candidates = (
        cut.select("id", "text_hash", "n_words", "block", F.col("block.step").alias("step"),
                   F.explode_outer("block.rare").alias("word"))
        .join(F.broadcast(index), ["word", "step"], "left")
        .select("id", "text_hash", "n_words", "label", "phrase", "ordered", "need", "sequence",
                F.col("block.start").alias("start"), F.col("block.words").alias("words"), "place",
                "step"))
    length = F.size(F.array_distinct("words")) >= F.col("need")
    so_far = F.size(F.array_intersect(F.slice("ordered", 1, F.col("place") + 1), "words"))
    positional = so_far + F.size("ordered") - F.col("place") - 1 >= F.col("need")
    shared = F.when(length & positional, F.size(F.array_intersect("words", "ordered")))
    met = F.coalesce(F.col("shared") >= F.col("need"), F.lit(False))
    places = F.filter(
        F.sequence(F.lit(0), F.least(F.size("words"), F.col("step")) - 1),
        lambda i: F.slice("words", i + 1, F.size("sequence")) == F.col("sequence"))
    found = (
        candidates.withColumn("shared", shared)
        .select("id", "text_hash", "n_words", "label", "phrase", "start",
                F.when(met, F.col("shared") / F.size("ordered")).alias("share"),
                F.when(met & F.col("phrase"), places).alias("places"))
        # A phrase that is only scattered over a block is no evidence.
        .withColumn("valid", F.col("share").isNotNull()
                    & (~F.col("phrase") | (F.size("places") > 0)))
    )
    as_phrase = F.col("valid") & F.col("phrase")
    return (
        found.groupBy("id", "text_hash")
        .agg(F.max("n_words").alias("n_words"),
             F.coalesce(F.sum(F.when(as_phrase, F.size("places"))), F.lit(0)).alias("n_phrases"),
             F.min(F.when(as_phrase, F.col("start") + F.array_min("places"))).cast("long")
             .alias("first_word"),
             F.max(F.when(as_phrase, F.col("start") + F.array_max("places"))).cast("long")
             .alias("last_word"),
             F.array_sort(F.collect_set(F.when(as_phrase, F.col("label"))))
             .alias("phrase_labels"),
             F.array_sort(F.collect_set(F.when(F.col("valid"), F.col("label")))).alias("labels"),
             F.coalesce(F.max(F.when(F.col("valid"), F.col("share"))), F.lit(0.0)).alias("score"))
        .select(F.col("id").alias(id_col), "text_hash", "n_words", "n_phrases", "first_word",
                "last_word", "phrase_labels", "labels", "score")
    )
