"""Near-duplicate lines: an edit-distance join by matching segments.

Cut a line into more segments than the ``edits`` that may part two lines, and all but
``edits`` of the segments occur unchanged in the other line, each at most a few
characters off its place. Every distinct line is stored under its own segments, once
for each choice of segments that the edits may hit, and looks for lines up to ``edits``
characters shorter under its own substrings at the places that the two lengths allow.
``edits + 1`` segments would do; with more of them, the many lines that vary one
sentence no longer meet in one place. Pairs that meet are checked with a banded edit
distance.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.text import text_key
from tillsight.session import new_state_dir

EDITS = 1
SEGMENTS = 4
# Only empty lines are left out: they stand for no text. In a line of fewer characters than segments
# some segments are empty, which changes nothing about the others.
MIN_CHARS = 1


def _choices(edits: int, segments: int, shorter: int, moved: bool) -> list[tuple]:
    """(shorter, choice, runs): ``runs`` are the runs of unchanged segments between the
    hit ones, each with its first segment, the segment after it and how far it has moved."""
    out = []
    for choice, hit in enumerate(combinations(range(segments), edits)):
        ends = (-1, *hit, segments)
        for middle in product(range(-edits, edits + 1) if moved else (0,), repeat=edits - 1):
            moves = (0, *middle, shorter)
            if sum(abs(b - a) for a, b in zip(moves, moves[1:])) <= edits:
                out.append((shorter, choice, [(a + 1, b, m) for a, b, m
                                              in zip(ends, ends[1:], moves)]))
    return out


def _keys(lines: DataFrame, choices: list[tuple], edits: int, segments: int,
          name: str) -> DataFrame:
    """One row per line and choice with the hash of the unchanged runs."""
    options = F.array(*[F.struct(
        F.lit(shorter).alias("shorter"), F.lit(choice).alias("choice"),
        *[F.lit(v).alias(f"{what}{k}") for k, run in enumerate(runs)
          for what, v in zip(("first", "after", "move"), run)])
        for shorter, choice, runs in choices])
    rows = lines.select(F.col("line").alias(name), "text", "length",
                        F.explode(options).alias("o")).select(
        name, "text", "o.*", (F.col("length") - F.col("o.shorter")).alias("other"))
    pieces = []
    for k in range(edits + 1):
        start = F.floor(F.col(f"first{k}") * F.col("other") / segments).cast("int")
        end = F.floor(F.col(f"after{k}") * F.col("other") / segments).cast("int")
        pieces.append(F.substring(F.col("text"), start + F.col(f"move{k}") + 1, end - start))
    return rows.select(name, F.xxhash64("other", "choice", *pieces).alias("key"))


def similar_lines(lines: DataFrame, edits: int = EDITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``left_line`` < ``right_line`` of lines that differ by 1 to ``edits`` edits.

    ``lines`` holds distinct lines: ``line`` (a long key) and ``text``.
    """
    filled = (lines.filter(F.char_length("text") >= MIN_CHARS)
              .select("line", "text", F.char_length("text").alias("length")))
    own = _choices(edits, segments, 0, False)
    stored = _keys(filled, own, edits, segments, "a")
    probes = _keys(filled, [c for shorter in range(edits + 1)
                            for c in _choices(edits, segments, shorter, True) if c not in own],
                   edits, segments, "b")
    # Lines of one length also meet under the keys that both are stored under. With aliases in
    # place of new names, Spark sees that both sides are one shuffle, which it writes once.
    same_length = (stored.alias("l").join(stored.alias("r"), F.col("l.key") == F.col("r.key"))
                   .select(F.col("l.a").alias("left_line"), F.col("r.a").alias("right_line"))
                   .filter("left_line < right_line"))
    pairs = (stored.join(probes, "key").filter("a != b")
             .select(F.least("a", "b").alias("left_line"), F.greatest("a", "b").alias("right_line"))
             .unionByName(same_length).distinct())
    left = lines.select(F.col("line").alias("left_line"), F.col("text").alias("left_text"))
    right = lines.select(F.col("line").alias("right_line"), F.col("text").alias("right_text"))
    return (pairs.join(left, "left_line").join(right, "right_line")
            .filter(F.levenshtein("left_text", "right_text", edits) >= 0)
            .select("left_line", "right_line"))


def repeated_lines(docs: DataFrame, edits: int = EDITS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Which lines of each document repeat a line seen earlier.

    Equal lines and lines linked through at most ``edits`` edits form a class. Its first
    line, by document id and then by place, stays; the others are to be removed. Returns one
    row per document: its id, ``n_lines`` (lines that are not blank), ``removed`` (places
    of the lines to remove, from 0) and ``classes`` (those of its lines that repeat anywhere).
    Null and empty texts have no lines. Rows that repeat an id and a text are one document; other
    texts under that id are documents of their own. Very long texts and lines are read whole.
    """
    return _marked_lines(docs, edits, id_col, text_col).drop("text_key")


def _marked_lines(docs: DataFrame, edits: int, id_col: str, text_col: str) -> DataFrame:
    """``repeated_lines`` with the key of each document's text."""
    spark = docs.sparkSession
    split = docs.select(F.struct(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"))
                        .alias("id"), F.posexplode_outer(
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("place", "text"))
    split = split.select("id", "place", F.trim("text").alias("text")).withColumn(
        "line", F.when(F.col("text") != "", F.xxhash64("text")))
    folder = new_state_dir(spark, "lines")
    (split.filter("line IS NOT NULL").groupBy("line")
     .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"),
          F.min(F.struct("id", "place")).alias("first"))
     .write.parquet(f"{folder}/distinct"))
    lines = spark.read.parquet(f"{folder}/distinct")

    linked = connected_components(similar_lines(lines.select("line", "text"), edits),
                                  "left_line", "right_line")
    classes = (lines.select("line", "copies", "first")
               .join(linked, F.col("line") == F.col("node"), "left")
               .filter("copies > 1 OR component IS NOT NULL")
               .withColumn("class", F.coalesce("component", "line")))
    keepers = classes.groupBy("class").agg(F.min("first").alias("kept"))
    classes.select("line", "class").join(keepers, "class").write.parquet(f"{folder}/classes")
    repeated = spark.read.parquet(f"{folder}/classes")
    here = F.struct("id", "place")
    return (
        split.select("id", "place", "line").join(repeated, "line", "left")
        .groupBy("id")
        .agg(F.count("line").alias("n_lines"),
             F.array_sort(F.collect_set(F.when(here != F.col("kept"), F.col("place"))))
             .alias("removed"),
             F.array_sort(F.collect_set("class")).alias("classes"))
        .select(F.col("id.id").alias(id_col), "n_lines", "removed", "classes", "id.text_key")
    )


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` marks; other columns unchanged."""
    marked = _marked_lines(docs, edits, id_col, text_col).select(
        F.col(id_col).alias("_marked_id"), F.col("text_key").alias("_marked_text"),
        F.col("removed").alias("_removed"))
    rest = F.filter(F.split(F.col(text_col), "\n"),
                    lambda _, i: ~F.array_contains("_removed", i))
    same = docs[id_col].eqNullSafe(F.col("_marked_id")) & (text_key(text_col) == F.col("_marked_text"))
    return (docs.join(marked, same, "left")
            .withColumn(text_col, F.when(F.size("_removed") > 0, F.array_join(rest, "\n"))
                        .otherwise(F.col(text_col)))
            .select(*docs.columns))
