"""Passages that repeat across documents.

A paragraph is a line of at least ``WINDOW`` words, or shorter lines that follow one another
without a blank line and have as many words together. Two kinds of repeats are found:

* Paragraphs that resemble each other as wholes, by MinHash: each paragraph gets ``BANDS`` keys
  of ``ROWS`` minimum hashes over its five-word shingles, and paragraphs that share a key
  are compared by the exact Jaccard similarity of their shingles.
* Passages inside otherwise different paragraphs, or over several lines: of every ``SPREAD`` neighbouring word
  positions, the one with the least hash starts a window, so that documents that share
  ``WINDOW + SPREAD`` words share a whole window wherever the passage stands. Where shared windows
  end, all windows around them are compared too, which finds the first and last word of the passage.

Documents linked by repeats form components; in each group of repeats the document with the
smallest id keeps the passage.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from math import ceil
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.session import new_state_dir

SHINGLE = 5
SIMILARITY = 0.8
# Paragraphs of similarity 0.8 share at least one of the keys with a chance of 99 %.
BANDS, ROWS = 12, 5
WINDOW, SPREAD = 24, 24
# Texts are cut together up to this many characters; a longer text is cut alone.
CHUNK_CHARS = 1_000_000
# Paragraphs that share a band key are searched together up to this many words.
GROUP_WORDS = 250_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_SALTS = _mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes."""
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k:k + len(total)]
    return _mix(total)


def _window_keys(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The keys of the windows that start at the places ``at``."""
    keys = np.zeros(len(at), dtype=np.uint64)
    for k in range(WINDOW):
        keys = keys * _ODD + hashes[at + k]
    return _mix(keys)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (least or greatest) over each run of ``size`` values, by doubling."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = size - width
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _within(pick: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``pick`` over the ranges from ``starts`` to ``ends`` of ``values``, which has one value
    more than the ranges cover."""
    return pick.reduceat(values, np.stack([starts, ends], axis=1).ravel())[::2]


class Pieces(NamedTuple):
    """Paragraphs and, after them, windows of several texts. Places are in words, which end at
    ASCII white space, from the start of the text. Equal words in the same order have equal keys."""

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    # One row of band keys for each paragraph; windows have none.
    bands: np.ndarray


def pieces(texts: list[str | None]) -> Pieces:
    """Cut texts into pieces. The texts are laid end to end, so that short ones cost little."""
    words: list[bytes] = []
    edges, text_of_line, first_word = [0], [], []
    for number, text in enumerate(texts):
        first_word.append(len(words))
        for line in (text or "").lower().encode().split(b"\n"):
            words += line.split()
            edges.append(len(words))
            text_of_line.append(number)
    starts, ends, owners = np.array(edges[:-1]), np.array(edges[1:]), np.array(text_of_line)
    # Short lines that follow one another are one paragraph, such as text wrapped at some width.
    short = (ends > starts) & (ends - starts < WINDOW)
    goes_on = short[1:] & short[:-1] & (owners[1:] == owners[:-1])
    starts, owners = starts[np.append(True, ~goes_on)], owners[np.append(True, ~goes_on)]
    ends = ends[np.append(~goes_on, True)]
    long_enough = ends - starts >= WINDOW
    starts, ends, owners = starts[long_enough], ends[long_enough], owners[long_enough]
    text_edges = np.array([*first_word, len(words)])
    first_word, holding = text_edges[:-1], np.flatnonzero(np.diff(text_edges) >= WINDOW)
    if not len(holding):
        none = np.zeros(0, dtype=np.int64)
        return Pieces(none, none, none, none, none.reshape(0, BANDS))
    hashes = _hashes(words)
    shingles = _runs(hashes, SHINGLE)
    last = ends - SHINGLE + 1

    # A paragraph's key weighs each shingle by its place in the paragraph.
    place = np.arange(len(shingles), dtype=np.uint64) * np.uint64(2)
    odd = np.repeat(place[starts], np.diff(np.append(starts, len(shingles))))
    steps = place.copy()
    steps[len(steps) - len(odd):] -= odd
    weighted = np.append(shingles * (steps + np.uint64(1)), np.uint64(0))
    whole = _mix(_within(np.add, weighted, starts, last) + (ends - starts).astype(np.uint64))
    narrow = np.append(shingles, np.uint64(0)).astype(np.uint32)
    least = np.stack([_within(np.minimum, narrow * salt, starts, last) for salt in _SALTS])
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), axis=1)
    for row in range(ROWS):
        bands = _mix(bands * _ODD + least[row::ROWS])

    # Windows may start where a text has WINDOW words left; all other places come last.
    count = len(words) - WINDOW + 1
    order = np.full(count + 2 * SPREAD, np.iinfo(np.uint64).max, dtype=np.uint64)
    holder = np.repeat(np.arange(len(texts)), np.diff(text_edges))[:count]
    allowed = np.arange(count) + WINDOW <= text_edges[holder + 1]
    order[SPREAD:-SPREAD][allowed] = shingles[:count][allowed]
    # A place is chosen if it has the least hash of any SPREAD places around it.
    chosen = _sliding(np.maximum, _sliding(np.minimum, order, SPREAD), SPREAD)
    at = np.flatnonzero((chosen[1:count + 1] == order[SPREAD:-SPREAD]) & allowed)
    holders = holder[at]
    return Pieces(
        np.append(owners, holders),
        np.append(whole, _window_keys(hashes, at)).astype(np.int64),
        np.append(starts - first_word[owners], at - first_word[holders]),
        np.append(ends - first_word[owners], at - first_word[holders] + WINDOW),
        bands.T.astype(np.int64))


def similar_links(paragraphs: Iterable[tuple[int, str]]) -> Iterator[tuple[int, int]]:
    """Links between (key, text) paragraphs whose sets of five-word shingles have a Jaccard
    similarity of ``SIMILARITY`` or more, enough to join all that are linked through others.

    Two such sets share at least one of the rarest shingles of each, so only paragraphs that
    do are compared.
    """
    shingles = {}
    for key, text in paragraphs:
        words = text.lower().split()
        shingles[key] = set(zip(*(words[i:] for i in range(SHINGLE))))
    common = Counter(chain.from_iterable(shingles.values()))
    parent = {key: key for key in shingles}

    def root(key: int) -> int:
        while parent[key] != key:
            parent[key] = key = parent[parent[key]]
        return key

    seen = defaultdict(list)
    for key, own in shingles.items():
        rare = sorted(own, key=lambda s: (common[s], s))
        rare = rare[:len(own) - ceil(SIMILARITY * len(own)) + 1]
        for other in {k for s in rare for k in seen[s]}:
            if root(other) != root(key):
                both = len(own & shingles[other])
                if both >= SIMILARITY * (len(own) + len(shingles[other]) - both):
                    parent[root(other)] = root(key)
                    yield other, key
        for s in rare:
            seen[s].append(key)


def _colliding(paragraphs: DataFrame) -> DataFrame:
    """Groups (``band``, ``block``) of the ``key`` of distinct paragraphs that share a band key.

    Bands that bring the same paragraphs together give one group. A group of more than
    ``GROUP_WORDS`` words is dealt over parts, and every two parts are searched together as a
    block of their own, so that all its paragraphs meet.
    """
    members = paragraphs.select("key", (F.col("end") - F.col("start")).alias("words"),
                                F.explode("bands").alias("band"))
    groups = (members.groupBy("band")
              .agg(F.min("key").alias("first"), F.max("key").alias("last"),
                   F.bit_xor(F.xxhash64("key")).alias("all"), F.sum("words").alias("words"))
              .filter("first != last").groupBy("first", "last", "all", "words")
              .agg(F.min("band").alias("shared"))
              .select("shared", F.when(F.col("words") > GROUP_WORDS,
                                       F.ceil(2 * F.col("words") / GROUP_WORDS))
                      .otherwise(1).alias("parts")))
    dealt = members.join(groups, F.col("band") == F.col("shared")).select(
        "band", "key", "parts", F.pmod(F.xxhash64("key", "band"), "parts").alias("part"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                      lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    return dealt.select("band", F.explode(F.transform(others, lambda other: (
        F.least("part", other) * F.col("parts") + F.greatest("part", other)))).alias("block"), "key")


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each group; the rows of a group follow one another."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    links = chain.from_iterable(similar_links(row[2:] for row in group)
                                for _, group in groupby(rows, key=lambda row: row[:2]))
    while found := list(islice(links, 10_000)):
        yield pd.DataFrame(found, columns=["left", "right"], dtype="int64")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that each document shares with others.

    Returns one row per document: its id, ``component`` (the smallest id reachable through
    repeats, its own without any), ``repeats`` (ranges shared with another document)
    and ``removed`` (those that a document with a smaller id keeps). Ranges are structs of
    ``start`` and ``end`` in words, as parted by ASCII white space. Ids are integers; rows without an id are left out, and
    rows that repeat an id are read as one document. Null and empty texts have no passages.
    """
    spark = docs.sparkSession
    folder = new_state_dir(spark, "passages")
    rows = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                ids.append(doc)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK_CHARS:
                    yield _piece_rows(ids, pieces(texts))
                    ids, texts, size = [], [], 0
            # The last text of a batch may have ended the chunk before.
            if ids:
                yield _piece_rows(ids, pieces(texts))

    (rows.mapInArrow(cut, "doc long, key long, start int, end int, bands array<long>")
     .write.parquet(f"{folder}/pieces"))
    found = spark.read.parquet(f"{folder}/pieces")

    # Each distinct piece, with the smallest id that holds it.
    groups = (found.groupBy("key").agg(F.min("doc").alias("owner"), F.max("doc").alias("other")))
    paragraphs = found.filter("bands IS NOT NULL")
    distinct = paragraphs.groupBy("key").agg(
        F.min(F.struct("doc", "start", "end", "bands")).alias("p")).select("key", "p.*")
    distinct.write.parquet(f"{folder}/paragraphs")
    distinct = spark.read.parquet(f"{folder}/paragraphs")
    _colliding(distinct).write.parquet(f"{folder}/colliding")
    colliding = spark.read.parquet(f"{folder}/colliding")

    # Only paragraphs that share a band key get their text back.
    needed = (colliding.select("key").distinct()
              .join(distinct.select("key", "doc", "start", "end"), "key"))
    words = F.split(F.trim(F.regexp_replace("text", r"[\x09-\x0D ]+", " ")), " ")
    (rows.join(needed, "doc").select("key", F.array_join(
        F.slice(words, F.col("start") + 1, F.col("end") - F.col("start")), " ").alias("text"))
     .dropDuplicates(["key"]).write.parquet(f"{folder}/texts"))
    similar = (colliding.join(spark.read.parquet(f"{folder}/texts"), "key")
               .select("band", "block", "key", "text").repartition("band", "block")
               .sortWithinPartitions("band", "block")
               .mapInPandas(_search, "left long, right long"))
    classes = connected_components(similar, "left", "right")
    labelled = (groups.join(classes, F.col("key") == F.col("node"), "left")
                .withColumn("class", F.coalesce("component", "key")))
    owners = (labelled.filter("owner != other OR component IS NOT NULL").groupBy("class")
              .agg(F.min("owner").alias("keeper"), F.max("other").alias("last"))
              .filter("keeper != last"))
    (labelled.select("key", "class").join(owners, "class").select("key", "keeper")
     .write.parquet(f"{folder}/owners"))
    (found.select("doc", "key", "start", "end", F.col("bands").isNull().alias("window"))
     .join(spark.read.parquet(f"{folder}/owners"), "key").write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    _around(rows, shared.filter("window")).write.parquet(f"{folder}/around")
    around = spark.read.parquet(f"{folder}/around")
    keepers = (around.groupBy("key").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last"))
               .filter("keeper != last").drop("last"))
    (around.join(keepers, "key")
     .select("doc", "keeper", "start", (F.col("start") + WINDOW).alias("end"))
     .unionByName(shared.select("doc", "keeper", "start", "end")).write.parquet(f"{folder}/ranges"))
    ranges = spark.read.parquet(f"{folder}/ranges")
    linked = connected_components(ranges, "doc", "keeper")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (rows.select("doc").distinct().join(_merged(ranges), "doc", "left")
            .join(linked, F.col("doc") == F.col("node"), "left")
            .select(F.col("doc").alias(id_col), F.coalesce("component", "doc").alias("component"),
                    F.coalesce("repeats", none).alias("repeats"),
                    F.coalesce("removed", none).alias("removed")))


def _around(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """All windows (``doc``, ``key``, ``start``) less than ``SPREAD`` words off those shared ones at
    which a range starts or ends in some document: the passage may go on there."""
    place = Window.partitionBy("doc", F.col("doc") == F.col("keeper")).orderBy("start")
    first = F.col("start") > F.coalesce(F.lag("start").over(place) + WINDOW, F.lit(0))
    last = F.coalesce(F.lead("start").over(place) > F.col("start") + WINDOW, F.lit(True))
    ends = (windows.select("key", first.alias("first"), last.alias("last")).filter("first OR last")
            .groupBy("key").agg(F.max("first").alias("first"), F.max("last").alias("last")))
    places = windows.join(ends, "key").groupBy("doc").agg(
        F.collect_set(F.when(F.col("first"), F.col("start"))).alias("firsts"),
        F.collect_set(F.when(F.col("last"), F.col("start"))).alias("lasts"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(1, SPREAD)
        for batch in batches:
            for doc, text, firsts, lasts in zip(*(batch[name] for name in (
                    "doc", "text", "firsts", "lasts"))):
                hashes = _hashes((text.as_py() or "").lower().encode().split())
                before, after = (np.array(x.as_py(), dtype=np.int64)[:, None] for x in (firsts, lasts))
                at = np.unique(np.append(before - steps, after + steps))
                at = at[(at >= 0) & (at <= len(hashes) - WINDOW)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc.as_py(), dtype=np.int64)),
                     pa.array(_window_keys(hashes, at).astype(np.int64)), pa.array(at, pa.int32())],
                    names=["doc", "key", "start"])

    return rows.join(places, "doc").select("doc", "text", "firsts", "lasts").mapInArrow(
        look, "doc long, key long, start int")


def _merged(ranges: DataFrame) -> DataFrame:
    """``repeats`` and ``removed`` of each document, with ranges that touch made one."""
    kinds = F.when(F.col("doc") != F.col("keeper"), F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))
    place = Window.partitionBy("doc", "remove").orderBy("start", "end")
    reached = F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    runs = (ranges.select("doc", "start", "end", F.explode(kinds).alias("remove"))
            .withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "remove", "run").agg(F.min("start").alias("start"),
                                                 F.max("end").alias("end")))
    span = F.struct("start", "end")
    return runs.groupBy("doc").agg(
        F.array_sort(F.collect_list(F.when(~F.col("remove"), span))).alias("repeats"),
        F.array_sort(F.collect_list(F.when(F.col("remove"), span))).alias("removed"))


def _piece_rows(ids: list[int], found: Pieces) -> pa.RecordBatch:
    paragraphs, windows = len(found.bands), len(found.key) - len(found.bands)
    ends = np.append(np.arange(paragraphs + 1), np.full(windows, paragraphs)) * BANDS
    bands = pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(found.bands.ravel()),
        mask=pa.array(np.arange(len(found.key)) >= paragraphs))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(ids, dtype=np.int64)[found.text]), pa.array(found.key),
         pa.array(found.start, pa.int32()), pa.array(found.end, pa.int32()), bands],
        names=["doc", "key", "start", "end", "bands"])
