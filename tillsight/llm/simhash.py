"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; similar texts differ in few of them. Fingerprints
within ``radius`` bits of each other, cut into ``radius + 2`` blocks, agree on at least
two blocks. Each pair of blocks makes a shard key, so linked fingerprints meet in at
least one shard. A shard is searched through a BK-tree: a node's children are keyed by
their distance to it, and a search follows only the edges within the radius.

Equal fingerprints are combined first, and a shard reports only the links that join
two groups it has not yet joined, so a large group of copies costs no more than its
distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.text import text_key
from tillsight.session import new_state_dir

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the hashes of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


class BKTree:
    """Fingerprints by their distances from one another."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored fingerprints at most ``radius`` bits from ``value``."""
        todo = [self.root] if self.root else []
        while todo:
            stored, children = todo.pop()
            distance = (stored ^ value).bit_count()
            if distance <= radius:
                yield stored
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])


def _shard_links(nodes: list[tuple[int, int]], radius: int) -> Iterator[tuple[int, int]]:
    """Links between the shard's (fingerprint, node) pairs, enough to join all that are
    linked directly or through one another."""
    tree, node_of, parent = BKTree(), dict(nodes), {}

    def root(value: int) -> int:
        while parent.get(value, value) != value:
            parent[value] = parent.get(parent[value], parent[value])
            value = parent[value]
        return value

    for value in node_of:
        for other in tree.within(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[a] = b
                yield node_of[value], node_of[other]
        tree.add(value)


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``left_node``, ``right_node``) between fingerprints within ``radius`` bits.

    ``prints`` holds distinct ``fingerprint`` (long) with a ``node`` (long).
    """
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    shards = prints.select("fingerprint", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))
                 .alias("bits")) for i, m in enumerate(signed)])).alias("shard"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, members = None, []
        for batch in batches:
            found = []
            keys = batch["pair"].to_numpy(), batch["bits"].to_numpy()
            prints_, nodes = batch["fingerprint"].to_numpy(), batch["node"].to_numpy()
            new = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) + 1
            for start, end in zip([0, *new], [*new, len(batch)]):
                if start == end:
                    continue
                here = (keys[0][start], keys[1][start])
                if here != shard:
                    if len(members) > 1:
                        found += _shard_links(members, radius)
                    shard, members = here, []
                members += zip((prints_[start:end].astype(np.uint64)).tolist(),
                               nodes[start:end].tolist())
            yield pd.DataFrame(found, columns=["left_node", "right_node"], dtype="int64")
        if len(members) > 1:
            yield pd.DataFrame(list(_shard_links(members, radius)),
                               columns=["left_node", "right_node"], dtype="int64")

    return (shards.select("fingerprint", "node", "shard.*").repartition("pair", "bits")
            .sortWithinPartitions("pair", "bits")
            .mapInPandas(search, "left_node long, right_node long"))


def _grouped(docs: DataFrame, shingle_words: int, radius: int, id_col: str,
             text_col: str) -> DataFrame:
    """Each row's id, ``fingerprint``, ``text_key`` and ``first``, the id and text key of the row
    that stands for its group."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).astype(np.int64))

    spark = docs.sparkSession
    path = f"{new_state_dir(spark, 'fingerprints')}/all"
    docs.select(F.col(id_col), text_key(text_col).alias("text_key"),
                prints(F.col(text_col)).alias("fingerprint")).write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.min(F.struct(F.col(id_col).cast("long").alias("id"), "text_key")).alias("first")
    # Fingerprints are their own nodes: an id may have several.
    distinct = (rows.filter(F.col(id_col).isNotNull()).groupBy("fingerprint").agg(first)
                .withColumn("node", F.col("fingerprint")))
    groups = connected_components(link_fingerprints(distinct, radius), "left_node", "right_node")
    linked = distinct.join(groups, "node")
    firsts = linked.groupBy("component").agg(F.min("first").alias("group_first"))
    labelled = distinct.select("fingerprint", "first").join(
        linked.join(firsts, "component").select("fingerprint", "group_first"), "fingerprint", "left")
    labels = f"{path[:-4]}/labels"
    labelled.select("fingerprint", F.coalesce("group_first", "first").alias("first")).write.parquet(labels)
    return rows.join(spark.read.parquet(labels), "fingerprint", "left")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (long) and ``component``, the smallest id that can be
    reached through fingerprints at most ``radius`` bits apart.

    Ids are integers. Null and empty texts share fingerprint 0 and are linked like any
    other. Repeated rows are each returned; texts under one id are judged each by itself. A row without
    an id stays on its own, with a null component. Very long texts are read whole.
    """
    return _grouped(docs, shingle_words, radius, id_col, text_col).select(
        id_col, "fingerprint",
        F.when(F.col(id_col).isNotNull(), F.col("first.id")).alias("component"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         radius: int = RADIUS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id; columns unchanged.
    Rows go by id and text, so another text under a dropped document's id stays. Rows without an
    id stay."""
    rows = _grouped(docs, shingle_words, radius, id_col, text_col)
    kept = (F.col(id_col) == F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    dropped = rows.filter(~kept).select(
        F.col(id_col).alias("_dropped_id"), F.col("text_key").alias("_dropped_text")).distinct()
    return docs.join(dropped, (docs[id_col] == F.col("_dropped_id"))
                     & (text_key(text_col) == F.col("_dropped_text")), "left_anti")
