"""The trie of conversation openings: which chats begin alike, and what that saves.

A node stands for one sequence of first turns. Its key is a digest chained from turn to turn, so
conversations that begin alike meet under one key without comparing texts.

Totals over subtrees are passed upwards by time-forward processing. The conversations are dealt over
shards; a shard sorts its nodes by reverse level, deepest first, and sends every node's totals to
its parent through a priority queue that spills to disk. As levels only fall, a node's messages
have all arrived when its turn comes, and neither tree nor recursion is held in memory. A node
that several shards share counts its own share in one of them only, that of its smallest member,
so the last step, across shards, is a sum. A very common opening thus costs each shard one row.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import new_state_dir

# Messages that a shard's queue holds in memory.
QUEUE_ITEMS = 200_000
ROOT = b""


class SpillingQueue:
    """A priority queue that moves its items to sorted runs on disk when it grows too long."""

    def __init__(self, limit: int = QUEUE_ITEMS) -> None:
        self.limit = limit
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        for item in sorted(self.heap):
            pickle.dump(item, run)
        run.seek(0)
        self.heap = []
        self._advance(run)

    def _advance(self, run) -> None:
        """Queue a run by its next item; an empty one is closed, which deletes it."""
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def pop_up_to(self, bound: tuple) -> Iterator[tuple]:
        """Take out all items that are not above ``bound``, the smallest first."""
        while True:
            in_memory = self.heap and (not self.runs or self.heap[0] <= self.runs[0][0])
            if in_memory and self.heap[0] <= bound:
                yield heapq.heappop(self.heap)
            elif not in_memory and self.runs and self.runs[0][0] <= bound:
                item, _, run = heapq.heappop(self.runs)
                self._advance(run)
                yield item
            else:
                return


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's nodes: conv_id, depth, key, parent, chars (of the last text) and
    whether the conversation ends there."""
    given = turns.filter("conv_id IS NOT NULL")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    everyone = given.select("conv_id") if conversations is None else \
        conversations.select("conv_id").filter("conv_id IS NOT NULL").unionByName(
            given.select("conv_id"))
    nothing = F.lit(None)
    # One row for the root goes ahead of each conversation's turns.
    rows = (given.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("long"),
                         role.alias("role"), text.alias("text"))
            .unionByName(everyone.distinct().select(
                "conv_id", F.lit(False).alias("is_turn"), nothing.cast("long").alias("turn"),
                F.lit("").alias("role"), F.lit("").alias("text"))))
    order = Window.partitionBy("conv_id").orderBy("is_turn", "turn", "role", "text")
    # The role's length comes first, so that no role and text run into each other.
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    rows = (rows.withColumn("depth", F.row_number().over(order) - 1)
            .select("conv_id", "depth", digest.alias("digest"),
                    F.char_length("text").cast("long").alias("chars"))
            .sortWithinPartitions("conv_id", "depth"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = ROOT
        for batch in batches:
            keys, parents = [], []
            for depth, digest in zip(batch.column("depth").to_pylist(),
                                     batch.column("digest").to_pylist()):
                parents.append(key if depth else None)
                key = hashlib.blake2b(key + digest, digest_size=16).digest() if depth else ROOT
                keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("depth"), pa.array(keys, pa.binary()),
                 pa.array(parents, pa.binary()), batch.column("chars")],
                ["conv_id", "depth", "key", "parent", "chars"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        chain, f"conv_id {kind}, depth int, key binary, parent binary, chars long")


def _subtree_totals(rows: DataFrame, queue_items: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree.

    ``rows`` holds conv_id, depth, key, parent and a node's own figures at its smallest member.
    """
    shards = rows.repartition("conv_id").sortWithinPartitions(F.desc("depth"), "key").select(
        "depth", "key", "parent", "leaves", "saved")

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, node = SpillingQueue(queue_items), None

        def finish() -> tuple:
            depth, key, parent, leaves, saved = node
            for _, _, more_leaves, more_saved in queue.pop_up_to((-depth, key, float("inf"))):
                leaves, saved = leaves + more_leaves, saved + more_saved
            if parent is not None:
                queue.push((1 - depth, parent, leaves, saved))
            return key, leaves, saved

        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if node is not None and node[1] == row[1]:
                    node = (*node[:3], node[3] + row[3], node[4] + row[4])
                    continue
                if node is not None:
                    done.append(finish())
                node = row
            yield table(done)
        if node is not None:
            yield table([finish()])

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row[n] for row in done], kind)
             for n, kind in enumerate((pa.binary(), pa.int64(), pa.int64()))],
            ["key", "n_leaves", "saved_chars"])

    return (shards.mapInArrow(forward, "key binary, n_leaves long, saved_chars long")
            .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"),
                                F.sum("saved_chars").alias("saved_chars")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                queue_items: int = QUEUE_ITEMS) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversation openings.

    ``turns`` holds ``conv_id``, ``turn`` (a number), ``role`` and ``text``; other columns are ignored.
    ``conversations`` may add ids of conversations without turns. Returns two tables:

    * the nodes: ``key``, ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null at the
      root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
      subtree, itself included) and ``saved_chars`` (characters of the subtree that sharing saves);
    * the ends: each conversation's ``conv_id`` and the ``key`` of its last node.

    Turns follow by number, unnumbered ones first, then by role and text. A null role or text
    is an empty one. Repeated rows are turns of their own. Very long texts are read whole. Rows
    without a conversation id are left out; without any conversation both tables are empty.
    """
    spark = turns.sparkSession
    folder = new_state_dir(spark, "prefix-trie")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    paths = stored(_paths(turns, conversations), "paths")
    nodes = stored(paths.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("chars").alias("chars"),
        F.count(F.lit(1)).alias("n_convs")), "nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "counted")

    # A conversation and a depth name one node, so no key of this join repeats.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    totals = _subtree_totals(
        paths.select("conv_id", "depth", "key", "parent").join(own, ["conv_id", "depth"], "left")
        .fillna(0, ["leaves", "saved"]), queue_items)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(totals, "key").join(parents, "parent", "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_chars"))
    ends = paths.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    return found, ends
