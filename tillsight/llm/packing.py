"""Pack tokenised documents into fixed-length training sequences.

Each document becomes token ids with an end id. Documents longer than a sequence are
first cut into full windows. The remainders are packed best-fit decreasing: the
longest piece goes first, into the open sequence with the least room that still
holds it, which a segment tree over the remaining capacities finds. Sequences that
stay emptier than allowed are taken apart, and their pieces are laid end to end and
cut at the sequence length.

Every task packs the documents it reads, a bounded number at a time, so no text or
token is shuffled and memory does not grow with the table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

SEQUENCE_TOKENS = 1024
END_ID = 0
# Pieces packed together: at most 64 MB of ids with sequences of 1,024.
BATCH_PIECES = 16384
# Sequences with a larger share of padding are taken apart.
MAX_PADDING = 1 / 64
# How byte-level BPE vocabularies split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class CapacityTree:
    """Open sequences by remaining capacity; finds the tightest that fits."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, capacity: int, sequence: int) -> None:
        self.sequences[capacity].append(sequence)
        node = self.leaves + capacity
        while node:
            self.open[node] += 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (capacity, sequence) of least capacity >= ``size``."""
        node = self.leaves + size
        if not self.open[node]:
            # Up to the first right-hand sibling with an open sequence, then down its left edge.
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.sequences[capacity].pop()
        while node:
            self.open[node] -= 1
            node >>= 1
        return capacity, sequence


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` in each sequence, packed best-fit decreasing."""
    tree, out = CapacityTree(capacity), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, sequence = tree.take(sizes[i]) or (capacity, len(out))
        if sequence == len(out):
            out.append([])
        out[sequence].append(i)
        if room > sizes[i]:
            tree.put(room - sizes[i], sequence)
    return out


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in a ``tokenizers`` file.

    The file writes each byte as a printable character: bytes that print stand for
    themselves, and the others take the characters from U+0100 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in model.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in token): i
            for token, i in model["model"]["vocab"].items() if token not in special}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   batch_pieces: int = BATCH_PIECES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The pieces of every document and their places in training sequences.

    Returns one row per piece: the document's id, ``start`` (ids of the document before the
    piece), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of the document
    with its end id), ``sequence_id`` and ``offset`` (ids before it in the sequence).
    A null or empty text is its end id alone. Repeated rows are packed each. The driver reads the
    tokenizer file and sends the vocabulary to the executors. Sequence ids hold the
    number of the task, so write the result before using it more than once.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(load_ranks(tokenizer or default_tokenizer()))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encode = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks.value,
                                   special_tokens={}).encode_ordinary
        next_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        rest: list[tuple] = []

        def put(pieces: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, ids.tobytes(), total, next_id, offset))
                offset += len(ids)
            next_id += 1

        def pack_rest() -> None:
            loose: list[tuple] = []
            for members in best_fit([len(p[2]) for p in rest], sequence_tokens):
                pieces = [rest[i] for i in members]
                used = sum(len(p[2]) for p in pieces)
                if sequence_tokens - used <= MAX_PADDING * sequence_tokens:
                    put(pieces)
                else:
                    loose += pieces
            line: list[tuple] = []
            room = sequence_tokens
            for doc, start, ids, total in loose:
                while len(ids) >= room:
                    put([*line, (doc, start, ids[:room], total)])
                    start, ids, line, room = start + room, ids[room:], [], sequence_tokens
                if len(ids):
                    line.append((doc, start, ids, total))
                    room -= len(ids)
            if line:
                put(line)
            rest.clear()

        def ready() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("doc", batch.schema.field(0).type), ("start", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                doc, total = doc.as_py(), len(ids)
                full = total - total % sequence_tokens
                for start in range(0, full, sequence_tokens):
                    put([(doc, start, ids[start:start + sequence_tokens], total)])
                if full < total:
                    rest.append((doc, full, ids[full:], total))
                if len(rest) >= batch_pieces:
                    pack_rest()
                if len(rows) >= 4096:
                    yield ready()
        if schema:
            pack_rest()
            yield ready()

    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(pack, f"doc {id_type}, start long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long")
            .withColumnRenamed("doc", id_col))
