"""Repair conversations whose turns are missing, empty, repeated, cut off or out of role.

Every turn gets its first fault, and ``turn_grammar`` finds the cheapest edits that leave a
well-formed chat. A conversation's turns are solved in blocks of ``BLOCK`` turns, so that even one
that holds much of the table is spread over tasks; only one small matrix for each block meets in
one place. The texts take no part in this. They are shuffled once, to apply the edits, and pass
through as a stream.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.turn_grammar import EMPTY, KEPT, NEXT, ROLES, Grammar, cheapest_path
from tillsight.session import new_state_dir

BLOCK = 512
# Turn symbols that a grammar takes at once.
BATCH_SYMBOLS = 1_000_000

# Turns follow by number, unnumbered ones first. Turns with one number follow by role and text.
ORDER = ("turn", "role", "head", "digest")

VISIBLE = r"[^\x20\x09-\x0D]"
# The last visible character does not end a sentence.
CUT_OFF = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

# The edits of one turn: what to insert before it, and at the end also after it.
TURN_EDITS = re.compile(r"I*[KRD](?:I+\Z)?")

SOLVED = "costs array<int>, ranks array<int>, audits array<string>"
CHOSEN = "cost long, path array<int>, tail string"


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns with short keys that fix their order and tell different texts apart."""
    text = F.coalesce("text", F.lit(""))
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", "role", "text", F.substring(text, 1, 16).alias("head"),
        F.unhex(F.md5(text)).alias("digest"))




def turn_faults(turns: DataFrame) -> DataFrame:
    """Each turn's ``position`` in its conversation (from 0), ``initial`` (of its role) and first
    ``fault``: ``blank`` (nothing visible), ``duplicate`` (role and text were there before),
    ``truncated`` (ends in the middle of a sentence) or null. Texts are left out."""
    small = _keyed(turns).select(
        "conv_id", "turn", "role", "head", "digest",
        (~F.coalesce(F.col("text"), F.lit("")).rlike(VISIBLE)).alias("blank"),
        F.col("text").rlike(CUT_OFF).alias("cut"))
    order = Window.partitionBy("conv_id").orderBy(*ORDER)
    same = Window.partitionBy("conv_id", "role", "head", "digest").orderBy("position")
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    return (small.withColumn("position", F.row_number().over(order) - 1)
            .withColumn("copy", F.row_number().over(same))
            .select("conv_id", "turn", "position", initial.alias("initial"),
                    F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate")
                    .when(F.col("cut"), "truncated").alias("fault")))


def _solve(symbols: pd.Series) -> pd.DataFrame:
    """Matrices and edits of blocks of turns; equal blocks and shared parts are solved once."""
    distinct, which = np.unique(symbols.to_numpy(dtype=object), return_inverse=True)
    solved, batch, size = [], [], 0
    for n, text in enumerate(distinct):
        batch.append(text)
        size += len(text)
        if size < BATCH_SYMBOLS and n + 1 < len(distinct):
            continue
        grammar = Grammar()
        for rule in grammar.compress(batch):
            solved.append((
                np.minimum(grammar.cost[rule], 1 << 30).reshape(-1).astype(np.int32),
                grammar.rank[rule].reshape(-1).astype(np.int32),
                [grammar.audit(int(rule), i, j) if grammar.cost[rule, i, j] < 1 << 30 else None
                 for i in range(4) for j in range(4)]))
        batch, size = [], 0
    return pd.DataFrame([solved[n] for n in which], columns=["costs", "ranks", "audits"])


def _choose(costs: pd.Series, ranks: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_path(np.asarray(c, dtype=np.int64), np.asarray(r))
                         for c, r in zip(costs, ranks)], columns=["cost", "path", "tail"])


def plan_repairs(faults: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits for turns as ``turn_faults`` returns them.

    Returns a report with one row per conversation, and the edits of each block
    (``conv_id``, ``block``, ``audit``).
    """
    folder = new_state_dir(faults.sparkSession, "turn-repair")
    spark = faults.sparkSession
    order = Window.partitionBy("conv_id").orderBy("position")
    letter = F.when(F.col("initial").isin(*KEPT), F.col("initial")).otherwise("x")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "d")
              .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    pair = F.concat(F.lag("initial").over(order), "initial")
    marked = faults.select(
        "conv_id", "turn", "position", "fault", symbol.alias("symbol"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
        .alias("new_turn"))
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    blocks = (marked.groupBy("conv_id", F.floor(F.col("position") / block).alias("block"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(
                  F.struct("position", "symbol"))), lambda s: s["symbol"]), "").alias("symbols"),
                  *counts, F.count_if("illegal").alias("illegal"),
                  F.count_if("new_turn").alias("turns"),
                  F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn")))
    blocks.withColumn("solved", F.pandas_udf(_solve, SOLVED)("symbols")).select("*", "solved.*").drop(
        "solved", "symbols").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    matrices = F.array_sort(F.collect_list(F.struct("block", "costs", "ranks")))
    gaps = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns")
    chosen = (blocks.groupBy("conv_id").agg(
        matrices.alias("matrices"), F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
        .withColumn("chosen", F.pandas_udf(_choose, CHOSEN)(
            F.flatten("matrices.costs"), F.flatten("matrices.ranks")))
        .drop("matrices").select("*", "chosen.*").drop("chosen"))
    chosen.write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")

    steps = chosen.select("conv_id", "tail", F.size("path").alias("n"), F.posexplode("path").alias(
        "block", "step"))
    ending = F.when(F.col("block") == F.col("n") - 1, F.col("tail")).otherwise("")
    (steps.join(blocks.select("conv_id", "block", "audits"), ["conv_id", "block"])
     .select("conv_id", "block",
             F.concat(F.get("audits", F.col("step")), ending).alias("audit"))
     .write.parquet(f"{folder}/edits"))
    edits = spark.read.parquet(f"{folder}/edits")
    audits = edits.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("block", "audit"))), lambda s: s["audit"]), "").alias("audit"))
    return chosen.drop("path", "tail").join(audits, "conv_id"), edits


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``role``, ``text``. A conversation's rows lie together
    and in order. Its edits travel ahead of its turns, which pass through one at a time."""
    nothing = F.lit(None)
    ahead = edits.select(
        "conv_id", F.lit(False).alias("is_turn"), "block", nothing.cast("long").alias("turn"),
        nothing.cast("string").alias("role"), F.lit("").alias("head"),
        F.lit(b"").alias("digest"), F.col("audit").alias("text"))
    rows = _keyed(turns).select(
        "conv_id", F.lit(True).alias("is_turn"), nothing.cast("long").alias("block"),
        F.col("turn").cast("long").alias("turn"), "role", "head", "digest", "text")
    ordered = (ahead.unionByName(rows).repartition("conv_id")
               .sortWithinPartitions("conv_id", "is_turn", "block", *ORDER)
               .select("conv_id", "is_turn", "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, steps, state = [], iter(()), EMPTY
        for batch in batches:
            ids, texts = batch.column("conv_id"), batch.column("text")
            given = batch.column("role").to_pylist()
            place, source, roles = [], [], []
            for n, is_turn in enumerate(batch.column("is_turn").to_pylist()):
                if not is_turn:
                    blocks.append(texts[n].as_py())
                    continue
                if blocks:
                    steps, blocks, state = TURN_EDITS.finditer("".join(blocks)), [], EMPTY
                for letter in next(steps).group():
                    if letter == "D":
                        continue
                    state = KEPT[given[n][0]][state] if letter == "K" else NEXT[state]
                    place.append(n)
                    source.append(None if letter == "I" else n)
                    roles.append(given[n] if letter == "K" else ROLES[state])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(place, pa.int64())), pa.array(roles, pa.string()),
                 texts.take(pa.array(source, pa.int64())).fill_null("")],
                ["conv_id", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(repair, f"conv_id {kind}, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation and apply it.

    ``turns`` holds ``conv_id``, ``turn`` (a number), ``role`` and ``text``; other columns are
    ignored. Returns two tables:

    * a report, one row per conversation: ``gaps`` (numbers missing between the first and the last
      turn), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles
      can't follow one another), ``cost`` and ``audit`` (the edits as letters);
    * the repaired turns, see ``apply_edits``.

    A null text is blank, a null role fits nowhere. Of repeated rows the first stays. Very long texts are
    read whole. Rows without a conversation id are left out, and no rows give two empty tables.
    """
    report, edits = plan_repairs(turn_faults(turns))
    return report, apply_edits(turns, edits)
