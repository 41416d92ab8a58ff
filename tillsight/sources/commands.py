"""The shop's command log: one JSON message per write, tagged by action.

Messages can be delivered twice (same ``seq``, identical rows); every reader
takes one row per ``seq``, or the latest per row that it changes. Bodies are parsed once into a VARIANT column
``payload`` that is null unless the body is a JSON object.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import json as J
from tillsight.functions.partitioning import spread

# Every action the shop's terminals send that changes data, matched exactly.
KNOWN_ACTIONS = (
    "addSales", "updateSales", "editSalesLoad", "addMember", "addExpenses", "payExpense",
    "addStock", "addFoodStock", "addBeverageStock", "addProductStocks", "addProduct",
    "addFood", "addBeverage", "addInventory", "editProduct", "editFood", "editBeverage",
)


def distinct_messages(commands: DataFrame) -> DataFrame:
    """One row per ``seq``. Redelivered copies are identical rows, so a plain
    ``distinct`` keeps one of each; it runs as a hash aggregate keyed on the
    columns, where ``dropDuplicates`` on seq alone would need a sort-based one."""
    return commands.distinct()


def messages(commands: DataFrame, actions: Iterable[str], objects_only: bool = True,
             copies: bool = False) -> DataFrame:
    """Messages with one of ``actions``, one per seq, with ``payload`` parsed.

    The action filter is applied before deduplication so it reaches the scan. With ``copies``,
    repeated messages stay, and no body is shuffled: for changes of which the latest counts.
    """
    wanted = list(actions)
    # Spark may evaluate a parse that a later filter needs before it looks at the action, so other
    # messages have no body to parse. A range of one action means the same as equality, but
    # Spark does not put its value in place of the column, which would undo that.
    is_wanted = (F.col("action").between(wanted[0], wanted[0]) if len(wanted) == 1
                 else F.col("action").isin(wanted))
    picked = commands.filter(is_wanted)
    parsed = spread(picked if copies else distinct_messages(picked), source=picked).withColumn(
        "payload", J.as_object(J.parse(F.when(is_wanted, F.col("body"))))
    )
    if objects_only:
        parsed = parsed.filter(F.col("payload").isNotNull())
    return parsed


def nested(payload, key: str):
    """The object under ``key`` (as in ``{"product": {...}}``), else null."""
    return J.as_object(J.member(payload, key))


def route_commands(commands: DataFrame) -> DataFrame:
    """Known actions with an object body: seq, ts, action and the number of
    top-level keys in the body."""
    known = messages(commands, KNOWN_ACTIONS)
    return known.select(
        "seq", "ts", "action", J.key_count(F.col("payload")).cast("int").alias("payload_keys")
    )
