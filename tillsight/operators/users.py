"""The shop's user accounts and the edits sent for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.joins import latest_by
from tillsight.operators.changes import apply_updates, unmatched_updates

# Characters that a name or email may have; spaces at the end beyond them are cut.
MAX_CHARS = 30


def _fitted(value: Column) -> tuple[Column, Column]:
    """The value as the account keeps it, and whether it is too long for that."""
    kept = F.substring(value, 1, MAX_CHARS)
    return kept, F.coalesce(F.rtrim(F.substring(value, MAX_CHARS + 1, 1 << 30)) != "", F.lit(False))


def user_edit_rows(edits: DataFrame) -> DataFrame:
    """Edits (seq, id, name, email) with ``reject_reason``, null where they can be applied."""
    name, long_name = _fitted(F.col("name"))
    email, long_email = _fitted(F.col("email"))
    reason = (F.when(F.col("id").isNull(), "missing id").when(long_name, "name too long")
              .when(long_email, "email too long"))
    return edits.select("seq", "id", name.alias("name"), email.alias("email"),
                        reason.alias("reject_reason"))


def update_users(users: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set name and email of each account to those of its latest edit, nulls included.

    An edit with a value that is too long changes nothing, so an earlier one may count. Copies of an
    edit are one. Returns the accounts with an ``edited`` flag, the rejected edits
    with a reason, and the latest edits of accounts that do not exist.
    """
    rows = user_edit_rows(edits)
    latest = latest_by(rows.filter("reject_reason IS NULL").drop("reject_reason"), ["id"], "seq")
    return (apply_updates(users, latest, "id", ["name", "email"], "edited"),
            rows.filter("reject_reason IS NOT NULL").distinct(), unmatched_updates(users, latest, "id"))
