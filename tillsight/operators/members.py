"""Member operators: lifetime totals, merges, balance imports, listings.

Sales link to members by exact name. Sales are always reduced to one row per
customer name first (a partial aggregate that absorbs hot names such as the
walk-in label) and only then joined to members, so the join is between two
tables of at most one row per name and per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import money as M
from tillsight.functions.basket import basket_quantity
from tillsight.functions.joins import broadcast_if_small
from tillsight.functions.ordering import page, with_position
from tillsight.operators.sales import customer_totals
from tillsight.sources.tables import conform_table

MEMBER_COLUMNS = ["id", "name", "date_joined", "total_load", "coffee", "total_spent",
                  "last_spent", "current_load"]
TOTAL_COLUMNS = ["total_load", "coffee", "total_spent", "last_spent"]


def recomputed_totals(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Members left-joined to their recomputed totals (``new_*``) and a
    ``refreshed`` flag telling whether any sale matched the name exactly."""
    totals = customer_totals(sales.filter(F.col("customer").isNotNull())).select(
        F.col("customer").alias("_name"),
        *[F.col(c).alias(f"new_{c}") for c in TOTAL_COLUMNS],
        F.lit(True).alias("refreshed"),
    )
    joined = members.join(totals, members["name"] == totals["_name"], "left").drop("_name")
    return joined.withColumn("refreshed", F.coalesce(F.col("refreshed"), F.lit(False)))


def refresh_members(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Members with totals recomputed from their sales; members without sales
    keep their stored values."""
    joined = recomputed_totals(members, sales)
    chosen = [
        F.when(F.col("refreshed"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c)
        for c in TOTAL_COLUMNS
    ]
    return joined.select("id", "name", *chosen, "current_load", "date_joined", "refreshed")


def member_totals_drift(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Members whose stored totals differ from the recomputed ones."""
    joined = recomputed_totals(members, sales).filter("refreshed")
    differs = None
    for c in TOTAL_COLUMNS:
        d = ~F.col(c).eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    return joined.filter(differs).select(
        "id", "name",
        F.col("total_spent").alias("stored_total_spent"),
        F.col("new_total_spent"),
        F.col("last_spent").alias("stored_last_spent"),
        F.col("new_last_spent"),
    )


def duplicate_members(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("name")
        .agg(F.count(F.lit(1)).alias("members"))
        .filter(F.col("members") >= 2)
    )


def default_merge_pairs(members: DataFrame) -> DataFrame:
    """For each exact name held by several members: keep the lowest id and drop
    each other id."""
    keep = members.groupBy("name").agg(F.min("id").alias("keep_id"))
    return (
        members.join(keep, "name")
        .filter(F.col("id") != F.col("keep_id"))
        .select("keep_id", F.col("id").alias("drop_id"))
    )


def chained_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose kept id is itself dropped by another pair (rejected)."""
    dropped = pairs.select(F.col("drop_id").alias("keep_id")).distinct()
    return pairs.join(dropped, "keep_id", "left_semi")


def merge_members(members: DataFrame, sales: DataFrame,
                  pairs: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge dropped members into kept ones.

    Returns ``(members_after, sales_after, rejected_pairs)``. A dropped member's
    sales (customer equal to its name) move to the kept member's name; dropped
    members are deleted; balances and totals are not combined. ``members_after``
    carries ``dropped_count``, the number of ids merged into each member.
    """
    if pairs is None:
        pairs = default_merge_pairs(members)
    rejected = chained_pairs(pairs)
    valid = pairs.join(rejected.select("keep_id", "drop_id"), ["keep_id", "drop_id"], "left_anti")
    names = members.select("id", "name")
    renames = (
        valid.join(names.withColumnRenamed("id", "drop_id").withColumnRenamed("name", "old_name"),
                   "drop_id")
        .join(names.withColumnRenamed("id", "keep_id").withColumnRenamed("name", "new_name"),
              "keep_id")
        # One target per old name: the lowest kept id wins if a name is dropped twice.
        .groupBy("old_name").agg(F.min_by("new_name", "keep_id").alias("new_name"))
    )
    sales_after = (
        sales.join(broadcast_if_small(renames),
                   sales["customer"] == renames["old_name"], "left")
        .withColumn("customer", F.coalesce(F.col("new_name"), F.col("customer")))
        .drop("old_name", "new_name")
        .select(*sales.columns)
    )
    dropped_counts = valid.groupBy("keep_id").agg(F.count(F.lit(1)).cast("int").alias("dropped_count"))
    members_after = (
        members.join(valid.select(F.col("drop_id").alias("id")), "id", "left_anti")
        .join(dropped_counts.withColumnRenamed("keep_id", "id"), "id", "left")
        .withColumn("dropped_count", F.coalesce(F.col("dropped_count"), F.lit(0)))
    )
    return members_after, sales_after, rejected


# ------------------------------------------------------------- balance import

BALANCE_KEEP = r"[^0-9.\-]"
BALANCE_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)"


def clean_balances(sheet_rows: DataFrame) -> DataFrame:
    """Parse sheet rows into ``(file, row_no, name, key, balance_value, reject_reason)``.

    A usable row has a non-blank name and a balance that gives a number: a
    numeric cell holding 0 is skipped; otherwise everything but digits, '.' and
    '-' is dropped and the leading number is read. The key is the lower-cased,
    untrimmed name.
    """
    stripped = F.regexp_replace(F.coalesce(F.col("balance"), F.lit("")), BALANCE_KEEP, "")
    leading = F.regexp_extract(stripped, BALANCE_NUMBER, 0)
    value = F.when(leading != "", leading).try_cast("decimal(38,10)")
    numeric_zero = F.col("balance_is_number").eqNullSafe(True) & (
        F.col("balance").try_cast("decimal(38,10)") == 0
    )
    reason = (
        F.when(F.col("name").isNull() | (F.trim(F.col("name")) == ""), F.lit("blank name"))
        .when(numeric_zero, F.lit("numeric zero balance"))
        .when(value.isNull(), F.lit("balance is not a number"))
    )
    return sheet_rows.select(
        "file", "row_no", "name",
        F.lower(F.col("name")).alias("key"),
        "balance",
        M.cents(value, M.TOTALS).alias("balance_value"),
        reason.alias("reject_reason"),
    )


def latest_balances(cleaned: DataFrame) -> DataFrame:
    """Per lower-cased name, the usable row with the greatest (file, row_no)."""
    usable = cleaned.filter(F.col("reject_reason").isNull())
    order = F.struct(F.col("file"), F.col("row_no"))
    return usable.groupBy("key").agg(F.max_by(F.col("balance_value"), order).alias("balance_value"))


def balance_history(members: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Every usable sheet balance with the members it applies to (lower-cased
    name match): member id, name, file, row_no, balance. Ordering by (file,
    row_no) gives each member's history; the last row is the balance an import
    applies. No window is needed, so no member's history lands in one task."""
    usable = clean_balances(sheet_rows).filter(F.col("reject_reason").isNull()).select(
        "key", "file", "row_no", F.col("balance_value").alias("balance"))
    keyed = members.select("id", "name", F.lower(F.col("name")).alias("key"))
    return keyed.join(usable, "key").select(F.col("id").alias("member_id"), "name", "file",
                                            "row_no", "balance")


def apply_balances(members: DataFrame, balances: DataFrame) -> DataFrame:
    """Overwrite current_load for every member whose lower-cased name has a
    balance; ``updated`` tells whether one applied."""
    b = balances.select(F.col("key").alias("_key"), "balance_value", F.lit(True).alias("updated"))
    joined = members.join(broadcast_if_small(b),
                          F.lower(members["name"]) == b["_key"], "left")
    return joined.select(
        *[c for c in members.columns if c != "current_load"],
        F.when(F.col("updated").isNotNull(), F.col("balance_value"))
        .otherwise(F.col("current_load")).cast(M.TOTALS).alias("current_load"),
        F.coalesce(F.col("updated"), F.lit(False)).alias("updated"),
    )


def import_balances(members: DataFrame, sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(members_after, quarantined_rows)``."""
    cleaned = clean_balances(sheet_rows)
    quarantined = cleaned.filter(F.col("reject_reason").isNotNull())
    return apply_balances(members, latest_balances(cleaned)), quarantined


# ------------------------------------------------------------------- listings

def members_page(members: DataFrame, page_no: int = 1, limit: int = 10) -> DataFrame:
    rows = members.select("id", "name", "current_load", "total_spent")
    return page(rows, [F.col("id").desc()], page_no, limit).select(
        "position", "id", "name", "current_load", "total_spent"
    )


def member_leaderboard(members: DataFrame) -> DataFrame:
    rows = members.select("id", "name", "total_load", "coffee", "total_spent", "last_spent")
    listed = with_position(rows, [F.col("total_spent").desc_nulls_first(), F.col("id").asc()])
    return listed.select("position", "id", "name", "total_load", "coffee", "total_spent",
                         "last_spent")


def member_history(members: DataFrame, sales: DataFrame, member_id: int, page_no: int = 1,
                   limit: int = 10) -> DataFrame:
    """A page of one member's purchases, newest first, with basket quantities."""
    name = members.filter(F.col("id") == F.lit(member_id)).select(F.col("name").alias("_name"))
    # At most one row (ids are unique), so the broadcast is bounded.
    theirs = sales.join(F.broadcast(name), sales["customer"] == F.col("_name"), "left_semi")
    rows = theirs.select(
        "id", "datetime", "total", "subtotal", "computer", "orders_json",
        basket_quantity(F.col("orders_json")).alias("basket_qty"),
    )
    order = [F.col("datetime").desc_nulls_last(), F.col("id").desc()]
    return page(rows, order, page_no, limit).select(
        "position", "id", "datetime", "total", "subtotal", "computer", "orders_json", "basket_qty"
    )


def conform_members(df: DataFrame) -> DataFrame:
    """Bring an older members table to the current schema: absent amounts become
    0 and absent times null; present columns are kept as they are."""
    return conform_table(df, "members")


def delete_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is not in ``ids`` (a one-column ``id`` table)."""
    return df.join(broadcast_if_small(ids.select("id").distinct()), "id", "left_anti")


def lookup_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is in ``ids``, each once."""
    return df.join(broadcast_if_small(ids.select("id").distinct()), "id", "left_semi")


def customer_name_variants(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales customer spellings that match no member exactly but match one once
    lower-cased and trimmed: the sales a member refresh by exact name misses.

    One row per such spelling: customer, the member id and name it matches
    (the lowest id among members sharing the normalised name), its number of
    sales and their income. Sales are reduced to one row per spelling first,
    so a hot walk-in label costs one row.
    """
    per_name = sales.filter(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("sales"), M.total_or_zero(F.col("total")).alias("income"))
    exact = per_name.join(members.select(F.col("name").alias("customer")), "customer",
                          "left_anti")
    by_key = members.groupBy(F.lower(F.trim(F.col("name"))).alias("_key")).agg(
        F.min_by(F.struct(F.col("id"), F.col("name")), F.col("id")).alias("_m"))
    matched = exact.join(by_key, F.lower(F.trim(F.col("customer"))) == F.col("_key"))
    return matched.select("customer", F.col("_m.id").alias("member_id"),
                          F.col("_m.name").alias("member_name"), "sales", "income")
