"""Jobs that persist the next table snapshots and their side outputs.

Each ``write_*`` job reads a table folder ``root`` (optionally layered over
``base``, see ``ShopTables``) and writes a new folder ``out`` holding only the
tables it changed (``<table>.parquet``) and side outputs: quarantined input
with a reason, changes whose key matched nothing, and small reports. Unchanged
tables are not copied: ``out`` lists the folders it continues, and reading it finds them there.
A job never writes into a folder it reads, and refuses to replace a table
that already exists in ``out``.

Command-driven jobs record the command seqs they consumed in
``applied_commands.parquet``; a later run over the new folder skips those seqs,
so re-running the same log changes nothing (including sales whose transaction
id is null, which the duplicate check alone could not recognise).

Supply and beverage stock changes in one place, ``post_stock``. Whichever job comes first
posts every pending count, edit and sale of the log in the order they arrived and stores the
sales with them; the messages are recorded apart from the others, in ``posted_stock``.

Sales are never written whole: a job adds rows, or writes the months that it changes.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.basket import basket_lines
from tillsight.functions.joins import broadcast_if_small
from tillsight.operators import catalog as C
from tillsight.operators import changes as X
from tillsight.operators import ingest as I
from tillsight.operators import members as MB
from tillsight.operators import planning as PL
from tillsight.operators import replay as RP
from tillsight.operators import users as U
from tillsight.sources.tables import (
    ADDED_SALES,
    CHANGED_MONTHS,
    SALES_MONTHS,
    SOURCES,
    ShopTables,
    path_exists,
    sale_month,
    table_path,
)

APPLIED = "applied_commands"
POSTED = "posted_stock"
STOCK_CHANGES = "stock_changes"
CHANGE_COLUMNS = ("seq bigint, item string, move string, quantity bigint, before bigint, "
                  "after bigint")


def _same_folder(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return os.path.normpath(p[len("file:"):] if p.startswith("file:") else p)
    return norm(a) == norm(b)


def write_tables(out: str, tables: dict[str, DataFrame]) -> None:
    """Write each table under ``out``. An existing table there is an error:
    a job never replaces data it did not write in the same run."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(out, name))


def _tables(spark: SparkSession, root: str, out: str, base: str | None) -> ShopTables:
    for folder in (root, base):
        if folder is not None and _same_folder(folder, out):
            raise ValueError("write the next snapshot to a new folder, not one being read")
    t = ShopTables(spark, root, base)
    if not path_exists(spark, table_path(out, SOURCES)):
        listed = spark.createDataFrame(list(enumerate(t.layers)), "position int, folder string")
        listed.coalesce(1).write.parquet(table_path(out, SOURCES))
    return t


def applied_seqs(t: ShopTables, record: str = APPLIED) -> DataFrame:
    """Command seqs already applied to these tables (empty if none)."""
    return t.load_all(record, "seq bigint").select("seq").distinct()


def pending_commands(t: ShopTables, actions: tuple[str, ...], record: str = APPLIED) -> DataFrame:
    """Commands with one of ``actions`` not yet applied."""
    commands = t.commands.filter(F.col("action").isin(*actions))
    return commands.join(applied_seqs(t, record), "seq", "left_anti").select(*t.commands.columns)


def _seqs(used: DataFrame) -> DataFrame:
    return used.select("seq").distinct()


def stock_changes(t: ShopTables, new_sales: DataFrame, commands: DataFrame) -> DataFrame:
    """Every change of supply and beverage stock by pending messages, see ``replay.post_stock``."""
    stored = RP.stored_stock(t.inventory, t.beverage)
    moves = RP.stock_moves(commands, new_sales, stored, t.products, t.foods, t.beverage)
    # Where changes were posted again, those of the newest run count.
    posted = t.load_all(STOCK_CHANGES, CHANGE_COLUMNS)
    latest = posted.groupBy("seq", "item").agg(F.min_by(F.struct(
        "move", "quantity", "before", "after"), "layer").alias("change")).select(
        "seq", "item", "change.*")
    return RP.post_stock(moves, stored, latest)


def post_stock(t: ShopTables, out: str) -> dict[str, DataFrame]:
    """Apply the log's pending counts, edits and sales to stock, and store the sales.

    Writes appended_sales (with the seq of each sale's message), rejected_sales, stock_changes (every
    change with the stock before and after) and posted_stock. Returns the next inventory and
    beverage, for the job to write.
    """
    commands = pending_commands(t, RP.STOCK_ACTIONS, POSTED)
    base = t.added_sales.agg(F.max(F.col("id") - F.col("added_seq"))).first()[0]
    payloads = I.parse_sale_payloads(commands)
    added = X.with_new_ids(t.sales, I.new_sales(payloads, t.sales), top=base)
    # Written first and read back: the stock below depends on these rows.
    write_tables(out, {ADDED_SALES: added.select(*t.sales.columns, F.col("seq").alias("added_seq"))})
    sales = t.spark.read.schema("added_seq bigint, orders_json string").parquet(
        table_path(out, ADDED_SALES)).withColumnRenamed("added_seq", "seq")
    write_tables(out, {STOCK_CHANGES: stock_changes(t, sales, commands)})
    changes = t.spark.read.schema(CHANGE_COLUMNS).parquet(table_path(out, STOCK_CHANGES))
    last = changes.groupBy("item").agg(F.max_by(F.struct("after"), "seq").alias("last"))

    def current(kind: str, table: DataFrame) -> DataFrame:
        kept = F.when(F.col("last").isNull(), F.col("stocks")).otherwise(
            F.col("last.after").try_cast(table.schema["stocks"].dataType))
        return (table.withColumn("item", F.concat(F.lit(kind + ":"), "id"))
                .join(F.broadcast(last), "item", "left").withColumn("stocks", kept)
                .select(*table.columns))

    write_tables(out, {
        "rejected_sales": payloads.filter("reject_reason IS NOT NULL").select(
            "seq", "body", "reject_reason"),
        POSTED: _seqs(commands),
    })
    return {"inventory": current("inventory", t.inventory),
            "beverage": current("beverage", t.beverage)}


def write_sales_months(t: ShopTables, out: str, changed: DataFrame, months: DataFrame) -> None:
    """Write the months in ``months`` whole. ``changed`` holds all rows of these months."""
    write_tables(out, {CHANGED_MONTHS: months})
    (changed.select(*t.sales.columns).withColumn("month", sale_month(F.col("datetime")))
     .hint("rebalance", "month").write.partitionBy("month").parquet(table_path(out, SALES_MONTHS)))


def write_ingest_sales(spark: SparkSession, root: str, out: str,
                       base: str | None = None) -> None:
    """Append new sales from addSales messages and apply their side effects.

    Writes what ``post_stock`` does, inventory, beverage, appended_lines (the new baskets as typed
    lines) and members, refreshed from all sales.
    """
    t = _tables(spark, root, out, base)
    write_tables(out, post_stock(t, out))
    after = ShopTables(spark, out)
    appended = spark.read.schema(t.sales.schema).parquet(table_path(out, ADDED_SALES))
    write_tables(out, {
        "appended_lines": basket_lines(appended, "id"),
        "members": MB.refresh_members(t.members, after.sales).select(*t.members.columns),
    })


def write_post_stock_changes(spark: SparkSession, root: str, out: str,
                             base: str | None = None) -> None:
    """Apply counts, edits and sales to stock. Writes what ``post_stock`` does, inventory, beverage
    and unknown_stock_changes (counts and edits whose id matches no row)."""
    t = _tables(spark, root, out, base)
    commands = pending_commands(t, RP.STOCK_ACTIONS, POSTED)
    write_tables(out, post_stock(t, out))
    unknown = [
        X.unmatched_updates(table, rows.select("id", "seq"), "id").select(
            F.lit(kind).alias("kind"), "id", "seq")
        for kind, table, rows in (
            ("inventory", t.inventory, X.stock_count_rows(commands, "addStock")),
            ("beverage", t.beverage, X.stock_count_rows(commands, "addBeverageStock")),
            ("beverage", t.beverage, X.catalog_edit_rows(commands, "editBeverage")))]
    write_tables(out, {"unknown_stock_changes": reduce(DataFrame.unionByName, unknown)})


def write_settle_expenses(spark: SparkSession, root: str, out: str,
                          base: str | None = None) -> None:
    """Mark paid expenses settled. Writes expenses, unknown_payments,
    settlement_report (settled amount, outstanding total and count)."""
    t = _tables(spark, root, out, base)
    commands = pending_commands(t, ("payExpense",))
    nxt, unknown = X.settle_expenses(t.expenses, commands)
    write_tables(out, {
        "expenses": nxt.drop("paid"),
        "unknown_payments": unknown,
        "settlement_report": X.settlement_report(nxt),
        APPLIED: _seqs(commands),
    })


def write_amend_sales(spark: SparkSession, root: str, out: str,
                      base: str | None = None) -> None:
    """Apply updateSales and editSalesLoad edits in the order they arrived. An edit reaches no
    sale that was added after it. Writes the months that change and unknown_sale_edits."""
    t = _tables(spark, root, out, base)
    commands = pending_commands(t, ("updateSales", "editSalesLoad"))
    edits = X.sale_edits_in_order(commands, t.added_sales)
    ids = edits[0].select("id").unionByName(edits[1].select("id")).distinct()
    edited = t.sales.join(broadcast_if_small(ids), "id", "left_semi")
    months = (edited.unionByName(X.apply_in_order(edited, edits))
              .select(sale_month(F.col("datetime")).alias("month")).distinct())
    # A row for each calendar month at most; as literals they reach the scan.
    names = [r["month"] for r in months.collect()]
    touched = t.sales.filter(sale_month(F.col("datetime")).isin(*names))
    write_sales_months(t, out, X.apply_in_order(touched, edits),
                       spark.createDataFrame([(m,) for m in names], "month string"))
    write_tables(out, {
        "unknown_sale_edits": X.unmatched_updates(
            t.sales, edits[0].unionByName(edits[1]), "id"),
        APPLIED: _seqs(commands),
    })


def write_catalog_changes(spark: SparkSession, root: str, out: str,
                          base: str | None = None) -> None:
    """Apply catalog edits, food counts, product receipts and catalog additions, and post supply
    and beverage stock. Writes products, foods, beverage, inventory, unknown_catalog_edits,
    rejected_catalog_items and what ``post_stock`` does."""
    t = _tables(spark, root, out, base)
    actions = (*X.CATALOG_EDITS, "addFoodStock", "addProductStocks", *X.CATALOG_ADDS)
    commands = pending_commands(t, actions)
    edited = X.update_catalog(commands, t.products, t.foods, t.beverage)
    stock = post_stock(t, out)
    changed = X.change_catalog(commands, t.products, t.foods, stock["beverage"], stock["inventory"],
                               drink_stock=False)
    unknown = None
    for kind, (_, missing) in edited.items():
        part = missing.select(F.lit(kind).alias("kind"), "id", "seq")
        unknown = part if unknown is None else unknown.unionByName(part)
    additions = X.catalog_additions(commands)
    kept = additions.filter(F.col("reject_reason").isNull())
    names = {"product": "products", "food": "foods", "beverage": "beverage",
             "inventory": "inventory"}
    out_tables = {}
    for kind, name in names.items():
        table = changed[name]
        rows = kept.filter(F.col("kind") == kind).select(
            "seq", "product", "price", "stocks", "barista", "utensils", "available",
            "category", "brand", F.col("ts").cast("timestamp_ntz").alias("created_at"))
        fresh = X.with_new_ids(table, rows)
        fresh = fresh.select(*[
            (F.col(c) if c in fresh.columns else F.lit(None)).cast(table.schema[c].dataType).alias(c)
            for c in table.columns])
        out_tables[name] = table.unionByName(fresh)
    out_tables["unknown_catalog_edits"] = unknown
    out_tables["rejected_catalog_items"] = additions.filter(
        F.col("reject_reason").isNotNull()).select("seq", "kind", "reject_reason")
    out_tables[APPLIED] = _seqs(commands)
    write_tables(out, out_tables)


def write_member_changes(spark: SparkSession, root: str, out: str,
                         base: str | None = None) -> None:
    """Append valid new members and new expenses from the log. Writes members,
    rejected_members and expenses."""
    t = _tables(spark, root, out, base)
    commands = pending_commands(t, ("addMember", "addExpenses"))
    candidates = X.member_additions(commands)
    fresh = X.new_members(candidates.filter(F.col("reject_reason").isNull()), t.members)
    members = t.members.unionByName(X.with_new_ids(t.members, fresh).select(*t.members.columns))
    added = X.expense_additions(commands).select(
        "seq", "expense", "month", "date", "amount", "mode_of_payment", "credit", "paid_by",
        F.lit(None).cast("string").alias("settled_by"),
        F.lit(None).cast("string").alias("image_path"),
        F.lit(None).cast("timestamp").alias("date_settled"))
    expenses = t.expenses.unionByName(
        X.with_new_ids(t.expenses, added).select(*t.expenses.columns))
    write_tables(out, {
        "members": members,
        "rejected_members": candidates.filter(F.col("reject_reason").isNotNull())
        .select("seq", "name", "reject_reason"),
        "expenses": expenses,
        APPLIED: _seqs(commands),
    })


def write_import_balances(spark: SparkSession, root: str, out: str,
                          base: str | None = None) -> None:
    """Apply sheet balances. Writes members and rejected_sheet_rows."""
    t = _tables(spark, root, out, base)
    members, quarantined = MB.import_balances(t.members, t.sheet_rows)
    write_tables(out, {
        "members": members.select(*t.members.columns),
        "rejected_sheet_rows": quarantined.select("file", "row_no", "name", "balance",
                                                  "reject_reason"),
    })


def write_merge_members(spark: SparkSession, root: str, out: str,
                        base: str | None = None) -> None:
    """Merge repeated member names into the lowest id. Sales are linked to members by name, so
    none of them changes. Writes members and rejected_merge_pairs."""
    t = _tables(spark, root, out, base)
    members, _, rejected = MB.merge_members(t.members, t.sales)
    write_tables(out, {
        "members": members.select(*t.members.columns),
        "rejected_merge_pairs": rejected,
    })


def write_refresh_members(spark: SparkSession, root: str, out: str,
                          base: str | None = None) -> None:
    """Recompute member lifetime totals from all sales. Writes members."""
    t = _tables(spark, root, out, base)
    write_tables(out, {
        "members": MB.refresh_members(t.members, t.sales).select(*t.members.columns),
    })


def write_delete_members(spark: SparkSession, root: str, out: str, ids: list[int],
                         base: str | None = None) -> None:
    """Delete members by id; sales are untouched. Writes members."""
    t = _tables(spark, root, out, base)
    wanted = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    write_tables(out, {"members": MB.delete_by_ids(t.members, wanted)})


def write_depletions(spark: SparkSession, root: str, out: str, batch: str,
                     base: str | None = None) -> None:
    """Lower supply and beverage stock for a batch of sales that did not come through the command
    log (a folder holding a ``shop_sales`` table). Writes inventory and beverage."""
    t = _tables(spark, root, out, base)
    sales = ShopTables(spark, batch).sales
    baskets = C.flagged_baskets(sales, t.products, t.foods, t.beverage)
    write_tables(out, {
        "inventory": C.deplete_supplies(t.inventory, C.sale_consumption(baskets))
        .select(*t.inventory.columns),
        "beverage": C.deplete_beverages(t.beverage, C.beverages_sold(baskets)).select(*t.beverage.columns),
    })


def write_update_users(spark: SparkSession, root: str, out: str, base: str | None = None) -> None:
    """Apply user edits. Writes users, rejected_user_edits and unknown_user_edits."""
    t = _tables(spark, root, out, base)
    users, rejected, unknown = U.update_users(t.load("users"), t.load("user_edits"))
    write_tables(out, {"users": users.drop("edited"), "rejected_user_edits": rejected,
                       "unknown_user_edits": unknown})


def write_demand_forecast(spark: SparkSession, root: str, out: str,
                          base: str | None = None) -> None:
    """Forecast the four weeks after the latest sale. Writes demand_forecast."""
    t = _tables(spark, root, out, base)
    write_tables(out, {"demand_forecast": PL.next_weeks(t.sales)})
