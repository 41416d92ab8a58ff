"""Member, catalog, stock, access and ingestion jobs over a folder of shop tables.

Jobs named after a table change return the rows the change reports (for
example each member with its new totals and a ``refreshed`` flag). The
``write_*`` jobs in ``tillsight.plans.snapshots`` persist the full next
snapshots and side outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import money as M
from tillsight.operators import access as A
from tillsight.operators import catalog as C
from tillsight.operators import changes as X
from tillsight.operators import customers as CU
from tillsight.operators import ingest as I
from tillsight.operators import ledger as L
from tillsight.operators import members as MB
from tillsight.operators import planning as PL
from tillsight.operators import replay as RP
from tillsight.operators import users as U
from tillsight.plans import snapshots
from tillsight.plans.params import member_with_sales, resolve_day
from tillsight.sources.commands import route_commands as _route
from tillsight.sources.tables import ShopTables


def _ids(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "id bigint")


# -------------------------------------------------------------------- members

def refresh_members(spark: SparkSession, root: str) -> DataFrame:
    """Members with lifetime totals recomputed from sales of exactly their name."""
    t = ShopTables(spark, root)
    return MB.refresh_members(t.members, t.sales).select(
        "id", "name", "total_load", "coffee", "total_spent", "last_spent", "refreshed"
    )


def member_totals_drift(spark: SparkSession, root: str) -> DataFrame:
    """Members whose stored lifetime totals differ from recomputed ones."""
    t = ShopTables(spark, root)
    return MB.member_totals_drift(t.members, t.sales)


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Exact member names held by two or more members."""
    return MB.duplicate_members(ShopTables(spark, root).members)


def customer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Sales customer spellings that reach a member only after ignoring case and
    surrounding spaces."""
    t = ShopTables(spark, root)
    return MB.customer_name_variants(t.members, t.sales)


def merge_members(spark: SparkSession, root: str) -> DataFrame:
    """Members left after merging each repeated name into its lowest id."""
    t = ShopTables(spark, root)
    members_after, _, _ = MB.merge_members(t.members, t.sales)
    return members_after.select("id", "name", "current_load", "dropped_count")


def import_balances(spark: SparkSession, root: str) -> DataFrame:
    """Members after applying the latest usable sheet balance per lower-cased name."""
    t = ShopTables(spark, root)
    members_after, _ = MB.import_balances(t.members, t.sheet_rows)
    return members_after.select("id", "name", "current_load", "updated")


def member_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Every usable uploaded balance per matching member, by file and row."""
    t = ShopTables(spark, root)
    return MB.balance_history(t.members, t.sheet_rows)


def members_page(spark: SparkSession, root: str, page: int = 1, limit: int = 10) -> DataFrame:
    """One page of members, newest id first."""
    return MB.members_page(ShopTables(spark, root).members, page, limit)


def member_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """All members by stored lifetime spend, unknown spend first."""
    return MB.member_leaderboard(ShopTables(spark, root).members)


def member_history(spark: SparkSession, root: str, member_id: int | None = None, page: int = 1,
                   limit: int = 10) -> DataFrame:
    """A page of one member's purchases with basket quantities (default: the lowest id with sales)."""
    t = ShopTables(spark, root)
    who = member_id if member_id is not None else member_with_sales(t.members, t.sales)
    return MB.member_history(t.members, t.sales, -1 if who is None else who, page, limit)


# Ids asked for by the lookup and delete jobs when none are given: a repeated
# id and one that does not exist, alongside ordinary ones.
DEFAULT_IDS = (1, 2, 3, 3, 10, 25, 999_999_999)


def lookup_by_id(spark: SparkSession, root: str, ids: Sequence[int] = DEFAULT_IDS) -> DataFrame:
    """Products and members with the given ids."""
    t = ShopTables(spark, root)
    wanted = _ids(spark, ids)
    products = MB.lookup_by_ids(t.products, wanted).select(
        F.lit("product").alias("kind"), "id", F.col("product").alias("name")
    )
    members = MB.lookup_by_ids(t.members, wanted).select(F.lit("member").alias("kind"), "id", "name")
    return products.unionByName(members)


def delete_members(spark: SparkSession, root: str, ids: Sequence[int] = DEFAULT_IDS) -> DataFrame:
    """Members left after deleting the given ids; sales are untouched."""
    t = ShopTables(spark, root)
    return MB.delete_by_ids(t.members, _ids(spark, ids)).select("id", "name")


def add_members(spark: SparkSession, root: str) -> DataFrame:
    """Valid addMember messages whose exact name is not yet taken."""
    t = ShopTables(spark, root)
    valid = X.member_additions(t.commands).filter(F.col("reject_reason").isNull())
    return X.new_members(valid, t.members).select(
        "seq", "name", "date_joined", "last_spent", "total_load", "coffee", "total_spent",
        "current_load",
    )


# -------------------------------------------------------------------- catalog

def classify_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every basket line flagged as barista-made, needing utensils or a beverage."""
    t = ShopTables(spark, root)
    return C.classify_order_lines(t.sales, t.products, t.foods, t.beverage)


def sale_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Per sale, barista, utensil and beverage quantities."""
    t = ShopTables(spark, root)
    return C.sale_consumption(C.flagged_baskets(t.sales, t.products, t.foods, t.beverage))


def deplete_supplies(spark: SparkSession, root: str) -> DataFrame:
    """Inventory after all sales use their straws, lids, cups and forks."""
    t = ShopTables(spark, root)
    use = C.sale_consumption(C.flagged_baskets(t.sales, t.products, t.foods, t.beverage))
    return C.deplete_supplies(t.inventory, use).select("id", "product", "stocks", "used")


def deplete_beverages(spark: SparkSession, root: str) -> DataFrame:
    """Beverage stock after all sales, never below zero."""
    t = ShopTables(spark, root)
    drinks = C.beverages_sold(C.flagged_baskets(t.sales, t.products, t.foods, t.beverage))
    return C.deplete_beverages(t.beverage, drinks).select("id", "product", "stocks", "sold")


def unmatched_basket_products(spark: SparkSession, root: str) -> DataFrame:
    """Basket product names that match no catalog row exactly."""
    t = ShopTables(spark, root)
    return C.unmatched_basket_products(t.sales, t.products, t.foods, t.beverage)


def list_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The product, food, beverage and supply screens with positions."""
    t = ShopTables(spark, root)
    return C.list_catalog(t.products, t.foods, t.beverage, t.inventory)


def low_stock_count(spark: SparkSession, root: str, threshold: int = 50) -> DataFrame:
    """Number of supply items below a threshold, unknown stock read as zero."""
    return C.low_stock_count(ShopTables(spark, root).inventory, threshold)


def update_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows after the latest edit message per row."""
    t = ShopTables(spark, root)
    out = X.update_catalog(t.commands, t.products, t.foods, t.beverage)
    parts = [
        nxt.select(F.lit(kind).alias("kind"), "id", "product", M.cents(F.col("price")).alias("price"),
                   F.col("stocks").cast(M.TOTALS).alias("stocks"), "edited")
        for kind, (nxt, _) in out.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def set_stock(spark: SparkSession, root: str) -> DataFrame:
    """Inventory, food and beverage stock after the latest count per row."""
    t = ShopTables(spark, root)
    out = X.set_stock(t.commands, t.inventory, t.foods, t.beverage)
    parts = [nxt.select(F.lit(kind).alias("kind"), "id", F.col("stocks").cast("int").alias("stocks"),
                        "set")
             for kind, nxt in out.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def add_product_stock(spark: SparkSession, root: str) -> DataFrame:
    """Product stock after adding every receipt."""
    t = ShopTables(spark, root)
    return X.add_product_stock(t.commands, t.products).select("id", "product", "stocks", "received")


def add_catalog_items(spark: SparkSession, root: str) -> DataFrame:
    """Valid product, food, beverage and supply additions with defaults."""
    t = ShopTables(spark, root)
    return X.catalog_additions(t.commands).filter(F.col("reject_reason").isNull()).select(
        "seq", "kind", "product", "price", "stocks"
    )


def add_expenses(spark: SparkSession, root: str) -> DataFrame:
    """addExpenses messages as expense rows with defaults."""
    return X.expense_additions(ShopTables(spark, root).commands)


def settle_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Expenses after the latest payment per id marks them settled."""
    t = ShopTables(spark, root)
    nxt, _ = X.settle_expenses(t.expenses, t.commands)
    return nxt.select("id", "credit", "settled_by", "date_settled", "paid")


def amend_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales after the latest updateSales edit per id (id and ps4 kept)."""
    t = ShopTables(spark, root)
    nxt, _ = X.amend_sales(t.sales, t.commands)
    return nxt.select("id", "transactionid", "customer", "total", "computer", "ps4", "subtotal",
                      "credit", "datetime", "amended")


def amend_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Sales after the latest editSalesLoad edit per id (total = subtotal + computer)."""
    t = ShopTables(spark, root)
    nxt, _ = X.amend_sales_load(t.sales, t.commands)
    return nxt.select("id", "customer", "total", "computer", "ps4", "subtotal", "credit",
                      "datetime", "amended")


# ------------------------------------------------------- ingestion and stock

def ingest_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales a run of ingestion appends (payload layout, keyed by seq)."""
    t = ShopTables(spark, root)
    return I.accepted_sales(t.commands, t.sales)


def route_commands(spark: SparkSession, root: str) -> DataFrame:
    """Known command actions with an object body and their number of keys."""
    return _route(ShopTables(spark, root).commands)


def rejected_stock_moves(spark: SparkSession, root: str) -> DataFrame:
    """Stock movements the ledger skips, with the reason: an unknown kind, a
    missing quantity or a negative one."""
    moves = ShopTables(spark, root).stock_moves
    return L.validate_moves(moves).filter(F.col("reject_reason").isNotNull()).select(
        "seq", "item", "kind", "quantity", "reject_reason")


def rejected_sale_payloads(spark: SparkSession, root: str) -> DataFrame:
    """addSales messages that ingestion quarantines, with the first failing
    check: not a JSON object, an amount that is not a number, or a basket line
    without a whole quantity."""
    payloads = I.parse_sale_payloads(ShopTables(spark, root).commands)
    return payloads.filter(F.col("reject_reason").isNotNull()).select("seq", "reject_reason")


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Supply stock after each valid set, add or use, in seq order."""
    t = ShopTables(spark, root)
    return L.stock_ledger(t.stock_moves, t.inventory)


# --------------------------------------------------------------------- access

def access_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Allow-list decision per request: by IMEI when given, else by IP."""
    t = ShopTables(spark, root)
    return A.access_decisions(t.access_log, t.whitelist)


def device_for_ip(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-id enabled device registered at each request's IP."""
    t = ShopTables(spark, root)
    return A.device_for_ip(t.access_log, t.whitelist)


# ------------------------------------------------------------- users and counts

def update_users(spark: SparkSession, root: str) -> DataFrame:
    """User accounts after the latest edit of each."""
    t = ShopTables(spark, root)
    return U.update_users(t.load("users"), t.load("user_edits"))[0]


def stock_count_differences(spark: SparkSession, root: str) -> DataFrame:
    """What is missing at every physical count of a supply, against its recorded movements."""
    t = ShopTables(spark, root)
    return L.count_differences(t.stock_moves, t.inventory)


# ------------------------------------------------------------------ snapshots

def export_sales_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the stored sales as Parquet partitioned by sale month and return the
    snapshot read back. Without ``target`` the snapshot goes to a fresh folder
    under the session's shared checkpoint location."""
    from tillsight.session import new_state_dir
    from tillsight.sources.snapshots import export_sales, read_sales_snapshot

    path = target or new_state_dir(spark, "sales-snapshot")
    export_sales(ShopTables(spark, root).sales, path)
    return read_sales_snapshot(spark, path)


# ----------------------------------------------------------- planning and audits

def credit_ageing(spark: SparkSession, root: str, day=None) -> DataFrame:
    """What each customer owes for sales up to a day (default: the latest), by age."""
    sales = ShopTables(spark, root).sales
    return CU.credit_ageing(sales, resolve_day(sales, day))


def member_retention(spark: SparkSession, root: str) -> DataFrame:
    """Members who return and what they spend, by the month of their first visit."""
    t = ShopTables(spark, root)
    return CU.member_retention(t.sales, t.members)


def likely_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Member names that differ only in case, spaces or one character."""
    return CU.likely_duplicate_members(ShopTables(spark, root).members)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that share baskets, and how much more often than by chance."""
    return PL.bought_together(ShopTables(spark, root).sales)


def reorder_plan(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """How long each supply will last at its recent use, and how much to order."""
    t = ShopTables(spark, root)
    return PL.reorder_plan(t.stock_moves, t.inventory, days)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The last four weeks' sales per product and day beside their forecast."""
    return PL.demand_forecast(ShopTables(spark, root).sales)


def sale_edit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every edit of a stored sale with total and credit before and after it."""
    t = ShopTables(spark, root)
    return RP.sale_edit_audit(t.sales, t.commands)


def replay_stock(spark: SparkSession, root: str) -> DataFrame:
    """Supply and beverage stock after the whole command log, in order of arrival."""
    t = ShopTables(spark, root)
    return RP.replay_stock(t.commands, t.sales, t.inventory, t.beverage, t.products, t.foods)


def post_stock_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change that the log's pending messages make to a supply's or beverage's stock, with
    the stock before and after. The write job of the same name makes them."""
    t = ShopTables(spark, root)
    commands = snapshots.pending_commands(t, RP.STOCK_ACTIONS, snapshots.POSTED)
    new = I.new_sales(I.parse_sale_payloads(commands), t.sales)
    item = F.split("item", ":")
    return snapshots.stock_changes(t, new, commands).select(
        "seq", item[0].alias("kind"), item[1].cast("bigint").alias("id"), "before", "after")
