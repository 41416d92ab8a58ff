"""Stored rows followed through the command log, one change after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.joins import broadcast_if_small
from tillsight.operators import catalog as C
from tillsight.operators import changes as X
from tillsight.operators import ingest as I
from tillsight.operators import ledger as L


def sale_edit_audit(sales: DataFrame, commands: DataFrame) -> DataFrame:
    """Every edit of a stored sale with total and credit before and after it."""
    def edits(action: str, sent_total: bool) -> DataFrame:
        return X.sale_edit_rows(commands, action, sent_total).select(
            "seq", "id", F.lit(action).alias("action"), F.col("total").alias("total_after"),
            F.col("credit").alias("credit_after")).distinct()

    both = edits("updateSales", False).unionByName(edits("editSalesLoad", True))
    order = Window.partitionBy("id").orderBy("seq")
    rows = (both.join(sales.select("id", "total", "credit"), "id")
            .withColumn("edit_no", F.row_number().over(order).cast("bigint")))

    def before(name: str):
        return (F.when(F.col("edit_no") == 1, F.col(name))
                .otherwise(F.lag(f"{name}_after").over(order)).alias(f"{name}_before"))

    return rows.select("seq", "id", "action", "edit_no", before("total"), "total_after",
                       before("credit"), "credit_after")


# The messages that change supply or beverage stock.
STOCK_ACTIONS = ("addSales", "addStock", "addBeverageStock", "editBeverage")


def _sale_losses(new_sales: DataFrame, products: DataFrame, foods: DataFrame,
                 beverage: DataFrame) -> DataFrame:
    """What each sale (seq, orders_json) takes from stock: seq, kind, product, quantity (above 0)."""
    new = new_sales.select(F.col("seq").alias("id"), "orders_json")
    # Supplies and beverages both read the baskets, which come out of the parsed log once.
    baskets = C.flagged_baskets(new, products, foods, beverage).checkpoint()
    classes = {"barista": "barista_qty", "utensils": "utensil_qty"}
    supplies = F.array(*[F.struct(F.lit(supply).alias("product"),
                                  (F.col(classes[line]) * units).alias("quantity"))
                         for line, supply, units in C.SUPPLY_RULES])
    used = C.sale_consumption(baskets).select(
        F.col("id").alias("seq"), F.lit("inventory").alias("kind"), F.inline(supplies))
    drunk = C.beverages_sold(baskets).select(
        F.col("id").alias("seq"), F.lit("beverage").alias("kind"), "product", "quantity")
    return used.unionByName(drunk).filter("quantity > 0")


def stored_stock(inventory: DataFrame, beverage: DataFrame) -> DataFrame:
    """Supplies and beverages as one table: item (kind and id in one), kind, id, product, stocks."""
    both = inventory.select(F.lit("inventory").alias("kind"), "id", "product", "stocks").unionByName(
        beverage.select(F.lit("beverage").alias("kind"), "id", "product", "stocks"))
    return both.withColumn("item", F.concat_ws(":", "kind", "id"))


def stock_moves(commands: DataFrame, new_sales: DataFrame, stored: DataFrame, products: DataFrame,
                foods: DataFrame, beverage: DataFrame) -> DataFrame:
    """Every change that the log makes to a stored item: seq, item, kind (set or use), quantity.

    ``new_sales`` are the log's sales that count (seq, orders_json); ``stored`` is ``stored_stock``.
    """
    items = broadcast_if_small(stored.select("kind", "product", "item"))
    moves = _sale_losses(new_sales, products, foods, beverage).join(items, ["kind", "product"]).select(
        "seq", "item", F.lit("use").alias("kind"), "quantity")
    known = broadcast_if_small(stored.select("item"))
    for kind, rows in (("inventory", X.stock_count_rows(commands, "addStock")),
                       ("beverage", X.stock_count_rows(commands, "addBeverageStock")),
                       ("beverage", X.catalog_edit_rows(commands, "editBeverage"))):
        moves = moves.unionByName(rows.select(
            "seq", F.concat(F.lit(kind + ":"), "id").alias("item"), F.lit("set").alias("kind"),
            F.col("stocks").try_cast("int").cast("bigint").alias("quantity")).distinct().join(
            known, "item", "left_semi"))
    # The steps from one stock to the next read the moves many times: the log is parsed only once.
    return moves.checkpoint()


def replay_stock(commands: DataFrame, sales: DataFrame, inventory: DataFrame, beverage: DataFrame,
                 products: DataFrame, foods: DataFrame) -> DataFrame:
    """Supply and beverage stock after counts, edits and sales in the order they arrived."""
    stored = stored_stock(inventory, beverage)
    new = I.new_sales(I.parse_sale_payloads(commands), sales)
    steps = L.stock_steps(stock_moves(commands, new, stored, products, foods, beverage), stored)
    last = steps.groupBy("item").agg(
        F.max_by(F.struct("after"), "seq").alias("last"),
        F.sum(F.when(F.col("kind") == "use", F.col("quantity"))).alias("sold"))
    return stored.join(last, "item", "left").select(
        "kind", "id", F.when(F.col("last").isNull(), F.col("stocks")).otherwise(F.col("last.after"))
        .cast("bigint").alias("stocks"),
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"))


def post_stock(moves: DataFrame, stored: DataFrame, posted: DataFrame) -> DataFrame:
    """Post new moves to the stored stock and return every change: seq, item, move, quantity,
    before and after.

    ``posted`` holds the changes made so far. Moves that arrive late, after later ones were posted,
    take their place among them: those later ones are posted again, from the stock that the first of
    them found, and are returned as well. So the stock is that of the whole log in order.
    """
    first = moves.groupBy("item").agg(F.min("seq").alias("first_seq"))
    later = posted.join(F.broadcast(first), "item").filter("seq > first_seq")
    reopened = later.groupBy("item").agg(F.min_by(F.struct("before"), "seq").alias("found"))
    opening = stored.join(reopened, "item", "left").select("item", F.when(
        F.col("found").isNull(), F.col("stocks").cast("bigint")).otherwise(F.col("found.before"))
        .alias("stocks"))
    again = later.select("seq", "item", F.col("move").alias("kind"), "quantity")
    return L.stock_steps(moves.unionByName(again), opening).withColumnRenamed("kind", "move")
