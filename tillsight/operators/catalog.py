"""Catalog, basket classification and stock depletion.

The three catalog tables (products, foods, beverage) are fixed and small, so
they are folded into one flag row per product name (``bool_or``) and broadcast.
That keeps a name that appears twice in a catalog from repeating basket lines,
and makes classification a map-side join: the basket lines never shuffle.
Consumption is summed inside each sale's row, with the flags as one map, and
reduced to per-product or per-supply totals before touching the stock tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import json as J
from tillsight.functions import money as M
from tillsight.functions.basket import basket_elements, basket_lines
from tillsight.functions.joins import broadcast_if_small
from tillsight.functions.ordering import with_position
from tillsight.functions.partitioning import spread

# Supplies a line uses, by line class: every barista-made item takes one straw,
# one lid and one cup; every item served with utensils takes one fork.
SUPPLY_RULES = [
    ("barista", "straw", 1),
    ("barista", "lids", 1),
    ("barista", "cups", 1),
    ("utensils", "forks", 1),
]


def catalog_flags(products: DataFrame, foods: DataFrame, beverage: DataFrame) -> DataFrame:
    """One row per catalog product name: barista, utensils and beverage flags.
    Null catalog flags count as false."""
    p = products.select("product", F.coalesce("barista", F.lit(False)).alias("barista"),
                        F.lit(False).alias("utensils"), F.lit(False).alias("beverage"))
    f = foods.select("product", F.lit(False).alias("barista"),
                     F.coalesce("utensils", F.lit(False)).alias("utensils"),
                     F.lit(False).alias("beverage"))
    b = beverage.select("product", F.lit(False).alias("barista"), F.lit(False).alias("utensils"),
                        F.lit(True).alias("beverage"))
    return (
        p.unionByName(f).unionByName(b)
        .filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.bool_or("barista").alias("barista"), F.bool_or("utensils").alias("utensils"),
             F.bool_or("beverage").alias("beverage"))
    )


def classify_order_lines(sales: DataFrame, products: DataFrame, foods: DataFrame,
                         beverage: DataFrame, named_only: bool = True) -> DataFrame:
    """Every basket line with a product, flagged by exact name. Without ``named_only``,
    lines without a product are kept too, with no flag set."""
    lines = basket_lines(sales.select("id", "orders_json"), "id")
    if named_only:
        lines = lines.filter(F.col("product").isNotNull())
    flags = broadcast_if_small(catalog_flags(products, foods, beverage))
    joined = lines.join(flags, "product", "left")
    return joined.select(
        "id", "line_no", "product", "quantity",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("barista", "utensils", "beverage")],
    )


def flagged_baskets(sales: DataFrame, products: DataFrame, foods: DataFrame,
                    beverage: DataFrame) -> DataFrame:
    """Each sale's id and its ``lines`` as one array: product, quantity and ``flags`` by exact name
    (null for a name in no catalog). Baskets are never taken apart, so nothing is shuffled."""
    # The catalogs are small and do not grow with the sales: they become one constant.
    known = catalog_flags(products, foods, beverage).filter("product IS NOT NULL").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct(
            "product", F.struct("barista", "utensils", "beverage")))))).first()[0]
    flags = F.from_json(F.lit(known), "map<string, struct<barista: boolean, utensils: boolean, "
                                      "beverage: boolean>>")
    typed = F.transform(basket_elements(F.col("orders_json")), lambda el: F.when(
        J.is_object(el), F.struct(J.any_text(J.member(el, "product")).alias("product"),
                                  J.whole(J.member(el, "quantity")).alias("quantity"))))
    lines = F.filter(typed, lambda line: line.isNotNull())
    return spread(sales.select("id", "orders_json")).select("id", F.transform(
        lines, lambda line: F.struct(line["product"].alias("product"),
                                     line["quantity"].alias("quantity"),
                                     flags[line["product"]].alias("flags"))).alias("lines"))


def _quantity(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("bigint"),
                       lambda total, line: total + F.coalesce(line["quantity"], F.lit(0)))


def sale_consumption(baskets: DataFrame) -> DataFrame:
    """Per sale with lines: quantities of barista, utensil and beverage lines."""
    def flagged(flag: str) -> Column:
        return _quantity(F.filter("lines", lambda line: line["flags"][flag]))

    sums = F.struct(flagged("barista").alias("barista_qty"), flagged("utensils").alias("utensil_qty"),
                    flagged("beverage").alias("beverage_qty"))
    return baskets.select("id", F.inline(F.when(F.size("lines") > 0, F.array(sums))))


def beverages_sold(baskets: DataFrame) -> DataFrame:
    """Per sale and beverage, the summed quantity where it is above 0: id, product, quantity."""
    drinks = F.filter("lines", lambda line: line["flags"]["beverage"])
    names = F.array_distinct(F.transform(drinks, lambda line: line["product"]))
    sums = F.transform(names, lambda name: F.struct(
        name.alias("product"),
        _quantity(F.filter("lines", lambda line: line["product"] == name)).alias("quantity")))
    return baskets.select("id", F.inline(F.filter(sums, lambda s: s["quantity"] > 0)))


def supply_use(consumption: DataFrame, spark=None) -> DataFrame:
    """Total use per supply name. Only positive per-sale totals count."""
    per_class = consumption.select(
        F.expr("stack(2, 'barista', barista_qty, 'utensils', utensil_qty) as (line_class, qty)")
    ).filter(F.col("qty") > 0).groupBy("line_class").agg(F.sum("qty").alias("qty"))
    session = spark or consumption.sparkSession
    rules = session.createDataFrame(SUPPLY_RULES, "line_class string, supply string, units int")
    return (
        per_class.join(F.broadcast(rules), "line_class")
        .groupBy("supply")
        .agg(F.sum(F.col("qty") * F.col("units")).cast("bigint").alias("used"))
    )


def deplete_supplies(inventory: DataFrame, consumption: DataFrame) -> DataFrame:
    """Inventory after a batch: matched supplies lose their use, floored at 0
    (null stock counts as 0 once used); ``used`` is the row's total use."""
    use = supply_use(consumption)
    joined = inventory.join(F.broadcast(use), inventory["product"] == use["supply"], "left")
    used = F.coalesce(F.col("used"), F.lit(0)).cast("bigint")
    stocks = F.when(
        F.col("supply").isNotNull(),
        F.greatest(F.coalesce(F.col("stocks"), F.lit(0)) - F.col("used"), F.lit(0)),
    ).otherwise(F.col("stocks")).cast("int")
    return joined.select(*[c for c in inventory.columns if c != "stocks"],
                         stocks.alias("stocks"), used.alias("used"))


def deplete_beverages(beverage: DataFrame, drinks: DataFrame) -> DataFrame:
    """Beverages after a batch of sales, given as ``beverages_sold`` returns them."""
    sold = drinks.groupBy("product").agg(F.sum("quantity").cast("bigint").alias("sold"))
    joined = beverage.join(broadcast_if_small(sold), "product", "left")
    stocks = F.when(
        F.col("sold").isNotNull(),
        F.greatest(F.coalesce(F.col("stocks"), F.lit(0)) - F.col("sold"), F.lit(0)),
    ).otherwise(F.col("stocks")).cast("int")
    return joined.select(*[c for c in beverage.columns if c != "stocks"],
                         stocks.alias("stocks"),
                         F.coalesce(F.col("sold"), F.lit(0)).cast("bigint").alias("sold"))


def unmatched_basket_products(sales: DataFrame, products: DataFrame, foods: DataFrame,
                              beverage: DataFrame) -> DataFrame:
    """Basket product names that match no catalog row exactly."""
    names = (
        products.select("product").unionByName(foods.select("product"))
        .unionByName(beverage.select("product")).filter(F.col("product").isNotNull()).distinct()
    )
    lines = basket_lines(sales.select("orders_json")).filter(F.col("product").isNotNull())
    # Aggregate first (map-side), then drop the catalog names: the anti join sees
    # one row per distinct product name.
    per_name = lines.groupBy("product").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )
    return per_name.join(broadcast_if_small(names), "product", "left_anti")


def list_catalog(products: DataFrame, foods: DataFrame, beverage: DataFrame,
                 inventory: DataFrame) -> DataFrame:
    """The four catalog screens: products, foods and inventory newest id first,
    beverages by id ascending; positions within each kind."""
    parts = []
    for kind, df, descending in (("product", products, True), ("food", foods, True),
                                 ("beverage", beverage, False), ("inventory", inventory, True)):
        rows = df.select(F.lit(kind).alias("kind"), "id", "product",
                         F.col("stocks").cast(M.TOTALS).alias("stocks"))
        order = F.col("id").desc() if descending else F.col("id").asc()
        parts.append(with_position(rows, [order], dtype="int"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def low_stock_count(inventory: DataFrame, threshold: int = 50) -> DataFrame:
    """Items strictly below ``threshold``, unknown stock read as 0."""
    return inventory.agg(
        F.count_if(F.coalesce(F.col("stocks"), F.lit(0)) < F.lit(threshold))
        .cast("bigint").alias("low_count")
    )


def list_table(df: DataFrame, descending: bool = True) -> DataFrame:
    """Any table as its list screen shows it: every row with its position by id
    (descending for products, foods, inventory, expenses and members; ascending
    for users and beverages)."""
    order = F.col("id").desc() if descending else F.col("id").asc()
    return with_position(df, [order])
