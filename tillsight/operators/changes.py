"""Table changes driven by the command log.

Parquet tables are immutable, so every change is a join that returns the next
snapshot: keep the latest change per key (by ``seq``), left-join it to the
table, and pick ``when(matched, new).otherwise(old)``. ``coalesce`` is never
used for that choice, because a change may overwrite a value with null.
The latest change per key is a partial aggregate (``max_by``), so a row edited
many times is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import json as J
from tillsight.functions import money as M
from tillsight.functions.joins import broadcast_if_small, latest_by
from tillsight.sources.commands import messages, nested

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"


def amount(value: Column, dtype: str = M.CENTS) -> Column:
    """A sent amount (number or numeric text) rounded half away from zero to cents."""
    return M.cents(J.number(value), dtype)


def wall_time_text(value: Column) -> Column:
    """ISO date or date-time text as shop wall time; a date means midnight."""
    t = J.text(value)
    return F.when(t.rlike(ISO_DATE), t.try_cast("timestamp_ntz"))


def iso_date(value: Column) -> Column:
    t = J.text(value)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def apply_updates(table: DataFrame, updates: DataFrame, key: str, columns: list[str],
                  flag: str) -> DataFrame:
    """Overwrite ``columns`` of matched rows with the update's values.

    ``updates`` holds one row per key with the new values under the same names.
    The result keeps the table's columns and order, plus ``flag``.
    """
    new = updates.select(
        F.col(key).alias("_key"),
        *[F.col(c).alias(f"_new_{c}") for c in columns],
        F.lit(True).alias("_matched"),
    )
    joined = table.join(broadcast_if_small(new),
                        table[key] == new["_key"], "left")
    matched = F.col("_matched").isNotNull()
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(matched, F.col(f"_new_{c}").try_cast(table.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, matched.alias(flag))


def apply_in_order(table: DataFrame, edits: list[DataFrame]) -> DataFrame:
    """Apply edits of several kinds to the rows of their ``id``.

    Each of ``edits`` holds id, seq and the columns it sets. Every column of a row takes
    its value, null included, from the edit with the highest seq among those that set it.
    """
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields
             if f.name != "id" and any(f.name in e.columns for e in edits)}
    rows = None
    for e in edits:
        # A struct tells a column set to null from one that the edit leaves alone.
        part = e.select("id", "seq", *[
            (F.struct(F.col(c).try_cast(t).alias("value")) if c in e.columns
             else F.lit(None).cast(f"struct<value:{t}>")).alias(c) for c, t in types.items()])
        rows = part if rows is None else rows.unionByName(part)
    latest = rows.groupBy(F.col("id").alias("_id")).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}") for c in types])
    joined = table.join(broadcast_if_small(latest), F.col("id") == F.col("_id"), "left")
    return joined.select(*[
        F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.value")).otherwise(F.col(c)).alias(c)
        if c in types else F.col(c) for c in table.columns])


def keys_among(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The table's distinct keys that also occur in ``batch``. The batch's keys
    are broadcast when they fit, so the table's key column is scanned but not
    shuffled."""
    wanted = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.select(key).join(broadcast_if_small(wanted), key,
                                  "left_semi").distinct()


def unmatched_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Updates whose key matches no row of the table, each once."""
    return updates.join(keys_among(table, updates, key), key, "left_anti").distinct()


# ---------------------------------------------------------------- sale edits

SALE_EDIT_TEXT = ("transactionid", "customer", "mode_of_payment")


def _sale_edit_values(payload: Column, sent_total: bool) -> dict[str, Column]:
    p = payload
    orders = J.member(p, "orders")
    values = {c: J.text(J.member(p, c)) for c in SALE_EDIT_TEXT}
    for c in ("total", "computer", "subtotal", "credit", "discount"):
        values[c] = amount(J.member(p, c))
    if sent_total:
        # The sum of the amounts as sent, rounded once (a sent total is ignored).
        values["total"] = M.cents(J.number(J.member(p, "subtotal"))
                                  + J.number(J.member(p, "computer")))
    values["qty"] = J.whole(J.member(p, "qty")).try_cast("int")
    values["student_discount"] = J.boolean(J.member(p, "student_discount"))
    values["datetime"] = wall_time_text(J.member(p, "datetime"))
    values["orders_json"] = F.when(J.as_array(orders).isNotNull(), F.to_json(orders))
    return values


def sale_edit_rows(commands: DataFrame, action: str, sent_total: bool = False) -> DataFrame:
    """Every ``updateSales`` or ``editSalesLoad`` edit with an integer id, typed. A message that
    was delivered twice gives equal rows, as in the other tables of changes by id."""
    p = F.col("payload")
    values = _sale_edit_values(p, sent_total)
    return messages(commands, [action], copies=True).select(
        "seq", J.integer_id(J.member(p, "id")).alias("id"),
        *[v.alias(k) for k, v in values.items()],
    ).filter(F.col("id").isNotNull())


def sale_edits(commands: DataFrame, action: str, sent_total: bool = False) -> DataFrame:
    """Latest edit per sale id for ``updateSales`` or ``editSalesLoad``."""
    return latest_by(sale_edit_rows(commands, action, sent_total), ["id"], "seq")


def amend_sales(sales: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply updateSales edits: every field but id and ps4 is overwritten.
    Returns ``(next_sales_with_amended_flag, edits_for_unknown_ids)``."""
    edits = sale_edits(commands, "updateSales")
    columns = [*SALE_EDIT_TEXT, "total", "computer", "subtotal", "credit", "discount", "qty",
               "student_discount", "datetime", "orders_json"]
    return (apply_updates(sales, edits, "id", columns, "amended"),
            unmatched_updates(sales, edits, "id"))


def amend_sales_load(sales: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply editSalesLoad edits: like ``amend_sales`` but total becomes
    subtotal + computer as sent (null if either is null)."""
    edits = sale_edits(commands, "editSalesLoad", sent_total=True)
    columns = [*SALE_EDIT_TEXT, "total", "computer", "subtotal", "credit", "discount", "qty",
               "student_discount", "datetime", "orders_json"]
    return (apply_updates(sales, edits, "id", columns, "amended"),
            unmatched_updates(sales, edits, "id"))


def after_addition(edits: DataFrame, added: DataFrame | None) -> DataFrame:
    """The edits that can mean the row of their id: those sent after it was added.

    ``added`` holds ``id`` and ``added_seq`` of rows that came from the log. An id that was not
    yet taken when an edit was sent may belong to a row added later, which the edit must not reach.
    """
    if added is None:
        return edits
    later = broadcast_if_small(edits.select("id").distinct()).join(added, "id")
    return (edits.join(broadcast_if_small(later), "id", "left")
            .filter("added_seq IS NULL OR seq > added_seq").select(*edits.columns))


def sale_edits_in_order(commands: DataFrame, added: DataFrame | None = None) -> list[DataFrame]:
    """Every edit of both kinds that can mean a stored sale, see ``after_addition``."""
    return [after_addition(rows, added) for rows in (
        sale_edit_rows(commands, "updateSales"),
        sale_edit_rows(commands, "editSalesLoad", sent_total=True))]


def amend_sales_in_order(sales: DataFrame, commands: DataFrame,
                         added: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply both kinds of sale edits in the order they arrived. Returns
    ``(next_sales, edits_for_unknown_ids)``."""
    edits = sale_edits_in_order(commands, added)
    return apply_in_order(sales, edits), unmatched_updates(sales, edits[0].unionByName(edits[1]), "id")


# ----------------------------------------------------------- expense payments

def payment_rows(commands: DataFrame) -> DataFrame:
    """Every payExpense message with an integer id: seq, id, settled_by and the
    payment's instant as date_settled."""
    return messages(commands, ["payExpense"], copies=True).select(
        "seq",
        J.integer_id(J.member(F.col("payload"), "id")).alias("id"),
        J.text(J.member(F.col("payload"), "settled_by")).alias("settled_by"),
        F.col("ts").alias("date_settled"),
    ).filter(F.col("id").isNotNull())


def expense_payments(commands: DataFrame) -> DataFrame:
    """Latest payExpense per expense id."""
    return latest_by(payment_rows(commands), ["id"], "seq")


def settle_expenses(expenses: DataFrame, commands: DataFrame,
                    added: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Mark paid expenses settled (credit false, settled_by, date_settled), even
    if already settled. Returns ``(next_expenses_with_paid_flag, unknown_payments)``."""
    pays = latest_by(after_addition(payment_rows(commands), added), ["id"], "seq").withColumn(
        "credit", F.lit(False))
    nxt = apply_updates(expenses, pays, "id", ["credit", "settled_by", "date_settled"], "paid")
    return nxt, unmatched_updates(expenses, pays, "id")


def settlement_report(next_expenses: DataFrame) -> DataFrame:
    """Amount settled by this batch and the outstanding credit afterwards."""
    return next_expenses.agg(
        M.total_where(F.col("paid"), F.col("amount")).alias("settled_amount"),
        M.total_where(F.col("credit").eqNullSafe(True), F.col("amount")).alias("total_credit"),
        F.count_if(F.col("credit").eqNullSafe(True)).cast("bigint").alias("credit_count"),
    )


# -------------------------------------------------------------- catalog edits

# action -> (kind, body key, edited fields)
CATALOG_EDITS = {
    "editProduct": ("product", "product", ("product", "price", "barista")),
    "editFood": ("food", "product", ("product", "stocks", "price", "utensils")),
    "editBeverage": ("beverage", "beverage", ("product", "stocks", "price")),
}


def catalog_edit_rows(commands: DataFrame, action: str) -> DataFrame:
    """Every edit message of ``action`` with an integer id, typed."""
    kind, key, fields = CATALOG_EDITS[action]
    body = nested(F.col("payload"), key)
    values = {
        "product": J.text(J.member(body, "product")),
        "price": amount(J.member(body, "price")),
        "stocks": J.number(J.member(body, "stocks")),
        "barista": J.boolean(J.member(body, "barista")),
        "utensils": J.boolean(J.member(body, "utensils")),
    }
    return messages(commands, [action], copies=True).select(
        "seq", J.integer_id(J.member(body, "id")).alias("id"),
        *[values[f].alias(f) for f in fields],
    ).filter(F.col("id").isNotNull())


def catalog_edits(commands: DataFrame, action: str) -> DataFrame:
    """Latest edit per row id for ``action``."""
    return latest_by(catalog_edit_rows(commands, action), ["id"], "seq")


def update_catalog(commands: DataFrame, products: DataFrame, foods: DataFrame,
                   beverage: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Apply edit messages to the three catalog tables. Returns, per kind,
    ``(next_table_with_edited_flag, edits_for_unknown_ids)``."""
    out = {}
    for action, table in (("editProduct", products), ("editFood", foods),
                          ("editBeverage", beverage)):
        kind, _, fields = CATALOG_EDITS[action]
        edits = catalog_edits(commands, action)
        out[kind] = (apply_updates(table, edits, "id", list(fields), "edited"),
                     unmatched_updates(table, edits, "id"))
    return out


# ---------------------------------------------------------------- stock counts

# action -> (kind, body key); each count replaces the stock.
STOCK_COUNTS = {
    "addStock": ("inventory", "inventory"),
    "addFoodStock": ("food", "food"),
    "addBeverageStock": ("beverage", "beverage"),
}


def stock_count_rows(commands: DataFrame, action: str) -> DataFrame:
    """Every stock count of ``action`` with an integer id: seq, id, stocks."""
    _, key = STOCK_COUNTS[action]
    body = nested(F.col("payload"), key)
    return messages(commands, [action], copies=True).select(
        "seq", J.integer_id(J.member(body, "id")).alias("id"),
        J.number(J.member(body, "stocks")).alias("stocks"),
    ).filter(F.col("id").isNotNull())


def stock_counts(commands: DataFrame, action: str) -> DataFrame:
    """Latest count per row id for ``action``."""
    return latest_by(stock_count_rows(commands, action), ["id"], "seq")


def set_stock(commands: DataFrame, inventory: DataFrame, foods: DataFrame,
              beverage: DataFrame) -> dict[str, DataFrame]:
    out = {}
    for action, table in (("addStock", inventory), ("addFoodStock", foods),
                          ("addBeverageStock", beverage)):
        kind, _ = STOCK_COUNTS[action]
        out[kind] = apply_updates(table, stock_counts(commands, action), "id", ["stocks"], "set")
    return out


def receipt_rows(commands: DataFrame) -> DataFrame:
    """Every addProductStocks receipt with an integer id: seq, id, stocks."""
    return messages(commands, ["addProductStocks"], copies=True).select(
        "seq",
        J.integer_id(J.member(F.col("payload"), "id")).alias("id"),
        J.number(J.member(F.col("payload"), "stocks")).alias("stocks"),
    ).filter(F.col("id").isNotNull())


def add_product_stock(commands: DataFrame, products: DataFrame,
                      added: DataFrame | None = None) -> DataFrame:
    """Receipts add to product stock (no floor; null stock stays null)."""
    receipts = after_addition(receipt_rows(commands).distinct(), added)
    received = receipts.groupBy("id").agg(F.sum("stocks").alias("received"))
    joined = products.join(broadcast_if_small(received), "id", "left")
    got = F.coalesce(F.col("received"), F.lit(0))
    return joined.select(
        *[c for c in products.columns if c != "stocks"],
        (F.col("stocks") + got).cast(products.schema["stocks"].dataType).alias("stocks"),
        got.try_cast("bigint").alias("received"),
    )


def change_catalog(commands: DataFrame, products: DataFrame, foods: DataFrame,
                   beverage: DataFrame, inventory: DataFrame,
                   drink_stock: bool = True,
                   added: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Catalog edits, stock counts and receipts together, in the order they arrived. Without
    ``drink_stock``, beverage edits leave the stock alone. ``added`` holds each table's rows that
    came from the log, see ``after_addition``."""
    added = added or {}

    def edits(action: str, name: str) -> DataFrame:
        rows = stock_count_rows if action in STOCK_COUNTS else catalog_edit_rows
        return after_addition(rows(commands, action), added.get(name))

    drinks = edits("editBeverage", "beverage")
    received = add_product_stock(commands, products, added.get("products")).select(*products.columns)
    return {
        "products": apply_in_order(received, [edits("editProduct", "products")]),
        "foods": apply_in_order(foods, [edits("editFood", "foods"), edits("addFoodStock", "foods")]),
        "beverage": apply_in_order(beverage, [drinks if drink_stock else drinks.drop("stocks"),
                                              edits("addBeverageStock", "beverage")]),
        "inventory": apply_in_order(inventory, [edits("addStock", "inventory")]),
    }


# ------------------------------------------------------------------- appends

def with_new_ids(table: DataFrame, rows: DataFrame, order_col: str = "seq",
                 top: int | None = None) -> DataFrame:
    """Give appended rows new unique ids above the table's current maximum:
    ``max(id) + order_col``. The order column (a command's seq) is unique and
    positive, so the ids are unique and keep arrival order without numbering
    the rows in one place; gaps are allowed. Where a log is applied in several runs, ``top`` is
    the maximum before the first, so that a row's id does not depend on the runs."""
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id")).scalar() \
        if top is None else F.lit(top)
    return rows.withColumn("id", (top + F.col(order_col)).cast("bigint"))


# Column defaults applied when rows are appended without them.
APPEND_DEFAULTS = {
    "products": {"stocks": 0, "barista": True},
    "foods": {"stocks": 0, "available": True, "utensils": True},
    "beverage": {"stocks": 0, "available": True},
    "members": {"total_load": 0, "coffee": 0, "total_spent": 0, "current_load": 0},
    "expenses": {"credit": False},
    "whitelist": {"enabled": True},
}


def append_rows(table: DataFrame, rows: DataFrame, name: str,
                order_col: str = "seq") -> DataFrame:
    """Append ``rows`` to ``table`` (the stored ``name`` table): absent or null
    columns take the table's defaults, missing ids are numbered after the
    current maximum in ``order_col`` order."""
    defaults = APPEND_DEFAULTS.get(name, {})
    if "id" in rows.columns:
        given = rows.filter(F.col("id").isNotNull())
        numbered = with_new_ids(table, rows.filter(F.col("id").isNull()).drop("id"), order_col)
        rows = given.unionByName(numbered.select(*given.columns))
    else:
        rows = with_new_ids(table, rows, order_col)
    columns = []
    for field in table.schema.fields:
        value = F.col(field.name) if field.name in rows.columns else F.lit(None)
        if field.name in defaults:
            value = F.coalesce(value, F.lit(defaults[field.name]))
        columns.append(value.cast(field.dataType).alias(field.name))
    return table.unionByName(rows.select(*columns))


# action -> (kind, body key)
CATALOG_ADDS = {
    "addProduct": ("product", "product"),
    "addFood": ("food", "food"),
    "addBeverage": ("beverage", "beverage"),
    "addInventory": ("inventory", "inventory"),
}


def catalog_additions(commands: DataFrame) -> DataFrame:
    """Validated add messages with defaults: seq, kind, product, price, stocks,
    flags and ``reject_reason`` (null when kept)."""
    kind_of = F.create_map(*[x for a, (k, _) in CATALOG_ADDS.items() for x in (F.lit(a), F.lit(k))])
    adds = messages(commands, CATALOG_ADDS, objects_only=False)
    key = F.create_map(*[x for a, (_, b) in CATALOG_ADDS.items() for x in (F.lit(a), F.lit(b))])
    rows = adds.select(
        "seq", "ts", "action", kind_of[F.col("action")].alias("kind"),
        F.col("payload"), key[F.col("action")].alias("_key"),
    )
    body = F.when(F.col("_key") == "product", nested(F.col("payload"), "product")) \
        .when(F.col("_key") == "food", nested(F.col("payload"), "food")) \
        .when(F.col("_key") == "beverage", nested(F.col("payload"), "beverage")) \
        .when(F.col("_key") == "inventory", nested(F.col("payload"), "inventory"))
    rows = rows.withColumn("_body", body)
    b = F.col("_body")
    product = J.text(J.member(b, "product"))
    price_value = J.member(b, "price")
    needs_price = F.col("kind").isin("food", "beverage")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("body is not a JSON object"))
        .when(b.isNull(), F.lit("missing item object"))
        .when(product.isNull() | (product == ""), F.lit("missing product"))
        .when(needs_price & J.is_absent_or_null(price_value), F.lit("missing price"))
    )
    stocks_sent = J.number(J.member(b, "stocks"))
    return rows.select(
        "seq", "kind", product.alias("product"),
        amount(price_value).alias("price"),
        F.coalesce(stocks_sent, F.lit(0)).try_cast("bigint").alias("stocks"),
        F.coalesce(J.boolean(J.member(b, "barista")), F.lit(True)).alias("barista"),
        F.coalesce(J.boolean(J.member(b, "utensils")), F.lit(True)).alias("utensils"),
        F.coalesce(J.boolean(J.member(b, "available")), F.lit(True)).alias("available"),
        J.text(J.member(b, "category")).alias("category"),
        J.text(J.member(b, "brand")).alias("brand"),
        F.col("ts"),
        reason.alias("reject_reason"),
    )


def expense_additions(commands: DataFrame) -> DataFrame:
    """addExpenses messages as expense rows with defaults (credit false)."""
    adds = messages(commands, ["addExpenses"])
    p = F.col("payload")
    date = iso_date(J.member(p, "date"))
    return adds.select(
        "seq",
        J.text(J.member(p, "expense")).alias("expense"),
        date.alias("date"),
        F.date_format(date, "yyyy-MM").alias("month"),
        amount(J.member(p, "amount")).alias("amount"),
        J.text(J.member(p, "mode_of_payment")).alias("mode_of_payment"),
        J.text(J.member(p, "paid_by")).alias("paid_by"),
        F.coalesce(J.boolean(J.member(p, "credit")), F.lit(False)).alias("credit"),
    )


def member_additions(commands: DataFrame) -> DataFrame:
    """addMember messages, validated: the first failing check gives
    ``reject_reason``; amounts default to 0."""
    adds = messages(commands, ["addMember"])
    p = F.col("payload")
    name = J.text(J.member(p, "name"))

    def bad_time(key: str) -> Column:
        v = J.member(p, key)
        return ~J.is_absent_or_null(v) & wall_time_text(v).isNull()

    reason = (
        F.when(name.isNull() | (name == ""), F.lit("name missing or empty"))
        .when(bad_time("date_joined"), F.lit("invalid date_joined"))
        .when(bad_time("last_spent"), F.lit("invalid last_spent"))
    )

    def zero_default(key: str) -> Column:
        return F.coalesce(amount(J.member(p, key), M.TOTALS), F.lit(0).cast(M.TOTALS))

    return adds.select(
        "seq", name.alias("name"),
        wall_time_text(J.member(p, "date_joined")).alias("date_joined"),
        wall_time_text(J.member(p, "last_spent")).alias("last_spent"),
        *[zero_default(k).alias(k) for k in ("total_load", "coffee", "total_spent",
                                             "current_load")],
        reason.alias("reject_reason"),
    )


def new_members(valid: DataFrame, members: DataFrame) -> DataFrame:
    """Valid additions whose exact name is not yet taken, first seq per name."""
    fresh = valid.join(keys_among(members, valid, "name"), "name", "left_anti")
    return fresh.join(
        fresh.groupBy("name").agg(F.min("seq").alias("seq")), ["name", "seq"], "left_semi"
    )


# ------------------------------------------------------------------- cash box

def set_cash_box(kaha: DataFrame, changes: DataFrame) -> DataFrame:
    """Every cash-box row takes the amount of the latest change (by seq); with
    no changes the table is unchanged. ``changes``: seq, amount."""
    count = changes.agg(F.count(F.lit(1))).scalar()
    latest = changes.agg(F.max_by(F.col("amount"), F.col("seq"))).scalar()
    return kaha.select(
        *[c for c in kaha.columns if c != "amount"],
        F.when(count > 0, latest).otherwise(F.col("amount"))
        .cast(kaha.schema["amount"].dataType).alias("amount"),
        (count > 0).alias("changed"),
    )


def typed_changes(commands: DataFrame) -> dict[str, DataFrame]:
    """One typed change table per known action, with that action's fields.

    Sale payloads, member and catalog additions carry ``reject_reason`` (null
    when valid); edits, counts, receipts and payments keep only messages with
    an integer id.
    """
    from tillsight.operators.ingest import parse_sale_payloads

    additions = catalog_additions(commands)
    tables = {
        "addSales": parse_sale_payloads(commands).drop("body"),
        "updateSales": sale_edit_rows(commands, "updateSales"),
        "editSalesLoad": sale_edit_rows(commands, "editSalesLoad", sent_total=True),
        "addMember": member_additions(commands),
        "addExpenses": expense_additions(commands),
        "payExpense": payment_rows(commands),
        "addProductStocks": receipt_rows(commands),
    }
    for action in STOCK_COUNTS:
        tables[action] = stock_count_rows(commands, action)
    for action in CATALOG_EDITS:
        tables[action] = catalog_edit_rows(commands, action)
    for action, (kind, _) in CATALOG_ADDS.items():
        tables[action] = additions.filter(F.col("kind") == kind)
    return tables
