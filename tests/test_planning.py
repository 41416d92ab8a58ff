"""Planning and audit jobs against plain readings of their rules."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions import json as J
from tillsight.operators import changes as X
from tillsight.operators import customers as CU
from tillsight.operators import planning as PL
from tillsight.plans import shop
from tillsight.plans import snapshots as W
from tillsight.sources.tables import ShopTables


def read(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def whole(value):
    if isinstance(value, str) and value.isascii() and value.isdigit():
        return int(value)
    if isinstance(value, (int, float)) and not isinstance(value, bool) and value == int(value):
        return int(value)
    return None


def cents(value):
    try:
        if isinstance(value, bool) or not isinstance(value, (int, float, str)):
            return None
        return Decimal(str(value).strip())
    except ArithmeticError:
        return None


def messages(tables: ShopTables) -> list[tuple]:
    rows = {r["seq"]: r for r in tables.commands.collect()}
    out = [(seq, r["action"], read(r["body"])) for seq, r in sorted(rows.items())]
    return [m for m in out if isinstance(m[2], dict)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stock_replayed_one_message_at_a_time(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = ShopTables(spark, root)
    rows = [("inventory", r) for r in t.inventory.collect()] + [
        ("beverage", r) for r in t.beverage.collect()]
    stock = {(kind, r["id"]): r["stocks"] for kind, r in rows}
    names = defaultdict(list)
    for kind, r in rows:
        names[kind, r["product"]].append((kind, r["id"]))
    barista = {r["product"] for r in t.products.collect() if r["barista"]}
    utensils = {r["product"] for r in t.foods.collect() if r["utensils"]}
    drinks = {r["product"] for r in t.beverage.collect()}
    taken = {r[0] for r in t.sales.select("transactionid").collect()} - {None}
    sold, changes = defaultdict(int), set()
    for seq, action, body in messages(t):
        key = {"addStock": "inventory", "addBeverageStock": "beverage",
               "editBeverage": "beverage"}.get(action)
        if key:
            sent = body.get(key)
            if isinstance(sent, dict) and (key, sent.get("id")) in stock:
                row = key, sent["id"]
                changes.add((seq, *row, stock[row], whole(sent.get("stocks"))))
                stock[row] = whole(sent.get("stocks"))
        if action != "addSales":
            continue
        amounts = [body.get(a) for a in ("total", "computer", "ps4", "subtotal", "credit", "discount")]
        orders = body.get("orders")
        lines = orders if isinstance(orders, list) else []
        if (any(a is not None and cents(a) is None for a in amounts)
                or any(not isinstance(e, dict) or whole(e.get("quantity")) is None for e in lines)):
            continue
        tid = body.get("transactionid")
        tid = tid if isinstance(tid, str) else None
        if tid in taken:
            continue
        taken |= {tid} - {None}
        loss = defaultdict(int)
        for e in lines:
            name, n = e.get("product"), whole(e["quantity"])
            for supply in ("straw", "lids", "cups") if name in barista else ():
                loss["inventory", supply] += n
            if name in utensils:
                loss["inventory", "forks"] += n
            if name in drinks and name is not None:
                loss["beverage", name] += n
        for item, n in loss.items():
            for row in names[item] if n > 0 else ():
                changes.add((seq, *row, stock[row], max((stock[row] or 0) - n, 0)))
                stock[row] = max((stock[row] or 0) - n, 0)
                sold[row] += n
    got = {(r["kind"], r["id"]): (r["stocks"], r["sold"])
           for r in shop.replay_stock(spark, root).collect()}
    assert got == {key: (value, sold[key]) for key, value in stock.items()}
    rows = shop.post_stock_changes(spark, root).collect()
    assert len(rows) == len(changes)
    assert {tuple(r) for r in rows} == changes


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sale_edits_followed_one_at_a_time(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = ShopTables(spark, root)
    state = {r["id"]: (r["total"], r["credit"]) for r in t.sales.collect()}

    def stored(value):
        value = None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return value if value is None or abs(value) < 10 ** 8 else None

    want, count = set(), defaultdict(int)
    for seq, action, body in messages(t):
        if action not in ("updateSales", "editSalesLoad"):
            continue
        sale = body.get("id")
        if isinstance(sale, (bool, str)) or whole(sale) not in state:
            continue
        total = cents(body.get("total"))
        if action == "editSalesLoad":
            parts = cents(body.get("subtotal")), cents(body.get("computer"))
            total = None if None in parts else sum(parts)
        before, after = state[sale], (stored(total), stored(cents(body.get("credit"))))
        count[sale] += 1
        want.add((seq, sale, action, count[sale], before[0], after[0], before[1], after[1]))
        state[sale] = after
    assert {tuple(r) for r in shop.sale_edit_audit(spark, root).collect()} == want
    after, _ = X.amend_sales_in_order(t.sales, t.commands)
    assert {r["id"]: (r["total"], r["credit"]) for r in after.collect()} == state


def test_a_later_edit_beats_an_earlier_count(spark):
    # Foods and changes made up for the test.
    foods = spark.createDataFrame([(1, "Toast", 5), (2, "Soup", 6)], "id long, product string, stocks int")
    counts = spark.createDataFrame([(5, 1, 50), (12, 2, 70)], "seq long, id long, stocks int")
    edits = spark.createDataFrame([(10, 1, None, 40), (11, 2, "Stew", 60)],
                                  "seq long, id long, product string, stocks int")
    rows = {tuple(r) for r in X.apply_in_order(foods, [edits, counts]).collect()}
    assert rows == {(1, None, 40), (2, "Stew", 70)}


def test_text_after_a_json_value_makes_it_unreadable(spark):
    # Baskets made up for the test.
    texts = ["[1]", " [1] ", "[1] junk", "[1]}", "[1]] x", "[1],[2]", "", None, "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        J.parse(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, False, False, False, True]


def test_names_one_typing_error_apart(spark):
    # Names made up for the test.
    names = ["Ana Cruz", "ana  cruz ", "Anna Cruz", "Anna Cruzz", "José", "Jose", " ", "Ana Cruz"]
    members = spark.createDataFrame([(n,) for n in names], "name string")
    assert {tuple(r) for r in CU.likely_duplicate_members(members).collect()} == {
        ("Ana Cruz", "ana  cruz ", 0, 2, 1), ("Ana Cruz", "Anna Cruz", 1, 2, 1),
        ("Anna Cruz", "ana  cruz ", 1, 1, 1), ("Anna Cruz", "Anna Cruzz", 1, 1, 1),
        ("Jose", "José", 1, 1, 1)}


def test_pairs_of_products(spark):
    # Baskets made up for the test.
    baskets = ['[{"product": "b"}, {"product": "a"}, {"product": "a"}]', '[{"product": "a"}]',
               '[{"product": "c"}, {}]', "[]", None, '[{"product": "b"}, {"product": "a"}] x']
    sales = spark.createDataFrame([(b,) for b in baskets], "orders_json string")
    assert [tuple(r) for r in PL.bought_together(sales).collect()] == [("a", "b", 1, 0.5, 1.0, 1.5)]


def test_credit_and_retention_add_up(spark, small, odd):
    for root in (small, odd):
        t = ShopTables(spark, root)
        owed = shop.credit_ageing(spark, root)
        parts = sum(F.col(c) for c in ("days_0_30", "days_31_60", "days_61_90", "over_90", "undated"))
        assert owed.count() > 0 and owed.filter(parts != F.col("owed")).count() == 0
        kept = shop.member_retention(spark, root)
        assert kept.filter("months_after = 0 AND share <> 1").count() == 0
        visits = t.sales.filter("datetime IS NOT NULL").join(
            t.members.select(F.col("name").alias("customer")).distinct(), "customer", "left_semi")
        assert kept.agg(F.sum("income")).first() == visits.agg(F.sum("total")).first()


def test_forecast_is_as_good_as_the_mean(spark, small):
    rows = shop.demand_forecast(spark, small)
    daily = PL.daily_quantities(ShopTables(spark, small).sales)
    first = daily.agg(F.min("date")).first()[0]
    start = rows.agg(F.min("date")).first()[0]
    means = daily.filter(F.col("date") < F.lit(start)).groupBy("product").agg(
        (F.sum("quantity") / (start - first).days).alias("mean"))
    error, plain, worst = rows.join(means, "product").agg(
        F.sum((F.col("forecast") - F.col("actual")) ** 2), F.sum((F.col("mean") - F.col("actual")) ** 2),
        F.min("forecast")).first()
    assert error <= 1.1 * plain and worst >= 0
    assert rows.count() == 28 * means.count()


def test_stock_and_forecasts_are_written(spark, small):
    out = tempfile.mkdtemp(prefix="tillsight-replay-")
    W.write_post_stock_changes(spark, small, out)
    after = ShopTables(spark, out)
    assert after.inventory.count() == ShopTables(spark, small).inventory.count()
    W.write_demand_forecast(spark, small, tempfile.mkdtemp(prefix="tillsight-forecast-"))
    plan = shop.reorder_plan(spark, small)
    assert plan.filter("to_order < 0 OR (used = 0) <> (days_left IS NULL)").count() == 0


def test_forecasts_with_returns_and_without_earlier_quantities(spark):
    # Sales made up for the test: more Tea came back than was sold; Milk has no quantity at first.
    def forecast(rows):
        sales = spark.createDataFrame(rows, "day string, orders_json string").select(
            F.col("day").cast("timestamp_ntz").alias("datetime"), "orders_json")
        return {r["product"]: r["forecast"] for r in PL.demand_forecast(sales).collect()}

    assert forecast([("2025-01-01", '[{"product": "Tea", "quantity": -3}]'),
                     ("2025-01-01", '[{"product": "Pie", "quantity": 9}]'),
                     ("2025-02-20", "[]")])["Tea"] == 0
    assert forecast([("2025-01-01", '[{"product": "Milk"}]'),
                     ("2025-02-20", '[{"product": "Milk", "quantity": 2}]')]) == {"Milk": 0}


@pytest.mark.parametrize("text, kind", [
    ("[1]", "array"), (' {"a": 1} ', "object"), ('[1],"k":1', None), ("[1]}] x", None), ("[1]] x", None),
    ("1, 2", None), ("", None), ("[1] x", None), (None, None), ("{", None)])
def test_json_text_holds_one_value(spark, text, kind):
    found = spark.createDataFrame([(text,)], "t string").select(
        J.kind(J.parse(F.col("t")))).first()[0]
    assert (found or "none").lower().startswith(kind or "none")


def test_shortened_names_are_dealt_over_all_tasks(spark, small):
    pairs = shop.likely_duplicate_members(spark, small)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [key#" in plan and "RepartitionByExpression [form#" in plan
