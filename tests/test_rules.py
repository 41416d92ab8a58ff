"""Hand-computed cases, brute-force checks and round trips on small rows built
here. Names, amounts and messages below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillsight.functions.basket import basket_lines
from tillsight.functions.money import display
from tillsight.operators import expenses as E
from tillsight.operators import members as MB
from tillsight.operators import sales as S
from tillsight.plans import reports
from tillsight.sources.snapshots import export_sales, read_sales_snapshot
from tillsight.sources.tables import SCHEMAS, load_table
from tillsight.streaming import streams


def fold(opening, moves):
    stock, out = opening, {}
    for seq, kind, q in sorted(moves):
        if kind == "set":
            stock = q
        elif kind == "add":
            stock = stock + q
        else:
            stock = max(stock - q, 0)
        out[seq] = stock
    return out


def test_basket_rules(spark):
    sales = spark.createDataFrame(
        [(1, '{"product": "Latte", "quantity": 1}'), (2, "[]"),
         (3, '[{"product": "Latte", "quantity": "2"}]'),
         (4, '[1, {"product": "Tea", "quantity": 1.5}, {"product": null, "quantity": 3},'
             ' {"quantity": 2.0}, "x", {"product": "Tea"}]'),
         (5, None), (6, "not json ["), (7, "null")],
        "id bigint, orders_json string")
    lines = sorted(tuple(r) for r in basket_lines(sales, "id").collect())
    assert lines == [(3, 1, "Latte", 2), (4, 2, "Tea", None), (4, 3, None, 3), (4, 4, None, 2),
                     (4, 6, "Tea", None)]
    qty = {r["id"]: r["basket_qty"] for r in S.order_quantity(sales).collect()}
    assert qty == {1: None, 2: None, 3: 2, 4: 5, 5: None, 6: None, 7: None}


def test_balance_parsing(spark):
    rows = spark.createDataFrame(
        [("a.xlsx", 1, "Ana", "P1,234.50", False), ("a.xlsx", 2, "Ben", "0", True),
         ("a.xlsx", 3, "Cy", "0", False), ("a.xlsx", 4, "Di", "1.2.3", False),
         ("a.xlsx", 5, "Ed", "abc", False), ("a.xlsx", 6, "Fe", "Php. 100", False),
         ("a.xlsx", 7, "  ", "5", True), ("b.xlsx", 1, "ANA", "7.005", True)],
        SCHEMAS["sheet_rows"])
    cleaned = {r["name"]: (r["balance_value"], r["reject_reason"])
               for r in MB.clean_balances(rows).collect()}
    assert cleaned["Ana"][0] == Decimal("1234.50")
    assert cleaned["Ben"][1] is not None
    assert cleaned["Cy"][0] == Decimal("0.00")
    assert cleaned["Di"][0] == Decimal("1.20")
    assert cleaned["Ed"][1] is not None
    assert cleaned["Fe"][0] == Decimal("0.10")
    latest = {r["key"]: r["balance_value"] for r in MB.latest_balances(MB.clean_balances(rows)).collect()}
    assert latest["ana"] == Decimal("7.01")


def test_expense_bases(spark):
    expenses = spark.createDataFrame(
        [(1, 10.0, True), (2, 20.0, False), (3, 40.0, None)], "id bigint, amount double, credit boolean"
    ).select("id", F.col("amount").cast("decimal(10,2)").alias("amount"), "credit",
             F.lit(None).cast("date").alias("date"), F.lit(None).cast("string").alias("paid_by"))
    totals = {r["basis"]: r["total"] for r in E.expense_total(expenses).collect()}
    assert totals == {"all": Decimal("70.00"), "not_credit": Decimal("60.00"),
                      "settled": Decimal("20.00")}
    assert E.expense_range_summary(expenses).first()["total_credit"] == Decimal("10.00")


def test_money_display(spark):
    df = spark.createDataFrame([(Decimal("1234.125"),), (None,)], "x decimal(10,3)")
    assert [r[0] for r in df.select(display(F.col("x"))).collect()] == ["1,234.13", "0.00"]


def test_listing_positions_are_contiguous(spark, small):
    listed = reports.sales_credit_first(spark, small)
    positions = sorted(r["position"] for r in listed.collect())
    assert positions == list(range(1, len(positions) + 1))


def _write(rows: list[dict], schema, path: str) -> None:
    table = pa.Table.from_pylist(rows, schema=pa.schema(
        [(f.name, {"bigint": pa.int64(), "string": pa.string(), "date": pa.date32(),
                   "timestamp_ntz": pa.timestamp("us"), "timestamp": pa.timestamp("us", tz="UTC"),
                   "decimal(10,2)": pa.decimal128(10, 2), "int": pa.int32(),
                   "boolean": pa.bool_()}[f.dataType.simpleString()]) for f in schema.fields]))
    pq.write_table(table, path)


def test_stream_resumes_to_batch_result(spark, small):
    sales = load_table(spark, small, "shop_sales").orderBy("id").collect()
    expenses = load_table(spark, small, "expenses").orderBy("id").collect()
    src = tempfile.mkdtemp(prefix="tillsight-stream-src-")
    state = tempfile.mkdtemp(prefix="tillsight-stream-state-")
    half = len(sales) // 2
    _write([r.asDict() for r in sales[:half]], SCHEMAS["shop_sales"],
           os.path.join(src, "shop_sales-1.parquet"))
    _write([r.asDict() for r in expenses], SCHEMAS["expenses"],
           os.path.join(src, "expenses-1.parquet"))
    streams.stream_daily_totals(spark, small, state_dir=state, source_root=src).count()
    _write([r.asDict() for r in sales[half:]], SCHEMAS["shop_sales"],
           os.path.join(src, "shop_sales-2.parquet"))
    resumed = streams.stream_daily_totals(spark, small, state_dir=state, source_root=src)
    daily_sales = S.daily_sales(load_table(spark, small, "shop_sales"))
    daily_spent = E.daily_expenses(load_table(spark, small, "expenses"))
    batch = daily_sales.join(daily_spent, "date", "full").select(
        "date", F.coalesce("total_sales", F.lit(0)).cast("decimal(20,2)").alias("total_sales"),
        F.coalesce("total_expenses", F.lit(0)).cast("decimal(20,2)").alias("total_expenses"))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, batch.collect()))


def test_snapshot_round_trip_and_no_rewrite(spark, small):
    sales = load_table(spark, small, "shop_sales")
    path = tempfile.mkdtemp(prefix="tillsight-snap-") + "/sales"
    export_sales(sales, path)
    with pytest.raises(AnalysisException):
        export_sales(sales, path)
    back = read_sales_snapshot(spark, path)
    assert back.count() == sales.count()
    assert back.drop("month").exceptAll(sales).count() == 0


def test_conform_table_adds_only_absent_columns(spark, small):
    from tillsight.sources.tables import conform_table

    members = load_table(spark, small, "members")
    assert members.exceptAll(conform_table(members, "members")).count() == 0
    older = members.select("id", "name", "current_load")
    conformed = conform_table(older, "members")
    assert conformed.columns == members.columns
    row = conformed.filter(F.col("id") == members.agg(F.min("id")).first()[0]).first()
    assert row["total_load"] == Decimal("0.00") and row["date_joined"] is None


def test_append_rows_uses_defaults_and_new_ids(spark):
    from tillsight.operators.changes import append_rows

    foods = spark.createDataFrame(
        [(4, "Pancit", Decimal("90.00"), 3, False, False, None)], SCHEMAS["foods"])
    rows = spark.createDataFrame(
        [(2, "Siomai", Decimal("50.00")), (1, "Lumpia", Decimal("0.00"))],
        "seq bigint, product string, price decimal(10,2)")
    out = {r["product"]: r for r in append_rows(foods, rows, "foods").collect()}
    assert out["Lumpia"]["id"] == 5 and out["Siomai"]["id"] == 6
    assert out["Lumpia"]["stocks"] == 0 and out["Lumpia"]["utensils"] is True
    assert out["Pancit"]["utensils"] is False


def test_list_table_orders_by_id(spark, small):
    from tillsight.operators.catalog import list_table

    members = load_table(spark, small, "members")
    listed = list_table(members).orderBy("position").select("id").collect()
    ids = [r["id"] for r in listed]
    assert ids == sorted(ids, reverse=True)
    up = [r["id"] for r in list_table(members, descending=False).orderBy("position").collect()]
    assert up == sorted(up)


def test_streamed_routing_equals_batch_routing(spark, odd):
    from tillsight.plans import shop

    state = tempfile.mkdtemp(prefix="tillsight-route-")
    streamed = streams.stream_route_commands(spark, odd, state_dir=state)
    batch = shop.route_commands(spark, odd)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    typed = spark.read.parquet(f"{state}/out/payExpense")
    assert typed.select("seq").distinct().count() == typed.count()


def _exact_totals(spark, sales):
    from tillsight.functions.basket import counted_lines

    rows = counted_lines(sales.select("orders_json")).groupBy("product").agg(
        F.sum("quantity").alias("q")).collect()
    return {r["product"]: r["q"] for r in rows}


def test_heavy_hitters_meet_their_error_bounds(spark, small):
    from tillsight.operators.sketch import approx_top_products, prune

    sales = load_table(spark, small, "shop_sales")
    exact = _exact_totals(spark, sales)
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    for capacity in (2000, 40, 12):
        got = {r["product"]: r["est_quantity"]
               for r in approx_top_products(sales, 10, capacity).collect()}
        bound = 2 * total / (capacity + 1)
        for product, est in got.items():
            assert abs(est - exact[product]) <= 0.001 * total
        for product, q in exact.items():
            if q > tenth + max(0.002 * total, bound):
                assert product in got
    # Pruning keeps at most ``capacity`` counters and never over-counts.
    import pandas as pd

    counts = pd.Series({"a": 50, "b": 30, "c": 5, "d": 5, "e": 1})
    kept = prune(counts, 2)
    assert len(kept) <= 2 and all(kept[k] <= counts[k] for k in kept.index)


def test_heavy_hitters_on_a_skewed_basket_set(spark):
    from tillsight.operators.sketch import approx_top_products

    # Made-up baskets: one product takes most of the quantity, many appear once.
    rows = [(i, '[{"product": "Hot Cup", "quantity": 5}]') for i in range(300)]
    rows += [(1000 + i, f'[{{"product": "Item {i}", "quantity": 1}}]') for i in range(400)]
    rows += [(3000 + i, '[{"product": "Iced Cup", "quantity": 2}, 7]') for i in range(50)]
    sales = spark.createDataFrame(rows, "id bigint, orders_json string").repartition(6)
    got = {r["product"]: r["est_quantity"] for r in approx_top_products(sales, 10, 8).collect()}
    assert got["Hot Cup"] == 1500 and got["Iced Cup"] == 100


def test_pages_partition_the_listing(spark, small):
    from tillsight.operators.sales import sales_page

    sales = load_table(spark, small, "shop_sales")
    members = load_table(spark, small, "members")
    full = sales_page(sales, members, 1, 10_000_000).collect()
    pages = []
    for page_no in range(1, 6):
        pages.extend(sales_page(sales, members, page_no, 7).collect())
    assert [tuple(r) for r in pages] == [tuple(r) for r in full[:35]]
    assert [r["position"] for r in full] == list(range(1, len(full) + 1))


def test_merging_members_keeps_income_and_leaves_unique_names(spark, small):
    members = load_table(spark, small, "members")
    sales = load_table(spark, small, "shop_sales")
    members_after, sales_after, rejected = MB.merge_members(members, sales)
    assert sales_after.agg(F.sum("total")).first()[0] == sales.agg(F.sum("total")).first()[0]
    assert sales_after.count() == sales.count()
    assert members_after.groupBy("name").count().filter("count > 1").count() == 0
    dropped = members.count() - members_after.count()
    assert members_after.agg(F.sum("dropped_count")).first()[0] == dropped
    assert rejected.count() == 0


def test_chained_merge_pairs_are_rejected(spark):
    members = spark.createDataFrame(
        [(1, "Ana", None, None, None, None, None, Decimal("5.00")),
         (2, "Anna", None, None, None, None, None, Decimal("7.00")),
         (3, "Annie", None, None, None, None, None, Decimal("1.00"))], SCHEMAS["members"])
    sales = spark.createDataFrame([(10, "Anna", Decimal("4.00"))],
                                  "id bigint, customer string, total decimal(10,2)")
    pairs = spark.createDataFrame([(1, 2), (2, 3)], "keep_id bigint, drop_id bigint")
    members_after, sales_after, rejected = MB.merge_members(members, sales, pairs)
    assert [tuple(r) for r in rejected.collect()] == [(2, 3)]
    assert sorted(r["id"] for r in members_after.collect()) == [1, 3]
    assert sales_after.first()["customer"] == "Ana"
    kept = members_after.filter("id = 1").first()
    assert kept["current_load"] == Decimal("5.00") and kept["dropped_count"] == 1


def test_dashboard_sections_agree_with_their_queries(spark, small):
    board = reports.dashboard(spark, small)
    top = [(r["position"], r["label"], r["quantity"])
           for r in board.filter("section = 'top_products'").orderBy("position").collect()]
    assert top == [tuple(r) for r in reports.most_ordered(spark, small).orderBy("rank").collect()]
    first = board.filter("section = 'first_sale'").first()["at"]
    assert first == reports.first_sale_time(spark, small).first()[0]
    best = board.filter("section = 'best_day'").first()
    assert best["date"] == reports.best_and_worst_day(spark, small).filter(
        "which = 'best'").first()["date"]


def _resumed_equals_one_run(spark, root, job, table, split_key):
    rows = load_table(spark, root, table).orderBy(split_key).collect()
    src = tempfile.mkdtemp(prefix="tillsight-resume-src-")
    state = tempfile.mkdtemp(prefix="tillsight-resume-state-")
    half = len(rows) // 2
    _write([r.asDict() for r in rows[:half]], SCHEMAS[table], os.path.join(src, f"{table}-1.parquet"))
    job(spark, root, state_dir=state, source_root=src).count()
    _write([r.asDict() for r in rows[half:]], SCHEMAS[table], os.path.join(src, f"{table}-2.parquet"))
    resumed = job(spark, root, state_dir=state, source_root=src)
    once = job(spark, root)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, once.collect()))


def test_new_sales_stream_resumes_to_the_one_run_result(spark, odd):
    _resumed_equals_one_run(spark, odd, streams.stream_new_sales, "commands", "seq")


def test_outstanding_credit_stream_resumes_to_the_one_run_result(spark, odd):
    _resumed_equals_one_run(spark, odd, streams.stream_outstanding_credit, "commands", "seq")


def test_member_totals_stream_resumes_to_the_one_run_result(spark, small):
    _resumed_equals_one_run(spark, small, streams.stream_member_totals, "shop_sales", "id")


def test_table_state_stream_counts_agree_with_the_batch_jobs(spark, small):
    from tillsight.operators import changes as X
    from tillsight.plans import shop

    counts = {r["table_name"]: r["rows"] for r in streams.stream_table_state(spark, small).collect()}
    stored = {name: load_table(spark, small, name).count() for name in counts}
    commands = load_table(spark, small, "commands")
    assert counts["shop_sales"] == stored["shop_sales"] + shop.ingest_sales(spark, small).count()
    assert counts["members"] == stored["members"] + shop.add_members(spark, small).count()
    assert counts["expenses"] == stored["expenses"] + shop.add_expenses(spark, small).count()
    additions = X.catalog_additions(commands).filter(F.col("reject_reason").isNull())
    for kind, table in (("product", "products"), ("food", "foods"), ("beverage", "beverage"),
                        ("inventory", "inventory")):
        added = additions.filter(F.col("kind") == kind).count()
        assert counts[table] == stored[table] + added


def test_daily_totals_with_a_generous_delay_equal_the_unbounded_stream(spark, small):
    bounded = streams.stream_daily_totals(spark, small, delay="100000 days")
    unbounded = streams.stream_daily_totals(spark, small)
    assert sorted(map(tuple, bounded.collect())) == sorted(map(tuple, unbounded.collect()))


def test_shop_instant_is_the_manila_wall_time(spark):
    from tillsight.functions.dates import shop_instant

    row = spark.createDataFrame([(dt.datetime(2024, 1, 2, 0, 0, 0),)], "w timestamp_ntz") \
        .select(F.unix_seconds(shop_instant(F.col("w"))).alias("s")).first()
    assert row["s"] == int(dt.datetime(2024, 1, 1, 16, 0, tzinfo=dt.timezone.utc).timestamp())


def test_daily_totals_with_a_short_delay_drop_late_days(spark, small):
    sales = load_table(spark, small, "shop_sales").filter("datetime IS NOT NULL")
    recent = sales.filter("datetime >= TIMESTAMP_NTZ'2025-06-01 00:00:00'").collect()
    old = sales.filter("datetime < TIMESTAMP_NTZ'2024-01-01 00:00:00'").collect()
    src = tempfile.mkdtemp(prefix="tillsight-late-src-")
    state = tempfile.mkdtemp(prefix="tillsight-late-state-")
    _write([], SCHEMAS["expenses"], os.path.join(src, "expenses-1.parquet"))
    _write([r.asDict() for r in recent], SCHEMAS["shop_sales"], os.path.join(src, "shop_sales-1.parquet"))
    streams.stream_daily_totals(spark, small, state_dir=state, source_root=src, delay="1 day").count()
    _write([r.asDict() for r in old], SCHEMAS["shop_sales"], os.path.join(src, "shop_sales-2.parquet"))
    bounded = streams.stream_daily_totals(spark, small, state_dir=state, source_root=src,
                                          delay="1 day")
    days = {r["date"] for r in bounded.collect()}
    assert days and min(days) >= dt.date(2025, 6, 1)
    unbounded = streams.stream_daily_totals(spark, small, source_root=src)
    assert min(r["date"] for r in unbounded.collect()) < dt.date(2024, 1, 1)


def test_new_sales_within_a_delay_keep_one_sale_per_id(spark, odd):
    bounded = streams.stream_new_sales(spark, odd, delay="100000 days")
    exact = streams.stream_new_sales(spark, odd)
    ids = [r["transactionid"] for r in bounded.collect() if r["transactionid"] is not None]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["transactionid"] for r in exact.collect() if r["transactionid"]}
    assert bounded.count() == exact.count()


def _reference_lines(text):
    """Basket lines by the rules, in plain Python, for comparison."""
    import json

    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return []
    if not isinstance(value, list):
        return []
    out = []
    for i, el in enumerate(value):
        if not isinstance(el, dict):
            continue
        product = el.get("product")
        if product is not None and not isinstance(product, str):
            product = json.dumps(product)
        q = el.get("quantity")
        if isinstance(q, bool) or q is None:
            qty = None
        elif isinstance(q, int):
            qty = q
        elif isinstance(q, float):
            qty = int(q) if q.is_integer() else None
        elif isinstance(q, str):
            qty = int(q) if q.isascii() and q.isdigit() else None
        else:
            qty = None
        out.append((i + 1, product, qty))
    return out


def test_basket_lines_match_a_plain_python_reading(spark):
    import json

    rng = random.Random(11)
    quantities = [1, 2, 17, -3, 0, 2.0, 2.5, 1e2, "3", "03", " 4", "1.5", "x", True, None,
                  [1], {"n": 1}]
    products = ["Latte", "latte ", "Café", "", None, 5]

    def element():
        roll = rng.random()
        if roll < 0.1:
            return rng.choice([1, "text", None, [1, 2], True])
        el = {}
        if rng.random() < 0.9:
            el["product"] = rng.choice(products)
        if rng.random() < 0.9:
            el["quantity"] = rng.choice(quantities)
        if rng.random() < 0.2:
            el["note"] = "less ice"
        return el

    rows = []
    for i in range(600):
        roll = rng.random()
        if roll < 0.05:
            text = rng.choice([None, "", "null", '"none"', "{}", "[1, 2", '{"product": "Tea"}'])
        else:
            text = json.dumps([element() for _ in range(rng.randint(0, 6))])
        rows.append((i, text))
    sales = spark.createDataFrame(rows, "id bigint, orders_json string")
    got = sorted((r["id"], r["line_no"], r["product"], r["quantity"])
                 for r in basket_lines(sales, "id").collect())
    want = sorted((i, n, p, q) for i, text in rows for n, p, q in _reference_lines(text))
    assert got == want


def _reference_balance(name, balance, is_number):
    """A sheet row's balance by the rules, in plain Python (None when skipped)."""
    import re as _re
    from decimal import ROUND_HALF_UP

    if name is None or name.strip() == "":
        return None
    if is_number and balance is not None:
        try:
            if Decimal(balance.strip()) == 0:
                return None
        except Exception:
            pass
    kept = _re.sub(r"[^0-9.\-]", "", balance or "")
    match = _re.match(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", kept)
    if not match:
        return None
    return Decimal(match.group(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_balance_parsing_matches_a_plain_python_reading(spark):
    rng = random.Random(5)
    pieces = ["P", "₱", "Php.", " ", ",", "1", "23", ".", "-", "0", "5", "abc", "1.2.3", ".5",
              "999", "-.25", "e3"]
    rows = []
    for i in range(500):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) if rng.random() > 0.05 \
            else None
        name = rng.choice(["Ana", "  ", "", None, "BEN"])
        rows.append(("f.xlsx", i, name, text, rng.random() < 0.3))
    df = spark.createDataFrame(rows, SCHEMAS["sheet_rows"])
    got = {r["row_no"]: (r["balance_value"] if r["reject_reason"] is None else None)
           for r in MB.clean_balances(df).collect()}
    want = {row_no: _reference_balance(name, text, num) for _, row_no, name, text, num in rows}
    assert got == want


def test_access_rules(spark):
    from tillsight.operators.access import access_decisions, device_for_ip

    # Made-up devices and addresses for the test.
    whitelist = spark.createDataFrame(
        [(1, "111", " 10.0.0.1 ", True, None), (2, " 222 ", "127.0.0.1", True, None),
         (3, "333", "10.0.0.9", False, None), (4, "444", "10.0.0.1", True, None),
         (5, "555", None, None, None)], SCHEMAS["whitelist"])
    requests = spark.createDataFrame(
        [(1, None, "10.0.0.1", "999"), (2, None, "::ffff:10.0.0.1", None),
         (3, None, "::1", ""), (4, None, "10.0.0.9", None), (5, None, None, None),
         (6, None, "10.0.0.1", " 111"), (7, None, "8.8.8.8", "222"), (7, None, "8.8.8.8", "222")],
        SCHEMAS["access_log"])
    got = {r["request_id"]: (r["key_kind"], r["allowed"])
           for r in access_decisions(requests, whitelist).collect()}
    assert got == {1: ("imei", False), 2: ("ip", True), 3: ("ip", True), 4: ("ip", False),
                   5: ("ip", False), 6: ("imei", False), 7: ("imei", True)}
    devices = {r["request_id"]: r["imei"] for r in device_for_ip(requests, whitelist).collect()}
    assert devices[1] == "111" and devices[2] == "111" and devices[3] == " 222 "
    assert devices[4] is None and devices[5] is None


def test_balance_history_ends_with_the_imported_balance(spark, odd):
    history = MB.balance_history(load_table(spark, odd, "members"), load_table(spark, odd, "sheet_rows"))
    last = {r["member_id"]: r["b"] for r in history.groupBy("member_id").agg(
        F.max_by("balance", F.struct("file", "row_no")).alias("b")).collect()}
    imported, _ = MB.import_balances(load_table(spark, odd, "members"), load_table(spark, odd, "sheet_rows"))
    applied = {r["id"]: r["current_load"] for r in imported.filter("updated").collect()}
    assert last == applied
