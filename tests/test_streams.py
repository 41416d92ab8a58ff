"""Streams over folder tables, redelivered messages, and baskets with odd lines."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tillsight.operators import catalog as C
from tillsight.sources.tables import load_table, table_path
from tillsight.streaming import streams


def test_a_folder_of_part_files_streams_like_one_file(spark, small):
    root = tempfile.mkdtemp(prefix="tillsight-folder-")
    for name in ("commands", "expenses", "shop_sales"):
        load_table(spark, small, name).repartition(3).write.parquet(table_path(root, name))
    want = streams.stream_outstanding_credit(spark, small).first()
    assert streams.stream_outstanding_credit(spark, root).first() == want
    assert (streams.stream_new_sales(spark, root).count()
            == streams.stream_new_sales(spark, small).count() > 0)


def test_a_message_delivered_again_changes_nothing(spark, small):
    source, state = (tempfile.mkdtemp(prefix=f"tillsight-{p}-") for p in ("again", "state"))
    commands = load_table(spark, small, "commands").filter("action = 'addExpenses'")
    commands.write.parquet(table_path(source, "commands"))
    first = streams.stream_outstanding_credit(spark, small, state, source).first()
    commands.write.mode("append").parquet(table_path(source, "commands"))
    assert streams.stream_outstanding_credit(spark, small, state, source).first() == first


def test_a_sale_is_accepted_once_however_it_comes_again(spark, small):
    # Sales made up for the test: (seq, transaction id), in three deliveries. The job is stopped
    # between them, and sale "c" is stored by another job before the third.
    deliveries = [[(5, "a"), (4, "a"), (6, None)], [(7, "a"), (5, "a"), (6, None), (8, "b")],
                  [(1, "b"), (9, "c"), (10, None)]]
    root, state = (tempfile.mkdtemp(prefix=f"tillsight-{p}-") for p in ("sales", "state"))
    sales = load_table(spark, small, "shop_sales").limit(5)
    sales.write.parquet(table_path(root, "shop_sales"))
    for n, delivery in enumerate(deliveries):
        if n == 2:
            sales.limit(1).withColumn("transactionid", F.lit("c")).write.mode("append").parquet(
                table_path(root, "shop_sales"))
        body = F.to_json(F.struct("transactionid"))
        spark.createDataFrame(delivery, "seq long, transactionid string").select(
            "seq", F.lit("2025-01-01").cast("timestamp").alias("ts"), F.lit("addSales").alias("action"),
            body.alias("body")).write.mode("append").parquet(table_path(root, "commands"))
        accepted = streams.stream_new_sales(spark, root, state)
    assert sorted(r["seq"] for r in accepted.collect()) == [4, 6, 8, 10]


def test_a_sale_whose_only_line_has_no_product_still_has_a_row(spark):
    # Baskets made up for the test.
    sales = spark.createDataFrame(
        [(1, '[{"quantity": 2}]'), (2, '[{"product": "Latte", "quantity": 3}]'), (3, "[]")],
        "id long, orders_json string")
    products = spark.createDataFrame([("Latte", True)], "product string, barista boolean")
    foods = spark.createDataFrame([], "product string, utensils boolean")
    baskets = C.flagged_baskets(sales, products, foods, foods)
    rows = {tuple(r) for r in C.sale_consumption(baskets).collect()}
    assert rows == {(1, 0, 0, 0), (2, 3, 0, 0)}


def test_table_state_does_not_depend_on_the_batches(spark, small):
    root, one, many = (tempfile.mkdtemp(prefix=f"tillsight-{p}-") for p in ("log", "one", "many"))
    # Edits made up for the test: they name a sale, an expense and a drink that the log adds.
    log = load_table(spark, small, "commands").filter("seq % 5 = 0")
    top = {t: load_table(spark, small, t).agg(F.max("id")).first()[0]
           for t in ("shop_sales", "expenses", "beverage")}
    made_up = [(9_000_001, "addSales", '{"transactionid": "new", "total": 5, "orders": []}'),
               (9_000_002, "addExpenses", '{"expense": "ice", "amount": 5, "credit": true}'),
               (9_000_003, "addBeverage", '{"beverage": {"product": "Cola", "price": 3}}')]
    for before in (True, False):
        for n, (seq, table, body) in enumerate((
                (9_000_001, "shop_sales", '"total": 7'), (9_000_002, "expenses", '"settled_by": "x"'),
                (9_000_003, "beverage", ""))):
            row = top[table] + seq
            text = (f'{{"beverage": {{"id": {row}, "product": "Cola", "price": 9}}}}' if not body
                    else f'{{"id": {row}, {body}}}')
            made_up.append((9_000_000 - n - 10 if before else 9_000_010 + n,
                            {"shop_sales": "updateSales", "expenses": "payExpense",
                             "beverage": "editBeverage"}[table], text))
    extra = spark.createDataFrame(made_up, "seq long, action string, body string").withColumn(
        "ts", F.lit("2025-01-01").cast("timestamp"))
    log = log.unionByName(extra).orderBy("seq")
    rows = log.collect()
    path, third = table_path(root, "commands"), len(rows) // 3
    for part in (rows[:third], rows[third:-4], rows[-4:]):
        spark.createDataFrame(part, log.schema).coalesce(1).write.mode("append").parquet(path)
        streams.stream_table_state(spark, small, many, root)
    streams.stream_table_state(spark, small, one, root)

    def last(state: str, name: str):
        rows = spark.read.parquet(f"{state}/out/{name}")
        return rows.filter(F.col("batch_id") == rows.agg(F.max("batch_id")).first()[0]).drop("batch_id")

    for name in ("shop_sales", "expenses", "beverage", "members", "products"):
        a, b = last(one, name), last(many, name)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
    sale = last(one, "shop_sales").filter(F.col("id") == top["shop_sales"] + 9_000_001).first()
    assert sale["total"] == 7
    cola = last(one, "beverage").filter(F.col("id") == top["beverage"] + 9_000_003).first()
    assert cola["price"] == 9


def test_a_backup_beside_a_table_is_not_read(spark, small):
    root = tempfile.mkdtemp(prefix="tillsight-backup-")
    for name in ("shop_sales", "expenses"):
        for copy in (name, f"{name}_backup"):
            load_table(spark, small, name).coalesce(1).write.parquet(f"{root}/parts/{copy}")
            part = next(Path(f"{root}/parts/{copy}").glob("*.parquet"))
            part.rename(f"{root}/{copy}.parquet")
    want = {tuple(r) for r in streams.stream_daily_totals(spark, small).collect()}
    assert {tuple(r) for r in streams.stream_daily_totals(spark, root).collect()} == want


def test_added_rows_are_not_parsed_again_for_each_table(spark, small):
    tables = {name: load_table(spark, small, name) for name in streams.STATE_TABLES}
    _, new = streams.apply_commands(tables, load_table(spark, small, "commands"))
    for rows in new.values():
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "LogicalRDD" in plan and "Relation" not in plan
