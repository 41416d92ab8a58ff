"""Jobs that write stock and sales: the same tables in any order, and on any rerun."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.plans import shop
from tillsight.plans import snapshots as W
from tillsight.sources.tables import ShopTables, load_table, table_path

SALE = ("id", "transactionid", "total", "customer", "credit", "datetime")


def folder() -> str:
    return tempfile.mkdtemp(prefix="tillsight-posting-")


def stock(t: ShopTables) -> set:
    return {(kind, r["id"], r["stocks"]) for kind in ("inventory", "beverage")
            for r in t.load(kind).select("id", "stocks").collect()}


def sales(t: ShopTables) -> list:
    return sorted(map(tuple, t.sales.select(*SALE).collect()), key=repr)


@pytest.fixture(scope="module")
def expected(spark, small):
    out = folder()
    W.write_post_stock_changes(spark, small, out)
    t = ShopTables(spark, out)
    want = {(r["kind"], r["id"], r["stocks"]) for r in shop.replay_stock(spark, small).collect()}
    assert stock(t) == want
    return out, want, sales(t)


def test_a_rerun_and_a_later_ingestion_change_nothing(spark, expected):
    first, want, stored = expected
    for job in (W.write_post_stock_changes, W.write_ingest_sales):
        out = folder()
        job(spark, first, out)
        again = ShopTables(spark, out)
        assert stock(again) == want and sales(again) == stored
        assert again.load("stock_changes").count() == 0
        first = out


def test_catalog_changes_and_ingestion_before_posting(spark, small, expected):
    _, want, stored = expected
    one, two, three = folder(), folder(), folder()
    W.write_ingest_sales(spark, small, one)
    W.write_catalog_changes(spark, one, two)
    W.write_post_stock_changes(spark, two, three)
    t = ShopTables(spark, three)
    assert want <= stock(t) and sales(t) == stored


@pytest.mark.parametrize("first_part", ["seq <= {middle}", "seq % 3 > 0 AND action <> 'addSales'"])
def test_a_log_in_two_parts_gives_the_same_stock(spark, small, expected, first_part):
    _, want, stored = expected
    log = load_table(spark, small, "commands")
    middle = log.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    part, whole, one, two = folder(), folder(), folder(), folder()
    log.filter(first_part.format(middle=middle)).write.parquet(table_path(part, "commands"))
    log.write.parquet(table_path(whole, "commands"))
    W.write_post_stock_changes(spark, part, one, base=small)
    W.write_post_stock_changes(spark, whole, two, base=one)
    t = ShopTables(spark, two)
    assert stock(t) == want and sales(t) == stored


def test_edits_leave_sales_alone_that_came_later(spark, small, expected):
    posted, _, before = expected
    edits = folder()
    log = load_table(spark, small, "commands")
    added = ShopTables(spark, posted).added_sales.orderBy("added_seq").first()
    # Edits made up for the test: one from before the sale was there, one from after.
    made_up = spark.createDataFrame(
        [(added["added_seq"] - 1, "updateSales", f'{{"id": {added["id"]}, "total": 1}}'),
         (10**9, "updateSales", f'{{"id": {added["id"]}, "total": 2, "datetime": "2031-05-06"}}')],
        "seq long, action string, body string").withColumn("ts", F.lit("2025-01-01").cast("timestamp"))
    for rows, total in ((made_up.limit(1), None), (made_up, 2)):
        root, out = f"{edits}/{total}", folder()
        log.filter("action <> 'updateSales'").unionByName(rows).write.parquet(
            table_path(root, "commands"))
        W.write_amend_sales(spark, root, out, base=posted)
        after = {r[0]: r for r in sales(ShopTables(spark, out))}
        old = {r[0]: r for r in before}
        assert after.keys() == old.keys()
        new = {i for i in after if i >= added["id"] and after[i] != old[i]}
        assert new == ({added["id"]} if total else set())
        if total:
            assert after[added["id"]][2] == 2 and after[added["id"]][5].year == 2031
            months = {r[0] for r in spark.read.parquet(table_path(out, "changed_months")).collect()}
            assert "2031-05" in months


def test_only_changed_months_are_written(spark, small):
    out = folder()
    W.write_amend_sales(spark, small, out)
    t = ShopTables(spark, out)
    months = {r[0] for r in spark.read.parquet(table_path(out, "changed_months")).collect()}
    written = spark.read.parquet(table_path(out, "sales_months"))
    assert {r[0] for r in written.select("month").distinct().collect()} <= months
    assert t.sales.count() == load_table(spark, small, "shop_sales").count()
    from tillsight.operators.changes import amend_sales_in_order

    want, _ = amend_sales_in_order(load_table(spark, small, "shop_sales"), t.commands)
    assert t.sales.exceptAll(want).count() == 0


@pytest.mark.parametrize("job", [shop.replay_stock, shop.post_stock_changes])
def test_stock_steps_do_not_parse_the_log_again(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "quantity" in plan and "body" not in plan
