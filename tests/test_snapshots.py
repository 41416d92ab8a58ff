"""Persisting jobs: next snapshots, side outputs and reruns that change nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from tillsight.plans import snapshots as W
from tillsight.sources.tables import ShopTables, load_table


def test_settlement_reports_unknown_payments(spark, small):
    out = tempfile.mkdtemp(prefix="tillsight-settle-")
    W.write_settle_expenses(spark, small, out)
    t = ShopTables(spark, out, base=small)
    assert t.expenses.count() == load_table(spark, small, "expenses").count()
    unknown = t.load("unknown_payments")
    assert unknown.join(load_table(spark, small, "expenses").select("id"), "id", "left_semi").count() == 0
    report = t.load("settlement_report").first()
    assert report["credit_count"] == t.expenses.filter(F.col("credit").eqNullSafe(True)).count()


def test_writing_into_the_folder_being_read_is_refused(spark, small):
    import pytest

    with pytest.raises(ValueError):
        W.write_settle_expenses(spark, small, small)


def test_depletion_refresh_and_delete_jobs_write_their_tables(spark, small):
    from tillsight.operators import catalog as C

    out = tempfile.mkdtemp(prefix="tillsight-deplete-")
    W.write_depletions(spark, small, out, batch=small)
    t = ShopTables(spark, out, base=small)
    src = ShopTables(spark, small)
    baskets = C.flagged_baskets(src.sales, src.products, src.foods, src.beverage)
    want = C.deplete_supplies(src.inventory, C.sale_consumption(baskets)).drop("used")
    assert t.inventory.exceptAll(want.select(*t.inventory.columns)).count() == 0

    refreshed = tempfile.mkdtemp(prefix="tillsight-refresh-")
    W.write_refresh_members(spark, small, refreshed)
    assert ShopTables(spark, refreshed, base=small).members.count() == src.members.count()

    deleted = tempfile.mkdtemp(prefix="tillsight-delete-")
    W.write_delete_members(spark, small, deleted, ids=[1, 1, 2, 999_999_999])
    left = ShopTables(spark, deleted, base=small)
    assert left.members.filter(F.col("id").isin(1, 2)).count() == 0
    assert left.sales.count() == src.sales.count()


def test_expense_export_round_trips_by_month(spark, small):
    from tillsight.sources.snapshots import export_expenses

    expenses = load_table(spark, small, "expenses")
    path = tempfile.mkdtemp(prefix="tillsight-expenses-") + "/expenses"
    export_expenses(expenses, path)
    back = spark.read.parquet(path)
    assert back.count() == expenses.count()
    months = {r[0] for r in back.select("expense_month").distinct().collect()}
    assert None in months or all(m is None or len(m) == 7 for m in months)
    assert back.drop("expense_month").select(*expenses.columns).exceptAll(expenses).count() == 0


def test_three_jobs_in_a_row_leave_one_complete_set_of_tables(spark, small):
    one, two, three = (tempfile.mkdtemp(prefix=f"tillsight-chain-{i}-") for i in range(3))
    W.write_ingest_sales(spark, small, one)
    sales = ShopTables(spark, one).sales.count()
    assert sales > load_table(spark, small, "shop_sales").count()
    W.write_settle_expenses(spark, one, two, base=small)
    assert ShopTables(spark, two, base=small).sales.count() == sales
    assert ShopTables(spark, two, base=one).products.count() > 0
    W.write_ingest_sales(spark, two, three)
    after = ShopTables(spark, three)
    assert after.sales.count() == sales
    assert after.expenses.count() == load_table(spark, small, "expenses").count()
