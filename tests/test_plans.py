"""Physical plans: filters reach the scan, scans read only needed columns,
windows over data are partitioned, and Python runs on executors only in the
jobs built for it (workbook parsing and heavy-hitter summaries)."""

from __future__ import annotations

import re

import pytest

from tillsight.plans import reports, shop

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    """Plan text shows scan metadata (pushed filters, read schema) in full."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, small):
    plan = physical(reports.day_summary(spark, small, day="2024-03-01"))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "GreaterThanOrEqual(datetime" in pushed and "LessThan(datetime" in pushed
    assert "EqualTo(date,2024-03-01)" in pushed


def test_ranking_reads_only_the_basket_column(spark, small):
    plan = physical(reports.most_ordered(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<orders_json:string>"]
    assert "TakeOrderedAndProject" in plan


def test_ledger_windows_are_partitioned(spark, small):
    plan = physical(shop.stock_ledger(spark, small))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        spec = re.search(r"windowspecdefinition\(([^)]*)\)", line).group(1)
        assert "item" in spec


@pytest.mark.parametrize("job", [
    reports.most_ordered, reports.top_spenders, reports.daily_profit, reports.customer_totals,
    shop.classify_order_lines, shop.refresh_members, shop.ingest_sales, shop.stock_ledger,
    shop.access_decisions, shop.import_balances, shop.amend_sales,
])
def test_no_python_on_executors(spark, small, job):
    plan = physical(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_totals_are_aggregated_before_the_member_join(spark, small):
    plan = physical(shop.refresh_members(spark, small))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


def test_day_reports_prune_months_of_a_partitioned_snapshot(spark, small):
    import tempfile

    from tillsight.operators import sales as S
    from tillsight.sources.snapshots import export_sales, read_sales_snapshot
    from tillsight.sources.tables import load_table

    path = tempfile.mkdtemp(prefix="tillsight-months-") + "/sales"
    export_sales(load_table(spark, small, "shop_sales"), path)
    snapshot = read_sales_snapshot(spark, path)
    day = snapshot.filter("datetime IS NOT NULL").agg({"datetime": "max"}).first()[0].date()
    report = S.day_income(snapshot, day)
    plan = physical(report)
    assert re.search(r"PartitionFilters: \[[^\]]*month", plan)
    flat = S.day_income(load_table(spark, small, "shop_sales"), day)
    assert report.first() == flat.first()


def test_broadcast_needs_a_proven_size(spark):
    from tillsight.functions.joins import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    side = spark.range(10).withColumnRenamed("id", "k")

    def strategy(small_side):
        return physical(big.join(small_side, "k"))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in strategy(broadcast_if_small(side, limit_bytes=0))
        assert "BroadcastHashJoin" in strategy(broadcast_if_small(side))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
