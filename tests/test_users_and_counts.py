"""User edits and stock counts, followed one at a time."""

from __future__ import annotations

import tempfile

import pytest
from tillsight.plans import shop
from tillsight.plans import snapshots as W
from tillsight.sources.tables import ShopTables


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_user_edits_applied_one_at_a_time(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = ShopTables(spark, root)
    users = {r["id"]: (r["name"], r["email"], False) for r in t.load("users").collect()}
    for _, user, name, email in sorted({(r["seq"], r["id"], r["name"], r["email"])
                                        for r in t.load("user_edits").collect()}, key=lambda e: e[0]):
        if user in users and all(len((v or "")[:30] + (v or "")[30:].rstrip(" ")) <= 30
                                 for v in (name, email)):
            users[user] = (name and name[:30], email and email[:30], True)
    got = {r["id"]: tuple(r)[1:] for r in shop.update_users(spark, root).collect()}
    assert got == users


def test_user_edits_are_written_with_those_refused(spark, small):
    out = tempfile.mkdtemp(prefix="tillsight-users-")
    W.write_update_users(spark, small, out)
    t = ShopTables(spark, out)
    assert t.load("users").count() == ShopTables(spark, small).load("users").count()
    assert t.load("rejected_user_edits").filter("reject_reason IS NULL").count() == 0
    assert t.load("unknown_user_edits").join(t.load("users"), "id").count() == 0


def test_no_count_looks_ahead_over_all_later_moves(spark, small):
    plan = shop.stock_count_differences(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
