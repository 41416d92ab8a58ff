"""Every job with reference SQL returns the same rows as that SQL in DuckDB.

Run over the smallest table folder and over the folder of odd rows (nulls,
repeated rows and keys, malformed text).
"""

from __future__ import annotations

import pytest

from oracle_support import as_bag, duckdb_rows, spark_rows
from tillsight.plans import reports, shop
from tillsight.plans.oracle import oracle_queries
from tillsight.streaming import streams

ORACLES = oracle_queries()


def job(name: str):
    for module in (reports, shop, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    cols, got = spark_rows(job(name)(spark, root))
    ref_cols, want = duckdb_rows(root, ORACLES[name])
    assert cols == list(ref_cols)
    assert as_bag(got) == as_bag(want)
