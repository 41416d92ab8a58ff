"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file computes, over tables registered under their own
names (``shop_sales``, ``expenses``, ...), what the job of the same name returns
with its default parameters. The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("tillsight.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
