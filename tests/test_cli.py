"""The command line runs jobs and persists table changes."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillsight.__main__ import main


def test_lists_run_and_write_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split("\n")
    assert "run   most_ordered" in listed and "write ingest_sales" in listed


def test_runs_a_job_to_parquet_and_refuses_to_overwrite(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="tillsight-cli-"), "low")
    assert main(["run", "low_stock_count", small, "--out", out]) == 0
    assert spark.read.parquet(out).first()["low_count"] >= 0
    with pytest.raises(Exception):
        main(["run", "low_stock_count", small, "--out", out])


def test_runs_a_job_with_parameters(spark, small, capsys):
    assert main(["run", "daily_sales", small, "--param", "start=2024-01-01",
                 "--param", "end=2024-01-31", "--show", "3"]) == 0
    assert "total_sales" in capsys.readouterr().out


def test_writes_a_table_change(spark, small):
    out = tempfile.mkdtemp(prefix="tillsight-cli-write-")
    assert main(["write", "delete_members", small, out, "--param", "ids=1,2"]) == 0
    assert spark.read.parquet(os.path.join(out, "members.parquet")).filter("id IN (1, 2)").count() == 0
