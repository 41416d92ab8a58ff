"""Default report parameters derived from the data.

A report for "today" uses the latest business day that has a sale, which is
the shop's current day when the tables are up to date. Each default is one
scalar computed by a small aggregate job; passing the value explicitly skips
that job. Resolving it to a literal lets the day filter reach the Parquet
reader as a pushed predicate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import dates as D
from tillsight.operators.sales import sales_on_day_rows


def latest_day(sales: DataFrame) -> _dt.date | None:
    row = sales.agg(F.max("datetime").alias("last")).first()
    return None if row is None or row["last"] is None else row["last"].date()


def resolve_day(sales: DataFrame, day=None) -> _dt.date:
    if day is not None:
        return D.as_date(day)
    found = latest_day(sales)
    # With no dated sale at all, any day gives the same empty report.
    return found if found is not None else _dt.date(1970, 1, 1)


def busiest_customer(sales: DataFrame, day) -> str | None:
    """The customer with the most sales on ``day`` (ties to the lowest name)."""
    row = (
        sales_on_day_rows(sales, day)
        .filter(F.col("customer").isNotNull())
        .groupBy("customer").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("customer").asc())
        .select("customer").first()
    )
    return None if row is None else row["customer"]


def member_with_sales(members: DataFrame, sales: DataFrame) -> int | None:
    """The lowest member id whose name has at least one sale."""
    names = sales.select(F.col("customer").alias("name")).filter(F.col("name").isNotNull())
    row = members.join(names.distinct(), "name", "left_semi").agg(F.min("id").alias("id")).first()
    return None if row is None else row["id"]
