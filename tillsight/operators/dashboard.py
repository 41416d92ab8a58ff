"""Daily profit and the owner's dashboard.

Sales and expenses are each aggregated to one row per day before they meet, so
the join is between two day-level tables (a few thousand rows for years of
trading), never between raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import money as M
from tillsight.operators import expenses as E
from tillsight.operators import sales as S


def daily_profit(sales: DataFrame, expenses: DataFrame, start=None, end=None) -> DataFrame:
    """Per business day with positive sales: sales, all expenses and net."""
    per_day_sales = S.daily_sales(sales, start, end)
    per_day_spent = E.daily_expenses(expenses, start, end)
    return (
        per_day_sales.join(per_day_spent, "date", "left")
        .select(
            "date",
            F.col("total_sales"),
            F.coalesce(F.col("total_expenses"), F.lit(0)).cast(M.TOTALS).alias("total_expenses"),
        )
        .filter(F.col("total_sales") > 0)
        .withColumn("net", (F.col("total_sales") - F.col("total_expenses")).cast(M.TOTALS))
    )


def best_and_worst_day(profit: DataFrame) -> DataFrame:
    """Highest-sales day (ties to the earliest date) and lowest-sales day (ties to
    the latest date), as one partial aggregate over the daily rows."""
    row = F.struct("date", "total_sales", "total_expenses", "net")
    best_key = F.struct(F.col("total_sales"), -F.unix_date(F.col("date")))
    worst_key = F.struct(F.col("total_sales"), -F.unix_date(F.col("date")))
    picked = profit.agg(
        F.count(F.lit(1)).alias("_days"),
        F.max_by(row, best_key).alias("best"),
        F.min_by(row, worst_key).alias("worst"),
    ).filter(F.col("_days") > 0)
    stacked = picked.select(F.expr("stack(2, 'best', best, 'worst', worst) as (which, r)"))
    return stacked.select("which", "r.date", "r.total_sales", "r.total_expenses", "r.net")
