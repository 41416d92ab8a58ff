"""Expense reports.

``credit`` on an expense is a flag: true while unpaid. Three bases are used for
totals: ``all`` (every expense), ``not_credit`` (credit false or null) and
``settled`` (credit exactly false); the last two differ on null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import dates as D
from tillsight.functions import money as M
from tillsight.functions.ordering import page, with_position

BASES = ("all", "not_credit", "settled")

# Unknown credit first, then unpaid, then paid.
def credit_order() -> list[Column]:
    return [F.col("credit").desc_nulls_first(), F.col("id").desc()]


LISTED = ["position", "id", "expense", "date", "amount", "credit", "paid_by"]


def basis_predicate(basis: str) -> Column:
    credit = F.col("credit")
    if basis == "all":
        return F.lit(True)
    if basis == "not_credit":
        return ~credit.eqNullSafe(True)
    if basis == "settled":
        return credit.eqNullSafe(False)
    raise ValueError(f"unknown expense basis {basis!r}; expected one of {BASES}")


def _filtered(expenses: DataFrame, start=None, end=None, paid_by: str | None = None) -> DataFrame:
    rows = expenses
    in_range = D.date_in_days(F.col("date"), start, end)
    if in_range is not None:
        rows = rows.filter(in_range)
    if paid_by is not None:
        rows = rows.filter(F.col("paid_by") == F.lit(paid_by))
    return rows


def expense_total(expenses: DataFrame, start=None, end=None) -> DataFrame:
    """One row per basis with the summed amount, in one pass over the table."""
    sums = _filtered(expenses, start, end).agg(
        *[M.total_where(basis_predicate(b), F.col("amount")).alias(b) for b in BASES]
    )
    stack = "stack(3, " + ", ".join(f"'{b}', `{b}`" for b in BASES) + ") as (basis, total)"
    return sums.select(F.expr(stack))


def daily_expenses(expenses: DataFrame, start=None, end=None) -> DataFrame:
    """Summed amount per expense date, every expense counted."""
    return (
        _filtered(expenses.filter(F.col("date").isNotNull()), start, end)
        .groupBy("date")
        .agg(M.total_or_zero(F.col("amount")).alias("total_expenses"))
    )


def outstanding_credit(expenses: DataFrame, paid_by: str | None = None) -> DataFrame:
    """Amount and count of expenses whose credit is true."""
    unpaid = _filtered(expenses, paid_by=paid_by).filter(F.col("credit").eqNullSafe(True))
    return unpaid.agg(
        M.total_or_zero(F.col("amount")).alias("total_credit"),
        F.count(F.lit(1)).alias("credit_count"),
    )


def expense_range_summary(expenses: DataFrame, start=None, end=None,
                          paid_by: str | None = None) -> DataFrame:
    rows = _filtered(expenses, start, end, paid_by)
    return rows.agg(
        M.total_or_zero(F.col("amount")).alias("total_amount"),
        M.total_where(F.col("credit").eqNullSafe(True), F.col("amount")).alias("total_credit"),
    )


def expenses_page(expenses: DataFrame, page_no: int = 1, limit: int = 10) -> DataFrame:
    rows = expenses.select("id", "expense", "date", "amount", "credit", "paid_by")
    return page(rows, credit_order(), page_no, limit).select(*LISTED)


def expenses_by_payer(expenses: DataFrame, paid_by: str | None = None) -> DataFrame:
    """A payer's expenses (or all), with that selection's outstanding credit."""
    rows = _filtered(expenses, paid_by=paid_by).select(
        "id", "expense", "date", "amount", "credit", "paid_by"
    )
    owed = rows.agg(
        M.total_where(F.col("credit").eqNullSafe(True), F.col("amount")).alias("outstanding")
    ).scalar()
    listed = with_position(rows, credit_order())
    return listed.select(*LISTED, owed.alias("outstanding"))


def expenses_in_range(expenses: DataFrame, start=None, end=None,
                      paid_by: str | None = None) -> DataFrame:
    rows = _filtered(expenses, start, end, paid_by).select(
        "id", "expense", "date", "amount", "credit", "paid_by"
    )
    listed = with_position(rows, [F.col("date").desc_nulls_last(), F.col("id").desc()])
    return listed.select(*LISTED)


def expense_payer_mix(expenses: DataFrame) -> DataFrame:
    """Per expense month (from the date) and exact payer: paid, unpaid and
    unknown-credit totals and the number of expenses. Rows without a date are
    left out."""
    credit = F.col("credit")
    return (
        expenses.filter(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"), F.col("paid_by"))
        .agg(
            M.total_where(credit.eqNullSafe(False), F.col("amount")).alias("paid"),
            M.total_where(credit.eqNullSafe(True), F.col("amount")).alias("unpaid"),
            M.total_where(credit.isNull(), F.col("amount")).alias("unknown"),
            F.count(F.lit(1)).alias("expenses"),
        )
    )
