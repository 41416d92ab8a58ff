"""Money arithmetic and formatting.

Amounts are exact decimals. Rounding to cents is half away from zero, which is
what Spark's ``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(10,2)"
TOTALS = "decimal(20,2)"


def cents(value: Column, dtype: str = CENTS) -> Column:
    """Round half away from zero to two places; values that do not fit give null."""
    return F.round(value, 2).try_cast(dtype)


def total(value: Column) -> Column:
    """Sum of a money column, nulls skipped, null when every value is null."""
    return F.sum(value).cast(TOTALS)


def total_or_zero(value: Column) -> Column:
    """Sum of a money column, nulls skipped, 0 over no values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTALS)


def total_where(condition: Column, value: Column) -> Column:
    """Conditional sum that is 0 over no matching values."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(TOTALS)


def display(value: Column) -> Column:
    """Money as text such as ``1,234.50``; null shows as ``0.00``.

    Rounds half away from zero first, since ``format_number`` rounds half even.
    """
    return F.format_number(F.round(F.coalesce(value, F.lit(0)).cast("decimal(38,10)"), 2), 2)
