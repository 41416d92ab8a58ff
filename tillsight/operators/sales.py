"""Sales reports: totals, day and range summaries, daily series, rankings and
listings.

Every total is one aggregate over one scan, so Spark computes all measures of
a report in a single pass with partial (map-side) aggregation. Date ranges are
predicates on the raw ``datetime`` column, so they reach the Parquet reader.
Totals are taken before any join with members, so members who share a name
never repeat a sale's amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import dates as D
from tillsight.functions import money as M
from tillsight.functions.basket import basket_quantity, counted_lines, counted_lines_marked
from tillsight.functions.joins import null_safe_left_join
from tillsight.functions.ordering import page, top_k, with_position
from tillsight.functions.partitioning import spread

CASH = "cash"
GCASH = "gcash"


def _where(df: DataFrame, predicate: Column | None) -> DataFrame:
    return df if predicate is None else df.filter(predicate)


def _month_pruned(sales: DataFrame, start, end) -> DataFrame:
    """On a month-partitioned snapshot (a ``month`` column), add the months the
    days fall in, so whole partitions are skipped before any file is opened."""
    bounds = D.day_bounds(start, end)
    if bounds is None or "month" not in sales.columns:
        return sales
    lo, hi = bounds
    return sales.filter(F.col("month").between(lo.strftime("%Y-%m"), hi.strftime("%Y-%m")))


def sales_on_day_rows(sales: DataFrame, day) -> DataFrame:
    return _month_pruned(sales, day, day).filter(D.on_day(F.col("datetime"), day))


def sales_in_days(sales: DataFrame, start=None, end=None) -> DataFrame:
    return _where(_month_pruned(sales, start, end),
                  D.wall_time_in_days(F.col("datetime"), start, end))


# ----------------------------------------------------------------- aggregates

def sales_totals(sales: DataFrame, start=None, end=None) -> DataFrame:
    """income, credit, computer, ps4 and food_and_drinks over an optional range."""
    return sales_in_days(sales, start, end).agg(
        M.total_or_zero(F.col("total")).alias("income"),
        M.total_or_zero(F.col("credit")).alias("credit"),
        M.total_or_zero(F.col("computer")).alias("computer"),
        M.total_or_zero(F.col("ps4")).alias("ps4"),
        M.total_or_zero(F.col("subtotal")).alias("food_and_drinks"),
    )


def day_income(sales: DataFrame, day) -> DataFrame:
    """A day's income overall and for exact 'cash' and 'gcash' payments."""
    mode = F.col("mode_of_payment")
    return sales_on_day_rows(sales, day).agg(
        M.total_or_zero(F.col("total")).alias("income"),
        M.total_where(mode == CASH, F.col("total")).alias("cash"),
        M.total_where(mode == GCASH, F.col("total")).alias("gcash"),
    )


def credit_sale_count(sales: DataFrame) -> DataFrame:
    """Number of sales with a non-null, non-zero credit amount."""
    c = F.col("credit")
    return sales.agg(F.count_if(c.isNotNull() & (c != 0)).cast("bigint").alias("credit_count"))


def first_sale_time(sales: DataFrame) -> DataFrame:
    return sales.agg(F.min("datetime").alias("first_sale"))


def daily_sales(sales: DataFrame, start=None, end=None) -> DataFrame:
    """Income per business day with at least one sale."""
    return (
        sales_in_days(sales.filter(F.col("datetime").isNotNull()), start, end)
        .groupBy(D.business_day(F.col("datetime")).alias("date"))
        .agg(M.total_or_zero(F.col("total")).alias("total_sales"))
    )


def daily_payment_mix(sales: DataFrame) -> DataFrame:
    """Per business day and exact payment mode: number of sales and income."""
    return (
        sales.filter(F.col("datetime").isNotNull())
        .groupBy(D.business_day(F.col("datetime")).alias("date"), F.col("mode_of_payment"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            M.total_or_zero(F.col("total")).alias("income"),
        )
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per exact customer name: total_load (computer), coffee (subtotal), their sum
    as total_spent (ps4 left out) and the last visit."""
    return (
        sales.groupBy("customer")
        .agg(
            M.total(F.col("computer")).alias("total_load"),
            M.total(F.col("subtotal")).alias("coffee"),
            F.max("datetime").alias("last_spent"),
        )
        .select(
            "customer", "total_load", "coffee",
            (F.col("total_load") + F.col("coffee")).cast(M.TOTALS).alias("total_spent"),
            "last_spent",
        )
    )


def duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Transaction ids stored on two or more sales."""
    return (
        sales.filter(F.col("transactionid").isNotNull())
        .groupBy("transactionid")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(F.col("sales") >= 2)
    )


def order_quantity(sales: DataFrame) -> DataFrame:
    """Per sale, the summed whole-number basket quantity (null when none)."""
    return spread(sales).select("id", basket_quantity(F.col("orders_json")).alias("basket_qty"))


def qty_mismatches(sales: DataFrame) -> DataFrame:
    """Sales whose stored qty differs from the basket sum (one-sided null differs)."""
    return (
        spread(sales).select("id", "qty",
                             basket_quantity(F.col("orders_json")).alias("basket_qty"))
        .filter(~F.col("qty").cast("bigint").eqNullSafe(F.col("basket_qty")))
    )


# ------------------------------------------------------------------ summaries

def _expense_sum(expenses: DataFrame, predicate: Column | None, name: str) -> DataFrame:
    return _where(expenses, predicate).agg(M.total_or_zero(F.col("amount")).alias(name))


def day_summary(sales: DataFrame, expenses: DataFrame, day) -> DataFrame:
    """End-of-day report. Expenses count when dated ``day`` and not on credit
    (credit false or null)."""
    mode = F.col("mode_of_payment")
    day_sales = sales_on_day_rows(sales, day).agg(
        M.total_or_zero(F.col("total")).alias("income"),
        M.total_or_zero(F.col("computer")).alias("computer"),
        M.total_or_zero(F.col("ps4")).alias("ps4"),
        M.total_or_zero(F.col("subtotal")).alias("food_and_drinks"),
        M.total_or_zero(F.col("credit")).alias("credit"),
        M.total_where(mode == CASH, F.col("total")).alias("cash"),
        M.total_where(mode == GCASH, F.col("total")).alias("gcash"),
    )
    d = D.as_date(day)
    spent = _expense_sum(
        expenses,
        (F.col("date") == D.date_literal(d)) & ~F.col("credit").eqNullSafe(True),
        "expenses",
    ).scalar()
    return day_sales.select(
        "income", spent.alias("expenses"),
        (F.col("income") - spent).cast(M.TOTALS).alias("net"),
        "computer", "ps4", "food_and_drinks", "credit", "cash", "gcash",
    )


def overall_summary(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """All-time income and parts, settled expenses (credit false), net, count."""
    totals = sales.agg(
        M.total_or_zero(F.col("total")).alias("income"),
        M.total_or_zero(F.col("credit")).alias("credit"),
        M.total_or_zero(F.col("computer")).alias("computer"),
        M.total_or_zero(F.col("ps4")).alias("ps4"),
        M.total_or_zero(F.col("subtotal")).alias("food_and_drinks"),
        F.count(F.lit(1)).alias("records"),
    )
    spent = _expense_sum(expenses, F.col("credit") == F.lit(False), "expenses").scalar()
    return totals.select(
        "income", "credit", "computer", "ps4", "food_and_drinks", spent.alias("expenses"),
        (F.col("income") - spent).cast(M.TOTALS).alias("net"),
        "records",
    )


def range_summary(sales: DataFrame, expenses: DataFrame, start=None, end=None,
                  customer: str | None = None) -> DataFrame:
    """Income and parts for a range and customer; the whole shop's settled
    expenses in the same range; no ps4."""
    rows = sales_in_days(sales, start, end)
    if customer is not None:
        rows = rows.filter(F.col("customer") == F.lit(customer))
    totals = rows.agg(
        M.total_or_zero(F.col("total")).alias("income"),
        M.total_or_zero(F.col("computer")).alias("computer"),
        M.total_or_zero(F.col("subtotal")).alias("food_and_drinks"),
        M.total_or_zero(F.col("credit")).alias("credit"),
    )
    predicate = F.col("credit") == F.lit(False)
    in_range = D.date_in_days(F.col("date"), start, end)
    if in_range is not None:
        predicate = predicate & in_range
    spent = _expense_sum(expenses, predicate, "expenses").scalar()
    return totals.select(
        "income", spent.alias("expenses"),
        (F.col("income") - spent).cast(M.TOTALS).alias("net"),
        "computer", "food_and_drinks", "credit",
    )


def member_day_summary(sales: DataFrame, name: str, day) -> DataFrame:
    rows = sales_on_day_rows(sales, day).filter(F.col("customer") == F.lit(name))
    return rows.agg(
        M.total_or_zero(F.col("total")).alias("income"),
        M.total_or_zero(F.col("computer")).alias("computer"),
        M.total_or_zero(F.col("subtotal")).alias("food_and_drinks"),
        M.total_or_zero(F.col("credit")).alias("credit"),
    )


# ------------------------------------------------------------------- rankings

def product_quantities(sales: DataFrame) -> DataFrame:
    """Total quantity per exact product name over counted basket lines."""
    return (
        counted_lines(sales.select("orders_json"))
        .groupBy("product")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    )


def most_ordered(sales: DataFrame, k: int = 10) -> DataFrame:
    """Top k products by total quantity, ties by product ascending."""
    ranked = top_k(
        product_quantities(sales),
        [F.col("total_quantity").desc(), F.col("product").asc()],
        k,
    )
    return ranked.select("rank", "product", "total_quantity")


def most_ordered_on_day(sales: DataFrame, day, k: int = 10) -> DataFrame:
    return most_ordered(sales_on_day_rows(sales, day), k)


def product_daily_quantities(sales: DataFrame) -> DataFrame:
    """Quantity and number of distinct sales per business day and product."""
    lines = counted_lines_marked(
        sales.filter(F.col("datetime").isNotNull())
        .select(D.business_day(F.col("datetime")).alias("date"), "orders_json"),
        "date",
    )
    # One aggregate: each sale counts once per product through its first line.
    return lines.groupBy("date", "product").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_if("first_in_sale").alias("sales"),
    )


def spender_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer").agg(
        M.total(F.col("total")).alias("total"),
        M.total(F.col("subtotal")).alias("subtotal"),
        M.total(F.col("computer")).alias("computer"),
    )


def top_spenders(sales: DataFrame, k: int = 10) -> DataFrame:
    """Top k customers (exact text, null included) by summed total, nulls first."""
    ranked = top_k(
        spender_totals(sales),
        [F.col("total").desc_nulls_first(), F.col("customer").asc_nulls_first()],
        k,
    )
    return ranked.select("rank", "customer", "total", "subtotal", "computer")


def top_spenders_on_day(sales: DataFrame, day, k: int = 10) -> DataFrame:
    return top_spenders(sales_on_day_rows(sales, day), k)


# ------------------------------------------------------------------- listings

def sales_with_member(sales: DataFrame, members: DataFrame, id_col: str = "sale_id") -> DataFrame:
    """Every sale with the id of each member of exactly its customer name; walk-ins
    and null customers get null, shared names give one row per member."""
    names = members.select(F.col("name"), F.col("id").alias("member_id"))
    return null_safe_left_join(sales, names, "customer", "name", ["member_id"], id_col)


def sales_on_day(sales: DataFrame, day) -> DataFrame:
    rows = sales_on_day_rows(sales, day).select(
        "id", "customer", "total", "credit", "mode_of_payment", "datetime"
    )
    return with_position(rows, [F.col("id").desc()], dtype="int")


def member_sales_on_day(sales: DataFrame, name: str, day) -> DataFrame:
    rows = (
        sales_on_day_rows(sales, day)
        .filter(F.col("customer") == F.lit(name))
        .select("id", "customer", "total", "computer", "subtotal", "credit", "datetime")
    )
    return with_position(rows, [F.col("id").desc()], dtype="int")


def sales_in_range(sales: DataFrame, members: DataFrame, start=None, end=None,
                   customer: str | None = None) -> DataFrame:
    rows = sales_in_days(sales, start, end)
    if customer is not None:
        rows = rows.filter(F.col("customer") == F.lit(customer))
    rows = rows.select(
        F.col("id").alias("sale_id"), "customer", "qty", "datetime", "computer", "credit",
        "total", "subtotal",
    )
    joined = sales_with_member(rows, members)
    order = [F.col("datetime").desc_nulls_last(), F.col("sale_id").desc(),
             F.col("member_id").asc_nulls_first()]
    return with_position(joined, order, dtype="int")


def listing_order() -> list[Column]:
    return [F.col("credit").desc_nulls_first(), F.col("sale_id").desc(),
            F.col("member_id").asc_nulls_first()]


LISTING_COLUMNS = ["position", "sale_id", "customer", "member_id", "credit", "total",
                   "subtotal", "computer", "datetime"]


def _listing_rows(sales: DataFrame, members: DataFrame) -> DataFrame:
    rows = sales.select(F.col("id").alias("sale_id"), "customer", "credit", "total",
                        "subtotal", "computer", "datetime")
    return sales_with_member(rows, members)


def sales_page(sales: DataFrame, members: DataFrame, page_no: int = 1,
               limit: int = 10) -> DataFrame:
    """One page of sale-member rows, highest credit first (null first)."""
    return page(_listing_rows(sales, members), listing_order(), page_no, limit).select(
        *LISTING_COLUMNS
    )


def day_sales_listing(sales: DataFrame, members: DataFrame, day) -> DataFrame:
    rows = _listing_rows(sales_on_day_rows(sales, day), members)
    return with_position(rows, listing_order()).select(*LISTING_COLUMNS)


def sales_credit_first(sales: DataFrame) -> DataFrame:
    """All sales: positive credit first, then id descending."""
    rows = sales.select("id", "customer", "credit", "total")
    positive_first = F.when(F.col("credit") > 0, F.lit(0)).otherwise(F.lit(1))
    listed = with_position(rows.withColumn("_grp", positive_first),
                           [F.col("_grp").asc(), F.col("id").desc()])
    return listed.select("position", "id", "customer", "credit", "total")


def page_info(tables: dict[str, DataFrame], page_no: int = 1, limit: int = 10) -> DataFrame:
    """Record count, page count and page number per named table."""
    if limit < 1:
        raise ValueError("limit must be positive")
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("table_name"), "records"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts.select(
        "table_name", "records",
        F.ceil(F.col("records") / F.lit(limit)).cast("bigint").alias("pages"),
        F.lit(page_no).cast("int").alias("page"),
    )


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday .. 7 = Saturday) and hour of the shop's wall
    time: number of sales and their income. Sales without a time are left out."""
    return (
        sales.filter(F.col("datetime").isNotNull())
        .groupBy(F.dayofweek("datetime").alias("weekday"), F.hour("datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sales"), M.total_or_zero(F.col("total")).alias("income"))
    )
