"""Sales and expense report jobs over a folder of shop tables.

Each job takes ``(spark, root)`` plus optional parameters and returns a lazy
DataFrame; nothing is collected except small scalar defaults (see ``params``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import dashboard as DB
from tillsight.operators import expenses as E
from tillsight.operators import sales as S
from tillsight.plans.params import busiest_customer, resolve_day
from tillsight.sources.tables import ShopTables


def most_ordered(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products with the highest total quantity over all sales."""
    return S.most_ordered(ShopTables(spark, root).sales, k)


def most_ordered_on_day(spark: SparkSession, root: str, day=None, k: int = 10) -> DataFrame:
    """The k products with the highest quantity on one business day (default: the latest)."""
    sales = ShopTables(spark, root).sales
    return S.most_ordered_on_day(sales, resolve_day(sales, day), k)


def top_spenders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k customers (exact name, null included) with the highest summed sale total."""
    return S.top_spenders(ShopTables(spark, root).sales, k)


def top_spenders_on_day(spark: SparkSession, root: str, day=None, k: int = 10) -> DataFrame:
    """The k customers with the highest summed total on one business day."""
    sales = ShopTables(spark, root).sales
    return S.top_spenders_on_day(sales, resolve_day(sales, day), k)


def daily_sales(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Income per business day, over an optional inclusive range."""
    return S.daily_sales(ShopTables(spark, root).sales, start, end)


def daily_expenses(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Expense amounts per date, every expense counted, over an optional range."""
    return E.daily_expenses(ShopTables(spark, root).expenses, start, end)


def daily_profit(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Sales, expenses and net per business day with positive sales."""
    t = ShopTables(spark, root)
    return DB.daily_profit(t.sales, t.expenses, start, end)


def best_and_worst_day(spark: SparkSession, root: str) -> DataFrame:
    """The highest- and lowest-sales days among the daily profit rows."""
    t = ShopTables(spark, root)
    return DB.best_and_worst_day(DB.daily_profit(t.sales, t.expenses))


def first_sale_time(spark: SparkSession, root: str) -> DataFrame:
    """The earliest stored sale time."""
    return S.first_sale_time(ShopTables(spark, root).sales)


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime computer and food spend and last visit per exact customer name."""
    return S.customer_totals(ShopTables(spark, root).sales)


def sales_with_member(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the id of each member of exactly its customer name."""
    t = ShopTables(spark, root)
    rows = t.sales.select(F.col("id").alias("sale_id"), "customer", "total", "datetime")
    return S.sales_with_member(rows, t.members).select(
        "sale_id", "customer", "member_id", "total", "datetime"
    )


def sales_on_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One business day's sales, newest id first, with positions."""
    sales = ShopTables(spark, root).sales
    return S.sales_on_day(sales, resolve_day(sales, day)).select(
        "id", "customer", "total", "credit", "mode_of_payment", "datetime", "position"
    )


def sales_in_range(spark: SparkSession, root: str, start=None, end=None,
                   customer: str | None = None) -> DataFrame:
    """Sales with member ids over an optional range and customer, newest first."""
    t = ShopTables(spark, root)
    return S.sales_in_range(t.sales, t.members, start, end, customer).select(
        "sale_id", "customer", "qty", "datetime", "computer", "credit", "total", "subtotal",
        "member_id", "position",
    )


def member_sales_on_day(spark: SparkSession, root: str, name: str | None = None,
                        day=None) -> DataFrame:
    """One customer's sales on one business day (default: that day's busiest customer)."""
    sales = ShopTables(spark, root).sales
    d = resolve_day(sales, day)
    who = name if name is not None else busiest_customer(sales, d)
    return S.member_sales_on_day(sales, who if who is not None else "", d).select(
        "id", "customer", "total", "computer", "subtotal", "credit", "datetime", "position"
    )


def sales_totals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Income, credit, computer, console and food sums over an optional range."""
    return S.sales_totals(ShopTables(spark, root).sales, start, end)


def day_income(spark: SparkSession, root: str, day=None) -> DataFrame:
    """A business day's income, overall and for exact cash and gcash payments."""
    sales = ShopTables(spark, root).sales
    return S.day_income(sales, resolve_day(sales, day))


def expense_total(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Expense sums on the three bases (all, not on credit, settled)."""
    return E.expense_total(ShopTables(spark, root).expenses, start, end)


def day_summary(spark: SparkSession, root: str, day=None) -> DataFrame:
    """End-of-day report: income, non-credit expenses, net and revenue parts."""
    t = ShopTables(spark, root)
    return S.day_summary(t.sales, t.expenses, resolve_day(t.sales, day))


def overall_summary(spark: SparkSession, root: str) -> DataFrame:
    """All-time income, revenue parts, settled expenses, net and sale count."""
    t = ShopTables(spark, root)
    return S.overall_summary(t.sales, t.expenses)


def range_summary(spark: SparkSession, root: str, start=None, end=None,
                  customer: str | None = None) -> DataFrame:
    """Income, shop-wide settled expenses, net and parts for a range and customer."""
    t = ShopTables(spark, root)
    return S.range_summary(t.sales, t.expenses, start, end, customer)


def member_day_summary(spark: SparkSession, root: str, name: str | None = None,
                       day=None) -> DataFrame:
    """One customer's income, computer, food and credit sums on one day."""
    sales = ShopTables(spark, root).sales
    d = resolve_day(sales, day)
    who = name if name is not None else busiest_customer(sales, d)
    return S.member_day_summary(sales, who if who is not None else "", d)


def credit_sale_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of sales with a non-null, non-zero credit amount."""
    return S.credit_sale_count(ShopTables(spark, root).sales)


def sales_page(spark: SparkSession, root: str, page: int = 1, limit: int = 10) -> DataFrame:
    """One page of sale-member rows, highest credit first, unknown credit first."""
    t = ShopTables(spark, root)
    return S.sales_page(t.sales, t.members, page, limit)


def day_sales_listing(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One business day's sale-member rows in the sales page order, unpaged."""
    t = ShopTables(spark, root)
    return S.day_sales_listing(t.sales, t.members, resolve_day(t.sales, day))


def sales_credit_first(spark: SparkSession, root: str) -> DataFrame:
    """All sales, positive credit first, then newest id."""
    return S.sales_credit_first(ShopTables(spark, root).sales)


def page_info(spark: SparkSession, root: str, page: int = 1, limit: int = 10) -> DataFrame:
    """Record count, page count and page number for sales, expenses and members."""
    t = ShopTables(spark, root)
    return S.page_info({"sales": t.sales, "expenses": t.expenses, "members": t.members},
                       page, limit)


def expenses_page(spark: SparkSession, root: str, page: int = 1, limit: int = 10) -> DataFrame:
    """One page of expenses: unknown credit, unpaid, paid; newest id first."""
    return E.expenses_page(ShopTables(spark, root).expenses, page, limit)


def expenses_by_payer(spark: SparkSession, root: str, paid_by: str | None = None) -> DataFrame:
    """A payer's expenses (or all) with their outstanding credit total."""
    return E.expenses_by_payer(ShopTables(spark, root).expenses, paid_by)


def expenses_in_range(spark: SparkSession, root: str, start=None, end=None,
                      paid_by: str | None = None) -> DataFrame:
    """Expenses by optional payer and inclusive date range, newest date first."""
    return E.expenses_in_range(ShopTables(spark, root).expenses, start, end, paid_by)


def outstanding_credit(spark: SparkSession, root: str, paid_by: str | None = None) -> DataFrame:
    """Amount and count of unpaid expenses, for one payer or all."""
    return E.outstanding_credit(ShopTables(spark, root).expenses, paid_by)


def expense_range_summary(spark: SparkSession, root: str, start=None, end=None,
                          paid_by: str | None = None) -> DataFrame:
    """Total and unpaid expense amounts for an optional payer and range."""
    return E.expense_range_summary(ShopTables(spark, root).expenses, start, end, paid_by)


def order_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Per sale, the summed whole-number basket quantity."""
    return S.order_quantity(ShopTables(spark, root).sales)


def qty_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose stored item count differs from the basket sum."""
    return S.qty_mismatches(ShopTables(spark, root).sales)


def daily_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and income per business day and exact payment mode."""
    return S.daily_payment_mix(ShopTables(spark, root).sales)


def product_daily_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and distinct sales per product and business day."""
    return S.product_daily_quantities(ShopTables(spark, root).sales)


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids stored on two or more sales."""
    return S.duplicate_transactions(ShopTables(spark, root).sales)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every stored basket flattened to one row per object line."""
    from tillsight.functions.basket import basket_lines

    sales = ShopTables(spark, root).sales.select("id", "datetime", "orders_json")
    return basket_lines(sales, "id", "datetime").select(
        "id", "datetime", "line_no", "product", "quantity"
    )


def approx_most_ordered(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Heavy-hitter estimate of the top products (see ``operators.sketch``)."""
    from tillsight.operators.sketch import approx_top_products

    return approx_top_products(ShopTables(spark, root).sales, k)


def dashboard(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The owner's dashboard as one long table of sections.

    Sections: ``top_products_today``, ``top_products``, ``daily_profit``,
    ``best_day``, ``worst_day``, ``top_spenders``, ``member_totals`` (members
    whose totals were refreshed from sales) and ``first_sale``. Each row has a
    position within its section, a label (product, customer, member name or
    day), a quantity and up to three amounts, plus a date or time where one
    applies. Nothing is written: the refreshed totals are computed, not stored.
    """
    from tillsight.operators.members import refresh_members

    t = ShopTables(spark, root)
    d = resolve_day(t.sales, day)
    profit = DB.daily_profit(t.sales, t.expenses)

    def section(name: str, df: DataFrame, position, label, quantity=None, amount1=None,
                amount2=None, amount3=None, date=None, at=None) -> DataFrame:
        def col(c, dtype):
            return (c if c is not None else F.lit(None)).cast(dtype)
        return df.select(
            F.lit(name).alias("section"), col(position, "bigint").alias("position"),
            col(label, "string").alias("label"), col(quantity, "bigint").alias("quantity"),
            col(amount1, "decimal(20,2)").alias("amount1"),
            col(amount2, "decimal(20,2)").alias("amount2"),
            col(amount3, "decimal(20,2)").alias("amount3"),
            col(date, "date").alias("date"), col(at, "timestamp_ntz").alias("at"),
        )

    parts = [
        section("top_products_today", S.most_ordered_on_day(t.sales, d), F.col("rank"),
                F.col("product"), F.col("total_quantity")),
        section("top_products", S.most_ordered(t.sales), F.col("rank"), F.col("product"),
                F.col("total_quantity")),
        section("daily_profit", profit, F.lit(None), F.col("date").cast("string"), None,
                F.col("total_sales"), F.col("total_expenses"), F.col("net"), F.col("date")),
    ]
    extremes = DB.best_and_worst_day(profit)
    for which in ("best", "worst"):
        parts.append(section(f"{which}_day", extremes.filter(F.col("which") == which),
                             F.lit(1), F.col("date").cast("string"), None,
                             F.col("total_sales"), F.col("total_expenses"), F.col("net"),
                             F.col("date")))
    parts.append(section("top_spenders", S.top_spenders(t.sales), F.col("rank"),
                         F.col("customer"), None, F.col("total"), F.col("subtotal"),
                         F.col("computer")))
    refreshed = refresh_members(t.members, t.sales).filter("refreshed")
    parts.append(section("member_totals", refreshed, F.col("id"), F.col("name"), None,
                         F.col("total_load"), F.col("coffee"), F.col("total_spent"),
                         None, F.col("last_spent")))
    parts.append(section("first_sale", S.first_sale_time(t.sales), F.lit(1), F.lit(None),
                         at=F.col("first_sale")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_report(spark: SparkSession, root: str, page: int = 1, limit: int = 10,
                 day=None) -> DataFrame:
    """The sales report screen as one long table of sections.

    ``page`` and ``day_listing`` rows carry a sale with its member id;
    ``day_summary``, ``overall_summary``, ``page_info`` and ``credit_count``
    rows carry one named metric each (``metric``, ``value``).
    """
    t = ShopTables(spark, root)
    d = resolve_day(t.sales, day)
    sale_cols = ["sale_id", "customer", "member_id", "credit", "total", "subtotal", "computer",
                 "datetime"]

    def listing(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("section"), F.col("position").cast("bigint"),
                         *sale_cols, F.lit(None).cast("string").alias("metric"),
                         F.lit(None).cast("decimal(38,2)").alias("value"))

    def metrics(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
        stack = f"stack({len(cols)}, " + ", ".join(
            f"'{c}', CAST(`{c}` AS DECIMAL(38,2))" for c in cols) + ") as (metric, value)"
        rows = df.select(F.expr(stack))
        return rows.select(
            F.lit(name).alias("section"), F.lit(None).cast("bigint").alias("position"),
            *[F.lit(None).cast(t.sales.schema[c].dataType if c in t.sales.columns else
                                "bigint" if c in ("sale_id", "member_id") else "string").alias(c)
              for c in sale_cols],
            "metric", "value",
        )

    summary = S.day_summary(t.sales, t.expenses, d)
    overall = S.overall_summary(t.sales, t.expenses)
    info = S.page_info({"sales": t.sales}, page, limit)
    parts = [
        listing("page", S.sales_page(t.sales, t.members, page, limit)),
        listing("day_listing", S.day_sales_listing(t.sales, t.members, d)),
        metrics("day_summary", summary, summary.columns),
        metrics("overall_summary", overall, overall.columns),
        metrics("page_info", info, ["records", "pages", "page"]),
        metrics("credit_count", S.credit_sale_count(t.sales), ["credit_count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expense_payer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paid, unpaid and unknown-credit expense totals per payer."""
    return E.expense_payer_mix(ShopTables(spark, root).expenses)


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales and income by weekday and hour of the shop's wall time."""
    return S.hourly_sales_profile(ShopTables(spark, root).sales)
