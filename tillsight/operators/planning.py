"""What to stock, what to order and what sells together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import dates as D
from tillsight.functions import json as J
from tillsight.functions.basket import basket_elements, basket_lines
from tillsight.functions.partitioning import spread
from tillsight.operators import ledger as L


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than by chance."""
    names = F.transform(basket_elements(F.col("orders_json")), lambda el: F.when(
        J.is_object(el), J.any_text(J.member(el, "product"))))
    baskets = (spread(sales.select("orders_json"))
               .select(F.array_sort(F.array_distinct(F.filter(names, lambda n: n.isNotNull())))
                       .alias("names")).filter("size(names) > 0"))
    # Each product is also paired with itself, which counts the sales that hold it.
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 1, F.size("names")),
        lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    counts = (baskets.select(F.inline(pairs)).groupBy("product_a", "product_b")
              .agg(F.count(F.lit(1)).alias("sales")))
    own = F.when(F.col("product_a") == F.col("product_b"), F.col("sales"))
    with_a = F.max(own).over(Window.partitionBy("product_a"))
    with_b = F.max(own).over(Window.partitionBy("product_b"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    both = F.col("sales").cast("double")
    return (counts.withColumn("with_a", with_a).withColumn("with_b", with_b)
            .filter("product_a <> product_b")
            .select("product_a", "product_b", "sales", (both / F.col("with_a")).alias("share_a"),
                    (both / F.col("with_b")).alias("share_b"),
                    (both * total / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift")))


def reorder_plan(moves: DataFrame, inventory: DataFrame, days: int = 28,
                 threshold: int = 50) -> DataFrame:
    """Per supply: stock, use in the last ``days`` days, days left and how much to order."""
    valid = (L.validate_moves(moves).filter("reject_reason IS NULL")
             .withColumn("day", F.to_date(D.shop_wall_time(F.col("ts")))))
    last = valid.agg(F.max("day")).scalar()
    used = (valid.filter((F.col("kind") == "use") & (F.col("day") > F.date_sub(last, days)))
            .groupBy("item").agg(F.sum("quantity").alias("used")))
    current = L.stock_ledger(moves, inventory).groupBy("item").agg(
        F.max_by("stock_after", "seq").alias("stock"))
    stock = F.coalesce("stock", "opening")
    return (L.opening_stock(inventory).join(current, "item", "left").join(used, "item", "left")
            .select("item", stock.alias("stock"), F.coalesce("used", F.lit(0)).alias("used"))
            .select("item", "stock", "used",
                    F.when(F.col("used") > 0, F.col("stock").cast("double") * days / F.col("used"))
                    .alias("days_left"),
                    F.greatest(F.col("used") - F.col("stock"), F.lit(0)).alias("to_order"),
                    (F.col("stock") < threshold).alias("low")))


def daily_quantities(sales: DataFrame) -> DataFrame:
    """Quantity sold per product and day; lines without a quantity count as 0."""
    lines = basket_lines(sales.filter("datetime IS NOT NULL").select("datetime", "orders_json"),
                         "datetime")
    return (lines.filter("product IS NOT NULL")
            .groupBy("product", F.to_date("datetime").alias("date"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")))


def forecast_demand(daily: DataFrame, first: dt.date, start: dt.date, days: int = 28) -> DataFrame:
    """Expected quantity per product on each of ``days`` days from ``start``.

    A product's mean quantity a day between ``first`` and ``start``, times how the
    whole shop's sales on that weekday compare with those of all days.
    """
    known = daily.filter(F.col("date") < F.lit(start))
    span = max((start - first).days, 1)
    means = known.groupBy("product").agg((F.sum("quantity") / span).alias("mean"))
    weekdays = [0] * 7
    for i in range(span):
        weekdays[(first + dt.timedelta(i)).isoweekday() % 7] += 1
    share = F.try_divide("sold", F.sum("sold").over(Window.partitionBy()))
    factors = (known.groupBy(F.dayofweek("date").alias("weekday")).agg(F.sum("quantity").alias("sold"))
               .select("weekday", (share * span / F.element_at(
                   F.array(*[F.lit(max(n, 1)) for n in weekdays]), F.col("weekday"))).alias("factor")))
    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days - 1)))
    return (means.select("product", "mean", F.explode(dates).alias("date"))
            .withColumn("weekday", F.dayofweek("date"))
            .join(F.broadcast(factors), "weekday", "left")
            # More may have come back of a product than was sold.
            .select("product", "date", F.greatest(F.col("mean") * F.col("factor"), F.lit(0.0))
                    .alias("forecast")))


def demand_forecast(sales: DataFrame, days: int = 28) -> DataFrame:
    """The last ``days`` days as forecast from the days before, beside what was sold."""
    first, last = sales.agg(F.min(F.to_date("datetime")), F.max(F.to_date("datetime"))).first()
    last = last or dt.date(1970, 1, 1)
    start = last - dt.timedelta(days - 1)
    daily = daily_quantities(sales)
    return (forecast_demand(daily, min(first or start, start), start, days)
            .join(daily.filter(F.col("date") >= F.lit(start)), ["product", "date"], "left")
            .select("product", "date", F.coalesce("quantity", F.lit(0)).alias("actual"), "forecast"))


def next_weeks(sales: DataFrame, days: int = 28) -> DataFrame:
    """Forecasts for the ``days`` days after the latest sale, learned from all sales."""
    first, last = sales.agg(F.min(F.to_date("datetime")), F.max(F.to_date("datetime"))).first()
    last = last or dt.date(1970, 1, 1)
    return forecast_demand(daily_quantities(sales), first or last, last + dt.timedelta(1), days)
