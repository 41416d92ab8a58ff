"""Basket lines from the stored JSON basket text.

Rules shared by every basket query:

* only a basket that parses as a JSON array gives lines (null, an object, a
  scalar, unreadable text and ``[]`` give none);
* each element keeps its 1-based position in the array as ``line_no``, counting
  every element; only object elements become lines;
* ``product`` is the element's product as text (null when absent or JSON null);
* ``quantity`` is a whole number (an integral JSON number or digit text), else null.

Parsing happens once per sale inside the JVM (VARIANT), followed by a
``posexplode``: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import json as J
from tillsight.functions.partitioning import spread


def basket_elements(orders_json: Column) -> Column:
    """ARRAY<VARIANT> of the basket's elements, null unless the text is a JSON array."""
    return J.as_array(J.parse(orders_json))


def basket_lines(sales: DataFrame, *keep: str, objects_only: bool = True) -> DataFrame:
    """One row per basket line: the kept sale columns, line_no, product, quantity."""
    exploded = spread(sales).select(
        *keep,
        F.posexplode(basket_elements(F.col("orders_json"))).alias("_pos", "_el"),
    )
    if objects_only:
        exploded = exploded.filter(J.is_object(F.col("_el")))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        J.any_text(J.member(F.col("_el"), "product")).alias("product"),
        J.whole(J.member(F.col("_el"), "quantity")).alias("quantity"),
    )


def counted_lines(sales: DataFrame, *keep: str) -> DataFrame:
    """Lines that count toward quantities: product and quantity both present."""
    return basket_lines(sales, *keep).filter(
        F.col("product").isNotNull() & F.col("quantity").isNotNull()
    )


def counted_lines_marked(sales: DataFrame, *keep: str) -> DataFrame:
    """Counted lines (product and quantity present) with ``first_in_sale``: true
    on the first counted line of each product within its sale.

    The flag is computed per sale row before the explode, so counting distinct
    sales per product needs no extra shuffle by sale id. The per-sale arrays
    are built in separate projection steps so each is computed once.
    """
    elements = basket_elements(F.col("orders_json"))
    typed = F.transform(elements, lambda el: F.when(
        J.is_object(el),
        F.struct(J.any_text(J.member(el, "product")).alias("product"),
                 J.whole(J.member(el, "quantity")).alias("quantity"))))
    counted = spread(sales).select(*keep, F.filter(
        typed, lambda line: line["product"].isNotNull() & line["quantity"].isNotNull()
    ).alias("_lines"))
    named = counted.select(*keep, "_lines",
                           F.transform("_lines", lambda line: line["product"]).alias("_names"))
    marked = F.transform("_lines", lambda line, i: F.struct(
        line["product"].alias("product"), line["quantity"].alias("quantity"),
        (F.array_position(F.col("_names"), line["product"]) == i + 1).alias("first_in_sale")))
    return named.select(*keep, F.inline(marked))


def basket_quantity(orders_json: Column) -> Column:
    """Sum of the whole-number quantities of a basket's object elements, computed
    per row with a higher-order function (no explode, no shuffle); null when there
    is no such quantity."""
    elements = basket_elements(orders_json)
    quantities = F.transform(
        elements,
        lambda el: F.when(J.is_object(el), J.whole(J.member(el, "quantity"))),
    )
    present = F.filter(quantities, lambda q: q.isNotNull())
    return F.when(
        F.size(present) > 0,
        F.aggregate(present, F.lit(0).cast("bigint"), lambda acc, q: acc + q),
    )
