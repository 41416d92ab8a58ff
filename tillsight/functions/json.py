"""JSON field access on Spark's VARIANT type.

Request bodies and baskets arrive as JSON text whose field types vary from
client to client (a quantity as ``2``, ``"2"`` or ``1.5``; an amount as a
number or as text). Parsing once into a VARIANT keeps the original JSON type of
every value, so the rules below can tell a number from numeric text, an object
from an array, and an absent field from a JSON ``null``, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
INTEGRAL_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
# A closing bracket before another key or a closing brace.
MAY_END_EARLY = r'[\]}]\s*(,\s*"|\})'
DIGITS = r"^[0-9]+$"


def parse(text: Column) -> Column:
    """JSON text to VARIANT; unreadable text gives null.

    The parser stops at the end of the first value. Inside brackets of our own, text that
    follows the value is an error instead of being ignored. Only where a list or object may end
    early, and what follows could fit our brackets, a second form tells whether it stands alone.
    """
    def alone(whole: Column) -> Column:
        closed = F.try_variant_get(whole, "$[1]", "int") == 0
        second = F.try_variant_get(whole, "$[0][1]", "variant")
        return F.when(closed & second.isNull(), F.try_variant_get(whole, "$[0][0]", "variant"))

    listed = F.try_parse_json(F.concat(F.lit("[["), text, F.lit("],0]")))
    wrapped = F.try_parse_json(F.concat(F.lit('[{"v":'), text, F.lit("}]")))
    # In the array the parsed text has a name, so that it is parsed once and not for each use.
    return (F.when(text.rlike(MAY_END_EARLY), F.get(F.transform(F.array(listed), alone), 0))
            .otherwise(F.try_variant_get(wrapped, "$[0].v", "variant")))


def kind(value: Column) -> Column:
    """JSON type of a variant: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (a JSON null); null when the value is absent."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def as_object(value: Column) -> Column:
    """The value when it is a JSON object, else null."""
    return F.when(is_object(value), value)


def as_array(value: Column) -> Column:
    """The elements of a JSON array as ARRAY<VARIANT>; null for anything else."""
    return F.try_variant_get(value, "$", "array<variant>")


def member(obj: Column, key: str) -> Column:
    """Sub-value of an object; null when the key is absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def text(value: Column, t: Column | None = None) -> Column:
    """The value when it is a JSON string, else null. ``t`` is the value's
    precomputed ``kind`` where the caller has it."""
    t = kind(value) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(value, "$", "string"))


def any_text(value: Column) -> Column:
    """The value as text: strings as they are, other scalars in JSON form."""
    return F.when(kind(value) != "VOID", F.try_variant_get(value, "$", "string"))


def boolean(value: Column, t: Column | None = None) -> Column:
    """The value when it is a JSON boolean, else null."""
    t = kind(value) if t is None else t
    return F.when(t == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def number(value: Column, t: Column | None = None) -> Column:
    """A JSON number, or text that reads as a number, as DECIMAL(38,10); else null."""
    t = kind(value) if t is None else t
    return (
        F.when(t.rlike(NUMERIC_TYPE), F.try_variant_get(value, "$", "decimal(38,10)"))
        .when(t == "STRING",
              F.try_variant_get(value, "$", "string").try_cast("decimal(38,10)"))
    )


def is_absent_or_null(value: Column, t: Column | None = None) -> Column:
    t = kind(value) if t is None else t
    return value.isNull() | (t == "VOID")


def is_number_like(value: Column, t: Column | None = None) -> Column:
    """True when the value is absent, JSON null, a number or numeric text."""
    return is_absent_or_null(value, t) | number(value, t).isNotNull()


def whole(value: Column, t: Column | None = None) -> Column:
    """A whole number as BIGINT: an integral JSON number (``2`` or ``2.0``) or digit
    text (``"2"``). Fractions, other text and other types give null."""
    t = kind(value) if t is None else t
    dec = F.try_variant_get(value, "$", "decimal(38,10)")
    digits = F.try_variant_get(value, "$", "string")
    return (
        F.when(t.rlike(INTEGRAL_TYPE), F.try_variant_get(value, "$", "bigint"))
        .when(t.rlike(NUMERIC_TYPE) & (dec == F.floor(dec)), dec.try_cast("bigint"))
        .when((t == "STRING") & digits.rlike(DIGITS), digits.try_cast("bigint"))
    )


def integer_id(value: Column) -> Column:
    """An id given as an integral JSON number (``7`` or ``7.0``); else null."""
    t = kind(value)
    dec = F.try_variant_get(value, "$", "decimal(38,10)")
    return (
        F.when(t.rlike(INTEGRAL_TYPE), F.try_variant_get(value, "$", "bigint"))
        .when(t.rlike(NUMERIC_TYPE) & (dec == F.floor(dec)), dec.try_cast("bigint"))
    )


def key_count(obj: Column) -> Column:
    """Number of top-level keys of a JSON object."""
    return F.size(F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>")))
