"""Text normalisation as column expressions, and shared table helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of ASCII characters other than letters and digits part the words; every
# character outside ASCII belongs to a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Largest table that is sent to every executor whole.
BROADCAST_BYTES = 64 * 1024 * 1024


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text, where ``lower`` does just that,
    takes the faster built-in."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or wordless text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def text_key(text: str) -> Column:
    """Tells the texts of rows that share an id apart; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def broadcast_if_fits(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when the table's rows, measured as JSON text, fit in
    ``limit`` bytes. A larger table joins through a shuffle."""
    row = F.octet_length(F.to_json(F.struct("*")))
    size = table.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(table) if size <= limit else table
