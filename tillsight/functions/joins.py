"""Join helpers: size-checked broadcasts and skew-safe name joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side we broadcast without hesitation. Catalog tables are far below it;
# tables that grow with the data are only broadcast when their estimate fits.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the analyzed plan.

    Without column statistics the estimate starts from the input files' sizes
    and is never reduced by filters, so it is an upper bound on the data the
    plan produces. The analyzed plan is used, not the optimized one, so the
    check costs no optimizer run; its estimate is the larger of the two.
    """
    try:
        stats = df._jdf.queryExecution().analyzed().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return 1 << 62


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is proven small; otherwise leave it
    to a shuffle join (where adaptive execution can still switch strategy and
    split skewed partitions).

    The proof is the size estimate being under ``limit_bytes``.
    """
    if estimated_bytes(df) <= limit_bytes:
        return F.broadcast(df)
    return df


def null_safe_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        right_cols: list[str], spread_by: str) -> DataFrame:
    """Left join on the text columns ``left_key == right_key`` that spreads null keys.

    Rows whose key is null can never match, and a shuffle would put all of them into one
    task. They join under a key made from ``spread_by`` instead, which no name equals, as it
    starts with a zero character.
    """
    right_side = broadcast_if_small(right.select(F.col(right_key).alias("_rk"), *right_cols))
    key = F.coalesce(F.col(left_key), F.concat(F.lit("\0"), F.col(spread_by).cast("string")))
    return (left.withColumn("_lk", key)
            .join(right_side, F.col("_lk") == F.col("_rk"), "left").drop("_lk", "_rk"))


def latest_by(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The row with the highest ``order_col`` per key, as a partial aggregate
    (``max_by`` over a struct) rather than a window, so a hot key is combined
    map-side before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order_col)).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
    )


def first_by(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The row with the lowest ``order_col`` per key (see ``latest_by``)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, F.col(order_col)).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
    )
