"""Request address normalisation for allow-list checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOPBACK_V6 = "::1"
LOOPBACK_V4 = "127.0.0.1"
MAPPED_V4_PREFIX = "::ffff:"


def normalise_ip(ip: Column) -> Column:
    """``::1`` becomes ``127.0.0.1``; an IPv4-mapped address (containing
    ``::ffff:``) becomes the part after it; anything else is unchanged
    (no trimming)."""
    return (
        F.when(ip == F.lit(LOOPBACK_V6), F.lit(LOOPBACK_V4))
        .when(F.instr(ip, MAPPED_V4_PREFIX) > 0,
              F.substring_index(ip, MAPPED_V4_PREFIX, -1))
        .otherwise(ip)
    )
