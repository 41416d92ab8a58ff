"""Device allow-list audits over an access-request log.

The allow-list is fixed and small; it is reduced to distinct keys and
broadcast, so the request log (which grows, and where a few devices make most
requests) is never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.joins import broadcast_if_small
from tillsight.functions.network import normalise_ip


def distinct_requests(access_log: DataFrame) -> DataFrame:
    """One row per request_id. Repeated log rows are identical copies, so a
    hash-aggregated ``distinct`` over the selected columns keeps one of each."""
    return access_log.distinct()


def allowed_keys(whitelist: DataFrame) -> DataFrame:
    """Distinct (key_kind, key) pairs of enabled entries, trimmed."""
    enabled = whitelist.filter(F.col("enabled").eqNullSafe(True))
    imeis = enabled.select(F.lit("imei").alias("key_kind"), F.trim("imei").alias("key"))
    ips = enabled.filter(F.col("ip").isNotNull()).select(
        F.lit("ip").alias("key_kind"), F.trim("ip").alias("key")
    )
    return imeis.unionByName(ips).distinct()


def access_decisions(access_log: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Allowed by IMEI when one is given (non-null, non-empty, untrimmed), else by
    the normalised IP; a null IP is denied."""
    requests = distinct_requests(access_log.select("request_id", "ip", "imei"))
    has_imei = F.col("imei").isNotNull() & (F.col("imei") != "")
    keyed = requests.select(
        "request_id",
        F.when(has_imei, F.lit("imei")).otherwise(F.lit("ip")).alias("key_kind"),
        F.when(has_imei, F.col("imei")).otherwise(normalise_ip(F.col("ip"))).alias("key"),
    )
    allow = broadcast_if_small(allowed_keys(whitelist).withColumn("allowed", F.lit(True)))
    return keyed.join(allow, ["key_kind", "key"], "left").select(
        "request_id", "key_kind", F.coalesce(F.col("allowed"), F.lit(False)).alias("allowed")
    )


def device_for_ip(access_log: DataFrame, whitelist: DataFrame) -> DataFrame:
    """For each request, the IMEI of the lowest-id enabled entry at its IP."""
    requests = distinct_requests(access_log.select("request_id", "ip"))
    by_ip = (
        whitelist.filter(F.col("enabled").eqNullSafe(True) & F.col("ip").isNotNull())
        .groupBy(F.trim("ip").alias("_ip"))
        .agg(F.min_by("imei", "id").alias("imei"))
    )
    joined = requests.join(
        broadcast_if_small(by_ip), normalise_ip(requests["ip"]) == by_ip["_ip"], "left"
    )
    return joined.select("request_id", "ip", "imei")
