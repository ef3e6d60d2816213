"""Site registry operators: standard contracts from capacity, and namesake groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.plans.lineage import cut_lineage

# Standard contract terms: the term dates, the energy minimum per installed kW,
# and the ticket limits in hours above and at-or-below the capacity threshold.
CONTRACT_START = dt.datetime(2015, 1, 1)
CONTRACT_END = dt.datetime(2025, 12, 31)
KWH_PER_KW = 80
LARGE_ABOVE_KW = 50
LARGE_LIMITS = (4, 24)
SMALL_LIMITS = (8, 48)


def derive_contracts(sites: DataFrame, uptime_sla: float) -> DataFrame:
    """One standard contract per registered system from its capacity and a given uptime target.

    A null capacity gives a null energy minimum and the small-system limits.
    """
    large = F.coalesce(F.col("dc_capacity_kw") > F.lit(LARGE_ABOVE_KW), F.lit(False))
    return sites.select(
        F.concat(F.lit("CONTRACT-"), F.col("system_id").cast("string")).alias("contract_id"),
        F.col("system_id").cast("long").alias("system_id"),
        F.lit(CONTRACT_START).cast("timestamp_ntz").alias("effective_date"),
        F.lit(CONTRACT_END).cast("timestamp_ntz").alias("expiry_date"),
        F.lit(float(uptime_sla)).alias("uptime_sla_pct"),
        (F.col("dc_capacity_kw") * F.lit(float(KWH_PER_KW))).alias("min_monthly_kwh"),
        F.when(large, F.lit(LARGE_LIMITS[0])).otherwise(F.lit(SMALL_LIMITS[0])).cast("long").alias("response_time_hrs"),
        F.when(large, F.lit(LARGE_LIMITS[1])).otherwise(F.lit(SMALL_LIMITS[1])).cast("long").alias("resolution_time_hrs"),
    )


def normal_name(name):
    """Trimmed, inner white space collapsed to one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def namesake_groups(sites: DataFrame) -> DataFrame:
    """Registry systems that probably denote the same site, as connected components.

    Two systems are linked when their normal names are equal, or when both
    location and capacity are equal (all non-null).  Each link kind partitions
    systems into groups; components are found by propagating the least
    system_id through both groupings until nothing changes.  Each round is two
    aggregates and two joins on the registry, and lineage is cut every round.
    Labels only decrease, so the loop ends after at most as many rounds as
    the longest chain of links.
    """
    base = sites.select(
        "system_id",
        normal_name(F.col("system_public_name")).alias("name_key"),
        F.when(
            F.col("site_location").isNotNull() & F.col("dc_capacity_kw").isNotNull(),
            F.to_json(F.struct("site_location", "dc_capacity_kw")),
        ).alias("place_key"),
    ).where(F.col("system_id").isNotNull())
    base = cut_lineage(base)
    labels = base.select("system_id", F.col("system_id").alias("label"))
    while True:
        joined = base.join(labels, "system_id")
        by_name = joined.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(F.min("label").alias("l_name"))
        by_place = joined.where(F.col("place_key").isNotNull()).groupBy("place_key").agg(F.min("label").alias("l_place"))
        new = (
            joined.join(by_name, "name_key", "left")
            .join(by_place, "place_key", "left")
            .select("system_id", F.least("label", "l_name", "l_place").alias("label"), F.col("label").alias("old"))
        )
        new = cut_lineage(new)
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("system_id", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("system_id", F.col("label").alias("group_id"), "group_size")
    )
