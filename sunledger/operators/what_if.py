"""Months judged anew: without outages that the grid caused, and under other contract terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.functions.rules import DEFAULT_POLICY, Policy
from sunledger.operators.compliance import MONTH_KEY, monthly_performance


def _fault_edges(incidents: DataFrame, category: str) -> DataFrame:
    """Where tickets of a category begin (1) and end (-1), with every month that a ticket spans as a part of its own."""
    first = F.explode(F.sequence(F.to_date(F.trunc("created_at", "month")), F.to_date(F.trunc("resolved_at", "month")), F.expr("interval 1 month")))
    parts = (
        incidents.where((F.col("category") == category) & (F.col("created_at") < F.col("resolved_at")))
        .select("system_id", "created_at", "resolved_at", first.alias("first"))
        .withColumns({"year": F.year("first"), "month": F.month("first")})
    )
    begun = F.greatest("created_at", F.col("first").cast("timestamp_ntz"))
    ended = F.col("resolved_at") < F.add_months("first", 1).cast("timestamp_ntz")
    edges = F.array(
        F.struct(begun.alias("at"), F.lit(1).alias("edge")),
        F.struct(F.when(ended, F.col("resolved_at")).alias("at"), F.lit(-1).alias("edge")),
    )
    return parts.select(*MONTH_KEY, F.inline(edges)).where("at is not null")


def uptime_without_grid_faults(
    readings: DataFrame, contracts: DataFrame, incidents: DataFrame, category: str = "grid_fault", policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Monthly uptime beside the uptime without offline readings that a resolved grid-fault ticket covers.

    One scan of readings: online ones are counted by month within each map
    task, and only the times of offline ones are shuffled.  Within a month a
    running count of open tickets tells which of these are excused, so
    overlapping or repeated tickets never multiply rows.
    """
    online = F.coalesce(F.col("status") == F.lit("online"), F.lit(False))
    terms = contracts.select("system_id", "uptime_sla_pct")
    times = (
        readings.select("system_id", F.year("measured_on").alias("year"), F.month("measured_on").alias("month"),
                        online.alias("online"), F.when(~online, F.col("measured_on")).alias("at"))
        .groupBy(*MONTH_KEY, "online", "at")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    open_tickets = F.sum("edge").over(Window.partitionBy(*MONTH_KEY).orderBy("at"))
    months = (
        times.unionByName(_fault_edges(incidents, category), allowMissingColumns=True)
        .withColumn("excused", ~F.col("online") & (open_tickets > 0))
        .where("readings is not null")
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("readings").alias("total"),
            F.sum(F.when(F.col("online"), F.col("readings")).otherwise(0)).alias("up"),
            F.sum(F.when(F.col("excused"), F.col("readings")).otherwise(0)).alias("excused_readings"),
        )
    )
    return (
        months.join(terms, "system_id")
        .withColumn("uptime_pct", F.col("up") / F.col("total"))
        .withColumn("adjusted_uptime_pct", F.try_divide(F.col("up"), F.col("total") - F.col("excused_readings")))
        .select(
            *MONTH_KEY,
            "uptime_pct",
            rules.uptime_band(F.col("uptime_pct"), F.col("uptime_sla_pct"), policy).alias("uptime_status"),
            "excused_readings",
            "adjusted_uptime_pct",
            rules.uptime_band(F.col("adjusted_uptime_pct"), F.col("uptime_sla_pct"), policy).alias("adjusted_status"),
        )
    )


def contract_scenarios(
    readings: DataFrame,
    sites: DataFrame,
    contracts: DataFrame,
    credit_terms: DataFrame,
    uptime_targets: Sequence[float] = (0.95, 0.96, 0.97, 0.98, 0.99),
    kwh_per_kw: Sequence[float] = (60.0, 80.0, 100.0),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Breaches and credits that each contracted system's history would have had under every pair of candidate terms.

    kwh_per_kw is the monthly energy minimum for each installed kW.  The terms
    meet monthly figures, which are summed again before they leave a task.
    """
    candidates = F.array(*(
        F.struct(F.lit(float(u)).alias("uptime_target"), F.lit(float(k)).alias("kwh_per_kw")) for u in uptime_targets for k in kwh_per_kw
    ))
    low_uptime = F.coalesce(F.col("uptime_pct") < F.col("uptime_target"), F.lit(False))
    low_energy = F.coalesce(F.col("total_ac_energy_kwh") < F.col("kwh_per_kw") * F.col("dc_capacity_kw"), F.lit(False))
    counts = (
        monthly_performance(readings, policy)
        .join(contracts.select("system_id"), "system_id", "left_semi")
        .join(sites.select("system_id", "dc_capacity_kw"), "system_id")
        .select("system_id", "uptime_pct", "total_ac_energy_kwh", "dc_capacity_kw", F.inline(candidates))
        .groupBy("system_id", "uptime_target", "kwh_per_kw")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.count_if(low_uptime).alias("uptime_breaches"),
            F.count_if(low_energy).alias("energy_breaches"),
            F.count_if(low_uptime | low_energy).alias("breach_months"),
        )
    )
    percent = (
        F.coalesce("uptime_breach_pct", F.lit(0.0)) * F.col("uptime_breaches")
        + F.coalesce("energy_breach_pct", F.lit(0.0)) * F.col("energy_breaches")
    )
    return counts.join(credit_terms, "system_id", "left").select(
        *counts.columns, (F.col("monthly_fee") * percent / 100).alias("credit_total"))
