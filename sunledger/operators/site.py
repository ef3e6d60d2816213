"""Site drilldown: the system directory, name lookup, site profile and monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators.fleet import with_period
from sunledger.plans.lineage import cut_lineage


def system_directory(report: DataFrame) -> DataFrame:
    """Distinct (system_id, system_name) pairs, by name in binary order with nulls last, then id."""
    return (
        report.select("system_id", "system_name")
        .distinct()
        .orderBy(F.col("system_name").asc_nulls_last(), F.col("system_id").asc())
    )


def system_lookup_by_name(report: DataFrame, name: str) -> DataFrame:
    """All systems whose report name equals name exactly; namesakes all appear."""
    return (
        report.where(F.col("system_name") == F.lit(name))
        .select("system_id", "system_name")
        .distinct()
    )


def busiest_system(report: DataFrame) -> DataFrame:
    """One-row frame with the system that has the most report rows, ties to the lower id."""
    return (
        report.groupBy("system_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("system_id").asc())
        .limit(1)
        .select("system_id")
    )


def _chosen(report: DataFrame, system_id: int | None, name: str | None) -> DataFrame:
    """Report rows of the chosen systems: by id, by exact name, or the busiest system."""
    if system_id is not None:
        return report.where(F.col("system_id") == F.lit(system_id))
    if name is not None:
        ids = system_lookup_by_name(report, name).select("system_id")
        return report.join(ids, "system_id", "left_semi")
    report = cut_lineage(report)  # both sides of the join read it
    return report.join(busiest_system(report), "system_id", "left_semi")


def site_profile(report: DataFrame, system_id: int | None = None, name: str | None = None) -> DataFrame:
    """Location, capacity and contract terms from each chosen system's earliest report month.

    A name resolves to every system carrying it.  With neither id nor name the
    system with the most report months is shown.
    """
    rows = _chosen(report, system_id, name)
    w = Window.partitionBy("system_id").orderBy("year", "month")
    return (
        rows.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") == 1)
        .select(
            "system_id",
            "site_location",
            "dc_capacity_kw",
            "uptime_sla_pct",
            "response_time_hrs",
            "resolution_time_hrs",
        )
    )


def site_series(report: DataFrame, system_id: int | None = None) -> DataFrame:
    """One system's monthly uptime against its SLA and energy against its minimum, by period.

    Uptime and SLA are shown as percentages.  Without an id the system with the
    most report months is shown.
    """
    return all_site_series(_chosen(report, system_id, None)).drop("system_id").orderBy("period")


def all_site_series(report: DataFrame) -> DataFrame:
    """The monthly series of every system, unordered."""
    return with_period(report).select(
        "system_id",
        "period",
        (F.col("uptime_pct") * F.lit(100.0)).alias("uptime_pct_100"),
        (F.col("uptime_sla_pct") * F.lit(100.0)).alias("sla_pct_100"),
        "energy_actual_kwh",
        "energy_expected_kwh",
    )
