"""Service-ticket views: durations, site history, board, KPIs, mix, backlog, quantiles.

Ticket durations are measured from creation in fractional hours on zone-free
timestamps.  Lists used as filters mean "no filter" when empty, unlike
``isin([])``, which matches nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import rules


def incident_durations(incidents: DataFrame) -> DataFrame:
    """Every ticket with response and resolution hours and its creation year and month."""
    return incidents.select(
        "ticket_id",
        "system_id",
        "created_at",
        "responded_at",
        "resolved_at",
        "severity",
        "category",
        "status",
        rules.hours_between(F.col("created_at"), F.col("responded_at")).alias("response_hrs"),
        rules.hours_between(F.col("created_at"), F.col("resolved_at")).alias("resolution_hrs"),
        F.year("created_at").alias("year"),
        F.month("created_at").alias("month"),
    )


def busiest_ticket_system(incidents: DataFrame) -> DataFrame:
    """One-row frame with the system that has the most ticket rows, ties to the lower id."""
    return (
        incidents.groupBy("system_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("system_id").asc())
        .limit(1)
        .select("system_id")
    )


def site_incidents(incidents: DataFrame, system_id: int | None = None) -> DataFrame:
    """One system's tickets newest first with unrounded durations.

    Without an id the system with the most tickets is shown.
    """
    if system_id is not None:
        rows = incidents.where(F.col("system_id") == F.lit(system_id))
    else:
        rows = incidents.join(busiest_ticket_system(incidents), "system_id", "left_semi")
    return (
        incident_durations(rows)
        .select("ticket_id", "created_at", "severity", "category", "status", "response_hrs", "resolution_hrs")
        .orderBy(F.col("created_at").desc(), F.col("ticket_id").asc())
    )


def incident_systems(incidents: DataFrame) -> DataFrame:
    """Distinct systems with tickets, ascending."""
    return incidents.select("system_id").distinct().orderBy("system_id")


def filter_incidents(
    incidents: DataFrame,
    severities: Sequence[str] = (),
    system_ids: Sequence[int] = (),
) -> DataFrame:
    """Keep tickets whose severity and system are in the given lists; an empty list keeps all."""
    out = incidents
    if severities:
        out = out.where(F.col("severity").isin(list(severities)))
    if system_ids:
        out = out.where(F.col("system_id").isin([int(s) for s in system_ids]))
    return out


def incident_kpis(
    incidents: DataFrame,
    severities: Sequence[str] = (),
    system_ids: Sequence[int] = (),
) -> DataFrame:
    """Total and open tickets and mean response and resolution hours of the filtered tickets.

    Means skip tickets without the end time and are null when none has it.
    """
    rows = incident_durations(filter_incidents(incidents, severities, system_ids))
    return rows.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(F.coalesce(F.col("status") == F.lit("open"), F.lit(False))).alias("open_incidents"),
        F.avg("response_hrs").alias("avg_response_hrs"),
        F.avg("resolution_hrs").alias("avg_resolution_hrs"),
    )


def incident_board(
    incidents: DataFrame,
    severities: Sequence[str] = (),
    system_ids: Sequence[int] = (),
) -> DataFrame:
    """Filtered tickets newest first, durations rounded half to even to one decimal."""
    rows = incident_durations(filter_incidents(incidents, severities, system_ids))
    return rows.select(
        "ticket_id",
        "system_id",
        "created_at",
        "severity",
        "category",
        "status",
        F.bround("response_hrs", 1).alias("response_hrs"),
        F.bround("resolution_hrs", 1).alias("resolution_hrs"),
    ).orderBy(F.col("created_at").desc(), F.col("ticket_id").asc())


def incident_mix(incidents: DataFrame) -> DataFrame:
    """Tickets and open tickets per creation month, severity and category."""
    return incidents.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month"), "severity", "category"
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.coalesce(F.col("status") == F.lit("open"), F.lit(False))).alias("open_tickets"),
    )


def breach_rates_by_severity(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Response and resolution breach rates of contracted tickets per severity and creation year."""
    terms = contracts.select("system_id", "response_time_hrs", "resolution_time_hrs")
    rows = incidents.join(terms, "system_id", "inner").select(
        "severity",
        F.year("created_at").alias("year"),
        rules.exceeds_hours(F.col("created_at"), F.col("responded_at"), F.col("response_time_hrs"))
        .cast("double")
        .alias("rb"),
        rules.exceeds_hours(F.col("created_at"), F.col("resolved_at"), F.col("resolution_time_hrs"))
        .cast("double")
        .alias("sb"),
    )
    return rows.groupBy("severity", "year").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("rb").alias("response_breach_rate"),
        F.avg("sb").alias("resolution_breach_rate"),
    )


def open_backlog(incidents: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Distinct tickets unresolved at as_of, counted per system and age band.

    Identical repeated rows count once.  Age bands: under a day, a week,
    thirty days, and older.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    at = F.lit(as_of).cast("timestamp_ntz")
    distinct_rows = incidents.distinct()
    pending = distinct_rows.where(
        (F.col("created_at") <= at) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > at))
    )
    age = rules.micros_between(F.col("created_at"), at)
    hour = F.lit(rules.MICROS_PER_HOUR)
    band = (
        F.when(age < 24 * hour, F.lit("<1d"))
        .when(age < 168 * hour, F.lit("1-7d"))
        .when(age < 720 * hour, F.lit("7-30d"))
        .otherwise(F.lit(">30d"))
    )
    unresponded = F.col("responded_at").isNull() | (F.col("responded_at") > at)
    return pending.groupBy("system_id", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(unresponded).alias("unresponded")
    )


def response_time_quantiles(incidents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile response hours per severity.

    percentile_approx keeps a bounded sketch per group and merges partial
    sketches, so a severity with most of the tickets costs no more memory than
    a small one.  Its rank error is below 1 / accuracy.
    """
    hours = rules.hours_between(F.col("created_at"), F.col("responded_at"))
    rows = incidents.where(F.col("responded_at").isNotNull()).select("severity", hours.alias("hrs"))
    q = F.percentile_approx("hrs", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("severity")
        .agg(F.count(F.lit(1)).alias("tickets"), q.alias("q"))
        .select("severity", "tickets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def site_incident_summary(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per system with tickets: counts, mean durations and breach rates against its contract.

    Every ticketed system appears, contracted or not; breach rates are null
    for systems without a contract.  Means skip tickets without the end time.
    """
    terms = contracts.select("system_id", "response_time_hrs", "resolution_time_hrs")
    rows = incidents.join(terms, "system_id", "left").select(
        "system_id",
        F.coalesce(F.col("status") == F.lit("open"), F.lit(False)).alias("is_open"),
        rules.hours_between(F.col("created_at"), F.col("responded_at")).alias("response_hrs"),
        rules.hours_between(F.col("created_at"), F.col("resolved_at")).alias("resolution_hrs"),
        F.when(
            F.col("response_time_hrs").isNotNull(),
            rules.exceeds_hours(F.col("created_at"), F.col("responded_at"), F.col("response_time_hrs")).cast("double"),
        ).alias("rb"),
        F.when(
            F.col("resolution_time_hrs").isNotNull(),
            rules.exceeds_hours(F.col("created_at"), F.col("resolved_at"), F.col("resolution_time_hrs")).cast("double"),
        ).alias("sb"),
    )
    return rows.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("is_open").alias("open_tickets"),
        F.avg("response_hrs").alias("avg_response_hrs"),
        F.avg("resolution_hrs").alias("avg_resolution_hrs"),
        F.avg("rb").alias("response_breach_rate"),
        F.avg("sb").alias("resolution_breach_rate"),
    )
