"""Streaming aggregates and the session merge used by the streaming jobs.

The aggregates are the batch definitions applied to unbounded input: each
is keyed by calendar month or clock hour, Spark keeps partial sums per key
in its state store, and update mode emits the keys a micro-batch changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunledger.functions import rules
from sunledger.functions.rules import DEFAULT_POLICY, Policy

def _online():
    """True when status is exactly 'online'; a null status is not online."""
    return F.coalesce(F.col("status") == F.lit("online"), F.lit(False))


def monthly_state(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per system and month: energy, mean irradiance, reading and online counts."""
    return readings.groupBy(
        "system_id", F.year("measured_on").alias("year"), F.month("measured_on").alias("month")
    ).agg(
        F.sum(rules.energy_kwh(F.col("ac_power"), policy)).alias("total_ac_energy_kwh"),
        F.avg("poa_irradiance").alias("avg_irradiance"),
        F.count(F.lit(1)).alias("total_intervals"),
        F.count_if(_online()).alias("online_intervals"),
    )


def with_uptime(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("uptime_pct", F.col("online_intervals") / F.col("total_intervals"))


def ticket_state(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contracted system and creation month: tickets, open tickets and breach rates."""
    terms = contracts.select("system_id", "response_time_hrs", "resolution_time_hrs")
    rows = incidents.join(terms, "system_id", "inner").select(
        "system_id",
        F.year("created_at").alias("year"),
        F.month("created_at").alias("month"),
        F.coalesce(F.col("status") == F.lit("open"), F.lit(False)).alias("is_open"),
        rules.exceeds_hours(F.col("created_at"), F.col("responded_at"), F.col("response_time_hrs"))
        .cast("double")
        .alias("rb"),
        rules.exceeds_hours(F.col("created_at"), F.col("resolved_at"), F.col("resolution_time_hrs"))
        .cast("double")
        .alias("sb"),
    )
    return rows.groupBy("system_id", "year", "month").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if("is_open").alias("open_incidents"),
        F.avg("rb").alias("response_breach_rate"),
        F.avg("sb").alias("resolution_breach_rate"),
    )


def month_and_ticket_state(
    readings: DataFrame, incidents: DataFrame, contracts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per system and month: energy, reading counts and ticket metrics, from two streams in one state."""
    terms = contracts.select("system_id", "response_time_hrs", "resolution_time_hrs")
    created = F.col("created_at")
    tickets = incidents.join(terms, "system_id", "inner").select(
        "system_id",
        created.alias("at"),
        F.lit(True).alias("is_ticket"),
        F.coalesce(F.col("status") == F.lit("open"), F.lit(False)).alias("is_open"),
        rules.exceeds_hours(created, F.col("responded_at"), F.col("response_time_hrs")).cast("double").alias("late_response"),
        rules.exceeds_hours(created, F.col("resolved_at"), F.col("resolution_time_hrs")).cast("double").alias("late_resolution"),
    )
    points = readings.select(
        "system_id",
        F.col("measured_on").alias("at"),
        F.lit(False).alias("is_ticket"),
        rules.energy_kwh(F.col("ac_power"), policy).alias("energy"),
        _online().alias("is_online"),
    )
    return points.unionByName(tickets, allowMissingColumns=True).groupBy(
        "system_id", F.year("at").alias("year"), F.month("at").alias("month")
    ).agg(
        F.sum("energy").alias("total_ac_energy_kwh"),
        F.count_if(~F.col("is_ticket")).alias("total_intervals"),
        F.count_if("is_online").alias("online_intervals"),
        F.count_if("is_ticket").alias("total_incidents"),
        F.count_if("is_open").alias("open_incidents"),
        F.avg("late_response").alias("response_breach_rate"),
        F.avg("late_resolution").alias("resolution_breach_rate"),
    )


def contracted_monthly_state(readings: DataFrame, contracts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly energy and counts of contracted systems, carrying their targets.

    Contracts join each reading before aggregation (a stream-static join),
    so the aggregate state already holds the targets; one contract per system
    keeps the grouping unchanged.
    """
    terms = contracts.select("system_id", "uptime_sla_pct", "min_monthly_kwh")
    joined = readings.join(terms, "system_id", "inner")
    return joined.groupBy(
        "system_id", F.year("measured_on").alias("year"), F.month("measured_on").alias("month")
    ).agg(
        F.sum(rules.energy_kwh(F.col("ac_power"), policy)).alias("energy"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(_online()).alias("online"),
        F.max("uptime_sla_pct").alias("uptime_sla_pct"),
        F.max("min_monthly_kwh").alias("min_monthly_kwh"),
    )


def classify_state(state: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Statuses of updated months."""
    uptime = F.col("online") / F.col("total")
    u = rules.uptime_band(uptime, F.col("uptime_sla_pct"), policy)
    e = rules.energy_band(F.col("energy"), F.col("min_monthly_kwh"), policy)
    return state.select(
        "system_id", "year", "month", u.alias("uptime_status"), e.alias("energy_status")
    ).withColumn("overall_status", rules.worse_status(F.col("uptime_status"), F.col("energy_status")))


def hourly_state(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per system and tumbling clock hour: energy, readings and online readings."""
    return readings.groupBy("system_id", F.window("measured_on", "1 hour").alias("w")).agg(
        F.sum(rules.energy_kwh(F.col("ac_power"), policy)).alias("energy_kwh"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(_online()).alias("online"),
    )


def offline_points(readings: DataFrame) -> DataFrame:
    """Offline readings (status not exactly 'online'), counted per system and timestamp."""
    return (
        readings.where(~_online())
        .groupBy("system_id", "measured_on")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def signs_of_life(readings: DataFrame) -> DataFrame:
    """Readings of any kind, counted per system and timestamp."""
    return readings.groupBy("system_id", "measured_on").agg(F.count(F.lit(1)).alias("readings"))


# What the stream keeps: a session's part within one calendar month, which is given by its first day.
SESSION_PARTS = T.StructType(
    [
        T.StructField("system_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("readings", T.LongType()),
    ]
)


def _sessionize(intervals: DataFrame, partition: list[str], gap: int) -> DataFrame:
    """Merge intervals of each partition whose start is within gap of the latest earlier end."""
    w = Window.partitionBy(*partition).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(
        prev_end.isNull() | (rules.micros_between(prev_end, F.col("session_start")) > F.lit(gap)), 1
    ).otherwise(0)
    numbered = intervals.withColumn("_opens", opens).withColumn(
        "_sid", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*partition, "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("readings").alias("readings"),
    ).drop("_sid")


def months_of(points: DataFrame) -> DataFrame:
    """The distinct systems and months that points fall into."""
    return points.select("system_id", _month_of("measured_on")).distinct()


def _month_of(column: str) -> Column:
    return F.to_date(F.trunc(column, "month")).alias("month")


def merge_session_parts(parts: DataFrame, points: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Fold new points into the session parts of their systems and months.

    ``parts`` are all known ones of these months.  Parts of other months can't
    change, as sessions are only joined across months when they are read.  Both
    become intervals; sorted by start, one opens a new part when it starts more
    than the gap after the latest end before it.  Intervals are first merged
    within days, which bounds what a task sorts, and then within the month.
    """
    gap = gap_minutes * 60 * 1_000_000
    at = F.col("measured_on")
    new = points.select("system_id", _month_of("measured_on"), at.alias("session_start"), at.alias("session_end"), F.col("readings").cast("long").alias("readings"))
    intervals = parts.select(*SESSION_PARTS.names).unionByName(new).withColumn("_day", F.to_date("session_start"))
    daily = _sessionize(intervals, ["system_id", "month", "_day"], gap).drop("_day")
    return _sessionize(daily, ["system_id", "month"], gap).select(*SESSION_PARTS.names)


def joined_sessions(parts: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Whole sessions, with parts of neighbouring months joined where no more than the gap lies between them."""
    return _sessionize(parts, ["system_id"], gap_minutes * 60 * 1_000_000).select("system_id", "session_start", "session_end", "readings")


def silent_spells(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Gaps between a system's sessions of readings, and one without end for each system that is silent now.

    A system is silent now if its last reading is older than the newest one of all by more than the gap.
    """
    sessions = joined_sessions(parts, gap_minutes)
    newest = parts.agg(F.max("session_end")).scalar()
    following = F.lead("session_start").over(Window.partitionBy("system_id").orderBy("session_start"))
    silent = F.col("resumed_at").isNotNull() | (rules.micros_between(F.col("silent_from"), newest) > F.lit(gap_minutes * 60 * 1_000_000))
    return sessions.select("system_id", F.col("session_end").alias("silent_from"), following.alias("resumed_at")).where(silent)
