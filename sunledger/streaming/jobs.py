"""Streaming jobs over a table folder: each runs its stream to the end of the input and returns the final state.

The table is read as a stream (new files under it join later micro-batches);
the job processes everything available, then reads the sink's current state.
Checkpoints and sinks live in a fresh folder under the session's checkpoint
folder unless a work folder is given, in which case a rerun resumes there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import compliance
from sunledger.plans.workspace import run_folder
from sunledger.sources import tables
from sunledger.streaming import operators as ops
from sunledger.streaming.sinks import KeyedLog, change_log_writer, folding_writer
from sunledger.streaming.sources import table_stream

MONTH_KEY = ["system_id", "year", "month"]


def _sub(root: str, leaf: str) -> str:
    return root.rstrip("/") + "/" + leaf


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_monthly_performance(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Monthly performance maintained from a stream of readings; late readings update their month."""
    run = work or run_folder(spark, "stream_monthly")
    readings = table_stream(spark, folder, "readings", tables.PERFORMANCE)
    state = ops.monthly_state(readings)
    log = KeyedLog(_sub(run, "out"), MONTH_KEY, ops.with_uptime(state).schema)
    _run(state, change_log_writer(log, ops.with_uptime), _sub(run, "checkpoint"))
    return log.current(spark)


def stream_ticket_metrics(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Monthly ticket metrics maintained from a stream of tickets joined to static contracts."""
    run = work or run_folder(spark, "stream_tickets")
    incidents = table_stream(spark, folder, "incidents", tables.INCIDENTS)
    state = ops.ticket_state(incidents, tables.read_contracts(spark, folder))
    log = KeyedLog(_sub(run, "out"), MONTH_KEY, state.schema)
    _run(state, change_log_writer(log), _sub(run, "checkpoint"))
    return log.current(spark)


def stream_breach_alerts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """System-months currently in overall breach, kept current as readings stream in.

    Every updated month's statuses are logged; the alert list is the months
    whose latest status is BREACH, so months that recovered drop out.
    """
    run = work or run_folder(spark, "stream_alerts")
    readings = table_stream(spark, folder, "readings", tables.PERFORMANCE)
    state = ops.contracted_monthly_state(readings, tables.read_contracts(spark, folder))
    log = KeyedLog(_sub(run, "out"), MONTH_KEY, ops.classify_state(state).schema)
    _run(state, change_log_writer(log, ops.classify_state), _sub(run, "checkpoint"))
    return log.current(spark).where(F.col("overall_status") == "BREACH").select(
        "system_id", "year", "month", "uptime_status", "energy_status"
    )


def stream_compliance_report(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The compliance report with its monthly figures maintained from a stream of readings.

    Monthly energy and counts of contracted systems are kept current by the
    stream (late readings update their month); reading the result joins the
    current months to the registry and to ticket metrics and scores them
    with the batch rules, so it equals the batch report over the same
    readings.
    """
    run = work or run_folder(spark, "stream_report")
    contracts = tables.read_contracts(spark, folder)
    readings = table_stream(spark, folder, "readings", tables.PERFORMANCE)
    state = ops.monthly_state(readings)
    log = KeyedLog(_sub(run, "months"), MONTH_KEY, ops.with_uptime(state).schema)
    _run(state, change_log_writer(log, ops.with_uptime), _sub(run, "checkpoint"))
    return compliance.report_from_monthly(
        log.current(spark), tables.read_sites(spark, folder), contracts, tables.read_incidents(spark, folder)
    )


def stream_ticket_report_refresh(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The compliance report kept current while both readings and tickets stream in.

    Both streams feed one monthly state under one checkpoint, so neither has
    to wait for the other and a restart resumes both.  Each micro-batch
    rewrites the report rows of the months it changed.  Tickets of a month
    without readings stay in the state until its first reading arrives.
    """
    run = work or run_folder(spark, "stream_ticket_report")
    sites, contracts = tables.read_sites(spark, folder), tables.read_contracts(spark, folder)
    state = ops.month_and_ticket_state(
        table_stream(spark, folder, "readings", tables.PERFORMANCE),
        table_stream(spark, folder, "incidents", tables.INCIDENTS),
        contracts,
    )

    def report_rows(months: DataFrame) -> DataFrame:
        reported = ops.with_uptime(months.where("total_intervals > 0"))
        return compliance.scored_report(compliance.classify_months(reported, contracts), sites)

    log = KeyedLog(_sub(run, "report"), MONTH_KEY, report_rows(state).schema)
    _run(state, change_log_writer(log, report_rows), _sub(run, "checkpoint"))
    return log.current(spark)


def _hourly_rows(df: DataFrame) -> DataFrame:
    return df.select("system_id", F.col("w.start").alias("window_start"), "energy_kwh", "readings", "online")


def stream_hourly_energy(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Hourly energy, readings and online readings per system in tumbling event-time windows."""
    run = work or run_folder(spark, "stream_hourly")
    readings = table_stream(spark, folder, "readings", tables.PERFORMANCE)
    state = ops.hourly_state(readings)
    log = KeyedLog(_sub(run, "out"), ["system_id", "window_start"], _hourly_rows(state).schema)
    _run(state, change_log_writer(log, _hourly_rows), _sub(run, "checkpoint"))
    return log.current(spark)


def stream_outage_sessions(spark: SparkSession, folder: str, gap_minutes: int = 60, work: str | None = None) -> DataFrame:
    """Outage sessions per system: offline readings closer than the gap form one session.

    Sessions are kept in parts by calendar month.  Each micro-batch's offline
    points are folded into the parts of their systems and months, so a late
    reading that bridges two sessions merges them, and what a batch reads and
    rewrites does not grow with the age of the stream.
    """
    run = work or run_folder(spark, "stream_sessions")
    readings = table_stream(spark, folder, "readings", tables.PERFORMANCE)
    log = KeyedLog(_sub(run, "sessions"), ["system_id", "month"], ops.SESSION_PARTS, prune_by="month")

    def step(previous: DataFrame, batch: DataFrame) -> DataFrame:
        return ops.merge_session_parts(previous, ops.offline_points(batch), gap_minutes)

    def touched(batch: DataFrame) -> DataFrame:
        return ops.months_of(ops.offline_points(batch))

    _run(readings, folding_writer(log, step, touched), _sub(run, "checkpoint"), mode="append")
    return ops.joined_sessions(log.current(spark), gap_minutes)


def stream_silence_alerts(spark: SparkSession, folder: str, silence_hours: int = 24, work: str | None = None) -> DataFrame:
    """Spells without any reading for more than silence_hours, closed or still open, as readings stream in.

    The stream keeps the sessions in which a system reports, in parts by
    calendar month; alerts are the gaps between them.  So an alert is there as
    soon as another system's readings show that time has passed, and a late
    reading shortens, splits or removes the spell that it falls into.
    """
    run = work or run_folder(spark, "stream_silence")
    gap_minutes = silence_hours * 60
    readings = table_stream(spark, folder, "readings", tables.PERFORMANCE)
    log = KeyedLog(_sub(run, "sessions"), ["system_id", "month"], ops.SESSION_PARTS, prune_by="month")

    def step(previous: DataFrame, batch: DataFrame) -> DataFrame:
        return ops.merge_session_parts(previous, ops.signs_of_life(batch), gap_minutes)

    _run(readings, folding_writer(log, step, ops.months_of), _sub(run, "checkpoint"), mode="append")
    return ops.silent_spells(log.current(spark), gap_minutes)
