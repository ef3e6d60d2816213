"""Runnable jobs: each reads the base tables from a folder and returns one result.

Every job takes a SparkSession and the folder holding the tables
(``sites``, ``contracts``, ``incidents``, ``readings``, ``telemetry_lines``,
one Parquet file or dataset each) and returns a DataFrame.  Jobs that write
tables put them in a fresh folder under the session's checkpoint folder and
return what they wrote, read back.  Parameters default to the product's own
defaults; callers pass others by keyword.  Views of the compliance report take
the path of a written one as ``report``; without it they build it from the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import (
    audits, compliance, fleet, incidents, ingest, models, outages, performance, registry, site,
    statements, upkeep, verdicts, what_if,
)
from sunledger.plans import batch, dashboard, history, storage, versions
from sunledger.plans.lineage import cut_lineage
from sunledger.plans.workspace import run_folder
from sunledger.sources import tables
from sunledger.sources.raw_csv import read_raw_delivery


def _report(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """The report written at the path ``stored``, or else a new one from the folder's tables."""
    if stored is not None:
        return spark.read.parquet(stored)
    return compliance.compliance_report(
        tables.read_readings(spark, folder),
        tables.read_sites(spark, folder),
        tables.read_contracts(spark, folder),
        tables.read_incidents(spark, folder),
    )


# Monthly figures, statuses and the report -------------------------------------------------


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy, irradiance, counts and uptime per system."""
    return compliance.monthly_performance(tables.read_readings(spark, folder))


def compliance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Uptime, energy and overall status per contracted system-month."""
    return compliance.compliance_summary(tables.read_readings(spark, folder), tables.read_contracts(spark, folder))


def ticket_breach_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Response and resolution breach flags of every contracted ticket."""
    return compliance.ticket_breach_flags(tables.read_incidents(spark, folder), tables.read_contracts(spark, folder))


def ticket_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket counts and breach rates per contracted system and creation month."""
    return compliance.ticket_metrics(tables.read_incidents(spark, folder), tables.read_contracts(spark, folder))


def compliance_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the compliance report, write it as ordered Parquet and return it as written.

    output is the report's path; by default a fresh folder under the
    checkpoint folder.  An existing report there is replaced.
    """
    path = output or run_folder(spark, "compliance_report")
    storage.write_report(_report(spark, folder), path)
    return storage.read_report(spark, path)


# Fleet views --------------------------------------------------------------------------------


def status_share(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.status_share(_report(spark, folder, report))


def worst_systems(spark: SparkSession, folder: str, k: int = 5, report: str | None = None) -> DataFrame:
    return fleet.worst_systems(_report(spark, folder, report), k)


def latest_snapshot(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.latest_snapshot(_report(spark, folder, report))


def fleet_kpis(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.fleet_kpis(fleet.latest_snapshot(_report(spark, folder, report)))


def fleet_status_counts(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.fleet_status_counts(fleet.latest_snapshot(_report(spark, folder, report)))


def fleet_status_table(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.fleet_status_table(fleet.latest_snapshot(_report(spark, folder, report)))


def period_bounds(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.period_bounds(_report(spark, folder, report))


def compliance_trends(
    spark: SparkSession,
    folder: str,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    report: str | None = None,
) -> DataFrame:
    return fleet.compliance_trends(_report(spark, folder, report), date_from, date_to)


def risk_heatmap(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.risk_heatmap(_report(spark, folder, report))


def risk_heatmap_wide(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.risk_heatmap_wide(_report(spark, folder, report))


def score_distribution(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.score_distribution(_report(spark, folder, report))


def score_changes(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.score_changes(_report(spark, folder, report))


def breach_streaks(spark: SparkSession, folder: str, min_months: int = 3, report: str | None = None) -> DataFrame:
    return fleet.breach_streaks(_report(spark, folder, report), min_months)


def location_monthly_rollup(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.location_monthly_rollup(_report(spark, folder, report))


def fleet_monthly_scorecard(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Month-by-month fleet summary: systems, score, compliance, breaches, energy, tickets."""
    return fleet.fleet_monthly_scorecard(_report(spark, folder, report))


def contract_renewal_watch(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = None, horizon_months: int = 12, report: str | None = None
) -> DataFrame:
    """Contracts expiring within the horizon after as_of (default: the last report month), with recent record."""
    return fleet.contract_renewal_watch(
        _report(spark, folder, report), tables.read_contracts(spark, folder), as_of, horizon_months
    )


def capacity_class_compliance(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return fleet.capacity_class_compliance(_report(spark, folder, report))


# Site drilldown -----------------------------------------------------------------------------


def system_directory(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return site.system_directory(_report(spark, folder, report))


def system_lookup_by_name(spark: SparkSession, folder: str, name: str | None = None, report: str | None = None) -> DataFrame:
    """Systems carrying a name; without a name, the name of the report's lowest system id."""
    report = _report(spark, folder, report)
    if name is None:
        first = report.orderBy("system_id").select("system_name").limit(1)
        return (
            report.join(first, report["system_name"] == first["system_name"], "left_semi")
            .select("system_id", "system_name")
            .distinct()
        )
    return site.system_lookup_by_name(report, name)


def site_profile(
    spark: SparkSession, folder: str, system_id: int | None = None, name: str | None = None, report: str | None = None
) -> DataFrame:
    return site.site_profile(_report(spark, folder, report), system_id, name)


def site_series(spark: SparkSession, folder: str, system_id: int | None = None, report: str | None = None) -> DataFrame:
    return site.site_series(_report(spark, folder, report), system_id)


# Incidents ----------------------------------------------------------------------------------


def incident_durations(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.incident_durations(tables.read_incidents(spark, folder))


def site_incidents(spark: SparkSession, folder: str, system_id: int | None = None) -> DataFrame:
    return incidents.site_incidents(tables.read_incidents(spark, folder), system_id)


def incident_systems(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.incident_systems(tables.read_incidents(spark, folder))


def incident_kpis(
    spark: SparkSession, folder: str, severities: Sequence[str] = (), system_ids: Sequence[int] = ()
) -> DataFrame:
    return incidents.incident_kpis(tables.read_incidents(spark, folder), severities, system_ids)


def incident_board(
    spark: SparkSession, folder: str, severities: Sequence[str] = (), system_ids: Sequence[int] = ()
) -> DataFrame:
    return incidents.incident_board(tables.read_incidents(spark, folder), severities, system_ids)


def incident_mix(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.incident_mix(tables.read_incidents(spark, folder))


def breach_rates_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.breach_rates_by_severity(tables.read_incidents(spark, folder), tables.read_contracts(spark, folder))


def open_backlog(spark: SparkSession, folder: str, as_of: dt.datetime | str = "2024-01-01 00:00:00") -> DataFrame:
    return incidents.open_backlog(tables.read_incidents(spark, folder), as_of)


def site_incident_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticketed system: counts, mean durations and contract breach rates."""
    return incidents.site_incident_summary(tables.read_incidents(spark, folder), tables.read_contracts(spark, folder))


def response_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.response_time_quantiles(tables.read_incidents(spark, folder))


# Audits -------------------------------------------------------------------------------------


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.load_audit(
        tables.read_sites(spark, folder),
        tables.read_contracts(spark, folder),
        tables.read_incidents(spark, folder),
        tables.read_readings(spark, folder),
    )


def readings_per_system(spark: SparkSession, folder: str) -> DataFrame:
    return audits.readings_per_system(tables.read_readings(spark, folder))


def duplicate_readings_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_readings_audit(tables.read_readings(spark, folder, extra_channels=True))


def data_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return audits.data_completeness(tables.read_readings(spark, folder))


def orphan_systems(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_systems(
        tables.read_readings(spark, folder),
        tables.read_sites(spark, folder),
        tables.read_contracts(spark, folder),
        tables.read_incidents(spark, folder),
    )


def tickets_outside_report(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return audits.tickets_outside_report(
        _report(spark, folder, report),
        tables.read_readings(spark, folder),
        tables.read_sites(spark, folder),
        tables.read_contracts(spark, folder),
        tables.read_incidents(spark, folder),
    )


def contract_term_gaps(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return audits.contract_term_gaps(_report(spark, folder, report), tables.read_contracts(spark, folder))


def error_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.error_code_counts(tables.read_readings(spark, folder))


# Telemetry analytics ------------------------------------------------------------------------


def fleet_energy_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return performance.fleet_energy_monthly(tables.read_readings(spark, folder))


def rolling_uptime_12m(spark: SparkSession, folder: str) -> DataFrame:
    return performance.rolling_uptime_12m(tables.read_readings(spark, folder))


def energy_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return performance.energy_year_over_year(tables.read_readings(spark, folder))


def top_energy_systems(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return performance.top_energy_systems(tables.read_readings(spark, folder), tables.read_sites(spark, folder), k)


def monthly_uptime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return performance.monthly_uptime_quantiles(tables.read_readings(spark, folder))


def approx_active_systems(spark: SparkSession, folder: str) -> DataFrame:
    return performance.approx_active_systems(tables.read_readings(spark, folder))


def active_systems_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting systems per quarter, merged from monthly sketches."""
    return performance.active_systems_by_quarter(performance.monthly_system_sketches(tables.read_readings(spark, folder)))


def degradation_trend(spark: SparkSession, folder: str, min_months: int = 12) -> DataFrame:
    return performance.degradation_trend(
        tables.read_readings(spark, folder), tables.read_sites(spark, folder), min_months
    )


def expected_energy_model(spark: SparkSession, folder: str) -> DataFrame:
    return performance.expected_energy_model(tables.read_readings(spark, folder), tables.read_sites(spark, folder))


def site_energy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each system's seasonal energy forecast for the month after its last reported month."""
    return performance.site_energy_forecast(tables.read_readings(spark, folder))


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return performance.outage_episodes(tables.read_readings(spark, folder))


# Registry -----------------------------------------------------------------------------------


def load_systems(spark: SparkSession, folder: str) -> DataFrame:
    """The site registry's eight named columns, values unchanged."""
    return tables.read_sites(spark, folder)


def derive_contracts(spark: SparkSession, folder: str, uptime_sla: float = 0.97, output: str | None = None) -> DataFrame:
    """Standard contracts for every registered system, written as one Parquet table."""
    path = output or run_folder(spark, "contracts")
    registry.derive_contracts(tables.read_sites(spark, folder), uptime_sla).write.mode("overwrite").parquet(path)
    return tables.read_parquet_table(spark, path, tables.CONTRACTS)


def namesake_groups(spark: SparkSession, folder: str) -> DataFrame:
    return registry.namesake_groups(tables.read_sites(spark, folder))


# Raw deliveries, storage and refresh --------------------------------------------------------


def _sub(path: str, leaf: str) -> str:
    return path.rstrip("/") + "/" + leaf


FRESH = "delivery"  # names the only delivery of a folder that no other run uses


def ingest_telemetry(spark: SparkSession, folder: str, output: str | None = None, delivery: str | None = None) -> DataFrame:
    """Normalise the raw delivery into readings stored by system, with a quarantine of rejects.

    Returns the stored readings.  output is the folder that receives
    ``readings`` and ``quarantine``; by default a fresh folder.  delivery names
    what the folder's raw lines hold now; a delivery taken in under its name is
    not taken in again.  Without a name the text is read once more to make one.
    """
    out = output or run_folder(spark, "ingest")
    return batch.ingest_delivery(
        spark,
        tables.read_telemetry_lines(spark, folder),
        _sub(out, "readings"),
        _sub(out, "quarantine"),
        _sub(out, "judged"),
        delivery if output else FRESH,
    )


def telemetry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.telemetry_rejects(tables.read_telemetry_lines(spark, folder))


def header_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.header_catalog(tables.read_telemetry_lines(spark, folder))


def schema_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.schema_drift_summary(tables.read_telemetry_lines(spark, folder))


def telemetry_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.telemetry_file_catalog(tables.read_telemetry_lines(spark, folder))


def channel_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.channel_value_profile(tables.read_telemetry_lines(spark, folder))


def load_performance(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store readings partitioned by system and read the dataset back as one table."""
    store = output or run_folder(spark, "performance")
    storage.write_performance(tables.read_readings(spark, folder, extra_channels=True), store)
    return storage.load_performance(spark, store)


def performance_refresh_systems(
    spark: SparkSession, folder: str, store: str, work: str | None = None, delivery: str | None = None
) -> DataFrame:
    """Replace every system of the raw delivery in store, the readings that ``load_performance`` wrote."""
    lines = tables.read_telemetry_lines(spark, folder)
    return batch.refresh_performance(spark, lines, store, work or run_folder(spark, "refresh"), delivery)


def compliance_refresh(
    spark: SparkSession, folder: str, store: str, work: str | None = None, delivery: str | None = None
) -> DataFrame:
    """The whole batch: take the delivery into the stored readings, then write the report.

    Of the stored readings only the delivered ones are read: the report comes
    from the monthly sums kept beside them.
    Rerunning with the same work folder after a stop resumes and yields the
    same stored performance, quarantine and report.
    """
    run = work or run_folder(spark, "compliance_refresh")
    return batch.refresh_report(
        spark,
        tables.read_telemetry_lines(spark, folder),
        store,
        run,
        tables.read_sites(spark, folder),
        tables.read_contracts(spark, folder),
        tables.read_incidents(spark, folder),
        _sub(run, "report"),
        delivery,
    )


def report_upsert(
    spark: SparkSession, folder: str, store: str, report: str, work: str | None = None, delivery: str | None = None
) -> DataFrame:
    """Take the delivery into the stored readings and merge its systems' recomputed months into the stored report.

    report is the path of a report kept in system buckets; the merge rewrites
    only buckets that hold delivered systems.  The first run writes the whole
    report there, from the readings stored before the delivery.
    """
    run = work or run_folder(spark, "report_upsert")
    others = [read(spark, folder) for read in (tables.read_sites, tables.read_contracts, tables.read_incidents)]
    if not batch.committed(spark, report):
        batch.write_bucketed_report(compliance.report_from_monthly(storage.stored_months(spark, store), *others), report)
    lines = tables.read_telemetry_lines(spark, folder)
    delivery = delivery or batch.delivery_name(lines)
    batch.refresh_performance(spark, lines, store, run, delivery)
    touched = batch.delivered_systems(spark, lines, run, delivery)
    months = storage.stored_months(spark, store).join(touched, "system_id", "left_semi")
    recomputed = compliance.report_from_monthly(months, *others)
    return batch.upsert_report(spark, report, recomputed, touched, run_folder(spark, "report_staging"))


def readings_retention(spark: SparkSession, folder: str, store: str, keep_from: dt.datetime | str) -> DataFrame:
    """Retire the stored readings from before keep_from; returns the report, which keeps their months.

    The store's next version holds later readings only, besides the monthly
    sums of the retired ones, to which present contracts and tickets apply.
    ``versions.unused_batches`` names the folders that free their space.
    """
    versions.retire(spark, store, str(keep_from))
    others = [read(spark, folder) for read in (tables.read_sites, tables.read_contracts, tables.read_incidents)]
    return compliance.report_from_monthly(storage.stored_months(spark, store), *others)


def publish_report(spark: SparkSession, folder: str, store: str, published: str, name: str | None = None) -> DataFrame:
    """Publish the report over the stored readings as the next version under ``published``; returns all versions' figures.

    Publishing again under the newest version's name changes nothing.
    """
    others = [read(spark, folder) for read in (tables.read_sites, tables.read_contracts, tables.read_incidents)]
    history.publish_report(compliance.report_from_monthly(storage.stored_months(spark, store), *others), published, name)
    return report_history(spark, published)


def report_history(spark: SparkSession, published: str) -> DataFrame:
    """Each month's main figures in every published version of the report."""
    return history.read_history(spark, published).select(
        "version", *compliance.MONTH_KEY, "uptime_pct", "energy_actual_kwh", "overall_status", "fleet_risk_score")


def report_restatements(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Report months whose verdict the raw delivery would change, add or remove.

    Only the delivered systems are compared, and nothing stored is touched.
    """
    lines = tables.read_telemetry_lines(spark, folder)
    run = _sub(work, batch.delivery_name(lines)) if work else run_folder(spark, "restatements")
    judged = batch.stage_delivery(spark, lines, _sub(run, "judged"), _sub(run, "quarantine"))
    delivered = ingest.readings_of(judged)
    replaced = tables.read_readings(spark, folder).join(delivered.select("system_id").distinct(), "system_id", "left_semi")
    others = [read(spark, folder) for read in (tables.read_sites, tables.read_contracts, tables.read_incidents)]
    return verdicts.report_restatements(
        compliance.compliance_report(replaced, *others), compliance.compliance_report(delivered, *others)
    )


def report_from_raw(
    spark: SparkSession, folder: str, registry_csv: str, raw_root: str | None = None, output: str | None = None
) -> DataFrame:
    """From a raw delivery and the registry's CSV export to the written compliance report, in one run.

    The delivery is the CSV tree under raw_root or else the folder's table of
    raw lines; contracts and tickets come from the folder.  output receives
    ``readings`` by system, ``quarantine`` with the rejected lines, and
    ``report``; by default a fresh folder.
    """
    out = output or run_folder(spark, "report_from_raw")
    lines = read_raw_delivery(spark, raw_root) if raw_root else tables.read_telemetry_lines(spark, folder)
    readings = batch.ingest_delivery(spark, lines, _sub(out, "readings"), _sub(out, "quarantine"), _sub(out, "judged"),
                                     None if output else FRESH)
    report = compliance.compliance_report(
        readings,
        tables.read_sites_csv(spark, registry_csv),
        tables.read_contracts(spark, folder),
        tables.read_incidents(spark, folder),
    )
    storage.write_report(report, _sub(out, "report"))
    return storage.read_report(spark, _sub(out, "report"))


def dashboard_publish(spark: SparkSession, folder: str, report: str | None = None, output: str | None = None) -> DataFrame:
    """Publish the dashboard's data sets under output and return their row counts and control totals.

    report is the path of a written report; without one it is built first.
    """
    out = output or run_folder(spark, "dashboard")
    if report is None:
        report = _sub(out, "compliance_report")
        storage.write_report(_report(spark, folder), report)
    return dashboard.publish(spark.read.parquet(report), tables.read_incidents(spark, folder), out)


# Outages, credits and doubtful verdicts -----------------------------------------------------


def outage_energy_loss(spark: SparkSession, folder: str) -> DataFrame:
    return outages.outage_energy_loss(tables.read_readings(spark, folder))


def outage_ticket_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return outages.outage_ticket_coverage(tables.read_readings(spark, folder), tables.read_incidents(spark, folder))


def interval_corrected_energy(spark: SparkSession, folder: str) -> DataFrame:
    return verdicts.interval_corrected_energy(tables.read_readings(spark, folder), tables.read_contracts(spark, folder))


def sla_credit_estimate(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    return verdicts.sla_credit_estimate(
        _report(spark, folder, report),
        tables.read_contracts(spark, folder),
        tables.read_incidents(spark, folder),
        tables.read_credit_terms(spark, folder),
    )


def energy_breach_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Main cause of each month that missed its energy minimum."""
    return verdicts.energy_breach_causes(tables.read_readings(spark, folder), tables.read_contracts(spark, folder))


def uptime_without_grid_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly uptime and its verdict with and without outages that a grid-fault ticket excuses."""
    return what_if.uptime_without_grid_faults(
        tables.read_readings(spark, folder), tables.read_contracts(spark, folder), tables.read_incidents(spark, folder)
    )


def contract_scenarios(
    spark: SparkSession,
    folder: str,
    uptime_targets: Sequence[float] = (0.95, 0.96, 0.97, 0.98, 0.99),
    kwh_per_kw: Sequence[float] = (60.0, 80.0, 100.0),
) -> DataFrame:
    """Breaches and credits of every system's history under candidate contract terms."""
    return what_if.contract_scenarios(
        tables.read_readings(spark, folder),
        tables.read_sites(spark, folder),
        tables.read_contracts(spark, folder),
        tables.read_credit_terms(spark, folder),
        uptime_targets,
        kwh_per_kw,
    )


def monthly_statements(
    spark: SparkSession, folder: str, report: str | None = None, output: str | None = None, period: str | None = None
) -> DataFrame:
    """Write customers' monthly statements under output, in a folder per month, and return those written.

    period (``YYYY-MM``) writes one month anew and leaves all others alone;
    without it every month of the report gets its statements.
    """
    path = output or run_folder(spark, "statements")
    rows = _report(spark, folder, report)
    if period is not None:
        year, month = map(int, period.split("-"))
        rows = rows.where((F.col("year") == year) & (F.col("month") == month))
    rows = cut_lineage(rows)  # read for the statements and for their credits
    contracts, tickets, terms = (read(spark, folder) for read in (tables.read_contracts, tables.read_incidents, tables.read_credit_terms))
    credits = verdicts.sla_credit_estimate(rows, contracts, tickets, terms)
    episodes = performance.outage_episodes(tables.read_readings(spark, folder))
    written = statements.monthly_statements(rows, episodes, tickets, credits, terms)
    storage.write_statements(written, path)
    stored = storage.read_statements(spark, path, written.schema)
    return stored if period is None else stored.where((F.col("year") == year) & (F.col("month") == month))


# Maintenance --------------------------------------------------------------------------------


def repair_effectiveness(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Each resolved ticket with the system's yield before and after, and its repeats."""
    return upkeep.repair_effectiveness(tables.read_incidents(spark, folder), tables.read_readings(spark, folder), days)


def shading_profile(spark: SparkSession, folder: str, min_irradiance: float = 50.0, low: float = 0.8) -> DataFrame:
    """Each system's yield by calendar month and hour of day against its norm."""
    return upkeep.shading_profile(tables.read_readings(spark, folder), min_irradiance, low)


# Learned views ------------------------------------------------------------------------------


def production_anomalies(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Days producing under threshold times what their irradiation predicts for the system."""
    return models.production_anomalies(
        tables.read_readings(spark, folder), tables.read_sites(spark, folder), threshold
    )


def system_clusters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Systems clustered by uptime and yield profiles."""
    return models.system_clusters(tables.read_readings(spark, folder), tables.read_sites(spark, folder), k)


def breach_forecast(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Most likely overall status of each system's next month."""
    return models.breach_forecast(_report(spark, folder, report))


def ingest_csv_tree(spark: SparkSession, raw_root: str, output: str) -> DataFrame:
    """Ingest a raw CSV tree (``system_id=<id>/year=<y>/**/*.csv``) straight from storage.

    Same rules as ``ingest_telemetry``: readings go to ``<output>/readings``
    partitioned by system, rejects to ``<output>/quarantine``.
    """
    lines = read_raw_delivery(spark, raw_root)
    return batch.ingest_delivery(
        spark, lines, _sub(output, "readings"), _sub(output, "quarantine"), _sub(output, "judged")
    )
