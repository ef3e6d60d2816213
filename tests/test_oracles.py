"""Every query against its reference SQL, run by DuckDB over the same Parquet tables."""

import functools
import os

import duckdb
import pytest

from sunledger import jobs
from sunledger.operators import reference_sql
from sunledger.plans import storage
from sunledger.sources import tables
from sunledger.streaming import jobs as stream_jobs

from conftest import assert_same_rows, rows_of

TABLES = ["sites", "contracts", "incidents", "readings", "telemetry_lines", "credit_terms"]

# Query name -> job, with the parameters its reference SQL states.
QUERIES = {
    "monthly_performance": jobs.monthly_performance,
    "compliance_summary": jobs.compliance_summary,
    "ticket_breach_flags": jobs.ticket_breach_flags,
    "ticket_metrics": jobs.ticket_metrics,
    "compliance_report": jobs.compliance_report,
    "status_share": jobs.status_share,
    "worst_systems": jobs.worst_systems,
    "latest_snapshot": jobs.latest_snapshot,
    "fleet_kpis": jobs.fleet_kpis,
    "fleet_status_counts": jobs.fleet_status_counts,
    "fleet_status_table": jobs.fleet_status_table,
    "period_bounds": jobs.period_bounds,
    "compliance_trends": functools.partial(jobs.compliance_trends, date_from="2019-01-15", date_to="2024-06-30"),
    "system_directory": jobs.system_directory,
    "system_lookup_by_name": jobs.system_lookup_by_name,
    "site_profile": jobs.site_profile,
    "site_series": jobs.site_series,
    "risk_heatmap": jobs.risk_heatmap,
    "incident_durations": jobs.incident_durations,
    "site_incidents": jobs.site_incidents,
    "incident_systems": jobs.incident_systems,
    "incident_kpis": functools.partial(jobs.incident_kpis, severities=["P1", "P2"]),
    "incident_board": functools.partial(jobs.incident_board, severities=["P1", "P2"]),
    "incident_mix": jobs.incident_mix,
    "breach_rates_by_severity": jobs.breach_rates_by_severity,
    "open_backlog": jobs.open_backlog,
    "load_audit": jobs.load_audit,
    "readings_per_system": jobs.readings_per_system,
    "duplicate_readings_audit": jobs.duplicate_readings_audit,
    "data_completeness": jobs.data_completeness,
    "orphan_systems": jobs.orphan_systems,
    "score_distribution": jobs.score_distribution,
    "score_changes": jobs.score_changes,
    "location_monthly_rollup": jobs.location_monthly_rollup,
    "capacity_class_compliance": jobs.capacity_class_compliance,
    "fleet_monthly_scorecard": jobs.fleet_monthly_scorecard,
    "site_incident_summary": jobs.site_incident_summary,
    "contract_renewal_watch": jobs.contract_renewal_watch,
    "fleet_energy_monthly": jobs.fleet_energy_monthly,
    "rolling_uptime_12m": jobs.rolling_uptime_12m,
    "energy_year_over_year": jobs.energy_year_over_year,
    "top_energy_systems": jobs.top_energy_systems,
    "error_code_counts": jobs.error_code_counts,
    "contract_term_gaps": jobs.contract_term_gaps,
    "tickets_outside_report": jobs.tickets_outside_report,
    "derive_contracts": jobs.derive_contracts,
    "load_systems": jobs.load_systems,
    "breach_streaks": jobs.breach_streaks,
    "expected_energy_model": jobs.expected_energy_model,
    "telemetry_rejects": jobs.telemetry_rejects,
    "ingest_telemetry": jobs.ingest_telemetry,
    "header_catalog": jobs.header_catalog,
    "schema_drift_summary": jobs.schema_drift_summary,
    "telemetry_file_catalog": jobs.telemetry_file_catalog,
    "channel_value_profile": jobs.channel_value_profile,
    "outage_episodes": jobs.outage_episodes,
    "load_performance": jobs.load_performance,
    "approx_active_systems": jobs.approx_active_systems,
    "stream_outage_sessions": stream_jobs.stream_outage_sessions,
    "stream_hourly_energy": stream_jobs.stream_hourly_energy,
    "stream_breach_alerts": stream_jobs.stream_breach_alerts,
    "stream_monthly_performance": stream_jobs.stream_monthly_performance,
    "stream_ticket_metrics": stream_jobs.stream_ticket_metrics,
    "degradation_trend": jobs.degradation_trend,
    "outage_energy_loss": jobs.outage_energy_loss,
    "outage_ticket_coverage": jobs.outage_ticket_coverage,
    "interval_corrected_energy": jobs.interval_corrected_energy,
    "sla_credit_estimate": jobs.sla_credit_estimate,
    "report_restatements": jobs.report_restatements,
    "dashboard_publish": jobs.dashboard_publish,
    "stream_ticket_report_refresh": stream_jobs.stream_ticket_report_refresh,
    "energy_breach_causes": jobs.energy_breach_causes,
    "uptime_without_grid_faults": jobs.uptime_without_grid_faults,
    "contract_scenarios": jobs.contract_scenarios,
    "repair_effectiveness": jobs.repair_effectiveness,
    "shading_profile": jobs.shading_profile,
    "stream_silence_alerts": stream_jobs.stream_silence_alerts,
}

ORDERED = {"compliance_report", "fleet_status_table", "system_directory", "incident_systems",
           "incident_board", "site_series", "site_incidents", "status_share", "fleet_status_counts",
           "worst_systems"}


def test_every_statement_has_a_query():
    assert set(reference_sql.names()) <= set(QUERIES)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(reference_sql.names())))
def test_query_matches_reference_sql(spark, folder, name):
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    con = _duck(folder)
    expected = con.execute(reference_sql.statement(name)).df()
    result = QUERIES[name](spark, folder)
    actual = result.toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(rows_of(actual), rows_of(expected), ordered=name in ORDERED, rel=1e-7)


@pytest.mark.parametrize("name, statement", [
    ("performance_refresh_systems", "_refreshed_readings"),
    ("compliance_refresh", "_refreshed_report"),
    ("report_upsert", "_refreshed_report"),
])
def test_refresh_of_stored_readings_matches_reference_sql(spark, folder, tmp_path, name, statement):
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    store = str(tmp_path / "store")
    storage.write_performance(tables.read_readings(spark, folder), store)
    places = {"report": str(tmp_path / "report")} if name == "report_upsert" else {}
    expected = _duck(folder).execute(reference_sql.statement(statement)).df()
    actual = getattr(jobs, name)(spark, folder, store, **places).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(rows_of(actual), rows_of(expected), ordered=name == "compliance_refresh", rel=1e-7)
