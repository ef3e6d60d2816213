"""View semantics on hand-built report and ticket rows: snapshot fill, domains, ranges, names, filters."""

import datetime as dt

from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.operators import compliance, fleet, incidents, site

REPORT_DDL = ", ".join(
    [
        "system_id long", "year int", "month int", "system_name string", "site_location string",
        "dc_capacity_kw double", "uptime_pct double", "uptime_status string", "energy_actual_kwh double",
        "energy_expected_kwh double", "energy_status string", "overall_status string", "uptime_sla_pct double",
        "response_time_hrs long", "resolution_time_hrs long", "total_incidents long", "open_incidents long",
        "response_breach_rate double", "resolution_breach_rate double", "fleet_risk_score int",
    ]
)


# Report and ticket rows below are made up for the tests.
def report_row(sid, year, month, name="A", energy=100.0, overall="COMPLIANT", score=100, uptime_status=None,
               energy_status=None):
    u = uptime_status or overall
    e = energy_status or overall
    return (sid, year, month, name, "Town, Region", 10.0, 1.0, u, energy, 80.0, e, overall, 0.95, 8, 48, 0, 0,
            0.0, 0.0, score)


def make_report(spark, rows):
    return spark.createDataFrame(rows, REPORT_DDL)


def test_snapshot_fills_null_energy_from_earlier_month(spark):
    rows = [
        report_row(1, 2020, 1, energy=5.0, overall="COMPLIANT", score=100),
        report_row(1, 2020, 2, energy=None, overall="BREACH", score=40),
        report_row(2, 2016, 3, overall="BREACH", score=40),
    ]
    snap = {r.system_id: r for r in fleet.latest_snapshot(make_report(spark, rows)).collect()}
    assert snap[1].period == dt.date(2020, 2, 1)
    assert snap[1].overall_status == "BREACH"
    assert snap[1].energy_actual_kwh == 5.0
    assert snap[2].period == dt.date(2016, 3, 1)
    kpis = fleet.fleet_kpis(fleet.latest_snapshot(make_report(spark, rows))).first()
    assert (kpis.total_systems, kpis.active_breaches, kpis.pct_compliant) == (2, 2, 0.0)


def test_status_domain_always_has_three_rows(spark):
    rows = [report_row(1, 2020, 1, overall="COMPLIANT"), report_row(1, 2020, 2, overall="BREACH"),
            report_row(1, 2020, 3, overall="BREACH")]
    report = make_report(spark, rows)
    share = [(r.status, r.pct) for r in fleet.status_share(report).collect()]
    assert share == [("COMPLIANT", 33.3), ("AT_RISK", 0.0), ("BREACH", 66.7)]
    counts = [tuple(r) for r in fleet.fleet_status_counts(fleet.latest_snapshot(report)).collect()]
    assert counts == [("COMPLIANT", 1, 0), ("AT_RISK", 2, 0), ("BREACH", 3, 1)]


def test_trend_range_compares_month_starts(spark):
    rows = [report_row(1, 2020, m) for m in (1, 2, 3, 4)]
    trends = fleet.compliance_trends(make_report(spark, rows), "2020-01-15", "2020-03-01")
    assert sorted({r.period for r in trends.collect()}) == [dt.date(2020, 2, 1), dt.date(2020, 3, 1)]
    assert trends.count() == 6


def test_namesakes_average_in_heatmap_but_not_in_worst(spark):
    rows = [
        report_row(1, 2020, 1, name="Same", score=100),
        report_row(2, 2020, 1, name="Same", score=70, overall="AT_RISK"),
        report_row(3, 2020, 1, name=None, score=20, overall="BREACH"),
        report_row(4, 2020, 1, name="Other", score=70, overall="AT_RISK"),
    ]
    report = make_report(spark, rows)
    cells = [tuple(r) for r in fleet.risk_heatmap(report).orderBy("system_name").collect()]
    assert cells == [("Other", "2020-01", 70.0), ("Same", "2020-01", 85.0)]
    worst = [r.system_id for r in fleet.worst_systems(report, k=2).collect()]
    assert worst == [2, 4]
    assert [r.system_id for r in site.system_lookup_by_name(report, "Same").orderBy("system_id").collect()] == [1, 2]
    assert site.system_lookup_by_name(report, "same").count() == 0


def test_breach_streaks_need_consecutive_months(spark):
    rows = [report_row(1, 2020, m, overall="BREACH", score=40) for m in (10, 11, 12)]
    rows += [report_row(1, 2021, 1, overall="BREACH", score=20), report_row(1, 2021, 3, overall="BREACH")]
    rows += [report_row(2, 2020, 1, overall="BREACH"), report_row(2, 2020, 2, overall="AT_RISK"),
             report_row(2, 2020, 3, overall="BREACH")]
    streaks = [tuple(r) for r in fleet.breach_streaks(make_report(spark, rows), 3).collect()]
    assert streaks == [(1, dt.date(2020, 10, 1), dt.date(2021, 1, 1), 4, 35.0)]


def test_incident_filters_and_rounding(spark):
    t0 = dt.datetime(2020, 3, 8, 0, 0)
    rows = [
        ("T1", 1, t0, t0 + dt.timedelta(minutes=15), t0 + dt.timedelta(hours=4), "P1", "grid_fault", "resolved"),
        ("T2", 2, t0, None, None, None, None, "open"),
        ("T3", 2, t0 - dt.timedelta(hours=1), t0, None, "P3", "sensor_error", "in_progress"),
    ]
    df = spark.createDataFrame(
        rows, "ticket_id string, system_id long, created_at timestamp_ntz, responded_at timestamp_ntz, "
              "resolved_at timestamp_ntz, severity string, category string, status string")
    assert incidents.incident_kpis(df).first().total_incidents == 3
    none = incidents.incident_kpis(df, severities=["P2"]).first()
    assert tuple(none) == (0, 0, None, None)
    kept = incidents.incident_kpis(df, severities=["P1", "P3"], system_ids=[1]).first()
    assert (kept.total_incidents, kept.avg_response_hrs, kept.avg_resolution_hrs) == (1, 0.25, 4.0)
    board = incidents.incident_board(df).collect()
    assert [r.ticket_id for r in board] == ["T1", "T2", "T3"]
    assert board[0].response_hrs == 0.2
    history = incidents.site_incidents(df, 1).first()
    assert history.response_hrs == 0.25


def test_months_without_tickets_get_zero_metrics(spark):
    readings = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 5), 10.0, 1.0, 0.0, "online"), (1, dt.datetime(2020, 2, 5), 10.0, 1.0, 0.0, "online"),
         (9, dt.datetime(2020, 1, 5), 10.0, 1.0, 0.0, "online")],
        "system_id long, measured_on timestamp_ntz, ac_power double, poa_irradiance double, "
        "inverter_error_code double, status string")
    sites = spark.createDataFrame([(1, "A", "X", 50.0, None, None, None, None)],
                                  "system_id long, system_public_name string, site_location string, "
                                  "dc_capacity_kw double, first_timestamp timestamp_ntz, last_timestamp timestamp_ntz, "
                                  "years double, qa_status string")
    contracts = spark.createDataFrame(
        [("CONTRACT-1", 1, None, None, 0.95, 1.0, 8, 48), ("CONTRACT-9", 9, None, None, 0.95, 1.0, 8, 48)],
        "contract_id string, system_id long, effective_date timestamp_ntz, expiry_date timestamp_ntz, "
        "uptime_sla_pct double, min_monthly_kwh double, response_time_hrs long, resolution_time_hrs long")
    tickets = spark.createDataFrame(
        [("T", 1, dt.datetime(2020, 2, 6), None, None, "P1", "grid_fault", "open"),
         ("U", 1, dt.datetime(2020, 5, 6), None, None, "P1", "grid_fault", "open")],
        "ticket_id string, system_id long, created_at timestamp_ntz, responded_at timestamp_ntz, "
        "resolved_at timestamp_ntz, severity string, category string, status string")
    report = {(r.year, r.month): r for r in compliance.compliance_report(readings, sites, contracts, tickets).collect()}
    assert set(report) == {(2020, 1), (2020, 2)}
    assert (report[(2020, 1)].total_incidents, report[(2020, 1)].response_breach_rate) == (0, 0.0)
    assert (report[(2020, 2)].total_incidents, report[(2020, 2)].open_incidents) == (1, 1)


def test_views_of_an_empty_report(spark):
    report = make_report(spark, [])
    assert [tuple(r) for r in fleet.status_share(report).collect()] == [
        ("COMPLIANT", 0.0), ("AT_RISK", 0.0), ("BREACH", 0.0)]
    snap = fleet.latest_snapshot(report)
    assert tuple(fleet.fleet_kpis(snap).first()) == (0, None, 0, None)
    assert [r.systems for r in fleet.fleet_status_counts(snap).collect()] == [0, 0, 0]
    assert tuple(fleet.period_bounds(report).first()) == (None, None)
    assert fleet.compliance_trends(report).count() == 0


def test_durations_ignore_daylight_saving_and_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        rows = [("T", 1, dt.datetime(2020, 3, 8, 0, 0), dt.datetime(2020, 3, 8, 4, 0), None, "P1", None, "open")]
        df = spark.createDataFrame(
            rows, "ticket_id string, system_id long, created_at timestamp_ntz, responded_at timestamp_ntz, "
                  "resolved_at timestamp_ntz, severity string, category string, status string")
        assert incidents.incident_durations(df).first().response_hrs == 4.0
        # Half past two doesn't exist in that zone on that day, but systems log it all the same.
        skipped = df.withColumn("created_at", F.lit("2020-03-08 02:30:00").cast("timestamp_ntz"))
        assert incidents.incident_durations(skipped).first().response_hrs == 1.5
        backwards = skipped.withColumn("responded_at", F.lit("2020-03-06 23:59:59.999999").cast("timestamp_ntz"))
        assert backwards.select(rules.micros_between(F.col("created_at"), F.col("responded_at"))).first()[0] == -95_400_000_001
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_contract_renewal_watch_window_and_record(spark):
    rows = [report_row(1, 2024, m, overall="BREACH" if m == 6 else "COMPLIANT", score=40 if m == 6 else 100)
            for m in range(1, 13)]
    rows += [report_row(1, 2023, 12, overall="BREACH", score=40)]
    contracts = spark.createDataFrame(
        [("CONTRACT-1", 1, dt.datetime(2020, 1, 1), dt.datetime(2025, 6, 30), 0.95, 1.0, 8, 48),
         ("CONTRACT-2", 2, dt.datetime(2020, 1, 1), dt.datetime(2026, 1, 1), 0.95, 1.0, 8, 48),
         ("CONTRACT-3", 3, dt.datetime(2020, 1, 1), dt.datetime(2024, 11, 30), 0.95, 1.0, 8, 48)],
        "contract_id string, system_id long, effective_date timestamp_ntz, expiry_date timestamp_ntz, "
        "uptime_sla_pct double, min_monthly_kwh double, response_time_hrs long, resolution_time_hrs long")
    out = [tuple(r) for r in fleet.contract_renewal_watch(make_report(spark, rows), contracts).collect()]
    assert len(out) == 1
    sid, cid, expiry, days, months, share, breaches, score = out[0]
    assert (sid, cid, days, months, breaches) == (1, "CONTRACT-1", 211, 12, 1)
    assert share == 11 / 12 and score == 95.0
