"""Runs that end in a report: from raw files, from two streams, and views of a stored one."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from sunledger import jobs
from sunledger.sources import tables
from sunledger.streaming import jobs as stream_jobs
from test_storage_and_streams import _split_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_report_from_csv_files(spark, small, tmp_path):
    # A made-up delivery of one registered, contracted system, and a registry with an awkward name.
    system = tables.read_contracts(spark, small).agg(F.min("system_id")).first()[0]
    raw = tmp_path / "raw" / f"system_id={system}" / "year=2021"
    raw.mkdir(parents=True)
    (raw / "day.csv").write_text("measured_on,ac_power__1,inverter_error_code__2\n2021-05-01 10:00:00,8.0,0\nnever,1,0\n")
    registry = tmp_path / "sites.csv"
    header = ",".join(f.name for f in tables.SITES.fields)
    registry.write_text(f'{header}\n{system}," Roof ""A""\nwest ",,12.5,,,,\n,no id,,,,,,\n')
    out = str(tmp_path / "out")
    for _ in range(2):
        report = jobs.report_from_raw(spark, small, str(registry), raw_root=str(tmp_path / "raw"), output=out).collect()
        assert [(r.system_id, r.year, r.month, r.system_name, r.site_location, r.energy_actual_kwh) for r in report] == [
            (system, 2021, 5, ' Roof "A"\nwest ', None, 2.0)]
    rejects = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.line_no, bool(r.reason)) for r in rejects] == [(3, True)]
    registry.write_text(f"{header}\n12x,Name,,1,,,,\n")
    with pytest.raises(Exception, match="not an integer: 12x"):
        jobs.report_from_raw(spark, small, str(registry), raw_root=str(tmp_path / "raw"), output=out)


def test_streamed_tickets_and_readings_give_the_batch_report(spark, small, tmp_path):
    folder = str(tmp_path / "tables")
    for name in ("readings", "incidents"):
        _split_table(spark, small, name, folder)
    for name in ("sites", "contracts"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    work, want = str(tmp_path / "work"), rows_of(jobs.compliance_report(spark, small).toPandas())
    for _ in range(2):  # the second run resumes and finds nothing new
        assert_same_rows(rows_of(stream_jobs.stream_ticket_report_refresh(spark, folder, work=work).toPandas()), want)
    # Made-up rows: a ticket of a month that has no reading yet, whose reading comes later.
    first = tables.read_contracts(spark, small).join(tables.read_sites(spark, small), "system_id").agg(F.min("system_id")).first()[0]
    late = {
        "incidents": f"select 'SR-0' ticket_id, {first}L system_id, timestamp_ntz'2031-02-03' created_at",
        "readings": f"select {first}L system_id, timestamp_ntz'2031-02-01' measured_on, 'online' status",
    }
    for n_rows, (name, query) in enumerate(late.items()):
        old = spark.read.parquet(f"{folder}/{name}.parquet")
        old.limit(0).unionByName(spark.sql(query), allowMissingColumns=True).write.mode("append").parquet(f"{folder}/{name}.parquet")
        report = stream_jobs.stream_ticket_report_refresh(spark, folder, work=work)
        assert [r.total_incidents for r in report.where("year = 2031").collect()] == [1] * n_rows
        assert report.count() == len(want) + n_rows


def test_dashboard_is_published_from_a_stored_report(spark, small, tmp_path):
    stored = str(tmp_path / "report")
    jobs.compliance_report(spark, small, output=stored)
    only_tickets = str(tmp_path / "tables")  # no readings to fall back on
    tables.read_incidents(spark, small).write.parquet(f"{only_tickets}/incidents.parquet")
    out = str(tmp_path / "dashboard")
    published = jobs.dashboard_publish(spark, only_tickets, report=stored, output=out)
    first = rows_of(published.toPandas())
    assert_same_rows(rows_of(jobs.dashboard_publish(spark, only_tickets, report=stored, output=out).toPandas()), first)
    assert {name: rows for name, rows, _ in first} == {
        name: spark.read.parquet(f"{out}/{name}").count()
        for name in ("latest_snapshot", "compliance_trends", "site_series", "incident_board", "risk_heatmap")}


def test_restatements_of_the_same_and_of_a_changed_delivery(spark, small):
    from sunledger.operators.verdicts import report_restatements

    report = jobs.compliance_report(spark, small)
    assert report_restatements(report, report).count() == 0
    key = report.first()
    same = (F.col("system_id") == key.system_id) & (F.col("year") == key.year) & (F.col("month") == key.month)
    score = report.withColumn("fleet_risk_score", F.when(same, -1).otherwise(F.col("fleet_risk_score")))
    for old, new, change in ((report, score, "changed"), (report, report.where(~same), "removed"), (report.where(~same), report, "added")):
        assert [r.change for r in report_restatements(old, new).collect()] == [change]


def _scans_of_readings(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in line and "readings.parquet" in line for line in plan.splitlines())


@pytest.mark.parametrize("job", [
    jobs.approx_active_systems, jobs.energy_year_over_year, jobs.error_code_counts, jobs.interval_corrected_energy,
    jobs.monthly_performance, jobs.site_energy_forecast, jobs.outage_episodes, jobs.outage_energy_loss])
def test_readings_are_scanned_once(spark, small, job):
    assert _scans_of_readings(job(spark, small)) == 1


def test_views_of_a_stored_report_leave_the_readings_alone(spark, small, tmp_path):
    stored = str(tmp_path / "report")
    jobs.compliance_report(spark, small, output=stored)
    for view in (jobs.latest_snapshot, jobs.worst_systems, jobs.compliance_trends, jobs.risk_heatmap, jobs.site_series):
        from_report = view(spark, small, report=stored)
        assert _scans_of_readings(from_report) == 0
        assert_same_rows(rows_of(from_report.toPandas()), rows_of(view(spark, small).toPandas()))


def test_ticket_coverage_scans_readings_once(spark, small, monkeypatch):
    from sunledger.operators import outages

    scans = []
    cut = outages.cut_lineage
    monkeypatch.setattr(outages, "cut_lineage", lambda df: (scans.append(_scans_of_readings(df)), cut(df))[1])
    assert _scans_of_readings(jobs.outage_ticket_coverage(spark, small)) == 0
    assert scans == [1]
