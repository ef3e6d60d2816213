"""Plan shape and invariance: pruned single scans, no Python in the hot path, stable results."""

import contextlib
import io
import os

import pytest

from sunledger import jobs
from sunledger.operators import compliance
from sunledger.plans.catalog import register_views
from sunledger.sources import tables

from conftest import assert_same_rows, rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_scans_readings_once_with_four_columns(spark, folder):
    text = plan_text(jobs._report(spark, folder))
    scans = [line for line in text.splitlines() if line.startswith("Location") and "readings.parquet" in line]
    assert len(scans) == 1
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    readings_schema = [s for s in schemas if "measured_on" in s]
    assert readings_schema == ["ReadSchema: struct<system_id:bigint,measured_on:timestamp_ntz,ac_power:double,"
                               "status:string>"]


@pytest.mark.parametrize("name", [
    "compliance_report", "latest_snapshot", "outage_episodes", "telemetry_rejects", "channel_value_profile",
    "top_energy_systems", "duplicate_readings_audit", "incident_board", "score_changes",
])
def test_no_python_in_plans(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES)


def test_single_system_filter_reaches_the_scan(spark, folder):
    readings = tables.read_readings(spark, folder).where("system_id = 4242")
    text = plan_text(compliance.monthly_performance(readings))
    assert "EqualTo(system_id,4242)" in text


def test_report_is_stable_across_partitions_and_time_zones(spark, folder):
    base = rows_of(jobs._report(spark, folder).toPandas())
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        other = rows_of(jobs._report(spark, folder).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert_same_rows(other, base, rel=1e-9)


def test_report_invariants(spark, folder):
    report = jobs._report(spark, folder)
    pdf = report.toPandas()
    assert pdf["fleet_risk_score"].between(20, 100).all()
    assert not pdf.duplicated(["system_id", "year", "month"]).any()
    rank = {"COMPLIANT": 0, "AT_RISK": 1, "BREACH": 2}
    worse = [max(rank[u], rank[e]) for u, e in zip(pdf["uptime_status"], pdf["energy_status"])]
    assert [rank[o] for o in pdf["overall_status"]] == worse
    monthly = compliance.monthly_performance(tables.read_readings(spark, folder))
    assert monthly.groupBy().sum("total_intervals").first()[0] == tables.read_readings(spark, folder).count()


def test_views_answer_sql(spark, folder):
    names = register_views(spark, folder)
    assert "compliance_report" in names
    via_sql = spark.sql(
        "SELECT overall_status, count(*) AS n FROM compliance_report GROUP BY overall_status"
    ).collect()
    direct = jobs._report(spark, folder).groupBy("overall_status").count().collect()
    assert sorted(map(tuple, via_sql)) == sorted(map(tuple, direct))


def test_registry_csv_round_trip(spark, folder, tmp_path):
    sites = tables.read_sites(spark, folder)
    path = str(tmp_path / "systems.csv")
    sites.write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    back = tables.read_sites_csv(spark, path)
    assert back.schema == sites.schema
    assert_same_rows(rows_of(back.toPandas()), rows_of(sites.toPandas()))


def test_single_system_read_of_stored_readings_prunes_partitions(spark, data_root, tmp_path):
    from sunledger.plans import storage

    folder = os.path.join(data_root, "sf0.001")
    store = str(tmp_path / "store")
    storage.write_performance(tables.read_readings(spark, folder), store)
    one = storage.load_performance(spark, store).where("system_id = 4242")
    text = plan_text(one)
    assert "PartitionFilters: [isnotnull(system_id" in text and "= 4242)" in text
    assert one.count() == tables.read_readings(spark, folder).where("system_id = 4242").count()
