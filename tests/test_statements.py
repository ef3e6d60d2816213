"""Monthly statements hold what other views say of the month; one month can be read and written alone."""

import os

import pytest
from pyspark.sql import functions as F

from sunledger import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    inside = os.path.join(data_root, request.param)
    found = inside if os.path.isdir(inside) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(found):
        pytest.skip(f"no tables at {found}")
    return found


def _month(row):
    return row.system_id, row.year, row.month


def test_statements_gather_the_months_records(spark, folder):
    report = {_month(r): r for r in jobs.compliance_report(spark, folder).collect()}
    outages, tickets = {}, {}
    for r in jobs.outage_episodes(spark, folder).collect():
        outages.setdefault((r.system_id, r.episode_start.year, r.episode_start.month), []).append((r.episode_start, r.episode_end))
    for r in jobs.tables.read_incidents(spark, folder).collect():
        tickets.setdefault((r.system_id, r.created_at.year, r.created_at.month), set()).add((r.ticket_id, r.category, r.created_at, r.resolved_at))
    credits = {_month(r): r.credit_amount for r in jobs.sla_credit_estimate(spark, folder).collect()}
    paying = {r.system_id for r in jobs.tables.read_credit_terms(spark, folder).collect()}
    found = jobs.monthly_statements(spark, folder).collect()
    assert {_month(r) for r in found} == set(report) and len(found) == len(report)
    for r in found:
        key = _month(r)
        assert (r.system_name, r.overall_status, r.fleet_risk_score) == (
            report[key].system_name, report[key].overall_status, report[key].fleet_risk_score)
        assert [tuple(o) for o in r.outages] == sorted(outages.get(key, []))
        assert [tuple(t) for t in r.tickets] == sorted(tickets.get(key, []), key=lambda t: (t[2], t[0]))
        assert r.credit_amount == pytest.approx(credits.get(key, 0.0 if r.system_id in paying else None))


def test_one_month_is_read_and_replaced_alone(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "statements")
    every = jobs.monthly_statements(spark, folder, output=out)
    first, count = every.orderBy("year", "month").first(), every.count()
    report = jobs.compliance_report(spark, folder).withColumn("system_name", F.lit("renamed"))
    report.write.parquet(str(tmp_path / "report"))
    again = jobs.monthly_statements(spark, folder, report=str(tmp_path / "report"), output=out, period=f"{first.year}-{first.month:02d}")
    assert {(r.year, r.month, r.system_name) for r in again.collect()} == {(first.year, first.month, "renamed")}
    stored = spark.read.parquet(out)
    assert stored.count() == count
    assert stored.where("system_name = 'renamed'").select("year", "month").distinct().count() == 1
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
