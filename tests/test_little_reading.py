"""Jobs that answer from metadata, filters or sketches read little, and still answer right."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sunledger import jobs
from sunledger.operators import performance, site
from sunledger.plans import storage
from sunledger.streaming import operators as ops
from sunledger.streaming.sinks import KeyedLog


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows_scanned(df):
    """Rows that the file scans of a finished query gave."""
    found = 0

    def walk(node):
        nonlocal found
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        if kind == "FileSourceScanExec":
            found += node.metrics().apply("numOutputRows").value()
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    df.collect()
    walk(df._jdf.queryExecution().executedPlan())
    return found


def test_load_audit_reads_no_columns(spark, small):
    plan = jobs.load_audit(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<>") == plan.count("FileScan parquet") == 4


def test_name_lookup_skips_row_groups(spark, tmp_path):
    """Made-up report rows with scattered names, so that neither ranges nor a dictionary of names exclude anything."""
    rows = spark.range(60000).select(F.col("id").alias("system_id"), F.lit(2020).alias("year"), F.lit(1).alias("month"),
                                     F.md5(F.col("id").cast("string")).alias("system_name"))
    storage.write_report(rows.repartition(4), str(tmp_path / "report"))
    stored = spark.read.parquet(str(tmp_path / "report"))
    name = rows.where("system_id = 77").first().system_name
    found = site.system_lookup_by_name(stored, name)
    assert _rows_scanned(found) > 0 and [r.system_id for r in found.collect()] == [77]
    assert _rows_scanned(site.system_lookup_by_name(stored, "5" * 32)) == 0


def test_quarterly_systems_from_merged_sketches(spark):
    readings = spark.range(60000).select((F.col("id") % 9000).alias("system_id"), F.make_timestamp_ntz(
        F.lit(2020), (F.col("id") % 5 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("measured_on"))
    readings = readings.unionByName(spark.sql("select 5L system_id, timestamp_ntz'2021-01-01' measured_on"))
    exact = {(r.y, r.q): r.n for r in readings.groupBy(F.year("measured_on").alias("y"), F.quarter("measured_on").alias("q")).agg(F.count_distinct("system_id").alias("n")).collect()}
    found = {(r.year, r.quarter): r.active_systems for r in performance.active_systems_by_quarter(performance.monthly_system_sketches(readings)).collect()}
    assert found.keys() == exact.keys() and found[2021, 1] == 1
    assert all(abs(found[k] - n) <= 0.03 * n for k, n in exact.items())


def test_session_batches_read_their_months_only(spark, tmp_path):
    """Made-up offline points: one batch a month for four years, then one more for the last month."""
    log = KeyedLog(str(tmp_path / "log"), ["system_id", "month"], ops.SESSION_PARTS, compact_every=12, prune_by="month")

    def points(year, month):
        return spark.createDataFrame([(s, dt.datetime(year, month, d, 23, 30), 1) for s in range(20) for d in range(1, 28)], "system_id long, measured_on timestamp_ntz, readings long")

    read = {}
    for epoch in range(26):
        batch = points(2020 + epoch // 12, epoch % 12 + 1)
        previous = log.current_of(ops.months_of(batch), below=epoch)
        log.write(ops.merge_session_parts(previous, batch), epoch)
        if epoch in (6, 25):
            read[epoch] = _rows_scanned(log.current_of(ops.months_of(batch), below=epoch + 1))
    assert read[25] <= read[6]
    assert ops.joined_sessions(log.current(spark)).count() == 26 * 27 * 20


def test_sessions_join_across_months(spark):
    times = [dt.datetime(2020, 1, 31, 23, 30), dt.datetime(2020, 2, 1, 0, 15), dt.datetime(2020, 2, 1, 3), dt.datetime(2020, 1, 31, 22, 45)]
    parts = spark.createDataFrame([], ops.SESSION_PARTS)
    for t in times:
        parts = ops.merge_session_parts(parts, spark.createDataFrame([(1, t, 2)], "system_id long, measured_on timestamp_ntz, readings long"))
    found = sorted(map(tuple, ops.joined_sessions(parts).collect()))
    assert found == [(1, times[3], times[1], 6), (1, times[2], times[2], 2)]
