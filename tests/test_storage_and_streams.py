"""Storage round trips, refresh and merge laws, and streams against their batch definitions."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sunledger import jobs
from sunledger.operators import compliance
from sunledger.plans import batch
from sunledger.sources import tables
from sunledger.streaming import jobs as stream_jobs

from conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_load_performance_round_trip(spark, small):
    readings = tables.read_readings(spark, small, extra_channels=True)
    back = jobs.load_performance(spark, small)
    assert back.columns == readings.columns
    assert multiset(back) == multiset(readings)


def _stored_readings(spark, folder, store):
    jobs.load_performance(spark, folder, output=str(store))
    return str(store)


def test_refresh_replaces_only_delivered_systems(spark, small, tmp_path):
    store, work = _stored_readings(spark, small, tmp_path / "store"), str(tmp_path / "refresh")
    out = jobs.performance_refresh_systems(spark, small, store, work=work)
    batch = jobs.ingest_telemetry(spark, small).drop("source_file")
    delivered = batch.select("system_id").distinct()
    kept = tables.read_readings(spark, small).join(delivered, "system_id", "left_anti")
    first = multiset(out)
    assert first == multiset(kept.unionByName(batch))
    again = jobs.performance_refresh_systems(spark, small, store, work=work)
    assert multiset(again) == first


def test_refresh_and_merge_equal_a_report_from_scratch(spark, small, tmp_path):
    refreshed = jobs.performance_refresh_systems(spark, small, _stored_readings(spark, small, tmp_path / "p"))
    expected = compliance.compliance_report(
        refreshed, tables.read_sites(spark, small), tables.read_contracts(spark, small),
        tables.read_incidents(spark, small))
    full = jobs.compliance_refresh(spark, small, _stored_readings(spark, small, tmp_path / "c"))
    assert_same_rows(rows_of(full.toPandas()), rows_of(expected.toPandas()))
    places = _stored_readings(spark, small, tmp_path / "u"), str(tmp_path / "report")
    want = rows_of(expected.toPandas())
    merged = jobs.report_upsert(spark, small, *places)
    assert_same_rows(rows_of(merged.toPandas()), want)
    repeated = jobs.report_upsert(spark, small, *places)
    assert_same_rows(rows_of(repeated.toPandas()), want)


def _split_table(spark, small, name, target, parts=4):
    """The table written as several files in stored order, to arrive over several micro-batches."""
    df = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
    folder = os.path.join(target, f"{name}.parquet")
    df.withColumn("_o", F.monotonically_increasing_id()).repartitionByRange(parts, "_o").drop("_o") \
        .write.mode("overwrite").parquet(folder)
    return target


def test_stream_monthly_equals_batch_over_several_batches(spark, small, tmp_path):
    folder = _split_table(spark, small, "readings", str(tmp_path / "tables"))
    got = stream_jobs.stream_monthly_performance(spark, folder)
    want = jobs.monthly_performance(spark, small)
    assert_same_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))


def test_stream_ticket_metrics_equals_batch(spark, small):
    got = stream_jobs.stream_ticket_metrics(spark, small)
    want = jobs.ticket_metrics(spark, small)
    assert_same_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))


def test_stream_alerts_are_the_breaching_months(spark, small):
    got = stream_jobs.stream_breach_alerts(spark, small)
    want = jobs.compliance_summary(spark, small).where("overall_status = 'BREACH'").select(
        "system_id", "year", "month", "uptime_status", "energy_status")
    assert_same_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))


def test_stream_hourly_energy_equals_batch(spark, small):
    got = stream_jobs.stream_hourly_energy(spark, small)
    r = tables.read_readings(spark, small)
    want = r.groupBy("system_id", F.window("measured_on", "1 hour").start.alias("window_start")).agg(
        F.sum(F.col("ac_power") / 4).alias("energy_kwh"), F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("status") == "online").alias("online"))
    assert_same_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))


def brute_sessions(pdf, gap_us=3_600_000_000):
    off = pdf[pdf["status"].fillna("") != "online"]
    out = []
    for sid, g in off.groupby("system_id"):
        ts = sorted(g["measured_on"])
        start = prev = ts[0]
        n = 0
        for t in ts:
            if (t - prev).value // 1000 > gap_us:
                out.append((sid, start.to_pydatetime(), prev.to_pydatetime(), n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((sid, start.to_pydatetime(), prev.to_pydatetime(), n))
    return out


def test_stream_outage_sessions_over_several_batches(spark, small, tmp_path):
    folder = _split_table(spark, small, "readings", str(tmp_path / "tables"))
    got = stream_jobs.stream_outage_sessions(spark, folder)
    want = brute_sessions(tables.read_readings(spark, small).toPandas())
    assert_same_rows(rows_of(got.toPandas()), want)


def brute_episodes(pdf):
    out = []
    for sid, g in pdf.groupby("system_id"):
        per_ts = g.groupby("measured_on")["status"].apply(lambda s: any(v != "online" for v in s)).sort_index()
        ts, flags = list(per_ts.index), list(per_ts.values)
        i = 0
        while i < len(ts):
            if flags[i]:
                j = i
                while j + 1 < len(ts) and flags[j + 1]:
                    j += 1
                nxt = ts[j + 1].to_pydatetime() if j + 1 < len(ts) else None
                out.append((sid, ts[i].to_pydatetime(), ts[j].to_pydatetime(), j - i + 1, nxt))
                i = j + 1
            else:
                i += 1
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_outage_episodes_match_brute_force(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    got = jobs.outage_episodes(spark, folder)
    want = brute_episodes(tables.read_readings(spark, folder).toPandas())
    assert_same_rows(rows_of(got.toPandas()), want)


def test_quantiles_lie_within_rank_bounds(spark, small):
    got = jobs.response_time_quantiles(spark, small).collect()
    inc = jobs.incident_durations(spark, small).where("responded_at is not null").toPandas()
    for row in got:
        vals = sorted(inc[inc["severity"].isna()]["response_hrs"] if row.severity is None
                      else inc[inc["severity"] == row.severity]["response_hrs"])
        n = len(vals)
        assert row.tickets == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert positions and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_active_systems_exact_when_small(spark, small):
    got = {r.year: r.active_systems for r in jobs.approx_active_systems(spark, small).collect()}
    exact = {r.y: r.n for r in tables.read_readings(spark, small).groupBy(F.year("measured_on").alias("y"))
             .agg(F.count_distinct("system_id").alias("n")).collect()}
    assert got == exact


def brute_components(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def norm(s):
        return " ".join(s.split()).lower() if s is not None else None

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            same_name = norm(a[1]) is not None and norm(a[1]) == norm(b[1])
            same_place = a[2] is not None and a[3] is not None and (a[2], a[3]) == (b[2], b[3])
            if same_name or same_place:
                parent[find(a[0])] = find(b[0])
    groups = {}
    for sid in parent:
        groups.setdefault(find(sid), []).append(sid)
    return sorted((s, min(g), len(g)) for g in groups.values() if len(g) > 1 for s in g)


def test_namesake_groups_match_brute_force(spark, data_root):
    for folder in (os.path.join(data_root, "sf0.01"), os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
                   if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")):
        sites = tables.read_sites(spark, folder).select(
            "system_id", "system_public_name", "site_location", "dc_capacity_kw").collect()
        got = sorted(tuple(r) for r in jobs.namesake_groups(spark, folder).collect())
        assert got == brute_components([tuple(r) for r in sites])


def test_stream_resumes_after_a_stop_without_double_counting(spark, small, tmp_path):
    import glob
    import shutil

    split = _split_table(spark, small, "readings", str(tmp_path / "split"), parts=4)
    files = sorted(glob.glob(os.path.join(split, "readings.parquet", "part-*.parquet")))
    assert len(files) >= 2
    live = tmp_path / "live" / "readings.parquet"
    live.mkdir(parents=True)
    work = str(tmp_path / "work")
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, live)
    first = stream_jobs.stream_monthly_performance(spark, str(tmp_path / "live"), work=work)
    assert first.count() > 0
    # Restart with nothing new: the state must not change.
    again = stream_jobs.stream_monthly_performance(spark, str(tmp_path / "live"), work=work)
    assert multiset(again) == multiset(first)
    for f in files[half:]:
        shutil.copy(f, live)
    final = stream_jobs.stream_monthly_performance(spark, str(tmp_path / "live"), work=work)
    want = jobs.monthly_performance(spark, small)
    assert_same_rows(rows_of(final.toPandas()), rows_of(want.toPandas()))


def test_heatmap_wide_is_the_pivot_of_the_cells(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cells = jobs.risk_heatmap(spark, folder).toPandas()
    want = cells.pivot(index="system_name", columns="period_label", values="avg_score").sort_index()
    got = jobs.risk_heatmap_wide(spark, folder).toPandas().set_index("system_name")
    assert list(got.columns) == sorted(want.columns)
    assert list(got.index) == list(want.index)
    for label in want.columns:
        for name in want.index:
            a, b = got.loc[name, label], want.loc[name, label]
            assert (a != a and b != b) or abs(a - b) < 1e-9


def test_uptime_quantiles_lie_within_rank_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    monthly = jobs.monthly_performance(spark, folder).toPandas()
    for row in jobs.monthly_uptime_quantiles(spark, folder).collect():
        vals = sorted(monthly[(monthly["year"] == row.year) & (monthly["month"] == row.month)]["uptime_pct"])
        n = len(vals)
        assert row.systems == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            positions = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-12]
            assert positions and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_keyed_log_compacts_and_replays_idempotently(spark, tmp_path):
    from pyspark.sql import types as T

    from sunledger.streaming.sinks import KeyedLog

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    log = KeyedLog(str(tmp_path / "log"), ["k"], schema, compact_every=2)
    assert log.current(spark).count() == 0
    updates = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30), (3, 31)], [], [(2, 21)], [(1, 12), (3, 32)]]
    for epoch, rows in enumerate(updates):
        log.write(spark.createDataFrame(rows, schema), epoch)
    want = [(1, 12), (2, 21), (3, 32)]
    assert sorted(map(tuple, log.current(spark).collect())) == want
    assert sorted(map(tuple, log.current(spark, below=3).collect())) == [(1, 11), (2, 20), (3, 30), (3, 31)]
    assert (tmp_path / "log" / "snapshot" / "v=4" / "_SUCCESS").exists()
    read = log.current(spark).inputFiles()
    assert read and all("/snapshot/v=4/" in path or "/epoch=5/" in path for path in read)
    log.write(spark.createDataFrame(updates[4], schema), 4)
    assert sorted(map(tuple, log.current(spark).collect())) == want


def test_stream_report_equals_batch_report(spark, small, tmp_path):
    folder = _split_table(spark, small, "readings", str(tmp_path / "tables"))
    for name in ("sites", "contracts", "incidents"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    got = stream_jobs.stream_compliance_report(spark, folder)
    want = jobs._report(spark, small)
    assert_same_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))


def _lines(spark, system_id, *times):
    """A made-up delivery of one file for one system."""
    text = ["measured_on,system_id,ac_power__1", *(f"{t},{system_id},4.0" for t in times)]
    rows = [(f"raw/system_id={system_id}/year=2020/a.csv", i, line) for i, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_every_delivery_to_one_store_is_taken_in(spark, tmp_path):
    places = [str(tmp_path / leaf) for leaf in ("readings", "quarantine", "judged")]
    first = _lines(spark, 1, "2020-01-01 00:00:00", "no time")
    second = _lines(spark, 2, "2020-01-01 00:00:00", "2020-01-02 00:00:00", "never")
    for lines in (first, second, first, second):
        stored = batch.ingest_delivery(spark, lines, *places)
    assert sorted(r.system_id for r in stored.collect()) == [1, 2, 2]
    assert spark.read.parquet(places[1]).count() == 2
    store, work = str(tmp_path / "store"), str(tmp_path / "work")
    batch.refresh_performance(spark, first, store, work)
    assert batch.refresh_performance(spark, second, store, work).count() == 3
    assert [r.system_id for r in batch.delivered_systems(spark, second, work).collect()] == [2]


def test_merge_deletes_systems_without_recomputed_rows(spark, small, tmp_path):
    report = jobs.compliance_report(spark, small).cache()
    path, gone = str(tmp_path / "report"), report.select("system_id").limit(1)
    batch.write_bucketed_report(report, path)
    merged = batch.upsert_report(spark, path, report.limit(0), gone, str(tmp_path / "a"))
    left = report.join(gone, "system_id", "left_anti")
    assert 0 < left.count() < report.count()
    assert multiset(merged) == multiset(left)
    unchanged = batch.upsert_report(spark, path, report.limit(0), gone.limit(0), str(tmp_path / "b"))
    assert multiset(unchanged) == multiset(left)
