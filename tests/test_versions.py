"""Versions of stored readings and of the report: readers see one of them whole, and refreshes read little."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from sunledger import jobs
from sunledger.operators import compliance, reference_sql
from sunledger.plans import history, storage, versions
from sunledger.plans.workspace import create_file
from sunledger.sources import tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _readings(spark, rows, extra=""):
    """Made-up readings at one time; every row holds a system, its power and further channels."""
    schema = f"system_id long, ac_power double{extra}"
    base = spark.createDataFrame(rows, schema)
    return base.select("system_id", F.lit("2020-01-02 03:00:00").cast("timestamp_ntz").alias("measured_on"), "ac_power",
                       F.lit(5.0).alias("poa_irradiance"), F.lit(None).cast("double").alias("inverter_error_code"), F.lit("online").alias("status"),
                       *base.columns[2:])


def _spoil(folder):
    """Make every data file under the folder unreadable."""
    for path, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(path, name), "wb") as file:
                    file.write(b"spoilt for the test")
                if os.path.exists(os.path.join(path, f".{name}.crc")):
                    os.truncate(os.path.join(path, f".{name}.crc"), 0)


def _powers(df):
    return sorted((r.system_id, r.ac_power) for r in df.collect())


def test_readers_keep_their_version(spark, tmp_path):
    store = str(tmp_path / "store")
    storage.write_performance(_readings(spark, [(1, 1.0), (1, 1.0), (2, 2.0), (3, None)]), store)
    before = storage.load_performance(spark, store)
    storage.write_performance(_readings(spark, [(2, 20.0), (4, 40.0)]), store)
    assert _powers(before.fillna(0.0)) == [(1, 1.0), (1, 1.0), (2, 2.0), (3, 0.0)]
    assert _powers(storage.load_performance(spark, store).fillna(0.0)) == [(1, 1.0), (1, 1.0), (2, 20.0), (3, 0.0), (4, 40.0)]
    assert _powers(storage.load_performance(spark, store, version=1).fillna(0.0)) == _powers(before.fillna(0.0))
    want = compliance.monthly_performance(storage.load_performance(spark, store))
    assert_same_rows(rows_of(storage.stored_months(spark, store).toPandas()), rows_of(want.toPandas()))
    storage.write_performance(_readings(spark, [(i, 0.0) for i in range(1, 5)]), store)
    assert len(versions.unused_batches(spark, store)) == 2
    with pytest.raises(FileNotFoundError):
        storage.load_performance(spark, store, version=9)
    with pytest.raises(FileNotFoundError):
        storage.load_performance(spark, str(tmp_path / "nothing"))


def test_a_write_that_stops_leaves_no_version(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    storage.write_performance(_readings(spark, [(1, 1.0)]), store, "first")
    with monkeypatch.context() as patched:
        patched.setattr(versions, "monthly_sums", lambda readings: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            storage.write_performance(_readings(spark, [(1, 9.0)]), store, "second")
    assert _powers(storage.load_performance(spark, store)) == [(1, 1.0)]
    for _ in range(2):  # repeated under its name, it's the same version
        storage.write_performance(_readings(spark, [(1, 9.0)]), store, "second")
    assert versions.read_version(spark, store).number == 2
    assert _powers(storage.load_performance(spark, store)) == [(1, 9.0)]
    with pytest.raises(FileExistsError):
        create_file(spark, versions.version_path(store, 2), "{}")
    assert versions.read_version(spark, store).number == 2


def test_columns_are_known_without_opening_data_files(spark, tmp_path):
    store = str(tmp_path / "store")
    storage.write_performance(_readings(spark, [(1, 1.0)]), store)
    storage.write_performance(_readings(spark, [(2, 2.0, 7.5)], ", wind double"), store)
    found = storage.load_performance(spark, store)
    assert sorted((r.system_id, r.wind) for r in found.collect()) == [(1, None), (2, 7.5)]
    with pytest.raises(ValueError, match="wind"):
        storage.write_performance(_readings(spark, [(3, 2.0, "strong")], ", wind string"), store)
    _spoil(store)
    assert storage.load_performance(spark, store).schema == found.schema


def test_a_refresh_reads_delivered_systems_only(spark, small, tmp_path):
    store = str(tmp_path / "store")
    jobs.load_performance(spark, small, output=store)
    refreshed = tables.read_readings(spark, small).join(
        (delivered := jobs.ingest_telemetry(spark, small).drop("source_file")).select("system_id").distinct(), "system_id", "left_anti").unionByName(delivered)
    want = compliance.compliance_report(refreshed, *(read(spark, small) for read in (tables.read_sites, tables.read_contracts, tables.read_incidents)))
    want = rows_of(want.toPandas())
    _spoil(f"{store}/readings")
    assert_same_rows(rows_of(jobs.compliance_refresh(spark, small, store).toPandas()), want)


def test_one_work_folder_serves_all_restatements(spark, small, tmp_path):
    folder, work = tmp_path / "tables", str(tmp_path / "work")
    for name in ("readings", "sites", "contracts", "incidents"):
        os.makedirs(folder, exist_ok=True)
        os.symlink(f"{small}/{name}.parquet", folder / f"{name}.parquet")
    lines = tables.read_telemetry_lines(spark, small)
    for i, delivery in enumerate((lines.where("file_path not like '%4242%'"), lines)):
        delivery.write.mode("overwrite").parquet(f"{folder}/telemetry_lines.parquet")
        reused = jobs.report_restatements(spark, str(folder), work=work)
        assert_same_rows(rows_of(reused.toPandas()), rows_of(jobs.report_restatements(spark, str(folder)).toPandas()))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_published_reports_stay_as_they_were(spark, data_root, tmp_path, name):
    folder, store, published = os.path.join(data_root, name), str(tmp_path / "store"), str(tmp_path / "published")
    jobs.load_performance(spark, folder, output=store)
    jobs.publish_report(spark, folder, store, published, "before")
    jobs.performance_refresh_systems(spark, folder, store)
    for _ in range(2):
        found = jobs.publish_report(spark, folder, store, published, "after")
    con = duckdb.connect()
    for table in ("readings", "sites", "contracts", "incidents", "telemetry_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(reference_sql.statement("_report_history")).df()
    assert list(found.columns) == list(expected.columns)
    assert_same_rows(rows_of(found.toPandas()), rows_of(expected), rel=1e-7)
    assert history.publish_report(jobs.compliance_report(spark, folder), published) == 3
