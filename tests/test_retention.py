"""Retired readings leave the store, while the report keeps their months."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from sunledger import jobs
from sunledger.operators import compliance
from sunledger.plans import storage, versions
from sunledger.sources import tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _months(spark, rows):
    return {(r.system_id, r.year, r.month): (r.total_ac_energy_kwh, r.total_intervals) for r in rows.collect()}


def _readings(spark, rows):
    """Made-up readings: system, time and power."""
    return spark.createDataFrame(
        [(s, dt.datetime.fromisoformat(t), p, 1.0, None, "online") for s, t, p in rows],
        "system_id long, measured_on timestamp_ntz, ac_power double, poa_irradiance double, inverter_error_code double, status string")


def test_the_report_stays_while_readings_go(spark, small, tmp_path):
    store = str(tmp_path / "store")
    storage.write_performance(tables.read_readings(spark, small), store)
    want = rows_of(jobs.compliance_report(spark, small).toPandas())
    for keep_from in ("2021-02-03 04:05:06", "2023-06-15 12:00:00", "2023-06-15 12:00:00", "2022-01-01 00:00:00", "2030-01-01 00:00:00"):
        assert_same_rows(rows_of(jobs.readings_retention(spark, small, store, keep_from).toPandas()), want)
        left = storage.load_performance(spark, store)
        kept = tables.read_readings(spark, small).where(F.col("measured_on") >= max(keep_from, "2021-02-03 04:05:06"))
        if keep_from != "2022-01-01 00:00:00":  # earlier than what is retired already
            assert left.count() == kept.count()
    assert left.count() == 0
    assert versions.version_numbers(spark, store) == [1, 2, 3, 4]
    assert len(versions.unused_batches(spark, store)) == 3


def test_a_stop_before_the_new_version_changes_nothing(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    storage.write_performance(_readings(spark, [(1, "2020-01-01", 4.0), (1, "2020-01-31", 8.0), (2, "2020-02-01", None)]), store)
    before = _months(spark, storage.stored_months(spark, store))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versions, "create_file", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.retire(spark, store, "2020-01-15")
    assert storage.load_performance(spark, store).count() == 3
    versions.retire(spark, store, "2020-01-15")
    assert storage.load_performance(spark, store).count() == 2
    assert _months(spark, storage.stored_months(spark, store)) == before == {(1, 2020, 1): (3.0, 2), (2, 2020, 2): (None, 1)}


def test_deliveries_after_retirement(spark, tmp_path):
    store = str(tmp_path / "store")
    storage.write_performance(_readings(spark, [(s, t, 4.0) for s in (1, 2, 3) for t in ("2020-01-01", "2020-03-01")]), store)
    versions.retire(spark, store, "2020-02-01")
    # System 1 sends new readings only; system 2 sends its whole record again.
    storage.write_performance(_readings(spark, [(1, "2020-03-01", 8.0), (2, "2020-01-01", 8.0), (2, "2020-03-01", 8.0)]), store)
    assert {k: v[0] for k, v in _months(spark, storage.stored_months(spark, store)).items()} == {
        (1, 2020, 1): 1.0, (1, 2020, 3): 2.0, (2, 2020, 1): 2.0, (2, 2020, 3): 2.0, (3, 2020, 1): 1.0, (3, 2020, 3): 1.0}
    with pytest.raises(FileNotFoundError):
        versions.retire(spark, str(tmp_path / "none"), "2020-02-01")
    assert compliance.monthly_performance(storage.load_performance(spark, store)).count() == 4
