"""Raw telemetry parsing on small hand-built deliveries, including malformed lines."""

import datetime as dt
import os

import pytest


def lines_frame(spark, files):
    rows = []
    for path, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((path, i, line))
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


# A made-up delivery for the test, with deliberately broken lines: two files of
# one system with different column orders, depths and channels; b.csv has no
# error-code column and no system_id column.
DELIVERY = {
    "raw/system_id=1/year=2020/month=1/a.csv": "\n".join([
        "measured_on,system_id,ac_power__11,poa_irradiance__12,inverter_error_code__13,AC_POWER__14",
        "2020-01-01 00:00:00,1,100,500,0,999",
        "2020-01-01 00:15:00,1,200,,7,999",
        "2020-01-01T00:30:00,1,NaN,700,,999",
        "2020-01-01 25:00:00,1,1,1,0,1",
        "2020-02-30 01:00:00,1,1,1,0,1",
        "2020-01-01 01:00:00,x1,1,1,0,1",
        "2020-01-01 01:15:00,1,1,1",
        "2020-01-01 01:30:00,1,E13,NA,null,5",
    ]),
    "raw/system_id=1/year=2020/b.csv": "\n".join([
        "poa_irradiance__21,ac_power__22,measured_on",
        "600,60.0,2020-01-31 23:45:00",
    ]),
}


def test_csv_tree_ingest_stores_readings_and_rejects(spark, tmp_path):
    from sunledger import jobs

    raw = tmp_path / "raw"
    for rel, text in DELIVERY.items():
        target = raw / rel
        os.makedirs(target.parent, exist_ok=True)
        target.write_text(text + "\n")
    out = str(tmp_path / "out")
    stored = jobs.ingest_csv_tree(spark, str(raw), out)
    assert stored.count() == 5
    assert stored.select("system_id").distinct().collect()[0][0] == 1
    rejects = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(r.reason for r in rejects.collect()) == ["bad_system_id", "bad_timestamp", "bad_timestamp",
                                                          "field_count"]
