"""The command line runs any job over a folder and writes its result."""

import os

from sunledger import jobs
from sunledger.__main__ import available, main


def test_every_folder_job_is_available():
    names = available()
    assert {"compliance_report", "incident_board", "stream_monthly_performance", "namesake_groups"} <= set(names)


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "board")
    assert main(["incident_board", folder, "--out", out, "--param", 'severities=["P1"]']) == 0
    written = spark.read.parquet(out)
    assert written.count() == jobs.incident_board(spark, folder, severities=["P1"]).count()
