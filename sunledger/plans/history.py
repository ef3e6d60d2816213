"""Published versions of the compliance report, so that a disputed month can be shown as it once stood.

Each publication writes the whole report to a folder of its own and then names
it in a small version file.  A publication that stops before that leaves no
version, and none changes an earlier one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from sunledger.operators.compliance import REPORT_COLUMNS
from sunledger.plans.versions import version_numbers, version_path
from sunledger.plans.workspace import create_file


def _published(spark: SparkSession, root: str) -> list[tuple[int, dict]]:
    numbers = version_numbers(spark, root)
    if not numbers:
        return []
    files = spark.read.text([version_path(root, n) for n in numbers], wholetext=True)
    found = {r.file_name: r.value for r in files.select("value", "_metadata.file_name").collect()}  # a short row a version
    return [(n, json.loads(found[version_path("", n).rpartition("/")[2]])) for n in numbers]


def publish_report(report: DataFrame, root: str, name: str | None = None) -> int:
    """Publish the report as the next version and return its number.

    name says what the report stands for, such as a delivery.  If the newest
    version has that name, it is this publication, repeated: nothing is written.
    """
    spark, root = report.sparkSession, root.rstrip("/")
    before = _published(spark, root)
    if name is not None and before and before[-1][1]["name"] == name:
        return before[-1][0]
    folder = uuid.uuid4().hex
    report.select(*REPORT_COLUMNS).write.parquet(f"{root}/reports/report={folder}")
    number = before[-1][0] + 1 if before else 1
    create_file(spark, version_path(root, number), json.dumps({"name": name, "report": folder, "schema": report.select(*REPORT_COLUMNS).schema.jsonValue()}))
    return number


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All rows of all published versions, with their number in ``version``."""
    root = root.rstrip("/")
    published = _published(spark, root)
    if not published:
        raise FileNotFoundError(f"no report has been published at {root}")
    schema = type(spark.range(0).schema).fromJson(published[-1][1]["schema"]).add("report", "string")
    rows = spark.read.schema(schema).option("basePath", f"{root}/reports").parquet(*(f"{root}/reports/report={v['report']}" for _, v in published))
    numbers = spark.createDataFrame([(n, v["report"]) for n, v in published], "version int, report string")
    return rows.join(F.broadcast(numbers), "report").select("version", *REPORT_COLUMNS)
