"""Batch jobs over stored tables: ingest a delivery, refresh performance, rebuild and merge the report.

Every step writes its output with overwrite semantics from deterministic
inputs, so a run stopped at any point and started again converges to the same
stored performance, quarantine and report.  Steps that completed are marked
by Spark's commit marker and are not redone on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sunledger.operators import ingest
from sunledger.operators.compliance import MONTH_KEY, REPORT_COLUMNS, report_from_monthly
from sunledger.plans import storage
from sunledger.plans.workspace import is_committed, mark_committed
from sunledger.sources.tables import PERFORMANCE

READINGS = StructType([*PERFORMANCE.fields, StructField("source_file", StringType())])


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to path finished (Spark's or our own commit marker exists)."""
    return is_committed(spark, path)


def delivery_name(lines: DataFrame) -> str:
    """A name that stands for the delivery's content, equal for equal lines in any order."""
    digest = F.xxhash64("file_path", "line_no", "line").cast("decimal(38,0)")
    n_lines, total = lines.agg(F.count("*"), F.sum(digest)).first()
    return f"{n_lines}-{int(total or 0) % (1 << 64):016x}"


def stage_delivery(spark: SparkSession, lines: DataFrame, staging: str, quarantine: str) -> DataFrame:
    """Parse a delivery once into a staging folder and write its rejects to the quarantine.

    Both folders belong to this delivery alone (see ``delivery_name``).
    Skipped when a previous run already committed both, so a restarted job
    does not parse again.  Returns the staged, judged lines.
    """
    judged = ingest.judge_delivery(lines)
    if not (committed(spark, staging) and committed(spark, quarantine)):
        judged.write.mode("overwrite").parquet(staging)
        ingest.rejects_of(spark.read.schema(judged.schema).parquet(staging)).write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(judged.schema).parquet(staging)


def ingest_delivery(
    spark: SparkSession, lines: DataFrame, readings_root: str, quarantine: str, staging: str, name: str | None = None
) -> DataFrame:
    """Parse a raw delivery, store its readings by system and its rejects in the quarantine.

    Only the readings of systems present in the delivery are replaced.  The
    quarantine keeps the rejects of every delivery, partitioned by ``delivery``.
    Further channels are stored with their types in the variant column ``channels``.
    With a name for the delivery its text is read once; without one, once more
    to name it by its content.  Returns the stored readings in the typed columns.
    """
    name = name or delivery_name(lines)
    judged = stage_delivery(spark, lines, _sub(staging, name), _sub(quarantine, f"delivery={name}"))
    storage.write_performance(ingest.readings_of(judged, with_channels=True), readings_root, name)
    return storage.load_performance(spark, readings_root, READINGS)


def refresh_performance(spark: SparkSession, lines: DataFrame, store: str, work: str, name: str | None = None) -> DataFrame:
    """Replace the stored readings of every system present in a delivery.

    The delivery is parsed once into a staging folder, then its valid rows
    become the store's next version.  Other systems' files are never
    rewritten.  ``work`` keeps what was staged of each delivery, so one folder
    serves any number of them.  ``name`` is as in ``ingest_delivery``.
    """
    name = name or delivery_name(lines)
    work = _sub(work, name)
    judged = stage_delivery(spark, lines, _sub(work, "judged"), _sub(work, "quarantine"))
    storage.write_performance(ingest.readings_of(judged).select(*PERFORMANCE.names), store, name)
    return storage.load_performance(spark, store, PERFORMANCE)


def delivered_systems(spark: SparkSession, lines: DataFrame, work: str, name: str | None = None) -> DataFrame:
    """Systems with at least one valid reading in a delivery that a refresh has staged in ``work``."""
    judged = spark.read.parquet(_sub(_sub(work, name or delivery_name(lines)), "judged"))
    return ingest.readings_of(judged).select("system_id").distinct()


def _sub(root: str, leaf: str) -> str:
    return root.rstrip("/") + "/" + leaf


def refresh_report(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    work: str,
    sites: DataFrame,
    contracts: DataFrame,
    incidents: DataFrame,
    report_path: str,
    name: str | None = None,
) -> DataFrame:
    """The whole batch: ingest, refresh stored performance, rebuild and write the report.

    The report comes from the monthly sums stored with each batch, so of all
    readings only the delivered ones are read.
    """
    refresh_performance(spark, lines, store, work, name)
    months = storage.stored_months(spark, store)
    storage.write_report(report_from_monthly(months, sites, contracts, incidents), report_path)
    return storage.read_report(spark, report_path)


REPORT_BUCKETS = 64


def report_bucket(system_id) -> F.Column:
    """Storage bucket of a system's report rows; a merge rewrites only touched buckets."""
    return F.pmod(F.xxhash64(system_id), F.lit(REPORT_BUCKETS)).cast("int")


def write_bucketed_report(report: DataFrame, path: str) -> None:
    """Store a report in system buckets, each bucket's rows ordered by system, year and month."""
    _write_buckets(report.withColumn("bucket", report_bucket(F.col("system_id"))), path)
    mark_committed(report.sparkSession, path)


def _write_buckets(rows: DataFrame, path: str) -> None:
    (
        rows.hint("rebalance", "bucket")
        .sortWithinPartitions(*MONTH_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_bucketed_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report without the rows that only hold a bucket's place."""
    return spark.read.parquet(path).filter("system_id is not null").select(*REPORT_COLUMNS)


def upsert_report(
    spark: SparkSession, report_path: str, recomputed: DataFrame, touched: DataFrame, staging: str
) -> DataFrame:
    """Merge recomputed rows of touched systems into a stored, bucketed report.

    In every bucket that holds a touched system, rows of untouched systems are
    kept and the touched systems' rows are replaced by the recomputed ones,
    which updates changed keys, inserts new keys and deletes keys that no
    longer occur.  The merged buckets are staged first, then swapped in with
    dynamic partition overwrite; buckets without touched systems are not
    rewritten.  Each rewritten bucket gets a row without system_id, so that
    one left without report rows replaces its old content too.  Repeating the
    merge yields the same table.
    """
    touched_ids = touched.select("system_id").distinct()
    touched_buckets = touched_ids.select(report_bucket(F.col("system_id")).alias("bucket")).distinct()
    current = spark.read.parquet(report_path)
    in_touched_buckets = current.filter("system_id is not null").join(touched_buckets, "bucket", "left_semi")
    kept = in_touched_buckets.join(touched_ids, "system_id", "left_anti").select(*REPORT_COLUMNS)
    fresh = recomputed.join(touched_ids, "system_id", "left_semi").select(*REPORT_COLUMNS)
    merged = kept.unionByName(fresh).withColumn("bucket", report_bucket(F.col("system_id")))
    merged = merged.unionByName(touched_buckets, allowMissingColumns=True)
    _write_buckets(merged, staging)
    _write_buckets(spark.read.schema(merged.schema).parquet(staging), report_path)
    return read_bucketed_report(spark, report_path)
