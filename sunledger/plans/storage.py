"""Parquet storage of readings and of the report.

Readings are kept in a store of versions, partitioned by system_id (see
``versions``).  A batch replaces all readings of the systems present in it and
leaves every other system's files untouched.  A run stopped part-way publishes
nothing, and a rerun gives the version that it would have given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunledger.functions.rules import DEFAULT_POLICY, Policy
from sunledger.operators.compliance import MONTH_KEY, figures_of_sums
from sunledger.plans import versions


def write_performance(readings: DataFrame, root: str, name: str | None = None) -> None:
    """Store readings under root partitioned by system_id, replacing only the systems present.

    With a name, a batch that the store already holds under it is not written again.
    """
    versions.add_batch(readings, root, name or uuid.uuid4().hex)


def load_performance(spark: SparkSession, root: str, schema: StructType | None = None, version: int | None = None) -> DataFrame:
    """One version of the stored readings as one table, by default the newest.

    Later writes do not change what the returned frame reads.  It has the
    columns of all batches by name, null where a batch lacks one; with a
    schema, only that one's.  Fails when the store holds no readings.
    """
    found = versions.read_version(spark, root, version)
    if found is None:
        if schema is not None:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"there are no stored readings at {root}")
    df = versions.read_readings(spark, root, found)
    return df if schema is None else df.select(*schema.names)


def stored_months(spark: SparkSession, root: str, version: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly performance of the stored readings, from the sums kept beside them."""
    found = versions.read_version(spark, root, version)
    if found is None:
        raise FileNotFoundError(f"there are no stored readings at {root}")
    return figures_of_sums(versions.read_months(spark, root, found), policy)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as Parquet ordered by system, year and month, replacing any earlier one.

    The global sort range-partitions the rows, so part files hold consecutive
    key ranges and each file is internally ordered.  Names are scattered over
    that order; Bloom filters let a lookup by name skip what doesn't hold it.
    """
    by_name = {"parquet.bloom.filter.enabled#system_name": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    report.orderBy(*MONTH_KEY).write.mode("overwrite").options(**by_name).parquet(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back in its published order."""
    return spark.read.parquet(path).orderBy(*MONTH_KEY)


def write_statements(statements: DataFrame, path: str) -> None:
    """Write monthly statements in a folder per month; months written before are replaced, all others stay."""
    (statements.hint("rebalance", "year", "month").sortWithinPartitions("system_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))


def read_statements(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stored statements.  A filter on year and month opens that month's files only."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
