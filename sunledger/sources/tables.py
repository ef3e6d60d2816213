"""Base tables: declared schemas and Parquet readers.

A folder holds one Parquet file (or dataset folder) per table, named after the
table.  Readers select the declared columns in their declared order so that the
scan reads only what a query needs once Catalyst prunes the projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SITES = T.StructType(
    [
        T.StructField("system_id", T.LongType()),
        T.StructField("system_public_name", T.StringType()),
        T.StructField("site_location", T.StringType()),
        T.StructField("dc_capacity_kw", T.DoubleType()),
        T.StructField("first_timestamp", T.TimestampNTZType()),
        T.StructField("last_timestamp", T.TimestampNTZType()),
        T.StructField("years", T.DoubleType()),
        T.StructField("qa_status", T.StringType()),
    ]
)

CONTRACTS = T.StructType(
    [
        T.StructField("contract_id", T.StringType()),
        T.StructField("system_id", T.LongType()),
        T.StructField("effective_date", T.TimestampNTZType()),
        T.StructField("expiry_date", T.TimestampNTZType()),
        T.StructField("uptime_sla_pct", T.DoubleType()),
        T.StructField("min_monthly_kwh", T.DoubleType()),
        T.StructField("response_time_hrs", T.LongType()),
        T.StructField("resolution_time_hrs", T.LongType()),
    ]
)

INCIDENTS = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("system_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("responded_at", T.TimestampNTZType()),
        T.StructField("resolved_at", T.TimestampNTZType()),
        T.StructField("severity", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# Normalised readings; stored tables may carry further channels after these.
PERFORMANCE = T.StructType(
    [
        T.StructField("system_id", T.LongType()),
        T.StructField("measured_on", T.TimestampNTZType()),
        T.StructField("ac_power", T.DoubleType()),
        T.StructField("poa_irradiance", T.DoubleType()),
        T.StructField("inverter_error_code", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

TELEMETRY_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CREDIT_TERMS = T.StructType(
    [
        T.StructField("system_id", T.LongType()),
        T.StructField("monthly_fee", T.DoubleType()),
        T.StructField("uptime_breach_pct", T.DoubleType()),
        T.StructField("energy_breach_pct", T.DoubleType()),
        T.StructField("ticket_breach_pct", T.DoubleType()),
    ]
)

SCHEMAS = {
    "sites": SITES,
    "contracts": CONTRACTS,
    "incidents": INCIDENTS,
    "performance": PERFORMANCE,
    "telemetry_lines": TELEMETRY_LINES,
    "credit_terms": CREDIT_TERMS,
}


def table_path(folder: str, name: str) -> str:
    """Path of a table inside a folder: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, select and cast its columns in order.

    Columns of the schema missing from the files are an error, so a wrong path
    or a renamed column fails loudly instead of producing nulls.
    """
    df = spark.read.parquet(path)
    if schema is None:
        return df
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"table at {path} lacks columns {missing}")
    return df.select(
        *[df[present[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, "sites"), SITES)


def read_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, "contracts"), CONTRACTS)


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, "incidents"), INCIDENTS)


def read_credit_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, "credit_terms"), CREDIT_TERMS)


def read_readings(spark: SparkSession, folder: str, extra_channels: bool = False) -> DataFrame:
    """Stored readings.  With extra_channels, columns beyond the normalised six are kept."""
    path = table_path(folder, "readings")
    if extra_channels:
        df = spark.read.parquet(path)
        base = read_parquet_table(spark, path, PERFORMANCE).columns
        return df.select(*base, *[c for c in df.columns if c not in base])
    return read_parquet_table(spark, path, PERFORMANCE)


def read_telemetry_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, "telemetry_lines"), TELEMETRY_LINES)


def read_sites_csv(spark: SparkSession, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """The site registry from a CSV export with a header, keeping its eight named columns.

    Columns are matched by name (ignoring case), so extra or reordered columns
    in the export do not matter; values are cast to the registry schema and
    timestamps parsed as zone-free local times.  Quoted values may hold quotes,
    written twice, and line ends.  Reading fails on a system_id that is not an
    integer, as its system would silently drop out of every report.
    """
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in SITES.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"registry at {path} lacks columns {missing}")
    out = []
    for f in SITES.fields:
        col = raw[present[f.name.lower()]]
        if isinstance(f.dataType, T.TimestampNTZType):
            out.append(F.to_timestamp_ntz(col, F.lit(timestamp_format)).alias(f.name))
        elif f.name == "system_id":
            wrong = F.raise_error(F.concat(F.lit("system_id in the registry is not an integer: "), col))
            out.append(F.when(col.isNull() | col.try_cast("long").isNotNull(), col.try_cast("long")).otherwise(wrong).alias(f.name))
        else:
            out.append(col.try_cast(f.dataType).alias(f.name))
    return raw.select(*out)
