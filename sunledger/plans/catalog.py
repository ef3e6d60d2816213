"""Named relations: the base tables and derived views as temporary views for SQL users.

After ``register_views`` a session can query ``systems``, ``contracts``,
``incidents``, ``performance``, ``monthly_performance``,
``compliance_summary`` and ``compliance_report`` by name with ``spark.sql``.
Views are lazy: each query plans from the Parquet sources, so filters and
column pruning still reach the scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sunledger.operators import compliance
from sunledger.sources import tables


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Create or replace the temporary views over a table folder; returns their names."""
    sites = tables.read_sites(spark, folder)
    contracts = tables.read_contracts(spark, folder)
    incidents = tables.read_incidents(spark, folder)
    readings = tables.read_readings(spark, folder)
    views = {
        "systems": sites,
        "contracts": contracts,
        "incidents": incidents,
        "performance": readings,
        "monthly_performance": compliance.monthly_performance(readings),
        "compliance_summary": compliance.compliance_summary(readings, contracts),
        "compliance_report": compliance.compliance_report(readings, sites, contracts, incidents),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
