"""Publishing the dashboard's data sets from a stored report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators import fleet, incidents, site


def publish(report: DataFrame, tickets: DataFrame, root: str) -> DataFrame:
    """Write each data set as a table of its own under root, replacing earlier ones.

    Returns, for each, its number of rows and the sum of its main figure, to
    be checked against what the dashboard loads.  The board's hours are summed
    before rounding.
    """
    spark = report.sparkSession
    views = {
        "latest_snapshot": (fleet.latest_snapshot(report), "fleet_risk_score"),
        "compliance_trends": (fleet.compliance_trends(report), "compliance_rate"),
        "site_series": (site.all_site_series(report), "energy_actual_kwh"),
        "incident_board": (incidents.incident_board(tickets), None),
        "risk_heatmap": (fleet.risk_heatmap(report), "avg_score"),
    }
    totals = []
    for name, (view, figure) in views.items():
        path = root.rstrip("/") + "/" + name
        view.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(view.schema).parquet(path) if figure else incidents.incident_durations(tickets)
        total = F.sum(F.col(figure or "response_hrs").cast("double"))
        totals.append(rows.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"), total.alias("control_total")))
    return reduce(DataFrame.unionByName, totals)
