"""sunledger: SLA compliance analytics for fleets of solar systems, on Spark.

Raw telemetry, a site registry, service contracts and service tickets go in;
monthly uptime and energy figures, contract statuses, ticket breach rates and a
monthly health score per system come out, together with the fleet, site,
incident and audit views built on them.  Every operator is a plain function
from DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans, prunes and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
