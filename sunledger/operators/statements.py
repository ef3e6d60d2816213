"""Monthly statements for customers: each month's verdict, outages, tickets and credit in one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunledger.operators.compliance import MONTH_KEY

_TIME = T.TimestampNTZType()
OUTAGE = T.StructType().add("episode_start", _TIME).add("episode_end", _TIME)
TICKET = T.StructType().add("ticket_id", "string").add("category", "string").add("created_at", _TIME).add("resolved_at", _TIME)


def _by_month(rows: DataFrame, time: str, name: str, record: T.StructType, order: list[str]) -> DataFrame:
    """One list of records per system and month of ``time``, in the given order."""
    sort_key = F.struct(*order).alias("order")
    listed = F.array_sort(F.collect_list(F.struct(sort_key, F.struct(*record.names).alias("record"))))
    return rows.groupBy("system_id", F.year(time).alias("year"), F.month(time).alias("month")).agg(listed["record"].alias(name))


def monthly_statements(report: DataFrame, outages: DataFrame, incidents: DataFrame, credits: DataFrame, credit_terms: DataFrame) -> DataFrame:
    """One statement for each row of the report.

    An outage stands in the month in which it began, a ticket in that of its
    creation, once however often its row is repeated.  The credit is 0 for a
    month without any, and null for a system without credit terms.
    """
    tickets = incidents.select("system_id", *TICKET.names).distinct()
    owed = credits.select(*MONTH_KEY, "credit_amount", F.lit(True).alias("estimated"))
    terms = credit_terms.select("system_id", F.lit(True).alias("has_terms"))

    def listed(name: str, record: T.StructType) -> F.Column:
        return F.coalesce(name, F.array().cast(T.ArrayType(record))).alias(name)

    return (
        report.join(_by_month(outages, "episode_start", "outages", OUTAGE, ["episode_start"]), MONTH_KEY, "left")
        .join(_by_month(tickets, "created_at", "tickets", TICKET, ["created_at", "ticket_id"]), MONTH_KEY, "left")
        .join(owed, MONTH_KEY, "left")
        .join(terms, "system_id", "left")
        .select(
            *MONTH_KEY,
            "system_name",
            "uptime_pct",
            "energy_actual_kwh",
            "overall_status",
            "fleet_risk_score",
            listed("outages", OUTAGE),
            listed("tickets", TICKET),
            F.when(F.col("estimated"), F.col("credit_amount")).when(F.col("has_terms"), 0.0).alias("credit_amount"),
        )
    )
