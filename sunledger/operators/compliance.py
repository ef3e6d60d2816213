"""Monthly performance, contract statuses, ticket metrics and the compliance report.

Plan shape of the report: one pruned scan of readings, a partial aggregate per
(system, month) in every map task, one shuffle of the small partial results,
then dimension joins that Spark broadcasts when the registry and contracts are
small and sort-merge joins with adaptive skew handling when they are not.
Aggregation always happens before joining, so the joins see one row per
system-month instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.functions.rules import DEFAULT_POLICY, Policy

MONTH_KEY = ["system_id", "year", "month"]


def monthly_performance(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Energy, mean irradiance, reading counts and uptime per system and calendar month.

    Energy sums power / readings_per_hour over non-null power and is null when
    every reading lacks power; negative power and repeated rows count.  Uptime is
    the share of rows whose status is exactly 'online'; gaps in time do not
    lower it.
    """
    online = F.col("status") == F.lit("online")
    return (
        readings.select(
            "system_id",
            F.year("measured_on").alias("year"),
            F.month("measured_on").alias("month"),
            "ac_power",
            "poa_irradiance",
            "status",
        )
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum(rules.energy_kwh(F.col("ac_power"), policy)).alias("total_ac_energy_kwh"),
            F.avg("poa_irradiance").alias("avg_irradiance"),
            F.count(F.lit(1)).alias("total_intervals"),
            F.count_if(F.coalesce(online, F.lit(False))).alias("online_intervals"),
        )
        .withColumn("uptime_pct", F.col("online_intervals") / F.col("total_intervals"))
    )


def monthly_sums(readings: DataFrame) -> DataFrame:
    """What monthly performance is made of: sums and counts per system and calendar month, which can be stored and added up."""
    online = F.coalesce(F.col("status") == F.lit("online"), F.lit(False))
    month = [F.year("measured_on").alias("year"), F.month("measured_on").alias("month")]
    return readings.select("system_id", *month, "ac_power", "poa_irradiance", online.alias("online")).groupBy(*MONTH_KEY).agg(
        F.sum("ac_power").alias("power_sum"),
        F.sum("poa_irradiance").alias("irradiance_sum"),
        F.count("poa_irradiance").alias("irradiance_count"),
        F.count(F.lit(1)).alias("total_intervals"),
        F.count_if("online").alias("online_intervals"),
    )


def figures_of_sums(sums: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly performance from stored sums, one row per system and month."""
    return sums.select(
        *MONTH_KEY,
        rules.energy_kwh(F.col("power_sum"), policy).alias("total_ac_energy_kwh"),
        F.try_divide("irradiance_sum", "irradiance_count").alias("avg_irradiance"),
        "total_intervals",
        "online_intervals",
        (F.col("online_intervals") / F.col("total_intervals")).alias("uptime_pct"),
    )


def classify_months(monthly: DataFrame, contracts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly figures joined to contract terms, with the three statuses.

    Contracts join on system_id alone: their dates are ignored and months of
    systems without a contract drop out.  The contract terms stay on the rows so
    the report does not join contracts a second time.
    """
    terms = contracts.select(
        "system_id", "uptime_sla_pct", "min_monthly_kwh", "response_time_hrs", "resolution_time_hrs"
    )
    joined = monthly.join(terms, "system_id", "inner")
    uptime_status = rules.uptime_band(F.col("uptime_pct"), F.col("uptime_sla_pct"), policy)
    energy_status = rules.energy_band(F.col("total_ac_energy_kwh"), F.col("min_monthly_kwh"), policy)
    return (
        joined.withColumn("uptime_status", uptime_status)
        .withColumn("energy_status", energy_status)
        .withColumn("overall_status", rules.worse_status(F.col("uptime_status"), F.col("energy_status")))
        .withColumnRenamed("total_ac_energy_kwh", "energy_actual_kwh")
        .withColumnRenamed("min_monthly_kwh", "energy_expected_kwh")
    )


SUMMARY_COLUMNS = [
    "system_id",
    "year",
    "month",
    "uptime_pct",
    "uptime_status",
    "energy_actual_kwh",
    "energy_expected_kwh",
    "energy_status",
    "overall_status",
]


def compliance_summary(readings: DataFrame, contracts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Uptime, energy and overall status of every contracted system-month."""
    return classify_months(monthly_performance(readings, policy), contracts, policy).select(*SUMMARY_COLUMNS)


def ticket_breach_flags(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every ticket of a contracted system with its response and resolution breach flags.

    Both clocks start at creation.  A breach means strictly longer than the
    contract's hours, to the microsecond; a missing end time is no breach.
    """
    terms = contracts.select("system_id", "response_time_hrs", "resolution_time_hrs")
    return (
        incidents.join(terms, "system_id", "inner")
        .select(
            "ticket_id",
            "system_id",
            "created_at",
            rules.exceeds_hours(F.col("created_at"), F.col("responded_at"), F.col("response_time_hrs")).alias(
                "response_breach"
            ),
            rules.exceeds_hours(F.col("created_at"), F.col("resolved_at"), F.col("resolution_time_hrs")).alias(
                "resolution_breach"
            ),
            rules.hours_between(F.col("created_at"), F.col("responded_at")).alias("response_hrs"),
            rules.hours_between(F.col("created_at"), F.col("resolved_at")).alias("resolution_hrs"),
        )
    )


def ticket_metrics(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Ticket counts and breach rates per contracted system and creation month.

    Rows with a missing end time stay in the denominator of the rates.
    Severity plays no part.
    """
    terms = contracts.select("system_id", "response_time_hrs", "resolution_time_hrs")
    rows = (
        incidents.select("system_id", "created_at", "responded_at", "resolved_at", "status")
        .join(terms, "system_id", "inner")
        .select(
            "system_id",
            F.year("created_at").alias("year"),
            F.month("created_at").alias("month"),
            (F.col("status") == F.lit("open")).alias("is_open"),
            rules.exceeds_hours(F.col("created_at"), F.col("responded_at"), F.col("response_time_hrs"))
            .cast("double")
            .alias("response_breach"),
            rules.exceeds_hours(F.col("created_at"), F.col("resolved_at"), F.col("resolution_time_hrs"))
            .cast("double")
            .alias("resolution_breach"),
        )
    )
    return rows.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_if(F.coalesce(F.col("is_open"), F.lit(False))).alias("open_incidents"),
        F.avg("response_breach").alias("response_breach_rate"),
        F.avg("resolution_breach").alias("resolution_breach_rate"),
    )


REPORT_COLUMNS = [
    "system_id",
    "year",
    "month",
    "system_name",
    "site_location",
    "dc_capacity_kw",
    "uptime_pct",
    "uptime_status",
    "energy_actual_kwh",
    "energy_expected_kwh",
    "energy_status",
    "overall_status",
    "uptime_sla_pct",
    "response_time_hrs",
    "resolution_time_hrs",
    "total_incidents",
    "open_incidents",
    "response_breach_rate",
    "resolution_breach_rate",
    "fleet_risk_score",
]


def compliance_report(
    readings: DataFrame,
    sites: DataFrame,
    contracts: DataFrame,
    incidents: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The monthly SLA compliance report, one row per registered, contracted system-month.

    Telemetry drives the report: months without readings have no row, so their
    tickets are dropped.  Months without tickets get zero ticket metrics.  The
    result is unordered; ``order_report`` or the report sink order it.
    """
    return report_from_monthly(monthly_performance(readings, policy), sites, contracts, incidents, policy)


def report_from_monthly(
    monthly: DataFrame,
    sites: DataFrame,
    contracts: DataFrame,
    incidents: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The compliance report from monthly figures already rolled up (by a batch or a stream)."""
    months = classify_months(monthly, contracts, policy)
    return scored_report(months.join(ticket_metrics(incidents, contracts), MONTH_KEY, "left"), sites, policy)


def scored_report(months: DataFrame, sites: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The compliance report from classified months that carry their ticket metrics, null for none."""
    registry = sites.select(
        "system_id", F.col("system_public_name").alias("system_name"), "site_location", "dc_capacity_kw"
    )
    filled = months.join(registry, "system_id", "inner").select(
        *[c for c in REPORT_COLUMNS if c not in (
            "total_incidents", "open_incidents", "response_breach_rate", "resolution_breach_rate",
            "fleet_risk_score")],
        F.coalesce("total_incidents", F.lit(0).cast("long")).alias("total_incidents"),
        F.coalesce("open_incidents", F.lit(0).cast("long")).alias("open_incidents"),
        F.coalesce("response_breach_rate", F.lit(0.0)).alias("response_breach_rate"),
        F.coalesce("resolution_breach_rate", F.lit(0.0)).alias("resolution_breach_rate"),
    )
    scored = filled.withColumn(
        "fleet_risk_score",
        rules.health_score(
            F.col("uptime_status"),
            F.col("energy_status"),
            F.col("response_breach_rate"),
            F.col("resolution_breach_rate"),
            policy,
        ),
    )
    return scored.select(*REPORT_COLUMNS)


def order_report(report: DataFrame) -> DataFrame:
    """The report in its published order: system, year, month."""
    return report.orderBy(*MONTH_KEY)
