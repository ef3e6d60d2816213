"""What hangs on the monthly verdicts: credits owed, doubtful energy figures, and verdicts that change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.functions.rules import BREACH, DEFAULT_POLICY, Policy
from sunledger.operators.compliance import MONTH_KEY, classify_months, ticket_breach_flags


def sla_credit_estimate(report: DataFrame, contracts: DataFrame, incidents: DataFrame, credit_terms: DataFrame) -> DataFrame:
    """Credit owed for each month that missed its contract, under the contract's credit schedule.

    A month earns a percentage of the monthly fee for an uptime breach, for
    an energy breach, and for every limit that a ticket created in it missed.
    Repeated ticket rows count once; a missing percentage earns nothing.
    """
    missed = F.col("response_breach").cast("long") + F.col("resolution_breach").cast("long")
    breaches = (
        ticket_breach_flags(incidents.distinct(), contracts)
        .groupBy("system_id", F.year("created_at").alias("year"), F.month("created_at").alias("month"))
        .agg(F.sum(missed).alias("ticket_breaches"))
    )
    months = (
        report.select(*MONTH_KEY, "uptime_status", "energy_status")
        .join(credit_terms, "system_id")
        .join(breaches, MONTH_KEY, "left")
        .withColumn("ticket_breaches", F.coalesce("ticket_breaches", F.lit(0).cast("long")))
        .where((F.col("uptime_status") == BREACH) | (F.col("energy_status") == BREACH) | (F.col("ticket_breaches") > 0))
    )

    def share(name: str, times: Column) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0)) * times

    credit = (
        share("uptime_breach_pct", (F.col("uptime_status") == BREACH).cast("int"))
        + share("energy_breach_pct", (F.col("energy_status") == BREACH).cast("int"))
        + share("ticket_breach_pct", F.col("ticket_breaches"))
    )
    return months.withColumn("credit_pct", credit).select(
        *MONTH_KEY,
        "uptime_status",
        "energy_status",
        "ticket_breaches",
        "credit_pct",
        (F.col("monthly_fee") * F.col("credit_pct") / 100).alias("credit_amount"),
    )


def months_by_interval(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly energy by each system's real logging interval, with what explains it, in one pass over readings.

    The interval is the month's most frequent gap between neighbouring times,
    the shorter of equally frequent ones.  Readings of one time count as one
    point with their mean power and irradiance.  ``lit_*`` sum the online
    points in daylight, ``dark_*`` the offline ones.
    """
    online = F.coalesce(F.col("status") == F.lit("online"), F.lit(False))
    points = readings.groupBy("system_id", "measured_on").agg(
        F.avg("ac_power").alias("power"),
        F.avg("poa_irradiance").alias("irradiance"),
        F.sum(rules.energy_kwh(F.col("ac_power"), policy)).alias("energy"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(online).alias("online"),
    ).withColumns({"year": F.year("measured_on"), "month": F.month("measured_on")})
    before = F.lag("measured_on").over(Window.partitionBy(*MONTH_KEY).orderBy("measured_on"))
    lit = (F.col("online") == F.col("rows")) & F.col("power").isNotNull() & (F.col("irradiance") > 0)
    dark = (F.col("online") < F.col("rows")) & (F.col("irradiance") > 0)
    summed = {
        "power": F.col("power"),
        "energy": F.col("energy"),
        "rows": F.col("rows"),
        "online": F.col("online"),
        "days": F.when(F.to_date("before") == F.to_date("measured_on"), 0).otherwise(1),
        "lit_power": F.when(lit, F.col("power")),
        "lit_irradiance": F.when(lit, F.col("irradiance")),
        "dark_power": F.when(dark, F.coalesce("power", F.lit(0.0))),
        "dark_irradiance": F.when(dark, F.col("irradiance")),
    }
    gaps = (
        points.withColumn("before", before)
        .withColumn("gap", rules.micros_between(F.col("before"), F.col("measured_on")))
        .groupBy(*MONTH_KEY, "gap")
        .agg(F.count(F.lit(1)).alias("times"), *(F.sum(value).alias(name) for name, value in summed.items()))
    )
    commonest = F.min(F.when(F.col("gap").isNotNull(), F.struct(-F.col("times"), "gap")))["gap"]
    monthly = gaps.groupBy(*MONTH_KEY).agg(
        (commonest / F.lit(60_000_000.0)).alias("interval_minutes"),
        F.sum("energy").alias("total_ac_energy_kwh"),
        (F.sum("online") / F.sum("rows")).alias("uptime_pct"),
        *(F.sum(name).alias(name) for name in summed if name not in ("energy", "rows", "online")),
    )
    return monthly.withColumn("corrected_kwh", F.col("power") * F.col("interval_minutes") / 60)


def _corrected_status(policy: Policy) -> Column:
    status = rules.energy_band(F.col("corrected_kwh"), F.col("energy_expected_kwh"), policy)
    return F.when(F.col("interval_minutes").isNotNull(), status)


def interval_corrected_energy(readings: DataFrame, contracts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly energy by each system's real logging interval, beside the figure that assumes a fixed one."""
    return classify_months(months_by_interval(readings, policy), contracts, policy).select(
        *MONTH_KEY,
        "interval_minutes",
        "energy_actual_kwh",
        "corrected_kwh",
        "energy_status",
        _corrected_status(policy).alias("corrected_status"),
    )


def energy_breach_causes(readings: DataFrame, contracts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The main cause of each month whose corrected energy missed the contract's minimum.

    What a point should have given is its irradiance times the system's normal
    yield, as for outages.  The lack at offline points is put down to outages,
    that at online points to underperformance, and days without readings would
    have given as much as the month's other days.  If all this doesn't make up
    for the shortfall, there was too little sun.
    """
    of_system = Window.partitionBy("system_id")
    months = months_by_interval(readings, policy).withColumn(
        "yield", F.try_divide(F.sum("lit_power").over(of_system), F.sum("lit_irradiance").over(of_system)))
    first = rules.month_start(F.col("year"), F.col("month"))

    def lack(points: str) -> Column:
        lost = F.col("yield") * F.col(f"{points}_irradiance") - F.col(f"{points}_power")
        return lost * F.col("interval_minutes") / 60

    def counted(kwh: Column) -> Column:
        return F.round(F.greatest(F.coalesce(kwh, F.lit(0.0)), F.lit(0.0)), 3)

    outage, underperformance, missing = (F.col(c) for c in ("outage_kwh", "underperformance_kwh", "missing_kwh"))
    largest = F.greatest(outage, underperformance, missing)
    cause = (
        F.when(outage + underperformance + missing < F.col("shortfall_kwh"), "low_irradiance")
        .when(outage == largest, "outage")
        .when(underperformance == largest, "underperformance")
        .otherwise("missing_data")
    )
    return (
        classify_months(months, contracts, policy)
        .where(_corrected_status(policy) == BREACH)
        .select(
            *MONTH_KEY,
            (F.col("energy_expected_kwh") - F.col("corrected_kwh")).alias("shortfall_kwh"),
            counted(lack("dark")).alias("outage_kwh"),
            counted(lack("lit")).alias("underperformance_kwh"),
            counted(F.col("corrected_kwh") / F.col("days") * (F.day(F.last_day(first)) - F.col("days"))).alias("missing_kwh"),
        )
        .withColumn("cause", cause)
    )


def report_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Months that two reports judge differently: added, removed, or with another status or score."""
    judged = ["uptime_status", "energy_status", "fleet_risk_score"]

    def verdicts(report: DataFrame, name: str) -> DataFrame:
        return report.select(*MONTH_KEY, F.struct("overall_status", *judged).alias(name))

    changed = F.lit(False)
    for column in judged:
        changed |= F.col("old")[column] != F.col("new")[column]
    change = (
        F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").when(changed, "changed")
    )
    return (
        verdicts(old, "old").join(verdicts(new, "new"), MONTH_KEY, "full")
        .withColumn("change", change)
        .where("change is not null")
        .select(
            *MONTH_KEY,
            "change",
            F.col("old.overall_status").alias("old_status"),
            F.col("new.overall_status").alias("new_status"),
            F.col("old.fleet_risk_score").alias("old_score"),
            F.col("new.fleet_risk_score").alias("new_score"),
        )
    )
