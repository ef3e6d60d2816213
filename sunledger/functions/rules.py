"""Contract rules as column expressions.

The policy holds the constants of the compliance rules.  Every classifier is a
plain ``when`` chain on doubles, so it stays inside whole-stage code generation
and keeps the null semantics of SQL: a comparison with null is false, which
sends a month with no energy figure or no target to ``COMPLIANT``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLIANT = "COMPLIANT"
AT_RISK = "AT_RISK"
BREACH = "BREACH"

# The three statuses from best to worst, with their rank in reports.
STATUS_ORDER = (COMPLIANT, AT_RISK, BREACH)

MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Policy:
    """Constants of the compliance rules.

    readings_per_hour turns power readings into energy (4 means kW sampled
    every 15 minutes); uptime_margin is added to the uptime target and
    energy_margin multiplies the energy minimum to give the AT_RISK bands;
    breach_penalty and at_risk_penalty are taken off the score per status,
    ticket_penalty per ticket breach rate above ticket_rate_limit.
    """

    readings_per_hour: float = 4.0
    uptime_margin: float = 0.02
    energy_margin: float = 1.05
    breach_penalty: int = 30
    at_risk_penalty: int = 15
    ticket_penalty: int = 10
    ticket_rate_limit: float = 0.2
    score_floor: int = 0
    score_start: int = 100


DEFAULT_POLICY = Policy()


def energy_kwh(power: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Energy of one reading: power divided by the number of readings per hour."""
    return power / F.lit(float(policy.readings_per_hour))


def uptime_band(uptime: Column, target: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """BREACH below the target, AT_RISK below target plus the margin, else COMPLIANT."""
    return (
        F.when(uptime < target, F.lit(BREACH))
        .when(uptime < target + F.lit(policy.uptime_margin), F.lit(AT_RISK))
        .otherwise(F.lit(COMPLIANT))
    )


def energy_band(energy: Column, minimum: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """BREACH below the minimum, AT_RISK below the minimum times the margin, else COMPLIANT."""
    return (
        F.when(energy < minimum, F.lit(BREACH))
        .when(energy < minimum * F.lit(policy.energy_margin), F.lit(AT_RISK))
        .otherwise(F.lit(COMPLIANT))
    )


def status_rank(status: Column) -> Column:
    """0 for COMPLIANT, 1 for AT_RISK, 2 for BREACH."""
    return F.when(status == BREACH, 2).when(status == AT_RISK, 1).otherwise(0)


def worse_status(a: Column, b: Column) -> Column:
    """The worse of two statuses."""
    rank = F.greatest(status_rank(a), status_rank(b))
    return F.when(rank == 2, F.lit(BREACH)).when(rank == 1, F.lit(AT_RISK)).otherwise(F.lit(COMPLIANT))


def status_penalty(status: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return (
        F.when(status == BREACH, F.lit(policy.breach_penalty))
        .when(status == AT_RISK, F.lit(policy.at_risk_penalty))
        .otherwise(F.lit(0))
    )


def health_score(
    uptime_status: Column,
    energy_status: Column,
    response_rate: Column,
    resolution_rate: Column,
    policy: Policy = DEFAULT_POLICY,
) -> Column:
    """Monthly health score: 100 less status and ticket penalties, floored at 0.

    A higher score is healthier.  A breach rate of exactly the limit costs nothing.
    """
    limit = F.lit(policy.ticket_rate_limit)
    ticket = F.lit(policy.ticket_penalty)
    raw = (
        F.lit(policy.score_start)
        - status_penalty(uptime_status, policy)
        - status_penalty(energy_status, policy)
        - F.when(response_rate > limit, ticket).otherwise(F.lit(0))
        - F.when(resolution_rate > limit, ticket).otherwise(F.lit(0))
    )
    return F.greatest(F.lit(policy.score_floor), raw).cast("int")


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from start to end; null when either is null.

    Works on zone-free timestamps, so daylight saving and the session time zone
    play no part.  It takes apart their difference, as functions that count
    units pass through the session's zone and lose an hour in spring.
    """
    apart = end - start
    micros = (F.extract(F.lit("SECOND"), apart) * F.lit(1_000_000)).cast("long")  # seconds have a fraction
    for part, length in {"DAY": 24 * MICROS_PER_HOUR, "HOUR": MICROS_PER_HOUR, "MINUTE": MICROS_PER_HOUR // 60}.items():
        micros += F.extract(F.lit(part), apart).cast("long") * F.lit(length)
    return micros


def hours_between(start: Column, end: Column) -> Column:
    """Signed fractional hours from start to end; null when either is null."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def exceeds_hours(start: Column, end: Column, hours: Column) -> Column:
    """True when end - start is strictly longer than the given hours, to the microsecond.

    A null end time is no breach.
    """
    over = micros_between(start, end) > hours.cast("long") * F.lit(MICROS_PER_HOUR)
    return F.coalesce(over, F.lit(False))


def month_start(year: Column, month: Column) -> Column:
    """First day of the given year and month, as a date."""
    return F.make_date(year, month, F.lit(1))


def period_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' label of a report month."""
    return F.format_string("%04d-%02d", year, month)
