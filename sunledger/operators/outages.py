"""What outages cost, and which of them the service desk heard of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.functions.rules import DEFAULT_POLICY, Policy
from sunledger.operators.performance import daily_runs, offline_flag, outage_episodes, outages_of_runs
from sunledger.plans.lineage import cut_lineage


def outage_energy_loss(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Energy lost in each outage, from what the system normally yields for the irradiance it received.

    Readings of one time count as one point with their mean power and
    irradiance.  A system's normal yield is its power over its irradiance at
    online points in daylight.  Outages without known irradiance, and systems
    without a yield, have no estimate.
    """
    points = readings.groupBy("system_id", "measured_on").agg(
        offline_flag(), F.avg("ac_power").alias("power"), F.avg("poa_irradiance").alias("irradiance"))
    lit = F.col("irradiance").isNotNull()
    normal = (F.col("off") == 0) & F.col("power").isNotNull() & (F.col("irradiance") > 0)
    runs = daily_runs(
        points,
        F.sum(F.when(lit, F.greatest("irradiance", F.lit(0.0)))).alias("received"),
        F.sum(F.when(lit, F.coalesce("power", F.lit(0.0)))).alias("produced"),
        F.sum(F.when(normal, F.col("power"))).alias("normal_power"),
        F.sum(F.when(normal, F.col("irradiance"))).alias("normal_irradiance"),
    )
    of_system = Window.partitionBy("system_id")
    with_yield = runs.withColumn("yield", F.sum("normal_power").over(of_system) / F.sum("normal_irradiance").over(of_system))
    episodes = outages_of_runs(
        with_yield, F.sum("received").alias("received"), F.sum("produced").alias("produced"), F.first("yield").alias("yield"))
    expected = rules.energy_kwh(F.col("yield") * F.col("received"), policy)
    lost = F.col("expected_kwh") - F.col("actual_kwh")
    return (
        episodes.select(
            "system_id",
            "episode_start",
            "episode_end",
            expected.alias("expected_kwh"),
            rules.energy_kwh(F.col("produced"), policy).alias("actual_kwh"),
        )
        .withColumn("lost_kwh", F.when(lost < 0, 0.0).otherwise(lost))
    )


def outage_ticket_coverage(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each outage with the tickets opened before the system was online again, and the hours they took.

    A ticket can only belong to the last outage that began before it.  That
    one is looked up within the ticket's month and else carried over from
    earlier months, so a plant with many tickets is spread over its months.
    Repeated ticket rows count once.
    """
    episodes = cut_lineage(outage_episodes(readings).select("system_id", "episode_start", "next_online"))  # used three times
    tickets = incidents.distinct().select("system_id", F.col("created_at").alias("at"), "created_at", "responded_at")
    begun = episodes.select(
        "system_id", F.col("episode_start").alias("at"), F.struct("episode_start", "next_online").alias("outage")
    )
    events = begun.unionByName(tickets.withColumn("is_ticket", F.lit(True)), allowMissingColumns=True).withColumn(
        "month", F.trunc("at", "month")
    )
    so_far = Window.partitionBy("system_id", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("system_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("system_id", "month")
        .agg(F.max("outage").alias("last"))
        .select("system_id", "month", F.max("last").over(earlier).alias("carried"))
    )
    matched = (
        events.withColumn("latest", F.max("outage").over(so_far))
        .where("is_ticket")
        .join(carried, ["system_id", "month"])
        .withColumn("outage", F.coalesce("latest", "carried"))
        .where("outage is not null and (outage.next_online is null or created_at < outage.next_online)")
        .groupBy("system_id", F.col("outage.episode_start").alias("episode_start"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.min("created_at").alias("first_ticket_at"),
            F.min("responded_at").alias("first_response_at"),
        )
    )
    return episodes.join(matched, ["system_id", "episode_start"], "left").select(
        "system_id",
        "episode_start",
        "next_online",
        F.coalesce("tickets", F.lit(0).cast("long")).alias("tickets"),
        "first_ticket_at",
        rules.hours_between(F.col("episode_start"), F.col("first_ticket_at")).alias("hours_to_ticket"),
        rules.hours_between(F.col("episode_start"), F.col("first_response_at")).alias("hours_to_response"),
    )
