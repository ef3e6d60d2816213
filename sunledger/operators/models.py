"""Learned views: production anomalies, system clusters and next-month status forecasts.

Each model is fitted with distributed aggregates (or Spark ML) over the
whole fleet, then applied row by row with joins, so fitting and scoring both
scale with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.functions.rules import DEFAULT_POLICY, STATUS_ORDER, Policy
from sunledger.operators.compliance import monthly_performance
from sunledger.plans.lineage import cut_lineage


def daily_production(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per system and day: energy (kWh) and irradiation (kWh/m2) from the readings of that day."""
    return readings.groupBy("system_id", F.to_date("measured_on").alias("day")).agg(
        F.sum(rules.energy_kwh(F.col("ac_power"), policy)).alias("energy_kwh"),
        (F.sum(rules.energy_kwh(F.col("poa_irradiance"), policy)) / F.lit(1000.0)).alias("irradiation_kwh_m2"),
        F.count(F.lit(1)).alias("readings"),
    )


def production_anomalies(
    readings: DataFrame,
    sites: DataFrame,
    threshold: float = 0.5,
    min_irradiation: float = 1.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Days whose energy falls well below what the day's irradiation predicts for the system.

    Each registered system's history gives a least-squares coefficient
    (energy per unit of irradiation, through the origin) over its days with
    enough sun.  A day is flagged when its energy is below threshold times
    that prediction.  Fitting is one partial aggregate per system; scoring is
    a join of days to coefficients.
    """
    days = daily_production(readings, policy).where(
        F.col("energy_kwh").isNotNull() & (F.col("irradiation_kwh_m2") >= min_irradiation)
    )
    registered = sites.select("system_id", "dc_capacity_kw")
    fit = (
        days.join(registered, "system_id", "inner")
        .groupBy("system_id")
        .agg(
            (F.sum(F.col("energy_kwh") * F.col("irradiation_kwh_m2")) / F.sum(F.col("irradiation_kwh_m2") ** 2))
            .alias("kwh_per_kwh_m2"),
            F.count(F.lit(1)).alias("training_days"),
        )
    )
    scored = days.join(fit, "system_id", "inner").withColumn(
        "expected_kwh", F.col("kwh_per_kwh_m2") * F.col("irradiation_kwh_m2")
    )
    ratio = F.when(F.col("expected_kwh") > 0, F.col("energy_kwh") / F.col("expected_kwh"))
    return scored.select(
        "system_id",
        "day",
        "energy_kwh",
        "irradiation_kwh_m2",
        "expected_kwh",
        ratio.alias("ratio"),
        F.coalesce(ratio < F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    ).where(F.col("is_anomaly"))


def system_profiles(readings: DataFrame, sites: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per registered system with capacity: mean and spread of monthly uptime and of yield per kW."""
    monthly = monthly_performance(readings, policy)
    capacity = sites.where(F.col("dc_capacity_kw") > 0).select("system_id", "dc_capacity_kw")
    joined = monthly.join(capacity, "system_id", "inner").withColumn(
        "yield_kwh_per_kw", F.col("total_ac_energy_kwh") / F.col("dc_capacity_kw")
    )
    return joined.groupBy("system_id").agg(
        F.avg("uptime_pct").alias("mean_uptime"),
        F.coalesce(F.stddev_pop("uptime_pct"), F.lit(0.0)).alias("uptime_spread"),
        F.coalesce(F.avg("yield_kwh_per_kw"), F.lit(0.0)).alias("mean_yield"),
        F.coalesce(F.stddev_pop("yield_kwh_per_kw"), F.lit(0.0)).alias("yield_spread"),
        F.count(F.lit(1)).alias("months"),
    )


def system_clusters(readings: DataFrame, sites: DataFrame, k: int = 3, seed: int = 7,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """K-means clusters of systems by their standardised uptime and yield profiles.

    Uses Spark ML's distributed k-means; features are standardised so uptime
    fractions and yields weigh alike.  Fewer systems than k give fewer clusters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = cut_lineage(system_profiles(readings, sites, policy))
    feats = ["mean_uptime", "uptime_spread", "mean_yield", "yield_spread"]
    columns = ["system_id", F.lit(0).alias("cluster"), *feats, "months"]
    if profiles.isEmpty():
        return profiles.select(*columns)
    assembled = VectorAssembler(inputCols=feats, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    data = scaled.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select("system_id", F.col("cluster").cast("int"), *feats, "months")


def breach_forecast(report: DataFrame) -> DataFrame:
    """Each system's most likely overall status next month, from fleet-wide monthly transitions.

    Transition counts between a system's consecutive report months (any gap)
    are pooled over the fleet; a system's forecast is the most frequent next
    status after its latest status, with that transition's share as
    probability.  Ties go to the worse status.
    """
    w = Window.partitionBy("system_id").orderBy("year", "month")
    pairs = report.select(
        "system_id",
        F.lag("overall_status").over(w).alias("from_status"),
        F.col("overall_status").alias("to_status"),
    ).where(F.col("from_status").isNotNull())
    counts = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("from_status").agg(F.sum("n").alias("total"))
    ranked = counts.join(totals, "from_status").withColumn(
        "r",
        F.row_number().over(
            Window.partitionBy("from_status").orderBy(F.col("n").desc(), rules.status_rank(F.col("to_status")).desc())
        ),
    )
    best = ranked.where(F.col("r") == 1).select(
        "from_status",
        F.col("to_status").alias("predicted_status"),
        (F.col("n") / F.col("total")).alias("probability"),
    )
    latest = report.groupBy("system_id").agg(
        F.max_by(F.struct("year", "month", "overall_status"), F.col("year") * 12 + F.col("month")).alias("last")
    )
    nxt = latest.select(
        "system_id",
        F.col("last.year").alias("last_year"),
        F.col("last.month").alias("last_month"),
        F.col("last.overall_status").alias("last_status"),
    ).withColumn("next_index", F.col("last_year") * 12 + F.col("last_month"))
    return nxt.join(best, nxt["last_status"] == best["from_status"], "left").select(
        "system_id",
        (F.floor(F.col("next_index") / 12)).cast("int").alias("year"),
        (F.col("next_index") % 12 + 1).cast("int").alias("month"),
        "last_status",
        F.coalesce("predicted_status", "last_status").alias("predicted_status"),
        "probability",
    )


__all__ = ["STATUS_ORDER", "breach_forecast", "production_anomalies", "system_clusters", "system_profiles"]
