"""Telemetry analytics: rolling windows, trends, rankings, quantiles, models and outage runs.

Most views start from the monthly roll-up (one row per system-month), which a
partial aggregate produces in one shuffle of small results; windows
partitioned by system then run over at most a few hundred months each.
Views over individual readings (outage runs) number rows inside
(system, day) buckets instead, so no system is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.functions.rules import DEFAULT_POLICY, Policy
from sunledger.operators.compliance import MONTH_KEY, monthly_performance


def fleet_energy_monthly(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fleet-wide systems, readings, energy and uptime per calendar month, contracted or not."""
    online = F.coalesce(F.col("status") == F.lit("online"), F.lit(False))
    return (
        readings.groupBy(F.year("measured_on").alias("year"), F.month("measured_on").alias("month"))
        .agg(
            F.count_distinct("system_id").alias("systems"),
            F.count(F.lit(1)).alias("readings"),
            F.sum(rules.energy_kwh(F.col("ac_power"), policy)).alias("energy_kwh"),
            F.count_if(online).alias("online"),
        )
        .select("year", "month", "systems", "readings", "energy_kwh",
                (F.col("online") / F.col("readings")).alias("fleet_uptime"))
    )


def _month_index(year="year", month="month"):
    return F.col(year) * 12 + F.col(month)


def rolling_uptime_12m(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trailing twelve-month uptime and energy at every month a system reports.

    The frame is a range of eleven calendar months back on a month index, so
    months without readings simply add nothing.
    """
    monthly = monthly_performance(readings, policy).withColumn("mi", _month_index())
    w = Window.partitionBy("system_id").orderBy("mi").rangeBetween(-11, 0)
    return monthly.select(
        *MONTH_KEY,
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
        (F.sum("online_intervals").over(w) / F.sum("total_intervals").over(w)).alias("rolling_uptime"),
        F.sum("total_ac_energy_kwh").over(w).alias("rolling_energy_kwh"),
    )


def energy_year_over_year(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each month's energy against the same calendar month a year earlier."""
    monthly = monthly_performance(readings, policy).select(
        *MONTH_KEY, F.col("total_ac_energy_kwh").alias("energy_kwh")
    )
    year_before = Window.partitionBy("system_id").orderBy(_month_index()).rangeBetween(-12, -12)
    before = F.col("prev_year_energy_kwh")
    return monthly.withColumn("prev_year_energy_kwh", F.max("energy_kwh").over(year_before)).withColumn(
        "yoy_ratio", F.when(before != 0, F.col("energy_kwh") / before)
    )


def _yields(readings: DataFrame, sites: DataFrame, policy: Policy) -> DataFrame:
    """Monthly energy per installed kW of registered systems with a positive capacity."""
    capacity = sites.where(F.col("dc_capacity_kw") > 0).select("system_id", "dc_capacity_kw")
    monthly = monthly_performance(readings, policy).where(F.col("total_ac_energy_kwh").isNotNull())
    return monthly.join(capacity, "system_id", "inner").select(
        *MONTH_KEY,
        F.col("total_ac_energy_kwh").alias("energy_kwh"),
        "dc_capacity_kw",
        (F.col("total_ac_energy_kwh") / F.col("dc_capacity_kw")).alias("specific_yield"),
    )


def top_energy_systems(readings: DataFrame, sites: DataFrame, k: int = 3, policy: Policy = DEFAULT_POLICY,
                       buckets: int = 64) -> DataFrame:
    """The k systems with the highest energy per installed kW in each month; ties to the lower id.

    Exact two-phase top-k: systems of a month are first ranked inside hash
    buckets of system_id, keeping k per bucket, and the month's final ranking
    runs over those candidates only.  A month never gathers all its systems in
    one task, and the global top k is always among the bucket winners.
    """
    y = _yields(readings, sites, policy).withColumn(
        "bucket", F.pmod(F.xxhash64("system_id"), F.lit(buckets))
    )
    order = [F.col("specific_yield").desc(), F.col("system_id").asc()]
    local = Window.partitionBy("year", "month", "bucket").orderBy(*order)
    candidates = y.withColumn("local_rank", F.row_number().over(local)).where(F.col("local_rank") <= k)
    final = Window.partitionBy("year", "month").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("year", "month", F.col("rank").cast("int"), "system_id", "energy_kwh", "specific_yield")
    )


def monthly_uptime_quantiles(readings: DataFrame, accuracy: int = 10000, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of system uptime per month, with exact counts."""
    monthly = monthly_performance(readings, policy)
    q = F.percentile_approx("uptime_pct", [0.1, 0.5, 0.9], accuracy)
    return (
        monthly.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("systems"), q.alias("q"))
        .select("year", "month", "systems", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p90"))
    )


def approx_active_systems(readings: DataFrame) -> DataFrame:
    """Readings and distinct reporting systems per year.

    Readings are first counted per year and system within each task, so only
    these few counts are shuffled and the number of systems comes out exact.
    """
    per_system = readings.groupBy(F.year("measured_on").alias("year"), "system_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_system.groupBy("year").agg(
        F.sum("rows").alias("readings"), F.count("system_id").alias("active_systems")
    )


def monthly_system_sketches(readings: DataFrame) -> DataFrame:
    """One small sketch of the reporting systems per calendar month, which can be stored and merged."""
    month = F.to_date(F.trunc("measured_on", "month"))
    return readings.groupBy(month.alias("month")).agg(F.hll_sketch_agg("system_id", F.lit(14)).alias("systems"))


def active_systems_by_quarter(sketches: DataFrame) -> DataFrame:
    """Estimated number of distinct systems that reported in each calendar quarter, from monthly sketches alone.

    The estimate's standard error is below 1 %.
    """
    quarters = sketches.groupBy(F.year("month").alias("year"), F.quarter("month").alias("quarter"))
    return quarters.agg(F.hll_sketch_estimate(F.hll_union_agg("systems")).alias("active_systems"))


def degradation_trend(readings: DataFrame, sites: DataFrame, min_months: int = 12,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Least-squares slope of monthly yield over time per system, and the implied yearly change.

    The slope comes from sums of t, y, t*t and t*y, which a single partial
    aggregate computes; t is centred on the system's mean month to keep the
    sums well conditioned.
    """
    y = _yields(readings, sites, policy).withColumn("t", _month_index().cast("double"))
    w = Window.partitionBy("system_id")
    centred = y.withColumn("tc", F.col("t") - F.avg("t").over(w))
    agg = centred.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("specific_yield").alias("mean_yield"),
        F.sum(F.col("tc") * F.col("specific_yield")).alias("sty"),
        F.sum(F.col("tc") * F.col("tc")).alias("stt"),
    )
    slope = F.when(F.col("stt") != 0, F.col("sty") / F.col("stt"))
    return agg.where(F.col("months") >= min_months).select(
        "system_id",
        "months",
        "mean_yield",
        slope.alias("slope_per_month"),
        F.when(F.col("mean_yield") != 0, F.lit(1200.0) * slope / F.col("mean_yield")).alias("annual_change_pct"),
    )


def expected_energy_model(readings: DataFrame, sites: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One fleet-wide coefficient predicting monthly energy from capacity, irradiance and readings.

    x = capacity * mean irradiance * readings / 4000 and energy ~ beta * x,
    fitted by least squares through the origin.  beta is a two-sum aggregate
    over all training months, joined back on a constant key.
    """
    capacity = sites.where(F.col("dc_capacity_kw") > 0).select("system_id", "dc_capacity_kw")
    monthly = monthly_performance(readings, policy).where(
        F.col("total_ac_energy_kwh").isNotNull() & F.col("avg_irradiance").isNotNull()
    )
    train = monthly.join(capacity, "system_id", "inner").select(
        *MONTH_KEY,
        F.col("total_ac_energy_kwh").alias("energy_kwh"),
        (F.col("dc_capacity_kw") * F.col("avg_irradiance") * F.col("total_intervals") / F.lit(4000.0)).alias("x"),
    )
    beta = train.agg(
        F.try_divide(F.sum(F.col("x") * F.col("energy_kwh")), F.sum(F.col("x") * F.col("x"))).alias("beta")
    ).withColumn("one", F.lit(1))
    scored = train.withColumn("one", F.lit(1)).join(F.broadcast(beta), "one", "inner")
    expected = F.col("beta") * F.col("x")
    return scored.select(
        *MONTH_KEY,
        "energy_kwh",
        expected.alias("expected_kwh"),
        F.when(expected != 0, F.col("energy_kwh") / expected).alias("ratio"),
        "beta",
    )


def site_energy_forecast(readings: DataFrame, recent_months: int = 3, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each system's expected energy for the month after its last reported month.

    The seasonal mean is the system's average energy in that calendar month
    over its history; the level ratio is the mean of actual over seasonal
    energy across its last ``recent_months`` calendar months with readings
    (1 when unknown).  forecast = seasonal mean x level ratio; null when the
    calendar month has no history.  Built from windows over each system's
    monthly roll-up.
    """
    months, same_month = Window.partitionBy("system_id"), Window.partitionBy("system_id", "month")
    monthly = (
        monthly_performance(readings, policy)
        .where(F.col("total_ac_energy_kwh").isNotNull())
        .select("system_id", "month", F.col("total_ac_energy_kwh").alias("energy"), _month_index().alias("mi"))
        .withColumn("last_mi", F.max("mi").over(months))
        .withColumn("seasonal", F.avg("energy").over(same_month))
    )
    is_next = F.col("month") == F.col("last_mi") % 12 + 1
    is_recent = (F.col("mi") > F.col("last_mi") - F.lit(recent_months)) & (F.col("seasonal") != 0)
    return (
        monthly.groupBy("system_id", "last_mi")
        .agg(
            F.max(F.when(is_next, F.col("seasonal"))).alias("seasonal_mean_kwh"),
            F.count_if(is_next).alias("history_years"),
            F.avg(F.when(is_recent, F.col("energy") / F.col("seasonal"))).alias("level_ratio"),
        )
        .select(
            "system_id",
            F.floor(F.col("last_mi") / 12).cast("int").alias("year"),
            (F.col("last_mi") % 12 + 1).cast("int").alias("month"),
            "seasonal_mean_kwh",
            "history_years",
            "level_ratio",
            (F.col("seasonal_mean_kwh") * F.coalesce("level_ratio", F.lit(1.0))).alias("forecast_kwh"),
        )
    )


def outage_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive offline timestamps per system, with the next timestamp after each.

    A timestamp is offline when any reading at it is not exactly 'online'.
    """
    points = readings.groupBy("system_id", "measured_on").agg(offline_flag())
    return outages_of_runs(daily_runs(points)).select("system_id", "episode_start", "episode_end", "timestamps", "next_online")


def offline_flag() -> Column:
    """1 where any reading of the group is not exactly 'online', else 0."""
    online = F.coalesce(F.col("status") == F.lit("online"), F.lit(False))
    return F.max(F.when(online, 0).otherwise(1)).alias("off")


def daily_runs(points: DataFrame, *sums: Column) -> DataFrame:
    """Runs of timestamps that are all online or all offline, within each system's days.

    ``points`` has one row per system and timestamp with the flag ``off``;
    ``sums`` are further aggregates for each run.  A day is the most that a
    task sorts at once, so a plant with very many readings is spread over its
    days, and what follows sees a few rows a day.
    """
    in_day = Window.partitionBy("system_id", "day").orderBy("measured_on")
    turn = F.when(F.col("off") != F.lag("off").over(in_day), 1).otherwise(0)
    return (
        points.withColumn("day", F.to_date("measured_on"))
        .withColumn("turn", turn)
        .withColumn("run", F.sum("turn").over(in_day))
        .groupBy("system_id", "day", "off", "run")
        .agg(F.min("measured_on").alias("start"), F.max("measured_on").alias("end"), F.count(F.lit(1)).alias("timestamps"), *sums)
    )


def outages_of_runs(runs: DataFrame, *sums: Column) -> DataFrame:
    """Offline runs joined across midnight, with the first timestamp after each; ``sums`` are further aggregates."""
    in_order = Window.partitionBy("system_id").orderBy("start")
    turn = F.when(F.col("off") != F.lag("off").over(in_order), 1).otherwise(0)
    return (
        runs.withColumn("turn", turn)
        .withColumn("episode", F.sum("turn").over(in_order))
        .withColumn("next", F.lead("start").over(in_order))
        .where(F.col("off") == 1)
        .groupBy("system_id", "episode")
        .agg(
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.sum("timestamps").alias("timestamps"),
            F.max_by("next", "start").alias("next_online"),
            *sums,
        )
    )
