"""Fleet views over the compliance report: shares, snapshot, KPIs, trends, heatmap, scores.

All of them aggregate the report (one row per system-month), so their inputs
are orders of magnitude smaller than the readings.  Per-system windows here run
over a system's months, which are bounded by the length of the record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.functions.rules import AT_RISK, BREACH, COMPLIANT, STATUS_ORDER
from sunledger.operators.compliance import REPORT_COLUMNS
from sunledger.plans.lineage import cut_lineage


def with_period(report: DataFrame) -> DataFrame:
    """Add the report month's first day as a date column, period."""
    return report.withColumn("period", rules.month_start(F.col("year"), F.col("month")))


def _status_counts(df: DataFrame, total_name: str | None = None) -> DataFrame:
    """One row per status in rank order (status, rank, n), from a single aggregate over df.

    All three statuses appear, with 0 when absent.  One partial/final
    aggregate computes every count, then the row is unpivoted; no join or
    window is needed, and an empty input still yields three rows.
    """
    aggs = [
        F.count_if(F.coalesce(F.col("overall_status") == F.lit(s), F.lit(False))).alias(s) for s in STATUS_ORDER
    ]
    if total_name:
        aggs.append(F.count(F.lit(1)).alias(total_name))
    wide = df.agg(*aggs)
    ids = [total_name] if total_name else []
    long = wide.unpivot(ids, list(STATUS_ORDER), "status", "n")
    rank = F.lit(None).cast("int")
    for i, status in enumerate(STATUS_ORDER, start=1):
        rank = F.when(F.col("status") == status, F.lit(i)).otherwise(rank)
    return long.withColumn("rank", rank)


def status_share(report: DataFrame) -> DataFrame:
    """Percentage of report rows in each overall status, to one decimal, ties to even.

    Always three rows; a status without rows shows 0.0.
    """
    counts = _status_counts(report, total_name="total")
    pct = F.coalesce(F.bround(F.try_divide(F.lit(100.0) * F.col("n"), F.col("total")), 1), F.lit(0.0))
    return counts.select("status", pct.alias("pct"))


def worst_systems(report: DataFrame, k: int = 5) -> DataFrame:
    """The k named systems with the lowest mean monthly score; ties to the lower id."""
    means = (
        report.where(F.col("system_name").isNotNull())
        .groupBy("system_id", "system_name")
        .agg(F.avg("fleet_risk_score").alias("avg_score"))
    )
    return means.orderBy(F.col("avg_score").asc(), F.col("system_id").asc()).limit(k)


SNAPSHOT_COLUMNS = ["period"] + REPORT_COLUMNS


def latest_snapshot(report: DataFrame) -> DataFrame:
    """Each system's latest known value of every report column, column by column.

    For each column, the value from the latest month in which it is non-null,
    so a missing energy figure is filled from an earlier month while period and
    statuses come from the last month.  One aggregate per system with partial
    aggregation; no system's rows are gathered in one place.
    """
    dated = with_period(report)
    value_cols = [c for c in SNAPSHOT_COLUMNS if c != "system_id"]
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("period"))).alias(c) for c in value_cols
    ]
    return dated.groupBy("system_id").agg(*aggs).select(*SNAPSHOT_COLUMNS)


def fleet_kpis(snapshot: DataFrame) -> DataFrame:
    """Systems, percent compliant, active breaches and mean score over a snapshot."""
    return snapshot.agg(
        F.count_distinct("system_id").alias("total_systems"),
        (F.avg((F.col("overall_status") == COMPLIANT).cast("double")) * F.lit(100.0)).alias("pct_compliant"),
        F.count_if(F.coalesce(F.col("overall_status") == BREACH, F.lit(False))).alias("active_breaches"),
        F.avg("fleet_risk_score").cast("double").alias("avg_risk_score"),
    )


def fleet_status_counts(snapshot: DataFrame) -> DataFrame:
    """Systems per overall status in a snapshot; all three statuses, ranked 1..3."""
    return _status_counts(snapshot).select("status", "rank", F.col("n").alias("systems"))


def fleet_status_table(snapshot: DataFrame) -> DataFrame:
    """Every system's latest name, location, status and score, lowest score first."""
    return snapshot.select(
        "system_id", "system_name", "site_location", "overall_status", "fleet_risk_score"
    ).orderBy(F.col("fleet_risk_score").asc(), F.col("system_id").asc())


def period_bounds(report: DataFrame) -> DataFrame:
    """First and last report month as dates."""
    dated = with_period(report)
    return dated.agg(F.min("period").alias("min_period"), F.max("period").alias("max_period"))


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def compliance_trends(
    report: DataFrame,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
) -> DataFrame:
    """Monthly shares of COMPLIANT rows overall, on uptime and on energy, in long form.

    The range is inclusive and compared with each month's first day, so a month
    whose first day precedes date_from is left out.  Missing bounds default to
    the report's own first and last month.
    """
    dated = with_period(report)
    lo, hi = _as_date(date_from), _as_date(date_to)
    if lo is not None:
        dated = dated.where(F.col("period") >= F.lit(lo))
    if hi is not None:
        dated = dated.where(F.col("period") <= F.lit(hi))

    def share(col: str):
        return F.avg((F.col(col) == COMPLIANT).cast("double")) * F.lit(100.0)

    wide = dated.groupBy("period").agg(
        share("overall_status").alias("Overall"),
        share("uptime_status").alias("Uptime"),
        share("energy_status").alias("Energy"),
    )
    return wide.unpivot("period", ["Overall", "Uptime", "Energy"], "metric", "compliance_rate")


def risk_heatmap(report: DataFrame) -> DataFrame:
    """Mean score per exact system name and 'YYYY-MM' month; namesakes are averaged together."""
    return (
        report.where(F.col("system_name").isNotNull())
        .groupBy("system_name", rules.period_label(F.col("year"), F.col("month")).alias("period_label"))
        .agg(F.avg("fleet_risk_score").alias("avg_score"))
    )


def risk_heatmap_wide(report: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """The heatmap pivoted to one row per system name and one column per month label.

    Columns are the sorted month labels; empty cells are null.  Pass labels to
    fix the columns and skip the job that discovers them.
    """
    cells = risk_heatmap(report)
    if labels is None:
        cells = cut_lineage(cells)
        labels = [r[0] for r in cells.select("period_label").distinct().orderBy("period_label").collect()]
    return (
        cells.groupBy("system_name")
        .pivot("period_label", sorted(labels))
        .agg(F.first("avg_score"))
        .orderBy("system_name")
    )


def score_distribution(report: DataFrame) -> DataFrame:
    """Report months and distinct systems at each health score."""
    return report.groupBy("fleet_risk_score").agg(
        F.count(F.lit(1)).alias("months"), F.count_distinct("system_id").alias("systems")
    )


def score_changes(report: DataFrame) -> DataFrame:
    """Each month's score and status against the same system's previous report month."""
    w = Window.partitionBy("system_id").orderBy("year", "month")
    prev = report.select(
        "system_id",
        "year",
        "month",
        "fleet_risk_score",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("month").over(w).alias("prev_month"),
        F.lag("fleet_risk_score").over(w).alias("prev_score"),
        F.lag("overall_status").over(w).alias("prev_status"),
        "overall_status",
    )
    return prev.select(
        "system_id",
        "year",
        "month",
        "fleet_risk_score",
        "prev_year",
        "prev_month",
        "prev_score",
        (F.col("fleet_risk_score") - F.col("prev_score")).alias("delta"),
        F.when(F.col("prev_year").isNull(), F.lit(False))
        .otherwise(~F.col("overall_status").eqNullSafe(F.col("prev_status")))
        .alias("status_changed"),
    )


def breach_streaks(report: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of consecutive calendar months in overall BREACH, at least min_months long.

    A month index 12 * year + month minus the row's position among the
    system's breach months is constant along a run of consecutive months.
    """
    breaches = report.where(F.col("overall_status") == BREACH).select(
        "system_id", "year", "month", "fleet_risk_score",
        (F.col("year") * 12 + F.col("month")).alias("month_index"),
    )
    w = Window.partitionBy("system_id").orderBy("month_index")
    runs = breaches.withColumn("run", F.col("month_index") - F.row_number().over(w))
    grouped = runs.groupBy("system_id", "run").agg(
        F.min("month_index").alias("first_index"),
        F.max("month_index").alias("last_index"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg("fleet_risk_score").alias("avg_score"),
    )

    def index_to_date(c):
        idx = F.col(c) - 1
        return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))

    return grouped.where(F.col("months") >= min_months).select(
        "system_id",
        index_to_date("first_index").alias("first_period"),
        index_to_date("last_index").alias("last_period"),
        "months",
        "avg_score",
    )


def location_monthly_rollup(report: DataFrame) -> DataFrame:
    """Systems, energy against expectation, breaches and mean score per location and month."""
    return report.groupBy("site_location", "year", "month").agg(
        F.count_distinct("system_id").alias("systems"),
        F.sum("energy_actual_kwh").alias("energy_actual_kwh"),
        F.sum("energy_expected_kwh").alias("energy_expected_kwh"),
        F.count_if(F.col("overall_status") == BREACH).alias("breaches"),
        F.avg("fleet_risk_score").alias("avg_score"),
    )


def fleet_monthly_scorecard(report: DataFrame) -> DataFrame:
    """One row per report month: systems, mean score, compliant share, breaches, energy and tickets.

    The month-by-month fleet summary behind the overview trends, from one
    aggregate over the report.
    """
    return report.groupBy("year", "month").agg(
        rules.month_start(F.col("year"), F.col("month")).alias("period"),
        F.count_distinct("system_id").alias("systems"),
        F.avg("fleet_risk_score").alias("mean_score"),
        F.avg((F.col("overall_status") == COMPLIANT).cast("double")).alias("compliant_share"),
        F.count_if(F.col("overall_status") == BREACH).alias("breaches"),
        F.sum("energy_actual_kwh").alias("energy_actual_kwh"),
        F.sum("energy_expected_kwh").alias("energy_expected_kwh"),
        F.sum("total_incidents").alias("tickets"),
        F.sum("open_incidents").alias("open_tickets"),
    )


def contract_renewal_watch(
    report: DataFrame,
    contracts: DataFrame,
    as_of: dt.date | str | None = None,
    horizon_months: int = 12,
    lookback_months: int = 12,
) -> DataFrame:
    """Contracts expiring within a horizon, with each system's recent compliance and score.

    A contract is listed when its expiry lies in [as_of, as_of + horizon).
    The recent record is the system's report months in the lookback window
    ending with as_of's month: months reported, compliant share, breaches and
    mean score (null when none).  as_of defaults to the report's last month;
    an empty report has none and lists no contract.
    """
    dated = with_period(report).select("system_id", "period", "overall_status", "fleet_risk_score")
    at = _as_date(as_of)
    if at is None:
        dated = cut_lineage(dated)
        at = dated.agg(F.max("period")).first()[0]
    today = F.lit(at).cast("date")
    start = today.cast("timestamp_ntz")
    end = F.add_months(today, horizon_months).cast("timestamp_ntz")
    expiring = contracts.where((F.col("expiry_date") >= start) & (F.col("expiry_date") < end)).select(
        "system_id", "contract_id", "expiry_date"
    )
    window_start = F.add_months(F.trunc(today, "month"), 1 - lookback_months)
    recent = (
        dated.where((F.col("period") >= window_start) & (F.col("period") <= today))
        .groupBy("system_id")
        .agg(
            F.count(F.lit(1)).alias("recent_months"),
            F.avg((F.col("overall_status") == COMPLIANT).cast("double")).alias("compliant_share"),
            F.count_if(F.col("overall_status") == BREACH).alias("breaches"),
            F.avg("fleet_risk_score").alias("mean_score"),
        )
    )
    return expiring.join(recent, "system_id", "left").select(
        "system_id",
        "contract_id",
        "expiry_date",
        F.datediff(F.to_date("expiry_date"), today).alias("days_to_expiry"),
        F.coalesce("recent_months", F.lit(0).cast("long")).alias("recent_months"),
        "compliant_share",
        F.coalesce("breaches", F.lit(0).cast("long")).alias("breaches"),
        "mean_score",
    )


def capacity_class_compliance(report: DataFrame, threshold_kw: float = 50.0) -> DataFrame:
    """Compliance of large and small systems per year; the threshold matches the contract rule."""
    size_class = (
        F.when(F.col("dc_capacity_kw").isNull(), F.lit("unknown"))
        .when(F.col("dc_capacity_kw") > F.lit(threshold_kw), F.lit("large"))
        .otherwise(F.lit("small"))
    )

    def share(cond):
        return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))

    return report.groupBy(size_class.alias("size_class"), "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_distinct("system_id").alias("systems"),
        share(F.col("overall_status") == COMPLIANT).alias("compliant_share"),
        share(F.col("uptime_status") == BREACH).alias("uptime_breach_share"),
        share(F.col("energy_status") == BREACH).alias("energy_breach_share"),
    )


__all__ = [
    "AT_RISK",
    "BREACH",
    "COMPLIANT",
    "breach_streaks",
    "capacity_class_compliance",
    "compliance_trends",
    "contract_renewal_watch",
    "fleet_kpis",
    "fleet_monthly_scorecard",
    "fleet_status_counts",
    "fleet_status_table",
    "latest_snapshot",
    "location_monthly_rollup",
    "period_bounds",
    "risk_heatmap",
    "risk_heatmap_wide",
    "score_changes",
    "score_distribution",
    "status_share",
    "with_period",
    "worst_systems",
]
