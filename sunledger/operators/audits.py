"""Data audits: load counts, repeated readings, completeness, orphans, dropped tickets, terms.

These explain why the report looks as it does: which rows inflate counts,
which systems or tickets fall out of the joins, and which months lie outside
a contract's term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators.compliance import MONTH_KEY

ROWS_PER_TASK = 500_000  # readings that one task sorts at a time


def load_audit(sites: DataFrame, contracts: DataFrame, incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Row count of each loaded base table, under the names the report uses."""
    parts = [
        ("systems", sites),
        ("contracts", contracts),
        ("incidents", incidents),
        ("performance", readings),
    ]
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def readings_per_system(readings: DataFrame) -> DataFrame:
    """Stored readings per system, repeated rows included."""
    return readings.groupBy("system_id").agg(F.count(F.lit(1)).alias("readings"))


def duplicate_readings_audit(readings: DataFrame) -> DataFrame:
    """Exact repeated rows and repeated timestamps per system and month.

    Distinct rows are counted by first collapsing identical rows (nulls equal)
    with a distributed group-by on every column, then counting the groups, so
    no system-month is ever held in one place.
    """
    cols = readings.columns
    keyed = readings.withColumn("year", F.year("measured_on")).withColumn("month", F.month("measured_on"))
    per_row = keyed.groupBy(*cols, "year", "month").agg(F.count(F.lit(1)).alias("copies"))
    per_ts = (
        per_row.groupBy("system_id", "year", "month", "measured_on")
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
    )
    return per_ts.groupBy(*MONTH_KEY).agg(
        F.sum("copies").alias("rows"),
        F.sum("variants").alias("distinct_rows"),
        (F.sum("copies") - F.sum("variants")).alias("exact_duplicates"),
        F.count(F.lit(1)).alias("distinct_timestamps"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_timestamps"),
    )


def data_completeness(readings: DataFrame) -> DataFrame:
    """Days with readings against calendar days per system and month.

    Almost every reading has a timestamp of its own, so counting distinct ones
    needs every row.  Each task sorts a bounded number of rows, a system's day
    together, and counts where a new timestamp or day begins.
    """
    tasks = readings.count() // ROWS_PER_TASK + 1
    per_day = Window.partitionBy("system_id", "day").orderBy("measured_on")
    placed = (
        readings.select("system_id", F.to_date("measured_on").alias("day"), "measured_on")
        .repartition(tasks, "system_id", "day")
        .withColumns({"place": F.row_number().over(per_day), "first_place": F.rank().over(per_day)})
    )
    agg = placed.groupBy("system_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count_if((F.col("place") == 1) & F.col("day").isNotNull()).cast("int").alias("days_with_readings"),
        F.min("measured_on").alias("first_reading"),
        F.max("measured_on").alias("last_reading"),
        F.count_if(F.col("place") == F.col("first_place")).alias("distinct_timestamps"),
    )
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))).cast("int")
    return agg.select(
        *MONTH_KEY,
        days_in_month.alias("days_in_month"),
        "days_with_readings",
        (days_in_month - F.col("days_with_readings")).alias("missing_days"),
        "first_reading",
        "last_reading",
        "distinct_timestamps",
    )


def orphan_systems(readings: DataFrame, sites: DataFrame, contracts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Systems present somewhere but missing from readings, the registry or contracts.

    Each source is first reduced to one row per system, so the full outer
    joins see only system ids.
    """
    r = readings.groupBy("system_id").agg(F.count(F.lit(1)).alias("readings"))
    s = sites.select("system_id").distinct().withColumn("in_sites", F.lit(True))
    c = contracts.select("system_id").distinct().withColumn("in_contracts", F.lit(True))
    i = incidents.groupBy("system_id").agg(F.count(F.lit(1)).alias("tickets"))
    allsys = r.join(s, "system_id", "full").join(c, "system_id", "full").join(i, "system_id", "full")
    out = allsys.select(
        "system_id",
        F.col("readings").isNotNull().alias("in_readings"),
        F.coalesce("in_sites", F.lit(False)).alias("in_sites"),
        F.coalesce("in_contracts", F.lit(False)).alias("in_contracts"),
        F.col("tickets").isNotNull().alias("in_incidents"),
        F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
        F.coalesce("tickets", F.lit(0).cast("long")).alias("tickets"),
    )
    return out.where(~(F.col("in_readings") & F.col("in_sites") & F.col("in_contracts")))


def tickets_outside_report(
    report: DataFrame, readings: DataFrame, sites: DataFrame, contracts: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Tickets whose system and creation month have no report row, with the reason."""
    keyed = incidents.select(
        "ticket_id",
        "system_id",
        "created_at",
        F.year("created_at").alias("year"),
        F.month("created_at").alias("month"),
    )
    report_keys = report.select(*MONTH_KEY).distinct()
    dropped = keyed.join(report_keys, MONTH_KEY, "left_anti")
    contracted = contracts.select("system_id").distinct().withColumn("has_contract", F.lit(True))
    registered = sites.select("system_id").distinct().withColumn("has_site", F.lit(True))
    read_months = (
        readings.select("system_id", F.year("measured_on").alias("year"), F.month("measured_on").alias("month"))
        .distinct()
        .withColumn("has_readings", F.lit(True))
    )
    judged = (
        dropped.join(contracted, "system_id", "left")
        .join(registered, "system_id", "left")
        .join(read_months, MONTH_KEY, "left")
    )
    reason = (
        F.when(F.col("has_contract").isNull(), F.lit("no_contract"))
        .when(F.col("has_site").isNull(), F.lit("no_registry"))
        .when(F.col("has_readings").isNull(), F.lit("no_readings"))
        .otherwise(F.lit("other"))
    )
    return judged.select("ticket_id", "system_id", "created_at", reason.alias("reason"))


def contract_term_gaps(report: DataFrame, contracts: DataFrame) -> DataFrame:
    """Report months that lie wholly before a contract's start or after its expiry."""
    terms = contracts.select("system_id", "effective_date", "expiry_date")
    start = F.make_timestamp_ntz("year", "month", F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    following = F.make_timestamp_ntz(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    side = F.when(following <= F.col("effective_date"), F.lit("before")).when(
        start > F.col("expiry_date"), F.lit("after")
    )
    joined = report.select(*MONTH_KEY, "overall_status").join(terms, "system_id", "inner")
    return (
        joined.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select(*MONTH_KEY, "side", "effective_date", "expiry_date", "overall_status")
    )


def error_code_counts(readings: DataFrame) -> DataFrame:
    """Non-zero inverter error codes per system with first and last occurrence and share of rows."""
    codes = readings.groupBy("system_id", "inverter_error_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("measured_on").alias("first_seen"),
        F.max("measured_on").alias("last_seen"),
    )
    all_rows = F.sum("readings").over(Window.partitionBy("system_id"))
    return codes.withColumn("share", F.col("readings") / all_rows).where(F.col("inverter_error_code") != 0)
