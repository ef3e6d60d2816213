"""Where maintenance is due, and whether it helped: repairs checked by the yield around them, and hours in shade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import rules

MICROS_PER_DAY = 86_400_000_000


def sums_ahead(spans: DataFrame, items: DataFrame, keys: list[str], days: int, values: list[str]) -> DataFrame:
    """For each span, the sums of the items that lie from its start up to, but not including, ``days`` later.

    spans has the keys, ``start`` and ``span`` (any name of the span); items
    have the keys, ``at`` and the values.  Returns ``span`` and the sums, null
    without items; spans without any near them may be missing.

    Time is cut into cells as long as a span, so each span is the rest of one
    cell and the beginning of the next.  Running sums within cells give both:
    no span is paired with its items, and a task sorts one cell of a key at a time.
    """
    width = F.lit(days * MICROS_PER_DAY)

    def micros(time: str) -> Column:
        return rules.micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))

    def cell(time: Column) -> Column:
        return time - F.pmod(time, width)

    start = micros("start")
    ends = F.array(
        F.struct(cell(start).alias("cell"), start.alias("time"), F.lit(True).alias("to_end")),
        F.struct((cell(start) + width).alias("cell"), (start + width).alias("time"), F.lit(False).alias("to_end")),
    )
    asked = spans.select(*keys, "span", F.inline(ends))
    time = micros("at")
    near = items.select(*keys, cell(time).alias("cell"), time.alias("time"), *values).join(
        asked.select(*keys, "cell").distinct(), [*keys, "cell"], "left_semi")
    in_cell = Window.partitionBy(*keys, "cell")
    earlier = in_cell.orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    later = in_cell.orderBy(-F.col("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = near.unionByName(asked, allowMissingColumns=True)
    both = both.withColumns({f"{v}_before": F.sum(v).over(earlier) for v in values})
    both = both.withColumns({f"{v}_after": F.sum(v).over(later) for v in values})
    return both.where("span is not null").groupBy("span").agg(
        *(F.sum(F.when(F.col("to_end"), F.col(f"{v}_after")).otherwise(F.col(f"{v}_before"))).alias(v) for v in values))


def repair_effectiveness(incidents: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Each resolved ticket with the system's yield in the days before it and after its resolution, and its repeats.

    A yield is power over irradiance at readings in daylight.  Repeats are
    other tickets of the same system and category, created within ``days`` of the
    resolution.  Repeated ticket rows count once.
    """
    tickets = incidents.select("ticket_id", "system_id", "category", "created_at", "resolved_at").distinct()
    resolved = tickets.where("resolved_at is not null")
    daylight = readings.where("ac_power is not null and poa_irradiance > 0").select(
        "system_id", F.col("measured_on").alias("at"), F.col("ac_power").alias("power"), F.col("poa_irradiance").alias("irradiance"))

    def span(when: str, start: Column) -> Column:
        return F.struct(F.struct("ticket_id", F.lit(when).alias("when")).alias("span"), start.alias("start"))

    around = resolved.select("system_id", F.inline(F.array(
        span("before", F.col("created_at") - F.make_dt_interval(F.lit(days))), span("after", F.col("resolved_at")))))
    power_over_irradiance = F.col("power") / F.col("irradiance")
    yields = sums_ahead(around, daylight, ["system_id"], days, ["power", "irradiance"]).groupBy(F.col("span.ticket_id").alias("ticket_id")).agg(
        *(F.max(F.when(F.col("span.when") == when, power_over_irradiance)).alias(f"yield_{when}") for when in ("before", "after")))
    created = tickets.where("category is not null").select("system_id", "category", F.col("created_at").alias("at"), F.lit(1).alias("tickets"))
    followed = resolved.where("category is not null").select("system_id", "category", F.col("ticket_id").alias("span"), F.col("resolved_at").alias("start"))
    repeats = sums_ahead(followed, created, ["system_id", "category"], days, ["tickets"]).withColumnRenamed("span", "ticket_id")
    # A ticket resolved no later than it was created lies in its own span.
    itself = (F.col("created_at") >= F.col("resolved_at")) & (F.col("created_at") < F.col("resolved_at") + F.make_dt_interval(F.lit(days)))
    return resolved.join(yields, "ticket_id", "left").join(repeats, "ticket_id", "left").select(
        "ticket_id",
        "system_id",
        "category",
        "yield_before",
        "yield_after",
        F.when(F.col("yield_before") > 0, F.col("yield_after") / F.col("yield_before")).alias("recovery"),
        F.coalesce(F.col("tickets") - itself.cast("int"), F.lit(0)).cast("long").alias("repeat_tickets"),
    )


def shading_profile(readings: DataFrame, min_irradiance: float = 50.0, low: float = 0.8) -> DataFrame:
    """How much each system yields by calendar month and hour of day, against its norm for that month.

    Readings online, with known power and at least min_irradiance, count.  An
    hour of a date is low if it yields less than ``low`` times the norm; an hour
    that is low on most dates of a month points to shade.
    """
    hours = (
        readings.where((F.col("status") == "online") & F.col("ac_power").isNotNull() & (F.col("poa_irradiance") >= min_irradiance))
        .groupBy("system_id", F.to_date("measured_on").alias("date"), F.hour("measured_on").alias("hour_of_day"))
        .agg(F.sum("ac_power").alias("power"), F.sum("poa_irradiance").alias("irradiance"))
        .withColumn("month", F.month("date"))
    )
    of_month = Window.partitionBy("system_id", "month")
    norm = F.try_divide(F.sum("power").over(of_month), F.sum("irradiance").over(of_month))
    return (
        hours.withColumn("norm", norm)
        .groupBy("system_id", "month", "hour_of_day")
        .agg(
            F.try_divide(F.sum("power"), F.sum("irradiance")).alias("yield"),
            F.max("norm").alias("norm"),
            F.count(F.lit(1)).alias("days"),
            F.count_if((F.col("norm") > 0) & (F.col("power") / F.col("irradiance") < low * F.col("norm"))).alias("low_days"),
        )
        .select("system_id", "month", "hour_of_day", F.when(F.col("norm") > 0, F.col("yield") / F.col("norm")).alias("relative_yield"), "days", "low_days")
    )
