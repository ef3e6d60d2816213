"""Contract bands, score and ticket clocks on hand-built rows, including nulls and exact limits."""

import datetime as dt

from pyspark.sql import functions as F

from sunledger.functions import rules
from sunledger.operators import compliance

# Made-up monthly figures covering every band edge and null.
BAND_CASES = [
    # uptime, sla, energy, response rate, resolution rate, (uptime, energy, overall), score
    (1.0, 0.95, 2000.0, 0.0, 0.0, ("COMPLIANT", "COMPLIANT", "COMPLIANT"), 100),
    (0.95, 0.95, 1600.0, 0.2, 0.2, ("AT_RISK", "AT_RISK", "AT_RISK"), 70),
    (0.97, 0.95, 1680.0, 0.25, 0.0, ("COMPLIANT", "COMPLIANT", "COMPLIANT"), 90),
    (0.94, 0.95, 1599.75, 1.0, 1.0, ("BREACH", "BREACH", "BREACH"), 20),
    (1.0, 0.99, 2000.0, 0.0, 0.0, ("AT_RISK", "COMPLIANT", "AT_RISK"), 85),
    (1.0, 0.98, 2000.0, 0.0, 0.0, ("COMPLIANT", "COMPLIANT", "COMPLIANT"), 100),
    (1.0, 0.95, None, 0.0, 0.0, ("COMPLIANT", "COMPLIANT", "COMPLIANT"), 100),
    (0.96, 0.95, 0.0, 0.0, 0.5, ("AT_RISK", "BREACH", "BREACH"), 45),
    (0.5, None, 2000.0, 0.0, 0.0, ("COMPLIANT", "COMPLIANT", "COMPLIANT"), 100),
]


def test_bands_and_score(spark):
    df = spark.createDataFrame(
        [c[:5] for c in BAND_CASES], "u double, sla double, e double, rr double, sr double"
    )
    out = df.select(
        rules.uptime_band(F.col("u"), F.col("sla")).alias("us"),
        rules.energy_band(F.col("e"), F.lit(1600.0)).alias("es"),
    ).withColumn("os", rules.worse_status(F.col("us"), F.col("es")))
    out = out.withColumn("score", rules.health_score(F.col("us"), F.col("es"), F.lit(0.0), F.lit(0.0)))
    got = out.collect()
    rates = df.select(
        rules.health_score(
            rules.uptime_band(F.col("u"), F.col("sla")),
            rules.energy_band(F.col("e"), F.lit(1600.0)),
            F.col("rr"),
            F.col("sr"),
        ).alias("score")
    ).collect()
    for case, row, scored in zip(BAND_CASES, got, rates):
        assert (row.us, row.es, row.os) == case[5]
        assert scored.score == case[6]


def test_ticket_clocks_to_the_microsecond(spark):
    created = dt.datetime(2020, 1, 31, 22, 0)
    us = dt.timedelta(microseconds=1)
    h = dt.timedelta(hours=1)
    tickets = [
        ("1", 1, created, created + 4 * h, created + 24 * h, "P1", "grid_fault", "resolved"),
        ("2", 1, created, created + 4 * h + us, created + 24 * h + us, "P2", "grid_fault", "resolved"),
        ("3", 1, created, created + 3 * h, created + 26 * h, "P3", "grid_fault", "resolved"),
        ("4", 1, created, None, None, "P3", "grid_fault", "open"),
        ("5", 1, created, created + 1 * h, created + 2 * h, None, None, "resolved"),
        ("6", 2, created, created + 9 * h, None, "P1", "grid_fault", "open"),
    ]
    incidents = spark.createDataFrame(
        tickets,
        "ticket_id string, system_id long, created_at timestamp_ntz, responded_at timestamp_ntz, "
        "resolved_at timestamp_ntz, severity string, category string, status string",
    )
    contracts = spark.createDataFrame(
        [("CONTRACT-1", 1, None, None, 0.95, 100.0, 4, 24)],
        "contract_id string, system_id long, effective_date timestamp_ntz, expiry_date timestamp_ntz, "
        "uptime_sla_pct double, min_monthly_kwh double, response_time_hrs long, resolution_time_hrs long",
    )
    flags = {r.ticket_id: (r.response_breach, r.resolution_breach)
             for r in compliance.ticket_breach_flags(incidents, contracts).collect()}
    assert flags == {"1": (False, False), "2": (True, True), "3": (False, True), "4": (False, False),
                     "5": (False, False)}
    m = compliance.ticket_metrics(incidents, contracts).collect()
    assert len(m) == 1
    assert (m[0].total_incidents, m[0].open_incidents) == (5, 1)
    assert abs(m[0].response_breach_rate - 0.2) < 1e-12
    assert abs(m[0].resolution_breach_rate - 0.4) < 1e-12


def test_monthly_counts_add_up_and_null_power_stays_null(spark):
    rows = [
        (1, dt.datetime(2020, 1, 1, 0, 0), None, 1.0, 0.0, "online"),
        (1, dt.datetime(2020, 1, 1, 0, 0), None, None, 0.0, "online"),
        (1, dt.datetime(2020, 2, 1, 0, 0), -4.0, None, 5.0, "offline"),
        (1, dt.datetime(2020, 2, 1, 0, 15), 8.0, 2.0, 0.0, "Online"),
    ]
    readings = spark.createDataFrame(
        rows, "system_id long, measured_on timestamp_ntz, ac_power double, poa_irradiance double, "
              "inverter_error_code double, status string")
    out = {(r.year, r.month): r for r in compliance.monthly_performance(readings).collect()}
    assert out[(2020, 1)].total_ac_energy_kwh is None
    assert out[(2020, 1)].uptime_pct == 1.0
    assert out[(2020, 2)].total_ac_energy_kwh == 1.0
    assert out[(2020, 2)].online_intervals == 0
    assert sum(r.total_intervals for r in out.values()) == len(rows)
