"""Limits of spans: times exactly on an edge, tickets over several months, and repeats of a fault."""

import datetime as dt
import random

from sunledger.operators import upkeep, what_if

TICKET = "ticket_id string, system_id long, category string, created_at timestamp_ntz, resolved_at timestamp_ntz"
READING = "system_id long, measured_on timestamp_ntz, ac_power double, poa_irradiance double, status string"


def _at(text):
    return dt.datetime.fromisoformat(text)


# Tickets and readings below are made up for the tests.
def test_grid_faults_excuse_from_creation_up_to_resolution(spark):
    tickets = [
        ("a", 1, "grid_fault", _at("2020-01-30 12:00"), _at("2020-03-01 00:00")),
        ("b", 1, "grid_fault", _at("2020-02-10 00:00"), _at("2020-02-11 00:00")),  # within the first
        ("b", 1, "grid_fault", _at("2020-02-10 00:00"), _at("2020-02-11 00:00")),
        ("c", 1, "grid_fault", _at("2020-04-01 00:00"), None),
        ("d", 1, "grid_fault", _at("2020-04-03 00:00"), _at("2020-04-02 00:00")),
        ("e", 1, "inverter_fault", _at("2020-04-01 00:00"), _at("2020-05-01 00:00")),
        ("f", 2, "grid_fault", _at("2020-01-01 00:00"), _at("2021-01-01 00:00")),
    ]
    offline = ["2020-01-30 11:59:59", "2020-01-30 12:00", "2020-02-11 00:00", "2020-02-29 23:59:59", "2020-03-01 00:00", "2020-04-02 12:00"]
    rows = [(1, _at(t), 1.0, 1.0, "offline") for t in offline] + [(1, _at("2020-01-31 00:00"), 1.0, 1.0, "online")]
    contracts = spark.createDataFrame([(1, 0.9), (2, 0.9)], "system_id long, uptime_sla_pct double")
    found = what_if.uptime_without_grid_faults(spark.createDataFrame(rows, READING), contracts, spark.createDataFrame(tickets, TICKET))
    assert {(r.month, r.excused_readings, r.adjusted_uptime_pct, r.adjusted_status) for r in found.collect()} == {
        (1, 1, 0.5, "BREACH"), (2, 2, None, "COMPLIANT"), (3, 0, 0.0, "BREACH"), (4, 0, 0.0, "BREACH")}


def test_repairs_equal_brute_force(spark):
    rng, start, week = random.Random(5), _at("1969-12-20 00:00"), dt.timedelta(days=7)

    def time():
        return start + dt.timedelta(hours=12 * rng.randrange(90))

    tickets = [(f"t{i}", rng.choice([1, 1, 1, 2]), rng.choice(["x", "y", None]), time(), rng.choice([time(), time(), None])) for i in range(80)]
    rows = [(rng.choice([1, 2]), time(), rng.choice([float(rng.randrange(9)), None]), rng.choice([1.0, 2.0, 0.0, None]), "online") for _ in range(300)]

    def yielded(system, begin):
        near = [r for r in rows if r[0] == system and begin <= r[1] < begin + week and r[2] is not None and (r[3] or 0) > 0]
        return sum(r[2] for r in near) / sum(r[3] for r in near) if near else None

    want = {}
    for name, system, category, created, resolved in tickets:
        if resolved is not None:
            before, after = yielded(system, created - week), yielded(system, resolved)
            repeats = sum(t[0] != name and t[1] == system and category is not None and t[2] == category and resolved <= t[3] < resolved + week for t in tickets)
            want[name] = (before, after, after / before if before and after is not None else None, repeats)
    repeated = spark.createDataFrame(tickets + tickets[:9], TICKET)
    found = upkeep.repair_effectiveness(repeated, spark.createDataFrame(rows, READING)).collect()
    assert {r.ticket_id: (r.yield_before, r.yield_after, r.recovery, r.repeat_tickets) for r in found} == want
    assert len(found) == len(want)


def test_no_readings_and_no_tickets(spark):
    tickets, readings = spark.createDataFrame([], TICKET), spark.createDataFrame([], READING)
    assert upkeep.repair_effectiveness(tickets, readings).count() == 0
    assert upkeep.shading_profile(readings).count() == 0
    dark = spark.createDataFrame([(1, _at("2020-01-01 12:00"), -1.0, 60.0, "online"), (1, _at("2020-01-01 12:30"), 9.0, 49.0, "online")], READING)
    assert [tuple(r) for r in upkeep.shading_profile(dark).collect()] == [(1, 1, 12, None, 1, 0)]
