"""Learned views against plain-Python versions of their definitions."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from sunledger import jobs
from sunledger.operators import models
from sunledger.sources import tables

RANK = {"COMPLIANT": 0, "AT_RISK": 1, "BREACH": 2}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_breach_forecast_matches_transition_counts(spark, folder):
    report = jobs._report(spark, folder).select("system_id", "year", "month", "overall_status").toPandas()
    trans = defaultdict(Counter)
    last = {}
    for sid, g in report.sort_values(["system_id", "year", "month"]).groupby("system_id"):
        statuses = list(g["overall_status"])
        for a, b in zip(statuses, statuses[1:]):
            trans[a][b] += 1
        row = g.iloc[-1]
        last[sid] = (int(row["year"]), int(row["month"]), row["overall_status"])
    want = {}
    for sid, (y, m, s) in last.items():
        counts = trans.get(s)
        if counts:
            best = max(counts.items(), key=lambda kv: (kv[1], RANK[kv[0]]))
            pred, prob = best[0], best[1] / sum(counts.values())
        else:
            pred, prob = s, None
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        want[sid] = (ny, nm, s, pred, prob)
    got = {r.system_id: (r.year, r.month, r.last_status, r.predicted_status, r.probability)
           for r in jobs.breach_forecast(spark, folder).collect()}
    assert got.keys() == want.keys()
    for sid in want:
        assert got[sid][:4] == want[sid][:4]
        assert got[sid][4] == pytest.approx(want[sid][4])


def test_production_anomalies_match_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    r = tables.read_readings(spark, folder).toPandas()
    sites = tables.read_sites(spark, folder).toPandas()
    r["day"] = r["measured_on"].dt.date
    daily = r.groupby(["system_id", "day"]).agg(
        energy=("ac_power", lambda s: s.sum(min_count=1) / 4),
        irr=("poa_irradiance", lambda s: s.sum() / 4 / 1000),
    ).reset_index()
    daily = daily[daily["energy"].notna() & (daily["irr"] >= 1.0)]
    fit = daily[daily["system_id"].isin(sites["system_id"])].groupby("system_id").apply(
        lambda g: (g["energy"] * g["irr"]).sum() / (g["irr"] ** 2).sum(), include_groups=False)
    want = set()
    for row in daily.itertuples():
        if row.system_id in fit.index:
            expected = fit[row.system_id] * row.irr
            if expected > 0 and row.energy / expected < 0.5:
                want.add((row.system_id, row.day))
    got = {(r.system_id, r.day) for r in jobs.production_anomalies(spark, folder).collect()}
    assert got == want


def test_clusters_assign_every_profile_to_its_nearest_centre(spark, folder):
    out = jobs.system_clusters(spark, folder, k=3).toPandas()
    profiles = models.system_profiles(tables.read_readings(spark, folder), tables.read_sites(spark, folder)).toPandas()
    assert sorted(out["system_id"]) == sorted(profiles["system_id"])
    feats = ["mean_uptime", "uptime_spread", "mean_yield", "yield_spread"]
    x = out[feats].to_numpy()
    std = x.std(axis=0, ddof=1)
    std[std == 0] = 1.0
    z = (x - x.mean(axis=0)) / std
    labels = out["cluster"].to_numpy()
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for point, label in zip(z, labels):
        nearest = min(centres, key=lambda c: float(np.sum((point - centres[c]) ** 2)))
        assert float(np.sum((point - centres[label]) ** 2)) <= float(np.sum((point - centres[nearest]) ** 2)) + 1e-6
    again = jobs.system_clusters(spark, folder, k=3).toPandas()
    assert dict(zip(out["system_id"], out["cluster"])) == dict(zip(again["system_id"], again["cluster"]))


def test_site_energy_forecast_matches_pandas(spark, folder):
    monthly = jobs.monthly_performance(spark, folder).toPandas()
    monthly = monthly[monthly["total_ac_energy_kwh"].notna()].copy()
    monthly["mi"] = monthly["year"] * 12 + monthly["month"]
    want = {}
    for sid, g in monthly.groupby("system_id"):
        seasonal = g.groupby("month")["total_ac_energy_kwh"].agg(["mean", "count"])
        last = g["mi"].max()
        recent = g[g["mi"] > last - 3]
        ratios = [r.total_ac_energy_kwh / seasonal.loc[r.month, "mean"] for r in recent.itertuples()
                  if seasonal.loc[r.month, "mean"] != 0]
        level = sum(ratios) / len(ratios) if ratios else None
        year, month = int(last // 12), int(last % 12 + 1)
        mean = seasonal.loc[month, "mean"] if month in seasonal.index else None
        years = int(seasonal.loc[month, "count"]) if month in seasonal.index else 0
        forecast = None if mean is None else mean * (level if level is not None else 1.0)
        want[sid] = (year, month, mean, years, level, forecast)
    got = {r.system_id: tuple(r)[1:] for r in jobs.site_energy_forecast(spark, folder).collect()}
    assert got.keys() == want.keys()
    for sid, w in want.items():
        g = got[sid]
        assert g[:2] == w[:2] and g[3] == w[3]
        for a, b in ((g[2], w[2]), (g[4], w[4]), (g[5], w[5])):
            assert (a is None and b is None) or a == pytest.approx(b)
