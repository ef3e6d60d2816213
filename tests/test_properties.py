"""Property tests: the ingest parser and the run finders against plain-Python versions on random input."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sunledger.operators import performance
from sunledger.streaming import operators as stream_ops

from conftest import assert_same_rows

CHANNELS = ["ac_power", "poa_irradiance", "inverter_error_code", "ambient_temp"]
VALUES = ["0", "1", "-2", "3.5", "", "NaN", "NA", "null", "E13", "7", " 4"]
TIMES = ["2020-01-01 00:00:00", "2020-01-01T06:15:00", "2020-02-30 01:00:00", "2020-01-01 25:00:00", "n/a",
         "2020-03-01 12:00:60", "2021-12-31 23:59:59"]
SIDS = ["5", "x5", "", "+6"]


@st.composite
def deliveries(draw):
    """Made-up raw deliveries: random headers, suffixes, repeats, missing columns and bad values."""
    files = {}
    for n in range(draw(st.integers(1, 3))):
        cols = draw(st.lists(st.sampled_from(CHANNELS), min_size=0, max_size=4))
        if draw(st.booleans()):
            cols.append("system_id")
        cols.insert(draw(st.integers(0, len(cols))), "measured_on")
        header = [c if c in ("measured_on", "system_id") or draw(st.booleans())
                  else f"{c.upper() if draw(st.booleans()) else c}__{draw(st.integers(1, 99))}" for c in cols]
        lines = [",".join(header)]
        for _ in range(draw(st.integers(0, 4))):
            fields = []
            for c in cols:
                if c == "measured_on":
                    fields.append(draw(st.sampled_from(TIMES)))
                elif c == "system_id":
                    fields.append(draw(st.sampled_from(SIDS)))
                else:
                    fields.append(draw(st.sampled_from(VALUES)))
            if draw(st.integers(0, 5)) == 0:
                fields = fields[:-1]
            lines.append(",".join(fields))
        files[f"raw/system_id={draw(st.sampled_from(['3', '4', 'q']))}/year=2020/f{n}.csv"] = lines
    return files


def python_parse(files):
    """Plain-Python statement of the ingest rules."""
    readings, rejects = [], []
    for path, lines in files.items():
        raw = lines[0].split(",")
        names = [re.sub(r"__\d+$", "", n) for n in raw]
        kept = [i for i, n in enumerate(names) if [m.lower() for m in names].index(n.lower()) == i]
        pos = {names[i].lower(): i for i in kept}
        m = re.search(r"system_id=([^/\\]*)", path)
        for no, line in enumerate(lines[1:], start=2):
            f = line.split(",")
            if len(f) != len(raw):
                rejects.append((path, no, "field_count"))
                continue
            t = f[pos["measured_on"]]
            ts = None
            mt = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})", t)
            if mt:
                try:
                    ts = dt.datetime(*map(int, mt.groups()))
                except ValueError:
                    ts = None
            if ts is None:
                rejects.append((path, no, "bad_timestamp"))
                continue
            sid_text = f[pos["system_id"]] if "system_id" in pos else (m.group(1) if m else None)
            sid = int(sid_text) if sid_text is not None and re.fullmatch(r"[+-]?\d+", sid_text) else None
            if sid is None:
                rejects.append((path, no, "bad_system_id"))
                continue

            def num(c):
                if c not in pos:
                    return None
                v = f[pos[c]].strip()
                return float(v) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) else None

            code = num("inverter_error_code")
            status = "online" if "inverter_error_code" not in pos or code == 0 else "offline"
            readings.append((sid, ts, num("ac_power"), num("poa_irradiance"), code, status, path))
    return readings, rejects


def frame(spark, files):
    rows = [(p, i, line) for p, lines in files.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


@st.composite
def readings(draw):
    """Made-up readings with repeated timestamps, null statuses and offline runs over day boundaries."""
    base = dt.datetime(2020, 1, 1, 22, 0)
    rows = []
    for sid in range(1, draw(st.integers(1, 3)) + 1):
        for _ in range(draw(st.integers(1, 25))):
            t = base + dt.timedelta(minutes=15 * draw(st.integers(0, 40)))
            rows.append((sid, t, draw(st.sampled_from(["online", "offline", None, "Online"]))))
    return rows


def brute_episodes(rows):
    out = []
    for sid in sorted({r[0] for r in rows}):
        ts = sorted({r[1] for r in rows if r[0] == sid})
        off = {t: any(r[2] != "online" for r in rows if r[0] == sid and r[1] == t) for t in ts}
        i = 0
        while i < len(ts):
            if off[ts[i]]:
                j = i
                while j + 1 < len(ts) and off[ts[j + 1]]:
                    j += 1
                out.append((sid, ts[i], ts[j], j - i + 1, ts[j + 1] if j + 1 < len(ts) else None))
                i = j + 1
            else:
                i += 1
    return out


def brute_sessions(rows, gap=dt.timedelta(hours=1)):
    out = []
    for sid in sorted({r[0] for r in rows}):
        ts = sorted(r[1] for r in rows if r[0] == sid and r[2] != "online")
        if not ts:
            continue
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out.append((sid, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((sid, start, prev, n))
    return out


READINGS_DDL = ("system_id long, measured_on timestamp_ntz, ac_power double, poa_irradiance double, "
                "inverter_error_code double, status string")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings())
def test_runs_match_plain_python(spark, rows):
    df = spark.createDataFrame([(s, t, 1.0, 1.0, 0.0, st_) for s, t, st_ in rows], READINGS_DDL)
    episodes = [tuple(r) for r in performance.outage_episodes(df).collect()]
    assert_same_rows(episodes, brute_episodes(rows))
    half = len(rows) // 2
    parts = spark.createDataFrame([], stream_ops.SESSION_PARTS)
    for batch in (rows[:half], rows[half:]):
        parts = stream_ops.merge_session_parts(parts, stream_ops.offline_points(
            spark.createDataFrame([(s, t, 1.0, 1.0, 0.0, x) for s, t, x in batch], READINGS_DDL)))
    assert_same_rows([tuple(r) for r in stream_ops.joined_sessions(parts).collect()], brute_sessions(rows))
