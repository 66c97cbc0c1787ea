"""Session energy against a brute-force per-vehicle computation in pandas."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from gridtide.plans import jobs


def _brute(root):
    df = duckdb.sql(f"SELECT DISTINCT * FROM read_parquet('{root}/vehicle_event.parquet') "
                    "WHERE is_plugged_in IS NOT NULL").df()
    df = df.sort_values(["vehicle_id", "created_at", "seq"])
    out = {}
    for vid, g in df.groupby("vehicle_id", sort=False):
        current = None
        for r in g.itertuples():
            if not bool(r.is_plugged_in):
                current = None
                continue
            if current is None:
                current = {"first_seq": r.seq, "levels": [], "caps": []}
                out[(vid, r.seq)] = current
            if not pd.isna(r.battery_level_pct):
                current["levels"].append(int(r.battery_level_pct))
            if not pd.isna(r.battery_capacity_kwh):
                current["caps"].append(float(r.battery_capacity_kwh))
    res = {}
    for k, s in out.items():
        lo = s["levels"][0] if s["levels"] else None
        hi = s["levels"][-1] if s["levels"] else None
        cap = s["caps"][-1] if s["caps"] else None
        e = None
        if lo is not None and hi is not None and cap is not None:
            e = (min(100, max(0, hi)) - min(100, max(0, lo))) / 100.0 * cap
        res[k] = (lo, hi, cap, e)
    return res


def test_session_energy_matches_brute_force(spark, sf0001):
    got = {(r.vehicle_id, r.first_seq): (r.level_start, r.level_end, r.capacity_kwh, r.energy_kwh)
           for r in jobs.session_energy(spark, sf0001).collect()}
    want = _brute(sf0001)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[:2] == w[:2]
        for a, b in zip(g[2:], w[2:]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
