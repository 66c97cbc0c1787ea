"""Approximate aggregates stay within their stated error; learned outputs obey their laws."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtide.functions.aggregates import bool_mode
from gridtide.operators import resample as rs
from gridtide.plans import jobs


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("vehicle_event", "heartbeat"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _within_rank(values, got, q):
    n = len(values)
    slack = math.ceil(0.01 * n)
    target = math.ceil(q * n)
    lo = min(max(target - slack, 1), n)
    hi = min(max(target + slack, 1), n)
    return values[lo - 1] <= got <= values[hi - 1]


def test_battery_level_quantiles(spark, sf001):
    got = {r.vehicle_id: r for r in jobs.battery_level_quantiles(spark, sf001).collect()}
    rows = _duck(sf001, "SELECT vehicle_id, list(battery_level_pct ORDER BY battery_level_pct) FROM "
                        "(SELECT DISTINCT * FROM vehicle_event) WHERE battery_level_pct IS NOT NULL GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for vid, values in rows:
        g = got[vid]
        assert g.n_levels == len(values)
        assert g.p10 <= g.p50 <= g.p90
        for q, v in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            assert _within_rank(values, v, q)


def test_heartbeat_gap_quantiles(spark, sf001):
    got = {r.charger_id: r for r in jobs.heartbeat_gap_quantiles(spark, sf001).collect()}
    rows = _duck(sf001, """
        SELECT charger_id, list(g ORDER BY g) FROM (
          SELECT charger_id, (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY charger_id ORDER BY t))) / 1e6 AS g
          FROM (SELECT DISTINCT charger_id, recorded_at AS t FROM heartbeat WHERE charger_id <> -1))
        WHERE g IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for cid, values in rows:
        g = got[cid]
        assert g.n_gaps == len(values)
        assert g.p50 <= g.p90 <= g.p99
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert _within_rank(values, v, q)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_distinct_vehicles_daily(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    got = {r.day.isoformat(): r.n_vehicles for r in jobs.distinct_vehicles_daily(spark, root).collect()}
    rows = _duck(root, "SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE)::VARCHAR, count(DISTINCT vehicle_id) "
                        "FROM vehicle_event GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for day, exact in rows:
        if exact < 100:
            assert got[day] == exact
        else:
            assert abs(got[day] - exact) <= 0.05 * exact


def test_profile_clusters_law(spark, sf001):
    pdf = jobs.plugin_profile_clusters(spark, sf001).toPandas()
    assert set(pdf.cluster) == set(range(min(4, len(pdf))))
    p = np.array(pdf.profile.tolist())
    assert p.shape[1] == 24
    lab = pdf.cluster.to_numpy()
    centers = np.array([p[lab == k].mean(0) for k in range(lab.max() + 1)])
    d = ((p[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(p)), lab]
    assert np.all(own <= d.min(1) * (1 + 1e-6) + 1e-12)


def test_plugin_forecast_beats_baseline(spark, sf001):
    x = jobs._x(spark, sf001)
    fc = jobs.plugin_forecast(spark, sf001)
    truth = rs.time_bucket(jobs._events(x), ["vehicle_id"], "created_at", {"y": bool_mode("is_plugged_in")})
    truth = truth.where((F.col("time_block") >= F.lit("2026-03-10 00:00:00").cast("timestamp")) & F.col("y").isNotNull())
    train = x.vehicle_event.dropDuplicates(["seq"]).where(
        (F.col("created_at") < F.lit("2026-03-10 00:00:00").cast("timestamp")) & F.col("is_plugged_in").isNotNull()
    )
    base = train.groupBy("vehicle_id").agg(F.avg(F.col("is_plugged_in").cast("double")).alias("pb"))
    j = truth.join(fc, ["vehicle_id", "time_block"], "left").join(base, "vehicle_id", "left").toPandas()
    assert j.p_plugged.notna().all() and fc.count() == truth.count()
    assert ((j.p_plugged >= 0) & (j.p_plugged <= 1)).all()
    y = j.y.astype(float).to_numpy()

    def loss(p):
        p = np.clip(p, 0.001, 0.999)
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    assert loss(j.p_plugged.to_numpy()) < loss(j.pb.fillna(0.5).to_numpy())
