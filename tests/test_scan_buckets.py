"""The skew-safe scans give the same answer whatever the bucket width (bucket edges repaired)."""

from __future__ import annotations

from helpers import spark_rows

from gridtide.operators import liveness
from gridtide.operators.runs import label_runs, run_bounds
from gridtide.plans import jobs


def _sorted(df):
    _, rows = spark_rows(df)
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_heartbeat_scans_with_tiny_buckets(spark, sf0001):
    beats = jobs._x(spark, sf0001).heartbeat.where("charger_id <> -1")
    for op in (liveness.heartbeat_neighbours, liveness.heartbeat_runs, liveness.connectivity_edges, liveness.charger_outages):
        wide = _sorted(op(beats))
        for width in (20, 60):
            assert _sorted(op(beats, bucket_seconds=width)) == wide, (op.__name__, width)


def test_session_runs_with_tiny_buckets(spark, sf0001):
    ev = jobs._x(spark, sf0001).vehicle_event.dropDuplicates(["seq"]).where("is_plugged_in IS NOT NULL")
    ev = ev.select("vehicle_id", "created_at", "seq", "is_plugged_in")

    def runs(width):
        lab = label_runs(ev, ["vehicle_id"], "created_at", "seq", "is_plugged_in", bucket_seconds=width)
        return _sorted(run_bounds(lab, ["vehicle_id"], "created_at", "seq"))

    assert runs(30) == runs(3600)
