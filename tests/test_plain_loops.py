"""Pairs, connectivity and clusters against plain loops over a small extract."""

from __future__ import annotations

from collections import defaultdict

import pytest
from builders import at, beats_every, sources
from pyspark.sql import functions as F

from gridtide.plans import charging as ch
from gridtide.plans import habits, jobs
from gridtide.sources.tables import read_table

TIMEOUT_US = 30_000_000


def test_pairs_by_loop(spark, sf0001):
    chargers = read_table(spark, sf0001, "charger").where("removed_at IS NULL AND id != -1").collect()
    by_account = defaultdict(list)
    for v in read_table(spark, sf0001, "vehicle").where("account_id IS NOT NULL").collect():
        by_account[v["account_id"]].append(v)
    want = []
    for c in chargers:
        own = by_account.get(c["account_id"], [])
        want += [(c["id"], v["id"]) for v in own if v["removed_at"] is None] if own else [(c["id"], -1)]
    want.sort()
    got = sorted((r["charger_id"], r["vehicle_id"] or -1) for r in jobs.charger_vehicle_pairs(spark, sf0001).collect())
    assert got == want


def test_edges_by_loop(spark, sf0001):
    edges = jobs.connectivity_edges(spark, sf0001)
    at = next(n for n, kind in edges.dtypes if kind == "timestamp")
    got = {(r[0], r[1], r[2]) for r in edges.select("charger_id", F.unix_micros(at), "is_charger_connected").collect()}
    beats = defaultdict(set)
    for r in jobs.heartbeat_neighbours(spark, sf0001).select("charger_id", F.unix_micros("recorded_at")).collect():
        beats[r[0]].add(r[1])
    want = set()
    for charger, times in beats.items():
        last = None
        for t in sorted(times):
            if last is None or t - last > TIMEOUT_US:
                want.add((charger, t, True))
                if last is not None:
                    want.add((charger, last + TIMEOUT_US, False))
            last = t
        want.add((charger, last + TIMEOUT_US, False))
    assert got == want


@pytest.mark.parametrize("kinds", [[], [0], [0, 0], [0, 1, 2], [0, 0, 0, 1, 1], [0, 0, 0, 0, 0]])
def test_clusters_of_few_profiles(spark, kinds):
    rows = [(i, [float(k == h) for h in range(24)]) for i, k in enumerate(kinds)]
    got = habits.cluster_profiles(spark.createDataFrame(rows, "vehicle_id long, profile array<double>")).collect()
    assert len(got) == len(kinds) and {r["cluster"] for r in got} == set(range(min(4, len(kinds))))
    for label in {r["cluster"] for r in got}:
        assert len({tuple(r["profile"]) for r in got if r["cluster"] == label}) == 1


def micros(df, *names) -> list[tuple]:
    kinds = dict(df.dtypes)
    return [tuple(r) for r in df.select(*[F.unix_micros(n) if kinds[n] == "timestamp" else F.col(n) for n in names or df.columns]).collect()]


def test_neighbours_by_loop(spark, sf0001):
    lo, hi = 1_772_409_600_000_000, 1_773_273_600_000_000
    beats = defaultdict(list)
    for charger, t in micros(read_table(spark, sf0001, "heartbeat"), "charger_id", "recorded_at"):
        if charger != -1 and lo <= t <= hi:
            beats[charger].append(t)
    want = []
    for charger, times in beats.items():
        times.sort()
        want += [(charger, t, p, n) for t, p, n in zip(times, [None, *times], [*times[1:], None])]
    assert sorted(micros(jobs.heartbeat_neighbours(spark, sf0001)), key=str) == sorted(want, key=str)


def test_enriched_readings_and_coverage_by_loop(spark, sf0001):
    lo, hi = 1_772_409_600_000_000, 1_773_273_600_000_000
    pairs = defaultdict(list)
    for charger, serial, vehicle, *rest in micros(jobs.charger_vehicle_pairs(spark, sf0001)):
        pairs[vehicle].append((charger, serial, vehicle, *rest))
    want, blocks = [], defaultdict(set)
    for t, vehicle, plugged, charging, full, level, capacity, seq in micros(read_table(spark, sf0001, "vehicle_event")):
        if lo <= t <= hi:
            for pair in pairs[vehicle]:
                want.append((t, *pair, plugged, charging, full, level, capacity, seq))
                blocks[pair[0], vehicle].add(t // 900_000_000)
    assert sorted(micros(jobs.enrich_vehicle_events(spark, sf0001)), key=str) == sorted(want, key=str)
    spans = {k: (max(b) - min(b) + 1, len(b)) for k, b in blocks.items()}
    assert {r[:2]: r[2:] for r in micros(jobs.grid_coverage(spark, sf0001))} == {k: (n, m, m / n) for k, (n, m) in spans.items()}


def test_blocks_beside_preferences_by_loop(spark, sf0001):
    left, right = micros(jobs.vehicle_blocks(spark, sf0001)), micros(jobs.schedule_blocks(spark, sf0001), "time_block", "serial_id", "ready_time", "target_soc")
    known = {r[:2]: r[2:] for r in right}
    want = [(*r, *known.get((r[0], r[3]), (None, None))) for r in left]
    met = {(r[0], r[3]) for r in left}
    want += [(t, None, None, serial, *[None] * 8, *rest) for t, serial, *rest in right if (t, serial) not in met]
    assert sorted(micros(jobs.schedule_outer_join(spark, sf0001)), key=str) == sorted(want, key=str)


def test_filled_blocks_equal_the_fills_of_the_joined_table(spark, sf0001):
    want = ch.fill_gaps(jobs.connectivity_left_join(spark, sf0001))
    got = jobs.fill_gaps(spark, sf0001)
    assert sorted(micros(got), key=str) == sorted(micros(want, *got.columns), key=str)


def test_vehicles_by_area_by_loop(spark, sf0001):
    groups = defaultdict(lambda: (set(), set(), set()))
    for area, t, vehicle, plugged, charging in micros(jobs.charging_dataset(spark, sf0001), "price_area", "time_block", "vehicle_id", "is_plugged_in", "is_charging"):
        for own, belongs in zip(groups[area, t], (True, plugged, charging), strict=True):
            if belongs:
                own.add(vehicle)
    assert {r[:2]: r[2:] for r in micros(jobs.charging_vehicles_by_area(spark, sf0001))} == {k: tuple(map(len, v)) for k, v in groups.items()}


def two_connectors(spark) -> ch.Sources:
    """One made-up charger with two connectors and a vehicle that reports from 9:50 to 10:40."""
    readings = [(at(9, 50), 11, True, True, False, 40, None, 1), (at(10, 5), 11, True, True, False, None, 60.0, 2), (at(10, 40), 11, False, False, False, 70, None, 3)]
    notices = [
        (at(10, 1), 1, 1, "Charging", 1), (at(10, 12), 1, 1, "Faulted", 2), (at(10, 13), 1, 1, "Faulted", 3), (at(10, 20), 1, 1, "Finishing", 6),
        (at(10, 2), 1, 2, "Available", 4), (at(10, 20), 1, 2, "Reserved", 5),
    ]
    return sources(spark, [(1, "SN1", 100, "DK1", 381, 60.0, None)], [(11, 100, None)], readings, notices, beats_every(1, at(10, 0), at(10, 20)))


COLUMNS = ("time_block", "connector_id", "status", "is_charger_connected", "battery_level_pct", "target_soc_min")


def test_two_connectors_multiply_rows_and_fill_in_order(spark):
    ds = ch.charging_dataset(two_connectors(spark), "2026-03-05T12:00:00", 1)
    got = sorted((r[0] // 60_000_000 % 1440 - 600, *r[1:]) for r in micros(ds, *COLUMNS[:5]))
    # before the first notice and after the last one there is one row; it takes its values from its neighbour in (block, connector) order
    assert got == [
        (-15, 1, "Faulted", False, 40), (0, 1, "Faulted", True, 40), (0, 2, "Available", True, 40),
        (15, 1, "Finishing", False, 40), (15, 2, "Reserved", False, 40), (30, 2, "Reserved", False, 70),
    ]


def test_documented_rules_together(spark):
    src = two_connectors(spark)
    ds = ch.charging_dataset(src, "2026-03-05T12:00:00", 1, status_rule="longest", connectivity_rule="duration", defaults=True)
    got = sorted((r[0] // 60_000_000 % 1440 - 600, *r[1:]) for r in micros(ds, *COLUMNS))
    assert got == [
        (-15, 1, "Charging", False, 40, 80), (0, 1, "Charging", True, 40, 80), (0, 2, "Available", True, 40, 80),
        (15, 1, "Finishing", False, 40, 80), (15, 2, "Reserved", False, 40, 80), (30, 2, "Reserved", False, 70, 80),
    ]


def test_all_history_reaches_back(spark, sf0001):
    first = micros(read_table(spark, sf0001, "vehicle_event").agg(F.min("created_at").alias("t")))[0][0]
    whole, window = ({r[:4]: r for r in micros(job(spark, sf0001), "time_block", "charger_id", "vehicle_id", "connector_id")} for job in (jobs.charging_dataset_all_history, jobs.charging_dataset))
    assert min(k[0] for k in whole) < min(k[0] for k in window) and min(k[0] for k in whole) >= first - 900_000_000
    assert {k[:3] for k in window} <= {k[:3] for k in whole}
