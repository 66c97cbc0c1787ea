"""Charger matches, charging speed, forecasts and dataset control against plain loops and held-out days."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pytest
from builders import at, frame, sources
from helpers import micros, sessions_by_loop
from pyspark.sql import functions as F

from gridtide.functions.timeblocks import ts_literal
from gridtide.plans import charging as ch
from gridtide.plans import charging_behaviour as cb
from gridtide.plans import dataset_control as dc
from gridtide.plans import departures, jobs, rebuild, reports
from gridtide.sources import schemas
from gridtide.sources.tables import read_table

HOUR = 3_600_000_000


def test_matches_by_loop(spark, sf0001):
    notices = defaultdict(set)
    every = set(micros(read_table(spark, sf0001, "evse_status"), "charger_id", "connector_id", "updated_at", "seq", "new_status"))
    every = {r for r in every if r[0] != -1 and r[1] is not None and r[4] is not None}
    for charger, connector, *rest in every:
        notices[charger, connector].add(tuple(rest))
    end = max(r[2] for r in every)
    pairs = defaultdict(set)
    for charger, vehicle in micros(jobs.charger_vehicle_pairs(spark, sf0001), "charger_id", "vehicle_id"):
        pairs[vehicle].add(charger)
    want = {}
    for (vehicle, first), readings in sessions_by_loop(spark, sf0001).items():
        start, stop = readings[0][0], readings[-1][0]
        if stop <= start or not pairs[vehicle]:
            continue
        best = (0, None, None)
        for (charger, connector), own in sorted(notices.items()):
            if charger not in pairs[vehicle] or connector == 0:
                continue
            own, held = sorted(own), 0
            for (t, _, status), later in zip(own, [*(o[0] for o in own[1:]), end], strict=True):
                if status.strip().lower() in ("preparing", "charging", "suspendedev", "suspendedevse", "finishing"):
                    held += max(0, min(stop, later) - max(start, t))
            if held > best[0]:
                best = (held, charger, connector)
        want[vehicle, first] = (best[1], best[2], best[0] / 1e6)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.session_charger_match(spark, sf0001).collect()}
    assert got == want and any(w[0] for w in want.values())


@pytest.mark.parametrize("swapped", [False, True])
def test_equal_times_go_to_the_smaller_charger(spark, swapped):
    ids = (9, 4) if swapped else (4, 9)
    sessions = spark.createDataFrame([(11, 1, at(10, 0), at(13, 30)), (12, 2, at(10, 0), at(11, 0)), (11, 3, at(14, 0), at(14, 0))], "vehicle_id long, first_seq long, session_start timestamp, session_end timestamp")
    pairs = spark.createDataFrame([(4, 11), (9, 11), (9, None)], "charger_id long, vehicle_id long")
    notices = [(at(9, 0), ids[0], 2, " charging ", 1), (at(12, 0), ids[0], 2, "Available", 2), (at(9, 0), ids[1], 1, "Finishing", 3), (at(12, 0), ids[1], 1, "Faulted", 4), (at(9, 0), 4, 0, "Charging", 5)]
    got = cb.session_charger_match(sessions, pairs, frame(spark, schemas.EVSE_STATUS, notices)).collect()
    assert [tuple(r) for r in got] == [(11, 1, 4, 1 if swapped else 2, 7200.0)]


def test_curve_by_loop(spark, sf0001):
    sums = defaultdict(lambda: [0, 0, 0])
    for (vehicle, _), readings in sessions_by_loop(spark, sf0001).items():
        good = [r for r in readings if r[3] is not None and 0 <= r[3] <= 100]
        for a, b in zip(good, good[1:]):
            if a[2] and b[2]:
                band = sums[vehicle, a[3] // 10 * 10]
                band[0] += 1
                band[1] += b[3] - a[3]
                band[2] += b[0] - a[0]
    want = {k: (n, gain, us / HOUR, gain / (us / HOUR)) for k, (n, gain, us) in sums.items() if us}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.charging_curve(spark, sf0001).collect()}
    assert set(got) == set(want) and len(want) > 10
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_departures_beat_a_constant_wait(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    cut, until = 1_773_100_800_000_000, 1_773_273_600_000_000
    rows = sorted({r for r in micros(read_table(spark, root, "vehicle_event"), "vehicle_id", "created_at", "seq", "is_plugged_in") if r[3] is not None and r[1] < until})
    waits, ends, run = [], {}, []
    for row, later in zip(rows, [*rows[1:], (None,) * 4], strict=True):
        if not row[3]:
            continue
        run.append(row)
        if later[0] != row[0] or not later[3]:
            if later[0] == row[0] and later[1] < cut:
                waits += [row[1] - r[1] for r in run]
            if run[0][1] >= cut:
                ends |= {r[2]: (r[1], row[1] if later[0] == row[0] else None) for r in run}
            run = []
    constant = sorted(waits)[len(waits) // 2]
    got = {r[0]: r[1:] for r in micros(jobs.departure_time_forecast(spark, root), "seq", "created_at", "departure_at")}
    assert set(got) == set(ends) and all(leaves >= now for now, leaves in got.values())
    known = {seq: (now, end) for seq, (now, end) in ends.items() if end is not None}
    assert sum(abs(got[s][1] - end) for s, (_, end) in known.items()) < 0.95 * sum(abs(now + constant - end) for now, end in known.values())


def test_later_readings_change_no_departure(spark, sf001):
    ev = read_table(spark, sf001, "vehicle_event")
    until = "2026-03-12T00:00:00"
    whole = {r[0]: r for r in micros(departures.departure_forecast(ev, jobs.FORECAST_FROM, until))}
    noon = ts_literal("2026-03-10T20:00:00")
    early = {r[0]: r for r in micros(departures.departure_forecast(ev.where(F.col("created_at") <= noon), jobs.FORECAST_FROM, until))}
    assert early and all(whole[seq] == row for seq, row in early.items())
    assert departures.departure_forecast(ev.limit(0), jobs.FORECAST_FROM, until).count() == 0


def test_load_forecast_beats_the_area_mean(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    src = jobs._sources(jobs._x(spark, root))
    truth = {r[:2]: r[2] for r in micros(jobs.charging_vehicles_by_area(spark, root), "price_area", "time_block", "n_charging")}
    train = micros(reports.charging_vehicles_by_area(ch.charging_dataset(src, jobs.FORECAST_FROM, 8, ordered=False)), "price_area", "n_charging")
    of_area = defaultdict(list)
    for area, n in train:
        of_area[area].append(n)
    got = {r[:2]: r[2] for r in micros(jobs.charging_load_forecast(spark, root), "price_area", "time_block", "expected_charging")}
    assert len(got) == 192 * len(of_area) and {a for a, _ in got} == set(of_area) and min(got.values()) >= 0
    mean = {a: sum(x) / len(x) for a, x in of_area.items()}
    assert sum((n - truth.get(k, 0)) ** 2 for k, n in got.items()) < sum((mean[k[0]] - truth.get(k, 0)) ** 2 for k in got)


def test_forecast_of_an_area_without_a_name(spark):
    rows = [(None, at(h, m), 4) for h in range(24) for m in (0, 15, 30, 45)] + [("DK1", at(3, 0), 2)]
    known = spark.createDataFrame([*rows, ("DK1", at(3, 15, day=at(0, 0).date().replace(day=9)), 99)], "price_area string, time_block timestamp, n_charging long")
    got = cb.load_forecast(known, "2026-03-06T00:00:00", days=1).collect()
    assert len(got) == 192 and {round(r["expected_charging"], 9) for r in got} == {4.0, 2.0}


def dataset(spark, *changes: dict):
    usual = {"time_block": at(10, 0), "charger_id": 1, "vehicle_id": 11, "price_area": "DK1", "battery_level_pct": 50, "is_plugged_in": True, "ready_time": "7:30", "status": "Charging"}
    return frame(spark, schemas.CHARGING_DATASET, [tuple({**usual, **c}.get(n) for n in ch.DATASET_COLUMNS) for c in changes])


def test_rules_on_odd_values(spark):
    ds = dataset(
        spark, {}, {"price_area": "dk1", "time_block": at(9, 0)}, {"price_area": None, "battery_level_pct": 101, "ready_time": "24:00"},
        {"ready_time": "08:00\n", "status": "Charging "}, {"ready_time": "00:59", "status": "Available"}, {"is_plugged_in": None, "status": "Available"}, {"charger_id": 2, "target_soc_min": -1},
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in dc.violations(ds).collect()}
    assert got == {("price_area", 1): (5, 1), ("battery_level_pct", 1): (6, 1), ("ready_time", 1): (6, 2), ("status", 1): (6, 1), ("plugged_while_available", 1): (5, 1), ("target_soc_min", 2): (1, 1)}
    assert sorted(r["broken_rules"] for r in dc.rejected_rows(ds).collect()) == [["battery_level_pct", "ready_time"], ["plugged_while_available"], ["price_area"], ["ready_time", "status"], ["target_soc_min"]]


def test_violations_by_loop(spark, sf0001):
    rows = [dict(zip(ch.DATASET_COLUMNS, r, strict=True)) for r in micros(jobs.charging_dataset(spark, sf0001))]
    good = {
        "price_area": lambda v: v in ("DK1", "DK2"), "battery_level_pct": lambda v: 0 <= v <= 100, "target_soc_min": lambda v: 0 <= v <= 100,
        "ready_time": lambda v: bool(re.fullmatch("[0-9]{1,2}:[0-9]{2}", v)) and int(v.split(":")[0]) < 24 and int(v.split(":")[1]) < 60, "status": lambda v: v in dc.STATUSES,
    }
    want = defaultdict(lambda: [0, []])
    for r in rows:
        for rule in [*good, "plugged_while_available"]:
            columns = [rule] if rule in good else ["is_plugged_in", "status"]
            if all(r[c] is not None for c in columns):
                want[rule, r["charger_id"]][0] += 1
                if not good[rule](r[rule]) if rule in good else r["is_plugged_in"] and r["status"] == "Available":
                    want[rule, r["charger_id"]][1].append(r["time_block"])
    want = {k: (n, len(bad), min(bad), max(bad)) for k, (n, bad) in want.items() if bad}
    assert {r[:2]: r[2:] for r in micros(jobs.charging_dataset_checks(spark, sf0001))} == want and want


def test_revisions_turn_the_old_build_into_the_new(spark, sf0001):
    src, before = jobs._sources(jobs._x(spark, sf0001)), ts_literal("2026-03-11T00:00:00")
    old, new = ({(r[0], r[1], r[2], r[3]): r for r in micros(ch.charging_dataset(src, d, n).where(F.col("time_block") < before))} for d, n in (("2026-03-11T00:00:00", 9), (jobs.REFERENCE_DATE, 10)))
    for change, columns, *row in micros(jobs.charging_dataset_revisions(spark, sf0001)):
        key, row = tuple(row[:4]), tuple(row)
        if change == "removed":
            assert old.pop(key) == row
        else:
            assert (key in old) == (change == "changed")
            assert columns == [c for c, a, b in zip(ch.DATASET_COLUMNS, old.get(key, row), row, strict=True) if a != b]
            old[key] = row
    assert old == new


def test_revisions_of_rows_without_a_connector(spark):
    old = dataset(spark, {}, {"charger_id": 2}, {"charger_id": 3, "connector_id": 1})
    new = dataset(spark, {"status": None, "battery_level_pct": 51}, {"charger_id": 2}, {"charger_id": 3, "connector_id": 2})
    got = sorted((r["change"], r["changed_columns"], r["charger_id"], r["connector_id"], r["status"]) for r in dc.revisions(old, new).collect())
    assert got == [("added", [], 3, 2, "Charging"), ("changed", ["battery_level_pct", "status"], 1, None, None), ("removed", [], 3, 1, "Charging")]


def test_revisions_by_whole_builds_around_the_end(spark):
    rng, end = random.Random(4), at(6, 0)
    moments = [end + dt.timedelta(minutes=m) for m in (-100, -61, -45, -31, -16, -15, -7, 0, 0, 0, 3, 14, 15, 40, 90)]
    flag, numbers = [True, False, None], range(12)
    some = {n: sorted(rng.sample(moments, rng.randint(1, 5))) for n in range(36)}
    rows = {
        "charger": {"id": lambda n: n, "account_id": lambda n: n, "serial_id": lambda n: f"S{n}"},
        "vehicle": {"id": lambda n: 100 + n, "account_id": lambda n: n},
    }
    tables = [[tuple(make.get(f.name, lambda n: None)(n) for f in schema) for n in numbers] for make, schema in ((rows["charger"], schemas.CHARGER), (rows["vehicle"], schemas.VEHICLE))]
    event = {"is_plugged_in": lambda: rng.choice(flag), "is_charging": lambda: rng.choice(flag), "battery_level_pct": lambda: rng.choice([None, None, 20, 70])}
    events = [tuple({"vehicle_id": 100 + n, "created_at": t, "seq": k}.get(f.name, event.get(f.name, lambda: None)()) for f in schemas.VEHICLE_EVENT) for n in numbers for k, t in enumerate(some[n])]
    statuses = [
        tuple({"charger_id": n, "connector_id": c, "updated_at": t, "seq": k, "new_status": rng.choice(["Available", "Charging"])}.get(f.name) for f in schemas.EVSE_STATUS)
        for n in numbers for c in (1, 2) if rng.random() < 0.8 for k, t in enumerate(some[12 * c + n])
    ]
    beats = [(n, t + dt.timedelta(seconds=s)) for n in numbers[2:] for t in rng.sample(moments, 3) for s in (-20, 0, 20)]
    src = sources(spark, *tables, events, statuses, beats)
    windows = [ch.HistoryWindow(None, end), ch.HistoryWindow(None, end + dt.timedelta(days=1))]
    builds = [ch.charging_dataset(src, w.hi, None, ordered=False).where(F.col("time_block") < ts_literal(end)) for w in windows]
    want = sorted(micros(dc.revisions(*builds)), key=repr)
    differing = rebuild.differing_rows(src, *windows)
    assert sorted(micros(dc.revisions(*differing)), key=repr) == want
    assert {r[0] for r in want} == {"added", "removed", "changed"}
    assert sum(d.count() for d in differing) < sum(b.count() for b in builds)
