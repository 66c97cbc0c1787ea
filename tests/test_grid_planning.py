"""Peaks, load and slack against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from builders import at, frame
from helpers import micros, sessions_by_loop

from gridtide.plans import grid_planning as gp
from gridtide.plans import jobs
from gridtide.sources import schemas
from gridtide.sources.tables import read_table

HOUR = 3_600_000_000
BLOCK = HOUR // 4
DAY = 24 * HOUR


def test_peaks_by_loop(spark, sf0001):
    notices = defaultdict(set)
    rows = set(micros(read_table(spark, sf0001, "evse_status"), "charger_id", "connector_id", "updated_at", "seq", "new_status"))
    rows = {r for r in rows if r[0] != -1 and r[1] is not None and r[4] is not None}
    for charger, connector, *rest in rows:
        notices[charger, connector].add(tuple(rest))
    end = max(r[2] for r in rows)
    area = dict(micros(read_table(spark, sf0001, "charger"), "id", "grid_area"))
    changes = defaultdict(lambda: defaultdict(int))
    for (charger, connector), own in notices.items():
        own = sorted(own)
        for (t, _, status), until in zip(own, [*(o[0] for o in own[1:]), end], strict=True):
            while connector != 0 and status.strip().lower() == "charging" and t < until:
                stop = min(until, t - t % DAY + DAY)
                changes[area.get(charger), t // DAY][t] += 1
                changes[area.get(charger), t // DAY][stop] -= 1
                t = stop
    want = {}
    for (grid_area, day), moments in changes.items():
        now, times = 0, sorted(moments)
        held, first = defaultdict(int), {}
        for t, later in zip(times, times[1:], strict=False):
            now += moments[t]
            held[now] += later - t
            first.setdefault(now, t)
        want[grid_area, dt.date(1970, 1, 1) + dt.timedelta(days=day)] = (max(held), first[max(held)], pytest.approx(held[max(held)] / 1e6))
    got = {r[:2]: r[2:] for r in micros(jobs.charging_peaks(spark, sf0001))}
    assert got == want and max(w[0] for w in want.values()) > 1


def test_peaks_of_connectors_that_take_turns(spark):
    notices = [
        (at(23, 30), 1, 1, "Charging", 1), (at(23, 40), 1, 1, " charging", 2), (at(23, 50), 1, 1, "Available", 3),
        (at(23, 50), 2, 1, "Charging", 4), (at(0, 10, day=dt.date(2026, 3, 6)), 2, 1, "Available", 5), (at(23, 0), 2, 0, "Charging", 6),
    ]
    got = gp.charging_peaks(frame(spark, schemas.EVSE_STATUS, notices), frame(spark, schemas.CHARGER, [])).orderBy("day")
    us = lambda moment: int(moment.timestamp()) * 1_000_000
    first, second = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
    assert micros(got) == [(None, first, 1, us(at(23, 30)), 1800.0), (None, second, 1, us(at(0, 0, day=second)), 600.0)]


def steps_by_loop(spark, root):
    for (vehicle, first), readings in sessions_by_loop(spark, root).items():
        known = [r for r in readings if r[3] is not None and 0 <= r[3] <= 100]
        for a, b in zip(known, known[1:], strict=False):
            if a[2] and b[2]:
                yield vehicle, first, a[0], b[0], a[3], b[3]


def test_load_by_loop(spark, sf0001):
    capacity = {}
    for vehicle, t, seq, kwh in micros(read_table(spark, sf0001, "vehicle_event"), "vehicle_id", "created_at", "seq", "battery_capacity_kwh"):
        if kwh is not None and kwh > 0:
            capacity[vehicle] = max(capacity.get(vehicle, (0, 0, 0)), (t, seq, kwh))
    area = dict(micros(read_table(spark, sf0001, "charger"), "id", "grid_area"))
    used = {r[:2]: r[2] for r in micros(jobs.session_charger_match(spark, sf0001))}
    vehicles, energy = defaultdict(set), defaultdict(float)
    for vehicle, first, since, until, low, high in steps_by_loop(spark, sf0001):
        for block in range(since - since % BLOCK, max(until, since + 1), BLOCK):
            share = (min(until, block + BLOCK) - max(since, block)) / (until - since) if until > since else 1
            key = area.get(used.get((vehicle, first))), block
            vehicles[key].add(vehicle)
            energy[key] += max(0, high - low) / 100 * share * capacity.get(vehicle, (0, 0, 0))[2]
    want = {k: (len(v), len(v - set(capacity)), pytest.approx(energy[k])) for k, v in vehicles.items()}
    got = {r[:2]: r[2:] for r in micros(jobs.grid_area_load(spark, sf0001))}
    assert got == want and any(energy.values())


def test_slack_by_loop(spark, sf0001):
    own, fleet = {}, defaultdict(lambda: [0, 0.0])
    for vehicle, band, _, gained, hours, rate in micros(jobs.charging_curve(spark, sf0001)):
        own[vehicle, band] = rate
        fleet[band][0] += gained
        fleet[band][1] += hours
    sessions = {r[:2]: r[2:] for r in micros(jobs.charge_sessions(spark, sf0001), "vehicle_id", "first_seq", "session_start", "level_start")}
    asked = defaultdict(list)
    for vehicle, first, ready, target in micros(jobs.ready_time_adherence(spark, sf0001), "vehicle_id", "first_seq", "deadline", "target_soc"):
        asked[vehicle, first].append((ready is None, ready or 0, -target if target is not None else -(10**9)))
    want = {}
    for key, choices in asked.items():
        none, ready, target = min(choices)
        start, level = sessions[key]
        target = None if target == -(10**9) else -target
        needed = 0.0 if target is not None and level is not None and 0 <= level <= 100 else None
        for percent in range(level, target) if needed is not None else ():
            band = percent - percent % 10
            rate = own.get((key[0], band), 0)
            if rate <= 0:
                rate = fleet[band][0] / fleet[band][1] if fleet[band][1] else 0
            if rate <= 0 or percent > 100:
                needed = None
                break
            needed += 1 / rate
        slack = None if none or needed is None else (ready - start) / HOUR - needed
        want[key] = (None if none else ready, target, *(None if v is None else pytest.approx(v) for v in (needed, slack)))
    got = {r[:2]: r[2:] for r in micros(jobs.charging_slack(spark, sf0001))}
    assert got == want and any(w[3] is not None for w in want.values())
