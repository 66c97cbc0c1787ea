"""Departure planning jobs: deadlines, adherence and forecasts keep their stated rules."""

from __future__ import annotations

import datetime as dt

from builders import at, frame, log_frame
from pyspark.sql import functions as F

from gridtide.plans import charging as ch
from gridtide.plans import departures, jobs
from gridtide.sources import schemas

MARKER = "Updated eco mode data fetched successfully"


def test_adherence_on_a_small_case(spark):
    # one made-up vehicle: plugged 18:00-06:30 next day, reaching 80% at 23:00
    day2 = dt.date(2026, 3, 6)
    ev = frame(spark, schemas.VEHICLE_EVENT, [
        (at(17, 0), 11, False, False, False, 30, 60.0, 1),
        (at(18, 0), 11, True, True, False, 30, 60.0, 2),
        (at(23, 0), 11, True, True, False, 80, 60.0, 3),
        (at(6, 30, day=day2), 11, True, False, True, 95, 60.0, 4),
        (at(7, 0, day=day2), 11, False, False, False, 95, 60.0, 5),
    ])
    pairs = ch.charger_vehicle_pairs(
        frame(spark, schemas.CHARGER, [(1, "SN1", 100, "DK1", 1, None, None)]),
        frame(spark, schemas.VEHICLE, [(11, 100, None)]),
    )
    prefs = ch.parsed_preferences(log_frame(spark, [
        f"[05.03.2026 12:00:00] chid: SN1 {MARKER} (eco) 6:00 int32=80",
        f"[05.03.2026 19:00:00] chid: SN1 {MARKER} (eco) 7:30 int32=99",
    ]))
    rows = departures.ready_time_adherence(ev, pairs, prefs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.first_seq, r.ready_time, r.target_soc, r.target_met) == (2, "6:00", 80, True)
    assert r.deadline.astimezone(dt.timezone.utc) == at(6, 0, day=day2)
    assert r.reached_at.astimezone(dt.timezone.utc) == at(23, 0)


def test_adherence_rules_on_extract(spark, sf001):
    df = jobs.ready_time_adherence(spark, sf001)
    bad = df.where(
        (F.col("deadline") < F.col("session_start"))
        | (F.unix_micros("deadline") - F.unix_micros("session_start") >= F.lit(86_400_000_000))
        | (F.col("target_met").isNull() != (F.col("deadline").isNull() | F.col("target_soc").isNull()))
    )
    assert bad.count() == 0
    sessions = jobs.charge_sessions(spark, sf001)
    assert df.select("vehicle_id", "first_seq").distinct().join(sessions, ["vehicle_id", "first_seq"], "left_anti").count() == 0
