"""Hand-worked cases: small inputs whose expected output is worked out by reading the rules."""

from __future__ import annotations

import datetime as dt

from builders import at, beats_every, frame, log_frame, sources
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gridtide.operators import liveness, logs
from gridtide.plans import charging as ch
from gridtide.sources import schemas

MARKER = logs.PREFERENCE_MARKER


def _utc(v):
    # collect() returns naive local datetimes; make them comparable with aware UTC values
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc)
    return v


def _rows(df, *cols):
    return [tuple(_utc(v) for v in r) for r in df.orderBy(*cols).select(*cols).collect()]


def test_edges_and_exact_timeout(spark):
    beats = frame(spark, schemas.HEARTBEAT, [(7, at(10, 0, 0)), (7, at(10, 0, 30)), (7, at(10, 1, 1))])
    edges = liveness.connectivity_edges(beats)
    assert _rows(edges, "at", "is_charger_connected") == [
        (at(10, 0, 0), True), (at(10, 1, 0), False), (at(10, 1, 1), True), (at(10, 1, 31), False),
    ]


def test_repeated_beats_add_no_edges(spark):
    rows = [(7, at(10, 0, 0)), (7, at(10, 0, 0)), (7, at(10, 0, 20)), (7, at(10, 0, 20))]
    edges = liveness.connectivity_edges(frame(spark, schemas.HEARTBEAT, rows))
    assert _rows(edges, "at", "is_charger_connected") == [(at(10, 0, 0), True), (at(10, 0, 50), False)]
    runs = liveness.heartbeat_runs(frame(spark, schemas.HEARTBEAT, rows))
    assert _rows(runs, "run_start", "run_end", "n_beats") == [(at(10, 0, 0), at(10, 0, 20), 4)]


def _c2_events(vehicle_id=11):
    # (time, battery level, charging) readings of one vehicle.
    return [
        (at(10, 1), vehicle_id, True, True, False, 40, 75.0, 1),
        (at(10, 16), vehicle_id, True, True, False, 50, 75.0, 2),
        (at(10, 29, 59.9), vehicle_id, True, False, False, None, 75.0, 3),
        (at(11, 0), vehicle_id, True, None, False, 70, 75.0, 4),
    ]


def test_resampling_last_keeps_null_and_tie_is_false(spark):
    ev = frame(spark, schemas.VEHICLE_EVENT, _c2_events())
    blocks = ch.vehicle_state_blocks(ev)
    got = _rows(blocks, "time_block", "battery_level_pct", "is_charging")
    assert got == [
        (at(10, 0), 40, True), (at(10, 15), 40, False), (at(10, 30), 40, False), (at(10, 45), 40, False),
        (at(11, 0), 70, False),
    ]
    raw = ch.vehicle_state_blocks(ev, densify=False, fill=False)
    assert _rows(raw, "time_block", "battery_level_pct") == [(at(10, 0), 40), (at(10, 15), None), (at(11, 0), 70)]


def test_frequent_against_longest_status(spark):
    rows = [
        (at(10, 0), 5, 1, "Charging", 1),
        (at(10, 13), 5, 1, "Faulted", 2),
        (at(10, 14), 5, 1, "Faulted", 3),
    ]
    st = frame(spark, schemas.EVSE_STATUS, rows).select(
        F.col("updated_at").alias("at"), "charger_id", "connector_id", F.col("new_status").alias("status"), "seq"
    )
    assert _rows(ch.status_blocks(st), "time_block", "status") == [(at(10, 0), "Faulted")]
    longest = ch.longest_status_blocks(st)
    assert _rows(longest, "time_block", "status", "held_s") == [(at(10, 0), "Charging", 780.0)]


def test_short_outage_by_edges_and_by_duration(spark):
    beats = beats_every(3, at(10, 0), at(10, 20)) + beats_every(3, at(10, 22), at(11, 0))
    hb = frame(spark, schemas.HEARTBEAT, beats)
    by_edges = ch.connectivity_blocks(liveness.connectivity_edges(hb))
    assert [r[1] for r in _rows(by_edges, "time_block", "is_charger_connected")] == [True, False, False, False, False]
    by_duration = liveness.connectivity_by_duration(hb)
    assert [r[1] for r in _rows(by_duration, "time_block", "is_charger_connected")] == [True, True, True, True, False]


def test_asof_preferences(spark):
    vb = frame(spark, "time_block timestamp, serial_id string", [(at(10, m), "SN1") for m in (0, 15, 30, 45)] + [(at(10, 0), None)])
    pb = frame(spark, "serial_id string, time_block timestamp, ready_time string, target_soc int",
               [("SN1", at(9, 15), "6:00", 80), ("SN1", at(10, 15), "7:30", 90), ("SN2", at(9, 0), "5:00", 50)])
    got = _rows(ch.schedule_asof_join(vb, pb), "time_block", "serial_id", "ready_time", "target_soc")
    assert got == [
        (at(10, 0), None, None, None), (at(10, 0), "SN1", "6:00", 80), (at(10, 15), "SN1", "7:30", 90),
        (at(10, 30), "SN1", "7:30", 90), (at(10, 45), "SN1", "7:30", 90),
    ]


def test_pairing(spark):
    charger = frame(spark, schemas.CHARGER, [
        (1, "A", 100, "DK1", 1, 50.0, None), (2, "B", 100, "DK1", 1, 50.0, None),   # two chargers, one account
        (3, "C", 200, "DK2", 2, None, None),                                         # no vehicle
        (4, "D", 300, "DK2", 2, None, None),                                         # only vehicle removed
        (5, "E", 400, "DK2", 2, None, at(1, 0)),                                     # removed charger
        (-1, "X", 500, "DK2", 2, None, None),                                        # placeholder
    ])
    vehicle = frame(spark, schemas.VEHICLE, [
        (10, 100, None), (11, 100, None), (12, 300, at(1, 0)), (13, 400, None), (14, 500, None), (15, None, None),
    ])
    got = _rows(ch.charger_vehicle_pairs(charger, vehicle), "charger_id", "vehicle_id")
    assert got == [(1, 10), (1, 11), (2, 10), (2, 11), (3, None)]


def test_log_lines(spark):
    lines = [
        f"[01.02.2025 03:04:05] chid: SN1 {MARKER} (eco) 6:00 int32=80",
        f"[1.2.2025  3:4:5] chid: Kø1 {MARKER} (eco) 99:99 int32=1000",
        f"[01.02.2025 03:04:05] chid: SN-1 {MARKER} (eco) 06:00:00 int32=5",
        f"[31.02.2025 03:04:05] chid: SN1 {MARKER} (eco) 6:00 int32=80",
        f"[01.02.2025 03:04:05.123] chid: SN1 {MARKER} (eco) 6:00 int32=80",
        f"[01.02.2025 03:04:05] chid: SN1 {MARKER} (eco) 6:00",
        "[01.02.2025 03:04:05] chid: SN1 other (eco) 6:00 int32=80",
    ]
    prefs = ch.parsed_preferences(log_frame(spark, lines))
    stamp = dt.datetime(2025, 2, 1, 3, 4, 5, tzinfo=dt.timezone.utc)
    assert _rows(prefs, "line_no", "at", "serial_id", "ready_time", "target_soc") == [
        (1, stamp, "SN1", "6:00", 80), (2, stamp, "Kø1", "99:99", 100), (3, stamp, "SN", "06:00", 5),
    ]
    q = logs.quarantined_lines(logs.marker_lines(log_frame(spark, lines)))
    assert _rows(q, "line_no", "reason") == [(4, "bad_timestamp"), (5, "bad_timestamp"), (6, "no_match")]


def test_rejected_lines_are_counted_and_digits_of_any_script_read(spark):
    lines = [
        f"[01.02.2025 03:04:05] chid: SN1 {MARKER} (eco) 6:00 int32=٨٠",
        f"[31.02.2025 03:04:05] chid: SN1 {MARKER} (eco) 6:00 int32=80", f"{MARKER}", f"again {MARKER}",
    ]
    rejects = Observation("rejects")
    prefs = logs.preference_events(logs.marker_lines(log_frame(spark, lines)), observation=rejects)
    assert [r["target_soc"] for r in prefs.collect()] == [80]
    assert rejects.get == {"no_match": 2, "bad_timestamp": 1, "parsed": 1}


def test_logs_outside_the_folder_are_not_read(spark):
    line = f"[01.02.2025 03:04:05] chid: SN1 {MARKER} (eco) 6:00 int32=80"
    rows = [(line, "a.log.gz", 1), (line, "archive/a.log.gz", 1), (line, "b.log", 1), (line, "_x.gz", 1)]
    prefs = ch.parsed_preferences(frame(spark, schemas.LOG_LINES, rows))
    assert sorted(r.file_name for r in prefs.collect()) == ["_x.gz", "a.log.gz"]


def _c9_sources(spark, beats=True, lines=True, statuses=True):
    charger = [(1, "SN1", 100, "DK1", 381, 60.0, None)]
    vehicle = [(11, 100, None)]
    hb = (beats_every(1, at(10, 0), at(10, 20)) + beats_every(1, at(10, 22), at(11, 0))) if beats else []
    st = [(at(10, 20), 1, 1, "Charging", 1), (at(10, 40), 1, 1, "Available", 2)] if statuses else []
    ln = [
        f"[05.03.2026 09:20:00] INFO chid: SN1 {MARKER} (eco) 6:00 int32=80",
        f"[05.03.2026 10:29:00] INFO chid: SN1 {MARKER} (eco) 7:30 int32=90",
    ] if lines else []
    return sources(spark, charger, vehicle, _c2_events(), st, hb, ln)


def test_end_to_end(spark):
    ds = ch.charging_dataset(_c9_sources(spark), "2026-03-05T12:00:00", 1)
    got = _rows(ds, "time_block", "battery_level_pct", "is_charging", "ready_time", "target_soc_min",
                "connector_id", "status", "is_charger_connected")
    assert got == [
        (at(10, 0), 40, True, "6:00", 80, 1, "Charging", True),
        (at(10, 15), 40, False, "7:30", 90, 1, "Charging", False),
        (at(10, 30), 40, False, "7:30", 90, 1, "Available", False),
        (at(10, 45), 40, False, "7:30", 90, 1, "Available", False),
        (at(11, 0), 70, False, "7:30", 90, 1, "Available", False),
    ]
    assert ds.columns == [f.name for f in schemas.CHARGING_DATASET.fields]
    assert ds.schema == schemas.CHARGING_DATASET or [f.dataType for f in ds.schema] == [
        f.dataType for f in schemas.CHARGING_DATASET
    ]


def test_no_backfill_leaves_earlier_blocks_empty(spark):
    ds = ch.charging_dataset(_c9_sources(spark), "2026-03-05T12:00:00", 1, backfill=False)
    got = _rows(ds, "time_block", "status", "connector_id")
    assert got[0] == (at(10, 0), None, None)
    assert got[1] == (at(10, 15), "Charging", 1)


def test_missing_sources(spark):
    no_beats = ch.charging_dataset(_c9_sources(spark, beats=False), "2026-03-05T12:00:00", 1)
    assert {r.is_charger_connected for r in no_beats.collect()} == {None}
    no_logs = ch.charging_dataset(_c9_sources(spark, lines=False, statuses=False), "2026-03-05T12:00:00", 1)
    assert {(r.ready_time, r.target_soc_min, r.status) for r in no_logs.collect()} == {(None, None, None)}
    assert no_logs.count() == 5
    readme = ch.charging_dataset(_c9_sources(spark, lines=False), "2026-03-05T12:00:00", 1, defaults=True)
    assert {(r.ready_time, r.target_soc_min, r.target_soc_max) for r in readme.collect()} == {("08:00", 80, 80)}
    empty = sources(spark, [(1, "SN1", 100, "DK1", 381, 60.0, None)], [(11, 100, None)])
    assert ch.charging_dataset(empty, "2026-03-05T12:00:00", 1).count() == 0


def test_connectivity_false_for_chargers_without_beats_when_others_have_them(spark):
    src = _c9_sources(spark)
    charger = frame(spark, schemas.CHARGER, [(1, "SN1", 100, "DK1", 381, 60.0, None), (2, "SN2", 200, "DK2", 1, None, None)])
    vehicle = frame(spark, schemas.VEHICLE, [(11, 100, None), (12, 200, None)])
    ev = frame(spark, schemas.VEHICLE_EVENT, _c2_events(11) + _c2_events(12))
    src = ch.Sources(charger, vehicle, ev, src.evse_status, src.heartbeat, src.log_lines)
    ds = ch.charging_dataset(src, "2026-03-05T12:00:00", 1)
    assert {r.is_charger_connected for r in ds.where("charger_id = 2").collect()} == {False}


def test_history_days_must_be_positive(spark):
    import pytest

    with pytest.raises(ValueError):
        ch.charging_dataset(_c9_sources(spark), "2026-03-05T12:00:00", 0)
