"""Stored partial aggregates give the batch results, whatever the order of arrival, and cost what the new rows cost."""

from __future__ import annotations

import os
import random

from builders import at, frame
from helpers import spark_rows

from gridtide.operators.liveness import connectivity_edges, run_edges
from gridtide.plans import charging as ch
from gridtide.session import prepare
from gridtide.sources import schemas
from gridtide.streaming import jobs as sj
from gridtide.streaming import state
from gridtide.streaming.partials import add_batch, compact, merged_partials


def rows(df):
    return sorted(spark_rows(df.select(*sorted(df.columns)))[1], key=str)


def in_batches(spark, schema, data, kind, base, n=5):
    """Store ``data`` in random order as ``n`` batches, merging once on the way."""
    random.Random(7).shuffle(data)
    for i in range(n):
        add_batch(frame(spark, schema, data[i::n]), i, kind, base)
        if i == 2:
            compact(spark, kind, base)
    return merged_partials(spark, kind, base)


def test_late_heartbeats_join_and_split_runs(spark, tmp_path):
    beats = [(1, at(10, m, s)) for m in range(20) for s in (0, 30) if m not in (4, 9, 10)]
    beats += [(2, at(10, 0, 0.5)), (2, at(10, 0, 30.5)), (2, at(10, 1, 0.500001)), (3, at(9, 0)), (3, at(9, 0)), (None, at(9, 0))]
    got = in_batches(spark, schemas.HEARTBEAT, list(beats), state.HEARTBEAT_RUNS, str(tmp_path / "runs"))
    assert rows(run_edges(got)) == rows(connectivity_edges(frame(spark, schemas.HEARTBEAT, beats)))


def test_late_readings_change_blocks_and_what_is_carried_on(spark, tmp_path):
    pick = random.Random(3)
    readings = [
        (at(8 + i // 20, pick.randrange(60)), pick.choice([1, 2]), *(pick.choice([True, False, None]) for _ in range(3)), pick.choice([None, 40, 60]), pick.choice([None, 50.0]), i)
        for i in range(80)
    ]
    names = ["created_at", "vehicle_id", "is_plugged_in", "is_charging", "is_fully_charged", "battery_level_pct", "battery_capacity_kwh", "seq"]
    readings = [tuple(dict(zip(names, r, strict=True))[f.name] for f in schemas.VEHICLE_EVENT.fields) for r in readings]
    got = in_batches(spark, schemas.VEHICLE_EVENT, readings + readings[:9], state.READINGS, str(tmp_path / "readings"))
    assert rows(state.vehicle_states(got)) == rows(ch.vehicle_state_blocks(frame(spark, schemas.VEHICLE_EVENT, readings + readings[:9])))


def test_late_notices_change_the_most_frequent_status(spark, tmp_path):
    pick = random.Random(5)
    ddl = "at timestamp, charger_id long, connector_id int, status string, seq long"
    notices = [(at(8, pick.randrange(60)), 1, pick.choice([1, 2, None]), pick.choice(["Available", "Charging", None]), i) for i in range(60)] + [(at(12, 0), 1, 1, None, 99)]
    got = in_batches(spark, ddl, list(notices), state.STATUSES, str(tmp_path / "statuses"))
    assert rows(state.connector_statuses(got)) == rows(ch.status_blocks(frame(spark, ddl, notices)))


def test_a_batch_reads_nothing_stored_and_counts_once(spark, tmp_path):
    base = str(tmp_path / "beats")
    first, second = frame(spark, schemas.HEARTBEAT, [(1, at(9, 0))]), frame(spark, schemas.HEARTBEAT, [(1, at(8, 0)), (2, at(7, 0))])
    add_batch(first, 0, state.LAST_BEATS, base)
    kept = {}
    for folder, _, names in os.walk(base):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                kept[path] = open(path, "rb").read()
                with open(path, "wb") as out:
                    out.write(b"deliberately corrupted for this test")
    add_batch(second, 1, state.LAST_BEATS, base)  # would fail if it read the first batch
    for path, content in kept.items():
        with open(path, "wb") as out:
            out.write(content)
    add_batch(second, 1, state.LAST_BEATS, base)  # repeated after a stop
    assert rows(merged_partials(spark, state.LAST_BEATS, base)) == rows(spark.createDataFrame([(1, at(9, 0)), (2, at(7, 0))], "charger_id long, last_beat timestamp"))
    assert len([n for n in os.listdir(f"{base}/batch_id=1") if n.startswith("attempt=")]) == 1


def test_empty_state(spark, tmp_path):
    for kind in (state.READINGS, state.STATUSES, state.HEARTBEAT_RUNS, state.PREFERENCES, state.LAST_BEATS):
        assert merged_partials(spark, kind, str(tmp_path / "none")).count() == 0


def test_small_log_files_share_a_micro_batch(spark, tmp_path):
    for n in range(5):
        # A log line made up for the test.
        line = f"[{n + 1}.3.2026 08:00:00] Updated eco mode data fetched successfully chid: EVQ1 (x) 07:30 int32=80"
        frame(spark, schemas.LOG_LINES, [{"file_name": f"{n}.log.gz", "line_no": 1, "value": line}]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    query = sj.preference_events_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"))
    assert sorted(r["file_name"] for r in sj.preference_events_result(spark, str(tmp_path / "out")).collect()) == [f"{n}.log.gz" for n in range(5)]
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [5]


def test_jobs_sort_small_partitions(spark):
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    prepare(spark)
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes").rstrip("b")) <= 8 << 20


def test_larger_inputs_are_shuffled_into_more_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    prepare(spark, 6 << 30)
    assert int(spark.conf.get(name)) >= 1000
    prepare(spark, 1 << 20)
    assert spark.conf.get(name) == spark.conf.get("spark.sql.shuffle.partitions")


def test_merged_shuffle_partitions_stay_small_enough_for_several_sorts_in_a_task(spark):
    from gridtide.session import prepare

    prepare(spark)
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes").rstrip("b")) <= 2 << 20
