"""Plan shape and layout independence of the jobs."""

from __future__ import annotations

import re

import pytest
from helpers import spark_rows

from gridtide.plans import charging as ch
from gridtide.plans import jobs

# Jobs that only plan; the others write or fit something first.
PLANNED = [
    "active_entities", "battery_level_quantiles", "bucket_last", "bucket_mode", "charge_sessions", "charger_daily_summary",
    "charger_liveness", "charger_outages", "charger_status_snapshot", "charger_uptime_daily", "charger_vehicle_pairs",
    "charging_curve", "charging_dataset", "charging_dataset_all_history", "charging_dataset_no_backfill",
    "charging_dataset_readme", "charging_dataset_revisions", "charging_load_forecast", "charging_peaks", "charging_slack", "charging_vehicles_by_area",
    "connectivity_blocks", "connectivity_by_duration", "connectivity_edges", "connectivity_left_join", "default_preferences",
    "densify_grid", "departure_time_forecast", "distinct_vehicles_daily", "enrich_vehicle_events", "fault_episodes", "fill_gaps",
    "grid_area_load", "grid_coverage", "gzip_log_scan", "heartbeat_gap_quantiles", "heartbeat_gaps", "heartbeat_neighbours",
    "heartbeat_top_chargers", "history_window", "latest_preferences", "log_extract_fields", "log_file_stats",
    "log_marker_filter", "longest_status", "orphan_references", "plugin_forecast", "plugin_hour_profile", "preference_changes",
    "ready_time_adherence", "resample", "schedule_asof_join", "schedule_blocks", "schedule_outer_join", "session_charger_match",
    "session_energy", "status_blocks", "status_duration_daily", "status_events", "status_left_join", "status_transitions",
    "time_bucket", "unmatched_log_serials", "vehicle_blocks", "vehicle_event_duplicates", "vehicle_state_snapshot",
]
# A top-k report numbers at most ten rows after the limit; nothing else may window without keys.
UNPARTITIONED_OK = {"heartbeat_top_chargers"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, "row or vector Python UDF in plan"
    assert "unboundedfollowing" not in plan.lower(), "following-unbounded frame in plan"
    if name not in UNPARTITIONED_OK:
        assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), "window without partition keys"


def test_window_filters_reach_the_scan(spark, sf0001):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(jobs.charging_dataset(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    ev = [s for s in scans if "vehicle_event.parquet" in s]
    assert ev and all("GreaterThanOrEqual(created_at" in s and "LessThanOrEqual(created_at" in s for s in ev)
    hb = [s for s in scans if "heartbeat.parquet" in s]
    assert hb and all("LessThanOrEqual(recorded_at" in s and "Not(EqualTo(charger_id,-1))" in s for s in hb)
    for s in ev:
        assert "ReadSchema: struct<created_at:timestamp,vehicle_id:bigint" in s


def _sorted(df):
    _, rows = spark_rows(df)
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_result_does_not_depend_on_partitions_or_row_order(spark, sf0001):
    x = jobs._x(spark, sf0001)
    src = jobs._sources(x)
    want = _sorted(ch.charging_dataset(src, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS))
    shuffled = ch.Sources(*[t.repartition(5) for t in (
        src.charger, src.vehicle, src.vehicle_event, src.evse_status, src.heartbeat, src.log_lines)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = _sorted(ch.charging_dataset(shuffled, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want


def test_grids_are_contiguous_and_unique(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ds = jobs.vehicle_blocks(spark, sf0001)
    w = Window.partitionBy("charger_id", "vehicle_id").orderBy("time_block")
    gaps = ds.select(
        (F.unix_micros("time_block") - F.unix_micros(F.lag("time_block").over(w))).alias("d")
    ).where(F.col("d").isNotNull() & (F.col("d") != 900_000_000))
    assert gaps.count() == 0
    assert ds.count() == ds.select("charger_id", "vehicle_id", "time_block").distinct().count()


def test_edges_alternate(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    e = jobs.connectivity_edges(spark, sf0001)
    w = Window.partitionBy("charger_id").orderBy("at", F.col("is_charger_connected").desc())
    bad = e.select(
        "is_charger_connected", F.lag("is_charger_connected").over(w).alias("p"), F.row_number().over(w).alias("n")
    ).where(((F.col("n") == 1) & ~F.col("is_charger_connected")) | (F.col("p") == F.col("is_charger_connected")))
    assert bad.count() == 0
