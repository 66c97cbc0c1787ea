"""Runnable jobs: each takes a Spark session and the folder of an extract and returns a DataFrame.

Every job reads whole tables from ``root`` (one ``<table>.parquet`` per input) and leaves
execution to the caller (``write``, ``count``...). The standard run parameters are those of the
regular export: a 10-day history ending at the reference date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.aggregates import bool_mode, latest
from gridtide.functions.timeblocks import ts_literal
from gridtide.operators import liveness, logs, resample as rs
from gridtide.plans import charging as ch
from gridtide.plans import charging_behaviour as cb
from gridtide.plans import dataset_control as dc
from gridtide.plans import export as ex
from gridtide.plans import grid_planning as gp
from gridtide.plans import rebuild as rb
from gridtide.plans import reports as rp
from gridtide.session import prepare, scratch_path
from gridtide.sources.csv import read_dataset_csv
from gridtide.sources.schemas import CHARGING_DATASET
from gridtide.sources.tables import Extract, input_bytes

# Standard run parameters: reference date of the export and days of history before it.
REFERENCE_DATE = "2026-03-12T00:00:00"
HISTORY_DAYS = 10


def _x(spark: SparkSession, root: str) -> Extract:
    prepare(spark, input_bytes(spark, root))
    return Extract(spark, root)


def _window() -> ch.HistoryWindow:
    return ch.HistoryWindow.of(REFERENCE_DATE, HISTORY_DAYS)


def _sources(x: Extract) -> ch.Sources:
    return ch.Sources(x.charger, x.vehicle, x.vehicle_event, x.evse_status, x.heartbeat, x.log_lines)


def _events(x: Extract) -> DataFrame:
    return _window().keep(x.vehicle_event, "created_at")


def _readable_lines(x: Extract) -> DataFrame:
    return logs.finished_log_lines(x.log_lines).select("file_name", "line_no", "value")


def _prefs(x: Extract) -> DataFrame:
    return ch.parsed_preferences(x.log_lines)


# ---------------------------------------------------------------- scans, filters, logs


def history_window(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle readings of the 3 days up to the reference date, both ends inclusive."""
    x = _x(spark, root)
    return ch.HistoryWindow.of(REFERENCE_DATE, 3).keep(x.vehicle_event, "created_at")


def active_entities(spark: SparkSession, root: str) -> DataFrame:
    """Live chargers."""
    return ch.active_chargers(_x(spark, root).charger)


def status_events(spark: SparkSession, root: str) -> DataFrame:
    """Real chargers' status notices in the window, renamed for resampling."""
    return ch.status_events(_x(spark, root).evse_status, _window())


def gzip_log_scan(spark: SparkSession, root: str) -> DataFrame:
    """Lines of finished gzip logs directly in the log folder."""
    return _readable_lines(_x(spark, root))


def log_marker_filter(spark: SparkSession, root: str) -> DataFrame:
    """Readable lines reporting fetched eco-mode preferences."""
    return logs.marker_lines(_readable_lines(_x(spark, root)))


def log_extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """Stamp text, serial, ready time and target of marker lines matching the grammar."""
    return logs.extract_fields(logs.marker_lines(_readable_lines(_x(spark, root))))


def preference_events(spark: SparkSession, root: str, rejects: Observation | None = None) -> DataFrame:
    """Timed preferences per serial from the logs; unreadable stamps dropped.

    The same pass counts rejected lines by reason. Pass an ``Observation`` to read the counts after the first
    action; without one they are in the query's observed metrics as ``rejected_preferences``.
    """
    marked = logs.marker_lines(_readable_lines(_x(spark, root)))
    return logs.preference_events(marked, observation=rejects or Observation("rejected_preferences"))


def log_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Marker lines that yield no preference, with the reason, written to a table of their own and read back."""
    found = logs.quarantined_lines(logs.marker_lines(_readable_lines(_x(spark, root))))
    out = scratch_path(spark, "log_parse_quarantine")
    found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


# ---------------------------------------------------------------- joins and resampling


def charger_vehicle_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Live charger and live vehicle pairs of the same account."""
    x = _x(spark, root)
    return ch.charger_vehicle_pairs(x.charger, x.vehicle)


def enrich_vehicle_events(spark: SparkSession, root: str) -> DataFrame:
    """In-window readings, once per charger paired with the vehicle."""
    x = _x(spark, root)
    return ch.enrich_vehicle_events(_events(x), ch.charger_vehicle_pairs(x.charger, x.vehicle))


def time_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Readings per vehicle and 15-minute block."""
    ev = _events(_x(spark, root))
    return rs.time_bucket(ev, ["vehicle_id"], "created_at", {"n_rows": F.count(F.lit(1))})


def bucket_last(spark: SparkSession, root: str) -> DataFrame:
    """Battery level of the last reading of every occupied block, null kept."""
    ev = _events(_x(spark, root))
    agg = {"battery_level_pct": latest("battery_level_pct", "created_at", "seq")}
    return rs.time_bucket(ev, ["vehicle_id"], "created_at", agg)


def bucket_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent charging flag per vehicle and occupied block (a tie is false)."""
    ev = _events(_x(spark, root))
    return rs.time_bucket(ev, ["vehicle_id"], "created_at", {"is_charging": bool_mode("is_charging")})


def densify_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's full block grid between its first and last reading, occupied blocks marked."""
    ev = _events(_x(spark, root))
    occupied = rs.time_bucket(ev, ["vehicle_id"], "created_at", {"_n": F.count(F.lit(1))})
    return rs.densify_grid(occupied, ["vehicle_id"], [], marker_col="has_rows")


def resample(spark: SparkSession, root: str) -> DataFrame:
    """One vehicle series on the full grid: last level and capacity, most frequent plug flag, filled."""
    ev = _events(_x(spark, root))
    aggs = {
        "battery_level_pct": latest("battery_level_pct", "created_at", "seq"),
        "battery_capacity_kwh": latest("battery_capacity_kwh", "created_at", "seq"),
        "is_plugged_in": bool_mode("is_plugged_in"),
    }
    return rs.resample(ev, ["vehicle_id"], aggs, time_col="created_at")


def vehicle_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Paired charger and vehicle state per block, gaps forward-filled."""
    x = _x(spark, root)
    return ch.vehicle_blocks(_events(x), ch.charger_vehicle_pairs(x.charger, x.vehicle))


def schedule_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Charging preference per serial on the block grid."""
    return ch.schedule_blocks(_prefs(_x(spark, root)))


def status_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent status per connector and block, carried into empty blocks."""
    return ch.status_blocks(ch.status_events(_x(spark, root).evse_status, _window()))


def longest_status(spark: SparkSession, root: str) -> DataFrame:
    """Status held longest per connector and block."""
    return ch.longest_status_blocks(ch.status_events(_x(spark, root).evse_status, _window()))


def heartbeat_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next beat of every in-window heartbeat."""
    return liveness.heartbeat_neighbours(ch.real_heartbeats(_x(spark, root).heartbeat, _window()))


def heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Uninterrupted heartbeat runs per charger."""
    return liveness.heartbeat_runs(ch.real_heartbeats(_x(spark, root).heartbeat, _window()))


def connectivity_edges(spark: SparkSession, root: str) -> DataFrame:
    """Connect and disconnect edges per charger."""
    return liveness.connectivity_edges(ch.real_heartbeats(_x(spark, root).heartbeat, _window()))


def connectivity_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Connectivity per charger and block from edges, carried into empty blocks."""
    beats = ch.real_heartbeats(_x(spark, root).heartbeat, _window())
    return ch.connectivity_blocks(liveness.connectivity_edges(beats))


def connectivity_by_duration(spark: SparkSession, root: str) -> DataFrame:
    """Connectivity per charger and block by uptime."""
    return liveness.connectivity_by_duration(ch.real_heartbeats(_x(spark, root).heartbeat, _window()))


def _vehicle_blocks(x: Extract) -> DataFrame:
    return ch.vehicle_blocks(_events(x), ch.charger_vehicle_pairs(x.charger, x.vehicle))


def schedule_outer_join(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle blocks and preference grid blocks aligned by block and serial."""
    x = _x(spark, root)
    return ch.schedule_outer_join(_vehicle_blocks(x), ch.schedule_blocks(_prefs(x)))


def _with_prefs(x: Extract) -> DataFrame:
    return ch.schedule_asof_join(_vehicle_blocks(x), ch.preference_block_values(_prefs(x)))


def schedule_asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle block with the preference in force for its serial."""
    return _with_prefs(_x(spark, root))


def _with_status(x: Extract) -> DataFrame:
    return ch.status_left_join(_with_prefs(x), ch.status_blocks(ch.status_events(x.evse_status, _window())))


def status_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Preference-enriched vehicle blocks with each connector's block status."""
    return _with_status(_x(spark, root))


def _joined(x: Extract) -> DataFrame:
    beats = ch.real_heartbeats(x.heartbeat, _window())
    return ch.connectivity_left_join(_with_status(x), ch.connectivity_blocks(liveness.connectivity_edges(beats)))


def connectivity_left_join(spark: SparkSession, root: str) -> DataFrame:
    """The joined block table with the charger's block connectivity."""
    return _joined(_x(spark, root))


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The joined block table after the connectivity default and both fills."""
    filled = ch.filled_blocks(_sources(_x(spark, root)), _window())
    first = ["time_block", "charger_id", "vehicle_id", "connector_id"]
    return filled.select(*first, *[c for c in filled.columns if c not in first])


# ---------------------------------------------------------------- the dataset and its variants


def charging_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The 15-minute charging dataset over the standard window, ordered by block."""
    return ch.charging_dataset(_sources(_x(spark, root)), REFERENCE_DATE, HISTORY_DAYS)


def charging_dataset_all_history(spark: SparkSession, root: str) -> DataFrame:
    """The dataset with every source row up to the reference date."""
    return ch.charging_dataset(_sources(_x(spark, root)), REFERENCE_DATE, None)


def charging_dataset_no_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The dataset without the backward fill (no future values in earlier blocks)."""
    return ch.charging_dataset(_sources(_x(spark, root)), REFERENCE_DATE, HISTORY_DAYS, backfill=False)


def charging_dataset_readme(spark: SparkSession, root: str) -> DataFrame:
    """The dataset as documented: longest status, duration connectivity, default preferences."""
    return ch.charging_dataset(
        _sources(_x(spark, root)), REFERENCE_DATE, HISTORY_DAYS,
        status_rule="longest", connectivity_rule="duration", defaults=True,
    )


def default_preferences(spark: SparkSession, root: str) -> DataFrame:
    """The dataset with documented defaults for missing preferences."""
    ds = ch.charging_dataset(_sources(_x(spark, root)), REFERENCE_DATE, HISTORY_DAYS, ordered=False)
    return ch.with_default_preferences(ds)


# ---------------------------------------------------------------- reports




def charge_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Plug-in sessions per vehicle over all readings."""
    return rp.charge_sessions(_x(spark, root).vehicle_event)


def plugin_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Session starts per vehicle and hour of the week."""
    return rp.plugin_hour_profile(rp.charge_sessions(_x(spark, root).vehicle_event))


def vehicle_state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading of every vehicle at the reference date."""
    return rp.vehicle_state_snapshot(_x(spark, root).vehicle_event, REFERENCE_DATE)


def vehicle_event_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of readings repeating the same content."""
    return rp.vehicle_event_duplicates(_x(spark, root).vehicle_event)


def battery_level_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate battery level percentiles per vehicle."""
    return rp.battery_level_quantiles(_x(spark, root).vehicle_event)


def distinct_vehicles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting vehicles per UTC day."""
    return rp.distinct_vehicles_daily(_x(spark, root).vehicle_event)


def grid_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each pair's block grid resting on real readings."""
    x = _x(spark, root)
    return rp.grid_coverage(ch.enrich_vehicle_events(_events(x), ch.charger_vehicle_pairs(x.charger, x.vehicle)))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry ids unknown to the dimension tables."""
    x = _x(spark, root)
    return rp.orphan_references(x.vehicle_event, x.vehicle, x.evse_status, x.heartbeat, x.charger)


def charger_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages between heartbeat runs, all times."""
    return rp.charger_outages(_x(spark, root).heartbeat)


def charger_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Connected seconds per charger and UTC day."""
    return rp.charger_uptime_daily(_x(spark, root).heartbeat)


def heartbeat_top_chargers(spark: SparkSession, root: str) -> DataFrame:
    """The ten chargers sending the most heartbeats."""
    return rp.heartbeat_top_chargers(_x(spark, root).heartbeat)


def heartbeat_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate heartbeat gap percentiles per charger."""
    return rp.heartbeat_gap_quantiles(_x(spark, root).heartbeat)


def status_duration_daily(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per connector, status and UTC day."""
    return rp.status_duration_daily(_x(spark, root).evse_status)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status-to-status transitions."""
    return rp.status_transitions(_x(spark, root).evse_status)


def fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Fault episodes per connector."""
    return rp.fault_episodes(_x(spark, root).evse_status)


def charger_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest status of every connector at the reference date."""
    return rp.charger_status_snapshot(_x(spark, root).evse_status, REFERENCE_DATE)


def charger_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Status notices, faults and heartbeats per charger and UTC day in the window."""
    x = _x(spark, root)
    return rp.charger_daily_summary(x.evse_status, x.heartbeat, _window())


def charging_vehicles_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles present, plugged in and charging per price area and block."""
    ds = ch.charging_dataset(_sources(_x(spark, root)), REFERENCE_DATE, HISTORY_DAYS, ordered=False)
    return rp.charging_vehicles_by_area(ds)


def log_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: readability, lines, marker lines, parsed preferences and their range."""
    return rp.log_file_stats(_x(spark, root).log_lines)


def unmatched_log_serials(spark: SparkSession, root: str) -> DataFrame:
    """Serials in preference lines that match no charger."""
    x = _x(spark, root)
    return rp.unmatched_log_serials(_prefs(x), x.charger)


def latest_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Each serial's preference in force at the reference date."""
    return rp.latest_preferences(_prefs(_x(spark, root)), REFERENCE_DATE)


def preference_changes(spark: SparkSession, root: str) -> DataFrame:
    """Preference lines that change a serial's ready time or target."""
    return rp.preference_changes(_prefs(_x(spark, root)))


# ---------------------------------------------------------------- exports


def charging_dataset_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the dataset as one CSV file below the checkpoint folder and read it back."""
    out = scratch_path(spark, "charging_dataset_csv")
    ex.export_csv(_sources(_x(spark, root)), out, REFERENCE_DATE, HISTORY_DAYS)
    return read_dataset_csv(spark, out)


def charging_dataset_daily_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Build the dataset as daily partitions below the checkpoint folder and read them back."""
    out = scratch_path(spark, "charging_dataset_daily")
    ex.build_daily(_sources(_x(spark, root)), out, REFERENCE_DATE, HISTORY_DAYS)
    return ex.read_daily(spark, out, REFERENCE_DATE, HISTORY_DAYS)


# ---------------------------------------------------------------- habits

# Forecast horizon start: the last two days of the standard window are forecast.
FORECAST_FROM = "2026-03-10T00:00:00"


def plugin_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles grouped into four plug-in habit clusters by hour-of-day profile."""
    from gridtide.plans import habits

    return habits.cluster_profiles(habits.plugin_profiles(_x(spark, root).vehicle_event))


def plugin_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Plug-in probability per vehicle and block of the last two days, from earlier readings."""
    from gridtide.plans import habits

    x = _x(spark, root)
    aggs = {"is_plugged_in": bool_mode("is_plugged_in")}
    occupied = rs.time_bucket(_events(x), ["vehicle_id"], "created_at", aggs)
    targets = occupied.where((F.col("time_block") >= ts_literal(FORECAST_FROM)) & F.col("is_plugged_in").isNotNull())
    return habits.plugin_forecast(x.vehicle_event, targets, FORECAST_FROM)


# ---------------------------------------------------------------- departures


def ready_time_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Whether each plug-in session reached the owner's target by the owner's ready time."""
    from gridtide.plans import departures

    x = _x(spark, root)
    return departures.ready_time_adherence(x.vehicle_event, ch.charger_vehicle_pairs(x.charger, x.vehicle), _prefs(x))


def departure_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected unplug time at every reading of the sessions of the last two days, from earlier sessions."""
    from gridtide.plans import departures

    return departures.departure_forecast(_x(spark, root).vehicle_event, FORECAST_FROM, REFERENCE_DATE)


def session_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy added per plug-in session."""
    return rp.session_energy(_x(spark, root).vehicle_event)


def charger_liveness(spark: SparkSession, root: str) -> DataFrame:
    """Which chargers are connected at the end of the window, from their last heartbeat."""
    x = _x(spark, root)
    return rp.charger_liveness(x.heartbeat, _window())


# ---------------------------------------------------------------- charging behaviour


def session_charger_match(spark: SparkSession, root: str) -> DataFrame:
    """The charger connector that each plug-in session used, among those of the vehicle's account."""
    x = _x(spark, root)
    return cb.session_charger_match(rp.charge_sessions(x.vehicle_event), ch.charger_vehicle_pairs(x.charger, x.vehicle), x.evse_status)


def charging_curve(spark: SparkSession, root: str) -> DataFrame:
    """Charging speed per vehicle and band of ten percent of battery level."""
    return cb.charging_curve(cb.charging_steps(_x(spark, root).vehicle_event))


def charging_load_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected number of charging vehicles per price area and block of the last two days, from the days before."""
    ds = ch.charging_dataset(_sources(_x(spark, root)), FORECAST_FROM, HISTORY_DAYS - 2, ordered=False)
    return cb.load_forecast(rp.charging_vehicles_by_area(ds), FORECAST_FROM, days=2)


# ---------------------------------------------------------------- grid planning


def charging_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Most connectors charging at one moment, per grid area and day."""
    x = _x(spark, root)
    return gp.charging_peaks(x.evse_status, x.charger)


def grid_area_load(spark: SparkSession, root: str) -> DataFrame:
    """Energy charged per grid area and 15-minute block."""
    x = _x(spark, root)
    return gp.grid_area_load(x.vehicle_event, session_charger_match(spark, root), x.charger)


def charging_slack(spark: SparkSession, root: str) -> DataFrame:
    """How long each plug-in session could have waited before charging and still been ready in time."""
    return gp.charging_slack(rp.charge_sessions(_x(spark, root).vehicle_event), ready_time_adherence(spark, root), charging_curve(spark, root))


# ---------------------------------------------------------------- control of the dataset


def charging_dataset_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the dataset that break its column dictionary, counted per rule and charger.

    The dataset is written once below the checkpoint folder; the rejected rows go to a table beside it, with the
    rules they break.
    """
    out = scratch_path(spark, "charging_dataset_checks")
    ch.charging_dataset(_sources(_x(spark, root)), REFERENCE_DATE, HISTORY_DAYS, ordered=False).write.parquet(f"{out}/dataset")
    ds = spark.read.schema(CHARGING_DATASET).parquet(f"{out}/dataset")
    dc.rejected_rows(ds).write.parquet(f"{out}/rejected")
    return dc.violations(ds)


def charging_dataset_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What a rebuild one day later changes in the rows that were already published."""
    before = ch.HistoryWindow.of("2026-03-11T00:00:00", HISTORY_DAYS - 1)
    return dc.revisions(*rb.differing_rows(_sources(_x(spark, root)), before, _window()))
