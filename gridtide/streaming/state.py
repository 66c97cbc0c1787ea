"""What the streams remember of each source: one row per key and block, or per run of heartbeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.aggregates import time_seq_key
from gridtide.operators.liveness import heartbeat_runs, merge_runs
from gridtide.operators.resample import densify_grid, forward_fill, time_bucket
from gridtide.streaming.partials import Partials

FLAGS = ("is_plugged_in", "is_charging", "is_fully_charged")


def _reduce_readings(events: DataFrame) -> DataFrame:
    newest = time_seq_key("created_at", "seq")
    aggs = {
        "newest": F.max(newest), "battery_level_pct": F.max_by("battery_level_pct", newest), "enode_battery_kwh": F.max_by("battery_capacity_kwh", newest),
        **{f"{flag}_yes": F.count_if(F.col(flag)) for flag in FLAGS}, **{f"{flag}_no": F.count_if(~F.col(flag)) for flag in FLAGS},
    }
    return time_bucket(events, ["vehicle_id"], "created_at", aggs)


def _merge_readings(partials: DataFrame) -> DataFrame:
    counts = [f"{flag}_{answer}" for answer in ("yes", "no") for flag in FLAGS]
    return partials.groupBy("vehicle_id", "time_block").agg(
        F.max("newest").alias("newest"), *[F.max_by(c, "newest").alias(c) for c in ("battery_level_pct", "enode_battery_kwh")], *[F.sum(c).alias(c) for c in counts]
    )


READINGS = Partials(
    "vehicle_id bigint, time_block timestamp, newest decimal(38,0), battery_level_pct int, enode_battery_kwh double, "
    + ", ".join(f"{flag}_{answer} bigint" for answer in ("yes", "no") for flag in FLAGS),
    _reduce_readings, _merge_readings,
)


def _more_frequent(flag: str) -> Column:
    yes, no = F.col(f"{flag}_yes"), F.col(f"{flag}_no")
    return F.when(yes + no > 0, yes > no)


def vehicle_states(readings: DataFrame) -> DataFrame:
    """Each vehicle's state on the full grid, from merged ``READINGS``."""
    values = ["battery_level_pct", "enode_battery_kwh", *FLAGS]
    blocks = readings.withColumns({flag: _more_frequent(flag) for flag in FLAGS}).select("vehicle_id", "time_block", *values)
    return forward_fill(densify_grid(blocks, ["vehicle_id"], values), ["vehicle_id"], ["time_block"], values)


STATUS_KEYS = ["charger_id", "connector_id"]
STATUSES = Partials(
    "charger_id bigint, connector_id int, time_block timestamp, status string, n bigint",
    lambda notices: time_bucket(notices.withColumn("_status", F.struct("status")), [*STATUS_KEYS, "_status"], "at", {"n": F.count("*")})
    .select(*STATUS_KEYS, "time_block", "_status.status", "n"),
    lambda partials: partials.groupBy(*STATUS_KEYS, "time_block", "status").agg(F.sum("n").alias("n")),
)


def connector_statuses(statuses: DataFrame) -> DataFrame:
    """Each connector's most frequent status on the full grid, from merged ``STATUSES``."""
    first = F.min(F.when(F.col("status").isNotNull(), F.struct((-F.col("n")).alias("less"), "status")))
    blocks = statuses.groupBy(*STATUS_KEYS, "time_block").agg(first["status"].alias("status"))
    return forward_fill(densify_grid(blocks, STATUS_KEYS, ["status"]), STATUS_KEYS, ["time_block"], ["status"])


HEARTBEAT_RUNS = Partials(
    "charger_id bigint, run_start timestamp, run_end timestamp",
    lambda beats: heartbeat_runs(beats).select("charger_id", "run_start", "run_end"),
    merge_runs,
)

LAST_BEATS = Partials(
    "charger_id bigint, last_beat timestamp",
    lambda beats: beats.where("charger_id IS NOT NULL").groupBy("charger_id").agg(F.max("recorded_at").alias("last_beat")),
    lambda partials: partials.groupBy("charger_id").agg(F.max("last_beat").alias("last_beat")),
)


def _latest_preference(rows: DataFrame) -> DataFrame:
    newest = F.max(F.struct("at", "file_name", "line_no", "ready_time", "target_soc")).alias("p")
    return rows.groupBy("serial_id", "time_block").agg(newest).select("serial_id", "time_block", "p.*")


PREFERENCES = Partials(
    "serial_id string, time_block timestamp, at timestamp, file_name string, line_no int, ready_time string, target_soc int",
    lambda events: _latest_preference(time_bucket(
        events.withColumn("p", F.struct("at", "file_name", "line_no", "ready_time", "target_soc")), ["serial_id"], "at", {"p": F.max("p")}
    ).select("serial_id", "time_block", "p.*")),
    _latest_preference,
)
