"""Departure planning: did sessions meet the owner's ready time, and when will plugged-in vehicles leave.

Preferences (ready time, target charge) come from the agent logs per charger serial; sessions
come from the vehicle readings. Ready times are read as UTC wall-clock times, like every other
time in the pipeline; a ready time that is not a valid clock time gives no deadline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.aggregates import last_value
from gridtide.functions.timeblocks import MICROS, ts_literal
from gridtide.operators.asof import asof_join
from gridtide.operators.runs import label_runs
from gridtide.plans.reports import once_per_seq

DAY_US = 86_400 * MICROS


def clock_micros(ready_time: Column) -> Column:
    """Microseconds after midnight of an ``H:MM`` text; null unless a valid clock time."""
    parts = F.split(ready_time, ":")
    h = parts[0].try_cast("int")
    m = parts[1].try_cast("int")
    ok = ready_time.rlike(r"^[0-9]{1,2}:[0-9]{2}$") & (h < 24) & (m < 60)
    return F.when(ok, (h * 3600 + m * 60).cast("long") * F.lit(MICROS))


def next_clock_time(after: Column, micros_of_day: Column) -> Column:
    """First instant at or after ``after`` whose UTC time of day is ``micros_of_day``."""
    us = F.unix_micros(after)
    midnight = us - F.pmod(us, F.lit(DAY_US))
    same_day = midnight + micros_of_day
    return F.timestamp_micros(F.when(same_day >= us, same_day).otherwise(same_day + F.lit(DAY_US)))


def _preferences_by_time(prefs: DataFrame) -> DataFrame:
    """One preference per (serial, time): the last line logged at that time."""
    last = last_value(F.struct("ready_time", "target_soc"), "file_name", "line_no")
    return prefs.groupBy("serial_id", "at").agg(last.alias("p")).select("serial_id", "at", "p.ready_time", "p.target_soc")


def ready_time_adherence(vehicle_event: DataFrame, pairs: DataFrame, prefs: DataFrame) -> DataFrame:
    """Per plug-in session and paired charger: the preference in force at plug-in, its deadline
    (the next occurrence of the ready time), when the target charge was first reached, and whether
    that was by the deadline (null when there is no usable preference).
    """
    ev = once_per_seq(vehicle_event).where(F.col("is_plugged_in").isNotNull())
    ev = ev.select("vehicle_id", "created_at", "seq", "is_plugged_in", "battery_level_pct")
    readings = label_runs(ev, ["vehicle_id"], "created_at", "seq", "is_plugged_in").select(
        "vehicle_id", F.col("run_id").alias("first_seq"), "created_at", "battery_level_pct"
    )
    sessions = readings.groupBy("vehicle_id", "first_seq").agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
    )
    paired = sessions.join(pairs.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "charger_id", "serial_id"), "vehicle_id")
    with_pref = asof_join(
        paired.withColumn("at", F.col("session_start")), _preferences_by_time(prefs), ["serial_id"], "at",
        ["ready_time", "target_soc"],
    ).drop("at")
    deadline = next_clock_time(F.col("session_start"), clock_micros(F.col("ready_time")))
    with_pref = with_pref.withColumn("deadline", deadline)
    reached = readings.join(with_pref.select("vehicle_id", "first_seq", "charger_id", "target_soc"), ["vehicle_id", "first_seq"])
    reached = reached.groupBy("vehicle_id", "first_seq", "charger_id").agg(
        F.min(F.when(F.col("battery_level_pct") >= F.col("target_soc"), F.col("created_at"))).alias("reached_at")
    )
    out = with_pref.join(reached, ["vehicle_id", "first_seq", "charger_id"], "left")
    met = F.when(F.col("deadline").isNull() | F.col("target_soc").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("reached_at") <= F.col("deadline"), F.lit(False))
    )
    return out.select(
        "vehicle_id", "charger_id", "first_seq", "session_start", "session_end", "ready_time", "target_soc",
        "deadline", "reached_at", met.alias("target_met"),
    )


# Hours since plug-in that part the readings a forecast is learned from.
ELAPSED_HOURS = (1, 4)


def _stage(t: str, start: str) -> Column:
    """How long the session has lasted, as a number from 0."""
    hours = (F.unix_micros(t) - F.unix_micros(start)) / F.lit(3600.0 * MICROS)
    return sum((F.when(hours >= h, 1).otherwise(0) for h in ELAPSED_HOURS), F.lit(0))


def departure_forecast(vehicle_event: DataFrame, cutoff: datetime | str, until: datetime | str, least_readings: int = 200) -> DataFrame:
    """When each plugged-in vehicle will leave, forecast anew at each of its readings.

    One row per reading of the sessions that start at or after ``cutoff``, readings from ``until`` on left out:
    ``seq``, ``vehicle_id``, ``created_at`` and ``departure_at``. The forecast is the median time that was left in
    earlier sessions, at readings in the same hour of the day and as long after plug-in; with fewer than
    ``least_readings`` of those, in the same hour; else at any time. Only sessions that were over before ``cutoff``
    are learned from. A reading's own forecast depends on nothing later than itself.
    """
    ev = once_per_seq(vehicle_event).where(F.col("is_plugged_in").isNotNull() & (F.col("created_at") < ts_literal(until)))
    ev = ev.select("vehicle_id", "created_at", "seq", "is_plugged_in")
    readings = label_runs(ev, ["vehicle_id"], "created_at", "seq", "is_plugged_in", ["created_at"])
    unplugged = F.when(~F.col("next_is_plugged_in"), F.col("next_created_at"))
    sessions = readings.groupBy("vehicle_id", "run_id").agg(
        F.min("created_at").alias("start"), F.max("created_at").alias("end"), F.max(unplugged).alias("over_at")
    )
    readings = readings.select("vehicle_id", "run_id", "seq", "created_at").join(sessions, ["vehicle_id", "run_id"])
    readings = readings.withColumns({
        "hour": F.pmod(F.floor(F.unix_micros("created_at") / F.lit(3600 * MICROS)), F.lit(24)).cast("int"), "stage": _stage("created_at", "start"),
    })
    past = readings.where(F.col("over_at") < ts_literal(cutoff)).withColumn("left", F.unix_micros("end") - F.unix_micros("created_at"))
    median = F.percentile_approx("left", 0.5, 10_000)
    # at most 24 hours x 3 stages, their subtotals and one total
    table = past.cube("hour", "stage").agg(F.count("*").alias("n"), median.alias("left"), F.grouping_id().alias("level"))
    asked = readings.where(F.col("start") >= ts_literal(cutoff))
    for level, keys in ((0, ["hour", "stage"]), (1, ["hour"])):
        own = table.where(F.col("level") == level).where(F.col("n") >= least_readings).select(*keys, F.col("left").alias(f"left_{level}"))
        asked = asked.join(F.broadcast(own), keys, "left")
    total = table.where("level = 3").agg(F.max("left").alias("left_3"))
    left = F.coalesce("left_0", "left_1", "left_3", F.lit(0))
    departure = F.timestamp_micros(F.unix_micros("created_at") + left)
    return asked.crossJoin(F.broadcast(total)).select("seq", "vehicle_id", "created_at", departure.alias("departure_at"))
