"""How vehicles charge: which connector a session used, how fast levels rise, and how many will charge when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.timeblocks import BLOCK_SECONDS, MICROS, interval_seconds, ts_literal
from gridtide.operators.intervals import explode_over_blocks, micros_to_seconds
from gridtide.operators.runs import label_runs
from gridtide.operators.scan import neighbours, time_bucket_id
from gridtide.operators.statuses import held_intervals
from gridtide.plans.reports import keyed_statuses, normalised_status, once_per_seq

# OCPP statuses of a connector with a vehicle on it, in lower case.
OCCUPIED = ["preparing", "charging", "suspendedev", "suspendedevse", "finishing"]
WHOLE_CHARGER = 0
DAY_BLOCKS = 86_400 // BLOCK_SECONDS


def overlaps(left: DataFrame, right: DataFrame, keys: list[str], width_seconds: int = 3600) -> DataFrame:
    """Pairs of intervals of the same keys that overlap, each with the overlap inside one time slice (``overlap_us``).

    ``left`` has ``left_from`` and ``left_to``, ``right`` has ``right_from`` and ``right_to``, all half-open. Both are cut
    into slices of ``width_seconds`` and joined by keys and slice, so the intervals of a busy key spread over as
    many groups as its time has slices. A pair gives one row per slice in which it overlaps.
    """
    sliced = explode_over_blocks(left, "left_from", "left_to", width_seconds, "_slice").drop("overlap_us")
    other = explode_over_blocks(right, "right_from", "right_to", width_seconds, "_slice").drop("overlap_us")
    end = F.unix_micros("_slice") + F.lit(width_seconds * MICROS)
    until = F.least(F.unix_micros("left_to"), F.unix_micros("right_to"), end)
    since = F.greatest(F.unix_micros("left_from"), F.unix_micros("right_from"), F.unix_micros("_slice"))
    return sliced.join(other, [*keys, "_slice"]).withColumn("overlap_us", until - since).where("overlap_us > 0").drop("_slice")


def connector_intervals(evse_status: DataFrame, statuses: list[str]) -> DataFrame:
    """When each connector had one of ``statuses`` (lower case): ``charger_id``, ``connector_id``, ``held_from``, ``held_to``.

    A status holds until the connector's next notice, the last one until the newest notice of all. Notices about
    the whole charger are left out.
    """
    notices = keyed_statuses(evse_status)
    notices = notices.crossJoin(F.broadcast(notices.agg(F.max("updated_at").alias("_end"))))
    notices = notices.where(F.col("connector_id") != WHOLE_CHARGER)
    held = held_intervals(notices, ["charger_id", "connector_id"], "updated_at", "seq", "new_status", F.col("_end"), carry=["_end"])
    return held.where(normalised_status("new_status").isin(statuses)).drop("new_status")


def session_charger_match(sessions: DataFrame, pairs: DataFrame, evse_status: DataFrame) -> DataFrame:
    """The connector that was occupied longest during each session, among the chargers paired with its vehicle.

    One row per session of some length whose vehicle has a paired charger. Ties go to the smallest charger, then
    connector; without any occupied one both are null and ``occupied_s`` is 0. Statuses hold until the connector's
    next notice, the last one until the newest notice of all.
    """
    occupied = connector_intervals(evse_status, OCCUPIED).select(
        "charger_id", "connector_id", F.col("held_from").alias("right_from"), F.col("held_to").alias("right_to")
    )
    chargers = pairs.where("vehicle_id IS NOT NULL").select("vehicle_id", "charger_id").distinct()
    asked = sessions.where("session_end > session_start").join(chargers, "vehicle_id").select(
        "vehicle_id", "first_seq", "charger_id", F.col("session_start").alias("left_from"), F.col("session_end").alias("left_to")
    )
    total = overlaps(asked, occupied, ["charger_id"]).groupBy("vehicle_id", "first_seq", "charger_id", "connector_id").agg(F.sum("overlap_us").alias("us"))
    best = total.groupBy("vehicle_id", "first_seq").agg(F.min(F.struct((-F.col("us")).alias("less"), "charger_id", "connector_id")).alias("best"))
    return asked.select("vehicle_id", "first_seq").distinct().join(best, ["vehicle_id", "first_seq"], "left").select(
        "vehicle_id", "first_seq", "best.charger_id", "best.connector_id", micros_to_seconds(F.coalesce(-F.col("best.less"), F.lit(0))).alias("occupied_s")
    )


def charging_steps(vehicle_event: DataFrame) -> DataFrame:
    """Successive readings of a session with a level of 0 to 100, charging at both: their times and levels.

    Readings without such a level are skipped, so a step may reach across them.
    """
    ev = once_per_seq(vehicle_event).where("is_plugged_in IS NOT NULL")
    ev = ev.select("vehicle_id", "created_at", "seq", "is_plugged_in", "is_charging", "battery_level_pct")
    readings = label_runs(ev, ["vehicle_id"], "created_at", "seq", "is_plugged_in").where("battery_level_pct BETWEEN 0 AND 100")
    readings = readings.select("vehicle_id", F.col("run_id").alias("first_seq"), "created_at", "seq", "is_charging", "battery_level_pct")
    near = neighbours(readings, ["vehicle_id", "first_seq"], ["created_at", "seq"], ["created_at", "is_charging", "battery_level_pct"], time_bucket_id("created_at"))
    return near.where("is_charging AND next_is_charging").select(
        "vehicle_id", "first_seq", F.col("created_at").alias("step_from"), F.col("next_created_at").alias("step_to"),
        F.col("battery_level_pct").alias("level_from"), F.col("next_battery_level_pct").alias("level_to"),
    )


def charging_curve(steps: DataFrame) -> DataFrame:
    """Charging speed per vehicle and band of ten percent, from the steps that begin in the band.

    A fall in level counts as negative. Bands whose steps took no time have no speed and are left out.
    """
    band = (F.floor(F.col("level_from") / 10) * 10).cast("int")
    took = F.unix_micros("step_to") - F.unix_micros("step_from")
    out = steps.groupBy("vehicle_id", band.alias("band_start")).agg(
        F.count("*").alias("n_steps"), F.sum(F.col("level_to") - F.col("level_from")).alias("gained_pct"), F.sum(took).alias("us")
    )
    hours = F.col("us") / F.lit(3600.0 * MICROS)
    return out.where("us > 0").select("vehicle_id", "band_start", "n_steps", "gained_pct", hours.alias("charging_h"), (F.col("gained_pct") / hours).alias("pct_per_h"))


def _slot(t: str) -> Column:
    return (F.floor(F.unix_micros(t) / F.lit(BLOCK_SECONDS * MICROS)) % DAY_BLOCKS).cast("int")


def load_forecast(by_area: DataFrame, start: datetime | str, days: int, reach: int = 4, prior_days: float = 1.0) -> DataFrame:
    """Expected number of charging vehicles per price area and 15-minute block of ``days`` days from ``start``.

    ``by_area`` has ``price_area``, ``time_block`` and ``n_charging`` of earlier blocks. The forecast is the area's mean
    at that time of day, taken over the blocks up to ``reach`` before and after it with falling weight, and drawn
    towards the area's overall mean as if ``prior_days`` more days had shown it. A null area is one of its own.
    """
    known = by_area.where(F.col("time_block") < ts_literal(start)).select("price_area", "time_block", F.col("n_charging").cast("double").alias("n"))
    overall = known.groupBy("price_area").agg(F.avg("n").alias("mean"))
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    near = known.groupBy("price_area", _slot("time_block").alias("own")).agg(F.sum("n").alias("n"), F.count("*").alias("days")).select("*", offsets.alias("off"))
    weight = 1 - F.abs("off") / F.lit(reach + 1.0)
    profile = near.groupBy("price_area", F.pmod(F.col("own") + F.col("off"), F.lit(DAY_BLOCKS)).alias("slot")).agg(
        F.sum(F.col("n") * weight).alias("n"), F.sum(F.col("days") * weight).alias("weight")
    )
    last = F.timestamp_micros(F.unix_micros(ts_literal(start)) + F.lit((days * 86_400 - BLOCK_SECONDS) * MICROS))
    asked = overall.select("price_area", "mean", F.explode(F.sequence(ts_literal(start), last, interval_seconds(BLOCK_SECONDS))).alias("time_block"))
    asked = asked.withColumn("slot", _slot("time_block")).alias("a")
    same = F.col("a.price_area").eqNullSafe(F.col("p.price_area")) & (F.col("a.slot") == F.col("p.slot"))
    prior = F.lit(prior_days * (reach + 1))
    expected = (F.coalesce("p.n", F.lit(0.0)) + prior * F.col("a.mean")) / (F.coalesce("p.weight", F.lit(0.0)) + prior)
    return asked.join(profile.alias("p"), same, "left").select("a.price_area", "a.time_block", expected.alias("expected_charging"))
