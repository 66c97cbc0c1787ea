"""What charging asks of the grid, and how far it could be put off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.aggregates import latest
from gridtide.functions.timeblocks import BLOCK_SECONDS, MICROS, block_start, day_of, interval_seconds
from gridtide.operators.intervals import explode_over_blocks, micros_to_seconds
from gridtide.plans.charging_behaviour import charging_steps, connector_intervals

HOUR_SECONDS = 3600
HOUR_US = float(HOUR_SECONDS * MICROS)


def charging_peaks(evse_status: DataFrame, charger: DataFrame) -> DataFrame:
    """The greatest number of connectors charging at one moment, per grid area and UTC day.

    Charging times are cut into hours. Inside an hour the number only changes where some connector starts or
    stops, so changes are summed per moment first and the running count sees one area's hour at a time.
    ``peak_at`` is the day's first moment with the greatest number, ``peak_s`` how long it lasted in all. Chargers that
    are unknown or have no area count under a null area.
    """
    pieces = explode_over_blocks(connector_intervals(evse_status, ["charging"]), "held_from", "held_to", HOUR_SECONDS, "hour")
    areas = charger.select(F.col("id").alias("charger_id"), "grid_area")
    since = F.greatest("held_from", "hour")
    until = F.timestamp_micros(F.unix_micros(since) + F.col("overlap_us"))
    change = F.inline(F.array(F.struct(since.alias("at"), F.lit(1).alias("change")), F.struct(until.alias("at"), F.lit(-1).alias("change"))))
    changes = pieces.join(areas, "charger_id", "left").select("grid_area", "hour", change)
    moments = changes.groupBy("grid_area", "hour", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("grid_area", "hour").orderBy("at")
    counted = moments.select(
        "grid_area", day_of("hour").alias("day"), "at", F.sum("change").over(order).alias("n"),
        (F.unix_micros(F.lead("at").over(order)) - F.unix_micros("at")).alias("us"),
    )
    levels = counted.where("n > 0").groupBy("grid_area", "day", "n").agg(F.min("at").alias("at"), F.sum("us").alias("us"))
    top = levels.groupBy("grid_area", "day").agg(F.max(F.struct("n", "at", "us")).alias("top"))
    return top.select("grid_area", "day", F.col("top.n").alias("peak"), F.col("top.at").alias("peak_at"), micros_to_seconds(F.col("top.us")).alias("peak_s"))


def grid_area_load(vehicle_event: DataFrame, matches: DataFrame, charger: DataFrame) -> DataFrame:
    """Energy that vehicles charged per grid area and 15-minute block.

    A rise in battery level between two readings, times the vehicle's latest known capacity, is spread evenly over the
    time between them; a fall is no energy. ``matches`` names the charger of each session; without one, or
    without an area, a step counts under a null area. Vehicles of unknown capacity are counted but add no energy.
    """
    capacity = vehicle_event.where("battery_capacity_kwh > 0").groupBy("vehicle_id").agg(latest("battery_capacity_kwh", "created_at", "seq").alias("capacity"))
    areas = matches.join(charger.select(F.col("id").alias("charger_id"), "grid_area"), "charger_id").select("vehicle_id", "first_seq", "grid_area")
    took = F.unix_micros("step_to") - F.unix_micros("step_from")
    last = F.greatest("step_from", F.timestamp_micros(F.unix_micros("step_to") - 1))  # a step that takes no time lies in its own block
    steps = charging_steps(vehicle_event).select(
        "vehicle_id", "first_seq", "step_from", "step_to", took.alias("took"), F.greatest(F.col("level_to") - F.col("level_from"), F.lit(0)).alias("rise"),
        F.explode(F.sequence(block_start("step_from"), block_start(last), interval_seconds(BLOCK_SECONDS))).alias("time_block"),
    )
    block_end = F.unix_micros("time_block") + F.lit(BLOCK_SECONDS * MICROS)
    inside = F.least(F.unix_micros("step_to"), block_end) - F.greatest(F.unix_micros("step_from"), F.unix_micros("time_block"))
    share = F.when(F.col("took") == 0, 1.0).otherwise(F.try_divide(inside, F.col("took")))
    risen = steps.groupBy("vehicle_id", "first_seq", "time_block").agg(F.sum(F.col("rise") * share).alias("rise"))
    per_vehicle = risen.join(areas, ["vehicle_id", "first_seq"], "left").groupBy("grid_area", "time_block", "vehicle_id").agg(F.sum("rise").alias("rise"))
    return per_vehicle.join(capacity, "vehicle_id", "left").groupBy("grid_area", "time_block").agg(
        F.count("*").alias("n_vehicles"), F.count_if(F.col("capacity").isNull()).alias("n_unknown"),
        F.coalesce(F.sum(F.col("rise") / 100 * F.col("capacity")), F.lit(0.0)).alias("energy_kwh"),
    )


def _hours_needed(level: Column, target: Column, own: Column, fleet: Column) -> Column:
    """Sum over every whole percent from ``level`` to below ``target`` of the hours it takes; null if one has no speed."""

    def hours(percent: Column) -> Column:
        band = F.when(percent <= 100, (F.floor(percent / 10) * 10).cast("int"))
        speed = F.coalesce(F.try_element_at(own, band), F.try_element_at(fleet, band))
        return F.when(speed > 0, 1 / speed)

    percents = F.when(level < target, F.sequence(level, target - 1)).when(level >= target, F.array().cast("array<int>"))
    return F.when(level.between(0, 100), F.aggregate(percents, F.lit(0.0), lambda total, percent: total + hours(percent)))


def charging_slack(sessions: DataFrame, adherence: DataFrame, curve: DataFrame) -> DataFrame:
    """Hours that each session could have waited before charging and still met the target by the ready time.

    The time needed follows the vehicle's own charging speed at each level; where it has none above 0, the fleet's.
    An account with several chargers may have as many preferences; the one with the earliest ready time counts, then the
    highest target. ``slack_h`` is negative if the target was out of reach, and null if the level, the
    preference or a speed is unknown.
    """
    wanted = adherence.groupBy("vehicle_id", "first_seq").agg(
        F.min(F.struct(F.col("deadline").isNull().alias("none"), "deadline", (-F.col("target_soc")).alias("less"))).alias("p")
    ).select("vehicle_id", "first_seq", F.col("p.deadline").alias("ready_at"), (-F.col("p.less")).alias("target_soc"))
    speeds = F.map_from_entries(F.collect_list(F.struct("band_start", "speed")))  # at most eleven bands
    own = curve.where("pct_per_h > 0").withColumn("speed", F.col("pct_per_h")).groupBy("vehicle_id").agg(speeds.alias("own"))
    fleet = curve.groupBy("band_start").agg((F.sum("gained_pct") / F.sum("charging_h")).alias("speed")).agg(speeds.alias("fleet"))
    asked = wanted.join(sessions.select("vehicle_id", "first_seq", "session_start", "level_start"), ["vehicle_id", "first_seq"])
    asked = asked.join(own, "vehicle_id", "left").crossJoin(F.broadcast(fleet))
    asked = asked.withColumn("needed_h", _hours_needed(F.col("level_start"), F.col("target_soc"), F.col("own"), F.col("fleet")))
    wait = (F.unix_micros("ready_at") - F.unix_micros("session_start")) / F.lit(HOUR_US)
    return asked.select("vehicle_id", "first_seq", "ready_at", "target_soc", "needed_h", (wait - F.col("needed_h")).alias("slack_h"))
