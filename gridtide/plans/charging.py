"""The 15-minute charging dataset: one row per block, charger, vehicle and connector.

Four irregular series are resampled onto 15-minute blocks, aligned, joined and gap-filled:

1. vehicle readings per (charger, vehicle): last battery values, most frequent flags;
2. charging preferences per charger serial, parsed from agent logs, attached as of each block;
3. OCPP status per (charger, connector): the most frequent status of the block;
4. connectivity per charger: the most frequent connect/disconnect edge derived from heartbeats.

Each series is aggregated to blocks *before* it is joined; every join and window after that sees
at most one row per key and block, so its cost follows the number of blocks, not the number of
raw readings, and hot keys are already reduced by map-side aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.aggregates import bool_mode, last_value, latest, mode_value
from gridtide.functions.timeblocks import BLOCK_SECONDS, history_bounds, in_history_window
from gridtide.operators.asof import asof_join
from gridtide.operators.liveness import connectivity_by_duration, connectivity_edges
from gridtide.operators.logs import finished_log_lines, marker_lines, preference_events
from gridtide.operators.resample import backward_fill, fill_if_observed, forward_fill, resample
from gridtide.operators.statuses import longest_held

PLACEHOLDER_CHARGER = -1

# Defaults the column dictionary documents for rows without recorded preferences.
DEFAULT_READY_TIME = "08:00"
DEFAULT_TARGET_SOC = 80

VEHICLE_BLOCK_COLUMNS = [
    "time_block", "charger_id", "vehicle_id", "serial_id", "price_area", "grid_area",
    "user_battery_kwh", "enode_battery_kwh", "battery_level_pct", "is_plugged_in", "is_charging",
    "is_fully_charged",
]
DATASET_COLUMNS = [
    "time_block", "charger_id", "connector_id", "vehicle_id", "price_area", "grid_area",
    "user_battery_kwh", "enode_battery_kwh", "battery_level_pct", "is_plugged_in", "is_charging",
    "is_fully_charged", "ready_time", "target_soc_min", "target_soc_max", "status",
    "is_charger_connected",
]


@dataclass(frozen=True)
class HistoryWindow:
    """A resolved history window ``[lo, hi]``; ``lo`` is None when there is no lower bound."""

    lo: datetime | None
    hi: datetime

    @classmethod
    def of(cls, reference_date: datetime | str | None, history_days: int | None) -> "HistoryWindow":
        lo, hi = history_bounds(reference_date, history_days)
        return cls(lo, hi)

    def keep(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.where(in_history_window(time_col, self.lo, self.hi))


# ---------------------------------------------------------------- dimensions and filters


def active_chargers(charger: DataFrame) -> DataFrame:
    """Live chargers: not soft-deleted and not the placeholder id (a null id is dropped too)."""
    return charger.where(F.col("removed_at").isNull() & (F.col("id") != PLACEHOLDER_CHARGER))


def charger_vehicle_pairs(charger: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Every live charger with every live vehicle of its account (current membership).

    Left join on ``account_id``, filtered *after* the join: a charger without vehicles keeps one
    row with a null vehicle, a charger whose vehicles are all removed disappears.
    """
    c = charger.alias("c")
    v = vehicle.alias("v")
    j = c.join(v, F.col("c.account_id") == F.col("v.account_id"), "left")
    j = j.where(
        F.col("c.removed_at").isNull()
        & F.col("v.removed_at").isNull()
        & (F.col("c.id") != PLACEHOLDER_CHARGER)
    )
    return j.select(
        F.col("c.id").alias("charger_id"),
        F.col("c.serial_id").alias("serial_id"),
        F.col("v.id").alias("vehicle_id"),
        F.col("c.price_area").alias("price_area"),
        F.col("c.grid_area").alias("grid_area"),
        F.col("c.battery_kwh").alias("user_battery_kwh"),
    )


def status_events(evse_status: DataFrame, window: HistoryWindow) -> DataFrame:
    """Real chargers' status notices in the window, as ``(at, charger_id, connector_id, status, seq)``."""
    s = window.keep(evse_status, "updated_at").where(F.col("charger_id") != PLACEHOLDER_CHARGER)
    return s.select(
        F.col("updated_at").alias("at"), "charger_id", "connector_id", F.col("new_status").alias("status"), "seq"
    )


def real_heartbeats(heartbeat: DataFrame, window: HistoryWindow) -> DataFrame:
    """Heartbeats of real chargers in the window."""
    return window.keep(heartbeat, "recorded_at").where(F.col("charger_id") != PLACEHOLDER_CHARGER)


def enrich_vehicle_events(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each reading once per charger paired with its vehicle; readings of unpaired vehicles drop."""
    j = events.join(pairs.where(F.col("vehicle_id").isNotNull()), "vehicle_id", "inner")
    return j.select(
        F.col("created_at").alias("at"), "charger_id", "serial_id", "vehicle_id", "price_area", "grid_area",
        "user_battery_kwh", "is_plugged_in", "is_charging", "is_fully_charged", "battery_level_pct",
        F.col("battery_capacity_kwh").alias("enode_battery_kwh"), "seq",
    )


# ---------------------------------------------------------------- resampled series


def vehicle_state_aggs() -> dict[str, Column]:
    """A vehicle's state in a block: last battery level and capacity, most frequent flags."""
    return {
        "battery_level_pct": latest("battery_level_pct", "created_at", "seq"),
        "enode_battery_kwh": latest("battery_capacity_kwh", "created_at", "seq"),
        "is_plugged_in": bool_mode("is_plugged_in"),
        "is_charging": bool_mode("is_charging"),
        "is_fully_charged": bool_mode("is_fully_charged"),
    }


def vehicle_state_blocks(events: DataFrame, densify: bool = True, fill: bool = True) -> DataFrame:
    """Per vehicle and block: last battery level and capacity, most frequent flags, gaps filled."""
    return resample(events, ["vehicle_id"], vehicle_state_aggs(), time_col="created_at", densify=densify, fill=fill)


def vehicle_blocks(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per paired (charger, vehicle) and block: the vehicle's block state plus the pair's columns.

    Every copy of a reading carries the same vehicle values and the pair's columns are constant
    per pair, so resampling per vehicle and joining the pairs afterwards gives the same rows as
    resampling the paired copies, without multiplying raw readings by chargers before the
    shuffle. The join is on ``vehicle_id``, the key the blocks are already partitioned by, so a
    shuffled hash join built on the pairs moves only the (dimension-sized) pairs; without the
    hint the planner's size estimate for the pairs join (a product of both dimension sizes)
    can make it broadcast the block side instead.
    """
    return paired_blocks(vehicle_state_blocks(events), pairs)


def paired_blocks(states: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each vehicle's block states once per charger paired with it, with the pair's columns."""
    paired_pairs = pairs.where(F.col("vehicle_id").isNotNull()).hint("shuffle_hash")
    more = [c for c in states.columns if c not in VEHICLE_BLOCK_COLUMNS]
    return states.join(paired_pairs, "vehicle_id", "inner").select(*VEHICLE_BLOCK_COLUMNS, *more)


def preference_block_values(prefs: DataFrame) -> DataFrame:
    """Occupied preference blocks: the last line's ready time and target per (serial, block)."""
    last = last_value(F.struct("ready_time", "target_soc"), "at", "file_name", "line_no")
    b = resample(prefs, ["serial_id"], {"_pref": last}, time_col="at", densify=False, fill=False)
    return b.select("serial_id", "time_block", "_pref.ready_time", "_pref.target_soc")


def schedule_blocks(prefs: DataFrame) -> DataFrame:
    """Preference per serial on the full grid from its first to its last occupied block."""
    last = last_value(F.struct("ready_time", "target_soc"), "at", "file_name", "line_no")
    b = resample(prefs, ["serial_id"], {"_pref": last}, time_col="at")
    return b.select("serial_id", "time_block", "_pref.ready_time", "_pref.target_soc")


def status_blocks(statuses: DataFrame) -> DataFrame:
    """Most frequent status per (charger, connector, block), carried into empty blocks.

    Notices without a connector are dropped (they cannot be keyed).
    """
    keyed = statuses.where(F.col("connector_id").isNotNull())
    return resample(keyed, ["charger_id", "connector_id"], {"status": mode_value("status")}, time_col="at").select(
        "charger_id", "connector_id", "time_block", "status"
    )


def longest_status_blocks(statuses: DataFrame) -> DataFrame:
    """Status held longest per (charger, connector, block) and its held seconds."""
    keyed = statuses.where(F.col("connector_id").isNotNull() & F.col("status").isNotNull())
    return longest_held(keyed, ["charger_id", "connector_id"], "at", "seq", "status", BLOCK_SECONDS)


def connectivity_blocks(edges: DataFrame) -> DataFrame:
    """More frequent edge value per (charger, block) (a tie is false), carried into empty blocks."""
    return resample(edges, ["charger_id"], {"is_charger_connected": bool_mode("is_charger_connected")}, time_col="at")


# ---------------------------------------------------------------- assembly


def schedule_outer_join(vblocks: DataFrame, sblocks: DataFrame) -> DataFrame:
    """Vehicle blocks and preference blocks side by side on (block, serial); null serials never match."""
    return vblocks.join(sblocks, ["time_block", "serial_id"], "full").select(
        *VEHICLE_BLOCK_COLUMNS, "ready_time", "target_soc"
    )


def schedule_asof_join(vblocks: DataFrame, pref_blocks: DataFrame) -> DataFrame:
    """Each vehicle block with the latest occupied preference block of its serial at or before it."""
    return asof_join(vblocks, pref_blocks, ["serial_id"], "time_block", ["ready_time", "target_soc"])


def status_left_join(left: DataFrame, sblocks: DataFrame) -> DataFrame:
    """One row per matching connector of the block's status; unmatched rows keep null status."""
    return left.join(sblocks, ["time_block", "charger_id"], "left").select(
        *left.columns, "connector_id", "status"
    )


def connectivity_left_join(left: DataFrame, cblocks: DataFrame) -> DataFrame:
    """The block's connectivity flag of the charger (at most one match per row)."""
    return left.join(cblocks, ["time_block", "charger_id"], "left").select(*left.columns, "is_charger_connected")


def fill_gaps(joined: DataFrame, backfill: bool = True, connectivity_default: bool = True) -> DataFrame:
    """Connectivity nulls to false when any connectivity exists, then forward and backward fill.

    Fills run per (charger, vehicle) in (block, connector) order over every other column. Both
    fill passes share one shuffle by pair; each pair holds at most a few rows per block.

    The default rule needs one fact about the whole table. Once it applies no connectivity null
    is left to fill, so the final column is ``coalesce(joined value, false)`` when any value
    exists and null otherwise. With ``connectivity_default=False`` the column is returned
    unfilled, as joined, for a caller that knows this fact already.
    """
    keys = ["charger_id", "vehicle_id"]
    cols = [c for c in joined.columns if c not in ("time_block", *keys)]
    if connectivity_default:
        d = fill_if_observed(joined, "is_charger_connected")
    else:
        cols = [c for c in cols if c != "is_charger_connected"]
        d = joined
    d = d.withColumn("_conn_order", F.col("connector_id"))
    d = forward_fill(d, keys, [F.col("time_block"), F.col("_conn_order")], cols)
    if backfill:
        d = backward_fill(d, keys, [F.col("time_block").desc(), F.col("_conn_order").desc()], cols)
    return d.drop("_conn_order")


def output_projection(filled: DataFrame) -> DataFrame:
    """The 17 exported columns in their fixed order; the target is copied to min and max."""
    return filled.withColumn("target_soc_min", F.col("target_soc")).withColumn(
        "target_soc_max", F.col("target_soc")
    ).select(*DATASET_COLUMNS)


def with_default_preferences(ds: DataFrame) -> DataFrame:
    """Rows without recorded preferences get the documented defaults; other values stay."""
    return ds.withColumns(
        {
            "ready_time": F.coalesce(F.col("ready_time"), F.lit(DEFAULT_READY_TIME)),
            "target_soc_min": F.coalesce(F.col("target_soc_min"), F.lit(DEFAULT_TARGET_SOC)),
            "target_soc_max": F.coalesce(F.col("target_soc_max"), F.lit(DEFAULT_TARGET_SOC)),
        }
    )


@dataclass(frozen=True)
class Sources:
    """The six inputs of one build. ``log_lines`` holds ``(file_name, line_no, value)``."""

    charger: DataFrame
    vehicle: DataFrame
    vehicle_event: DataFrame
    evse_status: DataFrame
    heartbeat: DataFrame
    log_lines: DataFrame


def parsed_preferences(log_lines: DataFrame) -> DataFrame:
    """Preference events of finished logs (no time filter: older preferences carry in)."""
    return preference_events(marker_lines(finished_log_lines(log_lines)))


def join_blocks(
    pairs: DataFrame, states: DataFrame, occupied: DataFrame, prefs: DataFrame, sblocks: DataFrame, cblocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The joined block table before filling, and the flag of ``any_observed``.

    ``states`` are the vehicles' states on the full grid, ``occupied`` has at least each vehicle's first and last block.
    """
    with_prefs = schedule_asof_join(paired_blocks(states, pairs), prefs)
    joined = connectivity_left_join(status_left_join(with_prefs, sblocks), cblocks)
    return joined, any_observed(pairs, occupied, cblocks)


def any_observed(pairs: DataFrame, occupied: DataFrame, cblocks: DataFrame) -> DataFrame:
    """One row with ``_any_observed``, whether any joined row carries connectivity.

    Vehicle grids and connectivity grids are contiguous per key, so that holds exactly when some pair's
    vehicle block range overlaps its charger's connectivity block range; it is computed from per-key minima
    and maxima instead of a second pass over the joined table.
    """
    v_range = occupied.groupBy("vehicle_id").agg(F.min("time_block").alias("v_lo"), F.max("time_block").alias("v_hi"))
    c_range = cblocks.groupBy("charger_id").agg(F.min("time_block").alias("c_lo"), F.max("time_block").alias("c_hi"))
    ranges = (
        pairs.where(F.col("vehicle_id").isNotNull()).select("charger_id", "vehicle_id")
        .join(v_range, "vehicle_id").join(c_range, "charger_id")
    )
    overlap = F.greatest("v_lo", "c_lo") <= F.least("v_hi", "c_hi")
    return ranges.agg(F.coalesce(F.max(overlap), F.lit(False)).alias("_any_observed"))


def _assemble(
    src: Sources,
    window: HistoryWindow,
    status_rule: str = "frequent",
    connectivity_rule: str = "edges",
) -> tuple[DataFrame, DataFrame]:
    """The series of ``src`` resampled and joined, see ``join_blocks``."""
    pairs = charger_vehicle_pairs(src.charger, src.vehicle)
    events = window.keep(src.vehicle_event, "created_at")
    prefs = preference_block_values(parsed_preferences(src.log_lines))

    statuses = status_events(src.evse_status, window)
    if status_rule == "frequent":
        sblocks = status_blocks(statuses)
    elif status_rule == "longest":
        sblocks = longest_status_blocks(statuses).select("charger_id", "connector_id", "time_block", "status")
    else:
        raise ValueError(f"unknown status rule {status_rule!r}")

    beats = real_heartbeats(src.heartbeat, window)
    if connectivity_rule == "edges":
        cblocks = connectivity_blocks(connectivity_edges(beats))
    elif connectivity_rule == "duration":
        cblocks = connectivity_by_duration(beats).select("charger_id", "time_block", "is_charger_connected")
    else:
        raise ValueError(f"unknown connectivity rule {connectivity_rule!r}")

    occupied = vehicle_state_blocks(events, densify=False, fill=False)
    return join_blocks(pairs, vehicle_state_blocks(events), occupied, prefs, sblocks, cblocks)


def filled_blocks(
    src: Sources,
    window: HistoryWindow,
    status_rule: str = "frequent",
    connectivity_rule: str = "edges",
    backfill: bool = True,
) -> DataFrame:
    """The joined block table after ``fill_gaps``, with the joins computed once."""
    return fill_joined(*_assemble(src, window, status_rule, connectivity_rule), backfill)


def fill_joined(joined: DataFrame, observed: DataFrame, backfill: bool = True) -> DataFrame:
    """``fill_gaps`` for the result of ``join_blocks``, which already knows whether any connectivity exists."""
    filled = fill_gaps(joined, backfill=backfill, connectivity_default=False)
    conn = F.when(F.col("_any_observed"), F.coalesce(F.col("is_charger_connected"), F.lit(False)))
    return filled.crossJoin(F.broadcast(observed)).withColumn("is_charger_connected", conn).drop("_any_observed")


def charging_dataset(
    src: Sources,
    reference_date: datetime | str | None,
    history_days: int | None,
    status_rule: str = "frequent",
    connectivity_rule: str = "edges",
    backfill: bool = True,
    defaults: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Build the charging dataset for ``[reference_date - history_days, reference_date]``.

    Vehicle readings, statuses and heartbeats are restricted to the window; log lines are not
    (older preferences stay in force). ``status_rule`` is ``frequent`` (most frequent notice) or
    ``longest`` (held longest); ``connectivity_rule`` is ``edges`` (most frequent edge) or
    ``duration`` (disconnected when down more than half the block). ``backfill=False`` keeps
    later observations out of earlier blocks. ``defaults`` applies the documented preference
    defaults after filling. With ``ordered`` rows are sorted by ``time_block``.
    """
    window = HistoryWindow.of(reference_date, history_days)
    ds = output_projection(filled_blocks(src, window, status_rule, connectivity_rule, backfill))
    if defaults:
        ds = with_default_preferences(ds)
    return ds.orderBy("time_block") if ordered else ds
