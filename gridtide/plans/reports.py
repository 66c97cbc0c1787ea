"""Reports on the telemetry tables: sessions, outages, uptime, statuses, data quality, logs.

All reports aggregate with map-side combining wherever rows collapse, and use the skew-safe
per-key scans for anything ordered in time, so a hot charger or vehicle does not serialise work.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.aggregates import last_value, latest, time_seq_key
from gridtide.functions.timeblocks import BLOCK_SECONDS, MICROS, block_start, day_of, ts_literal
from gridtide.operators import liveness
from gridtide.operators.intervals import micros_to_seconds
from gridtide.operators.logs import PREFERENCE_MARKER, classify_marker_lines
from gridtide.operators.runs import label_runs, run_bounds
from gridtide.operators.scan import neighbours, time_bucket_id
from gridtide.operators.statuses import held_per_period
from gridtide.plans.charging import PLACEHOLDER_CHARGER, HistoryWindow

DAY_SECONDS = 86_400


def normalised_status(c: str) -> Column:
    """Status compared loosely: surrounding white space trimmed, lower case."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def once_per_seq(df: DataFrame) -> DataFrame:
    """Collapse exact re-exports (rows sharing ``seq`` are identical copies).

    Planned as an aggregate with map-side combining, so even a huge group of copies shrinks
    before the shuffle.
    """
    return df.dropDuplicates(["seq"])


# ---------------------------------------------------------------- vehicles


def charge_sessions(vehicle_event: DataFrame) -> DataFrame:
    """Plug-in sessions: maximal runs of consecutive plugged-in readings per vehicle."""
    ev = once_per_seq(vehicle_event).where(F.col("is_plugged_in").isNotNull())
    ev = ev.select("vehicle_id", "created_at", "seq", "is_plugged_in", "battery_level_pct")
    runs = label_runs(ev, ["vehicle_id"], "created_at", "seq", "is_plugged_in")
    has_level = F.col("battery_level_pct").isNotNull()
    pos = F.struct("created_at", "seq")
    out = run_bounds(
        runs,
        ["vehicle_id"],
        "created_at",
        "seq",
        [
            F.min_by("battery_level_pct", F.when(has_level, pos)).alias("level_start"),
            F.max_by("battery_level_pct", F.when(has_level, pos)).alias("level_end"),
        ],
    )
    return out.select(
        "vehicle_id",
        F.col("run_id").alias("first_seq"),
        F.col("run_first").alias("session_start"),
        F.col("run_last").alias("session_end"),
        F.col("n_rows").alias("n_readings"),
        "level_start",
        "level_end",
    )


def hour_of_week(t: str) -> F.Column:
    """Hour of the UTC week, 0 = Monday 00:00-00:59 (1970-01-01 was a Thursday)."""
    hours = F.floor(F.unix_micros(t) / F.lit(3600 * MICROS))
    return F.pmod(hours + F.lit(72), F.lit(168)).cast("int")


def plugin_hour_profile(sessions: DataFrame) -> DataFrame:
    """Session starts per vehicle and hour of the week, summed over weeks."""
    return sessions.groupBy("vehicle_id", hour_of_week("session_start").alias("hour_of_week")).agg(
        F.count(F.lit(1)).alias("n_sessions")
    )


def vehicle_state_snapshot(vehicle_event: DataFrame, reference_date: datetime | str) -> DataFrame:
    """Latest reading of every vehicle at the reference date, verbatim."""
    ev = vehicle_event.where(F.col("created_at") <= ts_literal(reference_date))
    cols = ["created_at", "seq", "is_plugged_in", "is_charging", "is_fully_charged", "battery_level_pct", "battery_capacity_kwh"]
    newest = ev.groupBy("vehicle_id").agg(latest(F.struct(*cols), "created_at", "seq").alias("r"))
    return newest.select("vehicle_id", *[F.col("r." + c).alias(c) for c in cols])


def vehicle_event_duplicates(vehicle_event: DataFrame) -> DataFrame:
    """Groups of readings equal in every column but ``seq`` (nulls equal), holding several rows."""
    content = [c for c in vehicle_event.columns if c != "seq"]
    per_seq = vehicle_event.groupBy(*content, "seq").agg(F.count(F.lit(1)).alias("_n"))
    groups = per_seq.groupBy(*content).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_seq"), F.min("seq").alias("min_seq")
    )
    return groups.where(F.col("n_rows") > 1).select("min_seq", "vehicle_id", "created_at", "n_rows", "n_seq")


def battery_level_quantiles(vehicle_event: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each vehicle's battery level.

    ``percentile_approx`` merges per-task sketches, so a vehicle with a huge share of rows does
    not need its values in one place; rank error is at most ``n / accuracy``.
    """
    ev = once_per_seq(vehicle_event).where(F.col("battery_level_pct").isNotNull())
    q = F.percentile_approx("battery_level_pct", [0.1, 0.5, 0.9], accuracy)
    agg = ev.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_levels"), q.alias("q"))
    return agg.select(
        "vehicle_id", "n_levels", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def distinct_vehicles_daily(vehicle_event: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct vehicles per UTC day from mergeable HLL sketches.

    The sketch is exact while a day holds few vehicles (it keeps the coupons themselves) and
    has a relative standard error of about 0.8% at ``lg_config_k=14`` beyond that.
    """
    per_day = vehicle_event.groupBy(day_of("created_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", lg_config_k)).alias("n_vehicles")
    )
    return per_day


def grid_coverage(enriched: DataFrame) -> DataFrame:
    """Share of each pair's block grid that holds real readings."""
    blocks = enriched.groupBy("charger_id", "vehicle_id", block_start("at").alias("b")).agg(F.count(F.lit(1)).alias("_n"))
    span = blocks.groupBy("charger_id", "vehicle_id").agg(
        F.min("b").alias("lo"), F.max("b").alias("hi"), F.count(F.lit(1)).alias("n_occupied")
    )
    n_blocks = ((F.unix_micros("hi") - F.unix_micros("lo")) / F.lit(BLOCK_SECONDS * MICROS)).cast("long") + 1
    return span.select(
        "charger_id", "vehicle_id", n_blocks.alias("n_blocks"), "n_occupied",
        (F.col("n_occupied") / n_blocks).alias("coverage"),
    )


def orphan_references(vehicle_event: DataFrame, vehicle: DataFrame, evse_status: DataFrame, heartbeat: DataFrame, charger: DataFrame) -> DataFrame:
    """Telemetry ids unknown to the dimension tables, with the rows carrying them.

    Rows are counted per id first (map-side combined), and only the per-id counts meet the
    dimension in an anti join.
    """

    def orphans(df: DataFrame, col: str, dim: DataFrame, source: str) -> DataFrame:
        counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("orphan_id")).agg(F.count(F.lit(1)).alias("n_rows"))
        known = dim.select(F.col("id").alias("orphan_id")).where(F.col("orphan_id").isNotNull())
        return counts.join(known, "orphan_id", "left_anti").select(F.lit(source).alias("source"), "orphan_id", "n_rows")

    return (
        orphans(vehicle_event, "vehicle_id", vehicle, "vehicle_event")
        .unionByName(orphans(evse_status, "charger_id", charger, "evse_status"))
        .unionByName(orphans(heartbeat, "charger_id", charger, "heartbeat"))
    )


# ---------------------------------------------------------------- heartbeats


def _real(heartbeat: DataFrame) -> DataFrame:
    return heartbeat.where(F.col("charger_id") != PLACEHOLDER_CHARGER)


def charger_outages(heartbeat: DataFrame) -> DataFrame:
    """Every outage between consecutive heartbeat runs of every charger (all times)."""
    return liveness.charger_outages(_real(heartbeat))


def charger_uptime_daily(heartbeat: DataFrame) -> DataFrame:
    """Connected seconds per charger and UTC day, zero days included, from heartbeat runs."""
    up = liveness.uptime_by_block(_real(heartbeat), DAY_SECONDS, block_col="_day", include_end_instant=True)
    return up.select("charger_id", day_of("_day").alias("day"), micros_to_seconds(F.col("uptime_us")).alias("uptime_s"))


def heartbeat_top_chargers(heartbeat: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` chargers with most heartbeat rows and their share of all rows.

    A top-k: each task keeps its best ``n``; the rank is numbered on those ``n`` rows only.
    """
    total = heartbeat.agg(F.count(F.lit(1)).alias("_total"))
    counts = _real(heartbeat).where(F.col("charger_id").isNotNull()).groupBy("charger_id").agg(F.count(F.lit(1)).alias("n_beats"))
    top = counts.orderBy(F.col("n_beats").desc(), F.col("charger_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_beats").desc(), F.col("charger_id").asc())))
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int").alias("rank"), "charger_id", "n_beats", (F.col("n_beats") / F.col("_total")).alias("share")
    )


def heartbeat_gap_quantiles(heartbeat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gaps between distinct beat times."""
    distinct = _real(heartbeat).groupBy("charger_id", "recorded_at").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    nb = neighbours(distinct, ["charger_id"], ["recorded_at"], ["recorded_at"], time_bucket_id("recorded_at"))
    gaps = nb.where(F.col("prev_recorded_at").isNotNull()).select(
        "charger_id", micros_to_seconds(F.unix_micros("recorded_at") - F.unix_micros("prev_recorded_at")).alias("gap_s")
    )
    q = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy)
    agg = gaps.groupBy("charger_id").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("q"))
    return agg.select("charger_id", "n_gaps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- statuses


def keyed_statuses(evse_status: DataFrame) -> DataFrame:
    s = once_per_seq(evse_status)
    return s.where(
        (F.col("charger_id") != PLACEHOLDER_CHARGER) & F.col("connector_id").isNotNull() & F.col("new_status").isNotNull()
    )


def status_duration_daily(evse_status: DataFrame) -> DataFrame:
    """Seconds per connector, status and UTC day; the last notice holds to the input's end.

    The end is one global maximum (a one-row aggregate broadcast to every task).
    """
    s = keyed_statuses(evse_status)
    end = s.agg(F.max("updated_at").alias("_end"))
    s = s.crossJoin(F.broadcast(end))
    held = held_per_period(
        s, ["charger_id", "connector_id"], "updated_at", "seq", "new_status", F.col("_end"),
        DAY_SECONDS, "_day", carry=["_end"],
    )
    return held.select(
        "charger_id", "connector_id", F.col("new_status").alias("status"), day_of("_day").alias("day"), "held_s"
    )


def status_transitions(evse_status: DataFrame) -> DataFrame:
    """How often each normalised status follows another on the same connector."""
    s = keyed_statuses(evse_status).select("charger_id", "connector_id", "updated_at", "seq", normalised_status("new_status").alias("st"))
    nb = neighbours(s, ["charger_id", "connector_id"], ["updated_at", "seq"], ["st"], time_bucket_id("updated_at"))
    moves = nb.where(F.col("prev_st").isNotNull() & (F.col("prev_st") != F.col("st")))
    return moves.groupBy(F.col("prev_st").alias("from_status"), F.col("st").alias("to_status")).agg(F.count(F.lit(1)).alias("n"))


def fault_episodes(evse_status: DataFrame) -> DataFrame:
    """Runs of fault notices per connector: start, the next other notice, notices in the run."""
    s = keyed_statuses(evse_status).select(
        "charger_id", "connector_id", "updated_at", "seq", (normalised_status("new_status") == "faulted").alias("faulted")
    )
    runs = label_runs(s, ["charger_id", "connector_id"], "updated_at", "seq", "faulted", ["updated_at"])
    ended = F.col("next_faulted").isNotNull() & ~F.col("next_faulted")
    out = run_bounds(
        runs, ["charger_id", "connector_id"], "updated_at", "seq", [F.max(F.when(ended, F.col("next_updated_at"))).alias("fault_end")]
    )
    return out.select(
        "charger_id", "connector_id", F.col("run_id").alias("first_seq"), F.col("run_first").alias("fault_start"),
        "fault_end", "n_rows",
    )


def charger_status_snapshot(evse_status: DataFrame, reference_date: datetime | str) -> DataFrame:
    """Latest status notice of every connector at the reference date, status verbatim."""
    s = evse_status.where(
        (F.col("charger_id") != PLACEHOLDER_CHARGER)
        & F.col("connector_id").isNotNull()
        & (F.col("updated_at") <= ts_literal(reference_date))
    )
    newest = s.groupBy("charger_id", "connector_id").agg(
        latest(F.struct("updated_at", F.col("new_status").alias("status")), "updated_at", "seq").alias("r")
    )
    return newest.select("charger_id", "connector_id", "r.updated_at", "r.status")


def charger_daily_summary(evse_status: DataFrame, heartbeat: DataFrame, window: HistoryWindow) -> DataFrame:
    """Status notices, fault notices and heartbeats per charger and UTC day in the window."""
    s = window.keep(evse_status, "updated_at").where(F.col("charger_id") != PLACEHOLDER_CHARGER)
    s = s.groupBy("charger_id", day_of("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_status"), F.count_if(normalised_status("new_status") == "faulted").alias("n_faulted")
    )
    h = window.keep(heartbeat, "recorded_at").where(F.col("charger_id") != PLACEHOLDER_CHARGER)
    h = h.groupBy("charger_id", day_of("recorded_at").alias("day")).agg(F.count(F.lit(1)).alias("n_beats"))
    j = s.join(h, ["charger_id", "day"], "full")
    return j.select(
        "charger_id", "day",
        F.coalesce("n_status", F.lit(0)).alias("n_status"),
        F.coalesce("n_faulted", F.lit(0)).alias("n_faulted"),
        F.coalesce("n_beats", F.lit(0)).alias("n_beats"),
    )


# ---------------------------------------------------------------- the dataset


def charging_vehicles_by_area(ds: DataFrame) -> DataFrame:
    """Vehicles present, plugged in and charging per price area and block (each vehicle once)."""
    per_vehicle = ds.groupBy("price_area", "time_block", "vehicle_id").agg(
        F.max(F.coalesce(F.col("is_plugged_in"), F.lit(False))).alias("_p"),
        F.max(F.coalesce(F.col("is_charging"), F.lit(False))).alias("_c"),
    )
    return per_vehicle.groupBy("price_area", "time_block").agg(
        F.count("vehicle_id").alias("n_vehicles"),
        F.count_if(F.col("_p") & F.col("vehicle_id").isNotNull()).alias("n_plugged"),
        F.count_if(F.col("_c") & F.col("vehicle_id").isNotNull()).alias("n_charging"),
    )


# ---------------------------------------------------------------- logs


def log_file_stats(log_lines: DataFrame) -> DataFrame:
    """Per log file: readable or not, lines, marker lines, parsed preferences and their range."""
    name = F.col("file_name")
    readable = ~name.contains("/") & name.endswith(".gz")
    marked = F.col("value").contains(PREFERENCE_MARKER)
    d = log_lines.withColumn("_readable", readable).withColumn("_marked", marked)
    parsed = classify_marker_lines(d.where(F.col("_marked") & F.col("_readable")))
    parsed_at = parsed.where(F.col("reason").isNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_parsed"), F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    base = d.groupBy("file_name").agg(
        F.first("_readable").alias("readable"), F.count(F.lit(1)).alias("n_lines"), F.count_if("_marked").alias("n_marker")
    )
    j = base.join(parsed_at, "file_name", "left")
    return j.select(
        "file_name", "readable", "n_lines", "n_marker", F.coalesce("n_parsed", F.lit(0)).alias("n_parsed"), "first_at", "last_at"
    )


def unmatched_log_serials(prefs: DataFrame, charger: DataFrame) -> DataFrame:
    """Serials in parsed preferences that no charger row carries (exact text)."""
    per = prefs.groupBy("serial_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    known = charger.select("serial_id").where(F.col("serial_id").isNotNull())
    return per.join(known, "serial_id", "left_anti")


def latest_preferences(prefs: DataFrame, reference_date: datetime | str) -> DataFrame:
    """Each serial's last parsed preference at or before the reference date."""
    cols = ["file_name", "line_no", "at", "ready_time", "target_soc"]
    p = prefs.where(F.col("at") <= ts_literal(reference_date))
    newest = p.groupBy("serial_id").agg(last_value(F.struct(*cols), "at", "file_name", "line_no").alias("r"))
    return newest.select("r.file_name", "r.line_no", "r.at", "serial_id", "r.ready_time", "r.target_soc")


def preference_changes(prefs: DataFrame) -> DataFrame:
    """Preference lines whose (ready time, target) differs from the serial's previous line."""
    nb = neighbours(
        prefs, ["serial_id"], ["at", "file_name", "line_no"], ["ready_time", "target_soc"], time_bucket_id("at", DAY_SECONDS)
    )
    first = F.col("prev_ready_time").isNull() & F.col("prev_target_soc").isNull()
    changed = ~F.col("ready_time").eqNullSafe(F.col("prev_ready_time")) | ~F.col("target_soc").eqNullSafe(F.col("prev_target_soc"))
    return nb.where(first | changed).select("file_name", "line_no", "at", "serial_id", "ready_time", "target_soc")


def session_energy(vehicle_event: DataFrame) -> DataFrame:
    """Energy added per plug-in session from the battery level at both ends and the capacity.

    Sessions are those of ``charge_sessions``. The capacity is the session's latest reported
    ``battery_capacity_kwh``; levels are clipped to 0..100 for the energy (glitch readings of -1
    or 101 stay visible in the level columns). Energy is null when a level or the capacity is
    missing, and negative when the battery drained while plugged in.
    """
    ev = once_per_seq(vehicle_event).where(F.col("is_plugged_in").isNotNull())
    ev = ev.select("vehicle_id", "created_at", "seq", "is_plugged_in", "battery_level_pct", "battery_capacity_kwh")
    runs = label_runs(ev, ["vehicle_id"], "created_at", "seq", "is_plugged_in")
    key = time_seq_key("created_at", "seq")
    has_level = F.col("battery_level_pct").isNotNull()
    has_cap = F.col("battery_capacity_kwh").isNotNull()
    out = run_bounds(
        runs, ["vehicle_id"], "created_at", "seq",
        [
            F.min_by("battery_level_pct", F.when(has_level, key)).alias("level_start"),
            F.max_by("battery_level_pct", F.when(has_level, key)).alias("level_end"),
            F.max_by("battery_capacity_kwh", F.when(has_cap, key)).alias("capacity_kwh"),
        ],
    )
    def clip(c: str) -> Column:
        # greatest/least skip nulls, so a missing level is kept null explicitly
        return F.when(F.col(c).isNotNull(), F.greatest(F.lit(0), F.least(F.lit(100), F.col(c))))

    energy = (clip("level_end") - clip("level_start")) / F.lit(100.0) * F.col("capacity_kwh")
    return out.select(
        "vehicle_id", F.col("run_id").alias("first_seq"), F.col("run_first").alias("session_start"),
        F.col("run_last").alias("session_end"), "level_start", "level_end", "capacity_kwh", energy.alias("energy_kwh"),
    )


def charger_liveness(heartbeat: DataFrame, window: HistoryWindow, timeout_seconds: int = 30) -> DataFrame:
    """Each charger's last beat in the window; connected when within the timeout of the newest beat."""
    beats = window.keep(heartbeat, "recorded_at").where(F.col("charger_id") != PLACEHOLDER_CHARGER)
    last = beats.groupBy("charger_id").agg(F.max("recorded_at").alias("last_beat"))
    newest = last.agg(F.max("last_beat").alias("_t"))
    cut = F.timestamp_micros(F.unix_micros("_t") - F.lit(timeout_seconds * MICROS))
    return last.crossJoin(F.broadcast(newest)).select("charger_id", "last_beat", (F.col("last_beat") >= cut).alias("is_connected"))
