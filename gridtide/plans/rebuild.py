"""Two builds of the charging dataset side by side, the later one with a longer window.

Both windows begin together, so nearly all rows are the same in both builds. They are resampled and joined
once, and two marks, ``in_old`` and ``in_new``, say which build holds a row. What differs are the ends: a
series goes on in the later build, the block in which the earlier window ends holds fewer readings there, and
gaps are filled from rows that only one build has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.aggregates import mode_value
from gridtide.functions.timeblocks import block_start, ts_literal
from gridtide.llm.store import stored
from gridtide.operators.liveness import edge_beats, edges_of_beats, heartbeat_neighbours
from gridtide.operators.resample import backward_fill, densify_grid, forward_fill, time_bucket
from gridtide.plans import charging as ch

BUILDS = ("old", "new")


def in_each_build(columns: Sequence[str]) -> dict[str, Column]:
    """The values that each build has in a row, null where it doesn't hold the row."""
    return {f"{build}_{c}": F.when(F.col(f"in_{build}"), F.col(c)) for build in BUILDS for c in columns}


def shared_series(
    rows: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column], time_col: str, end: datetime
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The filled block series of all ``rows`` and of those up to ``end``, marked, and each build's occupied blocks."""
    last = block_start(ts_literal(end))
    occupied = stored(time_bucket(rows, keys, time_col, aggs), "blocks")
    cut = stored(time_bucket(rows.where(F.col(time_col).between(last, ts_literal(end))), keys, time_col, aggs), "blocks")
    earlier = occupied.where(F.col("time_block") < last).unionByName(cut)
    ends = earlier.groupBy(*keys).agg(F.max("time_block").alias("_end"))
    values = [*aggs, "_end"]
    series = densify_grid(occupied.join(ends, list(keys), "left"), keys, values)
    series = forward_fill(series, keys, ["time_block"], values)
    in_old = F.coalesce(F.col("time_block") <= F.col("_end"), F.lit(False)) & (F.col("time_block") < last)
    series = series.withColumn("in_old", in_old).withColumn("in_new", F.lit(True)).drop("_end")
    tail = forward_fill(earlier.join(cut.select(*keys), list(keys), "left_semi"), keys, ["time_block"], list(aggs))
    tail = tail.where(F.col("time_block") == last).withColumn("in_old", F.lit(True)).withColumn("in_new", F.lit(False))
    return series.unionByName(tail), {"old": earlier, "new": occupied}


def status_rows(statuses: DataFrame, end: datetime) -> DataFrame:
    """Marked status blocks; a build without any status of a charger's block gets a row without a connector."""
    keyed = statuses.where(F.col("connector_id").isNotNull())
    series, _ = shared_series(keyed, ["charger_id", "connector_id"], {"status": mode_value("status")}, "at", end)
    known = series.where(F.col("time_block") <= ts_literal(end)).groupBy("charger_id", "time_block")
    known = known.agg((~F.max("in_old")).alias("in_old"), (~F.max("in_new")).alias("in_new")).where("in_old OR in_new")
    return series.unionByName(known, allowMissingColumns=True)


def connectivity_rows(beats: DataFrame, end: datetime) -> dict[str, DataFrame]:
    """Connectivity blocks of each build, from one scan of the heartbeats."""
    until = ts_literal(end)
    neighbours = heartbeat_neighbours(beats)
    crossing = (F.col("recorded_at") <= until) & (F.col("next_at") > until)
    at_edges = stored(edge_beats(neighbours, crossing), "edges")
    earlier = at_edges.where(F.col("recorded_at") <= until).withColumn("next_at", F.when(F.col("next_at") <= until, F.col("next_at")))
    return {build: ch.connectivity_blocks(edges_of_beats(nb)) for build, nb in (("old", earlier), ("new", at_edges))}


def differing_rows(src: ch.Sources, old: ch.HistoryWindow, new: ch.HistoryWindow) -> tuple[DataFrame, DataFrame]:
    """The rows of both builds before the end of ``old``, without those that are alike in both."""
    if old.lo != new.lo or old.hi > new.hi:
        raise ValueError("both windows must begin together, and the new one must not end first")
    pairs = ch.charger_vehicle_pairs(src.charger, src.vehicle)
    states, occupied = shared_series(new.keep(src.vehicle_event, "created_at"), ["vehicle_id"], ch.vehicle_state_aggs(), "created_at", old.hi)
    prefs = ch.preference_block_values(ch.parsed_preferences(src.log_lines))
    left = ch.schedule_asof_join(ch.paired_blocks(states, pairs), prefs)

    statuses = status_rows(ch.status_events(src.evse_status, new), old.hi).withColumnsRenamed({"in_old": "_s_old", "in_new": "_s_new"})
    joined = left.join(statuses, ["time_block", "charger_id"], "left")
    for build in BUILDS:
        joined = joined.withColumn(f"in_{build}", F.col(f"in_{build}") & F.coalesce(f"_s_{build}", F.lit(True)))
    joined = joined.where("in_old OR in_new").drop("_s_old", "_s_new", "serial_id")

    cblocks = {build: stored(blocks, "connectivity") for build, blocks in connectivity_rows(ch.real_heartbeats(src.heartbeat, new), old.hi).items()}
    sides = [blocks.withColumnRenamed("is_charger_connected", f"{build}_connected") for build, blocks in cblocks.items()]
    joined = joined.join(sides[0].join(sides[1], ["time_block", "charger_id"], "full"), ["time_block", "charger_id"], "left")

    keys = ["charger_id", "vehicle_id"]
    # states are carried forward per vehicle already, and other values of a block are the same in both builds
    keys, ends = ["charger_id", "vehicle_id"], ["old_connected", "new_connected"]
    apart, states = ["connector_id", "status"], list(ch.vehicle_state_aggs())
    shared = [c for c in joined.columns if c not in ("time_block", *keys, *ends, *apart, *states, "in_old", "in_new")]
    filled = joined.withColumns({"_order": F.col("connector_id"), **in_each_build(apart)}).drop(*apart)
    filled = forward_fill(filled, keys, [F.col("time_block"), F.col("_order")], [*shared, *in_each_build(apart)])
    values = [*apart, *states, *shared]
    filled = filled.withColumns(in_each_build([*states, *shared])).drop(*states, *shared)
    filled = backward_fill(filled, keys, [F.col("time_block").desc(), F.col("_order").desc()], list(in_each_build(values)))
    for build in BUILDS:
        observed = ch.any_observed(pairs, occupied[build], cblocks[build]).withColumnRenamed("_any_observed", "_any")
        known = F.when(F.col("_any"), F.coalesce(f"{build}_connected", F.lit(False)))
        filled = filled.crossJoin(F.broadcast(observed)).withColumn(f"{build}_is_charger_connected", known).drop("_any")

    values.append("is_charger_connected")
    alike = F.col("in_old") & F.col("in_new")
    for c in values:
        alike = alike & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    differing = stored(filled.where((F.col("time_block") < ts_literal(old.hi)) & ~alike), "differing")
    return tuple(
        ch.output_projection(differing.where(f"in_{build}").select("time_block", *keys, *[F.col(f"{build}_{c}").alias(c) for c in values]))
        for build in BUILDS
    )
