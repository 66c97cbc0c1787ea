"""Connectivity from heartbeats: neighbours, runs, connect/disconnect edges and uptime.

A *run* is a maximal sequence of a charger's beats whose consecutive gaps are at most the
timeout (30 s): a gap of exactly the timeout does not break it. A run covers
``[first beat, last beat + timeout)``. All operators here build on the skew-safe neighbour scan,
so a charger that beats far more often than the others does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.timeblocks import BLOCK_SECONDS, MICROS, block_start, interval_seconds, shift_seconds
from gridtide.operators.intervals import explode_over_blocks, micros_to_seconds
from gridtide.operators.scan import DEFAULT_BUCKET_SECONDS, carry_forward, neighbours, time_bucket_id

TIMEOUT_SECONDS = 30


def heartbeat_neighbours(
    beats: DataFrame, key: str = "charger_id", t: str = "recorded_at", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """``(key, t, prev_at, next_at)``: the previous and next beat time of each beat of a key.

    Repeated rows stay separate, so one copy has the other as a neighbour at equal time.
    """
    slim = beats.where(F.col(key).isNotNull() & F.col(t).isNotNull()).select(key, F.col(t).alias("at"))
    nb = neighbours(slim, [key], ["at"], ["at"], time_bucket_id("at", bucket_seconds))
    return nb.select(key, F.col("at").alias(t), F.col("prev_at"), F.col("next_at"))


def _flags(nb: DataFrame, t: str, timeout: int) -> DataFrame:
    gap = F.lit(timeout * MICROS)
    starts = F.col("prev_at").isNull() | ((F.unix_micros(t) - F.unix_micros("prev_at")) > gap)
    ends = F.col("next_at").isNull() | ((F.unix_micros("next_at") - F.unix_micros(t)) > gap)
    return nb.withColumn("is_start", starts).withColumn("is_end", ends)


def connectivity_edges(
    beats: DataFrame,
    key: str = "charger_id",
    t: str = "recorded_at",
    timeout: int = TIMEOUT_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``(at, key, is_charger_connected)``: true at each run's first beat, false at last + timeout.

    Both edges come out of one scan (``inline`` of a two-element array) instead of a union that
    would read the beats twice. A lone beat yields both edges; repeated beats add none.
    """
    return edges_of_beats(heartbeat_neighbours(beats, key, t, bucket_seconds), key, t, timeout)


def edge_beats(nb: DataFrame, also: Column, t: str = "recorded_at", timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """The rows of ``heartbeat_neighbours`` that begin or end a run, and those where ``also`` holds."""
    return _flags(nb, t, timeout).where(F.col("is_start") | F.col("is_end") | also).drop("is_start", "is_end")


def edges_of_beats(nb: DataFrame, key: str = "charger_id", t: str = "recorded_at", timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """The edges of ``connectivity_edges``, from beats with their neighbours."""
    nb = _flags(nb, t, timeout)
    edge = "struct<at:timestamp,is_charger_connected:boolean>"
    on = F.when(F.col("is_start"), F.struct(F.col(t).alias("at"), F.lit(True).alias("is_charger_connected")))
    off = F.when(
        F.col("is_end"),
        F.struct(shift_seconds(t, timeout).alias("at"), F.lit(False).alias("is_charger_connected")),
    )
    arr = F.filter(F.array(on.cast(edge), off.cast(edge)), lambda e: e.isNotNull())
    return nb.where(F.col("is_start") | F.col("is_end")).select(key, F.inline(arr)).select(
        "at", key, "is_charger_connected"
    )


def heartbeat_runs(
    beats: DataFrame,
    key: str = "charger_id",
    t: str = "recorded_at",
    timeout: int = TIMEOUT_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``(key, run_start, run_end, n_beats)``: one row per run; repeated beats are counted.

    Each beat is labelled with its run's first beat by a skew-safe running fill, then runs are
    aggregated with map-side combining.
    """
    nb = _flags(heartbeat_neighbours(beats, key, t, bucket_seconds), t, timeout)
    labelled = nb.select(key, t, F.when(F.col("is_start"), F.col(t)).alias("run_start"))
    labelled = carry_forward(labelled, [key], [t], ["run_start"], time_bucket_id(t, bucket_seconds))
    return labelled.groupBy(key, "run_start").agg(
        F.max(t).alias("run_end"), F.count(F.lit(1)).alias("n_beats")
    )


def merge_runs(runs: DataFrame, key: str = "charger_id", timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """``(key, run_start, run_end)`` of all beats together, from the runs of parts of them.

    Runs that overlap, or lie at most the timeout apart, become one. The parts may interleave in time.
    """
    order = Window.partitionBy(key).orderBy("run_start", "run_end")
    reached = F.max("run_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.unix_micros("run_start") - F.unix_micros(reached) > timeout * MICROS)
    begun = runs.withColumn("_begun", F.when(apart, F.col("run_start")))
    begun = begun.withColumn("_begun", F.max("_begun").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return begun.groupBy(key, F.col("_begun").alias("run_start")).agg(F.max("run_end").alias("run_end"))


def run_edges(runs: DataFrame, key: str = "charger_id", timeout: int = TIMEOUT_SECONDS) -> DataFrame:
    """The edges of ``connectivity_edges``, from whole runs."""
    on = F.struct(F.col("run_start").alias("at"), F.lit(True).alias("is_charger_connected"))
    off = F.struct(shift_seconds("run_end", timeout).alias("at"), F.lit(False).alias("is_charger_connected"))
    return runs.select(key, F.inline(F.array(on, off))).select("at", key, "is_charger_connected")


def charger_outages(
    beats: DataFrame,
    key: str = "charger_id",
    t: str = "recorded_at",
    timeout: int = TIMEOUT_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``(key, outage_start, outage_end, duration_s)`` between consecutive runs of a key.

    An outage starts at a run's last beat + timeout and ends at the next run's first beat, which
    is exactly a beat whose previous beat is more than the timeout earlier.
    """
    nb = heartbeat_neighbours(beats, key, t, bucket_seconds)
    gap = F.unix_micros(t) - F.unix_micros("prev_at")
    out = nb.where(F.col("prev_at").isNotNull() & (gap > F.lit(timeout * MICROS)))
    start = shift_seconds("prev_at", timeout)
    return out.select(
        key,
        start.alias("outage_start"),
        F.col(t).alias("outage_end"),
        micros_to_seconds(F.unix_micros(t) - F.unix_micros(start)).alias("duration_s"),
    )


def uptime_intervals(
    beats: DataFrame,
    key: str = "charger_id",
    t: str = "recorded_at",
    timeout: int = TIMEOUT_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``(key, up_from, up_to)``: disjoint pieces whose union is exactly the runs' coverage.

    Each beat covers ``[t, t + min(gap to next beat, timeout))``, the last beat of a run
    ``[t, t + timeout)``. Summing these per block or day needs no run labels, so uptime is a plain
    map-side-combined aggregate.
    """
    nb = heartbeat_neighbours(beats, key, t, bucket_seconds)
    step = F.least(
        F.coalesce(F.unix_micros("next_at") - F.unix_micros(t), F.lit(timeout * MICROS)), F.lit(timeout * MICROS)
    )
    return nb.select(key, F.col(t).alias("up_from"), F.timestamp_micros(F.unix_micros(t) + step).alias("up_to"))


def uptime_by_block(
    beats: DataFrame,
    width_seconds: int = BLOCK_SECONDS,
    key: str = "charger_id",
    t: str = "recorded_at",
    timeout: int = TIMEOUT_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    block_col: str = "time_block",
    include_end_instant: bool = False,
) -> DataFrame:
    """``(key, block, uptime_us)`` for every block from the key's first beat to its last run end.

    Blocks inside that span with no coverage get 0. The span ends with the block overlapping the
    last run, or, with ``include_end_instant``, with the block holding the run's end instant.
    """
    pieces = uptime_intervals(beats, key, t, timeout, bucket_seconds)
    split = explode_over_blocks(pieces, "up_from", "up_to", width_seconds, block_col, "overlap_us")
    per_block = split.groupBy(key, block_col).agg(F.sum("overlap_us").alias("uptime_us"))
    span = pieces.groupBy(key).agg(F.min("up_from").alias("_lo"), F.max("up_to").alias("_hi"))
    last_us = F.col("_hi") if include_end_instant else F.timestamp_micros(F.unix_micros("_hi") - F.lit(1))
    grid = span.select(
        key,
        F.explode(
            F.sequence(block_start("_lo", width_seconds), block_start(last_us, width_seconds), interval_seconds(width_seconds))
        ).alias(block_col),
    )
    return grid.join(per_block, [key, block_col], "left").select(
        key, block_col, F.coalesce(F.col("uptime_us"), F.lit(0)).alias("uptime_us")
    )


def connectivity_by_duration(
    beats: DataFrame,
    min_uptime_seconds: float = 450.0,
    width_seconds: int = BLOCK_SECONDS,
    key: str = "charger_id",
    t: str = "recorded_at",
    timeout: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """Connectivity per block by duration: connected when uptime reaches ``min_uptime_seconds``."""
    up = uptime_by_block(beats, width_seconds, key, t, timeout)
    secs = micros_to_seconds(F.col("uptime_us"))
    return up.select(
        key,
        "time_block",
        secs.alias("uptime_s"),
        (F.col("uptime_us") >= F.lit(int(min_uptime_seconds * MICROS))).alias("is_charger_connected"),
    )
