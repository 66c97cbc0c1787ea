"""Split time intervals across the blocks or days they overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.timeblocks import MICROS, block_start, interval_seconds


def explode_over_blocks(
    df: DataFrame,
    start: str,
    end: str,
    width_seconds: int,
    block_col: str = "time_block",
    overlap_col: str = "overlap_us",
) -> DataFrame:
    """One row per (interval, overlapped block) with the overlap length in microseconds.

    Intervals are half-open ``[start, end)``; empty or reversed intervals are dropped. The number
    of rows an interval produces is its length divided by the width, so callers choose widths
    that keep that bounded (15 minutes for blocks, one day for daily totals).
    """
    live = df.where(F.col(end) > F.col(start))
    last_us = F.timestamp_micros(F.unix_micros(end) - F.lit(1))
    seq = F.sequence(block_start(start, width_seconds), block_start(last_us, width_seconds), interval_seconds(width_seconds))
    out = live.withColumn(block_col, F.explode(seq))
    block_end_us = F.unix_micros(block_col) + F.lit(width_seconds * MICROS)
    lo = F.greatest(F.unix_micros(start), F.unix_micros(block_col))
    hi = F.least(F.unix_micros(end), block_end_us)
    return out.withColumn(overlap_col, hi - lo)


def micros_to_seconds(c: Column) -> Column:
    return c / F.lit(float(MICROS))
