"""Piecewise-constant series: how long each value is held, per block or per day.

A value holds from its row's time until the next row of the key. Next-row lookups use the
skew-safe neighbour scan, and held time is summed with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.timeblocks import MICROS, block_start
from gridtide.operators.intervals import explode_over_blocks, micros_to_seconds
from gridtide.operators.scan import DEFAULT_BUCKET_SECONDS, neighbours, time_bucket_id


def held_intervals(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    tie: str,
    value: str,
    last_until: Column,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``(keys, value, held_from, held_to)``: each row holds until the key's next row.

    The key's last row holds until ``last_until`` (an expression over the row, e.g. its block
    end or a global end time; ``carry`` names extra columns it reads). Rows are ordered by
    ``(t, tie)``.
    """
    slim = df.select(*keys, t, tie, value, *carry)
    nb = neighbours(slim, keys, [t, tie], [t], time_bucket_id(t, bucket_seconds))
    end = F.coalesce(F.col("next_" + t), last_until)
    return nb.select(*keys, value, F.col(t).alias("held_from"), end.alias("held_to"))


def longest_held(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    tie: str,
    value: str,
    width_seconds: int,
    block_col: str = "time_block",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per key and block: the value held longest in the block and its held seconds.

    Ties go to the smallest value. The last row of a key holds until the end of its own block,
    so exactly the blocks from the key's first to its last occupied block appear.
    """
    block_end = F.timestamp_micros(F.unix_micros(block_start(t, width_seconds)) + F.lit(width_seconds * MICROS))
    iv = held_intervals(df, keys, t, tie, value, block_end, bucket_seconds)
    pieces = explode_over_blocks(iv, "held_from", "held_to", width_seconds, block_col, "overlap_us")
    per_value = pieces.groupBy(*keys, block_col, value).agg(F.sum("overlap_us").alias("held_us"))
    best = per_value.groupBy(*keys, block_col).agg(
        F.min_by(F.col(value), F.struct((-F.col("held_us")).alias("k"), F.col(value).alias("v"))).alias(value),
        F.max("held_us").alias("held_us"),
    )
    return best.select(*keys, block_col, value, micros_to_seconds(F.col("held_us")).alias("held_s"))


def held_per_period(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    tie: str,
    value: str,
    last_until: Column,
    width_seconds: int,
    period_col: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Total held seconds per key, value and period (only positive totals)."""
    iv = held_intervals(df, keys, t, tie, value, last_until, bucket_seconds, carry)
    pieces = explode_over_blocks(iv, "held_from", "held_to", width_seconds, "_period", "overlap_us")
    per = pieces.groupBy(*keys, value, "_period").agg(F.sum("overlap_us").alias("held_us"))
    return per.where(F.col("held_us") > 0).select(
        *keys, value, F.col("_period").alias(period_col), micros_to_seconds(F.col("held_us")).alias("held_s")
    )
