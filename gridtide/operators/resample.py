"""Resampling of irregular keyed series onto a regular block grid, and gap filling.

Plan shape: one ``groupBy(keys, block)`` (partial aggregation before the shuffle, so a hot key is
reduced map-side), then one window pass per key over the *aggregated* blocks. Per key the window
holds at most one row per block, so its size is bounded by the key's time span, not by how many
raw rows the key sent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.timeblocks import BLOCK_SECONDS, block_start, interval_seconds


def time_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: Mapping[str, Column],
    width_seconds: int = BLOCK_SECONDS,
    block_col: str = "time_block",
) -> DataFrame:
    """Group rows by keys and ``[start, start + width)`` block; rows with a null key or time drop."""
    keep = F.col(time_col).isNotNull()
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return (
        df.where(keep)
        .groupBy(*[F.col(k) for k in keys], block_start(time_col, width_seconds).alias(block_col))
        .agg(*[c.alias(name) for name, c in aggs.items()])
    )


def densify_grid(
    blocks: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    width_seconds: int = BLOCK_SECONDS,
    block_col: str = "time_block",
    marker_col: str | None = None,
    max_gap_blocks: int | None = None,
) -> DataFrame:
    """Add the empty blocks between each key's first and last block, values null on added rows.

    ``blocks`` must be unique on ``(keys, block_col)``. Each row expands into itself plus the empty
    blocks up to the key's next row, so the expansion is bounded by the longest gap.
    ``max_gap_blocks`` turns a runaway gap (a stray ancient timestamp) into an error instead of
    millions of rows. ``marker_col`` names an optional boolean column, true on original rows.
    """
    w = Window.partitionBy(*keys).orderBy(block_col)
    step = interval_seconds(width_seconds)
    nxt = blocks.select("*", F.lead(block_col).over(w).alias("_next_block"))
    if max_gap_blocks is not None:
        limit = F.unix_micros("_next_block") - F.unix_micros(block_col)
        nxt = nxt.withColumn(
            "_next_block",
            F.when(
                limit > F.lit(max_gap_blocks * width_seconds * 1_000_000),
                F.raise_error(F.lit(f"gap of more than {max_gap_blocks} blocks")),
            ).otherwise(F.col("_next_block")),
        )
    last_in_gap = F.coalesce(F.col("_next_block") - step, F.col(block_col))
    grid = nxt.select(
        *keys,
        F.col(block_col).alias("_own_block"),
        *value_cols,
        F.explode(F.sequence(F.col(block_col), last_in_gap, step)).alias(block_col),
    )
    own = F.col(block_col) == F.col("_own_block")
    out = [*keys, block_col]
    out += [F.when(own, F.col(c)).alias(c) for c in value_cols]
    if marker_col:
        out.append(own.alias(marker_col))
    return grid.select(*out)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], cols: Sequence[str]
) -> DataFrame:
    """Replace a null with the key's latest earlier non-null value, column by column, no limit."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.last(c, ignorenulls=True).over(w) for c in cols}
    return df.withColumns(filled)


def backward_fill(
    df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column], cols: Sequence[str]
) -> DataFrame:
    """Replace a null with the key's next later non-null value.

    ``order_desc`` is the *reversed* order. A running frame over the reversed order keeps the
    window linear; a following-unbounded frame would rescan the rest of the key for every row.
    """
    w = Window.partitionBy(*keys).orderBy(*order_desc).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.last(c, ignorenulls=True).over(w) for c in cols}
    return df.withColumns(filled)


def resample(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    time_col: str = "at",
    width_seconds: int = BLOCK_SECONDS,
    densify: bool = True,
    fill: bool = True,
    block_col: str = "time_block",
    marker_col: str | None = None,
    max_gap_blocks: int | None = None,
) -> DataFrame:
    """General resampler: bucket, aggregate per block, add empty blocks, forward fill.

    ``aggs`` maps output names to any Spark aggregate ``Column`` (``last_value``, ``mode_value``,
    ``count``...). An empty input gives an empty, typed result.
    """
    blocks = time_bucket(df, keys, time_col, aggs, width_seconds, block_col)
    values = list(aggs)
    if densify:
        blocks = densify_grid(blocks, keys, values, width_seconds, block_col, marker_col, max_gap_blocks)
    elif marker_col:
        blocks = blocks.withColumn(marker_col, F.lit(True))
    if fill:
        blocks = forward_fill(blocks, keys, [block_col], values)
    return blocks


def fill_if_observed(df: DataFrame, col: str) -> DataFrame:
    """If ``col`` has any non-null value anywhere, its nulls become false; else it stays null.

    The test is one global aggregate (a single row, broadcast to every task); no unpartitioned
    window is used, so no task ever sees the whole table.
    """
    flag = df.agg(F.max(F.col(col).isNotNull()).alias("_any_observed"))
    joined = df.crossJoin(F.broadcast(flag))
    filled = F.when(F.col("_any_observed"), F.coalesce(F.col(col), F.lit(False))).otherwise(F.col(col))
    return joined.withColumn(col, filled).drop("_any_observed")
