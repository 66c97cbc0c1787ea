"""Ordered per-key scans that stay balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. Telemetry keys are
heavily skewed (one charger may send a third of all heartbeats), so these scans window per
``(key, time bucket)`` instead and repair the bucket edges from a small table with one row per
non-empty bucket. That table is windowed per key; its size per key is bounded by the key's time
span divided by the bucket width, however many rows the key sent.

The bucket expression must be monotone in the scan order (it is derived from the leading order
column), so that bucket order and row order agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtide.functions.aggregates import time_seq_key

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket_id(t: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Integer id of the coarse time bucket holding ``t`` (monotone in ``t``)."""
    c = F.col(t) if isinstance(t, str) else t
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


def _order_key(df: DataFrame, order: Sequence[str]) -> Column:
    """A single comparable key for ``order``: primitive where possible (hashable aggregation)."""
    types = [df.schema[o].dataType for o in order]
    if len(order) == 1 and isinstance(types[0], (T.TimestampType, T.LongType, T.IntegerType, T.DoubleType)):
        return F.col(order[0])
    if len(order) == 2 and isinstance(types[0], T.TimestampType) and isinstance(types[1], (T.LongType, T.IntegerType)):
        return time_seq_key(order[0], order[1])
    return F.struct(*[F.col(o) for o in order])


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
) -> DataFrame:
    """Add the previous and next row's values of ``cols`` per key in ``order``.

    Adds ``prev_<c>`` and ``next_<c>``; null at either end of a key. ``order`` must be total for
    results to be deterministic, except where tied rows are identical. Keys must be non-null.
    """
    b = "_scan_bucket"
    base = df.withColumn(b, bucket)
    row = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(*keys, b).orderBy(*order)
    inner = base.withColumn("_prev_in", F.lag(row).over(w)).withColumn("_next_in", F.lead(row).over(w))

    if list(cols) == list(order) and len(order) == 1:
        # the scanned value is the order column itself: plain min/max (hash aggregate)
        c = cols[0]
        firsts = [F.struct(F.min(c).alias(c)).alias("_first"), F.struct(F.max(c).alias(c)).alias("_last")]
    else:
        pos = _order_key(base, order)
        firsts = [
            F.struct(*[F.min_by(c, pos).alias(c) for c in cols]).alias("_first"),
            F.struct(*[F.max_by(c, pos).alias(c) for c in cols]).alias("_last"),
        ]
    edges = base.groupBy(*keys, b).agg(*firsts)
    w2 = Window.partitionBy(*keys).orderBy(b)
    edges = edges.select(
        *keys, b, F.lag("_last").over(w2).alias("_prev_edge"), F.lead("_first").over(w2).alias("_next_edge")
    )
    joined = inner.join(edges, [*keys, b], "inner")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_edge"))
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_edge"))
    out = [F.col(c) for c in df.columns]
    out += [prev.getField(c).alias(prev_prefix + c) for c in cols]
    out += [nxt.getField(c).alias(next_prefix + c) for c in cols]
    return joined.select(*out)


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Replace each null in ``cols`` with the key's latest earlier non-null value (running fill).

    The same bucketed plan as ``neighbours``: a running ``last(ignorenulls)`` inside each bucket,
    plus the value carried in from earlier buckets. Rows tied in ``order`` see each other's
    values (a range frame), so identical copies always get the same result; tied rows must not
    carry different non-null values.
    """
    b = "_scan_bucket"
    base = df.withColumn(b, bucket)
    pos = _order_key(base, order)
    w = (
        Window.partitionBy(*keys, b)
        .orderBy(*order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = base.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(w) for c in cols})

    lasts = base.groupBy(*keys, b).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(f"_bl_{c}") for c in cols]
    )
    w2 = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*keys, b, *[F.last(f"_bl_{c}", ignorenulls=True).over(w2).alias(f"_cf_{c}") for c in cols])
    joined = inner.join(carried, [*keys, b], "inner")
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.coalesce(F.col(f"_in_{c}"), F.col(f"_cf_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
