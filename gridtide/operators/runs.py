"""Maximal runs of consecutive rows that satisfy a condition, per key (sessions, episodes).

Rows are labelled with their run's first row by the skew-safe running fill and runs are then
aggregated with map-side combining, so a key with a very long history is never sorted in a
single task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.operators.scan import DEFAULT_BUCKET_SECONDS, carry_forward, neighbours, time_bucket_id


def label_runs(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    tie: str,
    flag: str,
    neighbour_cols: Sequence[str] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Rows where ``flag`` is true, each with ``run_id``: the ``tie`` value of its run's first row.

    ``flag`` must be a non-null boolean column. ``neighbour_cols`` are also returned for the next
    row (as ``next_<c>``), e.g. to read when a run was followed by another value.
    """
    bucket = time_bucket_id(t, bucket_seconds)
    cols = list(dict.fromkeys([flag, *neighbour_cols]))
    nb = neighbours(df, keys, [t, tie], cols, bucket)
    start = F.col(flag) & (F.col("prev_" + flag).isNull() | ~F.col("prev_" + flag))
    labelled = nb.withColumn("run_id", F.when(start, F.col(tie)))
    labelled = carry_forward(labelled, keys, [t, tie], ["run_id"], bucket)
    return labelled.where(F.col(flag))


def run_bounds(labelled: DataFrame, keys: Sequence[str], t: str, tie: str, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per run: ``run_id``, first and last time, number of rows, plus ``extra`` aggregates."""
    return labelled.groupBy(*keys, "run_id").agg(
        F.min(t).alias("run_first"), F.max(t).alias("run_last"), F.count(F.lit(1)).alias("n_rows"), *extra
    )
