"""As-of join: each left row takes the latest right row at or before it, per key.

Written as a tagged union and one running window, not as an inequality join: per key this is a
single sort instead of a quadratic pairing, and no partner cap is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    right_cols: Sequence[str],
) -> DataFrame:
    """Every left row once, plus ``right_cols`` of the latest right row with ``right.on <= left.on``.

    Right rows win ties on ``on`` (a right row at the same time counts as "at or before"). Rows
    whose ``by`` key is null match nothing; they bypass the window so they never pile up in one
    partition. No age limit applies. ``right`` must hold at most one row per ``(by, on)``.
    """
    nonnull = F.lit(True)
    for k in by:
        nonnull = nonnull & F.col(k).isNotNull()
    payload = F.struct(*[F.col(c) for c in right_cols]).alias("_asof")
    left_cols = left.columns

    tagged_left = left.where(nonnull).select(*left_cols, F.lit(1).alias("_side"))
    tagged_right = right.where(nonnull).select(*by, on, payload, F.lit(0).alias("_side"))
    both = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    w = Window.partitionBy(*by).orderBy(on, "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("_asof", F.last("_asof", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    matched = matched.select(*left_cols, *[F.col("_asof").getField(c).alias(c) for c in right_cols])

    schema = {f.name: f.dataType for f in right.schema.fields}
    unmatched = left.where(~nonnull).select(*left_cols, *[F.lit(None).cast(schema[c]).alias(c) for c in right_cols])
    return matched.unionByName(unmatched)
