"""Control of finished charging datasets: what breaks the column dictionary, and what a rebuild changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.plans.charging import DATASET_COLUMNS

KEYS = ["time_block", "charger_id", "vehicle_id", "connector_id"]
# OCPP status names as the column dictionary lists them.
STATUSES = ["Available", "Preparing", "Charging", "SuspendedEV", "SuspendedEVSE", "Finishing", "Reserved", "Unavailable", "Faulted"]


def rules() -> dict[str, tuple[list[str], Column]]:
    """Per rule the columns it reads and the condition that breaks it; a null in any of them breaks nothing."""
    return {
        "price_area": (["price_area"], ~F.col("price_area").isin("DK1", "DK2")),
        "battery_level_pct": (["battery_level_pct"], ~F.col("battery_level_pct").between(0, 100)),
        "ready_time": (["ready_time"], ~F.col("ready_time").rlike(r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]\z")),
        "target_soc_min": (["target_soc_min"], ~F.col("target_soc_min").between(0, 100)),
        "status": (["status"], ~F.col("status").isin(STATUSES)),
        "plugged_while_available": (["is_plugged_in", "status"], F.col("is_plugged_in") & (F.col("status") == "Available")),
    }


def rejected_rows(ds: DataFrame) -> DataFrame:
    """The rows that break a rule, with ``broken_rules``, the names of all they break."""
    broken = F.filter(F.array(*[F.when(breaks, F.lit(name)) for name, (_, breaks) in rules().items()]), lambda r: r.isNotNull())
    return ds.select("*", broken.alias("broken_rules")).where(F.size("broken_rules") > 0)


def violations(ds: DataFrame) -> DataFrame:
    """Per rule and charger with rejected rows: rows checked and rejected, and the first and last rejected block.

    All rules are counted in one pass, with one small row per task and charger moved.
    """
    counts = []
    for name, (columns, breaks) in rules().items():
        known = F.lit(True)
        for c in columns:
            known = known & F.col(c).isNotNull()
        at = F.when(breaks, F.col("time_block"))
        counts.append(F.struct(
            F.lit(name).alias("rule"), F.count_if(known).alias("n_checked"), F.count_if(breaks).alias("n_rejected"),
            F.min(at).alias("first_block"), F.max(at).alias("last_block"),
        ).alias(name))
    per_charger = ds.groupBy("charger_id").agg(*counts)
    return per_charger.select("charger_id", F.inline(F.array(*list(rules())))).where("n_rejected > 0").select(
        "rule", "charger_id", "n_checked", "n_rejected", "first_block", "last_block"
    )


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that turn dataset ``old`` into ``new``: ``change``, ``changed_columns`` and the dataset's columns.

    Rows are matched by block, charger, vehicle and connector, where a null equals a null. ``change`` is ``added``,
    ``removed`` (with the old values) or ``changed`` (with the names of the columns that differ). Rows that are
    alike in both don't appear. Both sides meet in one aggregation, which needs no join on nullable keys.
    """
    values = [c for c in DATASET_COLUMNS if c not in KEYS]
    sides = [ds.select(*KEYS, F.struct(*values).alias(own), F.lit(None).cast(ds.select(F.struct(*values).alias("v")).schema["v"].dataType).alias(other))
             for ds, own, other in ((old, "old", "new"), (new, "new", "old"))]
    met = sides[0].unionByName(sides[1]).groupBy(*KEYS).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    differing = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    listed = F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
    found = met.select(*KEYS, change.alias("change"), listed.alias("changed_columns"), F.coalesce("new", "old").alias("row")).where("change IS NOT NULL")
    return found.select("change", "changed_columns", *[F.col(c) if c in KEYS else F.col("row")[c].alias(c) for c in DATASET_COLUMNS])
