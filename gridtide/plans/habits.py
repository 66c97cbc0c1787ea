"""Plug-in habits: hour-of-day profiles, their clusters, and a plug-in probability forecast.

Profiles and counts are plain aggregates. Clustering uses Spark ML's k-means and then refines the
assignment with Lloyd steps until it is stable, so every vehicle's own centroid (the mean of its
cluster) is its nearest one. Only the k centroids (k x 24 numbers) travel to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.aggregates import bool_mode
from gridtide.functions.timeblocks import MICROS, ts_literal
from gridtide.operators.resample import time_bucket
from gridtide.plans.reports import once_per_seq

HOURS = 24


def utc_hour(t: str) -> Column:
    """Hour of the UTC day (zone independent)."""
    return F.pmod(F.floor(F.unix_micros(t) / F.lit(3600 * MICROS)), F.lit(24)).cast("int")


def plugin_profiles(vehicle_event: DataFrame, min_readings: int = 48) -> DataFrame:
    """``(vehicle_id, n_readings, profile)``: share of plugged-in readings per UTC hour.

    Copies of a reading count once and readings without the flag are ignored; an hour without
    readings has share 0. Vehicles with fewer than ``min_readings`` readings are left out.
    """
    ev = once_per_seq(vehicle_event).where(F.col("is_plugged_in").isNotNull())
    per_hour = ev.groupBy("vehicle_id", utc_hour("created_at").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_plugged_in").alias("n_plugged")
    )
    per_vehicle = per_hour.groupBy("vehicle_id").agg(
        F.sum("n").alias("n_readings"),
        F.map_from_entries(F.collect_list(F.struct("h", F.col("n_plugged") / F.col("n")))).alias("_shares"),
    )
    profile = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.coalesce(F.col("_shares")[h], F.lit(0.0)))
    return per_vehicle.where(F.col("n_readings") >= min_readings).select("vehicle_id", "n_readings", profile.alias("profile"))


def _sq_dist(profile: Column, center: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in center])
    return F.aggregate(F.zip_with(profile, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def _nearest(profile: Column, centers: list[list[float]]) -> Column:
    dists = F.array(*[F.struct(_sq_dist(profile, c).alias("d"), F.lit(i).alias("k")) for i, c in enumerate(centers)])
    return F.array_min(dists).getField("k")


def _means(assigned: DataFrame, k: int) -> list[list[float] | None]:
    rows = (
        assigned.groupBy("cluster")
        .agg(*[F.avg(F.col("profile")[h]).alias(f"m{h}") for h in range(HOURS)])
        .collect()
    )
    out: list[list[float] | None] = [None] * k
    for r in rows:
        out[r["cluster"]] = [float(r[f"m{h}"]) for h in range(HOURS)]
    return out


def _few_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Labels for at most ``k`` distinct profiles: one seed vehicle per label, distinct profiles first."""
    copy = F.row_number().over(Window.partitionBy("profile").orderBy("vehicle_id"))
    ranked = profiles.select("vehicle_id", "profile", copy.alias("copy")).where(F.col("copy") <= k)
    seeds = [(r[0], list(r[1])) for r in ranked.orderBy("copy", "vehicle_id").limit(k).collect()]
    label = F.lit(None).cast("int")
    for i, (_, profile) in reversed(list(enumerate(seeds))):
        label = F.when(F.col("profile") == F.array(*map(F.lit, profile)), i).otherwise(label)
    for i, (vehicle_id, _) in enumerate(seeds):
        label = F.when(F.col("vehicle_id") == vehicle_id, i).otherwise(label)
    return profiles.select("vehicle_id", label.cast("int").alias("cluster"), "profile")


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 100) -> DataFrame:
    """``(vehicle_id, cluster, profile)`` with labels ``0..k-1``, each used.

    Fewer than ``k`` vehicles give one cluster each. After Spark ML's k-means, Lloyd rounds
    (assign to nearest centroid, recompute means) run until no vehicle changes cluster; an
    emptied cluster is reseeded with the vehicle farthest from its centroid.
    """
    profiles = profiles.select("vehicle_id", "profile").cache()
    n = profiles.count()
    k = min(k, n)
    if k == 0:
        return profiles.select("vehicle_id", F.lit(0).alias("cluster"), "profile")
    if profiles.select("profile").distinct().limit(k + 1).count() <= k:
        return _few_profiles(profiles, k)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    assigned = profiles.withColumn("cluster", _nearest(F.col("profile"), centers))
    for _ in range(max_rounds):
        means = _means(assigned, k)
        for i, m in enumerate(means):
            if m is None:
                far = assigned.select(
                    "profile", F.least(*[_sq_dist(F.col("profile"), c) for c in centers]).alias("_d")
                ).orderBy(F.col("_d").desc()).limit(1).collect()[0]
                means[i] = [float(x) for x in far["profile"]]
        relabel = _nearest(F.col("profile"), means)
        changed = assigned.where(relabel != F.col("cluster")).count()
        centers = means
        assigned = profiles.withColumn("cluster", _nearest(F.col("profile"), centers))
        if changed == 0 and all(m is not None for m in _means(assigned, k)):
            break
    else:
        raise RuntimeError(f"vehicles still change clusters after {max_rounds} rounds")
    return assigned.select("vehicle_id", F.col("cluster").cast("int").alias("cluster"), "profile")


def plugin_forecast(
    vehicle_event: DataFrame,
    targets: DataFrame,
    cutoff: datetime | str,
    prior_strength: float = 4.0,
    memory_hours: float = 3.0,
) -> DataFrame:
    """Probability that each target ``(vehicle_id, time_block)`` is plugged in.

    Learned only from readings before ``cutoff``: each vehicle's training blocks (most frequent
    flag per 15-minute block) give a smoothed plugged-in share per UTC hour, shrunk towards the
    vehicle's overall block share, which is shrunk towards the share over all vehicles. The
    vehicle's last known state before the cutoff is blended in with a weight that decays
    exponentially (``memory_hours``) with the time from the cutoff to the target block.
    """
    train = once_per_seq(vehicle_event).where(F.col("created_at") < ts_literal(cutoff))
    blocks = time_bucket(train, ["vehicle_id"], "created_at", {"plugged": bool_mode("is_plugged_in")})
    blocks = blocks.where(F.col("plugged").isNotNull())
    overall = blocks.agg(F.avg(F.col("plugged").cast("double")).alias("p_all"))
    per_vehicle = blocks.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_v"), F.sum(F.col("plugged").cast("double")).alias("s_v")
    )
    per_hour = blocks.groupBy("vehicle_id", utc_hour("time_block").alias("h")).agg(
        F.count(F.lit(1)).alias("n_h"), F.sum(F.col("plugged").cast("double")).alias("s_h")
    )
    last_state = blocks.groupBy("vehicle_id").agg(F.max_by(F.col("plugged").cast("double"), "time_block").alias("s_last"))
    m = F.lit(prior_strength)
    t = targets.select("vehicle_id", "time_block").withColumn("h", utc_hour("time_block"))
    t = t.crossJoin(F.broadcast(overall)).join(per_vehicle, "vehicle_id", "left").join(per_hour, ["vehicle_id", "h"], "left")
    t = t.join(last_state, "vehicle_id", "left")
    p_all = F.coalesce(F.col("p_all"), F.lit(0.5))
    p_v = (F.coalesce(F.col("s_v"), F.lit(0.0)) + m * p_all) / (F.coalesce(F.col("n_v"), F.lit(0)) + m)
    p_h = (F.coalesce(F.col("s_h"), F.lit(0.0)) + m * p_v) / (F.coalesce(F.col("n_h"), F.lit(0)) + m)
    hours_ahead = (F.unix_micros("time_block") - F.unix_micros(ts_literal(cutoff))) / F.lit(3600.0 * MICROS)
    weight = F.when(F.col("s_last").isNotNull(), F.exp(-F.greatest(hours_ahead, F.lit(0.0)) / F.lit(memory_hours))).otherwise(0.0)
    p_last = F.coalesce(F.col("s_last"), F.lit(0.5)) * F.lit(0.9) + F.lit(0.05)
    p = weight * p_last + (F.lit(1.0) - weight) * p_h
    return t.select("vehicle_id", "time_block", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p_plugged"))
