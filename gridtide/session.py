"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PARTITION_BYTES = 2 << 20
INPUT_BYTES_PER_PARTITION = 4 << 20


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All inputs are UTC instants; dates, days and the text forms of timestamps must not depend on
    where the driver runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare(spark: SparkSession, input_bytes: int = 0) -> None:
    """Set what every charging job needs of its session: UTC, and small shuffle partitions.

    Block rows of one key are so alike that a shuffle compresses them about forty times. Spark merges
    partitions by their compressed size, up to 64 MB by default, which would take gigabytes to sort in a task.
    Joins and fills sort several inputs in one task, so ``PARTITION_BYTES`` is well below what one sort could take.
    Spark can merge partitions but not divide them, so their number before merging grows with ``input_bytes``.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_BYTES)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), input_bytes // INPUT_BYTES_PER_PARTITION)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or stage output write below it. It must be a
    folder every executor can reach (HDFS, S3, a shared mount); it is read from the session and
    never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
