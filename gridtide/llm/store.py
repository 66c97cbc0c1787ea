"""Intermediate tables in the shared folder of ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridtide.session import scratch_path

BATCH_BYTES = 2 << 20


def small_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Bound the bytes that a Python worker gets at a time, so that long texts don't fill its memory.

    This setting of the session stays; a lower one is kept.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(spark.conf.get(name).rstrip("b"))
    if not 0 < now <= most:
        spark.conf.set(name, f"{most}b")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps and repeated reads start from the files, which survive the
    loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, column: str, buckets: int, name: str) -> DataFrame:
    """As ``stored``, bucketed by ``column``: later groupings and joins on it don't move these rows."""
    return bucketed(df.repartition(buckets, column), column, buckets, name)


def bucketed(df: DataFrame, column: str, buckets: int, name: str) -> DataFrame:
    """As ``stored_by``, for rows that are already partitioned by ``column``."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(buckets, column).option("compression", "zstd")
    writer.option("path", scratch_path(spark, name)).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay, as the table's folder was given
    return found
