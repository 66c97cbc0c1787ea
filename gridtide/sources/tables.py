"""Parquet tables of a telemetry extract, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.sources.schemas import INPUTS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (column pruning and filters push down)."""
    reader = spark.read
    if name in INPUTS:
        reader = reader.schema(INPUTS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def input_bytes(spark: SparkSession, root: str) -> int:
    """Size of the files of all input tables in ``root``, wherever Spark can read them."""
    total = 0
    for name in INPUTS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        total += files.getContentSummary(path).getLength() if files.exists(path) else 0
    return total


class Extract:
    """The tables of one extract folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
