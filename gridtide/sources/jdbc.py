"""Time-bounded reads of the operational databases through Spark's JDBC source.

Each base table is read in parallel: ``partitionColumn`` with bounds and ``numPartitions`` split
the scan into ranges (the bounds split, they do not filter), and the time window and the
placeholder test are ``where`` clauses that Spark pushes into the database's query. The joins
and windows that used to run inside the database run in Spark on the read rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.plans.charging import PLACEHOLDER_CHARGER, HistoryWindow
from gridtide.sources.schemas import INPUTS


@dataclass(frozen=True)
class Database:
    """Connection options of one database (``url`` plus driver properties such as user)."""

    url: str
    properties: dict[str, str]


@dataclass(frozen=True)
class Split:
    """How to split one table's scan: a numeric column, its value range and the task count."""

    column: str
    lower: int
    upper: int
    partitions: int


def read_table(spark: SparkSession, db: Database, table: str, split: Split | None = None, fetchsize: int = 10_000) -> DataFrame:
    """One table with its declared columns, split into parallel range scans when ``split`` is given."""
    reader = spark.read.format("jdbc").option("url", db.url).option("dbtable", table).option("fetchsize", fetchsize)
    for k, v in db.properties.items():
        reader = reader.option(k, v)
    if split is not None:
        reader = (
            reader.option("partitionColumn", split.column)
            .option("lowerBound", split.lower)
            .option("upperBound", split.upper)
            .option("numPartitions", split.partitions)
        )
    df = reader.load()
    cols = INPUTS[table].fieldNames() if table in INPUTS else df.columns
    return df.select(*[F.col(c).cast(INPUTS[table][c].dataType) if table in INPUTS else F.col(c) for c in cols])


def jdbc_scan(
    spark: SparkSession,
    vehicles_db: Database,
    chargers_db: Database,
    window: HistoryWindow,
    splits: dict[str, Split] | None = None,
) -> dict[str, DataFrame]:
    """The five database inputs of one build, restricted to the history window.

    ``vehicles_db`` holds charger, vehicle and vehicle_event; ``chargers_db`` holds evse_status and
    heartbeat. Time filters and the placeholder test are pushed into each database query.
    """
    splits = splits or {}

    def read(db: Database, name: str) -> DataFrame:
        return read_table(spark, db, name, splits.get(name))

    events = window.keep(read(vehicles_db, "vehicle_event"), "created_at")
    statuses = window.keep(read(chargers_db, "evse_status"), "updated_at").where(F.col("charger_id") != PLACEHOLDER_CHARGER)
    beats = window.keep(read(chargers_db, "heartbeat"), "recorded_at").where(F.col("charger_id") != PLACEHOLDER_CHARGER)
    return {
        "charger": read(vehicles_db, "charger"),
        "vehicle": read(vehicles_db, "vehicle"),
        "vehicle_event": events,
        "evse_status": statuses,
        "heartbeat": beats,
    }
