"""CSV export of the charging dataset: one header line, UTC timestamps, published in one step."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gridtide.sources import files
from gridtide.sources.schemas import CHARGING_DATASET

# ISO-8601 with microseconds and an explicit UTC offset, so a reader never guesses the zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _options() -> dict[str, str]:
    """Texts keep their outer spaces, and an empty text stays apart from a null, written as ``\\N``."""
    return {
        "header": "true", "timestampFormat": TIMESTAMP_FORMAT, "escape": '"', "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }


VERSION_PREFIX = "version="


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header, as a new version below the folder ``path``; returns the version's folder.

    The rows go to a staging folder first. Renaming it to the next version number publishes them, and that is the only
    step a reader can see: a run stopped at any moment leaves the last version whole and current. Earlier versions
    stay until their owner removes them. With ``single_file`` one task writes one part file in the frame's order. The
    rows are computed and sorted by many tasks before that and kept on the executors' disks, so that this task
    only copies them and its memory doesn't grow with their number. Otherwise every task writes its own part file (range-partitioned order is kept
    across part-file names).
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}/_staging-{run}"
    if single_file:
        rows = df.persist(StorageLevel.DISK_ONLY)
        try:
            rows.count()
            rows.coalesce(1).write.mode("errorifexists").options(**_options()).csv(staging)
        finally:
            rows.unpersist()
    else:
        df.write.mode("errorifexists").options(**_options()).csv(staging)
    last = current_version(spark, path)
    number = int(last.rsplit(VERSION_PREFIX, 1)[1].split("-")[0]) + 1 if last else 1
    version = f"{path.rstrip('/')}/{VERSION_PREFIX}{number:010d}-{run}"
    files.rename(spark, staging, version)
    return version


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest published version below ``path``, or None."""
    found = [n for n in files.list_names(spark, path) if n.startswith(VERSION_PREFIX)]
    return f"{path.rstrip('/')}/{max(found)}" if found else None


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of an exported charging dataset with its declared schema."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no exported dataset in {path}")
    return spark.read.schema(CHARGING_DATASET).options(**_options()).csv(version)
