"""Export jobs: the charging dataset as one CSV file, and as daily partitions built resumably."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.timeblocks import day_of, history_bounds
from gridtide.plans import charging as ch
from gridtide.sources import files
from gridtide.sources.csv import write_csv
from gridtide.sources.schemas import CHARGING_DATASET


def export_csv(
    src: ch.Sources,
    out_path: str,
    reference_date: datetime | str | None,
    history_days: int | None,
    single_file: bool = True,
) -> None:
    """Build the dataset and write it as CSV (header, no index, oldest block first).

    Arguments are checked before any input is read: a non-positive ``history_days`` fails here.
    """
    history_bounds(reference_date, history_days)
    ds = ch.charging_dataset(src, reference_date, history_days)
    write_csv(ds, out_path, single_file=single_file)


DAY_PREFIX = "day="


def run_folder(out_path: str, reference_date: datetime | str | None, history_days: int | None) -> str:
    """The folder of one window's days.

    Fills reach across days and the last day ends at the reference date, so a day built for one window
    can't stand in for the same day of another.
    """
    start, end = history_bounds(reference_date, history_days)
    name = "_".join("open" if t is None else re.sub(r"\D", "", str(t)) for t in (start, end))
    return f"{out_path.rstrip('/')}/window={name}"


def completed_days(spark: SparkSession, folder: str) -> set[str]:
    """Days already published in a window's folder (a day's folder exists only once complete)."""
    return {n[len(DAY_PREFIX):] for n in files.list_names(spark, folder) if n.startswith(DAY_PREFIX)}


def build_daily(
    src: ch.Sources,
    out_path: str,
    reference_date: datetime | str | None,
    history_days: int | None,
) -> list[str]:
    """Write the dataset as one Parquet folder per UTC day of ``time_block``; resumable.

    The dataset is planned over the whole window and only the days not yet published for this window
    are written, in one parallel job, into a staging folder. Each finished day folder is then renamed
    into place; the rename is the commit, so a stopped run never leaves a partial day and a rerun writes
    only the missing days. Returns the days written by this run.
    """
    spark = src.charger.sparkSession
    folder = run_folder(out_path, reference_date, history_days)
    done = completed_days(spark, folder)
    ds = ch.charging_dataset(src, reference_date, history_days, ordered=False)
    dated = ds.withColumn("day", F.date_format(day_of("time_block"), "yyyy-MM-dd"))
    if done:
        dated = dated.where(~F.col("day").isin(sorted(done)))
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    # spread each day over many writers (by charger) instead of one task per day
    dated.repartition("day", "charger_id").write.partitionBy("day").parquet(staging)
    written = []
    for name in sorted(files.list_names(spark, staging)):
        if not name.startswith(DAY_PREFIX):
            continue
        files.rename(spark, f"{staging}/{name}", f"{folder}/{name}")
        written.append(name[len(DAY_PREFIX):])
    files.delete_own(spark, staging)
    return written


def read_daily(spark: SparkSession, out_path: str, reference_date: datetime | str | None, history_days: int | None) -> DataFrame:
    """The union of all days published for a window, with the dataset's columns."""
    folder = run_folder(out_path, reference_date, history_days)
    days = sorted(completed_days(spark, folder))
    if not days:
        return spark.createDataFrame([], CHARGING_DATASET)
    df = spark.read.schema(CHARGING_DATASET).option("basePath", folder).parquet(*(f"{folder}/{DAY_PREFIX}{d}" for d in days))
    return df.select(*ch.DATASET_COLUMNS)


def export_extract_csv(
    spark: SparkSession,
    root: str,
    out_path: str,
    reference_date: datetime | str | None,
    history_days: int | None,
    single_file: bool = True,
    logs: str | None = None,
) -> None:
    """Check the arguments, then read the extract at ``root`` and export it as CSV.

    ``logs`` names a folder of gzip logs to take preferences from, in place of the extract's ``log_lines`` table.
    """
    history_bounds(reference_date, history_days)
    from gridtide.session import prepare
    from gridtide.sources.logs import read_gzip_logs
    from gridtide.sources.tables import Extract, input_bytes

    prepare(spark, input_bytes(spark, root))
    x = Extract(spark, root)
    src = ch.Sources(x.charger, x.vehicle, x.vehicle_event, x.evse_status, x.heartbeat, read_gzip_logs(spark, logs) if logs else x.log_lines)
    export_csv(src, out_path, reference_date, history_days, single_file)


def main(argv: list[str] | None = None) -> None:
    """Command line: build the charging dataset of an extract and write it as one CSV file."""
    import argparse

    parser = argparse.ArgumentParser(description="Export the 15-minute charging dataset as CSV.")
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--logs", default=None, help="folder of finished gzip logs; the extract's log_lines table when omitted")
    parser.add_argument("--out", required=True, help="output folder of the CSV file")
    parser.add_argument("--history_days", type=int, default=None, help="days of history; all when omitted")
    parser.add_argument("--reference_date", default=None, help="ISO date-time (UTC); now when omitted")
    args = parser.parse_args(argv)
    if args.history_days is not None and args.history_days <= 0:
        parser.error("history_days must be a positive integer")
    reference = args.reference_date or datetime.now(timezone.utc)
    spark = SparkSession.builder.appName("charging-dataset-export").getOrCreate()
    export_extract_csv(spark, args.root, args.out, reference, args.history_days, logs=args.logs)


if __name__ == "__main__":
    main()
