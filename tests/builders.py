"""Small inputs built inside tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridtide.plans.charging import Sources
from gridtide.sources import schemas

DAY = dt.date(2026, 3, 5)


def at(hh: int, mm: int, ss: float = 0.0, day: dt.date = DAY) -> dt.datetime:
    whole = int(ss)
    micros = int(round((ss - whole) * 1_000_000))
    return dt.datetime(day.year, day.month, day.day, hh, mm, whole, micros, tzinfo=dt.timezone.utc)


def frame(spark: SparkSession, schema, rows) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def log_frame(spark: SparkSession, lines: list[str], file_name: str = "agent-1.log.gz") -> DataFrame:
    return frame(spark, schemas.LOG_LINES, [(v, file_name, i + 1) for i, v in enumerate(lines)])


def sources(spark: SparkSession, charger=(), vehicle=(), events=(), statuses=(), beats=(), lines=()) -> Sources:
    return Sources(
        frame(spark, schemas.CHARGER, list(charger)),
        frame(spark, schemas.VEHICLE, list(vehicle)),
        frame(spark, schemas.VEHICLE_EVENT, list(events)),
        frame(spark, schemas.EVSE_STATUS, list(statuses)),
        frame(spark, schemas.HEARTBEAT, list(beats)),
        log_frame(spark, list(lines)),
    )


def beats_every(charger_id: int, start: dt.datetime, end: dt.datetime, seconds: int = 30) -> list[tuple]:
    out = []
    t = start
    while t <= end:
        out.append((charger_id, t))
        t += dt.timedelta(seconds=seconds)
    return out
