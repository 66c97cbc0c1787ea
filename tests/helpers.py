"""Comparison helpers: run reference SQL in DuckDB and compare with a Spark result as a multiset."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtide.sources.tables import read_table

TABLES = ["charger", "vehicle", "vehicle_event", "evse_status", "heartbeat", "log_lines"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return ("ts", (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            sel.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            sel.append(F.col(f.name))
    rows = df.select(*sel).collect()
    kinds = [isinstance(f.dataType, T.TimestampType) for f in df.schema.fields]
    out = []
    for r in rows:
        out.append(tuple(("ts", v) if (k and v is not None) else _norm(v) for v, k in zip(r, kinds)))
    return df.columns, out


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df: DataFrame, root: str, sql: str, label: str = "") -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(root, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (label, scols, dcols)
    srows.sort(key=_key)
    drows.sort(key=_key)
    if srows != drows:
        sset, dset = set(srows), set(drows)
        extra = list(sset - dset)[:5]
        missing = list(dset - sset)[:5]
        raise AssertionError(
            f"{label}: {len(srows)} spark rows vs {len(drows)} sql rows; "
            f"only in spark {extra}; only in sql {missing}"
        )


def micros(df, *names):
    """Rows as tuples, timestamps as microseconds."""
    kinds = dict(df.dtypes)
    return [tuple(r) for r in df.select(*[F.unix_micros(n) if kinds[n] == "timestamp" else F.col(n) for n in names or df.columns]).collect()]


def sessions_by_loop(spark, root) -> dict:
    """``(vehicle, first seq)`` to the readings of each session, as (time, seq, charging, level)."""
    rows = set(micros(read_table(spark, root, "vehicle_event"), "vehicle_id", "created_at", "seq", "is_plugged_in", "is_charging", "battery_level_pct"))
    out, now = {}, {}
    for v, t, seq, plugged, charging, level in sorted((r for r in rows if r[3] is not None), key=lambda r: r[:3]):
        if not plugged:
            now.pop(v, None)
            continue
        if v not in now:
            now[v] = out[v, seq] = []
        now[v].append((t, seq, charging, level))
    return out
