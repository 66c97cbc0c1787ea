"""CSV export and daily backfill: same rows as the in-memory dataset, atomic and resumable."""

from __future__ import annotations

import gzip
import os
import tempfile
from pathlib import Path

import pytest
from helpers import spark_rows
from pyspark import TaskContext
from pyspark.sql import functions as F

from gridtide.operators.logs import PREFERENCE_MARKER
from gridtide.plans import charging as ch
from gridtide.plans import export as ex
from gridtide.plans import jobs
from gridtide.sources import files
from gridtide.sources.csv import current_version, read_dataset_csv, write_csv
from gridtide.sources.schemas import CHARGING_DATASET


def _sources(spark, root):
    return jobs._sources(jobs._x(spark, root))


def _same(a, b):
    _, ra = spark_rows(a)
    _, rb = spark_rows(b)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(ra, key=key) == sorted(rb, key=key)


def test_csv_keeps_spaces_and_empty_texts(spark, tmp_path):
    rows = [tuple(s if f.name == "status" else None for f in CHARGING_DATASET) for s in ("Charging ", " a", "", None, 'x"y,', "\\")]
    write_csv(spark.createDataFrame(rows, CHARGING_DATASET), str(tmp_path / "out"))
    assert sorted(map(repr, (r["status"] for r in read_dataset_csv(spark, str(tmp_path / "out")).collect()))) == sorted(repr(r[CHARGING_DATASET.fieldNames().index("status")]) for r in rows)


def test_daily_builds_of_two_windows_share_a_folder(spark, sf0001, tmp_path):
    src = _sources(spark, sf0001)
    for reference in ("2026-03-10T12:00:00", "2026-03-11T12:00:00"):
        ex.build_daily(src, str(tmp_path), reference, 3)
    for reference in ("2026-03-10T12:00:00", "2026-03-11T12:00:00"):
        _same(ex.read_daily(spark, str(tmp_path), reference, 3), ch.charging_dataset(src, reference, 3, ordered=False))


def test_csv_round_trip_and_order(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "dataset")
    src = _sources(spark, sf0001)
    ex.export_csv(src, out, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS)
    version = current_version(spark, out)
    parts = [n for n in os.listdir(version) if n.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(version, parts[0])) as fh:
        header = fh.readline().strip().split(",")
        blocks = [line.split(",", 1)[0] for line in fh]
    assert header == ch.DATASET_COLUMNS
    assert blocks == sorted(blocks)
    back = read_dataset_csv(spark, out)
    _same(back, ch.charging_dataset(src, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS))


def test_a_stopped_export_leaves_the_last_version(spark, tmp_path, monkeypatch):
    def rows(status):
        return spark.createDataFrame([tuple(status if f.name == "status" else None for f in CHARGING_DATASET)] * 2, CHARGING_DATASET)

    def stop(*_):
        raise KeyboardInterrupt

    def seen():
        return [r["status"] for r in read_dataset_csv(spark, str(tmp_path)).collect()]

    for status in ("first", "second"):
        write_csv(rows(status), str(tmp_path))
        assert seen() == [status] * 2
    with monkeypatch.context() as m:
        m.setattr(files, "rename", stop)
        with pytest.raises(KeyboardInterrupt):
            write_csv(rows("third"), str(tmp_path))
    assert seen() == ["second"] * 2
    write_csv(rows("fourth"), str(tmp_path))
    assert seen() == ["fourth"] * 2


def test_export_takes_preferences_from_a_log_folder(spark, sf0001, tmp_path):
    (tmp_path / "logs").mkdir()
    serials = [r[0] for r in jobs.charger_vehicle_pairs(spark, sf0001).where("serial_id IS NOT NULL AND vehicle_id IS NOT NULL").select("serial_id").distinct().collect()]
    with gzip.open(tmp_path / "logs" / "a.log.gz", "wt") as fh:  # made-up preferences
        fh.writelines(f"[01.03.2026 09:20:00] chid: {s} {PREFERENCE_MARKER} (eco) 4:56 int32=77\n" for s in serials)
    ex.export_extract_csv(spark, sf0001, str(tmp_path / "out"), jobs.REFERENCE_DATE, 2, logs=str(tmp_path / "logs"))
    got = {tuple(r) for r in read_dataset_csv(spark, str(tmp_path / "out")).select("ready_time", "target_soc_min").distinct().collect()}
    assert ("4:56", 77) in got and got <= {("4:56", 77), (None, None)}


def test_csv_rejects_bad_history_before_reading(spark):
    with pytest.raises(ValueError):
        ex.export_extract_csv(spark, "/nonexistent-extract", "/nonexistent-out", jobs.REFERENCE_DATE, 0)
    with pytest.raises(SystemExit):
        ex.main(["--root", "/nonexistent-extract", "--out", "/nonexistent-out", "--history_days", "-1"])


def test_daily_backfill_resumes_without_rewriting(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="daily-"), "dataset")
    src = _sources(spark, sf0001)
    full = ch.charging_dataset(src, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS, ordered=False)
    first = ex.build_daily(src, out, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS)
    folder = ex.run_folder(out, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS)
    assert first == sorted(first) and len(first) >= 2
    # simulate a stop after some days were published: drop the last two day folders
    kept = first[:-2]
    for d in first[-2:]:
        files.delete_own(spark, os.path.join(folder, f"day={d}"))
    stamps = {d: os.stat(os.path.join(folder, f"day={d}")).st_mtime_ns for d in kept}
    second = ex.build_daily(src, out, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS)
    assert second == first[-2:]
    assert {d: os.stat(os.path.join(folder, f"day={d}")).st_mtime_ns for d in kept} == stamps
    assert ex.build_daily(src, out, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS) == []
    _same(ex.read_daily(spark, out, jobs.REFERENCE_DATE, jobs.HISTORY_DAYS), full)


def test_one_file_is_written_from_rows_that_many_tasks_computed(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    rows = spark.range(0, 900, 1, 3).select("id", task("id").alias("task"))
    version = write_csv(rows, str(tmp_path / "out"))
    got = [line.split(",") for part in Path(version).glob("part-*") for line in part.read_text().splitlines()[1:]]
    assert len(list(Path(version).glob("part-*"))) == 1
    assert [int(i) for i, _ in got] == list(range(900)) and len({t for _, t in got}) == 3
