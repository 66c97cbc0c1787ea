"""Sources: the gzip log folder reader keeps every line of finished logs, numbered per file."""

from __future__ import annotations

import gzip
import os

from gridtide.plans import charging as ch
from gridtide.sources.logs import read_gzip_logs


def test_gzip_folder_round_trip(spark, tmp_path):
    folder = tmp_path / "logs"
    (folder / "archive").mkdir(parents=True)
    # made-up log lines, including an empty line, Unicode and a very long payload
    files = {
        "agent00-1.log.gz": ["[01.02.2025 03:04:05] first", "", "Kø ünïcode", "x" * 20000],
        "agent00-2.log.gz": [f"line {i}" for i in range(5000)],
        "odd name.gz": ["  leading and trailing spaces  "],
    }
    for name, lines in files.items():
        with gzip.open(folder / name, "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    with gzip.open(folder / "archive" / "agent00-1.log.gz", "wt") as fh:
        fh.write("archived copy\n")
    (folder / "agent00-3.log").write_text("still being written\n")
    got = sorted((r.file_name, r.line_no, r.value) for r in read_gzip_logs(spark, str(folder)).collect())
    want = sorted((n, i + 1, v) for n, lines in files.items() for i, v in enumerate(lines))
    assert got == want


def test_gzip_folder_without_logs_is_empty(spark, tmp_path):
    folder = tmp_path / "empty"
    os.makedirs(folder)
    (folder / "open.log").write_text("x\n")
    assert read_gzip_logs(spark, str(folder)).count() == 0


def test_preferences_from_a_real_log_folder(spark, tmp_path):
    folder = tmp_path / "prefs"
    folder.mkdir()
    marker = "Updated eco mode data fetched successfully"
    # made-up preference lines of two chargers
    with gzip.open(folder / "a.log.gz", "wt") as fh:
        fh.write(f"[05.03.2026 09:20:00] INFO chid: SN1 {marker} (eco) 6:00 int32=80\n")
        fh.write(f"[05.03.2026 09:21:00] INFO chid: SN2 {marker} (eco) 7:15 int32=90\n")
    prefs = ch.parsed_preferences(read_gzip_logs(spark, str(folder)))
    assert sorted((r.serial_id, r.line_no, r.ready_time, r.target_soc) for r in prefs.collect()) == [
        ("SN1", 1, "6:00", 80), ("SN2", 2, "7:15", 90),
    ]
