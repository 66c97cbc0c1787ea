"""Charging preferences from agent log lines, as a Spark job over whole log tables.

A preference line carries, in order: a bracketed stamp at the very start, ``chid:`` and the
charger serial, a ready time after a closing parenthesis and the target charge after ``int32=``.
Lines are filtered by a cheap substring test first; the regular expression only runs on lines
that carry the marker text.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Marker text of a successful eco-mode preference fetch (matched exactly, case-sensitive).
PREFERENCE_MARKER = "Updated eco mode data fetched successfully"

# Line grammar, one group per field: stamp, serial, ready time (H:MM or HH:MM), target (1-3 digits).
# (?U) gives \d and \s their Unicode meaning; (?d) lets '.' match everything but '\n'.
PREFERENCE_PATTERN = r"(?dU)^\[([\d. :]+)\].*?chid:\s([\p{L}\p{Nd}_]+).*?\)\s(\d{1,2}:\d{2}).*?int32=(\d{1,3})"

# A stamp that can be read day-first: d.M.yyyy, spaces, H:m:s, nothing else.
STAMP_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
STAMP_FORMAT = "d.M.yyyy H:m:s"


def finished_log_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Lines of finished logs: files named ``*.gz`` lying directly in the log folder.

    ``file_col`` is the path relative to the folder; names in subfolders (a ``/``) and files still
    being written (``.log``) are skipped.
    """
    name = F.col(file_col)
    return lines.where(~name.contains("/") & name.endswith(".gz"))


def marker_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines containing the exact preference marker text."""
    return lines.where(F.col(value_col).contains(PREFERENCE_MARKER))


# Decimal digits of all scripts, and the ASCII digit that each stands for.
_DIGITS = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.decimal(chr(c), None) is not None]
_VALUES = "".join(str(unicodedata.decimal(d)) for d in _DIGITS)


def to_number(digits: Column) -> Column:
    """A text of digits in any script as an integer; null if it isn't one."""
    return F.coalesce(digits.try_cast("int"), F.translate(digits, "".join(_DIGITS), _VALUES).try_cast("int"))


def _extract(value: Column) -> dict[str, Column]:
    return {
        "ts_text": F.regexp_extract(value, PREFERENCE_PATTERN, 1),
        "serial_id": F.regexp_extract(value, PREFERENCE_PATTERN, 2),
        "ready_time": F.regexp_extract(value, PREFERENCE_PATTERN, 3),
        "target_soc": F.regexp_extract(value, PREFERENCE_PATTERN, 4),
    }


def extract_fields(marked: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``(keep..., ts_text, serial_id, ready_time, target_soc)`` of lines matching the grammar.

    Non-matching lines are dropped. Nothing is range-checked (``99:99`` passes, ``int32=1000``
    gives 100).
    """
    parts = _extract(F.col(value_col))
    out = marked.select(*keep, *[c.alias(n) for n, c in parts.items()])
    return out.where(F.col("ts_text") != "").withColumn("target_soc", to_number(F.col("target_soc")))


def parse_stamp(ts_text: Column) -> Column:
    """Day-first stamp text to a timestamp, null when it does not read or names no real time.

    Requires a UTC session: the naive stamp is taken as UTC.
    """
    shaped = ts_text.rlike(STAMP_SHAPE)
    collapsed = F.regexp_replace(ts_text, " +", " ")
    return F.when(shaped, F.try_to_timestamp(collapsed, F.lit(STAMP_FORMAT)))


def classify_marker_lines(marked: DataFrame, value_col: str = "value") -> DataFrame:
    """Marker lines with parsed fields and a ``reason``: null when parsed, else why not.

    Reasons: ``no_match`` (grammar does not match), ``bad_timestamp`` (stamp unreadable).
    """
    parts = _extract(F.col(value_col))
    d = marked.select("*", *[c.alias("_" + n) for n, c in parts.items()])
    at = parse_stamp(F.col("_ts_text"))
    d = d.withColumn("at", at)
    reason = (
        F.when(F.col("_ts_text") == "", F.lit("no_match"))
        .when(F.col("at").isNull(), F.lit("bad_timestamp"))
    )
    return d.withColumn("reason", reason)


def preference_events(
    marked: DataFrame,
    value_col: str = "value",
    keep: tuple[str, ...] = ("file_name", "line_no"),
    observation: Observation | None = None,
) -> DataFrame:
    """``(keep..., at, serial_id, ready_time, target_soc)``: one row per parsable marker line.

    With an ``Observation``, the rejected lines are counted by reason in the same pass
    (``no_match``, ``bad_timestamp``) and the counts are available after the first action.
    """
    d = classify_marker_lines(marked, value_col)
    if observation is not None:
        d = d.observe(
            observation,
            F.count_if(F.col("reason") == "no_match").alias("no_match"),
            F.count_if(F.col("reason") == "bad_timestamp").alias("bad_timestamp"),
            F.count_if(F.col("reason").isNull()).alias("parsed"),
        )
    return d.where(F.col("reason").isNull()).select(
        *keep,
        "at",
        F.col("_serial_id").alias("serial_id"),
        F.col("_ready_time").alias("ready_time"),
        to_number(F.col("_target_soc")).alias("target_soc"),
    )


def quarantined_lines(marked: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Marker lines that give no preference, verbatim, with the reason."""
    d = classify_marker_lines(marked, value_col)
    return d.where(F.col("reason").isNotNull()).select(*keep, value_col, "reason")
