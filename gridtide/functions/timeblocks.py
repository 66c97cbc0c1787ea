"""Time arithmetic on timestamp columns, independent of the session time zone.

Spark's ``TimestampType`` is an instant stored as microseconds since the epoch. Blocks are computed
on that integer so that they align to midnight UTC whatever the session zone is.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SECONDS = 15 * 60
MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_start(t: Column | str, width_seconds: int = BLOCK_SECONDS) -> Column:
    """Start of the ``[start, start + width)`` block holding ``t``, aligned to the epoch.

    For any width that divides a day this is also aligned to midnight UTC. A time exactly on a
    boundary belongs to the block that starts there.
    """
    us = F.unix_micros(_col(t))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_seconds * MICROS)))


def interval_seconds(seconds: int) -> Column:
    """A day-time interval literal of whole seconds."""
    return F.make_dt_interval(secs=F.lit(seconds))


def shift_seconds(t: Column | str, seconds: float) -> Column:
    """``t`` moved by a fixed number of seconds (microsecond exact)."""
    return F.timestamp_micros(F.unix_micros(_col(t)) + F.lit(int(round(seconds * MICROS))))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS))


def day_of(t: Column | str) -> Column:
    """UTC calendar date of ``t`` (independent of the session zone)."""
    days = F.floor(F.unix_micros(_col(t)) / F.lit(86_400 * MICROS)).cast("int")
    return F.date_from_unix_date(days)


def to_utc_seconds(t: Column | str) -> Column:
    """Drop fractions of a second (the pipeline's whole-second UTC normal form)."""
    us = F.unix_micros(_col(t))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS)))


def as_utc(moment: datetime | str) -> datetime:
    """Parse an ISO date-time; a naive value is read as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def ts_literal(moment: datetime | str) -> Column:
    """A timestamp literal built from epoch microseconds, so no zone is applied twice."""
    m = as_utc(moment)
    delta = m - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def history_bounds(
    reference_date: datetime | str | None, history_days: int | None
) -> tuple[datetime | None, datetime]:
    """Resolve the history window ``[reference - days, reference]``.

    ``history_days`` must be positive when given; no days means no lower bound. No reference date
    means the current UTC time, taken once so that every source shares it.
    """
    if history_days is not None and history_days <= 0:
        raise ValueError("history_days must be a positive integer")
    hi = as_utc(reference_date) if reference_date is not None else datetime.now(timezone.utc)
    lo = hi - timedelta(days=history_days) if history_days is not None else None
    return lo, hi


def in_history_window(t: Column | str, lo: datetime | None, hi: datetime) -> Column:
    """``lo <= t <= hi`` at full precision, both ends inclusive; no lower test without ``lo``."""
    c = _col(t)
    cond = c <= ts_literal(hi)
    if lo is not None:
        cond = (c >= ts_literal(lo)) & cond
    return cond
