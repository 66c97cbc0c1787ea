"""Block aggregates with the pipeline's exact "last" and "most frequent" rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_SEQ_SPAN = "100000000000000000000"  # 10^20 > 2^64: room for any shifted long tie-break
_SEQ_SHIFT = "9223372036854775809"  # 2^63 + 1: maps a long to 1..2^64, leaving 0 for null


def time_seq_key(t: Column | str, seq: Column | str) -> Column:
    """One ``decimal(38,0)`` that orders rows like ``(t, seq)``, a null ``seq`` first.

    ``max_by``/``min_by`` over a fixed-width key keep the aggregation buffer mutable, so Spark
    plans a hash aggregate with map-side combining instead of sorting every raw row, which a
    struct ordering forces. A null time gives a null key (the row is ignored).
    """
    dec = "decimal(38,0)"
    micros = F.unix_micros(_col(t)).cast(dec)
    shifted = F.coalesce(_col(seq).cast(dec) + F.lit(_SEQ_SHIFT).cast(dec), F.lit(0).cast(dec))
    return micros * F.lit(_SEQ_SPAN).cast(dec) + shifted


def last_value(value: Column | str, *order: Column | str) -> Column:
    """Value of the group's last row by ``order``, kept even when that value is null.

    ``order`` must be total (end it with a tie-break column). The aggregate combines map-side,
    so a hot group shrinks before the shuffle; for a (timestamp, integer) order prefer
    ``latest``, which also avoids sorting.
    """
    return F.max_by(_col(value), F.struct(*[_col(o) for o in order]))


def first_value(value: Column | str, *order: Column | str) -> Column:
    """Value of the group's first row by ``order``, kept even when null."""
    return F.min_by(_col(value), F.struct(*[_col(o) for o in order]))


def latest(value: Column | str, t: Column | str, seq: Column | str) -> Column:
    """``last_value`` by a (timestamp, integer tie-break) order through one packed key.

    Same result as ``last_value(value, t, seq)`` (a null tie-break sorts first), planned as a
    hash aggregate.
    """
    return F.max_by(_col(value), time_seq_key(t, seq))


def earliest(value: Column | str, t: Column | str, seq: Column | str) -> Column:
    """``first_value`` by a (timestamp, integer tie-break) order through one packed key."""
    return F.min_by(_col(value), time_seq_key(t, seq))


def mode_value(value: Column | str) -> Column:
    """Most frequent non-null value; a tie goes to the smallest value; null when there is none."""
    return F.mode(_col(value), deterministic=True)


def bool_mode(value: Column | str) -> Column:
    """``mode_value`` for booleans with plain counters: true only when it outnumbers false."""
    v = _col(value)
    n_true = F.count_if(v)
    n_false = F.count_if(~v)
    return F.when((n_true + n_false) == 0, F.lit(None).cast("boolean")).otherwise(n_true > n_false)
