"""Column expressions used by the operators: time blocks, windows and block aggregates."""

from gridtide.functions.aggregates import bool_mode, earliest, first_value, last_value, latest, mode_value
from gridtide.functions.timeblocks import (
    BLOCK_SECONDS,
    block_start,
    day_of,
    history_bounds,
    in_history_window,
    interval_seconds,
    seconds_between,
    shift_seconds,
    to_utc_seconds,
    ts_literal,
)

__all__ = [
    "BLOCK_SECONDS",
    "block_start",
    "bool_mode",
    "earliest",
    "first_value",
    "latest",
    "day_of",
    "history_bounds",
    "in_history_window",
    "interval_seconds",
    "last_value",
    "mode_value",
    "seconds_between",
    "shift_seconds",
    "to_utc_seconds",
    "ts_literal",
]
