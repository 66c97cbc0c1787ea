"""Declared schemas of the inputs and of the charging dataset.

Inputs are read with these schemas rather than inferred ones, so that an empty or partial
extract is still typed and a column changing type upstream fails at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CHARGER = _schema(
    ("id", LongType()), ("serial_id", StringType()), ("account_id", LongType()), ("price_area", StringType()),
    ("grid_area", IntegerType()), ("battery_kwh", DoubleType()), ("removed_at", TimestampType()),
)
VEHICLE = _schema(("id", LongType()), ("account_id", LongType()), ("removed_at", TimestampType()))
VEHICLE_EVENT = _schema(
    ("created_at", TimestampType()), ("vehicle_id", LongType()), ("is_plugged_in", BooleanType()),
    ("is_charging", BooleanType()), ("is_fully_charged", BooleanType()), ("battery_level_pct", IntegerType()),
    ("battery_capacity_kwh", DoubleType()), ("seq", LongType()),
)
EVSE_STATUS = _schema(
    ("updated_at", TimestampType()), ("charger_id", LongType()), ("connector_id", IntegerType()),
    ("new_status", StringType()), ("seq", LongType()),
)
HEARTBEAT = _schema(("charger_id", LongType()), ("recorded_at", TimestampType()))
LOG_LINES = _schema(("value", StringType()), ("file_name", StringType()), ("line_no", IntegerType()))

INPUTS: dict[str, StructType] = {
    "charger": CHARGER,
    "vehicle": VEHICLE,
    "vehicle_event": VEHICLE_EVENT,
    "evse_status": EVSE_STATUS,
    "heartbeat": HEARTBEAT,
    "log_lines": LOG_LINES,
}

# Column order and types of the exported 15-minute charging dataset.
CHARGING_DATASET = _schema(
    ("time_block", TimestampType()), ("charger_id", LongType()), ("connector_id", IntegerType()),
    ("vehicle_id", LongType()), ("price_area", StringType()), ("grid_area", IntegerType()),
    ("user_battery_kwh", DoubleType()), ("enode_battery_kwh", DoubleType()), ("battery_level_pct", IntegerType()),
    ("is_plugged_in", BooleanType()), ("is_charging", BooleanType()), ("is_fully_charged", BooleanType()),
    ("ready_time", StringType()), ("target_soc_min", IntegerType()), ("target_soc_max", IntegerType()),
    ("status", StringType()), ("is_charger_connected", BooleanType()),
)
