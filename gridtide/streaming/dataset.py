"""Keep the charging dataset current while readings, notices, heartbeats and log files arrive.

Each source is a stream of its own that stores partial aggregates per block (``partials.py``). The dataset
is built from the merged blocks when it is read, so new rows cost the same at any time, and the rows equal
those of a batch build over everything that has arrived.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.liveness import run_edges
from gridtide.plans import charging as ch
from gridtide.session import prepare
from gridtide.sources import schemas
from gridtide.streaming import state
from gridtide.streaming.partials import Partials, compact, merged_partials, run_stream

KINDS: dict[str, Partials] = {
    "vehicle_event": state.READINGS, "evse_status": state.STATUSES, "heartbeat": state.HEARTBEAT_RUNS, "log_lines": state.PREFERENCES,
}


def _prepare(source: str, window: ch.HistoryWindow) -> Callable[[DataFrame], DataFrame]:
    return {
        "vehicle_event": lambda rows: window.keep(rows, "created_at"),
        "evse_status": lambda rows: ch.status_events(rows, window),
        "heartbeat": lambda rows: ch.real_heartbeats(rows, window),
        "log_lines": ch.parsed_preferences,
    }[source]


def run_dataset_stream(
    spark: SparkSession, landings: dict[str, str], out_dir: str, checkpoint_root: str, reference_date: datetime | str | None, history_days: int | None
) -> None:
    """Take in everything that has arrived in each source's landing folder, then stop; the next run goes on from there.

    ``landings`` maps source names (``vehicle_event``, ``evse_status``, ``heartbeat``, ``log_lines``) to folders of
    arrival files. Each source keeps its own checkpoint, so they may also run as separate jobs.
    """
    prepare(spark)
    window = ch.HistoryWindow.of(reference_date, history_days)
    tables = {"vehicle_event": schemas.VEHICLE_EVENT, "evse_status": schemas.EVSE_STATUS, "heartbeat": schemas.HEARTBEAT, "log_lines": schemas.LOG_LINES}
    for source, landing in landings.items():
        rows = _prepare(source, window)(spark.readStream.schema(tables[source]).parquet(landing))
        run_stream(rows, KINDS[source], f"{out_dir}/{source}", f"{checkpoint_root}/{source}")


def compact_dataset_state(spark: SparkSession, out_dir: str) -> None:
    """Merge the stored partials of every source; run it now and then, between two runs of the stream."""
    for source, kind in KINDS.items():
        compact(spark, kind, f"{out_dir}/{source}")


def dataset_result(spark: SparkSession, out_dir: str, charger: DataFrame, vehicle: DataFrame) -> DataFrame:
    """The charging dataset of all rows so far, by block, for the chargers and vehicles as they are now."""
    readings, statuses, runs, prefs = (merged_partials(spark, kind, f"{out_dir}/{source}") for source, kind in KINDS.items())
    blocks = ch.join_blocks(
        ch.charger_vehicle_pairs(charger, vehicle), state.vehicle_states(readings), readings, prefs.select("serial_id", "time_block", "ready_time", "target_soc"),
        state.connector_statuses(statuses), ch.connectivity_blocks(run_edges(runs)),
    )
    return ch.output_projection(ch.fill_joined(*blocks)).orderBy("time_block")
