"""Streaming jobs over landing folders of Parquet arrival files.

Every job reads its landing folder as a stream in arrival order, one arrival file per micro-batch (log
files: many), keeps progress in ``checkpoint`` and writes below ``out_dir``; ``*_result`` functions read
the current published result. Re-running a job with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.timeblocks import shift_seconds
from gridtide.operators import liveness
from gridtide.operators.logs import classify_marker_lines, finished_log_lines, marker_lines, to_number
from gridtide.plans import charging as ch
from gridtide.session import prepare
from gridtide.sources import files, schemas
from gridtide.streaming import state
from gridtide.streaming.partials import merged_partials, run_stream

# Log files are many and small; a micro-batch takes as many as make up this size.
LOG_BATCH = 256 << 20
PREFERENCES = "file_name string, line_no int, at timestamp, serial_id string, ready_time string, target_soc int"


def _read(spark: SparkSession, landing: str, schema, **limit: int) -> DataFrame:
    prepare(spark)
    return spark.readStream.schema(schema).options(**(limit or {"maxFilesPerTrigger": 1})).parquet(landing)


def connectivity_edges_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, window: ch.HistoryWindow
) -> None:
    """Take in heartbeats for connect and disconnect edges."""
    run_stream(ch.real_heartbeats(_read(spark, landing, schemas.HEARTBEAT), window), state.HEARTBEAT_RUNS, out_dir, checkpoint)


def connectivity_edges_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The edges of all heartbeats so far; a late one that joins two runs removes the edges between them."""
    return liveness.run_edges(merged_partials(spark, state.HEARTBEAT_RUNS, out_dir))


def status_blocks_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, window: ch.HistoryWindow
) -> None:
    """Take in status notices for each connector's block statuses."""
    run_stream(ch.status_events(_read(spark, landing, schemas.EVSE_STATUS), window), state.STATUSES, out_dir, checkpoint)


def status_blocks_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each connector's most frequent status per block, from all notices so far."""
    return state.connector_statuses(merged_partials(spark, state.STATUSES, out_dir))


def vehicle_blocks_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, window: ch.HistoryWindow) -> None:
    """Take in vehicle readings for the block states of paired vehicles."""
    run_stream(window.keep(_read(spark, landing, schemas.VEHICLE_EVENT), "created_at"), state.READINGS, out_dir, checkpoint)


def vehicle_blocks_result(spark: SparkSession, out_dir: str, charger: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Block states of all readings so far, for the chargers and vehicles as they are paired now."""
    states = state.vehicle_states(merged_partials(spark, state.READINGS, out_dir))
    return ch.paired_blocks(states, ch.charger_vehicle_pairs(charger, vehicle))


def charger_liveness_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, window: ch.HistoryWindow
) -> None:
    """Take in heartbeats for each charger's latest one."""
    run_stream(ch.real_heartbeats(_read(spark, landing, schemas.HEARTBEAT), window), state.LAST_BEATS, out_dir, checkpoint)


def charger_liveness_result(spark: SparkSession, out_dir: str, timeout_seconds: int = liveness.TIMEOUT_SECONDS) -> DataFrame:
    """Connected when the charger's last beat is within the timeout of the newest beat seen."""
    last = merged_partials(spark, state.LAST_BEATS, out_dir)
    newest = last.agg(F.max("last_beat").alias("_t"))
    return last.crossJoin(F.broadcast(newest)).select(
        "charger_id", "last_beat", (F.col("last_beat") >= shift_seconds("_t", -timeout_seconds)).alias("is_connected")
    )


def preference_events_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, observation_name: str = "preference_rejects"
):
    """Parse preferences from log lines as finished log files arrive.

    Parsing is per line and stateless, so the file sink's commit log gives each line exactly one
    output row across restarts. Rejected marker lines are counted by reason in the query's
    observed metrics (``observation_name``) of every micro-batch.
    """
    lines = finished_log_lines(_read(spark, landing, schemas.LOG_LINES, maxBytesPerTrigger=LOG_BATCH))
    d = classify_marker_lines(marker_lines(lines))
    d = d.observe(
        observation_name,
        F.count_if(F.col("reason") == "no_match").alias("no_match"),
        F.count_if(F.col("reason") == "bad_timestamp").alias("bad_timestamp"),
        F.count_if(F.col("reason").isNull()).alias("parsed"),
    )
    prefs = d.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "at", F.col("_serial_id").alias("serial_id"), F.col("_ready_time").alias("ready_time"),
        to_number(F.col("_target_soc")).alias("target_soc"),
    )
    q = (
        prefs.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return q


def preference_events_result(spark: SparkSession, out_dir: str) -> DataFrame:
    if not files.exists(spark, out_dir):
        return spark.createDataFrame([], PREFERENCES)
    return spark.read.schema(PREFERENCES).parquet(out_dir)
