"""Stream state kept as partial aggregates that merge in any order.

A micro-batch is reduced to partial aggregates of its own rows, which are stored beside those of earlier
batches. It reads nothing that is stored already, so its cost follows the new rows, however long the
stream has run. A result merges the stored partials when it is read. Merging doesn't depend on order, so a
late row counts like any other.

Partials lie under ``batch_id=<id>/attempt=<uuid>``. Readers take the first finished attempt of a batch, so
one that is repeated after a stop neither loses nor doubles rows. ``compact`` merges what is stored into
``merged/batch_id=<id>``; readers then start from there. A folder of partials belongs to one stream checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtide.sources import files


@dataclass(frozen=True)
class Partials:
    """``reduce`` turns rows into partial aggregates of ``schema``; ``merge`` combines those into fewer of the same schema."""

    schema: str
    reduce: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def _number(name: str) -> int:
    return int(name.split("=")[1])


def _write(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")


def add_batch(batch: DataFrame, batch_id: int, kind: Partials, base: str) -> None:
    """Store the partial aggregates of one micro-batch, unless an earlier attempt has done so."""
    if f"batch_id={batch_id}" not in files.committed_attempts(batch.sparkSession, base):
        _write(kind.reduce(batch), f"{base}/batch_id={batch_id}")


def _stored(spark: SparkSession, base: str) -> tuple[int, list[str]]:
    """The newest batch and the folders that together hold every batch once."""
    merged = {_number(k): path for k, path in files.committed_attempts(spark, f"{base}/merged").items()}
    through = max(merged, default=-1)
    later = {_number(k): path for k, path in files.committed_attempts(spark, base).items() if _number(k) > through}
    return max([through, *later]), [*([merged[through]] if merged else []), *later.values()]


def merged_partials(spark: SparkSession, kind: Partials, base: str) -> DataFrame:
    """The state of all batches so far; empty before the first one."""
    paths = _stored(spark, base)[1]
    stored = spark.read.schema(kind.schema).parquet(*paths) if paths else spark.createDataFrame([], kind.schema)
    return kind.merge(stored)


def compact(spark: SparkSession, kind: Partials, base: str) -> None:
    """Merge all stored partials once, so that later reads start from the result; run it now and then."""
    newest, paths = _stored(spark, base)
    if len(paths) > 1:
        _write(merged_partials(spark, kind, base), f"{base}/merged/batch_id={newest}")


def run_stream(stream: DataFrame, kind: Partials, base: str, checkpoint: str) -> None:
    """Take in everything that has arrived, then stop; the next run goes on from there."""
    query = stream.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, kind, base))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
