"""File-system helpers on the cluster's Hadoop file system (HDFS, S3A, local...).

Used to publish finished output atomically: a job writes into a fresh sibling folder and the
folder is renamed into place, so readers never see a partial result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (never a caller's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def committed_attempts(spark: SparkSession, base: str) -> dict[str, str]:
    """For each ``<key>`` folder under ``base``, the first committed ``attempt=*`` subfolder.

    Writers put every attempt in a fresh folder and Spark marks a finished job with
    ``_SUCCESS``; an attempt cut short by a failure is simply never chosen, so nothing needs to
    be deleted or overwritten.
    """
    chosen: dict[str, str] = {}
    for key in sorted(list_names(spark, base)):
        if "=" not in key:
            continue
        for attempt in sorted(list_names(spark, f"{base}/{key}")):
            path = f"{base}/{key}/{attempt}"
            if attempt.startswith("attempt=") and exists(spark, f"{path}/_SUCCESS"):
                chosen[key] = path
                break
    return chosen
