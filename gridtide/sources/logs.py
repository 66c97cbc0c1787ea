"""Agent log folders: every line of every finished ``*.gz`` log lying directly in the folder.

Gzip files cannot be split, so each file is read whole by one task; parallelism is the number
of files. Line numbers are counted inside those tasks (rows of one file arrive contiguous and
in order), so numbering needs no shuffle of the log text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.sources.schemas import LOG_LINES


def _number_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: dict[str, int] = {}
    for pdf in batches:
        within = pdf.groupby("file_name", sort=False).cumcount() + 1
        offset = pdf["file_name"].map(lambda f: seen.get(f, 0))
        pdf["line_no"] = (within + offset).astype("int32")
        for name, n in pdf["file_name"].value_counts(sort=False).items():
            seen[name] = seen.get(name, 0) + int(n)
        yield pdf[["value", "file_name", "line_no"]]


def _plain_name(encoded: F.Column) -> F.Column:
    """File names arrive URI-encoded (``%20`` for a space); a literal ``+`` must stay a plus."""
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def read_gzip_logs(spark: SparkSession, folder: str) -> DataFrame:
    """``(value, file_name, line_no)`` for the finished logs directly in ``folder``.

    Only names ending in ``.gz`` are read (the file still being written and subfolders such as
    an archive are skipped); ``file_name`` is the name relative to the folder. A folder without
    matching files gives an empty table. As everywhere in Spark, names starting with ``_`` or
    ``.`` count as hidden and are not read.
    """
    lines = (
        spark.read.option("pathGlobFilter", "*.gz")
        .option("recursiveFileLookup", "false")
        .text(folder)
        .select("value", _plain_name(F.col("_metadata.file_name")).alias("file_name"))
    )
    return lines.mapInPandas(_number_lines, LOG_LINES)
