"""Count the tokens of each document in flat token files that have no index.

A file is a row of little-endian unsigned 16-bit ids; one id ends each document. Files are cut into
blocks. Each task searches its blocks for the end id in one vectorised comparison. Running sums over
the blocks' small summaries then give every block the number of documents before it and the place where
its first document began, which may lie several blocks back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 19


def document_lengths(spark: SparkSession, path: str, end_id: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the files in ``path``, in file order.

    Returns ``file``, ``doc_index`` (from 0 in each file), ``start`` (token position), ``n_tokens``
    without the end id, and ``ended``. Tokens after a file's last end id form a document that isn't
    ended. Empty files give no rows, two end ids in a row an empty document. A trailing odd byte is no
    token. Each file must fit into one binary value (2 GB).
    """
    files = spark.read.format("binaryFile").load(path).where("length > 1").select(F.col("path").alias("file"), "content", F.expr("length div 2").alias("size"))
    last = F.expr(f"cast((size - 1) div {block_tokens} as int)")
    cut = F.transform(  # cut first, so that no row carries a whole file along
        F.sequence(F.lit(0), last),
        lambda k: F.struct(k.alias("block"), F.substring("content", k * (2 * block_tokens) + 1, F.lit(2 * block_tokens)).alias("ids")),
    )
    blocks = files.select("file", "size", F.explode(cut).alias("b")).select("file", "size", "b.block", "b.ids")

    @F.pandas_udf("array<long>")
    def ends(content: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(np.frombuffer(c, "<u2", len(c) // 2) == end_id).astype(np.int64) for c in content])

    found = blocks.select("file", "size", "block", ends("ids").alias("ends"))
    found = found.withColumn("ends", F.transform("ends", lambda x: x + F.col("block").cast("long") * block_tokens))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file", "size", "block", "ends",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.last(F.try_element_at("ends", F.lit(-1)), ignorenulls=True).over(earlier) + 1, F.lit(0)).alias("open"),
    )
    final = F.col("block") == F.expr(f"(size - 1) div {block_tokens}")
    after = F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("open"))
    tail = F.when(final & (after < F.col("size")), F.array("size")).otherwise(F.array().cast("array<long>"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda x: x + 1))
    docs = stitched.select("file", "size", "before", starts.alias("starts"), F.posexplode(F.concat("ends", tail)).alias("k", "end"), F.size("ends").alias("n_ends"))
    start = F.element_at("starts", F.col("k") + 1)
    return docs.select("file", (F.col("before") + F.col("k")).alias("doc_index"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), (F.col("k") < F.col("n_ends")).alias("ended"))
