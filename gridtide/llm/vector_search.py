"""Exact top-k search by inner product, pruned with segment statistics.

For a segment of w components, the inner product of x and y is at most
``w * mean(x) * mean(y) + dev(x) * dev(y)``, where dev is the norm of the segment around its mean
(equally, this bounds their distance from below). Coarse segments are tried first, finer ones on what
is left, and the exact product is computed for the survivors only. Where coarse segments leave many pairs,
one matrix product is cheaper than finer segments.

Every task holds one block of queries at a time and scans its share of the vectors once per block,
keeping the best k per query. Within a block, bounds are taken for a few thousand queries and vectors at
once, so that their memory doesn't depend on the size of the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.session import scratch_path

QUERY_BYTES = 32 << 20
WIDTHS = (16, 4)
CANDIDATES = 2048
QUERIES = 1024
DENSE = 0.05
PAIRS = 1 << 13
HEAD_START = 1024
MATCH = "query_id long, vec_id long, score long"


def statistics(x: np.ndarray, width: int) -> np.ndarray:
    """Features whose inner product bounds that of the vectors: scaled means, then deviations."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % width))).reshape(len(x), -1, width)
    mean = x.mean(axis=2)
    return np.concatenate((mean * np.sqrt(width), np.linalg.norm(x - mean[:, :, None], axis=2)), axis=1)


def products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    return np.concatenate([np.einsum("ij,ij->i", a[i[k : k + PAIRS]], b[j[k : k + PAIRS]]) for k in range(0, len(i), PAIRS)] or [np.empty(0)])


class Best:
    """The best k scores of each query so far; ties go to the smaller id."""

    def __init__(self, least: np.ndarray, k: int):
        self.k = k
        self.query, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.least = least.copy()

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        kept = rank < self.k
        self.query, self.ids, self.scores = query[kept], ids[order][kept], scores[order][kept]
        full = rank[kept] == self.k - 1
        self.least[self.query[full]] = np.maximum(self.least[self.query[full]], self.scores[full])


def matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def head_start(queries: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's k-th best match reaches at least: its k-th best among some queries."""
    some = queries[:HEAD_START]
    if len(some) <= k:
        return np.full(len(queries), -np.inf)
    least = []
    for at in range(0, len(queries), CANDIDATES):
        scores = queries[at : at + CANDIDATES] @ some.T
        own = np.arange(at, min(at + len(scores), len(some)))
        scores[own - at, own] = -np.inf
        least.append(np.partition(scores, -k, axis=1)[:, -k])
    return np.concatenate(least)


def scan(batches: Iterator[pd.DataFrame], query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    if not len(queries):
        return
    parts = [slice(at, at + QUERIES) for at in range(0, len(queries), QUERIES)]
    best = [Best(least[p], k) for p in parts]
    of_queries = [statistics(queries, w) for w in WIDTHS]
    for batch in batches:
        for at in range(0, len(batch), CANDIDATES):
            part = batch.iloc[at : at + CANDIDATES]
            ids = part["id"].to_numpy(np.int64)
            vectors = matrix(part["vector"], max(queries.shape[1], int(part["vector"].map(len).max())))[:, : queries.shape[1]]
            of_vectors = [statistics(vectors, w) for w in WIDTHS]
            for p, found in zip(parts, best, strict=True):
                match(query_ids[p], queries[p], [x[p] for x in of_queries], ids, vectors, of_vectors, found)
    for p, found in zip(parts, best, strict=True):
        yield pd.DataFrame({"query_id": query_ids[p][found.query], "vec_id": found.ids, "score": found.scores.astype(np.int64)})


def match(
    query_ids: np.ndarray, queries: np.ndarray, of_queries: list[np.ndarray], ids: np.ndarray, vectors: np.ndarray, of_vectors: list[np.ndarray], best: Best
) -> None:
    """Add the vectors that may be among the best of these queries; both come with their ``statistics`` by width."""
    bound = of_queries[0] @ of_vectors[0].T
    slack = 1e-9 * (1 + max(bound.max(), -bound.min()))
    i, j = np.nonzero((bound >= best.least[:, None] - slack) & (query_ids[:, None] != ids))
    if len(i) > DENSE * bound.size:
        scores = (queries @ vectors.T)[i, j]
    else:
        for own, other in zip(of_queries[1:], of_vectors[1:], strict=True):
            left = products(own, i, other, j) + slack >= best.least[i]
            i, j = i[left], j[left]
        scores = products(queries, i, vectors, j)
    left = scores >= best.least[i]
    best.add(i[left], ids[j[left]], scores[left])


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, itself excluded.

    ``vectors`` has ``id`` (long) and ``vector`` (array of whole numbers). Ties go to the smaller id;
    a query with fewer other rows gets them all. Rows with a null id or vector take no part. Missing
    components of shorter vectors count as 0. Rows repeating an id count once each; repeated query ids
    are asked once.

    Queries reach the tasks in blocks of about ``query_bytes``, one after the other. Each block is one pass over the
    vectors; its matches are written to the shared checkpoint folder and the block is let go, so memory
    doesn't grow with the number of queries.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector")
    queries = vectors.where(is_query).dropDuplicates(["id"])
    n, dims = queries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = -(-n * max(dims, 1) * 8 // query_bytes) or 1
    path = scratch_path(spark, "matches")
    queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).write.partitionBy("block").parquet(f"{path}/queries")
    queries = spark.read.schema("id long, vector array<long>, block long").parquet(f"{path}/queries")
    for b in range(blocks):
        rows = queries.where(F.col("block") == b).orderBy("id").toPandas()
        asked = matrix(rows["vector"], max(dims, 1))
        block = spark.sparkContext.broadcast((rows["id"].to_numpy(np.int64), asked, head_start(asked, k)))
        found = vectors.mapInPandas(lambda batches, block=block: scan(batches, *block.value, k), MATCH)
        found.write.mode("append").parquet(f"{path}/found")
        block.destroy()
    out = spark.read.schema(MATCH).parquet(f"{path}/found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """Top ``k`` matches of every ``every``-th embedding, on components rounded down to 1/``scale``.

    Embeddings that are null or hold a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = embeddings.where(F.coalesce(finite, F.lit(False))).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_products(vectors, F.col("id") % every == 0, k)
