"""Rank documents for each search item by their words, exactly, with most documents skipped unscored.

The score of a document is an inner product: for each word of the item, the word's weight (rare words count
more) times its impact in the document (frequent there counts more, in a long text less). All vectors are scaled
by the root of the weights, which leaves every product as it is.

Each task goes through its documents by vector length, longest first, in buckets. An item's tenth best score so far
must be reached, and two bounds on the product tell which documents can't:

- no product exceeds the length of the item's vector times that of the bucket's longest one, so whole
  buckets are passed over;
- inside a bucket, the share of rare words is summed exactly, and only the rest, which belongs to words that many
  documents hold, is bounded by the lengths of the two remainders.

What is left is scored in integers. Every task starts from the scores that the longest vectors of all reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.llm.store import small_batches, stored
from gridtide.llm.words import UPPER_TO_LOWER, slices

ITEM_BYTES = 1 << 20
HEAD_START = 4096
BUCKET_CELLS = 1 << 20
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TO_WORDS = bytes(c if c in _WORD_BYTES else 32 for c in UPPER_TO_LOWER)


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


def weight(n_docs: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


def impacts(times: np.ndarray, n_words: np.ndarray, n_docs: int, all_words: int) -> np.ndarray:
    """Impact of a word that occurs ``times`` in a document of ``n_words``; all in whole numbers."""
    length = 10 + 90 * n_words * n_docs // all_words
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Items:
    """Some search items: their distinct words as numbers, and later the words' weights."""

    def __init__(self, rows: list[tuple[str | None, list[str]]]):
        self.ids = [item_id for item_id, _ in rows]
        self.vocabulary: dict[bytes, int] = {}
        own = [sorted({self.vocabulary.setdefault(w, len(self.vocabulary)) for text in texts for w in words_of(text)}) for _, texts in rows]
        self.item = np.repeat(np.arange(len(own)), [len(x) for x in own])
        self.word = np.array([w for x in own for w in x], np.int64)

    def weigh(self, n_docs: int, holders: np.ndarray) -> None:
        """Set the weights, and part the words that over a sixteenth of the documents hold from the rest."""
        self.weights = np.array([weight(n_docs, int(n)) for n in holders], np.int64)
        self.common = np.flatnonzero(holders > n_docs / 16)
        self.column = np.full(len(holders), -1)
        self.column[self.common] = np.arange(len(self.common))
        column, weights = self.column[self.word], self.weights[self.word]
        self.shared = np.zeros((len(self.ids), len(self.common)), np.int64)
        self.shared[self.item[column >= 0], column[column >= 0]] = weights[column >= 0]
        self.length = np.sqrt(np.bincount(self.item, weights, len(self.ids)))
        self.shared_length = np.sqrt(self.shared.sum(axis=1))
        order = np.argsort(self.word, kind="stable")
        self.askers = self.item[order]  # by word: the items that hold it
        self.first = np.searchsorted(self.word[order], np.arange(len(holders) + 1))


def profile(texts: list[str | None], vocabulary: dict[bytes, int]) -> tuple[list[int], list[bytes], list[bytes]]:
    """Per text its number of words, and which words of the vocabulary it holds how often."""
    sizes, found = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
    keys = np.concatenate([*found, np.empty(0, np.int64)]) + (np.repeat(np.arange(len(texts)), sizes) << 32)
    keys, times = np.unique(keys[np.concatenate([*found, np.empty(0, np.int64)]) >= 0], return_counts=True)
    cuts = np.searchsorted(keys >> 32, np.arange(1, len(texts)))
    words = (keys & 0xFFFFFFFF).astype("<u4")
    return sizes, [x.tobytes() for x in np.split(words, cuts)][: len(texts)], [x.tobytes() for x in np.split(times.astype("<u4"), cuts)][: len(texts)]


class Best:
    """The best ``k`` documents of each item so far; of equal scores, those with the smaller id."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.copy()
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.concatenate(x) for x in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order, item = order[rank < self.k], item[rank < self.k]
        self.item, self.doc, self.score = item, doc[order], score[order]
        last = rank[rank < self.k] == self.k - 1
        self.least[item[last]] = np.maximum(self.least[item[last]], self.score[last])


def search_bucket(items: Items, best: Best, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, word: np.ndarray, value: np.ndarray) -> None:
    """Score the documents of one bucket that may be among the best; ``word`` and ``value`` hold their vectors in a row."""
    asked = np.flatnonzero(items.length * lengths.max(initial=0) * (1 + 1e-9) >= best.least)
    if not len(asked) or not len(word):
        return
    doc = np.repeat(np.arange(len(ids)), sizes)
    column = items.column[word]
    shared = np.zeros((len(ids), len(items.common)), np.int64)
    shared[doc[column >= 0], column[column >= 0]] = value[column >= 0]
    rare = column < 0
    word, value, doc = word[rare], value[rare], doc[rare]
    times = items.first[word + 1] - items.first[word]
    asker = items.askers[np.arange(times.sum()) + np.repeat(items.first[word] - np.cumsum(times) + times, times)]
    score = np.zeros((len(ids), len(items.ids)), np.int64)
    np.add.at(score, (np.repeat(doc, times), asker), np.repeat(value * items.weights[word], times))
    rest = np.sqrt((shared.astype(float) ** 2 * items.weights[items.common]).sum(axis=1))
    bound = score[:, asked] + rest[:, None] * items.shared_length[asked] * (1 + 1e-9)
    d, q = np.nonzero(bound >= best.least[asked])
    q = asked[q]
    for at in range(0, len(d), 1 << 15):
        i, j = d[at : at + (1 << 15)], q[at : at + (1 << 15)]
        exact = score[i, j] + np.einsum("ij,ij->i", shared[i], items.shared[j])
        left = exact >= best.least[j]
        best.add(j[left], ids[i[left]], exact[left])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and ``text``. Only scores above
    0 appear; equal ones are ranked by ``doc_id``. Texts that are null or hold no word count for nothing. Rows
    that share an ``item_id`` (null included) are one item with the words of them all. Rows that repeat a ``doc_id``
    are ranked each; those with a null ``doc_id`` count for the words' weights but are never returned.

    Items reach the tasks in blocks of about ``item_bytes`` of text; each block is one pass over the documents.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = items.where("text IS NOT NULL").groupBy(F.col("item_id").cast("string").alias("item_id")).agg(F.collect_set("text").alias("texts"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // item_bytes) or 1
    found = None
    for b in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b)
        block = _search(docs, Items([(r["item_id"], r["texts"]) for r in part.collect()]), k)
        found = block if found is None else found.unionAll(block)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The best ``k`` documents of each task, for one block of items."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(items.vocabulary)

    def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for i, j in slices(texts):
                n_words, words, times = profile(texts[i:j], vocabulary.value)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[i:j].to_numpy(), "n_words": n_words, "words": words, "times": times})

    listed = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(list_words, "doc_id string, n_words long, words binary, times binary")
    listed = stored(listed.withColumn("doc_id", F.col("doc_id").cast("long")), "word-counts")
    n_docs, all_words = listed.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()

    def count_holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            holders += np.bincount(np.frombuffer(b"".join(batch["words"]), "<u4"), minlength=len(holders))
        yield pd.DataFrame({"word": np.flatnonzero(holders), "n": holders[holders > 0]})

    holders = np.zeros(len(items.vocabulary), np.int64)
    for row in listed.select("words").mapInPandas(count_holders, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        holders[row["word"]] = row["n"]
    items.weigh(n_docs, holders)
    shared = spark.sparkContext.broadcast(items)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["words"].map(len).to_numpy() // 4
            words, times = (np.frombuffer(b"".join(batch[c]), "<u4").astype(np.int64) for c in ("words", "times"))
            value = impacts(times, np.repeat(batch["n_words"].to_numpy(np.int64), sizes), n_docs, all_words)
            doc = np.repeat(np.arange(len(batch)), sizes)
            length = np.sqrt(np.bincount(doc, value.astype(float) ** 2 * shared.value.weights[words], len(batch)))
            values = np.split(value.astype("<u4"), np.cumsum(sizes)[:-1])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "length": length, "words": batch["words"], "impacts": [v.tobytes() for v in values]})

    vectors = listed.where("doc_id IS NOT NULL AND length(words) > 0").mapInPandas(weigh, "doc_id long, length double, words binary, impacts binary")

    def search(batches: Iterator[pd.DataFrame], least: np.ndarray) -> Iterator[pd.DataFrame]:
        items = shared.value
        best = Best(least, k)
        rows = max(16, BUCKET_CELLS // max(1, len(items.ids) + len(items.common)))
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                word, value = (np.frombuffer(b"".join(part[c]), "<u4").astype(np.int64) for c in ("words", "impacts"))
                search_bucket(items, best, part["doc_id"].to_numpy(np.int64), part["length"].to_numpy(), part["words"].map(len).to_numpy() // 4, word, value)
        if len(best.item):
            yield pd.DataFrame({"item": best.item, "item_id": [items.ids[q] for q in best.item], "doc_id": best.doc, "score": best.score})

    kind = "item long, item_id string, doc_id long, score long"
    least = np.ones(len(items.ids), np.int64)
    longest = vectors.orderBy(F.desc("length")).limit(HEAD_START)
    reached = longest.mapInPandas(lambda batches: search(batches, least), kind).groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    # the longest vectors may be searched in several tasks, each with a best k of its own: the lowest is safe
    start = least.copy()
    for row in reached.where(F.col("n") >= k).collect():
        start[row["item"]] = row["least"]
    return vectors.sortWithinPartitions(F.desc("length")).mapInPandas(lambda batches: search(batches, start), kind).drop("item")
