"""Find benchmark passages in documents with an FM-index per batch of documents.

A word is a run of ASCII letters and digits and of any characters beyond ASCII, with A-Z in lower
case. Every ``window`` consecutive words of a benchmark item form a phrase; an item with fewer
words is one phrase. Each task turns its documents into word numbers of the benchmark vocabulary,
drops stretches that are too short to hold any phrase, and indexes the rest: suffix array,
Burrows-Wheeler transform, wavelet-matrix ranks and sampled suffix positions. All phrases are then
searched backwards at once, located, and merged into spans of words.

Phrases reach the tasks as broadcasts of at most ``phrase_bytes`` of benchmark text. A larger
benchmark is searched in several passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtide.llm.store import stored
from gridtide.llm.words import UPPER_TO_LOWER, slices

WINDOW = 10
PHRASE_BYTES = 16 << 20
INDEX_BYTES = 8 << 20
SAMPLE_EVERY = 8
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TO_WORDS = bytes(c if c in _WORD_BYTES else 32 for c in UPPER_TO_LOWER)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Suffix array of an integer sequence: ranks of doubled prefix lengths, ties sorted again."""
    n = len(seq)
    rank = seq.astype(np.int64)
    step = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: n - step] = rank[step:] + 1
        order = np.lexsort((ahead, rank))
        new = np.concatenate(([False], (rank[order][1:] != rank[order][:-1]) | (ahead[order][1:] != ahead[order][:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class WaveletMatrix:
    """Counts how often a symbol stands before a position, for many questions at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for b in range(bits - 1, -1, -1):
            bit = (symbols >> b) & 1
            ones = np.concatenate(([0], np.cumsum(bit)))
            self.levels.append((b, ones, len(symbols) - ones[-1]))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for b, ones, zeros in self.levels:
            up = ((symbol >> b) & 1).astype(bool)
            start, end = (np.where(up, zeros + ones[x], x - ones[x]) for x in (start, end))
        return end - start


class FMIndex:
    """Backward search and location of phrases in one sequence of word numbers (all at least 1)."""

    def __init__(self, seq: np.ndarray, n_symbols: int):
        seq = np.append(seq, 0)
        order = suffix_order(seq)
        self.last = seq[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(seq, minlength=n_symbols))))
        self.ranks = WaveletMatrix(self.last, max(1, int(n_symbols).bit_length()))
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of right-aligned phrases (rows padded with 0 on the left)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for k in range(phrases.shape[1]):
            symbol = phrases[:, phrases.shape[1] - 1 - k]
            on = (k < lengths) & (low < high)
            if not on.any():
                break
            base = self.first[symbol[on]]
            low[on], high[on] = base + self.ranks.rank(symbol[on], low[on]), base + self.ranks.rank(symbol[on], high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix-array rows: step back until a sampled position is met."""
        found = self.sampled[rows]
        back = np.zeros(len(rows), np.int64)
        rows = rows.copy()
        while (open_ := found < 0).any():
            symbol = self.last[rows[open_]]
            rows[open_] = self.first[symbol] + self.ranks.rank(symbol, rows[open_])
            back[open_] += 1
            found[open_] = self.sampled[rows[open_]]
        return found + back


class Phrases:
    """The distinct phrases of some benchmark items, and the items that each belongs to."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).add(item_id)
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.table = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.table, owners, strict=True):
            row[window - len(phrase) :] = phrase
        self.shortest = int(self.lengths.min()) if owners else 0

    def find(self, texts: list[bytes]) -> tuple[list[int], list[list[tuple[int, int]]], list[set]]:
        """Per text: number of words, merged spans of hit words, and the items found."""
        get = self.vocabulary.get
        counts, parts = [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            parts.append(np.fromiter((get(w, 1) for w in words), np.int64, len(words)))
            parts.append(np.ones(1, np.int64))
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set] = [set() for _ in texts]
        if not self.shortest or not texts:
            return counts, spans, items
        seq = np.concatenate(parts)
        known = np.concatenate(([False], seq > 1, [False])).view(np.int8)
        edges = np.flatnonzero(np.diff(known))
        begin, end = edges[0::2], edges[1::2]
        long = end - begin >= self.shortest
        begin, end = begin[long], end[long] + 1
        if not len(begin):
            return counts, spans, items
        sizes = end - begin
        places = np.repeat(begin - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        index = FMIndex(seq[places], len(self.vocabulary) + 2)
        low, high = index.search(self.table, self.lengths)
        times = high - low
        which = np.repeat(np.arange(len(times)), times)
        if not len(which):
            return counts, spans, items
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[which]
        at = places[index.locate(rows)]
        starts = np.concatenate(([0], np.cumsum(np.array(counts) + 1)))
        order = np.argsort(at, kind="stable")
        for p, a in zip(which[order].tolist(), at[order].tolist(), strict=True):
            doc = int(np.searchsorted(starts, a, side="right")) - 1
            a -= int(starts[doc])
            b = a + int(self.lengths[p])
            items[doc] |= self.owners[p]
            if spans[doc] and a <= spans[doc][-1][1]:
                spans[doc][-1] = (spans[doc][-1][0], max(b, spans[doc][-1][1]))
            else:
                spans[doc].append((a, b))
        return counts, spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def searcher(phrases: Broadcast) -> Callable[..., Column]:
    """A function of (text, earlier spans, earlier items) that adds what ``phrases`` finds."""

    @F.pandas_udf("n_words long, hit_spans array<struct<start: long, end: long>>, hit_items array<string>")
    def search(text: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        texts = [(t or "").encode() for t in text]
        parts = [phrases.value.find(texts[i:j]) for i, j in slices(texts, INDEX_BYTES)]
        n_words, found, owners = (list(chain.from_iterable(x)) for x in zip(*parts, strict=True)) if parts else ([], [], [])
        found = [merged(new + [(int(s["start"]), int(s["end"])) for s in old]) for new, old in zip(found, spans, strict=True)]
        return pd.DataFrame({
            "n_words": n_words,
            "hit_spans": [[{"start": a, "end": b} for a, b in x] for x in found],
            "hit_items": [sorted({x for x in new if x is not None} | set(old)) for new, old in zip(owners, items, strict=True)],
        })

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word ranges [start, end)) and ``hit_items`` to ``docs``.

    ``docs`` needs a ``text`` column and keeps all its columns. A null or empty text has no words.
    Null benchmark texts have no phrases; an item without an id counts for spans but is not listed.
    Repeated items and repeated documents are each treated on their own. Item ids are returned as
    strings.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), F.encode("text", "UTF-8").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // phrase_bytes) or 1
    empty = F.array().cast("array<struct<start: long, end: long>>"), F.array().cast("array<string>")
    df = docs.drop("n_words", "hit_spans", "hit_items").select("*", empty[0].alias("hit_spans"), empty[1].alias("hit_items"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        phrases = df.sparkSession.sparkContext.broadcast(Phrases([(r[0], bytes(r[1])) for r in part.collect()], window))
        df = df.withColumn("_hits", searcher(phrases)("text", "hit_spans", "hit_items")).drop("hit_spans", "hit_items").select("*", "_hits.*").drop("_hits")
        if k + 1 < passes:
            df = stored(df.drop("n_words"), "benchmark-hits")
    return df


def without_hits(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the bytes from each span's first word to its last."""
    data = text.encode()
    mask = np.frombuffer(data.translate(_TO_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).view(np.int8)))
    begin, end = edges[0::2], edges[1::2]
    kept, at = [], 0
    for a, b in spans:
        kept.append(data[at : begin[a]])
        at = int(end[b - 1])
    return b"".join([*kept, data[at:]]).decode()


def cut_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; other columns stay as they are."""

    @F.pandas_udf(T.StringType())
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_hits(t or "", [(int(s["start"]), int(s["end"])) for s in x]) for t, x in zip(text, spans, strict=True)], dtype=object)

    hits = benchmark_hits(docs.select("text", F.struct("*").alias("row")), benchmark, window)
    text = F.when(F.size("hit_spans") > 0, cut("text", "hit_spans")).otherwise(F.col("text"))
    return hits.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark phrases, and a digest of the items found."""

    @F.pandas_udf(T.StringType())
    def digest(items: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in items], dtype=object)

    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return benchmark_hits(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        digest("hit_items").alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
