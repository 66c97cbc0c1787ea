"""Select good documents by importance resampling.

Two generative models of hashed n-grams are counted: one on the target (texts labelled as good), one on the
whole raw corpus. An n-gram counts once per document. A document's importance is
the sum, over its n-grams, of the log ratio of the two models. Ratios that are weak or that chance could
explain are taken as 0, so long documents gather no evidence from rare or ordinary words. Documents are then drawn without
replacement in proportion to their importance, by Gumbel top-k.

Two kinds of n-grams are used: single words without punctuation, and four characters of the text's
shape, in which small letters, capitals, digits and white space are one symbol each. A text with many
words that repeat the one before carries one more mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.language_id import bounded_sample
from gridtide.llm.store import small_batches, stored
from gridtide.llm.words import distinct, mix, spaced_word_hashes

LABELLED_DOCS = 20_000
BUCKETS = 1 << 20
SMOOTHING = 0.02
EVIDENCE = 8.0
WEAK = 2.0
_SHAPE = bytes(65 if 65 <= b < 91 else 97 if 97 <= b < 123 or b > 127 else 48 if 48 <= b < 58 else 32 if b in b" \t\n\r\v\f" else b for b in range(256))
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256))
_REPEATS = np.array([1], np.int64)


def ngrams(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Per text, its distinct hashed n-grams as bucket numbers."""
    data = [(t or "").encode() for t in texts]
    for text, words in zip(data, spaced_word_hashes([t.translate(_PLAIN) for t in data]), strict=True):
        shape = np.frombuffer(text.translate(_SHAPE), np.uint8).astype(np.uint32)
        grams = shape[:-3] | shape[1:-2] << 8 | shape[2:-1] << 16 | shape[3:] << 24
        found = [(words & np.uint64(BUCKETS - 1)).astype(np.int64), (mix(distinct(grams).astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)]
        if len(words) > 1 and (words[1:] == words[:-1]).mean() > 0.2:
            found.append(_REPEATS)
        yield distinct(np.concatenate(found))


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How many documents hold each n-gram, by bucket, and in the last place how many there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for found in ngrams(list(batch["text"])):
                counts[found] += 1
            counts[BUCKETS] += len(batch)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({c: [batch[c].to_numpy(np.int64).tobytes()] for c in ("bucket", "n")})

    summed = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS + 1, np.int64)
    for row in summed.mapInPandas(pack, "bucket binary, n binary").collect():
        total[np.frombuffer(row["bucket"], np.int64)] = np.frombuffer(row["n"], np.int64)
    return total


def log_ratios(good: np.ndarray, bad: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's frequency in the target to that in the raw corpus; 0 if chance explains it.

    Each argument is a result of ``ngram_counts``. Chance is measured on the labelled texts, by the log likelihood
    gained when the n-gram gets its own share of good ones.
    """
    if not (good[-1] and bad[-1]):
        return np.zeros(len(good) - 1, np.float32)
    share = good[-1] / (good[-1] + bad[-1])
    own = np.clip(good / np.maximum(good + bad, 1), 1e-9, 1 - 1e-9)
    gain = good * np.log(own / share) + bad * np.log((1 - own) / (1 - share))
    ratio = np.log((good + SMOOTHING) / (raw * (good[-1] / raw[-1]) + SMOOTHING))
    return np.where((gain < EVIDENCE) | (np.abs(ratio) < WEAK), 0, ratio)[:-1].astype(np.float32)


@dataclass
class Selector:
    """Log ratio, target against raw, per bucket, and the importance that separates good texts best."""

    ratios: np.ndarray
    cut: float


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = LABELLED_DOCS) -> Selector:
    """Fit both models and find the importance below which a text is likelier bad than good.

    ``labels`` has ``doc_id`` and ``good`` (boolean); rows where either is null are left out. At most
    about ``max_docs`` labelled documents are used, chosen by a hash of their id; repeated texts count
    once. Without labels of both kinds, or if they
    don't tell good from bad, every document is selected.
    """
    small_batches(docs.sparkSession)
    labels = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", "good").dropDuplicates(["doc_id"])
    known = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(labels, "doc_id", max_docs)), "doc_id")
    known = stored(known.dropDuplicates(["text"]), "labelled")
    model = Selector(log_ratios(*(ngram_counts(texts) for texts in (known.where("good"), known.where("NOT good"), docs))), -np.inf)
    seen = weigh(known, model).select("good", "importance").toPandas().sort_values("importance")
    if seen["good"].nunique() == 2:
        lost, caught = ((seen["good"] == g).cumsum() / (seen["good"] == g).sum() for g in (True, False))
        gain = (caught - lost)[~seen["importance"].duplicated(keep="last")]  # equal texts can't be told apart
        if gain.max() > 0:
            model.cut = float(seen["importance"][gain.idxmax()])
    return model


def weigh(docs: DataFrame, model: Selector, seed: int = 17) -> DataFrame:
    """Add ``importance`` (log weight) and ``draw`` (with Gumbel noise) to ``docs``.

    A null or empty text has no evidence against it: importance 0. Repeated rows are treated alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)

    @F.pandas_udf("double")
    def importance(texts: pd.Series) -> pd.Series:
        return pd.Series([float(shared.value[found].sum()) for found in ngrams(list(texts))], dtype=float)

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return docs.withColumn("importance", importance("text")).withColumn("draw", F.col("importance") - F.log(-F.log(uniform)))


def kth_largest(df: DataFrame, value: str, k: int) -> float:
    """The k-th largest value of a double column, narrowed down by counting in ever finer ranges."""
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None or k < 1:
        return float("inf")
    above = 0
    while low < high:
        slot = F.floor((F.col(value) - low) / ((high - low) / 4096))
        inside = df.where(F.col(value).between(low, high)).groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(inside.collect(), key=lambda r: -r["low"]):
            low, high = row["low"], row["high"]
            if above + row["n"] >= k:
                break
            above += row["n"]
        else:
            return low
    return low


def threshold(draws: DataFrame, model: Selector) -> float:
    """The value of ``draw`` from which documents are selected: as many as are likelier good than bad."""
    return kth_largest(draws, "draw", draws.where(F.col("importance") > model.cut).count())


def selection_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``importance``, ``draw`` and ``selected`` for every document."""
    model = fit(docs, labels)
    draws = stored(weigh(docs, model).select("doc_id", "importance", "draw"), "importance")
    return draws.withColumn("selected", F.col("draw") >= threshold(draws, model))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The selected rows of ``docs``, with all their columns as they were.

    Every text is weighed once; the rows are stored with their weights until the threshold is known.
    """
    model = fit(docs, labels)
    weighed = stored(weigh(docs.select("doc_id", "text", F.struct("*").alias("row")), model).select("row", "importance", "draw"), "weighed")
    return weighed.where(F.col("draw") >= threshold(weighed, model)).select("row.*")


def clean_labels(labels: DataFrame) -> DataFrame:
    """Texts of good quality that aren't toxic are the target; a null in both judgements is no label."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
