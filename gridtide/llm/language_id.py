"""Language identification: known words first, shorter and shorter character n-grams otherwise.

A word that was seen in training scores by its log frequency in each language. An unseen word
scores by the mean log frequency of its 5-letter pieces; if none of them is known, by its 4-letter
pieces, and so on down to single letters. A text's language is the one with the highest sum over all
its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 20_000
MODEL_ENTRIES = 300_000
LONGEST = 5
CACHED_WORDS = 300_000
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case; signs such as a raised 2 or a half are no words of their own."""
    return [w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def pieces(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked; a single letter stands for itself."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies per language of words (length 0) and of n-grams by length."""

    def __init__(self, rows: list[tuple[int, str, str, int]], totals: dict[str, int]):
        self.languages = sorted(totals)
        place = {x: i for i, x in enumerate(self.languages)}
        counts: dict[tuple[int, str], np.ndarray] = defaultdict(lambda: np.zeros(len(place)))
        for length, term, lang, n in rows:
            counts[length, term][place[lang]] += n
        sums = [sum((v for (k, _), v in counts.items() if k == length), np.ones(len(place))) for length in range(LONGEST + 1)]
        self.known = {key: np.log((v + 0.1) / sums[key[0]]).astype(np.float32) for key, v in counts.items()}
        share = np.array([totals[x] for x in self.languages], float)
        self.prior = np.log(share / share.sum()) if len(share) else share
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.empty((1024, len(self.languages)), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("places", "scores")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.forget()

    def word_score(self, word: str) -> np.ndarray:
        if (found := self.known.get((0, word))) is not None:
            return found
        for n in range(LONGEST, 0, -1):
            if found := [s for p in pieces(word, n) if (s := self.known.get((n, p))) is not None]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), np.float32)

    def place(self, word: str) -> int:
        at = self.places[word] = len(self.places)
        if at == len(self.scores):
            self.scores = np.concatenate((self.scores, np.empty_like(self.scores)))
        self.scores[at] = self.word_score(word)
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text or "")
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if len(self.places) > CACHED_WORDS:
            self.forget()
        at = list(map(self.places.get, words))
        if None in at:
            at = [self.places[w] if w in self.places else self.place(w) for w in words]
        total = self.scores[at].sum(axis=0, dtype=float) + self.prior
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def bounded_sample(docs: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them chosen by a hash of their key if there are more."""
    n = docs.select(key).count()
    if n <= most:
        return docs
    return docs.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(most / n * (1 << 30)))


def train(docs: DataFrame, max_docs: int = TRAINING_DOCS, max_entries: int = MODEL_ENTRIES) -> LanguageModel:
    """Fit a model to rows with ``text`` and ``lang``; rows where either is null are left out.

    ``max_docs`` bounds the training sample (whole texts, chosen by a hash of ``doc_id``).
    ``max_entries`` bounds the words and n-grams kept, most frequent first, and with it the size of
    the model that is sent to every task.
    """
    sample = bounded_sample(docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"), "doc_id", max_docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words: Counter[str] = Counter()
                for text in texts:
                    words.update(words_of(text))
                terms: Counter[tuple[int, str]] = Counter({(0, w): n for w, n in words.items()})
                for word, n in words.items():
                    for length in range(1, LONGEST + 1):
                        for piece in pieces(word, length):
                            terms[length, piece] += n
                yield pd.DataFrame({"length": [k[0] for k in terms], "term": [k[1] for k in terms], "lang": lang, "n": list(terms.values())})

    counted = sample.mapInPandas(count, "length int, term string, lang string, n long").groupBy("length", "term", "lang").agg(F.sum("n").alias("n"))
    kept = counted.where("n > 1").orderBy(F.desc("n"), "length", "term", "lang").limit(max_entries)
    totals = {r[0]: r[1] for r in sample.groupBy("lang").count().collect()}
    return LanguageModel([tuple(r) for r in kept.collect()], totals)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of the probability over all languages).

    A null text, or one without a letter, gives ``und`` and 0. Whole texts are read. Existing
    columns of these names are replaced, and ``text`` is dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict("text")).drop("text", "lang_pred", "score")
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")


def held_out_report(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict every document's language from a model that never saw the held-out ones."""
    held_out = F.coalesce(held_out, F.lit(False))
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
