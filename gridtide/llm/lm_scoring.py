"""Log-likelihood of whole documents under a recurrent model and under word frequencies.

Texts are split into words once, and all later steps read the packed shards of documents. Word counts come
from all training documents: each shard sends its distinct words, once and packed, to the range of their
hash, and gets the corpus counts back. The most frequent words of the corpus become the recurrent model's
vocabulary; rare words get their probabilities from the corpus counts. The model learns from all training documents too: in each pass every shard continues from the same weights, and
their mean, weighted by tokens, is where the next pass begins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.llm.recurrent import END, HEAD, TAIL, WORDS, RecurrentModel, tail_class
from gridtide.llm.store import bucketed, small_batches, stored
from gridtide.llm.words import UPPER_TO_LOWER, distinct, spaced_word_hashes

PASSES = 1
PIECES = 256
SHARD_BYTES = 12 << 20
PACKED = {"learned": bool, "sizes": np.int64, "tokens": np.int32, "keys": np.uint64, "tails": np.uint8}


def fit(packed: DataFrame, model: RecurrentModel, passes: int = PASSES) -> RecurrentModel:
    """The model after ``passes`` over all learned documents of the ``packed`` shards."""
    for number in range(passes):
        shared = packed.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pd.DataFrame], shared=shared, number=number) -> Iterator[pd.DataFrame]:
            tokens, total = 0, 0.0
            for batch in batches:
                for shard in map(Shard, batch.to_dict("records")):
                    read = shard.symbols(shared.value)[shard.tokens[np.repeat(shard.learned, shard.sizes)]]
                    if not len(read):
                        continue
                    own = shared.value.with_weights(shared.value.weights())
                    own.train(read, shard.sizes[shard.learned], number, passes)
                    tokens += len(read)
                    total = total + own.weights().astype(float) * len(read)
            if tokens:
                yield pd.DataFrame({"piece": range(PIECES), "tokens": tokens, "total": [part.tobytes() for part in np.array_split(total, PIECES)]})

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(part) for part in rows["total"])
            return pd.DataFrame({"piece": rows["piece"][:1], "mean": [(total / rows["tokens"].sum()).tobytes()]})

        learned = packed.select(*PACKED).mapInPandas(learn, "piece long, tokens long, total binary")
        means = sorted(learned.groupBy("piece").applyInPandas(average, "piece long, mean binary").collect())
        if means:
            model = model.with_weights(np.concatenate([np.frombuffer(row["mean"]) for row in means]))
    return model


def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard's documents, in the order of their ids: their tokens as numbers of the shard's distinct words."""
    rows = rows.sort_values(["doc_id", "text"])
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    parts = []
    index[END]
    for text in rows["text"]:
        words = bytes(text).translate(UPPER_TO_LOWER).split()
        words.append(END)
        parts.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
    words = list(index)
    keys = np.concatenate((np.zeros(1, np.uint64), *spaced_word_hashes([b" ".join(words[1:])])))
    arrays = {"learned": rows["learned"].to_numpy(bool), "sizes": np.array([len(p) for p in parts]), "tokens": np.concatenate(parts), "keys": keys, "tails": np.array([tail_class(w) for w in words], np.uint8)}
    return pd.DataFrame({"shard": key[0], "doc_ids": [rows["doc_id"].tolist()], "held_out": [rows["held_out"].tolist()], **{k: [v.astype(PACKED[k]).tobytes()] for k, v in arrays.items()}})


class Shard:
    """The arrays of a row that ``pack`` made."""

    def __init__(self, row: dict):
        self.learned, self.sizes, self.tokens, self.keys, self.tails = (np.frombuffer(row[k], kind) for k, kind in PACKED.items())

    def parts(self, ranges: int) -> dict[int, np.ndarray]:
        """Per range of hashes, the numbers of the words in it, in the order of their hashes."""
        own = (self.keys % np.uint64(ranges)).astype(np.int64)
        order = np.lexsort((self.keys, own))
        return {int(own[part[0]]): part for part in np.split(order, np.flatnonzero(np.diff(own[order])) + 1)}

    def symbols(self, model: RecurrentModel) -> np.ndarray:
        """The model's symbol for each distinct word."""
        return model.symbols(self.keys.view(np.int64).tolist(), self.tails.tolist())

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes)


def add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """For one range: corpus counts for each shard's words; once, tokens and distinct words by tail class and the most frequent words."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    counts = np.concatenate([np.frombuffer(c, np.int64) for c in rows["counts"]])
    tails = np.concatenate([np.frombuffer(c, np.uint8) for c in rows["tails"]])
    every = np.concatenate(keys)
    all_keys = distinct(every)
    place = np.searchsorted(all_keys, every)
    total = np.bincount(place, counts, len(all_keys)).astype(np.int64)
    kind = np.zeros(len(all_keys), np.uint8)
    kind[place] = tails
    sums = np.concatenate((np.bincount(kind, total, HEAD + TAIL), np.bincount(kind, total > 0, HEAD + TAIL))).astype(np.int64)
    top = np.lexsort((all_keys.view(np.int64), -total))[:WORDS]
    frequent = [{"key": k, "n": n, "tail": c} for k, n, c in zip(all_keys.view(np.int64)[top].tolist(), total[top].tolist(), kind[top].tolist(), strict=True) if n]
    once = [None] * (len(rows) - 1)
    return pd.DataFrame({
        "shard": rows["shard"], "range": rows["range"], "totals": [sums, *once], "frequent": [frequent, *once],
        "counts": [part.tobytes() for part in np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])],
    })


def document_scores(docs: DataFrame, held_out: Column, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Scores of all ``docs``; rows where ``held_out`` is true teach neither counts nor model.

    Words are separated by ASCII white space, with A-Z in lower case; each text ends with one more token.
    A null text is empty. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (recurrent model),
    both as log10 of the text's probability. Rows with a null ``doc_id`` are scored and not learned from.
    """
    small_batches(docs.sparkSession)
    data = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))
    size = data.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, size // shard_bytes)
    id_text = data.withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("learned", ~F.col("held_out") & F.col("doc_id").isNotNull())
    buckets = min(shards, 10_000)
    spread = id_text.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))).repartition(buckets, "shard")
    kind = "shard long, doc_ids array<string>, held_out array<boolean>, " + ", ".join(f"{k} binary" for k in PACKED)
    packed = bucketed(spread.groupBy("shard").applyInPandas(pack, kind), "shard", buckets, "packed")

    def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                shard = Shard(row)
                counts = np.bincount(shard.tokens[np.repeat(shard.learned, shard.sizes)], minlength=len(shard.keys)).astype(np.int64)
                parts = shard.parts(shards)
                yield pd.DataFrame({
                    "shard": row["shard"], "range": list(parts),
                    **{name: [values[p].tobytes() for p in parts.values()] for name, values in (("keys", shard.keys), ("counts", counts), ("tails", shard.tails))},
                })

    words = packed.select("shard", *PACKED).mapInPandas(list_words, "shard long, range long, keys binary, counts binary, tails binary")
    counted = stored(words.groupBy("range").applyInPandas(add_counts, "shard long, range long, totals array<long>, frequent array<struct<key: long, n: long, tail: long>>, counts binary"), "word-counts")
    sums = np.zeros(2 * (HEAD + TAIL))
    for row in counted.select(F.posexplode("totals").alias("k", "n")).groupBy("k").agg(F.sum("n")).collect():
        sums[row[0]] = row[1]
    n, v = sums[: HEAD + TAIL], sums[HEAD + TAIL :]
    train_tokens = int(n.sum())
    n_smoothed = train_tokens + int(v.sum()) + 1
    common = counted.select(F.inline("frequent")).orderBy(F.desc("n"), "key").limit(WORDS).collect()
    for row in common:
        n[row["tail"]] -= row["n"]
        v[row["tail"]] -= 1
    start = RecurrentModel(Counter({row["key"]: row["n"] for row in common}), n[HEAD:])

    model = docs.sparkSession.sparkContext.broadcast(fit(packed, start))

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        shard = Shard(row)
        known = dict(zip(answers["range"], answers["counts"], strict=True))
        counts = np.zeros(len(shard.keys), np.int64)
        for number, part in shard.parts(shards).items():
            counts[part] = np.frombuffer(known[number], np.int64)
        symbols = shard.symbols(model.value)
        classes = model.value.classes(symbols)
        within = np.where(symbols < WORDS, 0, np.log((counts + 1) / (n[classes] + v[classes] + 1)))
        logs = model.value.score(symbols[shard.tokens], shard.sizes) + within[shard.tokens]
        base = np.log10((counts + 1) / n_smoothed)
        return pd.DataFrame({
            "doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": shard.sizes, "n_known": shard.per_document((counts > 0)[shard.tokens].astype(np.int64)),
            "train_tokens": train_tokens, "base_score": shard.per_document(base[shard.tokens]), "score": shard.per_document(logs.astype(float)) / np.log(10),
        })

    kind = "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = packed.groupBy("shard").cogroup(counted.drop("totals", "frequent").groupBy("shard")).applyInPandas(score, kind)
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
