"""Language-model scores: exact counts, a proper distribution, right gradients, and better than frequencies."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridtide.llm import lm_scoring
from gridtide.llm.recurrent import STATE, WORDS, RecurrentModel


def test_scores_against_plain_counts(spark):
    rng = random.Random(13)
    tongues = [[f"{c}{i}" for i in range(300)] for c in "xyz"]
    texts: dict[int | None, str | None] = {i: " ".join(rng.choices(t := rng.choice(tongues), weights=[1 / (k + 1) for k in range(len(t))], k=rng.choice([3, 40, 200]))) for i in range(400)}
    texts |= {400: None, 401: "", 402: "Unseen\tWORDS\n" * 3, None: "x1 x2"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    rows = {r["doc_id"]: r for r in lm_scoring.document_scores(docs, held_out, shard_bytes=20_000).collect()}
    assert set(rows) == set(texts)
    apart = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if not apart[i] and i is not None for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for i, r in rows.items():
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (apart[i], len(tokens[i]), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in tokens[i])
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens[i]), rel_tol=1e-9)
    asked = [r for i, r in rows.items() if apart[i]]
    assert sum(r["score"] for r in asked) > 0.97 * sum(r["base_score"] for r in asked)
    assert lm_scoring.document_scores(docs.limit(0), held_out).count() == 0


def test_one_document_among_many_teaches_the_model(spark):
    rng = random.Random(14)
    texts = {i: " ".join(rng.choices("abcdefgh", k=8)) for i in range(3000)}
    texts |= {3000: " ".join(f"rare{k % 40}" for k in range(6000)), 3001: " ".join(f"rare{k % 40}" for k in range(400))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    row = lm_scoring.document_scores(docs, F.col("doc_id") == 3001, shard_bytes=60_000).where("doc_id = 3001").first()
    assert row["score"] > 0.8 * row["base_score"]


def small_model() -> tuple[RecurrentModel, np.ndarray, np.ndarray]:
    words = [b"a", b"b", b"c", b"", b"rare"] * 30
    model = RecurrentModel(Counter(words[:-1]))
    sizes = np.array([70, 3, 1, 40, 36])
    return model, model.symbols(words), sizes


def test_state_is_carried_to_the_end_of_each_document():
    model, symbols, sizes = small_model()
    together = model.score(symbols, sizes, lanes=3)
    at = 0
    for n in sizes:
        own = symbols[at : at + n]
        before, _, _ = model.run(own[:, None], np.arange(n)[:, None] == 0, np.zeros((1, STATE), np.float32))
        assert np.allclose(together[at : at + n], model.log_probabilities(before[:, 0], own), atol=1e-4)
        at += n


def test_gradients_match_differences():
    model, symbols, _ = small_model()
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    read, begins = symbols[:12].reshape(6, 2), np.zeros((6, 2), bool)
    begins[0] = begins[3, 1] = True
    real = np.ones((6, 2), bool)
    start = np.zeros((2, STATE))

    def loss() -> float:
        before, _, _ = model.run(read, begins, start)
        return -float(model.log_probabilities(before.reshape(-1, STATE).astype(float), read.ravel()).mean())

    grads, _ = model.gradients(read, begins, real, start)
    rng = np.random.default_rng(0)
    for name, weights in model.p.items():
        at = tuple(rng.integers(0, s) for s in weights.shape) if name != "x" else (read[0, 0], 3)
        old = weights[at]
        weights[at] = old + 1e-2
        up = loss()
        weights[at] = old - 1e-2
        down = loss()
        weights[at] = old
        assert abs((up - down) / 2e-2 - grads[name][at]) < 2e-4, name


def test_scoring_many_tokens_takes_little_memory_beside_their_states():
    model = RecurrentModel(Counter(range(WORDS)))
    symbols = np.arange(100_000) % WORDS
    states = np.random.default_rng(1).uniform(-1, 1, (len(symbols), STATE)).astype(np.float32)
    tracemalloc.start()
    model.log_probabilities(states, symbols)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 3.5 * states.nbytes


def test_large_weights_do_not_overflow():
    model, symbols, sizes = small_model()
    before = model.score(symbols, sizes)
    for name in ("cb", "wb"):
        model.p[name] += 500
    assert np.allclose(model.score(symbols, sizes), before, atol=1e-3)


def test_a_packed_shard_holds_all_tokens_of_its_documents():
    texts = {"2": b"b A a", "1": b"", "3": b"a\tc b"}
    rows = pd.DataFrame({"doc_id": list(texts), "text": list(texts.values()), "held_out": [False, False, True], "learned": [True, True, False]})
    row = lm_scoring.pack((7,), rows).iloc[0]
    shard = lm_scoring.Shard(row)
    assert (row["shard"], row["doc_ids"], row["held_out"], shard.sizes.tolist()) == (7, ["1", "2", "3"], [False, False, True], [1, 4, 4])
    assert shard.tokens.tolist() == [0, 1, 2, 2, 0, 2, 3, 1, 0]
    assert sorted(np.concatenate(list(shard.parts(3).values())).tolist()) == [0, 1, 2, 3]
