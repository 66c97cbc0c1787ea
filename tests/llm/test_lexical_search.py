"""Ranked lexical search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from gridtide.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def by_loops(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counts = [(i, Counter(words(t))) for i, t in docs]
    full = [c for _, c in counts if c]
    n_docs, total = len(full), sum(sum(c.values()) for c in full)
    holders = Counter(w for c in full for w in c)
    out = []
    for item_id, texts in items.items():
        terms = {w for t in texts for w in words(t)}
        scores = []
        for doc_id, c in counts:
            length = 100 - 90 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in terms if c[w])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize(("item_bytes", "bucket", "head"), [(1 << 20, 1 << 20, 4096), (400, 100, 20)])
def test_ranking_by_loops(spark, monkeypatch, item_bytes, bucket, head):
    monkeypatch.setattr(lexical_search, "BUCKET_CELLS", bucket)
    monkeypatch.setattr(lexical_search, "HEAD_START", head)
    rng = random.Random(5)
    known = [f"{c}{i}" for i in range(150) for c in ("w", "É", "Z")]
    usual = [1 / (k + 1) for k in range(len(known))]
    docs = [(i, " ".join(rng.choices(known, usual, k=rng.choice([1, 5, 60, 400])))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)]  # many copies: ties go to the smaller id
    docs += [(2000, None), (2001, ""), (2002, " .,\n"), (2003, "w1_w1-W1\x7fw1"), (5, "w3 w3"), (None, "w140 w141")]
    items = {i: [" ".join(rng.choices(known, k=rng.choice([1, 10, 40])))] for i in range(30)}
    items |= {30: [docs[7][1]], 31: ["nobody knows"], 32: ["w1", "w2 w2"], None: ["w5"]}
    rows = [(i, t) for i, texts in items.items() for t in texts] + [(33, None), (34, "...")]
    got = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(rows, "item_id long, text string"), 7, item_bytes,
    )
    assert sorted(map(tuple, got.collect()), key=str) == by_loops(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [r["doc_id"] for r in lexical_search.rank_documents(docs, items).collect()] == [1]
