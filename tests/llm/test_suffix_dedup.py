"""Repeated-passage removal against a plain dictionary of all strings."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from gridtide.llm import suffix_dedup


def spans_by_brute_force(texts: dict[int, bytes], length: int) -> dict[int, list[tuple[int, int]]]:
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p : p + length], i)
    out = {}
    for i, text in texts.items():
        gone = [False] * len(text)
        for p in range(len(text) - length + 1):
            if first[text[p : p + length]] < i:
                gone[p : p + length] = [True] * length
        edges = [k for k, (a, b) in enumerate(zip([False, *gone], [*gone, False], strict=True)) if a != b]
        out[i] = list(zip(edges[::2], edges[1::2], strict=True))
    return out


@pytest.mark.parametrize(("shard_bytes", "crowded"), [(1 << 20, 4096), (3000, 4096), (3000, 2)])
def test_spans_match_brute_force(spark, shard_bytes, crowded):
    rng = random.Random(11)
    letters = "abé \n\0"
    passages = ["".join(rng.choices(letters, k=rng.choice([49, 50, 51, 90, 400]))) for _ in range(8)]
    texts: dict[int, str | None] = {900: None, 901: "", 902: "a" * 200, 903: "a" * 49, 904: "a" * 60}
    for i in rng.sample(range(900), 60):
        texts[i] = "".join(rng.choice([rng.choice(passages), "".join(rng.choices(letters, k=rng.randrange(90)))]) for _ in range(rng.randrange(6)))
    data = {i: (t or "").encode() for i, t in texts.items()}
    rows = suffix_dedup.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 50, shard_bytes, crowded).collect()
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in rows}
    assert got == spans_by_brute_force(data, 50)
    for r in rows:
        gone = np.zeros(len(data[r["doc_id"]]), bool)
        for s in r["spans"]:
            gone[s["start"] : s["end"]] = True
        assert bytes(r["kept"]) == bytes(np.frombuffer(data[r["doc_id"]], np.uint8)[~gone])


def test_a_line_in_many_surroundings_is_spread_over_ranges():
    rng = random.Random(15)
    line = b"the same line stands in every one of these documents"
    texts = [bytes(rng.choices(range(97, 123), k=60)) + line + bytes(rng.choices(range(97, 123), k=60)) for _ in range(400)]
    shard = suffix_dedup.Shard(pd.DataFrame({"doc_id": range(400), "text": texts}), 16, 50)
    anchors = [(n, shard.keys[own[heads]], np.diff(heads, append=len(own))) for n, own, heads in shard.anchors()]
    rows = pd.DataFrame([(0, n, k.tobytes(), (c > 1).tobytes(), c.astype(np.uint16).tobytes()) for n, k, c in anchors], columns=["shard", "range", "anchors", "twice", "contents"])
    marks = {n: suffix_dedup.compare_anchors(rows[rows["range"] == n], 100)["marks"].iloc[0] for n, _, _ in anchors}
    sizes = [len(heads) for _, _, heads in shard.repeated(marks)]
    assert len(sizes) == 16 and max(sizes) < 0.2 * sum(sizes)


def test_odd_rows(spark):
    text = "0123456789" * 8
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text), (None, None)], "doc_id long, text string")
    rows = sorted((r["doc_id"] or -1, len(r["kept"])) for r in suffix_dedup.repeated_passages(docs).collect())
    assert rows == [(-1, 0), (-1, 80), (5, 80), (5, 80), (7, 0)]
    assert suffix_dedup.repeated_passages(docs.limit(0)).count() == 0
    cut = suffix_dedup.cut_passages(docs.where("doc_id IS NULL OR doc_id != 5").unionByName(docs.where("doc_id = 5").limit(1)), 50)
    assert {r["doc_id"]: r["text"] for r in cut.where("doc_id IS NOT NULL").collect()} == {5: text, 7: ""}


def test_cutting_repeated_rows(spark):
    text, other = "0123456789" * 8, "abcdefghij" * 8
    rows = [(1, text), (2, text + "!"), (2, text + "!"), (2, other), (3, other + "?")]
    cut = suffix_dedup.cut_passages(spark.createDataFrame(rows, "doc_id long, text string"), 50)
    assert sorted(tuple(r) for r in cut.collect()) == [(1, text), (2, "!"), (2, "!"), (2, other), (3, "?")]


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 40, 50)
    data = rng.integers(0, 3, sizes.sum()).astype(np.uint8)
    starts = np.cumsum(sizes) - sizes
    ends = np.repeat(starts + sizes, sizes)
    order = suffix_dedup.suffix_order(data, ends)
    suffixes = [data[i : ends[i]].tobytes() for i in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(data)))
    shared = suffix_dedup.common_prefixes(data, starts, sizes, order, 50)[order]
    for a, b, n in zip(suffixes, suffixes[1:], shared[1:], strict=False):
        assert a[:n] == b[:n] and (a + b"\xfe")[n : n + 1] != (b + b"\xff")[n : n + 1]


def test_long_texts_in_segments_have_the_same_anchors(monkeypatch):
    rng = random.Random(12)
    texts = [bytes(rng.choices(b"abc ", k=n)) for n in (0, 49, 50, 700, 51, 3000)]

    def anchors() -> dict[tuple[int, int], int]:
        s = suffix_dedup.stretches(texts, 50)
        return {(d, a + k): h for d, a, n, h in zip(s.doc, s.start, s.count, s.anchor, strict=True) for k in range(n)}

    whole = anchors()
    assert sorted(whole) == [(d, p) for d, t in enumerate(texts) for p in range(len(t) - 49)]
    monkeypatch.setattr(suffix_dedup, "SEGMENT", 256)
    assert list(anchors()) == list(whole)


def test_ranges_are_sorted_in_small_batches(monkeypatch):
    rng = random.Random(16)
    passages = [bytes(rng.choices(b"abcdefgh", k=120)) for _ in range(40)]
    texts = [passages[i % 40] + bytes(rng.choices(b"abcdefgh", k=30)) for i in range(160)]
    found = suffix_dedup.stretches(texts, 50)
    sizes = found.count + 49
    parts = b"".join(texts[d][a : a + n] for d, a, n in zip(found.doc, found.start, sizes, strict=True))
    row = {"shard": 0, "range": 0, "keys": (found.anchor >> np.uint64(32)).astype(np.uint32).tobytes(), "contents": found.content.tobytes()}
    row |= {"sizes": sizes.tobytes(), "docs": found.doc.tobytes(), "texts": parts}
    sorted_bytes, whole = [], suffix_dedup.first_documents
    monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", 2000)
    monkeypatch.setattr(suffix_dedup, "first_documents", lambda data, *rest: sorted_bytes.append(len(data)) or whole(data, *rest))
    firsts = np.frombuffer(suffix_dedup.merge_shards(pd.DataFrame([row]), 50)["firsts"].iloc[0], np.int64)
    first: dict[bytes, int] = {}
    strings = [(d, texts[d][p : p + 50]) for d, a, n in zip(found.doc, found.start, found.count, strict=True) for p in range(a, a + n)]
    for d, string in strings:
        first.setdefault(string, d)
    assert firsts.tolist() == [first[string] for _, string in strings]
    assert len(sorted_bytes) > 5 and max(sorted_bytes) < 4000
