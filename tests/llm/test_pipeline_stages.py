"""The stages that filter or cut documents leave all other columns as they are, whatever their names."""

from __future__ import annotations

import random

from gridtide.llm import decontamination, near_dedup, quality, suffix_dedup

NAMES = ["importance", "draw", "n_words", "hit_spans", "hit_items", "_hash", "_row", "row", "whole", "kept", "shard", "rep"]


def test_clashing_columns_pass_every_stage(spark):
    rng = random.Random(11)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(6)]
    passage = " ".join(f"p{rng.randrange(5000)}" for _ in range(40))
    texts = {1: base[0], 2: base[0], 3: f"{base[1]} {passage}", 4: f"{base[2]} {passage}", 5: f"{base[3]} bench{'mark ' * 12}", 6: None, 7: ""}
    kind = "doc_id long, text string, " + ", ".join(f"{n} string" for n in NAMES)
    rows = [(i, t, *(f"{n} of {i}" for n in NAMES)) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, (7, "", *rows[-1][2:])], kind)
    benchmark = spark.createDataFrame([(1, f"bench{'mark ' * 12}")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    stages = [
        lambda df: quality.keep_good(df, labels), near_dedup.keep_first,
        lambda df: suffix_dedup.cut_passages(df, 100), lambda df: decontamination.cut_benchmark(df, benchmark),
    ]
    for stage in stages:
        docs = stage(docs)
        assert docs.columns == ["doc_id", "text", *NAMES]
        assert all(r[n] == f"{n} of {r['doc_id']}" for r in docs.collect() for n in NAMES)
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(left) == {1, 3, 4, 5, 6, 7} and docs.count() == 6
    assert passage in left[3] and passage[5:-5] not in left[4] and "mark mark" not in left[5] and left[6] is None
