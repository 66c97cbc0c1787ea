"""Token alignment against plain loops over both tokenizers' own output."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridtide.llm import token_alignment
from gridtide.llm.tokens import byte_characters

# Made-up scraps with odd spaces, control strings and characters that one tokenizer can't give back.
SCRAPS = ["a", "b ", " ", "  ", "\n", " \n", "\t", "don't ", "é", "漢字", "<|endoftext|>", "<s>", "<0x41>", "1234 ", "\x1c", " ", "!? ", "Word ", "🙂", "'s", "internationalisation "]


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def by_loops(texts: dict) -> tuple[dict, dict]:
    """What ``align_tokens`` returns, link by link."""
    a_json, b_model = files()
    a, b = Tokenizer.from_file(a_json), sentencepiece.SentencePieceProcessor(model_file=b_model)
    a.encode_special_tokens = True
    to_byte = byte_characters()
    docs, counts = {}, Counter()
    for key, text in texts.items():
        docs[key] = [], [], [], []
        if not text:
            continue
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            continue
        i = j = i_end = j_end = i_first = j_first = 0
        groups, links = [], []
        while i < len(a_ids):
            links.append((a_ids[i], b_ids[j]))
            x, y = i_end + len(a_bytes[i]), j_end + len(b_bytes[j])
            if x <= y:
                i, i_end = i + 1, x
            if y <= x:
                j, j_end = j + 1, y
            if x == y:
                groups.append(",".join(map(str, a_ids[i_first:i])) + "|" + ",".join(map(str, b_ids[j_first:j])))
                i_first, j_first = i, j
        counts.update(links)
        docs[key] = a_ids, b_ids, groups, links
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return {
        key: (len(x), len(y), len(g), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(";".join(g).encode()).hexdigest() if x else "")
        for key, (x, y, g, links) in docs.items()
    }, {(x, y): (n, n == best[y]) for (x, y), n in counts.items()}


@pytest.mark.parametrize(("shard_bytes", "team_runs"), [(1 << 20, 64), (1500, 2)])
def test_alignment_by_loops(spark, shard_bytes, team_runs):
    rng = random.Random(4)
    texts = {i: "".join(rng.choices(SCRAPS, k=rng.randrange(40))) for i in range(400)}
    texts |= {400: None, 401: "", 402: " ", 403: "   ", 404: "text with ▁ inside", 405: "the same words " * 900, 406: "the same words " * 900, None: "no id at all"}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, shard int").repartition(3)
    aligned, pairs = token_alignment.align_tokens(docs, *files(), shard_bytes=shard_bytes, team_runs=team_runs)
    want, want_pairs = by_loops(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in aligned.collect()} == want
    assert {(r["a_id"], r["b_id"]): (r["links"], r["is_best"]) for r in pairs.collect()} == want_pairs


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert [x.count() for x in token_alignment.align_tokens(empty, *files())] == [0, 0]
    nothing = spark.createDataFrame([(1, None), (1, ""), (None, None)], "doc_id long, text string")
    aligned, pairs = token_alignment.align_tokens(nothing, *files())
    assert sorted(map(tuple, aligned.collect()), key=str) == [(1, 0, 0, 0, 0, 0, 0, "")] * 2 + [(None, 0, 0, 0, 0, 0, 0, "")] and pairs.count() == 0
