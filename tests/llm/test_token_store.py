"""Token files: exact ids, any token on its own, and whole tables back in order."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridtide.llm import token_store
from gridtide.llm.tokens import tokenizer

# Made-up scraps with odd spaces, control strings and rare characters.
SCRAPS = ["a", "b", " ", "  ", "\n", " \n", "\t", "don't", "é", "漢字", "<|endoftext|>", "1234", "\x1c", " ", "　", "▁", "!?", "Word", "🙂", "'s"]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(texts: list[str]) -> list[list[int]]:
    plain = Tokenizer.from_file(vocabulary())
    plain.encode_special_tokens = True
    return [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_pieces_give_the_tokenizers_ids():
    rng = random.Random(1)
    texts = ["".join(rng.choices(SCRAPS, k=rng.randrange(25))) for _ in range(4000)] + ["plain words only here"] * 2
    encoder = token_store.TextEncoder(tokenizer(vocabulary()).encoding)
    got = [x.tolist() for i in range(0, len(texts), 300) for x in encoder.encode(texts[i : i + 300])]
    assert got == plain_ids(texts)


@pytest.mark.parametrize("n", [1, 2, 511, 512, 513, 9000])
@pytest.mark.parametrize("most", [1, 300, 50_000, 2**32])
def test_any_token_can_be_read_alone(n, most):
    rng = np.random.default_rng(n)
    ids = np.floor(most ** rng.random(n)).astype(np.int64) - 1
    file = token_store.TokenFile(token_store.encode_file([None, 3], [ids[: n // 3], ids[n // 3 :]]))
    assert (file.tokens() == ids).all() and file.nameless == 1
    places = rng.integers(0, n, 300)
    assert (file.at_places(places) == ids[places]).all()


def test_widths_are_the_best_ones():
    rng = np.random.default_rng(2)
    ids = np.floor(60_000 ** rng.random(3000)).astype(np.int64) - 1

    def bits(widths: list[int]) -> int:
        total, left = 0, ids
        for k, width in enumerate(widths):
            total += len(left) * (width + (k + 1 < len(widths)))
            left = left[left >> width > 0] >> width
        return total

    every = [[4 * (b - a) for a, b in zip([0, *cuts], [*cuts, 4], strict=True)] for cuts in ([], [1], [2], [3], [1, 2], [1, 3], [2, 3], [1, 2, 3])]
    assert bits(token_store.best_widths(ids)) == min(map(bits, every))


@pytest.mark.parametrize("file_tokens", [40, 1 << 20])
def test_tables_come_back_in_order(spark, tmp_path, file_tokens):
    rng = random.Random(3)
    rows = [(i * 7 - 300, "".join(rng.choices(SCRAPS, k=rng.randrange(40))), "x") for i in range(200)]
    rows += [(5000, None, "x"), (5001, "", None), (5002, "same", "x"), (5002, "same", "y"), ((1 << 60) + 1, "word " * 3000, "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, (None, "no id", "x")], "doc_id long, text string, ids string")
    token_store.write_tokens(docs, vocabulary(), str(tmp_path / "out"), 2, file_tokens)
    rows.sort(key=lambda r: r[0])
    ordered = [(None, "no id"), *((i, t) for i, t, _ in rows)]
    want, at = [], 0
    for (doc_id, _), ids in zip(ordered, plain_ids([t or "" for _, t in ordered]), strict=True):
        data = np.array([*ids, 2], "<u4").tobytes()
        want.append((doc_id, at, len(ids) + 1, data))
        at += len(ids) + 1
    assert sorted(map(tuple, token_store.read_documents(spark, str(tmp_path / "out")).collect()), key=lambda r: r[1]) == want
    report = token_store.document_report(spark, str(tmp_path / "out")).collect()
    assert sorted((r["start"], r["ids_crc32"]) for r in report) == [(s, zlib.crc32(d)) for _, s, _, d in want]


def test_no_documents(spark, tmp_path):
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary(), str(tmp_path / "out"), 2)
    assert token_store.read_documents(spark, str(tmp_path / "out")).count() == 0
