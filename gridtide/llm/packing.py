"""Pack tokenised documents into training sequences so that neighbours in a sequence are alike.

Each document gets a vector of hashed words, projected to a few dimensions. Its position on a Hilbert
curve through that space is the sort key: documents close on the curve are close in content. Spark
range-partitions by this key, and every task cuts the stream of its documents into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.tokens import tokenizer
from gridtide.llm.words import spaced_word_hashes

SEQUENCE_TOKENS = 1024
END_ID = 0
DIMENSIONS = 4
BITS = 12


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below ``2**bits``.

    From the highest bit down, each cell's orientation is undone on the lower bits (reflect, or swap
    with the first axis); a Gray decode then gives the digits of the key.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for i in range(n):
            on = (x[i] & bit) != 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        flip ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def content_points(texts: list[str | None]) -> np.ndarray:
    """Each document's hashed word vector, projected to ``DIMENSIONS`` integer coordinates.

    A word adds a pseudo-random value, taken from its hash, in every dimension.
    """
    points = np.zeros((len(texts), DIMENSIONS))
    for point, words in zip(points, spaced_word_hashes([(t or "").encode() for t in texts]), strict=True):
        if len(words):
            values = words.view(np.uint8).reshape(-1, 8)[:, :DIMENSIONS]
            point[:] = (values.mean(axis=0) - 127.5) / 74 * np.sqrt(len(words)) / 8
    return ((np.tanh(points) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def pack(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of at most ``length`` ids, made of document pieces along the Hilbert curve.

    Returns ``sequence_id``, ``ids`` (little-endian unsigned 32-bit) and ``pieces``: for each piece its
    ``doc_id``, ``start`` in the document, ``length``, ``offset`` in the sequence and the document's
    ``doc_tokens``. A document is its text's ids followed by id 0; a null or empty text is that id
    alone. Every id lies in exactly one piece. All sequences of a partition are full but those made from
    its last, incomplete one, which is cut into powers of two so that nothing needs padding. Repeated
    rows are packed each time; a null ``doc_id`` stays null.
    """

    @F.pandas_udf("long")
    def curve(texts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_keys(content_points(list(texts)), BITS))

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(tokenizer_json).encode
        made = TaskContext.get().partitionId() << 36
        waiting: list[np.ndarray] = []
        pieces: list[dict] = []
        filled = 0
        done: list[tuple] = []

        def close() -> None:
            nonlocal made, waiting, pieces, filled
            done.append((made, np.concatenate(waiting).astype("<u4").tobytes(), pieces))
            made, waiting, pieces, filled = made + 1, [], [], 0

        def frame() -> pd.DataFrame:
            out = pd.DataFrame(done, columns=["sequence_id", "ids", "pieces"])
            done.clear()
            return out

        def add(doc_id: int | None, start: int, ids: np.ndarray, total: int, room: int) -> int:
            nonlocal filled
            part = ids[:room]
            waiting.append(part)
            pieces.append({"doc_id": doc_id, "start": start, "length": len(part), "offset": filled, "doc_tokens": total})
            filled += len(part)
            return len(part)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"], strict=True):
                ids = np.append(encode(text or ""), np.int32(END_ID))
                at = 0
                while at < len(ids):
                    at += add(doc_id, at, ids[at:], len(ids), length - filled)
                    if filled == length:
                        close()
                if len(done) > 2000:
                    yield frame()
        left, old = filled, list(zip(pieces, waiting, strict=True))
        waiting, pieces, filled = [], [], 0
        size = 1 << left.bit_length()
        for piece, ids in old:
            at = 0
            while at < len(ids):
                while not left & size:
                    size >>= 1
                at += add(piece["doc_id"], piece["start"] + at, ids[at:], piece["doc_tokens"], size - filled)
                if filled == size:
                    close()
                    size >>= 1
        yield frame()

    keyed = docs.select("doc_id", "text", curve("text").alias("_key"))
    salt = F.xxhash64("doc_id", F.length("text"))
    ordered = keyed.repartitionByRange("_key", salt).sortWithinPartitions("_key", "doc_id").select("doc_id", "text")
    piece = "struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>"
    return ordered.mapInPandas(sequences, f"sequence_id long, ids binary, pieces array<{piece}>")


def piece_report(sequences: DataFrame) -> DataFrame:
    """One row per piece with a checksum of its ids."""
    piece = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    ids = F.substring("ids", (F.col("p.offset") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int"))
    return piece.select("p.doc_id", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset")
