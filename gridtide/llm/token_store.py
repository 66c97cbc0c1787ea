"""Token files in which any token can be read on its own: directly addressable codes.

An id is split into chunks of bits, lowest first, one level of the file per chunk. A bitmap per level tells
which ids go on in the next level; leading chunks that are zero are left out, so frequent (small) ids
take less room. A directory holds the number of set bits before every block of a bitmap. With it, the
place of an id in the next level is found by counting at most one block, and no other id is decoded.
The chunk widths of a file are those that make it smallest.

A table is written as files of a bounded number of tokens in the order of ``doc_id``. The folder names carry
the number of tokens, so the position of a file in the whole table is known without opening any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.llm.pieces import KEPT_PIECES, PieceNumbers, bundles, can_be_joined, cut, gather
from gridtide.llm.store import small_batches
from gridtide.llm.tokens import tokenizer
from gridtide.llm.words import slices

FILE_TOKENS = 1 << 23
STEP = 4
BLOCK = 512
_MAGIC = 0x31434144


class TextEncoder:
    """Ids of whole batches of text; each distinct piece is encoded once."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.sizes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64)
        self.numbers = PieceNumbers()
        self.forget()

    def forget(self) -> None:
        self.numbers.forget()
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece after a space, strung together, and their number per piece."""
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for bundle in bundles(pieces):
            joined = f" {' '.join(bundle)}"
            found = np.array(self.encoding.encode_ordinary(joined), np.int32)
            ends = np.cumsum([len(p.encode()) + 1 for p in bundle])
            ids.append(found)
            sizes.append(np.diff(np.searchsorted(np.cumsum(self.sizes[found]), ends) + 1, prepend=0))
        return np.concatenate(ids), np.concatenate(sizes)

    def learn(self) -> None:
        new = self.numbers.new()
        if all(map(can_be_joined, new)):
            ids, sizes = self.encode_pieces(new)
        else:
            each = [self.encoding.encode_ordinary(f" {p}") for p in new]
            ids, sizes = np.array([i for x in each for i in x], np.int32), np.array([len(x) for x in each], np.int64)
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.numbers.known > KEPT_PIECES:
            self.forget()
        first, numbers = [], []
        for text in texts:
            head, *rest = cut(text)
            first.append(np.array(self.encoding.encode_ordinary(head), np.int32))
            numbers.append(self.numbers.number(rest))
        self.learn()
        ids, sizes = gather(self.ids, self.starts, np.concatenate([*numbers, np.empty(0, np.int64)]))
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([len(n) for n in numbers])]
        return [np.concatenate((a, b)) for a, b in zip(first, np.split(ids, ends[:-1]), strict=True)]


def packed(values: np.ndarray, width: int) -> np.ndarray:
    """Values of ``width`` bits, a multiple of four, as bytes: two values fill a whole number of them."""
    pairs = np.zeros((len(values) + 1) // 2 * 2, np.uint64)
    pairs[: len(values)] = values
    return (pairs[0::2] | pairs[1::2] << np.uint64(width)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : width // 4]


def unpacked(pairs: np.ndarray, width: int, places: np.ndarray | None = None) -> np.ndarray:
    """The values at ``places``, or all of them (and one more if their number is odd)."""
    rows = pairs if places is None else pairs[places >> 1]
    both = np.zeros((len(rows), 8), np.uint8)
    both[:, : rows.shape[1]] = rows
    both = both.view("<u8").ravel()
    mask = np.uint64((1 << width) - 1)
    if places is None:
        return np.stack((both & mask, both >> np.uint64(width)), axis=1).ravel()
    return both >> ((places & 1) * width).astype(np.uint64) & mask


def best_widths(ids: np.ndarray) -> list[int]:
    """Chunk widths that take the least room, from the number of ids that have bits above each place."""
    top = -(-max(1, int(ids.max(initial=0)).bit_length()) // STEP) * STEP
    over = {b: int(np.count_nonzero(ids >> b)) if b else len(ids) for b in range(0, top, STEP)}
    least: dict[int, tuple[int, list[int]]] = {top: (0, [])}
    for low in range(top - STEP, -1, -STEP):
        least[low] = min((over[low] * (high - low + (high < top)) + least[high][0], [high - low, *least[high][1]]) for high in range(low + STEP, top + 1, STEP))
    return least[0][1]


def encode_file(doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    """One file: its documents' ids and sizes, then the levels. Documents without an id come first."""
    ids = np.concatenate(tokens)
    widths = best_widths(ids)
    nameless = sum(d is None for d in doc_ids)
    parts = [
        np.array([_MAGIC, len(doc_ids), nameless, len(ids), len(widths), *widths], "<i8"),
        np.array([d or 0 for d in doc_ids], "<i8"), np.array([len(t) for t in tokens], "<i8"),
    ]
    for k, width in enumerate(widths):
        parts.append(packed(ids & ((1 << width) - 1), width))
        if k + 1 < len(widths):
            ids = ids >> width
            more = np.zeros(-(-len(ids) // BLOCK) * BLOCK, bool)
            more[: len(ids)] = ids > 0
            ids = ids[ids > 0]
            parts += [np.packbits(more, bitorder="little"), np.concatenate(([0], np.cumsum(more.reshape(-1, BLOCK).sum(axis=1)))).astype("<i8")]
    return b"".join(p.tobytes() for p in parts)


class TokenFile:
    """A file's tokens; ``data`` is any buffer, such as bytes or a memory map."""

    def __init__(self, data: bytes | memoryview):
        self.data, self.at = data, 0
        magic, docs, self.nameless, self.n_tokens, levels = self.take(5, "<i8").tolist()
        if magic != _MAGIC:
            raise ValueError("not a token file")
        self.widths = self.take(levels, "<i8").tolist()
        self.doc_ids = self.take(docs, "<i8")
        self.starts = np.concatenate(([0], np.cumsum(self.take(docs, "<i8"))))
        self.levels = []
        n = self.n_tokens
        for k, width in enumerate(self.widths):
            chunks = self.take((n + 1) // 2 * (width // 4), "u1").reshape(-1, width // 4)
            if k + 1 < levels:
                blocks = -(-n // BLOCK)
                more, before = self.take(blocks * BLOCK // 8, "u1"), self.take(blocks + 1, "<i8")
                self.levels.append((width, n, chunks, more, before))
                n = int(before[-1])
            else:
                self.levels.append((width, n, chunks, None, None))

    def take(self, n: int, kind: str) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found

    def at_places(self, places: np.ndarray) -> np.ndarray:
        """The tokens at any places, each by a few steps whatever the file's size."""
        out = np.zeros(len(places), np.int64)
        open_, shift = np.arange(len(places)), 0
        for width, _, chunks, more, before in self.levels:
            out[open_] |= unpacked(chunks, width, places).astype(np.int64) << shift
            if more is None:
                break
            on = (more[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
            open_, places, shift = open_[on], places[on], shift + width
            block = places // BLOCK
            bits = more.reshape(-1, BLOCK // 8)[block]
            byte = np.arange(BLOCK // 8)
            inside = ((places % BLOCK) >> 3)[:, None]
            partial = (np.uint8(1) << (places & 7).astype(np.uint8)) - np.uint8(1)
            mask = np.where(byte < inside, np.uint8(255), np.where(byte == inside, partial[:, None], np.uint8(0)))
            places = before[block] + np.bitwise_count(bits & mask).sum(axis=1, dtype=np.int64)
        return out

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        levels = [unpacked(chunks, width)[:n] for width, n, chunks, _, _ in self.levels]
        out = levels[-1]
        for (width, n, _, more, _), low in zip(self.levels[-2::-1], levels[-2::-1], strict=True):
            low[np.unpackbits(more, count=n, bitorder="little").view(bool)] |= out << np.uint64(width)
            out = low
        return out.astype("<u4")


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, end_id: int, file_tokens: int = FILE_TOKENS) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to the new folder ``path``, in order of ``doc_id``.

    Each document is its text's ids, without special tokens, and ``end_id``; a null text is empty. Rows with a
    null ``doc_id`` come first. Rows that repeat a ``doc_id`` are all written, ordered by a hash of their text.
    A file holds at least one document and ends with the one that brings it to ``file_tokens``.
    """
    small_batches(docs.sparkSession)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer(tokenizer_json).encoding)
        part, number = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        tokens: list[np.ndarray] = []
        size = 0

        def file() -> pd.DataFrame:
            return pd.DataFrame({"value": [encode_file(names, tokens)], "part": part, "number": number, "tokens": size})

        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            own = [None if d is None else int(d) for d in batch["doc_id"]]
            for i, j in slices(texts):
                for name, ids in zip(own[i:j], encoder.encode(texts[i:j]), strict=True):
                    names.append(name)
                    tokens.append(np.append(ids, np.int32(end_id)))
                    size += len(ids) + 1
                    if size >= file_tokens:
                        yield file()
                        names, tokens, size, number = [], [], 0, number + 1
        if names:
            yield file()

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    # as text, an id arrives exactly even where others are null
    files = ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, "value binary, part int, number int, tokens long")
    writer = files.select(F.col("value").cast("string"), "part", "number", "tokens").write
    writer.partitionBy("part", "number", "tokens").option("maxRecordsPerFile", 1).text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A folder without documents gives no rows.
    """
    return _decode(spark, path, "ids binary", lambda ids: ids.tobytes())


def document_report(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_documents``, with a checksum in place of the ids."""
    return _decode(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids))


def _decode(spark: SparkSession, path: str, column: str, made) -> DataFrame:
    small_batches(spark)
    kind = f"doc_id long, start long, n_tokens long, {column}"
    files = spark.read.format("binaryFile").load(path)
    if "part" not in files.columns:  # no file was written
        return spark.createDataFrame([], kind)
    # one number per file of millions of tokens, taken from the folder names
    sizes = files.select("part", "number", "tokens").toPandas().sort_values(["part", "number"])
    before = dict(zip(zip(sizes["part"], sizes["number"], strict=True), (sizes["tokens"].cumsum() - sizes["tokens"]).tolist(), strict=True))
    shared = spark.sparkContext.broadcast(before)
    name = column.split()[0]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, part, number in zip(batch["content"], batch["part"], batch["number"], strict=True):
                file = TokenFile(content)
                ids, base = file.tokens(), shared.value[part, number]
                cuts = file.starts.tolist()
                for at in range(0, len(file.doc_ids), 4096):
                    own = slice(at, at + 4096)
                    doc_ids = pd.array(file.doc_ids[own], "Int64")
                    doc_ids[: max(0, file.nameless - at)] = pd.NA
                    yield pd.DataFrame({
                        "doc_id": doc_ids, "start": file.starts[:-1][own] + base, "n_tokens": np.diff(file.starts)[own],
                        name: [made(ids[a:b]) for a, b in zip(cuts[:-1][own], cuts[1:][own], strict=True)],
                    })

    return files.select("content", "part", "number").mapInPandas(read, kind)
