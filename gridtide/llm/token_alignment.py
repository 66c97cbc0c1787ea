"""Align the tokens of two tokenizers over a corpus and count which tokens stand for the same text.

Two tokens of one text are linked if their bytes overlap. How often a pair of ids is linked in the whole corpus
is counted outside memory:

1. Each shard of documents turns its links into records of pair, document and times, sorted with the second
   tokenizer's id first. They are cut by that id into a fixed number of partitions and kept as compressed runs.
2. Per partition, the runs of a team of shards are merged: a heap names the run whose block ends first, and all
   pairs up to there are complete and can be summed. Merged runs are merged again until one is left. As all
   pairs of a second id stand together in it, its most frequent partner is known at once.
3. The counts go back to the runs, which add up what their documents are due.

A pair that occurs in most documents costs each shard one record in step 2, so no task gathers its documents.
The merged tables are bounded by the two vocabularies, not by the corpus.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.pieces import KEPT_PIECES, PieceNumbers, bundles, can_be_joined, cut, gather
from gridtide.llm.store import small_batches, stored
from gridtide.llm.tokens import tokenizer
from gridtide.llm.words import slices

PARTITIONS = 64
TEAM_RUNS = 64
BLOCK_PAIRS = 1 << 14
SHARD_BYTES = 8 << 20
_DOC_BITS = 20


class Aligner:
    """Links between the tokens of a byte-level BPE tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, a_json: str, b_model: str):
        self.a = tokenizer(a_json).encoding
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_model)
        n = len(self.b)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.b.id_to_piece, range(n)))]
        self.a_sizes = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)], np.int64)
        self.b_sizes = np.array([len(x) for x in self.b_bytes], np.int64)
        self.names = [str(i).encode() for i in range(max(n, self.a.n_vocab))]
        self.partition_ids = -(-n // PARTITIONS)
        self.codes = (np.arange(n) % PARTITIONS * self.partition_ids + np.arange(n) // PARTITIONS) * self.a.n_vocab
        self.numbers = PieceNumbers()
        self.forget()

    def forget(self) -> None:
        self.numbers.forget()
        self.sizes = np.empty((0, 4), np.int64)  # tokens of A, tokens of B, groups, and 1 if B can't give the text back
        self.links, self.starts = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.groups: list[bytes] = []

    def encode_b(self, pieces: list[str]) -> np.ndarray:
        """B's ids of pieces that each follow a space."""
        if can_be_joined(pieces[0]):
            return np.array(self.b.encode(" ".join(pieces)), np.int64)
        before = self.b.encode("a")  # white space at the very start is treated in a way of its own
        return np.array(self.b.encode(f"a {pieces[0]}")[len(before) :], np.int64)

    def describe(self, pieces: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """Sizes, links, number of links and groups of neighbouring pieces."""
        text = f" {' '.join(pieces)}"
        a, b = np.array(self.a.encode_ordinary(text), np.int64), self.encode_b(pieces)
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != text.encode():
            if len(pieces) > 1:
                return [x for p in pieces for x in self.describe([p])]
            return [(np.array([[0, 0, 0, 1]]), np.empty(0, np.int64), np.zeros(1, np.int64), [b""])]
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.concatenate((a_ends, b_ends))
        ends.sort()
        ends = ends[np.append(ends[1:] != ends[:-1], True)]
        i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)  # the tokens that overlap just before each end
        both = np.flatnonzero((a_ends[i] == ends) & (b_ends[j] == ends))
        names_a, names_b = ([*map(self.names.__getitem__, x.tolist())] for x in (a, b))
        i_cuts, j_cuts = ([0, *(x[both] + 1).tolist()] for x in (i, j))
        groups = [b",".join(names_a[p:q]) + b"|" + b",".join(names_b[r:s]) for p, q, r, s in zip(i_cuts, i_cuts[1:], j_cuts, j_cuts[1:])]
        piece_ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        counts = [np.diff(np.searchsorted(x, piece_ends) + 1, prepend=0) for x in (a_ends, b_ends, ends[both], ends)]
        cuts = [0, *np.cumsum(counts[2]).tolist()]
        sizes = np.stack((*counts[:3], np.zeros_like(counts[0])), axis=1)
        return [(sizes, self.codes[b[j]] + a[i], counts[3], [b";".join(groups[p:q]) for p, q in zip(cuts, cuts[1:])])]

    def learn(self) -> None:
        new = self.numbers.new()
        if not new:
            return
        parts = bundles(new) if all(map(can_be_joined, new)) else ([p] for p in new)
        sizes, links, counts, groups = zip(*(x for part in parts for x in self.describe(part)), strict=True)
        self.sizes = np.concatenate((self.sizes, *sizes))
        self.links = np.concatenate((self.links, *links))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(np.concatenate(counts))))
        for part in groups:
            self.groups += part

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its tokens of A and B, groups and links, and a digest of the groups; all links and their texts."""
        if self.numbers.known > KEPT_PIECES:
            self.forget()
        numbers = []
        for text in texts:
            first, *rest = cut(f" {text}") if text else ("",)
            numbers.append(self.numbers.number([first[1:], *rest] if first else rest))
        self.learn()
        numbers = [n[:0] if self.sizes[n, 3].any() else n for n in numbers]
        every = np.concatenate([*numbers, np.empty(0, np.int64)])
        links, counts = gather(self.links, self.starts, every)
        sums = np.cumsum(np.column_stack((self.sizes[every, :3], counts)), axis=0)
        ends = np.cumsum([len(n) for n in numbers])
        totals = np.diff(np.concatenate((np.zeros((1, 4), np.int64), sums))[ends], axis=0, prepend=np.zeros((1, 4), np.int64))
        digests = [hashlib.sha256(b";".join(map(self.groups.__getitem__, n.tolist()))).hexdigest() if len(n) else "" for n in numbers]
        return totals, digests, links, np.repeat(np.arange(len(texts)), totals[:, 3])


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner_of(a_json: str, b_model: str) -> Aligner:
    """One aligner per worker process and pair of files, kept with the pieces it has seen."""
    if (a_json, b_model) not in _aligners:
        _aligners[a_json, b_model] = Aligner(a_json, b_model)
    return _aligners[a_json, b_model]


def squeezed(*columns: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate(columns).astype("<i8").tobytes())


def loosened(data: bytes, columns: int = 2) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i8").reshape(columns, -1)


def run_of(pairs: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Sorted pairs and their counts as compressed blocks."""
    return [squeezed(np.diff(pairs[k : k + BLOCK_PAIRS], prepend=0), counts[k : k + BLOCK_PAIRS]) for k in range(0, len(pairs), BLOCK_PAIRS)]


def blocks_of(run: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in run:
        steps, counts = loosened(block)
        yield np.cumsum(steps), counts


def merged(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct pairs of all runs in order, each with the sum of its counts; one block per run is open at a time."""
    rest = [blocks_of(run) for run in runs]
    open_: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    ends: list[tuple[int, int]] = []

    def advance(k: int) -> None:
        open_.pop(k, None)
        if block := next(rest[k], None):
            open_[k] = block
            heapq.heappush(ends, (int(block[0][-1]), k))

    for k in range(len(runs)):
        advance(k)
    while ends:
        end = ends[0][0]
        taken = []
        for k, (pairs, counts) in open_.items():
            n = int(np.searchsorted(pairs, end, side="right"))
            taken.append((pairs[:n], counts[:n]))
            open_[k] = pairs[n:], counts[n:]
        while ends and ends[0][0] == end:
            advance(heapq.heappop(ends)[1])
        pairs, counts = (np.concatenate(x) for x in zip(*taken, strict=True))
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        yield pairs[first], np.add.reduceat(counts[order], first)


def align_tokens(docs: DataFrame, a_json: str, b_model: str, shard_bytes: int = SHARD_BYTES, team_runs: int = TEAM_RUNS) -> tuple[DataFrame, DataFrame]:
    """Per row of ``docs`` how its tokens align, and the corpus-wide count of every linked pair of ids.

    Both tokenizers see a space and the text, and take special tokens in a text for plain text. A text that is
    null or empty, or that B's tokens don't give back byte for byte, has no tokens. The first result has
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` (runs of tokens between places where both tokenizers end one),
    ``n_links``, ``n_best`` (links whose count is the highest of their B id, ties included), ``count_sum`` (over
    links) and ``groups_sha256``. The second has ``a_id``, ``b_id``, ``links`` and ``is_best``. Rows that repeat a
    ``doc_id``, or have none, each count and are returned on their own.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def list_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(a_json, b_model)
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for i, j in slices([t or "" for t in texts], shard_bytes):
                totals, digests, links, doc = aligner.align(texts[i:j])
                records = links << _DOC_BITS | doc
                records.sort()
                first = np.flatnonzero(np.append(True, records[1:] != records[:-1])) if len(records) else np.empty(0, np.int64)
                times = np.diff(first, append=len(records))
                pairs, doc = records[first] >> _DOC_BITS, records[first] & ((1 << _DOC_BITS) - 1)
                bounds = np.searchsorted(pairs, np.arange(PARTITIONS + 1) * aligner.partition_ids * aligner.a.n_vocab)
                out = [(shard, -1, None, None, ids[i:j], totals.astype("<i8").tobytes(), digests)]
                for part, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    if a < b:
                        heads = np.flatnonzero(np.append(True, pairs[a + 1 : b] != pairs[a : b - 1]))
                        out.append((shard, part, run_of(pairs[a:b][heads], np.add.reduceat(times[a:b], heads)), squeezed(np.diff(pairs[a:b], prepend=0), doc[a:b], times[a:b]), None, None, None))
                yield pd.DataFrame(out, columns=["shard", "part", "run", "records", "doc_ids", "totals", "digests"])
                shard += 1

    kind = "shard long, part int, run array<binary>, records binary, doc_ids array<string>, totals binary, digests array<string>"
    links = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(list_links, kind)
    links = stored(links, "links")
    shards, runs = links.where("part < 0"), links.where("part >= 0")
    teams = -(-shards.count() // team_runs) or 1
    team = F.pmod(F.xxhash64("shard"), F.lit(teams))

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = [block for pairs, counts in merged([list(r) for r in rows["run"]]) for block in run_of(pairs, counts)]
        return pd.DataFrame({"part": key[0], "team": key[1], "run": [out]})

    counted = runs.select("part", team.alias("team"), "run")
    left = teams
    while True:
        counted = counted.groupBy("part", "team").applyInPandas(merge, "part int, team long, run array<binary>")
        if left == 1:
            break
        left = -(-left // team_runs)
        counted = counted.withColumn("team", F.pmod("team", F.lit(left)))
    counted = stored(counted.select("part", "run"), "pair-counts")
    n_vocab = tokenizer(a_json).encoding.n_vocab

    def table(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a partition, their counts, and whether they are their B id's best."""
        pairs, counts = (np.concatenate(x) for x in zip(*blocks_of(run), strict=True))
        side = pairs // n_vocab
        heads = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
        return pairs, counts, counts == np.repeat(np.maximum.reduceat(counts, heads), np.diff(heads, append=len(pairs)))

    def pay_back(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        pairs, counts, best = table(known["run"].iloc[0])
        due = []
        for records in rows["records"]:
            steps, doc, times = loosened(records, 3)
            at = np.searchsorted(pairs, np.cumsum(steps))
            sums = np.zeros((2, int(doc.max()) + 1), np.int64)
            np.add.at(sums[0], doc, times * best[at])
            np.add.at(sums[1], doc, times * counts[at])
            due.append(sums.tobytes())
        return pd.DataFrame({"shard": rows["shard"], "due": due})

    everywhere = counted.select("part", "run", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(teams - 1).cast("long"))).alias("team"))
    shares = runs.select("shard", "part", "records", team.alias("team")).groupBy("part", "team")
    shares = shares.cogroup(everywhere.groupBy("part", "team")).applyInPandas(pay_back, "shard long, due binary")

    def add_up(own: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        row = own.iloc[0]
        totals = np.frombuffer(row["totals"], "<i8").reshape(-1, 4)
        sums = np.zeros((2, len(totals)), np.int64)
        for due in shares["due"]:
            part = np.frombuffer(due, np.int64).reshape(2, -1)
            sums[:, : part.shape[1]] += part
        columns = zip(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"), (*totals.T, *sums), strict=True)
        return pd.DataFrame({"doc_id": list(row["doc_ids"]), **dict(columns), "groups_sha256": list(row["digests"])})

    kind = "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    aligned = shards.select("shard", "doc_ids", "totals", "digests").groupBy("shard").cogroup(shares.groupBy("shard")).applyInPandas(add_up, kind)
    aligned = aligned.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

    def list_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, run in zip(batch["part"], batch["run"], strict=True):
                pairs, counts, best = table(run)
                own = pairs // n_vocab - part * -(-len(sentencepiece.SentencePieceProcessor(model_file=b_model)) // PARTITIONS)
                yield pd.DataFrame({"a_id": pairs % n_vocab, "b_id": own * PARTITIONS + part, "links": counts, "is_best": best})

    return aligned, counted.mapInPandas(list_pairs, "a_id long, b_id long, links long, is_best boolean")
