"""Cut repeated passages: every byte covered by a long string that an earlier document also holds.

Documents are stored once, spread over shards, and three passes run over the shards:

1. Every ``length``-byte string is assigned an anchor, its short substring with the smallest hash. Equal
   strings have equal anchors wherever they stand, so only strings whose anchor occurs in two documents
   can repeat. The anchors of all shards are compared first; this costs a few bytes per anchor.
2. The stretches of text around repeated anchors are sent to the range of their anchor, each distinct
   stretch once per shard with the first document that holds it. There a suffix array is built (groups of
   equal prefixes are refined by the ranks of what follows, doubling the length each time), common
   prefixes of neighbours come from Kasai's method, and strings that share ``length`` bytes get the first
   document of them all. Each shard's stretches are found again in the merged ones by binary search.
   An anchor with many stretches, such as a line that many documents hold in different surroundings, would
   fill one range. Its strings are sent one by one to the range of their own hash instead.
3. Each shard marks the strings whose first document is earlier than the one at hand.

Shards and ranges exchange one packed row each, as tasks do in any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.store import stored, stored_by
from gridtide.llm.words import distinct, prefix_sums, slices, substring_hashes

LENGTH = 50
ANCHOR_BYTES = 24
SHARD_BYTES = 6 << 20
SEGMENT = 4 << 20
SORTED_BYTES = 1 << 19
CROWDED = 4096


@dataclass
class Stretches:
    """Runs of strings with the same anchor: ``count`` string starts from ``start`` on, in one document."""

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def stretches(texts: list[bytes], length: int) -> Stretches:
    """All stretches of some documents, with hashes of their anchor and of their whole content."""
    gram = min(ANCHOR_BYTES, length)
    low = np.uint64(4 * SEGMENT - 1)
    parts = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2]
    for i, j in slices(texts):
        joined = b"".join(texts[i:j])
        ends = np.cumsum([len(t) for t in texts[i:j]])
        for base in range(0, len(joined) - length + 1, SEGMENT):
            data = np.frombuffer(joined, np.uint8, min(SEGMENT + length - 1, len(joined) - base), base)
            sums = prefix_sums(data)
            at = np.arange(len(data) - gram + 1)
            hashes = substring_hashes(sums, at, at + gram)
            anchors = (sliding_minimum((hashes & ~low) | at.astype(np.uint64), length - gram + 1) & low).astype(np.int64)
            whole = np.ones(len(anchors) + length, bool)
            for end in ends[np.searchsorted(ends, base, side="right") : np.searchsorted(ends, base + len(data))] - base:
                whole[max(0, end - length + 1) : end] = False
            starts = np.flatnonzero(whole[: len(anchors)])
            anchors = anchors[starts]
            first = np.flatnonzero(np.diff(anchors, prepend=-1))
            begin, count = starts[first], np.diff(first, append=len(anchors))
            doc = np.searchsorted(ends, begin + base, side="right")
            start = begin + base - np.concatenate(([0], ends))[doc]
            parts.append((doc + i, start, count, hashes[anchors[first]], substring_hashes(sums, begin, begin + count + length - 1)))
    return Stretches(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def single_strings(texts: list[bytes], found: Stretches, chosen: np.ndarray, length: int) -> Stretches:
    """The chosen stretches as one stretch per string, each with its own hash as anchor."""
    pieces = [texts[d][a : a + n + length - 1] for d, a, n in zip(found.doc[chosen].tolist(), found.start[chosen].tolist(), found.count[chosen].tolist(), strict=True)]
    hashes = [np.empty(0, np.uint64)]
    times = found.count[chosen]
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    done = 0
    for i, j in slices(pieces):
        sizes = times[i:j] + length - 1
        n = int(times[i:j].sum())
        at = np.repeat(np.cumsum(sizes) - sizes, times[i:j]) + step[done : done + n]
        hashes.append(substring_hashes(prefix_sums(np.frombuffer(b"".join(pieces[i:j]), np.uint8)), at, at + length))
        done += n
    own = np.concatenate(hashes)
    return Stretches(np.repeat(found.doc[chosen], times), np.repeat(found.start[chosen], times) + step, np.ones(len(own), np.int64), own, own)


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start positions ordered by the bytes from there to each one's end; equal suffixes by position."""
    n = len(data)
    symbols = np.concatenate((data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)))
    left = ends - np.arange(n)
    key = np.zeros(n, np.uint64)
    for j in range(7):
        key = (key << np.uint64(9)) | np.where(left > j, symbols[j : j + n], np.uint64(0))
    order = np.argsort(key)
    key = key[order]
    head = np.concatenate(([True], key[1:] != key[:-1]))
    step, longest = 7, int(left.max())
    while True:
        place = np.maximum.accumulate(np.where(head, np.arange(n), 0))
        rank = np.empty(n, np.int64)
        rank[order] = place
        alone = head & np.append(head[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        at = order[open_]
        if step >= longest:
            order[open_] = at[np.lexsort((at, place[open_]))]
            break
        follow = np.where(left[at] > step, rank[np.minimum(at + step, n - 1)] + 1, 0)
        again = np.lexsort((follow, place[open_]))
        order[open_] = at[again]
        follow, group = follow[again], place[open_][again]
        head[open_] = np.concatenate(([True], (follow[1:] != follow[:-1]) | (group[1:] != group[:-1])))
        step *= 2
    return order


def common_prefixes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Kasai's method, for all stretches side by side: common prefix of each position and the one ordered before it.

    Moving one byte on in a text shortens a common prefix by at most one, so each comparison starts from there.
    """
    ends = np.repeat(starts + sizes, sizes)
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(data), np.int64)
    now = np.zeros(len(starts), np.int64)
    for k in range(int(sizes.max())):
        on = np.flatnonzero(sizes > k)
        i = starts[on] + k
        j = before[i]
        size = np.where(j >= 0, np.maximum(now[on] - 1, 0), 0)
        limit = np.minimum(np.where(j >= 0, np.minimum(ends[i] - i, ends[j] - j), 0), most)
        size = np.minimum(size, limit)
        going = np.flatnonzero(size < limit)
        while len(going):
            same = data[i[going] + size[going]] == data[j[going] + size[going]]
            going = going[same]
            size[going] += 1
            going = going[size[going] < limit[going]]
        shared[i] = now[on] = size
    return shared


def first_documents(texts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> list[np.ndarray]:
    """Per stretch and string start, the smallest document holding that string in any stretch."""
    starts = np.cumsum(sizes) - sizes
    order = suffix_order(texts, np.repeat(starts + sizes, sizes))
    shared = common_prefixes(texts, starts, sizes, order, length)
    heads = np.flatnonzero(shared[order] < length)
    least = np.minimum.reduceat(np.repeat(docs, sizes)[order], heads)
    found = np.empty(len(texts), np.int64)
    found[order] = np.repeat(least, np.diff(heads, append=len(order)))
    return [found[a : a + n - length + 1] for a, n in zip(starts, sizes, strict=True)]


class Shard:
    """The documents of one shard and their stretches, which come out the same in every pass."""

    def __init__(self, rows: pd.DataFrame, ranges: int, length: int):
        self.rows, self.length = rows, length
        self.ids = rows["doc_id"].to_numpy(np.int64)
        self.texts = [bytes(t) for t in rows["text"]]
        self.ranges = ranges
        self.place(stretches(self.texts, length))

    def place(self, found: Stretches) -> None:
        """Set the stretches, with the document, range and short key of each."""
        self.all = found
        self.docs = self.ids[found.doc]
        self.range = (found.anchor % np.uint64(self.ranges)).astype(np.int64)
        self.keys = (found.anchor >> np.uint64(32)).astype(np.uint32)

    def grouped(self, chosen: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per range: the chosen stretches ordered by value, then document, and where each value begins."""
        order = chosen[np.lexsort((self.docs[chosen], values[chosen], self.range[chosen]))]
        for own in np.split(order, np.flatnonzero(np.diff(self.range[order])) + 1):
            if len(own):
                yield int(self.range[own[0]]), own, np.flatnonzero(np.append(True, values[own][1:] != values[own][:-1]))

    def anchors(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per range: its stretches, and where each distinct anchor begins."""
        return self.grouped(np.arange(len(self.keys)), self.keys)

    def repeated(self, answers: dict[int, bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per range: stretches with a repeated anchor, and where each distinct content begins.

        Stretches of crowded anchors are replaced by their single strings.
        """
        chosen, crowded = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for number, own, heads in self.anchors():
            marks = np.repeat(np.frombuffer(answers[number], np.uint8), np.diff(heads, append=len(own)))
            chosen.append(own[marks == 1])
            crowded.append(own[marks == 2])
        picked, split = np.concatenate(chosen), np.concatenate(crowded)
        if len(split):
            n = len(self.keys)
            single = single_strings(self.texts, self.all, split, self.length)
            self.place(Stretches(*(np.concatenate((getattr(self.all, f.name), getattr(single, f.name))) for f in fields(Stretches))))
            picked = np.concatenate((picked, np.arange(n, len(self.keys))))
        return self.grouped(picked, self.all.content)

    def spans(self, marks: dict[int, bytes], firsts: dict[int, bytes]) -> list[list[tuple[int, int]]]:
        """Per document: the maximal runs of bytes covered by strings that an earlier document holds."""
        docs, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for number, own, heads in self.repeated(marks):
            first = np.frombuffer(firsts[number], np.int64)
            begins = np.cumsum(self.all.count[own[heads]]) - self.all.count[own[heads]]
            times = self.all.count[own]
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            known = first[np.repeat(np.repeat(begins, np.diff(heads, append=len(own))), times) + step]
            gone = known < np.repeat(self.docs[own], times)
            docs.append(np.repeat(self.all.doc[own], times)[gone])
            places.append((np.repeat(self.all.start[own], times) + step)[gone])
        doc, place = np.concatenate(docs), np.concatenate(places)
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + self.length))) if len(doc) else doc
        out: list[list[tuple[int, int]]] = [[] for _ in self.texts]
        for d, a, b in zip(doc[new].tolist(), place[new].tolist(), (place[np.append(new[1:], len(doc)) - 1] + self.length).tolist() if len(doc) else [], strict=True):
            out[d].append((a, b))
        return out


def compare_anchors(rows: pd.DataFrame, crowded: int) -> pd.DataFrame:
    """For one range, a mark per anchor of each shard.

    1: it occurs in another shard, or in two documents of its own; 2: it also has more than ``crowded`` stretches.
    """
    lists = [np.frombuffer(a, np.uint32) for a in rows["anchors"]]
    every = np.concatenate(lists)
    all_keys = distinct(every)
    place = np.searchsorted(all_keys, every)
    holders = np.bincount(place, 1 + np.concatenate([np.frombuffer(t, bool) for t in rows["twice"]]), len(all_keys))
    contents = np.bincount(place, np.concatenate([np.frombuffer(c, np.uint16) for c in rows["contents"]]), len(all_keys))
    marks = np.where(holders > 1, np.where(contents > crowded, 2, 1), 0).astype(np.uint8)[place]
    return pd.DataFrame({"shard": rows["shard"], "range": rows["range"], "marks": [m.tobytes() for m in np.split(marks, np.cumsum([len(a) for a in lists])[:-1])]})


def anchor_batches(keys: np.ndarray, sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """Places of stretches in batches of about ``most`` bytes; those with the same anchor stay together."""
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    batch = (np.cumsum(sizes[order]) - sizes[order])[begins] // most
    return np.split(order, begins[1:][batch[1:] != batch[:-1]])


def merge_shards(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """For one range: per string of each shard's stretches, the first document that holds it anywhere."""
    contents = [np.frombuffer(c, np.uint64) for c in rows["contents"]]
    sizes = np.concatenate([np.frombuffer(s, np.int64) for s in rows["sizes"]])
    docs = np.concatenate([np.frombuffer(d, np.int64) for d in rows["docs"]])
    keys = np.concatenate([np.frombuffer(k, np.uint32) for k in rows["keys"]])
    text = np.frombuffer(b"".join(rows["texts"]), np.uint8)
    every = np.concatenate(contents)
    order = np.lexsort((docs, every))
    order = order[np.append(True, every[order][1:] != every[order][:-1])]
    every, own, keys = every[order], sizes[order], keys[order]
    firsts = [np.full(n, d) for n, d in zip((own - length + 1).tolist(), docs[order].tolist(), strict=True)]
    ordered = np.sort(keys)
    several = np.flatnonzero(np.searchsorted(ordered, keys, side="right") - np.searchsorted(ordered, keys) > 1)
    if len(several):  # an anchor with one content has nothing else to share a string with
        begins = (np.cumsum(sizes) - sizes)[order]
        for batch in anchor_batches(keys[several], own[several], SORTED_BYTES):  # sorting takes about a hundred times the bytes
            some = several[batch]
            n = own[some]
            merged = text[np.repeat(begins[some] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            for k, found in zip(some.tolist(), first_documents(merged, n, docs[order[some]], length), strict=True):
                firsts[k] = found
    return pd.DataFrame({"shard": rows["shard"], "range": rows["range"], "firsts": [np.concatenate([firsts[k] for k in np.searchsorted(every, c)]).tobytes() for c in contents]})


def repeated_passages(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES, crowded: int = CROWDED) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``spans`` of bytes to remove, and the ``kept`` bytes.

    Texts are UTF-8 bytes. A byte is removed if a string of ``length`` bytes that covers it also starts in a
    document with a smaller ``doc_id``; matches never cross documents. All strings are judged on the input.
    A null text is empty. Rows that share a ``doc_id`` don't remove each other's text. Rows with a null
    ``doc_id`` come before nothing and after nothing: they are kept whole.
    """
    data = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))
    size = data.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, size // shard_bytes)
    buckets = max(1, min(shards, 10_000))
    spread = stored_by(data.where("doc_id IS NOT NULL").withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))), "shard", buckets, "shards")
    by_shard = spread.groupBy("shard")

    def list_anchors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows, shards, length)
        out = []
        for number, own, heads in shard.anchors():
            ids = shard.docs[own]
            twice = ids[heads] != ids[np.append(heads[1:], len(own)) - 1]
            keys, content = shard.keys[own], shard.all.content[own]
            order = np.lexsort((content, keys))
            new = np.append(True, (keys[order][1:] != keys[order][:-1]) | (content[order][1:] != content[order][:-1]))
            contents = np.minimum(np.add.reduceat(new.astype(np.int64), heads), 65535).astype(np.uint16)
            out.append((key[0], number, keys[heads].tobytes(), twice.tobytes(), contents.tobytes()))
        return pd.DataFrame(out, columns=["shard", "range", "anchors", "twice", "contents"])

    anchors = by_shard.applyInPandas(list_anchors, "shard long, range long, anchors binary, twice binary, contents binary")
    marks = stored(anchors.groupBy("range").applyInPandas(lambda rows: compare_anchors(rows, crowded), "shard long, range long, marks binary"), "marks")

    def list_repeats(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows, shards, length)
        out = []
        for number, own, heads in shard.repeated(dict(zip(answers["range"], answers["marks"], strict=True))):
            own = own[heads]
            sizes = shard.all.count[own] + length - 1
            texts = [shard.texts[d][a : a + n] for d, a, n in zip(shard.all.doc[own].tolist(), shard.all.start[own].tolist(), sizes.tolist(), strict=True)]
            out.append((key[0], number, shard.keys[own].tobytes(), shard.all.content[own].tobytes(), sizes.tobytes(), shard.docs[own].tobytes(), b"".join(texts)))
        return pd.DataFrame(out, columns=["shard", "range", "keys", "contents", "sizes", "docs", "texts"])

    repeats = by_shard.cogroup(marks.groupBy("shard")).applyInPandas(list_repeats, "shard long, range long, keys binary, contents binary, sizes binary, docs binary, texts binary")
    firsts = repeats.groupBy("range").applyInPandas(lambda rows: merge_shards(rows, length), "shard long, range long, firsts binary")

    def cut(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows, shards, length)
        known = [answers[answers[c].notna()] for c in ("marks", "firsts")]
        spans = shard.spans(*(dict(zip(a["range"], a[c], strict=True)) for a, c in zip(known, ("marks", "firsts"), strict=True)))
        kept = []
        for text, gone in zip(shard.texts, spans, strict=True):
            cuts = [0, *(x for span in gone for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
        return pd.DataFrame({"doc_id": shard.ids, "text_hash": rows["text_hash"].to_numpy(), "spans": [[{"start": a, "end": b} for a, b in s] for s in spans], "kept": kept})

    answers = marks.withColumn("firsts", F.lit(None).cast("binary")).unionByName(firsts.withColumn("marks", F.lit(None).cast("binary")))
    kind = "doc_id long, text_hash long, spans array<struct<start: long, end: long>>, kept binary"
    judged = by_shard.cogroup(answers.groupBy("shard")).applyInPandas(cut, kind)
    nameless = data.where("doc_id IS NULL").select("doc_id", "text_hash", F.array().cast("array<struct<start: long, end: long>>").alias("spans"), F.col("text").alias("kept"))
    return judged.unionByName(nameless)


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed, in how many runs, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_passages(docs).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def cut_passages(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` without repeated passages of ``length`` bytes or more; characters cut in half are dropped.

    Rows may repeat, and different texts may share a ``doc_id``. Rows without anything to remove, and those
    with a null ``doc_id``, stay as they are.
    """
    text = F.pandas_udf(lambda kept: kept.map(lambda b: bytes(b).decode(errors="ignore")), "string")
    changed = repeated_passages(docs, length).where(F.size("spans") > 0).select("doc_id", F.col("text_hash").alias("_hash"), "kept")
    changed = changed.dropDuplicates(["doc_id", "_hash"]).select("doc_id", "_hash", text("kept").alias("_kept"))
    named = docs.select("doc_id", F.xxhash64("text").alias("_hash"), F.struct("*").alias("row"))
    text = F.coalesce("_kept", "row.text").alias("text")
    return named.join(changed, ["doc_id", "_hash"], "left").select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
