"""Near-duplicate groups: similarity sketches, banding, and exact verification of every link.

A document's set holds its distinct shingles of five words. The sketch is filled in rounds: in each, a
fresh hash drops every shingle into one bin, and a bin keeps its smallest value from the first round
that reaches it; late rounds visit the bins one by one, so that none stays empty. Documents that agree in
all rows of some band are candidates, and their full sets decide.

Documents with the same set are one class. Within a band, classes aren't all compared with each other:
each is compared with the band's pivot, the class that shares bands with most others, so the text that all
others were copied from comes first. Classes of a band that are still unconnected then go through an exact
prefix filter. Two similar sets share so many shingles that they must meet within the rarest few of each.
Variants of one text that differ too much to be linked hold rare shingles of their own, so they never meet
there, however many they are. Both steps verify full sets, and neither can lose a link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.llm.graph import connected_components
from gridtide.llm.store import small_batches, stored
from gridtide.llm.words import UPPER_TO_LOWER, distinct, mix, spaced_word_hashes

SHINGLE_WORDS = 5
BINS = 128
BAND_ROWS = 5
FILTER_BITS = 1 << 27
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_ROUNDS = np.arange(1, 2 * BINS + 1, dtype=np.uint64) * _PLACES[0]


def shingles(texts: list[str | None]) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles; all words at once if it has fewer."""
    out = []
    for words in spaced_word_hashes([(t or "").encode().translate(UPPER_TO_LOWER) for t in texts]):
        n = min(SHINGLE_WORDS, len(words))
        last = len(words) - n + 1
        out.append(distinct(mix(sum((words[i : i + last] * _PLACES[i] for i in range(n)), np.full(last, n, np.uint64)))) if n else words)
    return out


def sketch(items: np.ndarray) -> np.ndarray:
    """``BINS`` values; two sets agree in each with about the chance of their Jaccard similarity."""
    bins = np.full(BINS, np.iinfo(np.uint64).max)
    for k in range(2 * BINS):
        values = mix(items + _ROUNDS[k])
        ranked = (values >> np.uint64(16)) | np.uint64(k << 48)
        if k < BINS:
            np.minimum.at(bins, (values & np.uint64(BINS - 1)).astype(np.int64), ranked)
        else:
            bins[k - BINS] = min(bins[k - BINS], ranked.min())
        if bins.max() < np.iinfo(np.uint64).max:
            break
    return bins


def bands(items: np.ndarray) -> np.ndarray:
    """One key per band of ``BAND_ROWS`` sketch values."""
    n = BINS // BAND_ROWS
    rows = sketch(items)[: n * BAND_ROWS].reshape(n, BAND_ROWS)
    return mix((rows * _PLACES[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(n, dtype=np.uint64)).view(np.int64)


def describe(texts: pd.Series) -> pd.DataFrame:
    """Size, 128-bit key and band keys of each text's set."""
    rows = []
    for items in shingles(list(texts)):
        key = np.array([items.sum(dtype=np.uint64), mix(items ^ _PLACES[1]).sum(dtype=np.uint64)]).tobytes()
        rows.append((len(items), key, bands(items) if len(items) else np.empty(0, np.int64)))
    return pd.DataFrame(rows, columns=["n_shingles", "class_key", "bands"])


def shared_shingles(a: pd.Series, b: pd.Series) -> pd.Series:
    """Per pair of texts, the size of their sets' intersection."""
    return pd.Series([len(x) + len(y) - len(distinct(np.concatenate((x, y)))) for x, y in zip(shingles(list(a)), shingles(list(b)), strict=True)], dtype="int64")


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose full sets are similar enough; ``total`` is the sum of their sizes."""
    shared = F.pandas_udf(shared_shingles, "long")
    both = pairs.join(texts.select(F.col("rep").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("rep").alias("a"), F.col("text").alias("text_a")), "a")
    found = both.withColumn("shared", shared("text_a", "text_b")).where(f"100 * shared >= {percent} * (total - shared)")
    return found.select("a", "b")


def probably_in(df: DataFrame, wanted: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """The rows of ``df`` whose key may be in ``wanted``; no row that is gets lost, and few others stay.

    Each wanted key sets one of ``bits`` bits, and these reach every task, so rows that a join would drop are
    dropped before they are moved. The more keys are wanted, the more other rows pass.
    """
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    rows = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    marks = np.zeros(bits // 8 + 8192, np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        marks[(row["part"] - 1) * len(part) :][: len(part)] = part
    shared = df.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def is_marked(part: pd.Series, bit: pd.Series) -> pd.Series:
        at = (part.to_numpy(np.int64) - 1) * (1 << 15) + bit.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return df.where(is_marked(F.bitmap_bucket_number(place), F.bitmap_bit_position(place)))


def rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """Per class the shingles, rarest first, among which any set of that similarity must meet it.

    Two sets of ``n <= m`` shingles with an intersection of ``k`` meet within the first ``n - k + 1`` and
    ``m - k + 1`` of any common order. ``k`` is at least ``percent`` of ``m``, which bounds the ``place``.
    """
    items = F.pandas_udf(lambda t: pd.Series([x.view(np.int64) for x in shingles(list(t))]), "array<long>")
    sets = texts.select("rep", items("text").alias("items"))
    every = sets.select("rep", F.size("items").alias("n"), F.explode("items").alias("shingle"))
    # a shingle of one class only can't be a meeting point: it comes before all others, and only its number matters
    met = every.withColumn("times", F.count("*").over(Window.partitionBy("shingle"))).where("times > 1")
    own = Window.partitionBy("rep")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "shingle"))
    return met.withColumn("place", place).where(f"100 * (n - place + 1) >= {percent} * n").drop("times")


def meeting_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Unconnected classes that meet within their rarest shingles, the smaller set as ``x``."""
    least = f"{percent} * (n + m)"  # the intersection times (100 + percent), for sets that are similar enough
    x = rare.where(f"{100 + percent} * (n - place + 1) >= {2 * percent} * n").select("shingle", F.col("rep").alias("x"), "n", F.col("place").alias("i"), F.col("root").alias("root_x"))
    y = rare.select("shingle", F.col("rep").alias("y"), F.col("n").alias("m"), F.col("place").alias("j"), F.col("root").alias("root_y"))
    met = x.join(y, "shingle").where(
        f"root_x != root_y AND (n < m OR (n = m AND x < y)) AND 100 * n >= {percent} * m"
        f" AND {100 + percent} * (n - i + 1) >= {least} AND {100 + percent} * (m - j + 1) >= {least}"
    )
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), (F.col("n") + F.col("m")).alias("total")).distinct()


def links_between_classes(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of all classes that are linked with another, directly or not."""
    banded = classes.select("rep", "n", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared_bands = stored(banded.join(sizes, "band"), "bands")
    central = shared_bands.groupBy("rep").agg(F.sum("size").alias("reach"))
    members = stored(shared_bands.join(central, "rep").select("rep", "n", "band", "reach"), "members")
    candidates = members.select("rep").distinct()
    texts = probably_in(docs.select(F.col("doc_id").alias("rep"), "text"), candidates, "rep")
    texts = stored(texts.join(candidates, "rep", "left_semi").dropDuplicates(["rep"]), "candidates")

    first = F.struct((-F.col("reach")).alias("reach"), F.col("rep").alias("a"), F.col("n").alias("n_a"))
    pivots = members.groupBy("band").agg(F.min(first).alias("pivot")).select("band", "pivot.a", "pivot.n_a")
    pairs = members.join(pivots, "band").where(f"rep != a AND 100 * least(n, n_a) >= {percent} * greatest(n, n_a)")
    pairs = pairs.select(F.least("a", "rep").alias("a"), F.greatest("a", "rep").alias("b"), (F.col("n") + F.col("n_a")).alias("total")).distinct()
    links = stored(verified(pairs, texts, percent), "verified")

    roots = connected_components(links).withColumnRenamed("node", "rep")
    labelled = members.join(roots, "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    still = labelled.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size")).where("low != high AND size > 2")
    unconnected = stored(labelled.join(still.select("band"), "band", "left_semi").select("rep", "root").distinct(), "unconnected")
    open_texts = texts.join(unconnected, "rep", "left_semi")
    rare = stored(rarest_shingles(open_texts, percent).join(unconnected, "rep"), "rarest")
    more = verified(meeting_pairs(rare, percent), texts, percent)
    return connected_components(stored(links.unionAll(more), "verified"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words are separated by ASCII white space, with A-Z in lower case. Two documents are linked if their
    sets' intersection is at least ``percent`` of the union. ``component_id`` is the smallest ``doc_id``
    reachable over links; ``kept`` marks that document. A null or empty text has no shingles and is linked
    with nothing. Rows with a null ``doc_id`` are linked with nothing, have a null component and are kept.
    Rows that repeat a ``doc_id`` are linked to each other.
    """
    small_batches(docs.sparkSession)
    sets = F.pandas_udf(describe, "n_shingles long, class_key binary, bands array<long>")
    described = stored(docs.select("doc_id", sets("text").alias("d")).select("doc_id", "d.*"), "sketches")
    some = described.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = some.groupBy("class_key").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    roots = links_between_classes(docs, classes, percent)
    components = classes.join(roots.withColumnRenamed("node", "rep"), "rep", "left").select("class_key", F.coalesce("root", "rep").alias("component_id"))
    joined = described.drop("bands").join(components, "class_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_first(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest ``doc_id``.

    A row is known by its ``doc_id`` and a hash of its text, so different texts may share an id, and of
    repeated rows one stays. Rows with a null ``doc_id`` all stay.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    named = docs.select(row.alias("_row"), F.struct("*").alias("whole"))
    judged = near_duplicates(named.select(F.col("_row").alias("doc_id"), "whole.text"), percent).where("doc_id IS NOT NULL")
    special = judged.groupBy(F.col("doc_id").alias("_row")).agg(F.first("kept").alias("kept"), F.count("*").alias("n")).where("NOT kept OR n > 1")
    special = stored(special.select("_row", "kept"), "dropped")
    once = named.join(special.select("_row"), "_row", "left_anti")
    repeated = named.join(special.where("kept").select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(repeated).select("whole.*")
