"""Document operators against brute force, exact round trips and held-out accuracy, on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gridtide.llm import decontamination, jobs, language_id, near_dedup, packing, quality, tokens
from gridtide.llm.words import _powers, spaced_word_hashes
from gridtide.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, kinds: int = 400) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def frame(spark, texts: dict[int | None, str | None] | list[tuple]):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    n = min(5, len(w))
    return frozenset(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) if n else frozenset()


def groups_by_brute_force(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = {i: shingle_set(t) for i, t in texts.items()}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = top(a), top(b)
            root[max(x, y)] = min(x, y)
    return {i: top(i) for i in texts}


def near_copies() -> dict[int, str | None]:
    rng = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "ONE  two", 5: "one", 6: "Ünï çode", 7: "ünï çode"}
    for _ in range(25):
        base = words(rng, rng.choice([6, 9, 30, 80, 300]))
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "edited"
            texts[len(texts)] = " ".join(copy)
    chain = words(rng, 60)
    for _ in range(12):  # each like the one before, the ends unlike each other
        chain = chain[1:] + words(rng, 1)
        texts[len(texts)] = " ".join(chain)
    base = words(rng, 200)
    for _ in range(40):  # variants around the limit of similarity to their base and to each other, which isn't there itself
        copy = list(base)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(len(copy))] = f"own{len(texts)}"
        texts[len(texts)] = " ".join(copy)
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(spark, percent):
    texts = near_copies()
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(frame(spark, texts), percent).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == groups_by_brute_force(texts, percent)
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingle_set(t)) for i, t in texts.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(words(random.Random(1), 50))
    rows = near_dedup.near_duplicates(frame(spark, [(None, text), (4, text), (4, text), (9, text), (None, None)])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in rows) == [(-1, -1, True), (-1, -1, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_dedup.near_duplicates(frame(spark, {1: "a"}).limit(0)).count() == 0


def test_repeated_rows_keep_one_of_each_text(spark):
    one, two, three = (" ".join(words(random.Random(k), 50)) for k in (1, 2, 3))
    rows = [(1, one), (4, one), (4, two), (4, two), (5, three), (5, three), (6, two), (None, one), (None, one)]
    kept = near_dedup.keep_first(frame(spark, rows)).select("doc_id", "text").collect()
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept) == sorted([(-1, one), (-1, one), (1, one), (4, two), (5, three)])


def test_sketch_estimates_similarity():
    rng = random.Random(5)
    agreed = []
    for _ in range(60):
        common = words(rng, 40, 10**9)
        a, b = (near_dedup.shingles([" ".join(common + words(rng, 8, 10**9))])[0] for _ in range(2))
        agreed.append((near_dedup.sketch(a) == near_dedup.sketch(b)).mean())
    assert abs(sum(agreed) / len(agreed) - 36 / 52) < 0.05


def hits_by_brute_force(text: str | None, items: list[tuple], window: int = 10) -> tuple[int, int, set]:
    def split(t):
        t = (t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    doc, hit, found = split(text), set(), set()
    for item_id, item in items:
        w = split(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrase = w[i : i + window]
            for at in range(len(doc) - len(phrase) + 1):
                if doc[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item_id)
    return len(doc), len(hit), found


@pytest.mark.parametrize("phrase_bytes", [1 << 20, 120])
def test_benchmark_hits_match_brute_force(spark, phrase_bytes):
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, n, 30))) for i, n in enumerate([25, 12, 10, 3, 1, 40])] + [(6, None), (7, ""), (8, "Ä-ö!"), (2, "w1 w2 w3")]
    texts = {i: " ".join(words(rng, rng.randrange(1, 60), 30)) for i in range(30)}
    for i in range(30, 60):
        item = rng.choice([t for _, t in items if t]).split()
        part = item[rng.randrange(len(item)) :]
        texts[i] = ", ".join(words(rng, rng.randrange(5), 30) + part + words(rng, 3, 30)).upper()
    texts |= {60: None, 61: "", 62: "...", 63: items[0][1] + " " + items[0][1]}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_hits(frame(spark, texts), benchmark, phrase_bytes=phrase_bytes).collect()
    for r in rows:
        n, hit, found = hits_by_brute_force(r["text"], items)
        assert (r["n_words"], sum(s["end"] - s["start"] for s in r["hit_spans"]), set(r["hit_items"])) == (n, hit, {str(x) for x in found})
    clean = decontamination.cut_benchmark(frame(spark, texts), benchmark)
    assert clean.columns == frame(spark, texts).columns
    assert {r["doc_id"]: r["text"] for r in clean.collect()}[63] == ""


def test_contamination_report_lists_items(spark):
    benchmark = spark.createDataFrame([(10, "a b c"), (9, "b c"), (None, "x")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.contamination_report(frame(spark, {1: "A b, c", 2: "x", 3: None}), benchmark).collect()}
    assert (rows[1]["n_hit"], rows[1]["n_items"], rows[1]["items_sha256"]) == (3, 2, hashlib.sha256(b"10,9").hexdigest())
    assert (rows[2]["n_hit"], rows[2]["n_items"], rows[2]["contaminated"]) == (1, 0, True)
    assert (rows[3]["n_words"], rows[3]["contaminated"]) == (0, False)


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    joined = jobs.language_identification(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    total, right = joined.count(), joined.where("lang = lang_pred").count()
    assert total > 100 and right >= 0.97 * total


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 20 + [(None, "en"), ("mot", None)])], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    asked = frame(spark, {1: None, 2: "", 3: "12 !? ½ ²", 4: "le chat", 5: "THE DOG", 6: "猫", 7: "chats"})
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(asked, model).collect()}
    assert [got[i][0] for i in range(1, 8)] == ["und", "und", "und", "fr", "en", got[6][0], "fr"]
    assert got[6][0] in ("en", "fr") and got[1][1] == 0 and all(0 <= s <= 1 for _, s in got.values())
    nobody = language_id.train(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(asked, nobody).collect()} == {"und"}


def test_token_ids_equal_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file()
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    rng = random.Random(2)
    texts = ["", " ", "a", " a", "a  b", "a \n b\n", "x\t y ", "<|endoftext|> is text", "don't we'll 12,5 €", "日本語 テキスト", "  　x", "a\x1c b"]
    texts += ["".join(rng.choice(" \n\taZé1,.'s!") for _ in range(rng.randrange(80))) for _ in range(400)]
    mine = tokens.tokenizer(path)
    assert [mine.encode(t).tolist() for t in texts] == [e.ids for e in own.encode_batch(texts, add_special_tokens=False)]


def test_tokenizer_keeps_nothing_of_the_texts_it_has_encoded():
    mine = tokens.tokenizer(jobs.tokenizer_file())
    mine.encode("a b")
    tracemalloc.start()
    for n in range(20):
        mine.encode(" ".join(f"w{n}x{k}" for k in range(2000)))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 500_000


def test_packing_keeps_every_id_once(spark):
    rng = random.Random(4)
    texts = {i: " ".join(words(rng, rng.choice([0, 1, 20, 3000]))) for i in range(80)} | {80: None}
    mine = tokens.tokenizer(jobs.tokenizer_file())
    made = packing.pack(frame(spark, texts), jobs.tokenizer_file()).collect()
    found: dict[int, dict[int, list[int]]] = {}
    for row in made:
        ids = memoryview(bytes(row["ids"])).cast("I").tolist()
        assert len(ids) <= 1024 and (len(ids) == 1024 or len(ids) & (len(ids) - 1) == 0)
        assert [p["offset"] for p in row["pieces"]] == [sum(q["length"] for q in row["pieces"][:k]) for k in range(len(row["pieces"]))]
        for p in row["pieces"]:
            found.setdefault(p["doc_id"], {})[p["start"]] = ids[p["offset"] : p["offset"] + p["length"]]
    assert len({r["sequence_id"] for r in made}) == len(made)
    for i, text in texts.items():
        whole: list[int] = []
        for start in sorted(found[i]):
            assert start == len(whole)
            whole += found[i][start]
        assert whole == [*mine.encode(text or "").tolist(), 0]


def test_hilbert_neighbours_touch():
    import numpy as np

    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_quality_selection_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, root, "documents"), quality.clean_labels(read_table(spark, root, "labels"))
    held_out = labels.where("doc_id % 4 = 0")
    model = quality.fit(docs, labels.where("doc_id % 4 != 0"))
    weighed = quality.weigh(docs.join(held_out, "doc_id"), model).select("good", "importance", "draw").cache()
    least = quality.threshold(weighed, model)
    kept = {r[0]: r[1] for r in weighed.groupBy("good").agg(F.avg((F.col("draw") >= least).cast("int"))).collect()}
    assert kept[True] > 0.97 and kept[False] < 0.05


def test_selection_follows_the_weights(spark):
    """Texts of equal weight are drawn equally often, lighter ones less often, as Gumbel top-k promises."""
    import numpy as np

    model = quality.Selector(np.zeros(quality.BUCKETS, np.float32), -1.0)
    light, heavy = quality.ngrams(["light", "heavy"])
    model.ratios[np.setdiff1d(light, heavy)[0]] = -2.0
    docs = frame(spark, {i: "light" if i % 2 else "heavy" for i in range(20_000)})
    draws = quality.weigh(docs, model).select("text", "importance", "draw").cache()
    least = quality.threshold(draws, model)
    rate = {r[0]: r[1] for r in draws.groupBy("text").agg(F.avg((F.col("draw") >= least).cast("double"))).collect()}
    # drawn without replacement, a text of weight w is left out with probability exp(-w * t), for one t
    assert np.log(1 - rate["heavy"]) / np.log(1 - rate["light"]) == pytest.approx(np.exp(2), rel=0.1)
    assert rate["heavy"] + rate["light"] == pytest.approx(1, abs=1e-3)


def test_quality_selection_of_odd_rows(spark):
    docs = frame(spark, [(1, None), (2, ""), (None, "a b"), (3, "ok"), (3, "ok")])
    labels = spark.createDataFrame([(1, True), (None, False), (3, None)], "doc_id long, good boolean")
    assert quality.keep_good(docs, labels).count() == 5
    assert quality.selection_report(docs.limit(0), labels).count() == 0


def test_quality_without_evidence_selects_everything(spark):
    labels = spark.createDataFrame([(1, True), (2, False)], "doc_id long, good boolean")
    assert quality.keep_good(frame(spark, {1: "a b", 2: "c d", 3: "e"}), labels).count() == 3


def test_kth_largest(spark):
    values = [random.Random(6).gauss(0, 1) for _ in range(500)] + [1.5] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 40, 300, 550):
        assert quality.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_hashing_words_takes_little_memory_beside_the_texts():
    _powers.clear()
    texts = [b"some words of a text " * 5000] * 40
    tracemalloc.start()
    found = spaced_word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(f) for f in found] == [25_000] * 40
    assert peak < sum(f.nbytes for f in found) + (20 << 20)
