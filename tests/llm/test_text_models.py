"""Passage search and language-model scores against brute force; classifiers by held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import without_benchmarks
from emporium.llm import language, lattice_lm, toxicity
from emporium.llm import decontaminate
from emporium.llm.shipping import ship_package

WORD_PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def naive_passages(text, items):
    words, hit, found = WORD.findall(lowered(text)), set(), set()
    for item, item_text in items:
        own = WORD.findall(lowered(item_text))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_passages_equal_brute_force(spark, monkeypatch):
    ship_package(spark)
    draw = random.Random(4)
    text = lambda n: draw.choice([" ", ", ", "-"]).join(draw.choices(["a", "B", "c1", "É", "the"], k=n))
    items = [(i, text(draw.choice([1, 4, 9, 10, 11, 30]))) for i in range(3, 25)] + [(1, None), (2, " .. "), (30, "z"), (30, "z"), (None, "q")]
    texts = [None, "", "...", "z", "Z q", "a " * 5000] + [text(draw.randrange(60)) for _ in range(60)]
    texts += [f"{text(5)} {items[i][1]} {text(5)}" for i in range(10)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {i: naive_passages(t, [x for x in items if x[0] is not None]) for i, t in enumerate(texts)}
    for limit in (decontaminate.BLOCK_BYTES, 2000):  # the second takes several passes
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", limit)
        got = decontaminate.with_passages(docs, bench, "found").collect()
        assert {r.doc_id: (r.found.n_words, sum(s.end - s.start for s in r.found.spans), r.found.items) for r in got} == want
    assert not decontaminate.with_passages(docs, bench.limit(0), "found").where("size(found.items) > 0").collect()
    assert decontaminate.with_passages(docs.limit(0), bench, "found").collect() == []


def test_short_benchmark_items_do_not_remove_long_documents(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "Yes"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["they said yes and went home", "Yes.", "yes, sure yes", f"so {item[4:]} and {'more ' * 50}", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in without_benchmarks(spark, docs, str(tmp_path)).collect()) == [0, 4, 5]


def test_scores_equal_brute_force(spark):
    ship_package(spark)
    texts = [None, "", " \n", "The cat", "the cat sat", "THE dog\tsat", "é zzz", "the the the", "x" * 300]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    got = {r.doc_id: r for r in lattice_lm.scored(docs, F.col("doc_id") % 3 != 1, WORD_PIECES).collect()}
    tokens = {i: [*re.findall("[^\x20\x09-\x0d]+", lowered(t)), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 3 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert math.isfinite(got[i].score) and got[i].score < 0
    assert lattice_lm.scored(docs.limit(0), F.lit(True), WORD_PIECES).collect() == []


def test_marginals_sum_over_all_segmentations():
    names = [b"a", b"b", b"ab", b"ba", b"aba", b" ", b" a"]
    pieces = lattice_lm._pieces([lattice_lm._hash(p) for p in names], np.log(np.arange(1.0, 8)), 3, 0.1)
    chance = {p: math.exp(pieces.scores[list(pieces.hashes).index(lattice_lm._hash(p))]) for p in names}
    assert math.isclose(sum(chance.values()) + math.exp(pieces.end), 1)
    words = [b" aba", b" b", b" abab", b" aabba"]
    totals, expected = lattice_lm.marginals(words, pieces, np.array([1, 2, 1, 3]))
    for word, total in zip(words, totals, strict=True):
        ways = (s for k in range(1, len(word) + 1) for s in product(names, repeat=k) if b"".join(s) == word)
        assert math.isclose(math.exp(total), sum(math.prod(chance[p] for p in s) for s in ways))
    assert expected.sum() > 0


def test_languages_of_unseen_documents(spark, sf001):
    ship_package(spark)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").dropna(subset=["lang"])
    model = language.fit(docs.where("doc_id % 4 <> 0"))
    found = docs.where("doc_id % 4 = 0").select("lang", language.identified(docs, model).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("今日は天気がいいですね散歩に行きましょう",), ("the",)], "text string")
    got = odd.select(language.identified(odd, model).alias("f")).collect()
    assert [r.f.lang for r in got[:3]] == ["und"] * 3 and [r.f.rejected for r in got] == [True, True, True, True, False]
    nothing = language.fit(docs.limit(0))
    assert {r.f.lang for r in odd.select(language.identified(odd, nothing).alias("f")).collect()} == {"und"}


def test_labelled_texts_without_letters_teach_nothing(spark, sf001):
    ship_package(spark)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").dropna()
    blank = docs.select("lang").distinct().selectExpr("-1L doc_id", "explode(array('', '12 345')) text", "lang")
    model = language.fit(docs.union(blank))
    assert (model.least > 0).all() and (np.linalg.norm(model.centroids, axis=1) > 0.9).all()
    foreign = spark.createDataFrame([("今日は天気がいいですね散歩に行きましょう",)], "text string")
    assert foreign.select(language.identified(foreign, model).alias("f")).first().f.rejected


def test_toxicity_of_unseen_documents(spark, sf001):
    ship_package(spark)
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where("doc_id % 4 <> 0"))
    held = docs.join(labels.where("doc_id % 4 = 0 and toxic is not null"), "doc_id")
    found = held.select("toxic", toxicity.toxicity(docs, model).alias("score")).collect()
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in found]
    assert sum(right) >= 0.93 * len(right)
    odd = spark.createDataFrame([(None,), ("",), ("a",)], "text string")
    assert all(0 <= r[0] < 0.5 for r in odd.select(toxicity.toxicity(odd, model)).collect())
    one_class = toxicity.fit(docs, labels.where("toxic = 0"))
    assert all(r[0] < 0.5 for r in odd.select(toxicity.toxicity(odd, one_class)).collect())
