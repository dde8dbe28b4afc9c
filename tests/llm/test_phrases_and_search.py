"""Collocations, ranked search and byte pairs against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm import byte_pairs, jobs, signatures
from emporium.llm.collocations import _keys, _steps, collocations, merged
from emporium.llm.shipping import ship_package

BYTE_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None, str | None]]:
    """Made-up texts with nulls, repeated rows, a very long one and words that keep together."""
    draw = random.Random(5)
    vocabulary = ["New York", "New York City", "of the", "the", "a", "Straße", "naïve", "x9", "cat", "dog", "\x00", "hot dog", "<|endoftext|>"]
    vocabulary += [f"w{i}" for i in range(60)]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" "] * 8 + [", ", ".\n", "\t", "  "]) for _ in range(n))
    rows = [(i, text(draw.choice([1, 5, 60, 200])), draw.choice(["en", "de", None])) for i in range(300)]
    return [*rows, (400, text(20_000), "en"), (401, None, "en"), (402, "", None), (403, " .,\n", "xx"), (None, "cat dog", "en"), rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n", F.lit("x")).withColumn("phrase", F.lit(1)).repartition(5)


def plain_collocations(rows, least, longest, best, within):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            found = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(found)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        dropped = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= within * count[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in dropped:
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("least", "longest", "best"), [(10, 3, 2000), (2, 4, 40)])
def test_collocations_equal_a_plain_count(docs, rows, least, longest, best):
    found = collocations(docs, least=least, longest=longest, best=best)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, longest, best, 50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_no_phrases_in_an_empty_table(docs):
    assert collocations(docs.limit(0)).collect() == []


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(3)
    parts = [np.unique(draw.zipf(1.3, 4000) % 5000, return_counts=True) for _ in range(6)]
    true = Counter()
    for keys, counts in parts:
        true.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    for capacity in (5, 50, 400, 10_000):
        keys, counters, taken = merged(parts, capacity)
        found = dict(zip(keys.tolist(), counters.tolist(), strict=True))
        assert len(found) <= capacity and taken <= sum(true.values()) / (capacity + 1)
        assert all(found.get(k, 0) <= n <= found.get(k, 0) + taken for k, n in true.items())


def test_sorted_keys_are_stored_in_less_space():
    keys = np.unique(np.random.default_rng(4).integers(0, 2**32, 200_000).astype(np.uint32))
    assert (_keys(_steps(keys)) == keys).all() and len(_keys(_steps(keys[:0]))) == 0
    assert len(zlib.compress(_steps(keys), 1)) < 0.7 * len(zlib.compress(keys.tobytes(), 1))


def plain_search(rows, items, best):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [(i, Counter(cut(t))) for i, t, *_ in rows]
    df = Counter(t for _, c in texts for t in c)
    n_docs, n_terms, wanted = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts), defaultdict(set)
    for item, text in items:
        wanted[item].update(cut(text))
    out = []
    for item, terms in wanted.items():
        scored = []
        for i, c in texts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("best", [3, 1000])
def test_search_equals_scoring_every_text(spark, docs, rows, monkeypatch, best):
    monkeypatch.setattr(signatures, "BLOCK_TERMS", 20)  # several passes
    items = [(1, "New York dog"), (2, "w1 w2 w3 w4 Straße the"), (3, None), (4, "nowhere"), (5, "w7"), (5, "W8 w9"), (5, "w7"), (None, "naïve cat")]
    table = spark.createDataFrame(items, "item_id int, text string")
    found = signatures.search(signatures.indexed(docs), table, best)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(rows, items, best)


def test_search_in_an_empty_table(spark, docs):
    items = spark.createDataFrame([(1, "cat")], "item_id int, text string")
    assert signatures.search(signatures.indexed(docs.limit(0)), items, 5).collect() == []
    assert signatures.search(signatures.indexed(docs), items.limit(0), 5).collect() == []


TEXTS = [
    None, "", " ", "   ", "\n", "a\n\n b", "it's we'll I'D 12345 67", "a<|endoftext|>b  <|endoftext|> c", "naïve Ünïcode 日本語 テキスト 🎉🎉", "zero\x00 \x1c \x1d x",
    "no\xa0break", "x" * 3000, "aaaa aaaaaaa ababababab", "word " * 5000, "é ‍", "½ ª º ×÷", "a\r\n\tb", "ĠĀ ſ", "Supercalifragilistic!!! ...", "0" * 700,
]


def test_byte_pairs_equal_the_library(spark, rows):
    library, texts = Tokenizer.from_file(BYTE_PAIRS), TEXTS + [t for _, t, _ in rows]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    coded = docs.withColumn("ids", byte_pairs.encoded(F.col("text"), BYTE_PAIRS)).withColumn("back", byte_pairs.decoded(F.col("ids"), BYTE_PAIRS))
    for row in coded.collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_cut_characters_decode_as_in_the_library(spark):
    library = Tokenizer.from_file(BYTE_PAIRS)
    ids = [library.encode(t, add_special_tokens=False).ids for t in ("🎉🎉", "日本語", "é")]
    cut = [*[x[:-1] for x in ids], *[x[1:] for x in ids], [50256, 50256], []]
    rows = spark.createDataFrame([(x,) for x in [*cut, None]], "ids array<int>").select("ids", byte_pairs.decoded(F.col("ids"), BYTE_PAIRS)).collect()
    assert [r[1] for r in rows] == [library.decode(r[0] or [], skip_special_tokens=False) for r in rows]


def test_digests_of_documents(spark, tmp_path):
    spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(BYTE_PAIRS)
    for row in jobs.document_byte_pairs(spark, str(tmp_path)).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), text.encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
