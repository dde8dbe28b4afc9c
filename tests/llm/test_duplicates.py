"""Exact and near duplicates against brute force over every pair."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row

from emporium.llm import simhash
from emporium.llm.components import components
from emporium.llm.exact_dedup import identical_texts
from emporium.llm.shipping import ship_package

ODD_TEXTS = [None, "", " ", "a", "a", "A", "a ", "é", "é", "\x00", "one two three four " * 3000, "one two three four " * 3000]


def rows(texts, first=0):
    return [Row(doc_id=first + i, text=t, digest=i, n="x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_identical_texts_keep_one_each(spark, keep):
    docs = spark.createDataFrame(rows(ODD_TEXTS + ["copied"] * 700), "doc_id long, text string, digest int, n string")
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.text or ""].append(row.doc_id)
    best = min if keep == "smallest" else max
    want = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = [tuple(r) for r in identical_texts(docs.repartition(7), keep=keep).collect()]
    assert len(got) == len(want) and set(got) == want


def test_identical_texts_without_identifier_or_rows(spark):
    docs = spark.createDataFrame([(None, "x"), (3, "x"), (None, "y"), (4, "z"), (4, "z")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in identical_texts(docs).collect())
    assert got == [(0, 0, 1, True), (0, 3, 2, False), (3, 3, 2, True), (4, 4, 2, True), (4, 4, 2, True)]
    assert identical_texts(docs.limit(0)).collect() == []


def naive_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_groups(prints: list[int], radius: int) -> list[int]:
    root = list(range(len(prints)))
    for _ in prints:
        old = root[:]
        for i, p in enumerate(prints):
            root[i] = min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= radius)
        if root == old:
            return root
    return root


def test_near_duplicates_equal_brute_force(spark):
    ship_package(spark)
    draw = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["ÉTÉ", "The"]
    texts = list(ODD_TEXTS)
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([2, 5, 40, 200]))
        for _ in range(4):
            copy = base[:]
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(draw.choice([" ", "\n", "  "]).join(copy))
    docs = spark.createDataFrame(rows(texts, 10), "doc_id long, text string, digest int, n string")
    prints = [naive_fingerprint(t) for t in texts]
    want = {(10 + i, f"{p:016x}", 10 + r) for i, (p, r) in enumerate(zip(prints, naive_groups(prints, 3), strict=True))}
    assert {tuple(r) for r in simhash.near_duplicates(docs.repartition(5)).collect()} == want
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_masks_cover_every_pair_within_the_radius():
    draw = random.Random(2)
    masks = simhash.covering_masks(3)
    for _ in range(3000):
        flips = sum(1 << b for b in draw.sample(range(64), draw.randrange(4)))
        under = [m for m in masks if not flips & m]
        assert under and any(not flips & f for f in simhash.finer_masks(under[0], 3))


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Fingerprints around a few centres, with a limit so low that most buckets are dealt again."""
    monkeypatch.setattr(simhash, "CROWDED", 8)
    ship_package(spark)
    draw = random.Random(3)
    prints = set()
    for _ in range(6):
        centre = draw.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(7))) for _ in range(60)}
    prints = sorted(prints)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = components(simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"), 3)).collect()
    root = {r.node: r.root for r in found}
    groups, want = defaultdict(set), defaultdict(set)
    for p, q, r in zip(prints, signed, naive_groups(prints, 3), strict=True):
        groups[root.get(q, q)].add(p)
        want[r].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(500, 100 + i) for i in range(30)] + [(101, 101)]
    cycle = [(900, 901), (901, 902), (902, 900)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain + star + cycle, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in (*range(101, 130), 500)} | {901: 900, 902: 900}
    assert got == want
