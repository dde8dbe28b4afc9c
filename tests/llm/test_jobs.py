"""Whole result tables of the jobs on documents, against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm import jobs


@pytest.fixture(scope="module")
def texts(sf0001) -> dict[int, str]:
    rows = duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{sf0001}/documents.parquet' ORDER BY doc_id").fetchall()
    return dict(rows)


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_PAIRS))
    return {i: library.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def rows_of(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_identical_documents(spark, sf0001, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    want = [
        (i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()
    ]
    found = jobs.identical_documents(spark, sf0001)
    assert rows_of(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_token_counts(spark, sf0001, texts, ids):
    want = [(i, len(t.encode()), len(ids[i]), len(ids[i]) > 1024) for i, t in texts.items()]
    assert rows_of(jobs.document_token_counts(spark, sf0001), "doc_id", "n_bytes", "n_tokens", "over_limit") == want


def test_token_files(spark, sf0001, ids):
    want, start = [], 0
    for i, tokens in ids.items():
        want.append((i, start, len(tokens) + 1, zlib.crc32(np.array([*tokens, 2], "<u4"))))
        start += len(tokens) + 1
    assert rows_of(jobs.token_files(spark, sf0001), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_benchmark_passages(spark, sf0001, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def words(text: str | None) -> list[str]:
        return word.findall((text or "").translate(small))

    windows = defaultdict(set)
    for item, text in duckdb.sql(f"SELECT item_id, text FROM '{sf0001}/benchmark.parquet'").fetchall():
        found = words(text)
        for at in range(max(len(found) - 9, min(len(found), 1))):
            windows[tuple(found[at : at + 10])].add(str(item))
    sizes, want = {len(w) for w in windows}, []
    for i, text in texts.items():
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(found) - size + 1):
                if owners := windows.get(tuple(found[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= owners
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want.append((i, len(found), len(hit), len(items), digest, bool(hit)))
    result = jobs.benchmark_passages(spark, sf0001)
    assert rows_of(result, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
    assert any(row[-1] for row in want)
