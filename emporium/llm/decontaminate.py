"""Benchmark passages in documents, found with a multi-pattern search over words."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import LOWER_ALNUM, slices, words
from emporium.llm.shipping import made_once
from emporium.llm.storage import stored

BLOCK_BYTES = 64 << 20
FOUND = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


class WindowSearch:
    """Wu-Manber search for word sequences of one length.

    A block is two neighbouring words. The shift table says, for the block that ends at a position,
    how far the next possible end of a pattern is. Where it says none, the bucket of that block as a
    pattern's end, narrowed by the block at its start, gives the patterns to compare word by word.
    """

    def __init__(self, patterns: dict[tuple[int, ...], list[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[int, ...], int] = {}
        self.buckets: dict[tuple[int, ...], dict[tuple[int, ...], list]] = defaultdict(lambda: defaultdict(list))
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                part = pattern[end - self.block : end]
                self.shift[part] = min(self.shift.get(part, self.default), length - end)
            self.buckets[pattern[-self.block :]][pattern[: self.block]].append((pattern, items))

    def __call__(self, text: list[int]) -> Iterator[tuple[int, list[str]]]:
        """Ends of all occurrences in ascending order, with the items that hold the pattern."""
        end, n, block, length = self.length, len(text), self.block, self.length
        shift, default = self.shift, self.default
        while end <= n:
            last = tuple(text[end - block : end])
            if skip := shift.get(last, default):
                end += skip
                continue
            start = end - length
            for pattern, items in self.buckets[last].get(tuple(text[start : start + block]), ()):
                if tuple(text[start:end]) == pattern:
                    yield end, items
            end += 1


class PassageIndex:
    """All windows of a set of items, by length: full ones, and items shorter than a window."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.ids: dict[str, int] = {}
        patterns: dict[int, dict[tuple[int, ...], list[str]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            coded, _ = words(pa.array([text or ""], pa.large_string()), LOWER_ALNUM)
            item_words = [self.ids.setdefault(w, len(self.ids)) for w in coded.to_pylist()]
            size = min(window, len(item_words))
            for i in range(len(item_words) - size + 1 if size else 0):
                if item not in (held := patterns[size][tuple(item_words[i : i + size])]):
                    held.append(item)
        self.searches = [WindowSearch(found, size) for size, found in sorted(patterns.items())]

    def __call__(self, text: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Joined spans of hit words, and the items that were found."""
        hits, items = [], set()
        for search in self.searches:
            for end, held in search(text):
                hits.append((end - search.length, end))
                items.update(held)
        return merged(hits), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def with_passages(docs: DataFrame, benchmark: DataFrame, into: str, *, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Add the column ``into`` with what each document has of the benchmark's items.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, in lower case. A
    window is ``window`` consecutive words of an item; an item of fewer words is one window, and one
    of none is never found. ``into`` holds n_words, the spans of words inside any occurrence of a
    window (from 0, end excluded), and the identifiers of the items found. A null text has no words;
    repeated items count once. All columns of ``docs`` stay as they are.

    Items are sent to the executors in blocks of at most 64 MB of text. A larger benchmark takes
    several passes, with the documents written to shared storage in between.
    """
    spark = docs.sparkSession
    sized = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null")
    total = sized.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    n_blocks = -(-total // (BLOCK_BYTES // 2)) or 1
    for block in range(n_blocks):
        part = sized.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block) if n_blocks > 1 else sized
        index = spark.sparkContext.broadcast([tuple(row) for row in part.collect()])
        before = F.col(into) if block else F.lit(None).cast(FOUND)
        docs = docs.withColumn(into, _searched(F.col(text), before, index, window))
        if block + 1 < n_blocks:
            docs = stored(docs)
    return docs


def _searched(text: Column, before: Column, items: Broadcast, window: int) -> Column:
    key = uuid.uuid4().hex

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        index, rows = made_once(key, lambda: PassageIndex(items.value, window)), []
        for first, part in slices(texts):
            coded, ends = words(part, LOWER_ALNUM)
            known = np.array([index.ids.get(w, -1) for w in coded.dictionary.to_pylist()], np.int64)
            ids = known[coded.indices.to_numpy()] if len(known) else known
            start = 0
            for i, end in enumerate(ends.tolist()):
                spans, found = index(ids[start:end].tolist())
                if old := earlier[first + i].as_py():
                    spans = merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                    found |= set(old["items"])
                rows.append({"n_words": end - start, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(found)})
                start = end
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return search(text, before)
