"""Ranked search over texts by means of bit-sliced signatures."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow_text import LOWER_ALNUM, slices, words
from emporium.llm.shipping import made_once
from emporium.llm.storage import stored

#: A term that occurs this often in a text, or more, is entered once more into its signature.
LEVELS = np.array([1, 2, 3, 5, 9, 17, 33])
HASHES, BITS = 4, 12
SLICE_BYTES = 2 << 20
BLOCK_TERMS = 500_000
FACTORS = np.random.default_rng(1).integers(1 << 62, 1 << 63, (len(LEVELS), HASHES), np.uint64) | np.uint64(1)

INDEX = """ids array<long>, texts array<string>, lengths array<long>, sizes array<int>, widths array<int>, slices binary,
    terms array<string>, held array<long>"""


def _hashes(terms: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))


def _rows(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices, out of ``width`` (a power of two), that have a bit for a term at a level: one row per term."""
    shift = np.uint64(64 - (width.bit_length() - 1))
    return ((hashes[:, None] * FACTORS[level]) >> shift).astype(np.int64)


def _slices(doc: np.ndarray, hashes: np.ndarray, level: np.ndarray, n_docs: int, width: int) -> bytes:
    """Signatures of some texts, turned round: for each bit of the signature, a bitmap of the texts that have it."""
    bits = np.zeros((width, -(-n_docs // 8) * 8), bool)
    for k in range(len(LEVELS)):
        at = level == k
        bits[_rows(hashes[at], k, width), doc[at, None]] = True
    return np.packbits(bits, axis=1).tobytes()


def _indexed(ids: pa.Array, text: pa.LargeStringArray) -> list:
    """One row of the index. Texts are put in order of their number of terms, and like ones share a width."""
    coded, ends = words(text, LOWER_ALNUM)
    names, n_docs = coded.dictionary.to_pylist(), len(text)
    lengths = np.diff(np.concatenate([[0], ends]))
    pairs, often = np.unique(np.repeat(np.arange(n_docs), lengths) * max(len(names), 1) + coded.indices.to_numpy(), return_counts=True)
    doc, term = np.divmod(pairs, max(len(names), 1))
    entries = np.searchsorted(LEVELS, often, "right")
    level = np.arange(entries.sum()) - np.repeat(np.cumsum(entries) - entries, entries)
    doc_of, hashes = np.repeat(doc, entries), _hashes(names)[np.repeat(term, entries)]
    width = 1 << np.ceil(np.log2(np.maximum(np.bincount(doc_of, minlength=n_docs), 1) * BITS)).astype(np.int64)
    order = np.argsort(width, kind="stable")
    place = np.empty(n_docs, np.int64)
    place[order] = np.arange(n_docs)
    widths, firsts, sizes = np.unique(width[order], return_index=True, return_counts=True)
    parts = []
    for w, first, size in zip(widths.tolist(), firsts.tolist(), sizes.tolist(), strict=True):
        mine = width[doc_of] == w
        parts.append(_slices(place[doc_of[mine]] - first, hashes[mine], level[mine], size, w))
    take = pa.array(order)
    held = np.bincount(term, minlength=len(names))
    return [ids.take(take).to_pylist(), text.take(take).to_pylist(), lengths[order], sizes, widths, b"".join(parts), names, held]


def indexed(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """An index of whole texts, stored in shared storage, that :func:`search` reads.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; ASCII capitals
    count as small letters. Every row holds about 2 MB of texts, their lengths in terms, the terms with
    the number of texts that hold each, and the texts' Bloom signatures as bitmaps over texts. Null texts
    have no terms. Texts without an identifier count in all statistics, but are never found.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64())]
        names = [c.split()[0] for c in INDEX.replace("\n", " ").split(",")]
        for batch in batches:
            for first, part in slices(batch.column("text"), SLICE_BYTES):
                row = _indexed(batch.column("id").slice(first, len(part)), part)
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names)

    return stored(docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(index, INDEX))


def item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """Distinct terms of each item: item, term. Rows of one item are taken together."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                coded, ends = words(part, LOWER_ALNUM)
                owner = np.repeat(np.arange(first, first + len(part)), np.diff(np.concatenate([[0], ends])))
                yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owner)), coded.cast(pa.string())], ["item", "term"])

    rows = items.select(F.col(item).alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"item {dict(rows.dtypes)['item']}, term string").distinct()


class Search:
    """The best texts for each of a set of items, among the index rows seen so far."""

    def __init__(self, weighted: list[tuple[int, str, int]], n_docs: int, n_terms: int, best: int):
        """``weighted`` lists item numbers in ascending order, each with a term and its weight."""
        items, terms, weights = zip(*weighted, strict=True)
        self.terms, self.column = np.unique(np.array(terms, object), return_inverse=True)
        self.weight = np.zeros(len(self.terms), np.int64)
        self.weight[self.column] = weights
        self.items, self.starts = np.unique(items, return_index=True)
        self.hashes, self.at = _hashes(self.terms.tolist()), {t: i for i, t in enumerate(self.terms.tolist())}
        self.n_docs, self.n_terms, self.best = n_docs, n_terms, best
        self.anew()

    def anew(self) -> Search:
        """Forget what was found, for another part of the index."""
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in self.items]
        self.least = np.ones(len(self.items), np.int64)  # scores below this cannot be among the best
        return self

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each item's terms, of values by term and text."""
        return np.add.reduceat(values[self.column], self.starts, axis=0)

    def _share(self, often: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        norm = 50 + 50 * lengths * self.n_docs // self.n_terms
        return 1_000_000_000 * often // np.maximum(1000 * often + 20 * norm, 1)

    def _bounds(self, bitmaps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most that each text (column) can score for each item (row), going by its signature."""
        level = np.zeros((len(self.terms), len(lengths)), np.int8)
        which, before = np.arange(len(self.terms)), None
        for k in range(len(LEVELS)):
            has = np.bitwise_and.reduce(bitmaps[_rows(self.hashes[which], k, len(bitmaps))], axis=1)
            if before is not None:
                has &= before
            some = has.any(axis=1)
            which, before = which[some], has[some]
            if not len(which):
                break
            level[which] += np.unpackbits(before, axis=1, count=len(lengths)).view(np.int8)
        most = np.stack([np.zeros_like(lengths), *[np.minimum(x, lengths) for x in LEVELS[1:] - 1], lengths])
        return self._sums(self._share(most, lengths)[level, np.arange(len(lengths))] * self.weight[:, None])

    def _scores(self, texts: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """The exact score of each text (column) for each item (row)."""
        coded, ends = words(texts, LOWER_ALNUM)
        known = np.array([self.at.get(w, -1) for w in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
        owner = np.repeat(np.arange(len(texts)), np.diff(np.concatenate([[0], ends])))
        often = np.bincount((known * len(texts) + owner)[known >= 0], minlength=len(self.terms) * len(texts))
        often = often.reshape(len(self.terms), len(texts))
        return self._sums(self._share(often, lengths) * self.weight[:, None])

    def add(self, row: dict) -> None:
        """Look at one row of the index; only texts that may be among the best are read."""
        ids, texts, lengths = row["ids"], row["texts"], row["lengths"].to_numpy()
        first = at = 0
        for size, width in zip(row["sizes"].to_pylist(), row["widths"].to_pylist(), strict=True):
            n_bytes = -(-size // 8)
            bitmaps = np.frombuffer(row["slices"], np.uint8, width * n_bytes, at).reshape(width, n_bytes)
            for start in range(0, size, 256):  # a few texts at once raise the bar for the next ones
                some = slice(start // 8, start // 8 + 32)
                mine = slice(first + start, first + min(start + 256, size))
                self._look(ids[mine], texts[mine], lengths[mine], bitmaps[:, some])
            first, at = first + size, at + width * n_bytes

    def _look(self, ids: pa.Array, texts: pa.Array, lengths: np.ndarray, bitmaps: np.ndarray) -> None:
        may = self._bounds(bitmaps, lengths) >= self.least[:, None]
        may &= ids.is_valid().to_numpy(zero_copy_only=False)
        read = np.flatnonzero(may.any(axis=0))
        if not len(read):
            return
        scores = self._scores(texts.take(pa.array(read)).cast(pa.large_string()), lengths[read])
        good = may[:, read] & (scores >= self.least[:, None])
        names = ids.take(pa.array(read)).to_numpy()
        for item in np.flatnonzero(good.any(axis=1)).tolist():
            score = np.concatenate([self.found[item][0], scores[item, good[item]]])
            name = np.concatenate([self.found[item][1], names[good[item]]])
            order = np.lexsort((name, -score))[: self.best]
            self.found[item] = score[order], name[order]
            if len(order) == self.best:
                self.least[item] = score[order[-1]]


def search(index: DataFrame, items: DataFrame, best: int, *, item: str = "item_id", text: str = "text") -> DataFrame:
    """The ``best`` texts of an index for each item: ``item``, rank (from 1), doc_id and score.

    An item's score for a text sums, over the distinct terms of the item, the term's weight (the higher,
    the fewer texts hold it) times a share that grows with the term's number in the text and falls with
    the text's length. Equal scores are ordered by ascending identifier, and those of 0 are left out.

    Signatures say which terms a text may hold, and how often at most. This bounds its score from above;
    a text is read and scored exactly unless its bound is below the scores of ``best`` texts that the
    same task has found already. The result is therefore that of scoring all texts. Items are sent to the
    executors in blocks of about half a million terms, each of which takes a pass over the index.
    """
    size = index.agg(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))).alias("docs"),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms"),
    ).first()
    n_docs, n_terms = size["docs"] or 0, size["terms"] or 0
    wanted = stored(item_terms(items, item, text))
    held = index.select(F.explode(F.arrays_zip("terms", "held")).alias("x")).select("x.terms", "x.held")
    held = held.join(wanted.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi").groupBy("terms").agg(F.sum("held").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weighted = stored(wanted.join(held, F.col("term") == F.col("terms")).select("item", "term", weight.alias("weight")))
    n_blocks = weighted.count() // BLOCK_TERMS + 1
    kind, found = dict(weighted.dtypes)["item"], None
    for block in range(n_blocks):
        part = weighted.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block)
        rows = part.toArrow()
        names = rows.column("item").combine_chunks().dictionary_encode()
        numbers = names.indices.fill_null(len(names.dictionary)).to_pylist()
        terms = sorted(zip(numbers, rows.column("term").to_pylist(), rows.column("weight").to_pylist(), strict=True))
        hits = _best(index, terms, pa.concat_arrays([names.dictionary, pa.nulls(1, names.dictionary.type)]), n_docs, n_terms, best, kind)
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item), "rank", "doc_id", "score")


def _best(index: DataFrame, terms: list, names: pa.Array, n_docs: int, n_terms: int, best: int, kind: str) -> DataFrame:
    """Each task's best texts for a block of items."""
    shared, key = index.sparkSession.sparkContext.broadcast((terms, names)), uuid.uuid4().hex
    columns = ["ids", "texts", "lengths", "sizes", "widths", "slices"]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, names = shared.value
        if not terms:
            return
        task = made_once(key, lambda: Search(terms, n_docs, n_terms, best)).anew()
        for batch in batches:
            for i in range(len(batch)):
                task.add({c: batch.column(c)[i].as_py() if c == "slices" else batch.column(c)[i].values for c in columns})
        sizes = [len(score) for score, _ in task.found]
        owner = np.repeat(task.items, sizes)
        score, doc = (np.concatenate(x) for x in zip(*task.found, strict=True))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(owner)), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])

    return index.select(*columns).mapInArrow(look, f"item {kind}, doc_id long, score long")
