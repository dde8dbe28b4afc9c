"""Phrases whose words occur together more often than apart."""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow_text import slices, words
from emporium.llm.storage import stored

#: Small letters, and one sign each for what ends a piece of text and for what ends a word.
PLAIN = bytes(0x0A if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b in b" \t" else b for b in bytes(range(256)).lower())
SAME = bytes(range(256))
BLOCK_WORDS = 2_000_000
PART_BYTES = 16 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)

BLOCK = "block string, lang string, part int, mass long, keys binary, counts binary, words array<string>, codes binary"

#: Exact counts of one block's phrases that fall into one part.
COUNTED = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("size", pa.int32()), ("phrases", pa.list_(pa.string())), ("ns", pa.list_(pa.int64()))])


class Block:
    """Words of one language in order, as numbers; 0 ends a piece of text."""

    def __init__(self):
        self.numbers, self.parts = {"\n": 0}, []

    def add(self, text: pa.LargeStringArray) -> int:
        """Take over whole texts; returns the number of words and ends."""
        data = b"".join(x for t in text.cast(pa.large_binary()).to_pylist() for x in (t.translate(PLAIN), b"\n"))
        cut = pc.replace_substring(pa.LargeStringArray.from_buffers(1, pa.py_buffer(np.array([0, len(data)], np.int64)), pa.py_buffer(data)), "\n", " \n ")
        coded, _ = words(cut, SAME)
        numbers = np.fromiter((self.numbers.setdefault(w, len(self.numbers)) for w in coded.dictionary.to_pylist()), np.int32, len(coded.dictionary))
        self.parts.append(numbers[coded.indices.to_numpy()])
        return len(coded)


def _phrase_keys(names: list[str], codes: np.ndarray, lang: str, longest: int, n_parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length, where phrases start and their keys: the part of all phrases, then 32 bits within it."""
    seed = zlib.crc32(lang.encode())
    hashed = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in names), np.uint64, len(names))[codes]
    inside = codes != 0
    key, whole = hashed, inside
    for length in range(1, longest + 1):
        if length > 1:
            key = key[:-1] * FACTOR + hashed[length - 1 :]
            whole = whole[:-1] & inside[length - 1 :]
        start = np.flatnonzero(whole)
        mixed = (key[start] ^ (key[start] >> np.uint64(29))) * (FACTOR + np.uint64(2 * length))
        part = ((mixed >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
        yield start, part << np.uint64(32) | (mixed * FACTOR) >> np.uint64(32)


def _blocks(docs: DataFrame, longest: int, n_parts: int) -> DataFrame:
    """Texts in blocks of one language, each with a summary of its phrases for every part."""

    def finished(lang: str, block: Block) -> Iterator[pa.RecordBatch]:
        name, names, codes = uuid.uuid4().hex, [*block.numbers], np.concatenate(block.parts)
        keys = np.concatenate([k for _, k in _phrase_keys(names, codes, lang, longest, n_parts)])
        keys, counts = np.unique(keys, return_counts=True)
        part = (keys >> np.uint64(32)).astype(np.int32)
        firsts = np.flatnonzero(np.diff(part, prepend=-1))
        packed = lambda pack, x: pa.array([pack(of_part) for of_part in np.split(x.astype(np.uint32), firsts)[1:]], pa.binary())
        mass = np.add.reduceat(counts, firsts) if len(firsts) else counts
        n, kinds = len(firsts), [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.binary()]
        columns = [[name] * n, [lang] * n, part[firsts], mass, packed(_steps, keys), packed(_planes, counts), None, None]
        for row in (columns, [[name], [lang], None, [int((codes != 0).sum())], None, None, [names], [zlib.compress(_planes(codes), 1)]]):
            size = len(row[0])
            filled = [pa.nulls(size, kind) if x is None else x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(row, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(filled, [c.split()[0] for c in BLOCK.split(", ")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = defaultdict(Block), 0
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for _, part in slices(batch.column("text").filter(pc.equal(batch.column("lang"), lang))):
                    size += blocks[lang].add(part)
                    if size > BLOCK_WORDS:
                        for done in blocks.items():
                            yield from finished(*done)
                        blocks, size = defaultdict(Block), 0
        for done in blocks.items():
            yield from finished(*done)

    return stored(docs.mapInArrow(pack, BLOCK))


def _planes(codes: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest ones first, which compresses well."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as the differences between neighbours, which are small."""
    return _planes(np.diff(keys, prepend=np.uint32(0)))


def _keys(steps: bytes) -> np.ndarray:
    return np.cumsum(_numbers(steps), dtype=np.uint32)


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _codes(packed: bytes) -> np.ndarray:
    return _numbers(zlib.decompress(packed)).astype(np.int64)


def merged(summaries: list[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of several: at most ``capacity`` keys, their counters, and what a counter may lack.

    Counters of equal keys are added up. If too many keys are left, the largest counter beyond the
    capacity is taken from all of them. The sum of all counts, divided by ``capacity + 1``, bounds what is
    taken, so that every key which is more frequent than that stays.
    """
    keys = np.concatenate([k for k, _ in summaries])
    order = np.argsort(keys)
    keys, counters = keys[order], np.concatenate([c for _, c in summaries])[order]
    del order
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    keys, counters = keys[firsts], np.add.reduceat(counters, firsts, dtype=np.int64) if len(firsts) else counters
    if len(keys) <= capacity:
        return keys, counters, 0
    taken = int(np.partition(counters, len(keys) - capacity - 1)[len(keys) - capacity - 1])
    left = counters > taken
    return keys[left], counters[left] - taken, taken


def _survivors(blocks: DataFrame, least: int) -> DataFrame:
    """Keys in each block and part that may belong to phrases which occur ``least`` times or more."""

    def merge(group: pa.Table) -> pa.Table:
        keys = [_keys(x.as_py()) for x in group.column("keys")]
        counts = [_numbers(x.as_py()) for x in group.column("counts")]
        capacity = pc.sum(group.column("mass")).as_py() // least + 1
        known, counters, taken = merged([*zip(keys, counts, strict=True)], capacity)
        known = known[counters + taken >= least]
        kept = pa.array([np.intersect1d(k, known, assume_unique=True).tobytes() for k in keys], pa.binary())
        return pa.table({"block": group.column("block"), "part": group.column("part"), "keys": kept}).filter(pc.greater(pc.binary_length(kept), 0))

    summaries = blocks.where("part is not null").select("part", "block", "mass", "keys", "counts")
    return summaries.groupBy("part").applyInArrow(merge, "block string, part int, keys binary")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more: lang, phrase, size, n.

    ``docs`` has the columns lang and text. Also returns the number of words by language: lang, n.

    Phrases are dealt by hash over parts. A first pass sums up those of each block of texts, and the
    summaries of a part are merged with room for more counters than its phrases' number divided by
    ``least``: no frequent phrase can drop out. Each block then learns which of its phrases are left, and
    only these are counted by their words, exactly, and summed up by part.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = total // PART_BYTES + 1
    blocks = _blocks(docs, longest, n_parts)

    def count(text: pa.Table, left: pa.Table) -> pa.Table:
        found = [COUNTED.empty_table()]
        if len(text) and len(left):
            names, codes, lang = text.column("words")[0].as_py(), _codes(text.column("codes")[0].as_py()), text.column("lang")[0].as_py()
            keys = zip(left.column("part").to_pylist(), left.column("keys").to_pylist(), strict=True)
            keys = np.sort(np.concatenate([np.frombuffer(k, np.uint32) | np.uint64(p << 32) for p, k in keys]))
            written = pa.array(names, pa.string())
            for size, (start, key) in enumerate(_phrase_keys(names, codes, lang, longest, n_parts), 1):
                left_over = keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key
                start, part = start[left_over], (key[left_over] >> np.uint64(32)).astype(np.int32)
                phrase = codes[start]
                for k in range(1, size):  # number phrases by their words, one more word at a time
                    phrase = np.unique(phrase * len(names) + codes[start + k], return_inverse=True)[1]
                _, first, n = np.unique(phrase, return_index=True, return_counts=True)
                order = np.argsort(part[first], kind="stable")
                first, n = first[order], n[order]
                texts = pc.binary_join_element_wise(*[written.take(pa.array(codes[start[first] + k])) for k in range(size)], " ")
                begins = np.flatnonzero(np.diff(part[first], prepend=-1))
                lists = [pa.ListArray.from_arrays(pa.array(np.append(begins, len(first)), pa.int32()), x) for x in (texts, pa.array(n, pa.int64()))]
                same = [pa.array([x] * len(begins), kind) for x, kind in ((lang, pa.string()), (size, pa.int32()))]
                found.append(pa.table([pa.array(part[first[begins]]), *same, *lists], schema=COUNTED))
        return pa.concat_tables(found)

    def total(group: pa.Table) -> pa.Table:
        lists = group.column("phrases").combine_chunks()
        owner = pc.list_parent_indices(lists)
        rows = {"lang": group.column("lang").take(owner), "phrase": lists.flatten(), "size": group.column("size").take(owner)}
        rows = pa.table(rows | {"n": group.column("ns").combine_chunks().flatten()})
        counted = rows.group_by(["lang", "phrase", "size"], use_threads=False).aggregate([("n", "sum")])
        return counted.filter(pc.greater_equal(counted.column("n_sum"), least)).rename_columns({"n_sum": "n"}).select(["lang", "phrase", "size", "n"])

    texts = blocks.where("part is null").select("block", "lang", "words", "codes")
    counted = texts.groupBy("block").cogroup(_survivors(blocks, least).groupBy("block"))
    counted = counted.applyInArrow(count, "part int, lang string, size int, phrases array<string>, ns array<long>")
    frequent = counted.groupBy("part").applyInArrow(total, "lang string, phrase string, size int, n long")
    return stored(frequent), blocks.where("part is null").groupBy("lang").agg(F.sum("mass").alias("n"))


def _first(table: DataFrame, order: list[Column], best: int) -> DataFrame:
    """The first ``best`` rows of each language, with their rank; most others are left out before they meet."""
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    table = table.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= best)
    return table.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)


def collocations(
    docs: DataFrame, *, least: int = 10, longest: int = 3, best: int = 2000, within: int = 50, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at punctuation and line ends, and pieces into words at spaces; ASCII
    capitals count as small letters. A phrase has two to ``longest`` words of one piece and occurs ``least``
    times or more (a). Cut in two, its parts occur l and r times; the score is the lowest of
    ``1000000 * a * a / (l * r)``, rounded down, over all cuts, and of equal cuts the first counts. Phrases
    inside a longer one that makes up ``within`` percent of their number are left out. n is the number
    of words in the language. Null texts have no words, and a null language is called ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    frequent, sizes = frequent_phrases(texts, least, longest)
    phrases = frequent.where("size > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = phrases.select("lang", "phrase", "size", "n", "w", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "size", "n", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    known = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("n").cast("decimal(19,0)").alias(name))
    a = F.col("n").cast("decimal(19,0)")
    score = F.expr("(cast(1000000 as decimal(7,0)) * a * a) div (l * r)")
    scored = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).withColumn("a", a)
    scored = scored.withColumn("score", score).groupBy("lang", "phrase", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select("lang", "n", "w", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"), "size")
    inner = inner.select("lang", "n", "w", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select("lang", "n", part(F.col("start"), F.col("length")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("n")))
    kept = kept.select("lang", "phrase", F.col("n").alias("a"), F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"), F.col("cut.score").alias("score"))
    ranked = _first(kept, [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
