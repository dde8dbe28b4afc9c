"""Near-duplicate documents: SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import LOWER_SPACED, raw, slices
from emporium.llm.components import components
from emporium.llm.storage import stored

SEED = 42
CROWDED = 4096
AT_ONCE = 1 << 16


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash (long) of a text's word shingles.

    Words are separated by ASCII white space, and ASCII capitals count as small letters. A shingle is
    ``shingle`` consecutive words, hashed with XXH64; a shorter text is one shingle. Repeated shingles
    count as often as they occur. A bit is set if it is in over half of the hashes. A null text and
    one without words have the fingerprint zero.
    """

    @F.arrow_udf("long")
    def sign(texts: pa.Array) -> pa.Array:
        found = []
        for _, part in slices(texts):
            data, offsets = raw(part)
            data = data.translate(LOWER_SPACED)
            found.extend(_signed(data[a:b].split(), shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return sign(text)


def _signed(words: list[bytes], shingle: int) -> int:
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    line, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])
    ends = starts[min(shingle, len(words)) :] - 1
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, AT_ONCE):
        cuts = zip(starts[i : min(i + AT_ONCE, n)].tolist(), ends[i : i + AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], SEED) for a, b in cuts], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one leaves out all differing bits of any pair within ``radius``.

    Each bit has a vector of ``radius + 1`` bits, and each non-zero vector v gives the mask of those
    bits whose vector has an odd product with v. The vectors of up to ``radius`` bits span less than
    the whole space, so some v is orthogonal to them all.
    """
    size = radius + 1
    return [sum(1 << bit for bit in range(64) if ((bit % (1 << size)) & v).bit_count() % 2) for v in range(1, 1 << size)]


def finer_masks(mask: int, radius: int, parts: int = 8) -> list[int]:
    """Masks that add to ``mask`` all but ``radius`` of ``parts`` equal shares of the bits it leaves out.

    A pair within ``radius`` that agrees under ``mask`` also agrees under one of these.
    """
    free = [bit for bit in range(64) if not mask >> bit & 1]
    shares = [sum(1 << bit for bit in free[i::parts]) for i in range(parts)]
    return [mask | sum(kept) for kept in combinations(shares, parts - radius)]


def _signed_long(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints ``print`` exactly as all pairs within ``radius`` would.

    Covering locality-sensitive hashing: for each of ``2 ** (radius + 1) - 1`` masks, fingerprints that
    agree under it share a bucket, so every pair within the radius meets in some bucket. A bucket
    returns a link from each fingerprint to the smallest of its group, not all pairs. Buckets of over
    ``CROWDED`` fingerprints are dealt again by finer masks that still miss no pair and leave out so few
    bits that no bucket can be larger than that (for a radius of 3).
    """
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed_long(m))).alias("key")) for i, m in enumerate(masks)])
    dealt = prints.select("print", F.inline(tables))
    sizes = dealt.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"))
    crowded = stored(sizes.where(F.col("n") > CROWDED).select("mask", "key"))
    if not crowded.isEmpty():
        finer = [(i, len(masks) + i * 1000 + j, _signed_long(m)) for i, mask in enumerate(masks) for j, m in enumerate(finer_masks(mask, radius))]
        finer = F.broadcast(prints.sparkSession.createDataFrame(finer, "mask int, finer int, bits long"))  # a fixed number of rows
        again = dealt.join(crowded, ["mask", "key"], "left_semi").join(finer, "mask")
        again = again.select("print", F.col("finer").alias("mask"), F.col("print").bitwiseAND(F.col("bits")).alias("key"))
        dealt = dealt.join(crowded, ["mask", "key"], "left_anti").unionByName(again)
    ordered = dealt.repartition("mask", "key").sortWithinPartitions("mask", "key", "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in ("mask", "key", "print")])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            same = (rows[:2] == rows[:2, -1:]).all(0)
            cut = len(same) - int(same[::-1].argmin()) if not same.all() else 0  # the last bucket may go on
            rest = rows[:, cut:]
            yield linked(rows[:, :cut], radius)
        if rest is not None:
            yield linked(rest, radius)

    return ordered.mapInArrow(link, "a long, b long")


def linked(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links of whole buckets; the rows are mask, key and fingerprint, in order."""
    bucket = np.cumsum(np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(0)])[: rows.shape[1]])
    prints, root = rows[2].view(np.uint64), np.arange(rows.shape[1])
    at, step = np.arange(rows.shape[1]), 1
    while len(at := at[at + step < len(root)]) and len(at := at[bucket[at] == bucket[at + step]]):
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= radius]
        while len(close):
            one, other = root[close], root[close + step]
            close = close[one != other]
            np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
            while (root != root[root]).any():
                root = root[root]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(rows[2, moved]), pa.array(rows[2, root[moved]])], ["a", "b"])


def near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns one row per document: ``id``, fingerprint (16 hex digits), component_id (the smallest
    identifier in its group, its own if it is alone). Links are found between distinct fingerprints, so
    any number of equal texts costs as much as one. Documents without an identifier belong to groups but
    never name one, unless no member has one. Other columns are not read.
    """
    signed = stored(docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle).alias("print")))
    prints = stored(signed.groupBy("print").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")))
    found = components(links(prints.select("print"), radius))
    members = found.union(found.select("root", "root").distinct()).toDF("print", "root")
    least = members.join(prints, "print").groupBy("root").agg(F.min("least").alias("component_id"))
    grouped = stored(members.join(least, "root").select("print", "component_id"))
    copied = prints.where("n > 1").join(grouped, "print", "left_anti").select("print", F.col("least").alias("component_id"))
    named = stored(grouped.union(copied))
    return signed.join(named, "print", "left").select(
        F.col("id").alias(id),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
