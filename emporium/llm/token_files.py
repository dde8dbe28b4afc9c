"""Token ids of a corpus as flat binary files that can be memory-mapped."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm.arrow_text import chunks, slices
from emporium.llm.storage import stored

SHARD = "shard int, file string, width int, n_docs long, n_tokens long"
BUFFER = 1 << 20


def _gathered(ids: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a table of id lists that lie behind one another, in the same form."""
    lengths = np.diff(ends, prepend=0)
    taken = lengths[rows]
    after = np.cumsum(taken)
    return ids[np.repeat((ends - lengths)[rows] - after + taken, taken) + np.arange(taken.sum())], after


class ChunkTable:
    """Token ids of texts under a byte-level tokenizer, each distinct chunk encoded once while remembered.

    New chunks are encoded joined, since no token reaches across their ends, and the ids are told apart
    by the number of bytes that each stands for. Beyond ``limit`` chunks, only those stay that the texts
    at hand share with earlier ones.
    """

    def __init__(self, tokenizer: str, limit: int = 800_000, together: int = 500):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.reader, self.limit, self.together = Tokenizer.from_file(tokenizer), limit, together
        self.reader.no_truncation()
        self.reader.no_padding()
        vocabulary = self.reader.get_vocab(with_added_tokens=True)
        self.written = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.written[i] = len(token)  # one character for each byte
        for i, token in self.reader.get_added_tokens_decoder().items():
            self.written[i] = len(token.content.encode())
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _encoded(self, texts: list[str]) -> np.ndarray:
        found = self.reader.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.empty(0, np.uint32), *(np.array(x.ids, np.uint32) for x in found)])

    def _learn(self, new: list[str]) -> None:
        """Add chunks to the table; those at whose ends white space could run together are encoded alone."""
        joined = [c for c in new if c[:1] == " " and not c[-1].isspace()]
        alone = [c for c in new if c[:1] != " " or c[-1].isspace()]
        ids = self._encoded(["".join(joined[i : i + self.together]) for i in range(0, len(joined), self.together)] + alone)
        added = joined + alone
        want = np.cumsum(np.fromiter((len(c.encode()) for c in added), np.int64, len(added)))
        reached = np.cumsum(self.written[ids])
        ends = np.searchsorted(reached, want, "right")
        if not np.array_equal(np.concatenate([[0], reached])[ends], want):
            raise ValueError("the tokenizer does not keep the bytes of a text")
        self.known.update(zip(added, range(len(self.ends), len(self.ends) + len(added)), strict=True))
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, text: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and for each text the position after its last id."""
        coded, last = chunks(text)
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        rows = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(rows < 0).tolist()
        if len(self.known) + len(new) > self.limit:
            kept = np.flatnonzero(rows >= 0)
            self.ids, self.ends = _gathered(self.ids, self.ends, rows[kept])
            self.known = {distinct[at]: row for row, at in enumerate(kept.tolist())}
            rows[kept] = np.arange(len(kept))
        self._learn([distinct[at] for at in new])
        rows[new] = [self.known[distinct[at]] for at in new]
        ids, after = _gathered(self.ids, self.ends, rows[coded.indices.to_numpy()])
        return ids, np.concatenate([[0], after])[last]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> ChunkTable:
    return ChunkTable(tokenizer)


def _located(name: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(name) if "://" in name or name.startswith("file:") else (fs.LocalFileSystem(), name)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every document's token ids, each followed by ``end_id``, in ascending order of ``id``.

    ``folder`` (a path or URI that all executors can write to) gets three files for each shard:
    ``.tokens`` with unsigned integers of 16 bits, or 32 where the vocabulary needs them; ``.offsets``
    with one more 64-bit integer than the shard has documents, where each starts and the last ends;
    and ``.ids`` with the documents' 64-bit identifiers. All are little-endian.

    Returns the index of shards: shard, file (without ending), width in bytes, n_docs, n_tokens, and
    base, the number of tokens in all shards before it. A task that is run again writes new files, and
    the index names only those of the run that counted. A null text has the end id alone. Documents
    without an identifier come first and carry the lowest 64-bit integer; those with equal identifiers
    are in the order of their texts.
    """
    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _located(folder)
        store.create_dir(path)
        file = uuid.uuid4().hex
        name = f"{path}/{file}"
        n_docs = n_tokens = 0
        with (
            store.open_output_stream(f"{name}.tokens", buffer_size=BUFFER) as tokens,
            store.open_output_stream(f"{name}.offsets", buffer_size=BUFFER) as offsets,
            store.open_output_stream(f"{name}.ids", buffer_size=BUFFER) as names,
        ):
            offsets.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                keys = batch.column(0).cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
                for first, part in slices(batch.column(1)):
                    ids, ends = _encoder(tokenizer)(part)
                    tokens.write(np.insert(ids, ends, end_id).astype(f"<u{width}").tobytes())
                    ends = ends + np.arange(1, len(ends) + 1) + n_tokens
                    offsets.write(ends.astype("<i8").tobytes())
                    names.write(keys[first : first + len(part)].astype("<i8").tobytes())
                    n_docs, n_tokens = n_docs + len(part), int(ends[-1])
        row = [TaskContext.get().partitionId(), f"{folder}/{file}", width, n_docs, n_tokens]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)], ["shard", "file", "width", "n_docs", "n_tokens"])

    ordered = docs.select(id, text).repartitionByRange(F.col(id)).sortWithinPartitions(id, text)
    shards = stored(ordered.mapInArrow(write, SHARD))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(name: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped on a file system that allows it, read otherwise."""
    store, path = _located(name)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    return np.frombuffer(store.open_input_file(path).read(), kind)


def read_tokens(index: DataFrame) -> DataFrame:
    """Documents of a written corpus: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before this one, and the checksum is over its ids as
    little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens = _mapped(f"{shard['file']}.tokens", f"<u{shard['width']}")
            offsets, ids = _mapped(f"{shard['file']}.offsets", "<i8"), _mapped(f"{shard['file']}.ids", "<i8")
            for i in range(0, len(ids), 10_000):
                cuts = offsets[i : i + 10_001]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                columns = ids[i : i + 10_000], cuts[:-1] + shard["base"], np.diff(cuts), sums
                yield pa.RecordBatch.from_arrays([pa.array(np.asarray(c), pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    readers = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the index is tiny, its files are not
    spread = index.repartition(readers, "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
