"""Cutting Arrow text columns into words and chunks, many documents at a time."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

#: Byte maps that keep lengths: ASCII capitals to small letters, separators to spaces.
LOWER = bytes(range(256)).lower()
LOWER_SPACED = bytes(0x20 if b in b"\t\n\x0b\x0c\r" else b for b in LOWER)
LOWER_ALNUM = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: White space, in Unicode's sense, followed by a space; or the character that marks cuts below.
_RUN = "[\\s\x0b\x1c-\x1f\x85\xa0  -     　] |\x00"


def slices(text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``limit`` bytes, each with the position of its first text.

    Nulls become empty texts. A text longer than the limit is never cut.
    """
    text = text.cast(pa.large_string()).fill_null("")
    sums = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False)) // limit
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(sums)) + 1).tolist(), len(text)]):
        if end > start:
            yield start, text.slice(start, end - start)


def by_slice(text: pa.Array, function: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply ``function`` to one slice after another and join the results."""
    found = [function(part).cast(kind) for _, part in slices(text)]
    return pa.concat_arrays(found) if found else pa.array([], kind)


def after_space(text: pa.LargeStringArray) -> pa.LargeStringArray:
    """Each text with a space before it."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return pc.binary_join_element_wise(space, text, nothing)


def raw(text: pa.LargeStringArray) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which texts start and end."""
    _, offsets, data = text.buffers()
    ends = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    return (data.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes() if data else b""), ends - ends[0]


def words(text: pa.LargeStringArray, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words in order, dictionary-encoded, and for each text the position after its last word.

    ``table`` maps bytes and turns separators into spaces.
    """
    data, offsets = raw(text)
    mapped = pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(offsets), pa.py_buffer(data.translate(table)))
    lists = pc.split_pattern(mapped, " ")
    flat, ends = lists.flatten(), np.asarray(lists.offsets)[1:] - lists.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return flat.filter(full).dictionary_encode(), before[ends]


def chunks(text: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """All texts cut before each space that follows another character than white space.

    Neither byte-level nor sentence-piece tokens reach across such a cut, so chunks can be encoded
    one by one. Returns the chunks in order, dictionary-encoded, and for each text the position
    after its last chunk.
    """
    lists = pc.split_pattern(pc.replace_substring(text, " ", "\x00 "), "\x00")
    flat, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    odd = pc.match_substring_regex(text, _RUN).to_numpy(zero_copy_only=False)
    if odd.any():
        again = [_BEFORE_SPACE.split(x) for x in text.filter(pa.array(odd)).to_pylist()]
        owner = np.repeat(np.arange(len(text)), counts)
        rest = ~odd[owner]
        counts = counts.copy()
        counts[odd] = [len(x) for x in again]
        owner = np.concatenate([owner[rest], np.repeat(np.flatnonzero(odd), counts[odd])])
        flat = pa.concat_arrays([flat.filter(pa.array(rest)), pa.array([c for x in again for c in x], flat.type)])
        flat = flat.take(pa.array(np.argsort(owner, kind="stable")))
    return flat.dictionary_encode(), np.cumsum(counts)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, whose values end before ``ends``."""
    return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[np.concatenate([[0], ends])])


class ChunkIds:
    """Encodes texts by their chunks, each distinct chunk once while it is remembered.

    ``encode`` gives the ids of each of a list of chunks. Beyond ``limit`` chunks, only those of the texts at
    hand are remembered.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 800_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def __call__(self, text: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and for each text the position after its last id."""
        coded, ends = chunks(text)
        distinct = coded.dictionary.to_pylist()
        new = [c for c in distinct if c not in self.known]
        if len(self.known) + len(new) > self.limit:  # what these texts share with earlier ones is frequent
            self.known = {c: self.known[c] for c in distinct if c in self.known}
        for c, ids in zip(new, self.encode(new), strict=True):
            self.known[c] = array("I", ids).tobytes()
        packed = [self.known[c] for c in distinct]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids, codes = np.frombuffer(b"".join(packed), np.uint32), coded.indices.to_numpy()
        taken = lengths[codes]
        after = np.cumsum(taken)
        first = np.cumsum(lengths) - lengths
        out = ids[np.repeat(first[codes] - after + taken, taken) + np.arange(after[-1] if len(after) else 0)]
        return out, np.concatenate([[0], after])[ends]
