"""Encoding text into the pieces of a sentence-piece vocabulary, and decoding it again."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.llm.arrow_text import ChunkIds, after_space, slices


class PieceCoder:
    """The segmentation of a text with the highest sum of its pieces' scores.

    An Aho-Corasick automaton over all pieces reads a text once. At each position it follows its
    output links to every piece that ends there, longest first, and each relaxes the best score of the
    position. A character without a piece of its own may also become one piece for each of its UTF-8
    bytes, at a score below that of any piece, so decoding restores every text exactly.
    """

    def __init__(self, model: str):
        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        self.automaton, self.byte_ids, self.letters = ahocorasick.Automaton(), {}, set()
        self.written = [b""] * pieces.vocab_size()
        lowest = 0.0
        for i in range(pieces.vocab_size()):
            if pieces.is_byte(i):
                byte = int(pieces.id_to_piece(i)[3:5], 16)
                self.byte_ids[byte], self.written[i] = i, bytes([byte])
            elif not (pieces.is_unknown(i) or pieces.is_control(i) or pieces.is_unused(i)):
                piece, score = pieces.id_to_piece(i).replace("▁", " "), pieces.get_score(i)
                if " " in piece.lstrip(" "):
                    raise ValueError(f"{model}: the piece {piece!r} reaches over the end of a word")
                self.automaton.add_word(piece, (len(piece), score, i))
                self.written[i], lowest = piece.encode(), min(lowest, score)
                if len(piece) == 1:
                    self.letters.add(piece)
        if len(self.byte_ids) < 256:
            raise ValueError(f"{model} lacks pieces for single bytes")
        self.automaton.make_automaton()
        self.as_bytes = lowest - 10
        self.encode = ChunkIds(lambda chunks: [self.segment(c) for c in chunks], limit=300_000)

    def segment(self, text: str) -> list[int]:
        """Ids of the best pieces of ``text``, in which a space is a letter like any other."""
        n, done = len(text), 0
        best, piece, start = [0.0] * (n + 1), [-1] * (n + 1), list(range(-1, n))

        def open_up_to(end: int) -> None:
            for at in range(done + 1, end + 1):
                best[at] = best[at - 1] + self.as_bytes if text[at - 1] not in self.letters else -np.inf

        for last, (length, score, i) in self.automaton.iter(text):
            end = last + 1
            if end > done:
                open_up_to(end)
                done = end
            total = best[end - length] + score
            if total > best[end]:
                best[end], piece[end], start[end] = total, i, end - length
        open_up_to(n)
        ids, end = [], n
        while end:
            ids.extend([piece[end]] if piece[end] >= 0 else [self.byte_ids[b] for b in reversed(text[end - 1].encode())])
            end = start[end]
        return ids[::-1]


@lru_cache(maxsize=1)
def coder(model: str) -> PieceCoder:
    """The coder of a model file, read once in each worker."""
    return PieceCoder(model)


def encoded(text: Column, model: str) -> Column:
    """Piece ids (array of int) of a text column; a null text has none, like an empty one.

    ``model`` is a sentence-piece file with byte pieces that every executor can open. As usual for
    such vocabularies, a text is read as if a space stood before it.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = []
        for _, part in slices(texts):
            spaced = pc.if_else(pc.equal(part, ""), part, after_space(part))
            ids, ends = coder(model).encode(spaced)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            found.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def pieces_at_once(lists: pa.Array, lengths: np.ndarray, limit: int = 1 << 22) -> Iterator[pa.Array]:
    """Runs of whole lists of about ``limit`` ids."""
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // limit)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(lists)]):
        yield lists.slice(start, end - start)


def decoded(ids: Column, model: str) -> Column:
    """The text of a column of piece ids; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        written, texts = pa.array(coder(model).written, pa.binary()), []
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        for part in pieces_at_once(lists.fill_null([]), lengths):
            offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(part).to_numpy(zero_copy_only=False))])
            pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), written.take(part.flatten()))
            texts.extend(x[1:].decode(errors="replace") for x in pc.binary_join(pieces, b"").to_pylist())
        return pa.array(texts, pa.string())

    return decode(ids)
