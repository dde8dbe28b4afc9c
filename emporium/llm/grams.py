"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emporium.llm.arrow_text import after_space, raw, slices


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_rows(text: pa.Array, rows: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts in groups of at most ``rows``: first text, number of texts, letters, and whose they are.

    Letters are code points in lower case. Every run of other characters becomes one space, and a space
    stands before each text.
    """
    for first, part in slices(text, 1 << 20):
        for start in range(0, len(part), rows):
            group = part.slice(start, rows)
            spaced = pc.utf8_lower(after_space(group))
            codes = np.frombuffer(raw(spaced)[0].decode().encode("utf-32-le"), np.uint32)
            owner = np.repeat(np.arange(len(group)), pc.utf8_length(spaced).to_numpy(zero_copy_only=False))
            letter = _is_letter()[codes]
            begins = np.concatenate([[True], owner[1:] != owner[:-1]])
            kept = letter | begins | np.concatenate([[True], letter[:-1]])
            yield first + start, len(group), np.where(letter, codes, 32)[kept].astype(np.uint32), owner[kept]


def hashed(letters: np.ndarray, owner: np.ndarray, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's n-grams as numbers of ``bits`` bits, with the text they belong to."""
    m = len(letters) - n + 1
    if m <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    h = np.full(m, n, np.uint32)
    for k in range(n):
        h = h * np.uint32(0x01000193) + letters[k : k + m]
    h ^= h >> np.uint32(15)
    h = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    within = owner[:m] == owner[n - 1 :]
    return h[within].astype(np.int64), owner[:m][within]
