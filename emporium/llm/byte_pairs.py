"""Byte-pair encoding by a trie of words, and decoding."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm.arrow_text import ChunkIds, slices
from emporium.llm.pieces import pieces_at_once

MOST_PAIRS = 1_000_000

#: Texts of common characters only, and how a byte-level tokenizer cuts these into words.
COMMON = re.compile(r"[\t\n\r -~À-ÖØ-öø-ɏ]*")
WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|[\t\n\r ]+(?![^\t\n\r ])|[\t\n\r ]+")


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes follow in order from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


class WordTrie:
    """Encodes many words in one walk of their trie, so that shared beginnings are worked on once.

    The last token of a beginning follows from shorter beginnings alone: it is the one token that ends
    there and that merging would leave beside the last token of what stands before it. The walk goes
    depth first, which for words in order means from each word to the next by way of what they share.
    It carries the last tokens of all beginnings on its path, and reads a word's tokens from its end back.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = {i: len(t) for t, i in vocabulary.items()}
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        never = len(merges)
        #: Each token with all that end it (or begin it), and the rank of the merge that uses each of them up.
        self.ends = {i: [(i, never)] for i in vocabulary.values()}
        self.begins = {i: [(i, never)] for i in vocabulary.values()}
        made = set()
        for rank, (a, b) in enumerate(merges):
            left, right, token = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if token in made:
                raise ValueError(f"{a + b!r} has several merges")
            made.add(token)
            self.ends[token] = [(token, never)] + [(x, min(until, rank)) for x, until in self.ends[right]]
            self.begins[token] = [(token, never)] + [(x, min(until, rank)) for x, until in self.begins[left]]
            if not self._apart(left, right, rank):  # merging never gives this token
                del vocabulary[a + b]
        self.tokens, self.longest = vocabulary, max(map(len, vocabulary))
        self.beside: dict[tuple[int, int], bool] = {}

    def _apart(self, left: int, right: int, rank: int) -> bool:
        """Whether no merge before ``rank`` joins the end of one token to the beginning of the next."""
        for x, x_until in self.ends[left]:
            for y, y_until in self.begins[right]:
                crossing = self.ranks.get((x, y), rank)
                if crossing < rank and crossing < x_until and crossing <= y_until:
                    return False
        return True

    def _last(self, word: str, end: int, path: list[int]) -> int:
        """The last token of ``word[:end]``, given those of all shorter beginnings."""
        tokens, beside = self.tokens, self.beside
        likely = end - 1 - self.size.get(path[end - 1], 0)  # the token before this character grows by it
        for start in (likely, *range(max(0, end - self.longest), end)):
            token = tokens.get(word[start:end])
            if token is not None:
                pair = path[start], token
                apart = beside.get(pair)
                if apart is None:
                    apart = beside[pair] = not start or self._apart(*pair, len(self.ranks))
                if apart:
                    return token
        raise ValueError(f"the vocabulary has no tokens for {word[:end]!r}")

    def __call__(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of distinct words, which are written in the vocabulary's characters."""
        found, path, size, before = {}, [-1], self.size, ""
        if len(self.beside) > MOST_PAIRS:
            self.beside.clear()
        for word in sorted(words):
            shared = min(len(before), len(word))
            while not word.startswith(before[:shared]):
                shared -= 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                path.append(self._last(word, end, path))
            ids, end = [], len(word)
            while end:
                ids.append(path[end])
                end -= size[path[end]]
            found[word], before = ids[::-1], word
        return found


class BytePairs:
    """Encoder and decoder of a byte-level tokenizer file (JSON, as the tokenizers library writes it)."""

    def __init__(self, tokenizer: str):
        with open(tokenizer, encoding="utf-8") as file:
            content = json.load(file)
        split, added = content["pre_tokenizer"] or {}, content["added_tokens"]
        if content["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers that take texts as they are can be used")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that depend on what stands around them cannot be used")
        vocabulary, self.added = content["model"]["vocab"], {t["content"]: t["id"] for t in added}
        values = {sign: byte for byte, sign in enumerate(byte_signs())}
        written = {i: bytes(values[c] for c in t) for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.added.items()}
        self.written = pa.array([written.get(i, b"") for i in range(max(written) + 1)], pa.binary())
        self.signs = {byte: sign for sign, byte in values.items()}
        self.trie = WordTrie(vocabulary, [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in content["model"]["merges"]])
        self.cut = re.compile("|".join(["(?!)", *(re.escape(t) for t in sorted(self.added, key=len, reverse=True))]))
        self.split = Tokenizer.from_file(tokenizer).pre_tokenizer.pre_tokenize_str
        self.encode = ChunkIds(self._ids, limit=500_000)

    def _words(self, text: str) -> list[str]:
        """A text cut as the tokenizer cuts it; added tokens are words of their own."""
        if self.added and self.cut.search(text):
            found, start = [], 0
            for special in self.cut.finditer(text):
                found += [*self._words(text[start : special.start()]), special[0]]
                start = special.end()
            return found + self._words(text[start:])
        if COMMON.fullmatch(text):
            return WORDS.findall(text)
        return [text[start:end] for _, (start, end) in self.split(text)]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        cut = [*map(self._words, texts)]
        signed = {w: w.encode().decode("latin-1").translate(self.signs) for words in cut for w in words if w not in self.added}
        known = self.trie(set(signed.values()))
        ids = {w: known[s] for w, s in signed.items()} | {w: [i] for w, i in self.added.items()}
        return [[i for w in words for i in ids[w]] for words in cut]


@lru_cache(maxsize=1)
def coder(tokenizer: str) -> BytePairs:
    """The encoder and decoder of a tokenizer file, made once in each worker."""
    return BytePairs(tokenizer)


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column; a null or empty text has none.

    ``tokenizer`` is the JSON file of a byte-level tokenizer that every executor can open. Ids are those
    of its own library without added special tokens; special tokens written in a text are read as such.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = []
        for _, part in slices(texts):
            ids, ends = coder(tokenizer).encode(part)
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            found.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids; null or no ids give an empty text.

    Bytes that are no UTF-8, as between tokens of a cut character, become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        texts, written = [], coder(tokenizer).written
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        for part in pieces_at_once(lists.fill_null([]), lengths):
            offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(part).to_numpy(zero_copy_only=False))])
            pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), written.take(part.flatten()))
            texts.extend(x.decode(errors="replace") for x in pc.binary_join(pieces, b"").to_pylist())
        return pa.array(texts, pa.string())

    return decode(ids)


def packed(ids: Column) -> Column:
    """A column of ids as binary: each a little-endian unsigned integer of 32 bits."""

    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]) * 4
        data = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
        return pa.array([data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())

    return pack(ids)
