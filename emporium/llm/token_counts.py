"""Token counts of whole texts, without listing the tokens."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm.arrow_text import by_slice, chunks, sums


class PreTokenCounts:
    """Counts the tokens of each distinct pre-token once and remembers the counts.

    Texts are cut before single spaces. A byte-level tokenizer splits there as well, so the counts of
    the parts add up to that of the text. Beyond ``limit`` counts, only those of the texts at hand stay.
    """

    def __init__(self, tokenizer: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer, self.limit, self.known = Tokenizer.from_file(tokenizer), limit, {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, text: pa.LargeStringArray) -> pa.Array:
        """Tokens of each text: its pre-token frequencies joined to the counts, and summed."""
        coded, ends = chunks(text)
        distinct = coded.dictionary.to_pylist()
        new = [c for c in distinct if c not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known = {c: self.known[c] for c in distinct if c in self.known}
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, found), strict=True))
        counts = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return pa.array(sums(counts[coded.indices.to_numpy()], ends))


@lru_cache(maxsize=1)
def _counts(tokenizer: str) -> PreTokenCounts:
    return PreTokenCounts(tokenizer)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens (long) of a text column under a byte-level tokenizer file; 0 for a null text.

    No special tokens are added; those written in a text count as the tokenizer reads them. Every
    executor must be able to open the file.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return by_slice(texts, _counts(tokenizer), pa.int64())

    return count(text)
