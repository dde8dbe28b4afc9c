"""Pieces, token counts and token files against the libraries that define the vocabularies."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm import pieces, token_files
from emporium.llm.arrow_text import chunks
from emporium.llm.shipping import ship_package
from emporium.llm.storage import shared_folder
from emporium.llm.token_counts import token_count

BYTE_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "  ", "\n", "Hello world", " leading", "trailing ", "two  spaces", "tab\t tab", "line \n line\n\nend", "it's we'll 12345 67",
    "a<|endoftext|>b <|endoftext|> c", "no break  wide", "naïve Ünïcode 日本語 テキスト 🎉🎉", "zero\x00 byte \x00", "\x1c \x1d x", "▁ literal ▁▁ sign",
    "x" * 5000, "word " * 20000, "é ‍", "﻿ mark", "a\r\n b",
]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int").repartition(3)


def test_chunks_join_to_the_text():
    coded, ends = chunks(pa.array([t or "" for t in TEXTS], pa.large_string()))
    parts, start = coded.to_pylist(), 0
    for text, end in zip(TEXTS, ends.tolist(), strict=True):
        assert "".join(parts[start:end]) == (text or "")
        start = end


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(BYTE_PAIRS)
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    assert {r[0]: r[1] for r in docs.select("doc_id", token_count(F.col("text"), BYTE_PAIRS)).collect()} == want


def test_token_files_hold_every_document_in_order(spark, docs):
    library = Tokenizer.from_file(BYTE_PAIRS)
    index = token_files.write_tokens(docs, shared_folder(spark), BYTE_PAIRS, end_id=2)
    want, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_tokens(index).collect())) == want
    by_uri = token_files.write_tokens(docs, f"file://{shared_folder(spark)}", BYTE_PAIRS, end_id=2)
    read = token_files.read_tokens(by_uri)
    assert sorted(map(tuple, read.collect())) == want
    assert read.rdd.getNumPartitions() > 1
    nobody = token_files.write_tokens(docs.limit(0), shared_folder(spark), BYTE_PAIRS, end_id=2)
    assert token_files.read_tokens(nobody).collect() == []


def test_remembered_chunks_give_the_ids_of_the_library():
    """Also when the memory is full, and for texts that end in white space or special strings."""
    library = Tokenizer.from_file(BYTE_PAIRS)
    for limit, together in ((1_000_000, 500), (20, 3), (0, 1)):
        table = token_files.ChunkTable(BYTE_PAIRS, limit, together)
        for texts in (TEXTS, TEXTS[5:12], TEXTS[::-1], []):
            ids, ends = table(pa.array([t or "" for t in texts], pa.large_string()))
            found = [part.tolist() for part in np.split(ids, ends)][: len(texts)]
            assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pieces_restore_every_text(docs):
    encoded = docs.select("text", pieces.encoded(F.col("text"), WORD_PIECES).alias("ids"))
    for row in encoded.select("text", "ids", pieces.decoded(F.col("ids"), WORD_PIECES).alias("back")).collect():
        assert row.back == (row.text or "")
        assert bool(row.ids) == bool(row.text)


def test_segmentation_has_the_best_score():
    """Against a plain search over all cuts of short texts."""
    coder, library = pieces.coder(WORD_PIECES), sentencepiece.SentencePieceProcessor(model_file=WORD_PIECES)
    scores = {library.id_to_piece(i).replace("▁", " "): library.get_score(i) for i in range(3, library.vocab_size()) if not library.is_byte(i)}
    for text in (" the", " hello", " Straße", " unhappiness", " xyzzy!", " 2024-01", " naïvely"):
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[start] + scores.get(text[start:end], -np.inf) for start in range(end))
        ids = coder.segment(text)
        assert np.isclose(sum(library.get_score(i) for i in ids), best[-1])
        assert b"".join(coder.written[i] for i in ids).decode() == text
