"""One job per operator: each reads the tables of a folder and returns a result row for every document.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables documents (doc_id, text,
lang, source), labels (doc_id, toxic) and benchmark (item_id, text). Vocabulary files are read from the
folder that the environment variable TOKENIZER_DIR names, unless ``tokenizers`` is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import byte_pairs, decontaminate, language, lattice_lm, pieces, signatures, toxicity
from emporium.llm.collocations import collocations
from emporium.llm.exact_dedup import identical_texts
from emporium.llm.pseudonyms import pseudonymised
from emporium.llm.shipping import ship_package
from emporium.llm.simhash import near_duplicates
from emporium.llm.storage import shared_folder
from emporium.llm.token_counts import token_count
from emporium.llm.token_files import read_tokens, write_tokens

BYTE_PAIRS = "byte_bpe_50k.json"
WORD_PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _fold(n: int) -> Column:
    """A document's fold from 0 to ``n - 1``, by its identifier alone."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def _in_fold(n: int, fold: int) -> Column:
    return F.coalesce(_fold(n) == fold, F.lit(False))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with identical text: the one with the largest identifier."""
    return identical_texts(_table(spark, data_dir, "documents"), keep="largest")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(_fold(5) != 0))
    scored = docs.select("doc_id", _in_fold(5, 0).alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again."""
    model = _vocabulary(tokenizers, WORD_PIECES)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", pieces.encoded(F.col("text"), model).alias("piece_ids"))
    restored = pieces.decoded(F.col("piece_ids"), model) == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), restored.alias("restored"), "piece_ids")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    The key is the setting ``spark.emporium.pseudonym.key``. Without one, a random key is used, so that
    pseudonyms are linked within this result only.
    """
    key = key or spark.conf.get("spark.emporium.pseudonym.key", None) or uuid.uuid4().hex
    return pseudonymised(_table(spark, data_dir, "documents"), key)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_passages(docs, _table(spark, data_dir, "benchmark"), "found")
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"), F.col("found.items").alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", _in_fold(4, 2).alias("held_out"), language.identified(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    counted = _table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), _vocabulary(tokenizers, BYTE_PAIRS)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_likelihoods(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Log-probability of every document under language models learned outside fold 1 of 5."""
    docs = _table(spark, data_dir, "documents")
    scored = lattice_lm.scored(docs, _fold(5) != 1, _vocabulary(tokenizers, WORD_PIECES))
    return scored.select("doc_id", _in_fold(5, 1).alias("held_out"), *scored.columns[1:])


def token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the corpus as token files and return what they hold of every document."""
    docs = _table(spark, data_dir, "documents")
    return read_tokens(write_tokens(docs, folder or shared_folder(spark), _vocabulary(tokenizers, BYTE_PAIRS), end_id=2))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in steps of up to 3 bits."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=3)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words belong together most."""
    return collocations(_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by the terms that they share."""
    index = signatures.indexed(_table(spark, data_dir, "documents"))
    return signatures.search(index, _table(spark, data_dir, "benchmark"), best=50)


def document_byte_pairs(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair tokens and of the text that they give again."""
    vocabulary = _vocabulary(tokenizers, BYTE_PAIRS)
    docs = _table(spark, data_dir, "documents").select("doc_id", byte_pairs.encoded(F.col("text"), vocabulary).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_pairs.packed(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
