"""From raw documents to training sequences, one stage after another.

A stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with their columns
unchanged; the last one returns piece ids. ``run`` writes what each stage returns to shared storage, and
the next stage reads that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontaminate, language, pieces
from emporium.llm.exact_dedup import identical_texts
from emporium.llm.shipping import ship_package
from emporium.llm.simhash import near_duplicates
from emporium.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null texts and those without letters go."""
    ship_package(spark)
    return docs.where(~language.identified(docs, language.fit(docs))["rejected"])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest identifier."""
    copies = identical_texts(docs).where(~F.col("kept")).select(F.col("doc_id").alias("copy"), "text_sha256")
    same = (docs["doc_id"] == copies["copy"]) & (F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == copies["text_sha256"])
    return docs.join(copies, same, "left_anti")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest identifier."""
    ship_package(spark)
    groups = near_duplicates(docs, shingle=3, radius=3)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of benchmark items.

    An item may be as short as one common word, so shorter passages count only where they make up most
    of a document.
    """
    ship_package(spark)
    found = "passages"
    while found in docs.columns:
        found += "_"
    checked = decontaminate.with_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), found)
    long = F.exists(f"{found}.spans", lambda s: s["end"] - s["start"] >= 10)
    n_hit = F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return checked.where(~long & (n_hit * 2 <= F.col(f"{found}.n_words"))).select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document: doc_id, piece_ids."""
    ship_package(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", pieces.encoded(F.col("text"), model).alias("piece_ids"))


STAGES = [
    ("language", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("encoding", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
