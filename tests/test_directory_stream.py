"""Structured Streaming ingest of a landing folder of real JSON-lines files."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from emporium.operators.scd import END, START
from emporium.plans.generate import generate_retail_data


def _write(folder: str, name: str, lines: list) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for x in lines:
            fh.write((x if isinstance(x, str) else json.dumps(x)) + "\n")


def test_line_numbers_across_splits(spark):
    from emporium.sources.landing import read_landing_directory

    folder = tempfile.mkdtemp(prefix="emporium-splits-")
    # Invented lines; each one records its own position so the numbering can be checked.
    _write(folder, "big.json", [{"pos": i, "pad": "x" * 40} for i in range(1, 401)])
    _write(folder, "small.json", [{"pos": i} for i in range(1, 4)])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = read_landing_directory(spark, folder, ingested_at="2025-01-01 00:00:00")
        assert lines.rdd.getNumPartitions() > 1
        rows = lines.select("file_path", "line_number", F.get_json_object("value", "$.pos").cast("int").alias("pos"))
        bad = rows.where(F.col("line_number") != F.col("pos")).count()
        assert bad == 0 and rows.count() == 403
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
