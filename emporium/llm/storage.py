"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Path of a new folder, not yet made, below ``spark.checkpoint.dir``.

    Where that setting is missing, the session's checkpoint directory is used. A purely local
    session that has neither gets a temporary folder as its checkpoint directory.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="emporium-checkpoints-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later jobs read the table instead of computing ``df`` again, and an executor that is lost takes
    no part of it away. The files live as long as other checkpoint files do.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
