"""Landing-area readers.

A landing area holds, per entity, the JSON-lines files delivered by the source
systems, plus a listing of those files with their modification time, size and
the time the warehouse picked them up. Two layouts are supported:

- **Feed tables** (``<dir>/customer_feed.parquet`` ... and ``landing_files.parquet``):
  every delivered line is a row ``(file_path, line_number, value)`` and the
  listing is a table. This is how a landing zone looks once file notifications
  and raw lines have been captured into tables.
- **A directory of JSON-lines files**, read with ``spark.read.text`` and the
  ``_metadata`` columns of the file source (see :func:`read_landing_directory`).

Both produce the same *landed lines* shape consumed by the ingest step:
``file_path, line_number, value, ingested_at, file_modified_at, file_size_bytes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.sources.entities import Entity

LANDED_COLUMNS = ("file_path", "line_number", "value", "ingested_at", "file_modified_at", "file_size_bytes")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one stored input table."""
    return spark.read.parquet(table_path(data_dir, name))


def landing_files(spark: SparkSession, data_dir: str, entity: Entity | None = None) -> DataFrame:
    """The listing of landing files, optionally restricted to one entity."""
    df = read_table(spark, data_dir, "landing_files")
    if entity is not None:
        df = df.where(F.col("entity") == F.lit(entity.name))
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a scan at least one partition per core before CPU-heavy parsing.

    A feed stored as a few large unsplittable row groups would otherwise be
    parsed by a handful of tasks. A scan that already has enough partitions
    (any large input) is returned as it is, so no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    # Hash partitioning on the line's identity: deterministic on retry without
    # the sort a round-robin repartition needs, and even, since the pair is unique.
    return df.repartition(target, "file_path", "line_number")


def attach_listing(lines: DataFrame, files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Give every line the listing facts of its file, and the ``carry`` columns of the listing.

    The listing is small next to the lines (one row per file); Catalyst
    broadcasts it when its size estimate is under the broadcast threshold and
    falls back to a sort-merge join when it is not.
    """
    listing = files.select("file_path", "ingested_at", "file_modified_at", "file_size_bytes", *carry)
    return lines.join(listing, "file_path", "inner").select(*LANDED_COLUMNS, *carry)


def landed_lines(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    files: DataFrame | None = None,
    paths: list[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Lines of the entity's landed files (all files, or those in ``files``).

    ``paths``, when given, names the same files explicitly; the filter is
    pushed into the feed scan, so a refresh of a few new files skips the row
    groups of every other file instead of reading the whole feed.
    """
    listing = files if files is not None else landing_files(spark, data_dir, entity)
    lines = read_table(spark, data_dir, entity.feed_table).select("file_path", "line_number", "value")
    if paths is not None:
        lines = lines.where(F.col("file_path").isin(paths))
    return attach_listing(spread(lines), listing, carry)


def number_lines(raw: DataFrame) -> DataFrame:
    """Add 1-based ``line_number`` within each file to lines read by the text source.

    ``raw`` carries ``file_path``, ``_block`` (the byte offset where the line's
    input split starts) and ``_pos`` (``monotonically_increasing_id``, which
    grows in read order inside a split). A line's number is the count of lines
    in the file's earlier splits plus its position in its own split. Only the
    small per-split table (one row per split) is windowed by file, so a single
    very large file is numbered by as many tasks as it has splits.
    """
    splits = raw.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = F.sum("_n").over(Window.partitionBy("file_path").orderBy("_block")) - F.col("_n")
    offsets = splits.select("file_path", "_block", "_first", earlier.alias("_offset"))
    numbered = raw.join(offsets, ["file_path", "_block"])
    line = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return numbered.withColumn("line_number", line).drop("_block", "_pos", "_first", "_offset")


def read_landing_directory(spark: SparkSession, path: str, ingested_at=None) -> DataFrame:
    """Landed lines from a directory of JSON-lines files.

    ``file_path``, ``file_modified_at`` and ``file_size_bytes`` come from the
    file source's hidden ``_metadata`` column; ``ingested_at`` is the given
    value or the query's ``current_timestamp()``; line numbers come from
    :func:`number_lines`.
    """
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("_metadata.file_size").alias("file_size_bytes"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return number_lines(raw).select(
        "file_path", "line_number", "value", ts.alias("ingested_at"), "file_modified_at", "file_size_bytes"
    )
