"""Where the stored warehouse lives, and how its tables and progress are written.

Location comes from configuration: ``spark.emporium.warehouse.root`` if set,
otherwise a folder under the session's checkpoint directory (the shared folder
the cluster names in ``spark.checkpoint.dir``). Only a local session with
neither setting gets a fresh temporary folder of its own.

Every landing area gets its own sub-folder (named by a digest of its path), and
table names can be overridden with ``spark.emporium.table.<dataset>``.

Writes follow two rules so that a job can be killed at any moment and rerun:

- a stage writes only paths it owns for the current refresh (a ``_batch=<n>``
  folder or a ``v=<n>`` snapshot) with overwrite, so a redo replaces a
  half-written attempt, and never overwrites what it reads;
- a run becomes visible only when its record is appended to a progress log,
  after all its outputs are complete; readers consult the log.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.json_lines import quoted

ROOT_CONF = "spark.emporium.warehouse.root"
TABLE_CONF_PREFIX = "spark.emporium.table."

#: Columns that tell rows with the same cluster keys apart.
ROW_COLUMNS = ("line_item_id", "order_id", "customer_id", "_source_file", "_line_number")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a temporary one only for a local session without it."""
    sc = spark.sparkContext
    # The setting first: the session puts a new folder below it each time.
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir (or spark.emporium.warehouse.root) to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emporium-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Root folder of the stored warehouse built from the landing area ``data_dir``."""
    base = spark.conf.get(ROOT_CONF, None) or f"{checkpoint_root(spark)}/emporium"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{digest}"


class Layout:
    """Paths of one stored warehouse: tables, run partitions, snapshots and progress logs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, dataset: str) -> str:
        name = self.spark.conf.get(TABLE_CONF_PREFIX + dataset, None) or dataset
        if "/" in name or ":" in name:  # a folder of its own for each store that is configured to write here
            return f"{name.rstrip('/')}/{hashlib.sha1(self.root.encode('utf-8')).hexdigest()[:12]}"
        return f"{self.root}/tables/{name}"

    def progress(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A Parquet folder, or None when nothing has been written there yet."""
    try:
        reader = spark.read.option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows by their cluster keys: range partitions, sorted within each.

    Columns that identify a row follow the keys, so that rows of equal keys, like
    those of one day, are spread over several partitions. Parquet row-group statistics then let scans that filter on the keys skip
    unrelated files and row groups.
    """
    if not keys:
        return df
    rest = [c for c in ROW_COLUMNS if c in df.columns and c not in keys]
    return df.repartitionByRange(*keys, *rest).sortWithinPartitions(*keys)


def overwrite(df: DataFrame, path: str, cluster_by: Sequence[str] = ()) -> None:
    """Replace the folder ``path`` with ``df`` (data and schema), clustered by ``cluster_by``.

    Range partitioning samples its input before the shuffle, which would run
    the whole upstream plan (parsing, windows) twice; the input is persisted
    for the duration of the write so both passes read one computation. The
    cache is rebuilt from lineage if an executor is lost.
    """
    if not cluster_by:
        df.write.mode("overwrite").parquet(path)
        return
    pinned = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clustered(pinned, cluster_by).write.mode("overwrite").parquet(path)
    finally:
        pinned.unpersist()


_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)


class ProgressLog:
    """Append-only log of committed runs, one small JSON file per commit.

    A commit is a single-task write of one record; readers see a run only once
    its record is in place. ``payload`` carries run details as JSON text.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._cache: dict[int, dict] | None = None

    def records(self) -> list[tuple[int, dict]]:
        """Committed runs in order. The log holds one short record per run.

        Read once per log object and kept up to date by its own commits (a log
        has one writer at a time); a new object reads the log again.
        """
        if self._cache is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).json(self.path).collect()
            except AnalysisException as e:
                if "PATH_NOT_FOUND" not in str(e):
                    raise
                rows = []
            self._cache = {int(r["run"]): json.loads(r["payload"]) for r in rows if r["run"] is not None}
        return sorted(self._cache.items())

    def last(self) -> tuple[int, dict] | None:
        recs = self.records()
        return recs[-1] if recs else None

    def commit(self, run: int, payload: dict) -> None:
        self.commit_many([(run, payload)])

    def commit_many(self, records: Sequence[tuple[int, dict]]) -> None:
        """Commit several runs with one single-task append."""
        entries = [
            F.struct(F.lit(run).cast("long").alias("run"), F.lit(json.dumps(payload, sort_keys=True, default=str)).alias("payload"))
            for run, payload in records
        ]
        # Built from literals inside the JVM: no Python worker for a few bytes.
        rows = self.spark.range(1).select(F.explode(F.array(*entries)).alias("r")).select("r.run", "r.payload")
        rows.coalesce(1).write.mode("append").json(self.path)
        if self._cache is not None:
            for run, payload in records:
                self._cache[int(run)] = json.loads(json.dumps(payload, default=str))


def batch_path(path: str, batch: int) -> str:
    return f"{path.rstrip('/')}/_batch={batch}"


def write_batch(df: DataFrame, path: str, batch: int, cluster_by: Sequence[str] = ()) -> None:
    """Write one refresh's rows of an append-by-batch table into its own ``_batch=<n>`` folder.

    A refresh owns exactly one folder, named by its first run number, and
    replaces it whole; redoing a crashed refresh therefore rewrites only its
    own rows, and committed batches are never touched.
    """
    overwrite(df, batch_path(path, batch), cluster_by)


def read_batches(spark: SparkSession, path: str, batches: Iterable[int], columns: Sequence[str]) -> DataFrame | None:
    """Rows of the committed batches of an append-by-batch table, with ``columns``.

    Folders of batches that were never committed (a crashed attempt) are not
    read. Columns missing from older batches read as NULL.
    """
    batches = sorted(set(batches))
    if not batches:
        return None
    df = read_parquet_or_none(spark, path)
    if df is None:
        return None
    df = df.where(F.col("_batch").isin(batches))
    present = set(df.columns)
    return df.select(*[quoted(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])
