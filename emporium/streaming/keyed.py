"""A keyed gold table maintained batch by batch, without MERGE.

Stored Parquet cannot update rows in place, so a batch of changes is appended to ``<path>/changes/_batch=<n>`` and
versions are resolved when the table is read. Now and then the resolved table is written as a snapshot
``<path>/v=<n>``, from which later reads start: first after ``COMPACT_EVERY`` batches, then whenever the batches
have grown to ``GROWTH`` times their number. The table is thus written only a few times, however many batches come.
The rows of a backlog may be laid out in folders below ``<path>`` beforehand; applying such a batch copies nothing.
Because versions of a key are ordered by their sequence columns and never by arrival:

- batches may arrive in any order, late ones included, and the table always equals the one-shot result over all
  rows applied so far;
- applying a batch again changes nothing (the same rows resolve to the same versions).

Each batch is committed to the table's progress log before the next one starts. A job killed midway leaves at most
one folder without a record, which the next batch replaces.

``history=True`` keeps SCD type 2 history (a late version splits the interval it falls into); otherwise the table
keeps the latest row per key (SCD type 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emporium.operators import scd
from emporium.streaming.storage import ProgressLog, batch_path, overwrite

COMPACT_EVERY = 50
GROWTH = 4


def _own_folder(batch: int) -> str:
    return batch_path("changes", batch)


class KeyedTable:
    """One stored keyed table and its progress log."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        history: bool = False,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.history = history
        self.cluster_by = tuple(cluster_by)
        self.log = ProgressLog(spark, f"{self.path}/_progress")

    @property
    def version(self) -> int | None:
        """Number of the last committed batch (None before the first)."""
        last = self.log.last()
        return None if last is None else last[0]

    def applied(self) -> set[str]:
        """Names of the committed batches that were given one."""
        return {record["name"] for _, record in self.log.records() if record["name"]}

    def read(self) -> DataFrame | None:
        """The table as of the last committed batch."""
        last = self.log.last()
        return None if last is None else self._resolved(self.log.records(), last[1]["snapshot"])

    def _resolved(self, records: Sequence[tuple[int, dict]], snapshot: int | None) -> DataFrame:
        """The snapshot with the batches of ``records`` that came after it."""
        recent = [f"{self.path}/{r.get('folder') or _own_folder(n)}" for n, r in records if snapshot is None or n > snapshot]
        stored = None if snapshot is None else self.spark.read.parquet(f"{self.path}/v={snapshot}")
        if not recent:
            return stored
        rows = self.spark.read.parquet(*recent)
        if stored is not None:
            rows = rows.unionByName(stored.drop(scd.START, scd.END))
        return scd.history(rows, self.key) if self.history else scd.latest_per_key(rows, self.key)

    def apply(self, changes: DataFrame | str, name: str = "") -> int:
        """Apply one batch of change rows; returns its number. A ``name`` lets a resumed job find it in :meth:`applied`.

        ``changes`` may also be the folder below the table's own where the rows are stored already.
        """
        last = self.log.last()
        batch, snapshot = (0, None) if last is None else (last[0] + 1, last[1]["snapshot"])
        folder = changes if isinstance(changes, str) else _own_folder(batch)
        if folder is not changes:
            changes.write.mode("overwrite").parquet(f"{self.path}/{folder}")
        record = {"snapshot": snapshot, "name": name, "folder": folder}
        held = 0 if snapshot is None else snapshot + 1
        if batch + 1 - held >= max(COMPACT_EVERY, (GROWTH - 1) * held):
            overwrite(self._resolved([*self.log.records(), (batch, record)], snapshot), f"{self.path}/v={batch}", self.cluster_by)
            record["snapshot"] = batch
        self.log.commit(batch, record)
        return batch

    def follow(self, changes: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Apply a streaming DataFrame of change rows micro-batch by micro-batch.

        The stream's checkpoint records which change rows were applied; a
        micro-batch replayed after a failure is applied again, which leaves the
        table as it was.
        """
        writer = (
            changes.writeStream.foreachBatch(lambda batch, _batch_id: self.apply(batch))
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
