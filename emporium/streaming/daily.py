"""The daily sales summary kept up by signed changes, one scheduled run after another.

A stored summary holds one row of totals for each order date. A run adds to it what that run's changes come to:
orders that moved on are taken out with their old state and put in with their new one. The smallest and largest
amount of a changed date are replaced by those that it has after the run. No run reads orders.

Changes of all waiting runs are worked out in one pass, which looks up the earlier versions of changed orders by
their id and stores the result by run. Each run is then applied and committed by itself, so that a stopped job goes
on with the first run that is missing, and the summary after any run can still be read.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import changes
from emporium.streaming.storage import ProgressLog, batch_path, overwrite

#: One row of totals for each date.
TOTALS = {"order_date": "date"} | {c: "long" for c in changes.ADDED} | {"amount": "decimal(24,2)", "squares": "decimal(38,4)"}
TOTALS |= {c: "decimal(24,2)" for c in changes.BUCKETS} | {"least": "decimal(12,2)", "most": "decimal(12,2)"}


class DailySummary:
    """The stored summary in one folder, and its progress."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = ProgressLog(spark, f"{self.path}/_progress/runs")
        self.passes = ProgressLog(spark, f"{self.path}/_progress/passes")

    def read(self, run: int | None = None) -> DataFrame | None:
        """The summary after the last run, or after run number ``run``; None before the first."""
        records = dict(self.log.records())
        if not records:
            return None
        return changes.summary(self._totals(records[max(records) if run is None else run]["version"]))

    def _totals(self, version: int | None) -> DataFrame:
        schema = ", ".join(f"{name} {kind}" for name, kind in TOTALS.items())
        return self.spark.read.schema(schema).parquet(f"{self.path}/totals/v={version}")

    def _signed(self, passes: Sequence[int]) -> DataFrame:
        return self.spark.read.parquet(*[batch_path(f"{self.path}/signed", n) for n in passes])

    def refresh(self, orders: DataFrame, schedule: Sequence[datetime], most: int | None = None) -> list[int]:
        """Apply the scheduled runs not applied so far, in order; returns their numbers.

        ``orders`` is the stream of clean order versions as far as it has landed, and a run at a time of the
        ``schedule`` takes in what landed up to then. ``most`` stops after so many runs.
        """
        last = self.log.last()
        done = last[1]["at"] if last else None
        times = sorted(t for t in schedule if done is None or t.isoformat() > done)
        if not times:
            return []
        prepared = self._prepare(orders, times)
        changing = {r["run"] for r in prepared.select("run").distinct().collect()}
        number, version = (last[0] + 1, last[1]["version"]) if last else (0, None)
        runs, commits = [], []
        with ThreadPoolExecutor(max_workers=1) as pool:  # records are written in order, while the next run is worked out
            for i, time in enumerate(times[:most]):
                if i in changing or version is None:
                    self._apply(prepared.where(F.col("run") == i), version, number)
                    version = number
                commits.append(pool.submit(self.log.commit, number, {"at": time.isoformat(), "version": version}))
                runs.append(number)
                number += 1
            for commit in commits:
                commit.result()
        return runs

    def _prepare(self, orders: DataFrame, times: list[datetime]) -> DataFrame:
        """Store the signed rows of all waiting runs, and what they change about each day, by run."""
        applied = self.log.last()
        since = None if applied is None else F.lit(datetime.fromisoformat(applied[1]["at"]))
        versions = orders.where(F.col("_ingested_at") <= F.lit(times[-1]))
        if since is not None:
            changed = versions.where(F.col("_ingested_at") > since).select("order_id").distinct()
            versions = versions.join(changed, "order_id", "left_semi")
        signed = changes.signed_orders(versions)
        earlier = [n for n, p in self.passes.records() if applied is not None and p["first"] <= applied[0]]
        number = (self.passes.last() or (-1,))[0] + 1
        home = batch_path(f"{self.path}/signed", number)
        if since is not None:
            signed = signed.where(F.col("at") > since)
        overwrite(signed, home, ["order_date"])
        rows = self.spark.read.parquet(home)
        if earlier:  # of the days that change, everything so far
            days = rows.select("order_date").distinct()
            before = self._signed(earlier).where(F.col("at") <= since)
            rows = rows.unionByName(before.join(days, "order_date", "left_semi"))
        bounds = F.array(*[F.lit(t) for t in times])
        daily = changes.daily_changes(rows, since).withColumn("run", F.size(F.filter(bounds, lambda t: t < F.col("at"))))
        overwrite(daily.coalesce(1).sortWithinPartitions("run"), batch_path(f"{self.path}/daily", number))
        self.passes.commit(number, {"first": applied[0] + 1 if applied else 0})
        return self.spark.read.parquet(batch_path(f"{self.path}/daily", number))

    def _apply(self, delta: DataFrame, version: int | None, number: int) -> None:
        """Write the totals after one run. There is one row for each date, so one task does it."""
        columns = ["at", "order_date", *changes.ADDED, "least", "most"]
        rows = delta.select(*columns)
        if version is not None:
            # Stored totals are older than any change.
            rows = self._totals(version).withColumn("at", F.timestamp_seconds(F.lit(0))).select(*columns).unionByName(rows)
        totals = rows.coalesce(1).groupBy("order_date").agg(
            *[F.sum(c).cast(TOTALS[c]).alias(c) for c in changes.ADDED], *[F.max_by(c, "at").alias(c) for c in ("least", "most")],
        ).where("orders > 0")
        overwrite(totals.select(*TOTALS).coalesce(1), f"{self.path}/totals/v={number}")
