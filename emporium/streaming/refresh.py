"""The stored warehouse, refreshed run by run.

A *refresh* processes every landed file not processed before, through bronze,
silver and gold in dependency order, then stops. Runs are numbered 0, 1, 2, ...
and each one:

1. picks the landing files (optionally only those picked up by a cutoff time)
   that no committed run has loaded;
2. widens the bronze schema with JSON keys first seen in those files and
   appends their lines to ``bronze_<entity>/_batch=<n>`` (older folders keep
   their narrower schema and read the new columns as NULL);
3. cleans the run's bronze rows into ``silver_<entity>/_batch=<n>``, and lists the
   lines that cleaning drops, with the reason, in ``rejected_rows/_batch=<n>``;
4. leaves the keyed gold tables as they are: each is a snapshot ``<table>/v=<n>``
   with the silver batches written since, and readers resolve the keys that these
   hold, by sequence and not by arrival. A new snapshot is written only when the
   batches have grown to a quarter of it, so that a run costs what it brings;
5. recomputes the gold aggregates: the daily summary only for order dates the
   run touched (merged into the previous snapshot), membership metrics in full;
6. commits by appending one record to the progress log.

A refresh may cover a backlog of several due runs at once; its outputs go to
locations owned by its first run number n (``_batch=<n>``, ``v=<n>``) and rows
keep their own ``_run``. Every output is written with overwrite and nothing is
visible before the commit records, so a refresh killed at any point is simply
redone under the same numbers; a refresh with nothing new writes nothing. The
first refresh of an empty landing area writes empty tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import audit, cleaning, gold, scd
from emporium.sources import json_lines, landing
from emporium.sources.entities import CUSTOMERS, ENTITIES, Entity
from emporium.streaming.storage import (
    Layout,
    ProgressLog,
    batch_path,
    overwrite,
    read_parquet_or_none,
    read_batches,
    warehouse_root,
    write_batch,
)

BRONZE = {e: f"bronze_{e}" for e in ENTITIES}
SILVER = {e: f"silver_{e}" for e in ENTITIES}
KEYED = {"customers": "dim_customers", "orders": "orders_current", "line_items": "line_items_current"}
AGGREGATES = ("daily_sales_summary", "membership_metrics")
DATASETS = (
    "bronze_customers", "bronze_orders", "bronze_line_items",
    "silver_customers", "silver_orders", "silver_line_items",
    "dim_customers", "orders_current", "line_items_current",
    "daily_sales_summary", "membership_metrics",
)
STAGES = ("bronze", "silver", "keyed", "aggregates")
KEYED_CLUSTER = {"dim_customers": ("customer_id",), "orders_current": ("order_date", "status"),
                 "line_items_current": ("order_id",)}
AGGREGATE_CLUSTER = {"daily_sales_summary": ("order_date",), "membership_metrics": ("membership_level",)}
FILES_TABLE = "_files"
WITHDRAWN_TABLE = "_withdrawn"
REJECTED_TABLE = "rejected_rows"
REJECTED_COLUMNS = ("entity", "file_path", "line_number", "reason")
# A keyed table gets a new snapshot when the rows since the last one, times this, outnumber it.
SNAPSHOT_SHARE = 4
# Largest number of new files whose paths are pushed into the feed scans.
PUSHDOWN_FILES = 1000


class StoredWarehouse:
    """The warehouse of one landing area, stored as tables and refreshed run by run.

    ``entities`` and ``stages`` narrow what a refresh maintains (for example
    bronze only, or only the order tables); ``name`` separates independent
    stored copies built from the same landing area.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str = "warehouse",
        entities: Iterable[str] = tuple(ENTITIES),
        stages: Iterable[str] = STAGES,
        root: str | None = None,
        generation: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        base = root or warehouse_root(spark, data_dir)
        self.home = Layout(spark, f"{base}/{name}")
        self.generations = ProgressLog(spark, self.home.progress("generations"))
        if generation is None:
            last = self.generations.last()
            generation = last[0] if last else 0
        self.generation = generation
        self.layout = Layout(spark, f"{self.home.root}/gen={generation}")
        self.log = ProgressLog(spark, self.layout.progress("runs"))
        self.entities = [ENTITIES[e] for e in entities]
        self.stages = set(stages)

    # -- state ------------------------------------------------------------------

    def committed(self) -> list[tuple[int, dict]]:
        return self.log.records()

    def _state(self) -> tuple[int, dict]:
        last = self.log.last()
        empty = {"new_keys": {}, "versions": {}, "recent": {}}  # stores of earlier releases have no "recent"
        return (0, empty) if last is None else (last[0] + 1, empty | last[1])

    def table_path(self, dataset: str) -> str:
        return self.layout.table(dataset)

    def batches(self) -> list[int]:
        """Batches that make up the append-by-batch tables; corrections replace earlier ones."""
        records = [p for _, p in self.committed()]
        return sorted({p["batch"] for p in records} - {n for p in records for n in p.get("replaced", [])})

    def read(self, dataset: str) -> DataFrame | None:
        """Current contents of a stored dataset (None before its first write)."""
        batches = self.batches()
        _, payload = self._state()
        if dataset in BRONZE.values():
            entity = ENTITIES[dataset.removeprefix("bronze_")]
            cols = json_lines.bronze_columns(entity, payload["new_keys"].get(entity.name, [])) + [cleaning.LINE_POSITION]
            return read_batches(self.spark, self.table_path(dataset), batches, cols)
        if dataset in SILVER.values():
            entity = dataset.removeprefix("silver_")
            cols = cleaning.SILVER_COLUMNS[entity] + [cleaning.LINE_POSITION]
            return read_batches(self.spark, self.table_path(dataset), batches, cols)
        if dataset == REJECTED_TABLE:
            return read_batches(self.spark, self.table_path(dataset), batches, REJECTED_COLUMNS)
        if dataset in KEYED.values():
            return self._keyed(dataset, payload)
        version = payload["versions"].get(dataset)
        if version is None:
            return None
        return read_parquet_or_none(self.spark, f"{self.table_path(dataset)}/v={version}")

    def _keyed(self, dataset: str, state: dict) -> DataFrame | None:
        """A keyed table in the state that a progress record describes: its snapshot and the batches since."""
        version = state["versions"].get(dataset)
        if version is None:
            return None
        stored = self.spark.read.parquet(f"{self.table_path(dataset)}/v={version}")
        recent = state["recent"].get(dataset)
        if not recent:
            return stored
        entity = next(ENTITIES[e] for e, name in KEYED.items() if name == dataset)
        changes = self._silver_rows(entity, recent)
        return scd.with_changes(stored, changes, entity.key, keeps_history=entity is CUSTOMERS)

    def _silver_rows(self, entity: Entity, batches: Sequence[int]) -> DataFrame:
        return self.spark.read.parquet(*[batch_path(self.table_path(SILVER[entity.name]), n) for n in batches]).drop("_run")

    def loaded_files(self) -> DataFrame | None:
        """Landing files loaded by committed runs: entity, file_path, rows_loaded, run."""
        return read_batches(
            self.spark, self.layout.table(FILES_TABLE), self.batches(), ["entity", "file_path", "rows_loaded", "_run"]
        )

    def withdrawn_files(self) -> DataFrame | None:
        """Landing files that no refresh or rebuild loads: file_path; None if there never were any."""
        log = ProgressLog(self.spark, self.home.progress("withdrawn"))
        found = read_batches(self.spark, self.home.table(WITHDRAWN_TABLE), [n for n, _ in log.records()], ["file_path"])
        return None if found is None else found.distinct()

    def keep_out(self, files: DataFrame) -> None:
        """Add landing files (column ``file_path``) to those that are not to be loaded."""
        known = self.withdrawn_files()
        new = files.distinct() if known is None else files.distinct().join(known, "file_path", "left_anti")
        if not new.isEmpty():
            log = ProgressLog(self.spark, self.home.progress("withdrawn"))
            number = (log.last() or (-1,))[0] + 1
            write_batch(new, self.home.table(WITHDRAWN_TABLE), number)
            log.commit(number, {})

    # -- one refresh ------------------------------------------------------------------

    def refresh(self, cutoffs: datetime | str | Sequence[datetime | str] | None = None) -> list[int]:
        """Process every landed file not yet loaded; returns the committed run numbers.

        ``cutoffs`` is the schedule of runs due: one pick-up time, a list of
        them (a backlog of missed daily runs), or None for a single run over
        everything landed. Each file belongs to the first due run whose cutoff
        is at or after its ``ingested_at``; files picked up after the last
        cutoff wait for a later refresh. A backlog is processed in one
        distributed pass: every file's lines land in the partition of its run,
        and one commit records all the runs. Nothing new gives ``[]``.
        """
        with json_lines.repeated_keys_allowed(self.spark):
            return self._refresh(cutoffs)

    def _refresh(self, cutoffs: datetime | str | Sequence[datetime | str] | None) -> list[int]:
        next_run, payload = self._state()
        if cutoffs is None or isinstance(cutoffs, (str, datetime)):
            cutoffs = [cutoffs]
        cutoffs = list(cutoffs)
        files = landing.landing_files(self.spark, self.data_dir).where(
            F.col("entity").isin([e.name for e in self.entities])
        )
        if cutoffs[-1] is not None:
            files = files.where(F.col("ingested_at") <= F.lit(cutoffs[-1]).cast("timestamp"))
            bounds = F.array(*[F.lit(c).cast("timestamp") for c in cutoffs])
            # Index of the first cutoff at or after the pick-up time.
            index = F.size(F.filter(bounds, lambda c: c < F.col("ingested_at")))
        else:
            index = F.lit(0)
        for known in (self.loaded_files(), self.withdrawn_files()):
            if known is not None:
                files = files.join(known.select("file_path"), "file_path", "left_anti")
        files = files.select(
            "entity", "file_path", "ingested_at", "file_modified_at", "file_size_bytes",
            (F.lit(next_run) + index).cast("long").alias("_run"),
        )
        # One row per due run with new files: the emptiness check and the run list.
        runs = sorted(r["_run"] for r in files.select("_run").distinct().collect())
        if not runs:
            if next_run > 0 or cutoffs[-1] is not None:
                return []
            runs = [next_run]
        # A short list of new files is also pushed into the feed scans; a long
        # backlog relies on the join alone.
        paths = [r["file_path"] for r in files.select("file_path").limit(PUSHDOWN_FILES + 1).collect()]
        pushed = paths if len(paths) <= PUSHDOWN_FILES else None

        lines = {}
        for e in self.entities:
            picked = files.where(F.col("entity") == e.name)
            lines[e.name] = landing.landed_lines(self.spark, self.data_dir, e, picked, pushed, carry=["_run"])
        new_keys = dict(payload["new_keys"])
        discovered = _discover_keys(lines, self.entities, new_keys)
        for e in self.entities:
            new_keys[e.name] = sorted(set(new_keys.get(e.name, [])) | set(discovered.get(e.name, [])))
        versions, recent = dict(payload["versions"]), dict(payload["recent"])
        batch, last_run = runs[0], runs[-1]

        # Bronze: the runs' lines, with every key known so far as a column.
        for e in self.entities:
            parsed = json_lines.parse_lines(lines[e.name], e, new_keys[e.name], carry=["_run"])
            write_batch(parsed, self.table_path(BRONZE[e.name]), batch, e.bronze_cluster)
        run_bronze = {e.name: self._batch_rows(BRONZE[e.name], batch) for e in self.entities}
        write_batch(_files_loaded(files, run_bronze), self.layout.table(FILES_TABLE), batch)

        if "silver" in self.stages:
            for e in self.entities:
                # Bronze files are co-located by the same leading key, so clean rows need no shuffle of their own.
                silver = cleaning.CLEANERS[e.name](run_bronze[e.name], carry=["_run"])
                write_batch(silver.sortWithinPartitions(*e.silver_cluster), self.table_path(SILVER[e.name]), batch)
            write_batch(audit.rejected_rows(run_bronze), self.table_path(REJECTED_TABLE), batch)

        if "keyed" in self.stages:
            for e in self.entities:
                self._fold_keyed(e, batch, last_run, versions, recent)

        if "aggregates" in self.stages:
            if "orders" in {e.name for e in self.entities}:
                changed_ids = self._batch_rows(SILVER["orders"], batch).select("order_id").distinct()
                self.refresh_aggregates(changed_ids, last_run, versions, recent, payload)

        record = {"batch": batch, "new_keys": new_keys, "versions": versions, "recent": recent}
        self.log.commit_many([(r, record) for r in runs])
        return runs

    def _batch_rows(self, dataset: str, batch: int) -> DataFrame:
        """Rows this refresh just wrote to an append-by-batch table."""
        return self.spark.read.parquet(batch_path(self.table_path(dataset), batch))

    def _fold_keyed(self, e: Entity, batch: int, run: int, versions: dict, recent: dict) -> None:
        """Add a batch of versions to a keyed table; usually that takes no writing at all."""
        name = KEYED[e.name]
        batches = [*recent.get(name, []), batch]
        version = versions.get(name)
        if version is None:
            rows = self._silver_rows(e, batches)
            table = scd.history(rows, e.key) if e is CUSTOMERS else scd.latest_per_key(rows, e.key)
        else:
            stored = self.spark.read.parquet(f"{self.table_path(name)}/v={version}")
            if self._silver_rows(e, batches).count() * SNAPSHOT_SHARE <= stored.count():
                recent[name] = batches
                return
            table = self._keyed(name, {"versions": versions, "recent": {name: batches}})
        overwrite(table, f"{self.table_path(name)}/v={run}", KEYED_CLUSTER[name])
        versions[name], recent[name] = run, []

    def refresh_aggregates(self, changed_ids: DataFrame, run: int, versions: dict, recent: dict, payload: dict) -> None:
        """Bring the gold aggregates up to date after orders ``changed_ids`` changed since the state ``payload``."""
        state = {"versions": versions, "recent": recent}
        orders = self._keyed("orders_current", state)
        if orders is None:
            return
        prev_daily_v = versions.get("daily_sales_summary")
        if prev_daily_v is None:
            fresh = gold.daily_sales_summary(orders)
        else:
            # Only order dates touched by the changes (their new and previous
            # states) need recomputing; other days keep their rows.
            touched = orders.join(changed_ids, "order_id", "left_semi").select("order_date")
            before = self._keyed("orders_current", {"recent": {}} | payload)
            if before is not None:
                touched = touched.unionByName(before.join(changed_ids, "order_id", "left_semi").select("order_date"))
            touched = touched.distinct()
            prev_daily = self.spark.read.parquet(f"{self.table_path('daily_sales_summary')}/v={prev_daily_v}")
            fresh = prev_daily.join(touched, "order_date", "left_anti").unionByName(
                gold.daily_sales_summary(orders.join(touched, "order_date", "left_semi")))
        overwrite(fresh, f"{self.table_path('daily_sales_summary')}/v={run}", AGGREGATE_CLUSTER["daily_sales_summary"])
        versions["daily_sales_summary"] = run
        dim, items = self._keyed("dim_customers", state), self._keyed("line_items_current", state)
        if dim is not None and items is not None:
            metrics = gold.membership_metrics(scd.current_rows(dim), orders, items)
            overwrite(metrics, f"{self.table_path('membership_metrics')}/v={run}", AGGREGATE_CLUSTER["membership_metrics"])
            versions["membership_metrics"] = run

    # -- whole-history operations ------------------------------------------------------

    def refresh_all(self) -> list[int]:
        """One run over everything landed; returns the committed run numbers."""
        return self.refresh(None)

    def rebuild(self) -> StoredWarehouse:
        """Start a new, empty generation (tables and progress) and refresh it from every landed file.

        Earlier generations stay where they are; the generation log makes the
        new one current, so readers switch to it in one step once it is built.
        """
        last = self.generations.last()
        nxt = (last[0] + 1) if last else 1
        fresh = StoredWarehouse(
            self.spark, self.data_dir, name=self.home.root.rsplit("/", 1)[-1],
            entities=[e.name for e in self.entities], stages=self.stages,
            root=self.home.root.rsplit("/", 1)[0], generation=nxt,
        )
        fresh.refresh_all()
        self.generations.commit(nxt, {"reason": "rebuild"})
        return fresh

    def dataset_counts(self, datasets: Sequence[str] = DATASETS) -> DataFrame:
        """Row count of every stored dataset (0 for one not written yet)."""
        parts = []
        for name in datasets:
            df = self.read(name)
            if df is None:
                part = self.spark.range(1).select(F.lit(name).alias("dataset"), F.lit(0).cast("bigint").alias("row_count"))
            else:
                part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
            parts.append(part)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _discover_keys(lines: dict[str, DataFrame], entities: Sequence[Entity],
                   known: dict[str, list[str]]) -> dict[str, list[str]]:
    """Keys first seen among the given lines, per entity (see :func:`json_lines.discover_new_keys`)."""
    return {e.name: json_lines.discover_new_keys(lines[e.name].select("value"), e, known.get(e.name, []))
            for e in entities}


def _files_loaded(files: DataFrame, run_bronze: dict[str, DataFrame]) -> DataFrame:
    """Per file picked by the run: entity, path and the bronze rows it produced (0 for an empty file)."""
    counts = None
    for bronze in run_bronze.values():
        c = bronze.groupBy(F.col("_source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows_loaded"))
        counts = c if counts is None else counts.unionByName(c)
    return files.select("entity", "file_path", "_run").join(counts, "file_path", "left").select(
        "entity", "file_path", F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"), "_run"
    )


def distinct_cutoffs(spark: SparkSession, data_dir: str, entities: Iterable[str] = tuple(ENTITIES)) -> list:
    """Distinct pick-up times of the landing files, ascending: the daily run schedule.

    One value per scheduled run (a few hundred a year), so it is collected.
    """
    rows = (
        landing.landing_files(spark, data_dir)
        .where(F.col("entity").isin(list(entities)))
        .select("ingested_at")
        .distinct()
        .orderBy("ingested_at")
        .collect()
    )
    return [r["ingested_at"] for r in rows]
