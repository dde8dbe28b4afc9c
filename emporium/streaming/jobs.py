"""Jobs over the stored warehouse: ``job(spark, data_dir, ...) -> DataFrame``.

These jobs write and maintain tables (under the location resolved by
:func:`emporium.streaming.storage.warehouse_root`) and return a small report of
what they did or the stored result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.calendar import utc_timestamp
from emporium.operators import activity, analytics, delivery, drift, feed, mismatches, quality, repair, reports, scd
from emporium.operators.cleaning import SILVER_COLUMNS
from emporium.plans.warehouse import CLEAN, CURRENT, Warehouse
from emporium.sources import landing
from emporium.sources.entities import ENTITIES
from emporium.streaming import corrections
from emporium.streaming.daily import DailySummary
from emporium.streaming.derived import derived_table
from emporium.streaming.refresh import DATASETS, KEYED_CLUSTER, StoredWarehouse, distinct_cutoffs
from emporium.streaming.storage import ProgressLog, checkpoint_root, read_batches, warehouse_root, write_batch

REPORTS = (
    "kpi_summary", "daily_trend", "monthly_breakdown", "by_status", "membership_data",
    "top_products", "by_region", "order_tiers", "revenue_forecast",
)
#: Columns that name a row of each report dataset.
REPORT_KEYS = {
    "kpi_summary": (), "daily_trend": ("order_date",), "monthly_breakdown": ("month",), "by_status": ("status",),
    "membership_data": ("membership_level",), "top_products": ("product_name",), "by_region": ("region",),
    "order_tiers": ("order_value_tier",), "revenue_forecast": ("month", "series_type"),
}
DEFAULT_FORECAST_AS_OF = "2026-03-09"
DEFAULT_CHANGES_SINCE = "2025-12-09"


def _replay_schedule(store_factory, spark: SparkSession, data_dir: str, entities) -> StoredWarehouse:
    """Run the daily schedule: the first half of the due runs, a restart, the rest, then a final run.

    Every refresh works from saved progress only, so the second object resumes
    exactly where the first one stopped; the final refresh finds nothing new.
    """
    cutoffs = distinct_cutoffs(spark, data_dir, entities)
    half = len(cutoffs) // 2
    first = store_factory()
    if cutoffs[:half]:
        first.refresh(cutoffs[:half])
    resumed = store_factory()
    if cutoffs[half:]:
        resumed.refresh(cutoffs[half:])
    resumed.refresh(cutoffs[-1] if cutoffs else None)
    return resumed


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored warehouse with everything landed, then report the rows of its eleven datasets."""
    store = StoredWarehouse(spark, data_dir)
    store.refresh()
    return store.dataset_counts()


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a fresh generation of tables and progress, rebuild it from every landed file, report row counts."""
    fresh = StoredWarehouse(spark, data_dir).rebuild()
    return fresh.dataset_counts()


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing files into bronze run by run, with a restart midway; rows loaded per file."""
    store = _replay_schedule(
        lambda: StoredWarehouse(spark, data_dir, name="ingest", stages=("bronze",)), spark, data_dir,
        ("customers", "orders", "line_items"),
    )
    loaded = store.loaded_files()
    return loaded.groupBy("entity", "file_path").agg(F.sum("rows_loaded").cast("bigint").alias("rows_loaded"))


def daily_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales summary kept up by signed changes, one scheduled run at a time; the summary after the last run."""
    daily = DailySummary(spark, f"{warehouse_root(spark, data_dir)}/daily_summary")
    daily.refresh(Warehouse(spark, data_dir).silver("orders"), distinct_cutoffs(spark, data_dir))
    return daily.read()


def gold_snapshot(store: StoredWarehouse) -> dict[str, DataFrame]:
    """The gold tables of one committed state, registered as temporary views under their bare names."""
    tables = {
        "orders_current": store.read("orders_current"),
        "line_items_current": store.read("line_items_current"),
        "dim_customers": store.read("dim_customers"),
        "daily_sales_summary": store.read("daily_sales_summary"),
        "membership_metrics": store.read("membership_metrics"),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def report_datasets(store: StoredWarehouse, as_of: str) -> dict[str, DataFrame]:
    """The nine report datasets, all computed from one committed state of the gold tables."""
    spark = store.spark
    gold_snapshot(store)
    orders = spark.table("orders_current")
    daily = spark.table("daily_sales_summary")
    return {
        "kpi_summary": reports.kpi_summary(orders),
        "daily_trend": reports.daily_trend(daily),
        "monthly_breakdown": reports.monthly_breakdown(daily),
        "by_status": reports.by_status(orders),
        "membership_data": reports.membership_data(spark.table("membership_metrics")),
        "top_products": reports.top_products(spark.table("line_items_current")),
        "by_region": reports.by_region(scd.current_rows(spark.table("dim_customers"))),
        "order_tiers": reports.order_tiers(orders),
        "revenue_forecast": reports.revenue_forecast(daily, as_of),
    }


def executive_dashboard(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_FORECAST_AS_OF) -> DataFrame:
    """Refresh the stored warehouse, then compute the nine report datasets from one gold snapshot.

    Reports read the gold tables by their bare names; the names resolve to the
    stored snapshot chosen once, so all nine see the same state. Returns the
    row count of each dataset.
    """
    store = StoredWarehouse(spark, data_dir)
    store.refresh()
    datasets = report_datasets(store, as_of)
    out = None
    for name in REPORTS:
        part = datasets[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def executive_report_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_FORECAST_AS_OF) -> DataFrame:
    """The figures of all nine report datasets as one long table: dataset, row_key, measure, value.

    Each dataset is stored as a table of its own, from one state of gold, and read from there until the
    warehouse changes.
    """
    store = StoredWarehouse(spark, data_dir)
    store.refresh()
    out = None
    for name, df in report_datasets(store, as_of).items():
        stored = derived_table(store, f"report_{name}", lambda df=df: df, inputs=as_of)
        part = reports.long_form(stored, REPORT_KEYS[name]).select(F.lit(name).alias("dataset"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def order_line_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored wide sales table: current line items with order, category and the customer's tier and region then."""
    w = Warehouse(spark, data_dir)
    catalog = w.product_catalog.select("product_name", "category")
    content = catalog.agg(F.sum(F.xxhash64("product_name", "category").cast("decimal(38,0)"))).first()[0]
    return derived_table(
        w.store, "order_line_mart",
        lambda: analytics.order_line_mart(w.line_items_current, w.orders_current, w.dim_customers, catalog),
        cluster_by=("order_date",), inputs=str(content),
    )


def repair_rescued_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with rescued fields: whether it could be repaired, and whether it now is its key's current state.

    Repaired rows are stored as ``repaired_<entity>``, apart from the clean tables, which stay as they are.
    """
    w = Warehouse(spark, data_dir, stages=CLEAN)
    out = None
    for name, entity in ENTITIES.items():
        lines = repair.repaired_lines(w.bronze(name), entity)
        repaired = derived_table(w.store, f"repaired_{name}", lambda x=lines, e=entity: repair.clean_repaired(x, e))
        # Only keys that have a repaired row need their current state.
        rivals = w.silver(name).select(entity.key, *scd.SEQUENCE).join(repaired.select(entity.key).distinct(), entity.key, "left_semi")
        current = scd.latest_per_key(rivals, entity.key)
        newest = repair.now_current(repaired, current, entity.key).withColumn("_newest", F.lit(True))
        part = lines.join(newest, ["_source_file", "_line_number"], "left").select(
            F.lit(name).alias("entity"), F.col("_source_file").alias("file_path"),
            F.col("_line_number").alias("line_number"), "outcome",
            F.coalesce("_newest", F.lit(False)).alias("is_current"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def activity_tables(w: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The stored daily activity and region members, which :func:`activity.active_between` counts from.

    Customers keep their numbers; new ones are added whenever the warehouse has changed.
    """
    log = ProgressLog(w.spark, w.store.layout.progress("customer_numbers"))
    home, run = w.store.table_path("customer_numbers"), w.store.committed()[-1][0]
    last = log.last()
    if last is None or last[1]["run"] != run:
        number = 0 if last is None else last[0] + 1
        known = read_batches(w.spark, home, range(number), ["customer_id", "number"])
        customers = w.orders_current.select("customer_id").unionByName(w.customers_current.select("customer_id"))
        write_batch(activity.numbered(customers, known), home, number)
        log.commit(number, {"run": run})
    numbers = read_batches(w.spark, home, [n for n, _ in log.records()], ["customer_id", "number"])
    days = derived_table(w.store, "daily_activity", lambda: activity.daily_activity(w.orders_current, numbers), cluster_by=("order_date",))
    return days, derived_table(w.store, "region_members", lambda: activity.region_members(numbers, w.customers_current))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers who ordered in each week, month, quarter and year, by their current region."""
    days, members = activity_tables(Warehouse(spark, data_dir, ["customers", "orders"], CURRENT))
    return activity.active_between(days, members, activity.calendar_spans(days)).select(
        "period", F.col("first_day").alias("period_start"), "region", "active_customers")


def stored_changes(w: Warehouse, since: str) -> dict[str, DataFrame]:
    """The stored change feed of each keyed gold table, with the full new row of every change."""
    at = utc_timestamp(since)
    build = {
        "customers": lambda: feed.version_changes(w.dim_customers, [*SILVER_COLUMNS["customers"], scd.START, scd.END], at),
        "orders": lambda: feed.current_changes(w.silver("orders"), w.orders_current, "order_id", SILVER_COLUMNS["orders"], at),
        "line_items": lambda: feed.current_changes(w.silver("line_items"), w.line_items_current, "line_item_id", SILVER_COLUMNS["line_items"], at),
    }
    return {name: derived_table(w.store, f"changes_{name}", make, inputs=since) for name, make in build.items()}


def gold_change_feed(spark: SparkSession, data_dir: str, since: str = DEFAULT_CHANGES_SINCE) -> DataFrame:
    """Rows of the keyed gold tables that were inserted, updated or closed by files picked up since an instant (UTC)."""
    out = None
    for name, rows in stored_changes(Warehouse(spark, data_dir), since).items():
        part = rows.select(F.lit(name).alias("entity"), F.col(ENTITIES[name].key).alias("row_key"),
                           F.col("_ingested_at").alias("row_ingested_at"), "change", "changed_columns")
        out = part if out is None else out.unionByName(part)
    return out


def total_mismatch_causes(spark: SparkSession, data_dir: str, max_lines: int = 4) -> DataFrame:
    """Why each order that disagrees with its lines does so: outdated lines, missing lines, or neither."""
    w = Warehouse(spark, data_dir)
    checkpoint_root(spark)  # the search cuts its lineage after each round
    reconciled = quality.total_reconciliation(w.orders_current, w.line_items_current)
    return mismatches.mismatch_causes(reconciled, w.line_items_current, w.silver("line_items"), w.bronze("line_items"), max_lines)


def time_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the orders of each month wait for delivery, those still open included."""
    w = Warehouse(spark, data_dir)
    return delivery.time_to_delivery(w.silver("orders"), w.orders_current)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the amounts, quantities and prices of each ingest run depart from all earlier runs."""
    w = Warehouse(spark, data_dir)
    sketches = [derived_table(w.store, f"sketches_{name}", lambda n=name, m=measures: drift.run_sketches(w.bronze(n), m))
                for name, measures in drift.MEASURES.items()]
    return drift.drift(sketches[0].unionByName(sketches[1]))


def retract_landing_files(spark: SparkSession, data_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Withdraw landing files from a copy of the warehouse: keys whose current row came from them, and what is current now.

    By default, these are all files picked up in December 2025 (UTC). Each list of files has a stored copy of its own,
    which holds every landed file first. :func:`corrections.withdraw` corrects a warehouse in place.
    """
    listing = landing.landing_files(spark, data_dir)
    if files is None:
        chosen, name = listing.where((F.col("ingested_at") >= utc_timestamp("2025-12-01")) & (F.col("ingested_at") < utc_timestamp("2026-01-01"))), "december"
    else:
        paths = sorted(set(files))
        chosen = spark.createDataFrame([(p,) for p in paths], "file_path string")
        name = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()[:12]
    store = StoredWarehouse(spark, data_dir, name=f"without-{name}")
    store.refresh()
    corrections.withdraw(store, chosen)
    return corrections.withdrawn_keys(store)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current orders as a JSON-lines folder (replacing earlier output) and read it back with inferred types."""
    folder = f"{warehouse_root(spark, data_dir)}/exports/orders_current_json"
    orders = Warehouse(spark, data_dir).orders_current.select(
        "order_id", "customer_id", "order_date", "total_amount", "status"
    )
    orders.write.mode("overwrite").json(folder)
    back = spark.read.json(folder)
    return back.select(
        "order_id",
        "customer_id",
        F.col("order_date").cast("string").alias("order_date"),
        F.col("total_amount").cast("double").alias("total_amount"),
        "status",
    )


CLUSTER_KEYS = {
    "bronze_customers": ("customer_id",), "bronze_orders": ("order_date",), "bronze_line_items": ("order_id",),
    "silver_customers": ("customer_id",), "silver_orders": ("order_date", "status"), "silver_line_items": ("order_id",),
    **KEYED_CLUSTER,
    "daily_sales_summary": ("order_date",), "membership_metrics": ("membership_level",),
}


def clustered_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored warehouse and report how well each table is co-located by its cluster keys.

    Per dataset: its cluster keys, rows, data files, distinct values of the
    first cluster key, and ``files_per_key``: the average number of files a
    value of the first key occurs in. 1.0 means a scan for one value touches a
    single file; the number of files means no co-location at all.
    """
    store = StoredWarehouse(spark, data_dir)
    store.refresh()
    out = None
    for name in DATASETS:
        df = store.read(name)
        keys = CLUSTER_KEYS[name]
        lead = keys[0]
        located = df.select(F.col(lead).alias("_k"), F.input_file_name().alias("_file"))
        per_pair = located.groupBy("_k", "_file").agg(F.count(F.lit(1)).alias("_n"))
        stats = per_pair.agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count_distinct("_file").alias("files"),
            F.count_distinct("_k").alias("key_values"),
            F.count("_k").alias("_pairs"),
        ).select(
            F.lit(name).alias("dataset"),
            F.lit(",".join(keys)).alias("cluster_keys"),
            "rows",
            "files",
            "key_values",
            F.round(F.col("_pairs") / F.col("key_values"), 3).alias("files_per_key"),
        )
        out = stats if out is None else out.unionByName(stats)
    return out


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored warehouse, then list per committed run and entity the files and rows it loaded."""
    store = StoredWarehouse(spark, data_dir)
    store.refresh()
    return store.loaded_files().groupBy(F.col("_run").alias("run"), "entity").agg(
        F.count("file_path").alias("files"), F.sum("rows_loaded").cast("bigint").alias("rows_loaded")
    )
