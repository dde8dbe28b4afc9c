"""Keyed tables maintained from the change stream in the order that changes are delivered, late ones included.

Clean rows are split once by the time they were ingested, and each batch is then applied and committed on its own. The tables
and their progress lie in the warehouse's folder: a stopped job goes on with the first batch not yet committed, and
a job with nothing new applies nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.cleaning import SILVER_COLUMNS
from emporium.operators.scd import END, START
from emporium.plans.warehouse import CLEAN, Warehouse
from emporium.streaming.keyed import KeyedTable
from emporium.streaming.storage import warehouse_root

AGAIN = "again"


def apply_in_order(table: KeyedTable, rows: DataFrame, position: Column) -> None:
    """Apply the batches of ``rows``, one for each ``position``, in ascending order, then the middle one again.

    Batches that an earlier run committed are passed over.
    """
    applied = table.applied()
    placed = rows.withColumn("_position", position)
    # One value for each scheduled run.
    order = sorted(r["_position"] for r in placed.select("_position").distinct().collect())
    waiting = [p for p in order if str(p) not in applied]
    repeat = [order[len(order) // 2]] if order and AGAIN not in applied else []
    if not waiting and not repeat:
        return
    # A folder for each call: committed batches stay where an earlier call has put them.
    split = f"split/from={0 if table.version is None else table.version + 1}"
    needed = placed.where(F.col("_position").isin(waiting + repeat)).hint("rebalance", "_position")
    needed.write.mode("overwrite").partitionBy("_position").parquet(f"{table.path}/{split}")
    for p in waiting:
        table.apply(f"{split}/_position={p}", str(p))
    for p in repeat:  # its rows are added a second time
        table.apply(table.spark.read.schema(rows.schema).parquet(f"{table.path}/{split}/_position={p}"), AGAIN)


def scd1_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders and line items maintained batch by batch: daily files by ingest time, then backfilled ones."""
    w = Warehouse(spark, data_dir, ["orders", "line_items"], CLEAN)
    home = f"{warehouse_root(spark, data_dir)}/scd1_incremental"
    late = F.col("_source_file").contains("backfill")
    # All backfilled batches come after all daily ones: 2**60 microseconds are 36,000 years.
    position = F.unix_micros(F.col("_ingested_at")) + F.when(late, F.lit(2**60)).otherwise(0)
    orders = KeyedTable(spark, f"{home}/orders_current", "order_id", cluster_by=("order_date", "status"))
    items = KeyedTable(spark, f"{home}/line_items_current", "line_item_id", cluster_by=("order_id",))
    with ThreadPoolExecutor(max_workers=2) as pool:
        for job in [pool.submit(apply_in_order, orders, w.silver("orders"), position),
                    pool.submit(apply_in_order, items, w.silver("line_items"), position)]:
            job.result()
    return orders.read().select(*SILVER_COLUMNS["orders"])


def scd2_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history maintained batch by batch, newest batch first, so that every batch is late."""
    home = f"{warehouse_root(spark, data_dir)}/scd2_incremental"
    table = KeyedTable(spark, f"{home}/dim_customers", "customer_id", history=True, cluster_by=("customer_id",))
    customers = Warehouse(spark, data_dir, ["customers"], CLEAN).silver("customers")
    apply_in_order(table, customers, -F.unix_micros(F.col("_ingested_at")))
    return table.read().select(*SILVER_COLUMNS["customers"], START, END)
