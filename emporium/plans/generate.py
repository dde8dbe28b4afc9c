"""Generate a synthetic retail landing set and validate it.

Customers, orders and line items are drawn deterministically
(:mod:`emporium.operators.synth`), pinned in staging tables so that every later
step reads the same rows, written as JSON-lines folders in the raw feed schema
(replacing earlier output), validated, and the staging tables are dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.rounding import div_round_half_up
from emporium.operators import quality, synth
from emporium.sources.landing import read_table
from emporium.streaming.storage import warehouse_root

DEFAULT_CUSTOMERS = 10_000
DEFAULT_ORDERS = 50_000
DEFAULT_SEED = 42
STAGING_DB = "emporium_staging"


def _stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Pin ``df`` in a managed staging table and read it back."""
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def validation_report(customers: DataFrame, orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Checks of a generated set: tier mix, orders per tier, orphans, reconciliation."""
    tier_mix = customers.groupBy("membership_level").agg(F.count(F.lit(1)).alias("customers"))
    current_orders = orders.select("order_id", "customer_id", "total_amount")
    per_tier = quality.orders_per_tier(
        current_orders.withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)")),
        customers.select("customer_id", "membership_level"),
    )
    orphan_orders = orders.join(customers.select("customer_id"), "customer_id", "left_anti")
    orphan_items = items.join(orders.select("order_id"), "order_id", "left_anti")
    line_value = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(12,2)"), 2)
    sums = items.groupBy("order_id").agg(F.sum(line_value).alias("computed_total"))
    mismatched = orders.join(sums, "order_id", "left").where(
        ~F.coalesce(F.col("computed_total") == F.col("total_amount").cast("decimal(22,2)"), F.lit(False))
    )
    return {
        "tier_mix": tier_mix.select(
            "membership_level", "customers",
            div_round_half_up(F.col("customers") * 100, F.sum("customers").over(Window.partitionBy()), 1)
            .cast("double").alias("share_pct"),
        ),
        "orders_per_tier": per_tier,
        "orphan_orders": orphan_orders,
        "orphan_line_items": orphan_items,
        "unreconciled_orders": mismatched,
    }


def generate_retail_data(
    spark: SparkSession,
    data_dir: str,
    n_customers: int = DEFAULT_CUSTOMERS,
    n_orders: int = DEFAULT_ORDERS,
    seed: int = DEFAULT_SEED,
    start: str = "2025-03-09",
    days: int = 365,
    output: str | None = None,
) -> DataFrame:
    """Write customers, orders and line items as JSON-lines folders; rows written per entity.

    ``data_dir`` supplies the product catalog; ``output`` defaults to a folder
    under the stored warehouse. Raises when a generated set has orphans or an
    order total that disagrees with its lines. The tier mix and the orders per tier are written beside the
    data, in ``validation``.
    """
    root = warehouse_root(spark, data_dir)
    out = output or f"{root}/generated"
    tag = uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGING_DB} LOCATION '{root}/staging'")
    staging = {name: f"{STAGING_DB}.{name}_{tag}" for name in ("customers", "orders")}
    try:
        customers = _stage(spark, synth.gen_customers(spark, n_customers, seed), staging["customers"])
        orders = _stage(spark, synth.gen_orders(customers, n_orders, seed, start, days), staging["orders"])
        catalog = read_table(spark, data_dir, "product_catalog")
        items = synth.gen_line_items(orders, catalog, seed)
        totals = synth.attach_order_totals(orders, items)

        customers.write.mode("overwrite").json(f"{out}/customers")
        totals.select("order_id", "customer_id", F.col("order_date").cast("string").alias("order_date"),
                      "total_amount", "status").write.mode("overwrite").json(f"{out}/orders")
        items.write.mode("overwrite").json(f"{out}/line_items")

        written = {
            "customers": spark.read.json(f"{out}/customers"),
            "orders": spark.read.json(f"{out}/orders"),
            "line_items": spark.read.json(f"{out}/line_items"),
        }
        report = validation_report(written["customers"], written["orders"], written["line_items"])
        for check in ("orphan_orders", "orphan_line_items", "unreconciled_orders"):
            if report[check].limit(1).count() > 0:
                raise ValueError(f"generated data failed validation: {check}")
        for summary in ("tier_mix", "orders_per_tier"):
            report[summary].write.mode("overwrite").json(f"{out}/validation/{summary}")
        parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("entity"), "rows")
                 for name, df in written.items()]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])
    finally:
        for table in staging.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
