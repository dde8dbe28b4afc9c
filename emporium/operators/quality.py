"""Data-quality checks over the warehouse layers.

Each check returns a DataFrame rather than printing, so it can be stored,
compared across runs or asserted on. Every check covers all rows; none samples.
Joins against the customer table first reduce orders to one row per customer,
so a customer that owns a large share of the orders does not skew them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import utc_date
from emporium.functions.rounding import div_round_half_up
from emporium.operators.joins import bounded_broadcast


def share_pct(count_col: str) -> Column:
    """``count * 100 / total`` over all rows of a small (already aggregated) result, 1 place."""
    total = F.sum(count_col).over(Window.partitionBy())
    return div_round_half_up(F.col(count_col) * 100, total, 1).cast("double")


def row_counts(layers: dict[str, tuple[DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """Rows per entity at each layer: landed lines, silver rows, current keys.

    Each layer is reduced to a one-row count; the counts are stacked and
    folded into one row per entity by a grouped sum.
    """
    stacked = None
    for entity, frames in layers.items():
        for layer, df in zip(("landed_rows", "silver_rows", "current_rows"), frames):
            part = df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(entity).alias("entity"), F.lit(layer).alias("layer"), "n"
            )
            stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("entity").agg(
        *[
            F.sum(F.when(F.col("layer") == layer, F.col("n"))).cast("bigint").alias(layer)
            for layer in ("landed_rows", "silver_rows", "current_rows")
        ]
    )


def membership_distribution(customers_current: DataFrame) -> DataFrame:
    """Current customers per membership tier with their share of all current customers."""
    counts = customers_current.groupBy("membership_level").agg(F.count("customer_id").alias("customer_count"))
    return counts.select("membership_level", "customer_count", share_pct("customer_count").alias("share_pct"))


def orders_per_customer_id(orders_current: DataFrame) -> DataFrame:
    """Per customer_id: order count and revenue (one row per buying customer)."""
    return orders_current.groupBy("customer_id").agg(
        F.count("order_id").alias("_orders"), F.sum("total_amount").alias("_revenue")
    )


def orders_per_tier(orders_current: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Orders, buying customers, orders per buyer and average order per current tier."""
    buyers = orders_per_customer_id(orders_current).join(
        customers_current.select("customer_id", "membership_level"), "customer_id", "inner"
    )
    agg = buyers.groupBy("membership_level").agg(
        F.sum("_orders").cast("bigint").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("_revenue").alias("_revenue"),
    )
    return agg.select(
        "membership_level",
        "total_orders",
        "unique_customers",
        div_round_half_up(F.col("total_orders"), F.col("unique_customers"), 1).cast("double").alias("orders_per_customer"),
        div_round_half_up(F.col("_revenue"), F.col("total_orders"), 2).cast("double").alias("avg_order_value"),
    )


def orphan_orders(orders_current: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Current orders whose customer_id names no current customer."""
    return orders_current.join(customers_current.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "total_amount"
    )


def orphan_line_items(line_items_current: DataFrame, orders_current: DataFrame) -> DataFrame:
    """Current line items whose order_id names no current order."""
    return line_items_current.join(orders_current.select("order_id"), "order_id", "left_anti").select(
        "line_item_id", "order_id", "product_name", "line_total"
    )


def line_totals_per_order(line_items_current: DataFrame) -> DataFrame:
    """Per order_id: sum of per-line ``round(quantity * unit_price, 2)`` and line count."""
    line_value = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"), 2)
    return line_items_current.groupBy("order_id").agg(
        F.sum(line_value).cast("decimal(22,2)").alias("computed_total"),
        F.count("line_item_id").alias("line_count"),
    )


def total_reconciliation(orders_current: DataFrame, line_items_current: DataFrame) -> DataFrame:
    """Every current order's total beside the sum of its current lines."""
    joined = orders_current.select("order_id", "total_amount").join(
        line_totals_per_order(line_items_current), "order_id", "left"
    )
    return joined.select(
        "order_id",
        "total_amount",
        "computed_total",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("computed_total") == F.col("total_amount"), F.lit(False)).alias("matches"),
    )


def items_per_order_distribution(orders_current: DataFrame, line_items_current: DataFrame) -> DataFrame:
    """Current orders by number of current lines (0 allowed), with shares."""
    per_order = orders_current.select("order_id").join(
        line_items_current.groupBy("order_id").agg(F.count("line_item_id").alias("_n")), "order_id", "left"
    )
    counts = per_order.groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("line_count")).agg(
        F.count("order_id").alias("orders")
    )
    return counts.select("line_count", "orders", share_pct("orders").alias("share_pct"))


def quantity_distribution(line_items_current: DataFrame) -> DataFrame:
    """Current lines per quantity value, with shares."""
    counts = line_items_current.groupBy("quantity").agg(F.count("line_item_id").alias("lines"))
    return counts.select("quantity", "lines", share_pct("lines").alias("share_pct"))


def _signed_pct(num_cents: Column, den_cents: Column) -> Column:
    """``num * 100 / den`` rounded half away from zero to 1 place, for signed ``num``."""
    mag = div_round_half_up(F.abs(num_cents) * 100, den_cents, 1)
    return F.when(num_cents < 0, -mag).otherwise(mag)


def price_deviations(line_items_current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current lines whose unit price differs from the catalog list price (exact name match)."""
    cat = bounded_broadcast(
        catalog.select("product_name", F.col("list_price").cast("decimal(10,2)").alias("list_price"))
    )
    joined = line_items_current.join(cat, "product_name", "inner").where(F.col("unit_price") != F.col("list_price"))
    list_cents = (F.col("list_price") * 100).cast("decimal(38,0)")
    unit_cents = (F.col("unit_price") * 100).cast("decimal(38,0)")
    return joined.select(
        "line_item_id",
        "product_name",
        "list_price",
        "unit_price",
        _signed_pct(list_cents - unit_cents, list_cents).cast("double").alias("discount_pct"),
    )


def unknown_products(line_items_current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product names on current lines that match no catalog name exactly.

    ``catalog_match`` is the catalog name equal ignoring case, NULL if there is
    none or more than one.
    """
    names = line_items_current.groupBy("product_name").agg(F.count("line_item_id").alias("lines"))
    cat_names = bounded_broadcast(catalog.select("product_name"))
    unknown = names.join(cat_names, "product_name", "left_anti")
    folded = bounded_broadcast(
        catalog.groupBy(F.lower("product_name").alias("_folded")).agg(
            F.count("product_name").alias("_n"), F.min("product_name").alias("_name")
        )
    )
    joined = unknown.join(folded, F.lower(unknown["product_name"]) == folded["_folded"], "left")
    return joined.select(
        "product_name", "lines", F.when(F.col("_n") == 1, F.col("_name")).alias("catalog_match")
    )


def late_orders(orders_current: DataFrame, silver_orders: DataFrame, min_days: int = 7) -> DataFrame:
    """Current orders whose first landing came ``min_days`` or more after the order date."""
    first = silver_orders.groupBy("order_id").agg(F.min("_ingested_at").alias("first_ingested_at"))
    joined = orders_current.select("order_id", "order_date").join(first, "order_id", "inner")
    lateness = F.datediff(utc_date(F.col("first_ingested_at")), F.col("order_date")).cast("int")
    return joined.select("order_id", "order_date", "first_ingested_at", lateness.alias("lateness_days")).where(
        F.col("lateness_days") >= F.lit(min_days)
    )
