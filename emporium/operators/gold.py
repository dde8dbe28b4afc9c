"""Gold aggregates: the daily sales summary and per-tier membership metrics.

Money stays DECIMAL through every sum; averages and rates are rounded half away
from zero from the exact quotient (:func:`div_round_half_up`), so results do not
depend on partitioning or on the order rows are summed in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.rounding import div_round_half_up
from emporium.sources.entities import AT_RISK_STATUSES, PIPELINE_STATUSES, REALIZED_STATUSES

DAILY_SALES_COLUMNS = [
    "order_date", "total_orders", "unique_customers", "total_revenue", "avg_order_value",
    "min_order_value", "max_order_value", "stddev_order_value", "delivered_count", "shipped_count",
    "processing_count", "pending_count", "cancelled_count", "returned_count", "realized_revenue",
    "at_risk_revenue", "pipeline_revenue",
]

MEMBERSHIP_METRICS_COLUMNS = [
    "membership_level", "membership_tier_rank", "total_customers", "total_orders", "orders_per_customer",
    "total_revenue", "avg_order_value", "min_order_value", "max_order_value", "avg_ltv_per_customer",
    "delivered_orders", "cancelled_orders", "returned_orders", "cancellation_rate_pct", "total_line_items",
    "avg_items_per_order", "avg_unit_price", "avg_quantity_per_line",
]


def status_is(*statuses: str) -> Column:
    return F.col("status").isin(list(statuses))


def sum_where(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows matching ``cond``; NULL when no row matches."""
    return F.sum(F.when(cond, value))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def daily_sales_summary(orders_current: DataFrame) -> DataFrame:
    """One row per order date with orders: volume, spread, status counts, revenue buckets.

    ``orders_current`` holds one row per order_id, so counting its rows counts
    distinct orders without a distinct aggregate.
    """
    amount = F.col("total_amount")
    zero = F.lit(0).cast("decimal(23,2)")
    agg = orders_current.groupBy("order_date").agg(
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum(amount).alias("_sum"),
        F.count(amount).alias("_n"),
        F.min(amount).alias("_min"),
        F.max(amount).alias("_max"),
        F.stddev_samp(amount).alias("_sd"),
        count_where(status_is("Delivered")).alias("delivered_count"),
        count_where(status_is("Shipped")).alias("shipped_count"),
        count_where(status_is("Processing")).alias("processing_count"),
        count_where(status_is("Pending")).alias("pending_count"),
        count_where(status_is("Cancelled")).alias("cancelled_count"),
        count_where(status_is("Returned")).alias("returned_count"),
        sum_where(status_is(*REALIZED_STATUSES), amount).alias("_realized"),
        sum_where(status_is(*AT_RISK_STATUSES), amount).alias("_at_risk"),
        sum_where(status_is(*PIPELINE_STATUSES), amount).alias("_pipeline"),
    )
    return agg.select(
        "order_date",
        "total_orders",
        "unique_customers",
        F.col("_sum").cast("decimal(23,2)").alias("total_revenue"),
        div_round_half_up(F.col("_sum"), F.col("_n"), 2).cast("decimal(13,2)").alias("avg_order_value"),
        F.col("_min").cast("decimal(13,2)").alias("min_order_value"),
        F.col("_max").cast("decimal(13,2)").alias("max_order_value"),
        F.round(F.col("_sd"), 2).alias("stddev_order_value"),
        "delivered_count",
        "shipped_count",
        "processing_count",
        "pending_count",
        "cancelled_count",
        "returned_count",
        F.coalesce(F.col("_realized").cast("decimal(23,2)"), zero).alias("realized_revenue"),
        F.coalesce(F.col("_at_risk").cast("decimal(23,2)"), zero).alias("at_risk_revenue"),
        F.coalesce(F.col("_pipeline").cast("decimal(23,2)"), zero).alias("pipeline_revenue"),
    )


def lines_per_order(line_items_current: DataFrame) -> DataFrame:
    """Per order_id: line count and the sums behind the per-line means."""
    return line_items_current.groupBy("order_id").agg(
        F.count("line_item_id").alias("_lines"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
        F.sum("quantity").alias("_qty_sum"),
        F.count("quantity").alias("_qty_n"),
    )


def per_customer_orders(orders_current: DataFrame, line_items_current: DataFrame) -> DataFrame:
    """Per customer: order count, revenue, min/max order, status counts and line sums.

    Orders are aggregated per customer before meeting the customer table, so a
    customer that owns a large share of all orders becomes one row early (the
    partial aggregation combines it inside every map task) instead of skewing a
    join and the final shuffle.
    """
    per_order = orders_current.select("order_id", "customer_id", "total_amount", "status").join(
        lines_per_order(line_items_current), "order_id", "left"
    )
    amount = F.col("total_amount")
    return per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("_orders"),
        F.sum(amount).alias("_revenue"),
        F.min(amount).alias("_min"),
        F.max(amount).alias("_max"),
        count_where(status_is("Delivered")).alias("_delivered"),
        count_where(status_is("Cancelled")).alias("_cancelled"),
        count_where(status_is("Returned")).alias("_returned"),
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("_lines"),
        F.sum("_price_sum").alias("_price_sum"),
        F.coalesce(F.sum("_price_n"), F.lit(0)).alias("_price_n"),
        F.sum("_qty_sum").alias("_qty_sum"),
        F.coalesce(F.sum("_qty_n"), F.lit(0)).alias("_qty_n"),
    )


def membership_metrics(
    customers_current: DataFrame, orders_current: DataFrame, line_items_current: DataFrame
) -> DataFrame:
    """One row per membership tier holding current customers, in tier-rank order.

    A customer's orders all count in its current tier; orders of unknown
    customers are left out; lines join orders on order_id. Current customers
    and current orders hold one row per key, so plain counts are distinct.
    """
    per_customer = per_customer_orders(orders_current, line_items_current)
    customers = customers_current.select("customer_id", "membership_level", "membership_tier_rank")
    joined = customers.join(per_customer, "customer_id", "left")
    agg = joined.groupBy("membership_level", "membership_tier_rank").agg(
        F.count("customer_id").alias("total_customers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.sum("_revenue").alias("_revenue"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.coalesce(F.sum("_delivered"), F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.coalesce(F.sum("_cancelled"), F.lit(0)).cast("bigint").alias("cancelled_orders"),
        F.coalesce(F.sum("_returned"), F.lit(0)).cast("bigint").alias("returned_orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("total_line_items"),
        F.sum("_price_sum").alias("_price_sum"),
        F.coalesce(F.sum("_price_n"), F.lit(0)).alias("_price_n"),
        F.sum("_qty_sum").alias("_qty_sum"),
        F.coalesce(F.sum("_qty_n"), F.lit(0)).alias("_qty_n"),
    )
    orders = F.col("total_orders")
    customers_n = F.col("total_customers")
    return agg.select(
        "membership_level",
        "membership_tier_rank",
        "total_customers",
        "total_orders",
        div_round_half_up(orders, customers_n, 1).cast("double").alias("orders_per_customer"),
        F.col("_revenue").cast("decimal(23,2)").alias("total_revenue"),
        div_round_half_up(F.col("_revenue"), orders, 2).cast("decimal(13,2)").alias("avg_order_value"),
        F.col("_min").cast("decimal(13,2)").alias("min_order_value"),
        F.col("_max").cast("decimal(13,2)").alias("max_order_value"),
        div_round_half_up(F.col("_revenue"), customers_n, 2).cast("decimal(24,2)").alias("avg_ltv_per_customer"),
        "delivered_orders",
        "cancelled_orders",
        "returned_orders",
        div_round_half_up(F.col("cancelled_orders") * 100, orders, 1).cast("decimal(26,1)").alias("cancellation_rate_pct"),
        "total_line_items",
        div_round_half_up(F.col("total_line_items"), orders, 1).cast("double").alias("avg_items_per_order"),
        div_round_half_up(F.col("_price_sum"), F.col("_price_n"), 2).cast("decimal(11,2)").alias("avg_unit_price"),
        div_round_half_up(F.col("_qty_sum"), F.col("_qty_n"), 2).cast("double").alias("avg_quantity_per_line"),
    ).orderBy("membership_tier_rank", "membership_level")
