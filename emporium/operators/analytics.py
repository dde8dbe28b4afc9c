"""Sales and customer analytics over the gold tables.

Orders are reduced to one row per join key before they meet the customer
history, so a customer that owns a large share of all orders does not become a
hot join key; products are summed with partial aggregation for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import month_start_date, utc_date
from emporium.functions.rounding import div_round_half_up
from emporium.operators import scd
from emporium.operators.gold import count_where, status_is
from emporium.operators.joins import bounded_broadcast
from emporium.sources.entities import AT_RISK_STATUSES, REALIZED_STATUSES


def daily_sales_by_region(orders_current: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Orders and exact revenue per (order_date, current customer region); unknown customers under NULL."""
    per_day_customer = orders_current.groupBy("order_date", "customer_id").agg(
        F.count("order_id").alias("_orders"), F.sum("total_amount").alias("_revenue")
    )
    joined = per_day_customer.join(customers_current.select("customer_id", "region"), "customer_id", "left")
    return joined.groupBy("order_date", "region").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def product_daily_sales(line_items_current: DataFrame, orders_current: DataFrame) -> DataFrame:
    """Units, exact revenue and distinct orders per (order date of the line's order, product)."""
    joined = line_items_current.select("order_id", "product_name", "quantity", "line_total").join(
        orders_current.select("order_id", "order_date"), "order_id", "inner"
    )
    return joined.groupBy("order_date", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("line_total").cast("decimal(32,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def category_sales(line_items_current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, units and exact revenue per catalog category; unmatched names under NULL."""
    per_product = line_items_current.groupBy("product_name").agg(
        F.count("line_item_id").alias("_lines"),
        F.sum("quantity").alias("_qty"),
        F.sum("line_total").alias("_rev"),
    )
    cat = bounded_broadcast(catalog.select("product_name", "category"))
    joined = per_product.join(cat, "product_name", "left")
    return joined.groupBy("category").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_qty").cast("bigint").alias("quantity"),
        F.sum("_rev").cast("decimal(32,2)").alias("revenue"),
    )


def revenue_by_tier_at_order_time(orders_current: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders and exact revenue per tier held when each order's current state landed.

    Orders are first reduced to one row per (customer, landing time); each such
    row meets the few versions of its customer and keeps the one whose
    ``[__START_AT, __END_AT)`` holds the landing time.
    """
    per_landing = orders_current.groupBy("customer_id", "_ingested_at").agg(
        F.count("order_id").alias("_orders"), F.sum("total_amount").alias("_revenue")
    )
    versions = dim_customers.select(
        F.col("customer_id").alias("_cid"), "membership_level", scd.START, scd.END
    )
    cond = (
        (per_landing["customer_id"] == versions["_cid"])
        & (versions[scd.START] <= per_landing["_ingested_at"])
        & (versions[scd.END].isNull() | (per_landing["_ingested_at"] < versions[scd.END]))
    )
    joined = per_landing.join(versions, cond, "left")
    return joined.groupBy("membership_level").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def monthly_cancellations(orders_current: DataFrame) -> DataFrame:
    """Orders, cancellations, returns and their rates per calendar month of order_date."""
    agg = orders_current.groupBy(month_start_date(F.col("order_date")).alias("month")).agg(
        F.count("order_id").alias("orders"),
        count_where(status_is("Cancelled")).alias("cancelled"),
        count_where(status_is("Returned")).alias("returned"),
    )
    return agg.select(
        "month",
        "orders",
        "cancelled",
        "returned",
        div_round_half_up(F.col("cancelled") * 100, F.col("orders"), 1).cast("double").alias("cancellation_rate_pct"),
        div_round_half_up(F.col("returned") * 100, F.col("orders"), 1).cast("double").alias("return_rate_pct"),
    )


def customers_without_orders(customers_current: DataFrame, orders_current: DataFrame) -> DataFrame:
    """Current customers with no current order."""
    buyers = orders_current.select("customer_id").distinct()
    return customers_current.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "membership_level", "region", scd.START
    )


def customer_lifetime(customers_current: DataFrame, orders_current: DataFrame) -> DataFrame:
    """Per current customer: orders, revenue, cancellations, first and last order dates."""
    per_customer = orders_current.groupBy("customer_id").agg(
        F.count("order_id").alias("_orders"),
        F.sum("total_amount").alias("_revenue"),
        count_where(status_is("Cancelled")).alias("_cancelled"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = customers_current.select("customer_id", "membership_level").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        "membership_level",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.col("_cancelled"), F.lit(0)).cast("bigint").alias("cancelled_orders"),
        "first_order_date",
        "last_order_date",
    )


def region_tier_matrix(customers_current: DataFrame) -> DataFrame:
    """Current customers per (region, membership tier)."""
    return customers_current.groupBy("region", "membership_level").agg(F.count("customer_id").alias("customer_count"))


def channel_mix(bronze_orders: DataFrame) -> DataFrame:
    """Orders and amounts per sales channel over the latest clean bronze row of each order.

    ``channel`` is a key that appeared in later order files; it exists only in
    bronze, where schema evolution made it a column. Amounts are summed exactly
    (as decimals of the JSON numbers) before rounding to 2 places; amounts too
    large for a decimal, from 1e22, are added as doubles.
    """
    if "channel" not in bronze_orders.columns:
        bronze_orders = bronze_orders.withColumn("channel", F.lit(None).cast("string"))
    clean = bronze_orders.where(F.col("order_id").isNotNull() & F.col("_rescued_data").isNull())
    latest = scd.latest_per_key(clean.select("order_id", "channel", "total_amount", *scd.SEQUENCE), "order_id")
    exact = F.col("total_amount").try_cast("decimal(28,6)")
    agg = latest.groupBy("channel").agg(
        F.count("order_id").alias("orders"),
        F.sum(exact).alias("_amount"),
        F.sum(F.when(exact.isNull(), F.col("total_amount"))).alias("_huge"),
    )
    amount = F.round(F.col("_amount"), 2).cast("double")
    return agg.select("channel", "orders", F.coalesce(amount + F.col("_huge"), amount, F.col("_huge")).alias("amount"))


def status_transitions(silver_orders: DataFrame) -> DataFrame:
    """Counts of consecutive status changes per order, in sequence order."""
    w = Window.partitionBy("order_id").orderBy(*[F.col(c).asc() for c in scd.SEQUENCE])
    staged = silver_orders.select("order_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"))
    changes = staged.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def membership_tier_history(dim_customers: DataFrame) -> DataFrame:
    """Every tier change of every customer, with direction."""
    w = Window.partitionBy("customer_id").orderBy(F.col(scd.START).asc())
    staged = dim_customers.select(
        "customer_id",
        F.col(scd.START).alias("changed_at"),
        F.lag("membership_level").over(w).alias("from_level"),
        F.col("membership_level").alias("to_level"),
        F.lag("membership_tier_rank").over(w).alias("_from_rank"),
        F.col("membership_tier_rank").alias("_to_rank"),
    )
    changes = staged.where(F.col("from_level").isNotNull() & (F.col("from_level") != F.col("to_level")))
    direction = F.when(F.col("_to_rank") > F.col("_from_rank"), "upgrade").when(
        F.col("_to_rank") < F.col("_from_rank"), "downgrade"
    )
    return changes.select("customer_id", "changed_at", "from_level", "to_level", direction.alias("direction"))


def customer_cohorts(orders_current: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts: customers, orders and revenue by months since the first order.

    A customer's cohort is the calendar month of its first current order.
    Orders are first reduced to one row per (customer, month), so a customer
    with a large share of all orders adds at most one row per month; the
    cohort of each customer is then the minimum over those few rows.
    """
    per_month = orders_current.groupBy("customer_id", month_start_date(F.col("order_date")).alias("month")).agg(
        F.count("order_id").alias("_orders"), F.sum("total_amount").alias("_revenue")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    staged = per_month.select("*", cohort.alias("cohort_month"))
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return staged.groupBy("cohort_month", offset.alias("months_since_first")).agg(
        F.count("customer_id").alias("active_customers"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def order_line_mart(
    line_items_current: DataFrame, orders_current: DataFrame, dim_customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Every current line item with its order, its product's category and the customer's tier and region then.

    "Then" is the moment the order's current state landed. Customer versions are looked up once for each
    (customer, landing time), so a customer that owns a large share of all orders is no hot join key.
    """
    landings = orders_current.select("customer_id", "_ingested_at").distinct()
    versions = dim_customers.select(
        F.col("customer_id").alias("_cid"), "membership_level", "region", scd.START, scd.END
    )
    valid = (
        (landings["customer_id"] == versions["_cid"])
        & (versions[scd.START] <= landings["_ingested_at"])
        & (versions[scd.END].isNull() | (landings["_ingested_at"] < versions[scd.END]))
    )
    known = landings.join(versions, valid).select("customer_id", "_ingested_at", "membership_level", "region")
    orders = orders_current.select("order_id", "customer_id", "order_date", "status", "_ingested_at").join(
        known, ["customer_id", "_ingested_at"], "left"
    )
    lines = line_items_current.select("line_item_id", "order_id", "product_name", "quantity", "unit_price", "line_total")
    return (
        lines.join(orders.drop("_ingested_at"), "order_id", "left")
        .join(bounded_broadcast(catalog.select("product_name", "category")), "product_name", "left")
        .select(
            "line_item_id", "order_id", "customer_id", "order_date", "status", "membership_level", "region",
            "product_name", "category", "quantity", "unit_price", "line_total",
        )
    )


def products_bought_together(line_items_current: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders holding both and the pair's lift.

    Lift compares those orders with the number expected if products were bought independently. Products are
    told apart by their exact names, and a product counts once in an order.
    """
    baskets = line_items_current.select("order_id", "product_name").distinct()
    pairs = (
        baskets.withColumnRenamed("product_name", "product_a")
        .join(baskets.withColumnRenamed("product_name", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    holding = baskets.groupBy("product_name").agg(F.count(F.lit(1)).cast("double").alias("n"))
    all_baskets = line_items_current.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (
        pairs.join(holding.select(F.col("product_name").alias("product_a"), F.col("n").alias("_a")), "product_a")
        .join(holding.select(F.col("product_name").alias("product_b"), F.col("n").alias("_b")), "product_b")
        .select("product_a", "product_b", "orders", (F.col("orders") * all_baskets / (F.col("_a") * F.col("_b"))).alias("lift"))
    )


def revenue_restatement(silver_orders: DataFrame) -> DataFrame:
    """Revenue per order month as it stood at the start of each later calendar month.

    A state of an order counts from the first month start after it landed until the first one after its next
    state landed. Each state is therefore added once and taken off at most once, and the figures of a month
    start are running sums of these changes; orders are never repeated for every month start.
    """
    def next_month(landed):
        return F.add_months(month_start_date(utc_date(landed)), 1)

    by_sequence = Window.partitionBy("order_id").orderBy(*scd.SEQUENCE)
    states = silver_orders.select(
        month_start_date(F.col("order_date")).alias("order_month"), "total_amount", "status",
        next_month(F.col("_ingested_at")).alias("enters"),
        next_month(F.lead("_ingested_at").over(by_sequence)).alias("leaves"),
    ).where("leaves IS NULL OR enters < leaves")
    moves = F.array(
        F.struct(F.col("enters").alias("as_of"), F.lit(1).alias("sign")),
        F.struct(F.col("leaves").alias("as_of"), F.lit(-1).alias("sign")),
    )
    amount = F.col("total_amount") * F.col("sign")
    changes = (
        states.select("order_month", "total_amount", "status", F.inline(moves))
        .where("as_of IS NOT NULL")
        .groupBy("order_month", "as_of")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(amount).alias("total_revenue"),
            F.sum(F.when(status_is(*REALIZED_STATUSES), amount).otherwise(0)).alias("realized_revenue"),
            F.sum(F.when(status_is(*AT_RISK_STATUSES), amount).otherwise(0)).alias("at_risk_revenue"),
        )
    )
    # From here on there is at most one row per pair of calendar months.
    by_date = Window.partitionBy("order_month").orderBy("as_of")
    until = F.coalesce(
        F.add_months(F.lead("as_of").over(by_date), -1), F.max("as_of").over(Window.partitionBy())
    )
    money = ("total_revenue", "realized_revenue", "at_risk_revenue")
    standing = changes.select(
        "order_month", "as_of", until.alias("until"), F.sum("orders").over(by_date).alias("orders"),
        *[F.sum(c).over(by_date).cast("decimal(22,2)").alias(c) for c in money],
    )
    return standing.where("orders > 0").select(
        "order_month", F.explode(F.expr("sequence(as_of, until, INTERVAL 1 MONTH)")).alias("as_of"), "orders", *money
    )
