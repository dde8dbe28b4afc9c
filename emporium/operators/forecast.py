"""Expected orders per customer and expected units per product, from what had landed by a cutoff.

Customers of one membership tier are taken to order at rates that vary around the tier's mean (a gamma
distribution, so that a customer's count of past orders is negative binomial). The spread is learned from the
counts themselves, and each customer's rate is its own count drawn towards the tier's mean: far for one with
little history in a uniform tier, barely for one whose history says more.

The units of a product in a region are the mean of its past months, in which each month counts less than the
one after it. How fast months fade is chosen for each product by how well it would have predicted the product's
past months in all regions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import utc_timestamp
from emporium.operators import scd

#: Part of each tier, by order count, that the mean and spread are learned from; wholesale buyers lie beyond it.
ORDINARY_SHARE = 0.99

#: Weights of a month relative to the next, among which each product chooses.
MONTHLY_FADING = (0.7, 0.85, 0.95, 1.0)


def customer_order_forecast(
    dim_customers: DataFrame,
    silver_orders: DataFrame,
    orders_current: DataFrame,
    cutoff: date | str = "2025-12-09",
    horizon: int = 90,
) -> DataFrame:
    """Expected and actual orders in the ``horizon`` days from ``cutoff`` of every customer known by then.

    Expectations use only rows that landed before the cutoff; actual orders are those known today.
    """
    instant, day = utc_timestamp(str(cutoff)), F.lit(str(cutoff)).cast("date")
    customers = dim_customers.where(F.col(scd.START) < instant).groupBy("customer_id").agg(
        F.max_by("membership_level", scd.START).alias("tier")
    )
    known = scd.latest_per_key(silver_orders.where(F.col("_ingested_at") < instant), "order_id").where(
        F.col("order_date") < day
    )
    past = known.groupBy("customer_id").agg(F.count(F.lit(1)).alias("past"))
    observed = known.agg(F.date_diff(day, F.min("order_date"))).scalar()
    actual = orders_current.where((F.col("order_date") >= day) & (F.col("order_date") < F.date_add(day, horizon)))
    actual = actual.groupBy("customer_id").agg(F.count(F.lit(1)).alias("actual"))

    counted = customers.join(past, "customer_id", "left").select(
        "customer_id", "tier", F.coalesce("past", F.lit(0)).alias("past")
    )
    sizes = counted.groupBy("tier", "past").agg(F.count(F.lit(1)).alias("n"))
    limits = sizes.groupBy("tier").agg(F.percentile("past", F.lit(ORDINARY_SHARE), F.col("n")).alias("limit"))
    tiers = counted.join(limits, "tier").where("past <= limit").groupBy("tier").agg(
        F.avg("past").alias("mean"), F.var_samp("past").alias("variance")
    )
    # Chance alone gives counts a variance equal to their mean; what exceeds it is the spread of the rates.
    own_weight = F.when(F.col("variance") > F.col("mean"), 1 - F.col("mean") / F.col("variance")).otherwise(0)
    drawn = own_weight * F.col("past") + (1 - own_weight) * F.col("mean")
    # Two standard deviations below its own count is as far as a heavy buyer is drawn down.
    count = F.greatest(drawn, F.col("past") - 2 * F.sqrt("past"))
    return counted.join(tiers, "tier").join(actual, "customer_id", "left").select(
        "customer_id",
        F.coalesce(count * horizon / observed, F.lit(0.0)).alias("expected_orders"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_orders"),
    )


def monthly_demand(line_items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Units ordered by region, product_name and month; customers without a row form a NULL region."""
    dated = orders.select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
    sold = line_items.select("order_id", "product_name", "quantity").join(dated, "order_id")
    placed = sold.join(customers.select("customer_id", "region"), "customer_id", "left")
    return placed.groupBy("region", "product_name", "month").agg(F.sum("quantity").cast("bigint").alias("units"))


def _smoothed(series: Column, fading: float) -> Column:
    """Weighted mean of a series, and the summed error of predicting each value by those before it."""

    def add(state: Column, units: Column) -> Column:
        missed = F.when(state["weight"] > 0, F.abs(units - state["total"] / F.greatest(state["weight"], F.lit(1.0)))).otherwise(0.0)
        return F.struct(
            (state["error"] + missed).alias("error"),
            (state["total"] * fading + units).alias("total"),
            (state["weight"] * fading + 1).alias("weight"),
        )

    start = F.struct(F.lit(0.0).alias("error"), F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"))
    return F.aggregate(series, start, add, lambda end: F.struct(end["error"].alias("error"), (end["total"] / end["weight"]).alias("level")))


def known_demand(
    dim_customers: DataFrame, silver_orders: DataFrame, silver_line_items: DataFrame, cutoff: date | str
) -> DataFrame:
    """:func:`monthly_demand` of the months before ``cutoff``, as it stood then, customers' regions included."""
    instant = utc_timestamp(str(cutoff))

    def landed(changes: DataFrame, key: str) -> DataFrame:
        return scd.latest_per_key(changes.where(F.col("_ingested_at") < instant), key)

    customers = dim_customers.where(F.col(scd.START) < instant).groupBy("customer_id").agg(
        F.max_by("region", scd.START).alias("region")
    )
    orders = landed(silver_orders, "order_id").where(F.col("order_date") < F.lit(str(cutoff)).cast("date"))
    return monthly_demand(landed(silver_line_items, "line_item_id"), orders, customers)


def product_demand_forecast(
    dim_customers: DataFrame,
    silver_orders: DataFrame,
    silver_line_items: DataFrame,
    orders_current: DataFrame,
    line_items_current: DataFrame,
    cutoff: date | str = "2025-12-01",
    months: int = 3,
) -> DataFrame:
    """Expected and actual units of each product and region in the ``months`` months from ``cutoff``.

    ``cutoff`` is the first day of a month. Expectations use only rows that landed before it, and exist for
    every region and product that had sales by then; actual units are those known today.
    """
    day = F.lit(str(cutoff)).cast("date")
    known = known_demand(dim_customers, silver_orders, silver_line_items, cutoff)
    age = F.months_between(day, "month").cast("int")
    by_age = known.groupBy("region", "product_name").agg(
        F.map_from_entries(F.collect_list(F.struct(age, "units"))).alias("units"), F.max(age).alias("oldest")
    )
    series = F.transform(
        F.sequence("oldest", F.lit(1), F.lit(-1)),
        lambda back: F.coalesce(F.try_element_at("units", back), F.lit(0)).cast("double"),
    )
    tried = by_age.select("region", "product_name", series.alias("series")).select(
        "region", "product_name", F.array(*(_smoothed(F.col("series"), f) for f in MONTHLY_FADING)).alias("tried")
    )
    product = Window.partitionBy("product_name")  # one row for each region
    choices = (
        F.struct(F.sum(F.col("tried")[i]["error"]).over(product).alias("error"), F.col("tried")[i]["level"].alias("level"))
        for i in range(len(MONTHLY_FADING))
    )
    chosen = tried.select("region", "product_name", F.array_min(F.array(*choices)).alias("best"))
    coming = F.sequence(day, F.add_months(day, months - 1), F.expr("INTERVAL 1 MONTH"))
    expected = chosen.select("region", "product_name", F.explode(coming).alias("month"), F.col("best.level").alias("expected_quantity"))

    later = orders_current.where((F.col("order_date") >= day) & (F.col("order_date") < F.add_months(day, months)))
    actual = monthly_demand(line_items_current, later, scd.current_rows(dim_customers))
    e, a = expected.alias("e"), actual.alias("a")
    same = (
        F.col("e.region").eqNullSafe(F.col("a.region"))
        & (F.col("e.product_name") == F.col("a.product_name"))
        & (F.col("e.month") == F.col("a.month"))
    )
    return e.join(a, same, "left").select("e.*", F.coalesce("a.units", F.lit(0)).cast("bigint").alias("actual_quantity"))
