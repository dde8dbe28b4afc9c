"""Executive report datasets and the revenue forecast.

Every report reads gold (current orders, current customers, the daily summary,
the membership metrics). Money is summed exactly in DECIMAL and turned into
DOUBLE only at the end, rounded half away from zero to two places. Sorted
reports break ties on their label so that the order is stable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.calendar import month_start_ts, utc_date
from emporium.functions.rounding import div_round_half_up
from emporium.operators.gold import count_where, status_is, sum_where
from emporium.sources.entities import AT_RISK_STATUSES, REALIZED_STATUSES


def money_double(x: Column) -> Column:
    """An exact 2-place DECIMAL money value as DOUBLE."""
    return F.round(x, 2).cast("double")


def kpi_summary(orders_current: DataFrame) -> DataFrame:
    """One row of headline figures over all current orders."""
    amount = F.col("total_amount")
    agg = orders_current.agg(
        F.sum(amount).alias("_sum"),
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.count(amount).alias("_n"),
        count_where(status_is("Cancelled")).alias("_cancelled"),
        sum_where(status_is(*REALIZED_STATUSES), amount).alias("_realized"),
        sum_where(status_is(*AT_RISK_STATUSES), amount).alias("_at_risk"),
    )
    return agg.select(
        money_double(F.col("_sum")).alias("total_revenue"),
        "total_orders",
        "active_customers",
        div_round_half_up(F.col("_sum"), F.col("_n"), 2).cast("double").alias("avg_order_value"),
        div_round_half_up(F.col("_cancelled") * 100, F.col("total_orders"), 1).cast("double").alias("cancellation_rate_pct"),
        F.coalesce(money_double(F.col("_realized")), F.lit(0.0)).alias("realized_revenue"),
        F.coalesce(money_double(F.col("_at_risk")), F.lit(0.0)).alias("at_risk_revenue"),
    )


def daily_trend(daily: DataFrame) -> DataFrame:
    """Daily revenue split into realized, pipeline and at-risk, with order counts."""
    return daily.select(
        "order_date",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("realized_revenue").cast("double").alias("realized_revenue"),
        F.col("pipeline_revenue").cast("double").alias("pipeline_revenue"),
        F.col("at_risk_revenue").cast("double").alias("at_risk_revenue"),
        "total_orders",
    ).orderBy("order_date")


def monthly_breakdown(daily: DataFrame) -> DataFrame:
    """The daily summary rolled up to calendar months (a partial month counts as it is)."""
    agg = daily.groupBy(month_start_ts(F.col("order_date")).alias("month")).agg(
        F.sum("total_revenue").alias("_rev"),
        F.sum("total_orders").alias("monthly_orders"),
        F.sum("realized_revenue").alias("_realized"),
        F.sum("at_risk_revenue").alias("_at_risk"),
        F.sum("pipeline_revenue").alias("_pipeline"),
    )
    return agg.select(
        "month",
        money_double(F.col("_rev")).alias("monthly_revenue"),
        F.col("monthly_orders").cast("bigint").alias("monthly_orders"),
        money_double(F.col("_realized")).alias("monthly_realized"),
        money_double(F.col("_at_risk")).alias("monthly_at_risk"),
        money_double(F.col("_pipeline")).alias("monthly_pipeline"),
    ).orderBy("month")


def by_status(orders_current: DataFrame) -> DataFrame:
    """Orders and revenue per exact status text, largest revenue first."""
    agg = orders_current.groupBy("status").agg(
        F.count("order_id").alias("order_count"), F.sum("total_amount").alias("_rev")
    )
    return agg.select("status", "order_count", money_double(F.col("_rev")).alias("revenue")).orderBy(
        F.col("revenue").desc(), F.col("status")
    )


def membership_data(metrics: DataFrame) -> DataFrame:
    """Eight tier figures of the membership metrics, in tier-rank order."""
    return metrics.orderBy("membership_tier_rank", "membership_level").select(
        "membership_level",
        "total_customers",
        "total_orders",
        "orders_per_customer",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("avg_ltv_per_customer").cast("double").alias("avg_ltv_per_customer"),
        F.col("cancellation_rate_pct").cast("double").alias("cancellation_rate_pct"),
        "avg_items_per_order",
    )


def top_products(line_items_current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue, ties by name ascending.

    The distinct order count is planned as a partial aggregation keyed by
    (product, order): a product holding a large share of all lines is spread
    over the shuffle by its orders instead of landing in one task.
    """
    agg = line_items_current.groupBy("product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("line_total").alias("_rev"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return (
        agg.select("product_name", "total_quantity", money_double(F.col("_rev")).alias("total_revenue"), "order_count")
        .orderBy(F.col("total_revenue").desc(), F.col("product_name").asc())
        .limit(k)
    )


def by_region(customers_current: DataFrame) -> DataFrame:
    """Current customers per region, largest first."""
    return (
        customers_current.groupBy("region")
        .agg(F.count("customer_id").alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("region"))
    )


def order_tiers(orders_current: DataFrame) -> DataFrame:
    """Orders and revenue per order value tier, most orders first."""
    agg = orders_current.groupBy("order_value_tier").agg(
        F.count("order_id").alias("order_count"), F.sum("total_amount").alias("_rev")
    )
    return agg.select("order_value_tier", "order_count", money_double(F.col("_rev")).alias("revenue")).orderBy(
        F.col("order_count").desc(), F.col("order_value_tier")
    )


def monthly_revenue(daily: DataFrame) -> DataFrame:
    """Per calendar month holding a summary date: ``month`` (TIMESTAMP) and exact ``revenue``."""
    return daily.groupBy(month_start_ts(F.col("order_date")).alias("month")).agg(
        F.sum("total_revenue").alias("revenue")
    )


def monthly_growth(daily: DataFrame) -> DataFrame:
    """Each month's revenue beside the latest earlier month present, and the growth.

    The window runs over one row per month, so its single partition stays small.
    """
    months = monthly_revenue(daily).select("month", money_double(F.col("revenue")).alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    staged = months.select("month", "revenue", prev.alias("prev_revenue"))
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return staged.select("month", "revenue", "prev_revenue", growth.alias("growth")).orderBy("month")


def revenue_forecast(daily: DataFrame, as_of: date | str | None = None, horizon: int = 3) -> DataFrame:
    """Monthly actuals, then ``horizon`` months of compound growth.

    Actuals are the months before the first day of ``as_of``'s month (default:
    today). The window is the actual months that have a predecessor and are no
    earlier than the last month minus four; ``g`` is their mean growth (a zero
    predecessor excluded) and ``base`` their mean revenue. Forecast month h is
    ``last + h`` months with revenue ``base * (1 + g) ** h``. With fewer than two
    actual months the forecast rows carry NULL month and revenue.
    """
    cutoff = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    first_of_month = F.trunc(cutoff, "MM")
    actual = (
        daily.where(F.col("order_date") < first_of_month)
        .groupBy(F.trunc(F.col("order_date"), "MM").alias("_day"))
        .agg(F.sum("total_revenue").alias("revenue"))
        .select("_day", month_start_ts(F.col("_day")).alias("month"), money_double(F.col("revenue")).alias("revenue"))
    )
    w = Window.orderBy("_day")
    staged = actual.select("_day", "month", "revenue", F.lag("revenue").over(w).alias("prev"))
    last = F.max("_day").over(Window.partitionBy())
    windowed = staged.select("*", last.alias("_last_day")).where(
        F.col("prev").isNotNull() & (F.col("_day") >= F.add_months(F.col("_last_day"), -4))
    )
    stats = windowed.agg(
        F.avg(F.when(F.col("prev") != 0, (F.col("revenue") - F.col("prev")) / F.col("prev"))).alias("g"),
        F.avg("revenue").alias("base"),
        F.max("_last_day").alias("last"),
    )
    forecast = stats.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "g", "base", "last").select(
        month_start_ts(F.add_months(F.col("last"), F.col("h"))).alias("month"),
        F.round(F.col("base") * F.pow(F.lit(1.0) + F.col("g"), F.col("h")), 2).alias("revenue"),
        F.lit("Forecast").alias("series_type"),
        F.col("h").alias("_order"),
    )
    actual_rows = actual.select("month", "revenue", F.lit("Actual").alias("series_type"), F.lit(0).alias("_order"))
    return (
        actual_rows.unionByName(forecast)
        .orderBy(F.col("month").asc_nulls_last(), F.col("_order"))
        .drop("_order")
    )


def long_form(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per row and numeric column of a report: row_key, measure, value; NULL numbers give none.

    ``row_key`` joins the values of ``keys`` by a space, dates as YYYY-MM-DD; a report of one row has ``all``.
    """
    types = {f.name: f.dataType for f in report.schema}
    names = [utc_date(F.col(k)).cast("string") if isinstance(types[k], T.TimestampType) else F.col(k).cast("string") for k in keys]
    measures = [c for c, t in types.items() if isinstance(t, T.NumericType) and c not in keys]
    return report.select(
        (F.concat_ws(" ", *names) if names else F.lit("all")).alias("row_key"),
        *[F.col(c).cast("double").alias(c) for c in measures],
    ).unpivot("row_key", measures, "measure", "value").where("value IS NOT NULL")
