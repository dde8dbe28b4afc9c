"""How long orders wait for delivery, by a product-limit (Kaplan-Meier) estimate that counts open orders too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_to_delivery(versions: DataFrame, orders_current: DataFrame) -> DataFrame:
    """Per order month and waiting time in days: order_month, day, at_risk, delivered, share_undelivered.

    An order is delivered on the day that it first landed as Delivered. One that is not is watched until it was
    cancelled or returned, or until the last landing of all. An order watched for so many days counts among those at
    risk up to then and tells nothing about later days, so that recent months compare fairly with older ones.
    """
    landed = lambda *statuses: F.min(F.when(F.col("status").isin(list(statuses)), F.col("_ingested_at")))
    ends = versions.groupBy("order_id").agg(landed("Delivered").alias("delivered_at"), landed("Cancelled", "Returned").alias("left_at"))
    last = versions.agg(F.max("_ingested_at").alias("last"))  # one row
    until = F.coalesce("delivered_at", "left_at", "last")
    day = F.floor(F.unix_micros(until) / 86_400_000_000).cast("int")  # days since 1970 in UTC, in any session time zone
    waited = F.greatest(day - F.unix_date("order_date"), F.lit(0)).cast("int")
    month = F.trunc("order_date", "month").alias("order_month")
    waits = orders_current.select("order_id", "order_date").join(ends, "order_id").crossJoin(F.broadcast(last))
    waits = waits.select(month, waited.alias("day"), F.col("delivered_at").isNotNull().cast("long").alias("came"))
    days = waits.groupBy("order_month", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("came").alias("delivered"))
    later = Window.partitionBy("order_month").orderBy(F.desc("day"))  # one row for each day
    days = days.withColumn("at_risk", F.sum("n").over(later)).where("delivered > 0")
    so_far = F.collect_list(1 - F.col("delivered") / F.col("at_risk")).over(Window.partitionBy("order_month").orderBy("day"))
    share = F.aggregate(so_far, F.lit(1.0), lambda product, x: product * x)
    return days.select("order_month", "day", "at_risk", "delivered", share.alias("share_undelivered"))
