"""Exact counts of active customers over any span of days, from bitmaps.

Every customer has a number, and every day a bitmap of the customers who ordered. The bitmaps of a span are joined
with OR, and those of a region's customers with AND; counting bits then gives distinct customers without reading an
order. A bitmap covers 32,768 customers, so that days with few of them stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIODS = ("week", "month", "quarter", "year")
GROUPS = 1024


def numbered(customers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Numbers for the customers that ``known`` lacks: customer_id, number. They follow the greatest known number.

    Customers are dealt over groups by hash and counted within each, so no task sorts them all.
    """
    new = customers.select("customer_id").where("customer_id is not null").distinct()
    first = 0
    if known is not None:
        new = new.join(known, "customer_id", "left_anti")
        first = (known.agg(F.max("number")).first()[0] or 0) + 1
    new = new.withColumn("group", F.pmod(F.xxhash64("customer_id"), F.lit(GROUPS)).cast("int"))
    sizes = new.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("group")) - F.col("size")  # one row for each group
    within = F.row_number().over(Window.partitionBy("group").orderBy("customer_id"))
    starts = sizes.select("group", before.alias("before"))
    return new.withColumn("within", within).join(starts, "group").select(
        "customer_id", (F.lit(first - 1) + F.col("before") + F.col("within")).cast("long").alias("number"))


def _bitmaps(rows: DataFrame, *keys: str) -> DataFrame:
    part = F.bitmap_bucket_number("number").alias("part")
    return rows.groupBy(*keys, part).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))


def daily_activity(orders: DataFrame, numbers: DataFrame) -> DataFrame:
    """The customers who ordered on each day: order_date, part, bits."""
    pairs = orders.select("order_date", "customer_id").distinct()
    return _bitmaps(pairs.join(numbers, "customer_id"), "order_date")


def region_members(numbers: DataFrame, customers: DataFrame) -> DataFrame:
    """The customers of each region, with unknown ones in a NULL region: region, part, bits."""
    return _bitmaps(numbers.join(customers.select("customer_id", "region"), "customer_id", "left"), "region")


def active_between(days: DataFrame, members: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct customers by region in each span of days: the columns of ``spans``, region, active_customers.

    ``spans`` has the columns first_day and last_day, and may have others. Spans and regions without any active
    customer are left out.
    """
    within = (F.col("order_date") >= F.col("first_day")) & (F.col("order_date") <= F.col("last_day"))
    keys = spans.columns
    active = days.join(F.broadcast(spans), within).groupBy(*keys, "part").agg(F.bitmap_or_agg("bits").alias("active"))
    both = active.join(members, "part").select(*keys, "part", "region", F.explode(F.array("active", "bits")).alias("bits"))
    both = both.groupBy(*keys, "part", "region").agg(F.bitmap_count(F.bitmap_and_agg("bits")).alias("n"))
    return both.groupBy(*keys, "region").agg(F.sum("n").alias("active_customers")).where("active_customers > 0")


def calendar_spans(days: DataFrame) -> DataFrame:
    """All weeks (from Monday), months, quarters and years with activity: period, first_day, last_day."""
    dates = days.select("order_date").distinct()
    start = F.struct(*[F.trunc("order_date", p).alias(p) for p in PERIODS])
    lasts = {"week": F.date_add("first_day", 6), "month": F.last_day("first_day"),
             "quarter": F.last_day(F.add_months("first_day", 2)), "year": F.last_day(F.add_months("first_day", 11))}
    out = None
    for p in PERIODS:
        part = dates.select(F.lit(p).alias("period"), start[p].alias("first_day")).distinct().withColumn("last_day", lasts[p])
        out = part if out is None else out.unionByName(part)
    return out
