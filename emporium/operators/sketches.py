"""Approximate aggregates with bounded error and bounded memory.

- Distinct customers per day use a Theta sketch (``theta_sketch_agg``): exact
  while a group holds at most the sketch's nominal entries (4096 at
  ``lg_nom_entries=12``, 16384 at the default 14 used here), and within about
  1/sqrt(k) relative error beyond. Sketches merge, so daily sketches can be
  stored and combined into any period without rescanning orders.
- Order value percentiles use Spark's Greenwald-Khanna ``percentile_approx``
  with accuracy 10 000: the returned value's rank is within n/10 000 of the
  target rank.
- Frequent products use one aggregation pass: per-product line counts with
  map-side combining, kept when they reach the support threshold. The stored
  warehouse keeps the same counts as a streaming aggregation
  (:mod:`emporium.streaming.frequencies`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import month_start_date

PERCENTILES = (0.5, 0.9, 0.99)


def approx_daily_unique_customers(orders_current: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct customers and exact order count per order date."""
    sketch = F.theta_sketch_agg(F.col("customer_id"), lg_nom_entries)
    return orders_current.groupBy("order_date").agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_customers"),
        F.count("order_id").alias("orders"),
    )


def order_value_percentiles(orders_current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per calendar month of order date."""
    pct = F.percentile_approx(F.col("total_amount"), list(PERCENTILES), accuracy)
    agg = orders_current.groupBy(month_start_date(F.col("order_date")).alias("month")).agg(
        F.count("order_id").alias("orders"), pct.alias("_p")
    )
    return agg.select(
        "month",
        "orders",
        *[F.col("_p")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def frequent_products(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all lines, with their line counts.

    Counts are exact (a single partial-aggregation pass), which satisfies any
    under-count tolerance; a product that holds a large share of all lines is
    combined inside each map task before the shuffle.
    """
    counts = lines.groupBy("product_name").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_lines") >= total * F.lit(support))
