"""What a stream of order versions changes: signed rows, and what they do to daily totals.

Whenever an order gets a new state, its old state is taken away and the new one added: the same columns with
``n`` = -1 and ``n`` = 1, both at the time the new state landed. Sums over signed rows up to any time are then the
sums over the orders current at that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.rounding import div_round_half_up
from emporium.operators import scd
from emporium.sources.entities import AT_RISK_STATUSES, PIPELINE_STATUSES, REALIZED_STATUSES

STATES = ("order_date", "customer_id", "total_amount", "status")
COUNTED = ("Delivered", "Shipped", "Processing", "Pending", "Cancelled", "Returned")
BUCKETS = {"realized": REALIZED_STATUSES, "at_risk": AT_RISK_STATUSES, "pipeline": PIPELINE_STATUSES}
#: Totals of a day that follow from signed rows by addition alone.
ADDED = ("orders", "customers", "amount", "squares", *(f"n_{s.lower()}" for s in COUNTED), *BUCKETS)


def signed_orders(versions: DataFrame) -> DataFrame:
    """Signed rows of order versions: at, the order's date, customer, amount and status, and n (never 0)."""
    history = scd.history(versions, "order_id")
    states = [F.col(c) for c in STATES]
    both = F.array(F.struct(F.col(scd.START).alias("at"), F.lit(1).alias("n")), F.struct(F.col(scd.END).alias("at"), F.lit(-1).alias("n")))
    rows = history.select(*states, F.explode(both).alias("x")).select(*states, "x.at", "x.n").where("at is not null")
    return rows.groupBy("at", *STATES).agg(F.sum("n").alias("n")).where("n <> 0")


def _turns(signed: DataFrame, value: str) -> DataFrame:
    """When a value of a day comes to be held by any order, and when by none: at, order_date, value, turn (1 or -1)."""
    steps = signed.groupBy("order_date", value, "at").agg(F.sum("n").alias("n"))
    held = F.sum("n").over(Window.partitionBy("order_date", value).orderBy("at"))
    turn = (held > 0).cast("int") - (held - F.col("n") > 0).cast("int")
    return steps.select("at", "order_date", value, turn.alias("turn")).where("turn <> 0")


def _ends(signed: DataFrame, times: DataFrame) -> DataFrame:
    """Smallest and largest amount that a day's orders have after each of its ``times``: at, order_date, least, most.

    Amounts held over the same span of time count as one row, so that the join's size follows the calendar and
    not the number of orders.
    """
    until = F.lead("at").over(Window.partitionBy("order_date", "total_amount").orderBy("at"))
    spans = _turns(signed, "total_amount").withColumn("until", until).where("turn = 1")
    spans = spans.groupBy("order_date", F.col("at").alias("since"), "until").agg(
        F.min("total_amount").alias("least"), F.max("total_amount").alias("most"))
    held = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    return times.join(spans, "order_date").where(held).groupBy("at", "order_date").agg(F.min("least").alias("least"), F.max("most").alias("most"))


def daily_changes(signed: DataFrame, since: Column | None = None) -> DataFrame:
    """What each time changes about each day: the columns of ``ADDED``, and its smallest and largest amount from then on.

    ``least`` and ``most`` are NULL where no order is left. ``signed`` holds all signed rows of the days in
    question; only changes after ``since`` are returned.
    """
    amount, n = F.col("total_amount"), F.col("n")
    later = F.lit(True) if since is None else F.col("at") > since
    of = lambda statuses, value: F.sum(F.when(F.col("status").isin(list(statuses)), value).otherwise(0))
    sums = signed.where(later).groupBy("at", "order_date").agg(
        F.sum("n").alias("orders"),
        F.sum(amount * n).alias("amount"),
        F.sum((amount * amount).cast("decimal(28,4)") * n).alias("squares"),
        *[of([s], n).alias(f"n_{s.lower()}") for s in COUNTED],
        *[of(statuses, amount * n).alias(name) for name, statuses in BUCKETS.items()],
    )
    customers = _turns(signed, "customer_id").where(later).groupBy("at", "order_date").agg(F.sum("turn").alias("customers"))
    ends = _ends(signed, sums.select("at", "order_date"))
    joined = sums.join(customers, ["at", "order_date"], "left").join(ends, ["at", "order_date"], "left")
    money = {"amount", *BUCKETS}
    typed = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,4)" if c == "squares" else "decimal(24,2)" if c in money else "long").alias(c) for c in ADDED]
    return joined.select("at", "order_date", *typed, "least", "most")


def summary(totals: DataFrame) -> DataFrame:
    """The published daily sales summary of stored totals (``ADDED``, least and most, by order_date)."""
    n, amount = F.col("orders").cast("decimal(18,0)"), F.col("amount")
    cents = (amount * 100).cast("decimal(24,0)")
    # n * sum of squares - square of the sum, exactly: in floating point, near-equal numbers would cancel out.
    spread = ((F.col("squares") * 10000).cast("decimal(38,0)") * n).cast("decimal(38,0)") - (cents * cents).cast("decimal(38,0)")
    deviation = F.sqrt(spread.cast("double") / (F.col("orders") * (F.col("orders") - 1)).cast("double")) / 100
    return totals.select(
        "order_date",
        F.col("orders").alias("total_orders"),
        F.col("customers").alias("unique_customers"),
        amount.cast("decimal(23,2)").alias("total_revenue"),
        div_round_half_up(amount, F.col("orders"), 2).cast("decimal(13,2)").alias("avg_order_value"),
        F.col("least").cast("decimal(13,2)").alias("min_order_value"),
        F.col("most").cast("decimal(13,2)").alias("max_order_value"),
        F.when(F.col("orders") > 1, F.round(deviation, 2)).alias("stddev_order_value"),
        *[F.col(f"n_{s.lower()}").alias(f"{s.lower()}_count") for s in COUNTED],
        *[F.col(name).cast("decimal(23,2)").alias(f"{name}_revenue") for name in BUCKETS],
    )
