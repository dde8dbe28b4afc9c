"""Activity, change feed, mismatched totals, waiting times and drift of the stored warehouse."""

from __future__ import annotations

import datetime as dt
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from emporium.operators import activity, delivery, drift, feed
from emporium.operators.cleaning import SILVER_COLUMNS


def test_customers_keep_their_numbers(spark):
    names = lambda *ids: spark.createDataFrame([(i,) for i in ids], "customer_id string")
    first = activity.numbered(names("a", "b", "c", "a", None))
    known = {r[0]: r[1] for r in first.collect()}
    later = {r[0]: r[1] for r in activity.numbered(names("c", "d", "e"), first).collect()}
    assert sorted(known.values()) == [0, 1, 2] and sorted(later) == ["d", "e"] and sorted(later.values()) == [3, 4]


def plain_explanation(total, lines, others, most):
    """The first of the shortest lists of changed lines that make the sum agree, by trying all."""
    for size in range(1, most + 1):
        for chosen in combinations(sorted(lines), size):
            for values in product(*[[None, *others[i]] for i in chosen]):
                new = lines | dict(zip(chosen, values, strict=True))
                left = [v for v in new.values() if v is not None]
                if left and sum(left) == total and all(new[i] != lines[i] for i in chosen):
                    return list(chosen)
    return None


def test_open_orders_count_among_those_waiting(spark):
    at = lambda day: dt.datetime(2025, 3, day, 2, tzinfo=dt.timezone.utc)
    # Made-up orders of 1 March: delivered after 2 and 4 days, cancelled after 3, and one still open after 9.
    rows = [("a", "Delivered", at(3)), ("a", "Delivered", at(6)), ("b", "Shipped", at(2)), ("b", "Delivered", at(5)), ("b", "Returned", at(7)),
            ("c", "Cancelled", at(4)), ("d", "Pending", at(2)), ("e", "Pending", at(10))]
    versions = spark.createDataFrame(rows, "order_id string, status string, _ingested_at timestamp")
    orders = spark.createDataFrame([(o,) for o in "abcd"], "order_id string").withColumn("order_date", F.lit("2025-03-01").cast("date"))
    found = [tuple(r)[1:] for r in delivery.time_to_delivery(versions, orders).orderBy("day").collect()]
    assert found == [(2, 4, 1, 0.75), (4, 2, 1, 0.375)]
