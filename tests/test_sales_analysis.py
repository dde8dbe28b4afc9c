"""The sales mart, restated revenue, products sold together, forecasts, report rows and repaired lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.operators import forecast
from emporium.streaming import jobs as stored
from tests.landing_builder import build_landing


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2025, month, day, 2)


def order(number: int, **fields) -> dict:
    row = {"order_id": f"O{number}", "customer_id": "C1", "order_date": "2025-03-20", "total_amount": 10.0, "status": "Pending"}
    return row | fields


def item(number: int, order_number: int, product: str, **fields) -> dict:
    row = {"line_item_id": f"L{number}", "order_id": f"O{order_number}", "product_name": product, "quantity": 2, "unit_price": 5.0}
    return row | fields


@pytest.fixture(scope="module")
def shop() -> str:
    # Invented customers and orders for the tests; some numbers are sent as text or under misspelt keys on purpose.
    customer = {"customer_id": "C1", "name": "Ada", "email": "a@x.io", "membership_level": "Bronze", "region": "West"}
    return build_landing(
        [
            {"entity": "customers", "day": "2025-03-19", "ingested_at": at(3, 20), "lines": [customer]},
            {"entity": "customers", "day": "2025-04-09", "ingested_at": at(4, 10),
             "lines": [customer | {"membership_level": "Gold", "region": "East"}]},
            {"entity": "orders", "day": "2025-03-20", "ingested_at": at(3, 21), "lines": [
                order(1), order(2, customer_id="C9", total_amount=7.25, status="Delivered")]},
            {"entity": "orders", "day": "2025-05-04", "ingested_at": at(5, 5), "lines": [
                order(1, status="Cancelled"), order(3, order_date="2025-03-31", total_amount=1.0),
                order(4, total_amount="12.50"), order(5, total_amount="12.50 "), order(2, total_amount="-1")]},
            {"entity": "orders", "day": "2025-05-05", "ingested_at": at(5, 6), "lines": [
                {"order_id": "O1", "customer_id": "C1", "order_date": "2025-03-20", "total_amount": 10, "STATUS": "Returned"},
                {"order_id": "O6", "customer_id": "C1", "order_date": "2025-03-20", "total_amount": 10, "STATUS": "x", "Status": "y"},
                '{"order_id": "O7"']},
            {"entity": "line_items", "day": "2025-03-20", "ingested_at": at(3, 21), "lines": [
                item(1, 1, "Tea Kettle"), item(2, 1, "tea kettle"), item(3, 1, "Tea Kettle"), item(4, 2, "Tea Kettle"),
                item(5, 8, "Cup"), item(6, 8, "Tea Kettle"),
                item(7, 8, "Cup", quantity="3"), item(8, 8, "Cup", quantity="3.0"), item(9, 8, "Cup") | {"Quantity": 3.0}]},
        ]
    )


def test_mart_holds_every_line_with_the_customer_as_it_was(spark, shop):
    rows = {r["line_item_id"]: r for r in stored.order_line_mart(spark, shop).collect()}
    assert len(rows) == 6
    assert (rows["L1"]["membership_level"], rows["L1"]["region"], rows["L1"]["status"]) == ("Gold", "East", "Cancelled")
    assert (rows["L1"]["category"], rows["L2"]["category"]) == ("Kitchen", None)
    assert (rows["L4"]["customer_id"], rows["L4"]["membership_level"]) == ("C9", None)
    assert (rows["L5"]["order_date"], rows["L5"]["line_total"]) == (None, Decimal("10.00"))


def test_fading_follows_the_series(spark):
    """Against the same recursion in plain Python."""
    for series in ([4.0], [1.0, 9.0, 9.0, 9.0], [5.0, 1.0, 5.0, 1.0], [0.0, 0.0, 3.0]):
        for fading in forecast.MONTHLY_FADING:
            weights = [fading ** (len(series) - 1 - i) for i in range(len(series))]
            level = sum(w * x for w, x in zip(weights, series, strict=True)) / sum(weights)
            error = 0.0
            for n in range(1, len(series)):
                past = [fading ** (n - 1 - i) for i in range(n)]
                error += abs(series[n] - sum(w * x for w, x in zip(past, series, strict=False)) / sum(past))
            frame = spark.createDataFrame([(series,)], "series array<double>")
            found = frame.select(forecast._smoothed(F.col("series"), fading).alias("s")).first()["s"]
            assert (found["error"], found["level"]) == (pytest.approx(error), pytest.approx(level))
