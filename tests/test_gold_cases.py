"""Hand-worked gold aggregates, report figures, checks and the forecast."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.operators import reports
from tests.landing_builder import build_landing

T0 = dt.datetime(2026, 3, 9, 2, 0)


def cust(cid, tier):
    return {"customer_id": cid, "name": cid, "email": f"{cid}@x.io", "membership_level": tier, "region": "West"}


def order(oid, cid, day, amount, status):
    return {"order_id": oid, "customer_id": cid, "order_date": day, "total_amount": amount, "status": status}


def item(lid, oid, qty, price):
    return {"line_item_id": lid, "order_id": oid, "product_name": "Tea Kettle", "quantity": qty, "unit_price": price}


@pytest.fixture(scope="module")
def landing():
    # Invented customers and orders for the worked example.
    return build_landing([
        {"entity": "customers", "day": "2026-03-09", "ingested_at": T0, "lines": [
            cust("C1", "Gold"), cust("C2", "Bronze"), cust("C3", "Bronze"), cust("C4", "Platinum")]},
        {"entity": "orders", "day": "2026-03-09", "ingested_at": T0, "lines": [
            order("O1", "C1", "2026-03-08", 50.00, "Delivered"),
            order("O2", "C1", "2026-03-08", 250.00, "Cancelled"),
            order("O3", "C2", "2026-03-08", 1000.00, "Shipped"),
            order("O4", "C9", "2026-03-09", 49.99, "OnHold")]},
        {"entity": "line_items", "day": "2026-03-09", "ingested_at": T0, "lines": [
            item("O1-LI-01", "O1", 2, 25.00), item("O2-LI-01", "O2", 1, 100.00), item("O2-LI-02", "O2", 3, 50.00),
            item("O3-LI-01", "O3", 4, 250.00), item("O4-LI-01", "O4", 1, 49.99)]},
    ])


def _daily(spark, monthly: dict[str, float]):
    rows = [(dt.date.fromisoformat(day), Decimal(str(v))) for day, v in monthly.items()]
    return spark.createDataFrame(rows, "order_date date, total_revenue decimal(23,2)")


def test_forecast_worked_example(spark):
    revenue = {"2025-01-15": 100, "2025-02-15": 200, "2025-03-15": 220, "2025-04-15": 242,
               "2025-05-15": 242, "2025-06-15": 121, "2025-07-15": 242, "2025-08-03": 999}
    rows = reports.revenue_forecast(_daily(spark, revenue), "2025-08-15").collect()
    actual = [r for r in rows if r["series_type"] == "Actual"]
    forecast = [r for r in rows if r["series_type"] == "Forecast"]
    assert len(actual) == 7
    assert [r["revenue"] for r in forecast] == [243.28, 277.33, 316.16]
    assert [r["month"].date().isoformat() for r in forecast] == ["2025-08-01", "2025-09-01", "2025-10-01"]


def test_forecast_with_one_month(spark):
    rows = reports.revenue_forecast(_daily(spark, {"2025-01-15": 100}), "2025-08-15").collect()
    forecast = [r for r in rows if r["series_type"] == "Forecast"]
    assert len(forecast) == 3 and all(r["month"] is None and r["revenue"] is None for r in forecast)
