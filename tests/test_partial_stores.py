"""Datasets load only the feeds and build only the tables that they need, unless the whole warehouse is stored."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from emporium.streaming import jobs as stored
from emporium.streaming.refresh import StoredWarehouse
from emporium.streaming.storage import ROOT_CONF
from tests.landing_builder import build_landing


@pytest.fixture()
def shop(spark):
    """A small landing area, made up for these tests; one order's total was sent as text."""
    spark.conf.set(ROOT_CONF, tempfile.mkdtemp(prefix="emporium-store-"))
    first, second = dt.datetime(2025, 3, 9, 2), dt.datetime(2025, 3, 10, 2)
    order = {"order_id": "O1", "customer_id": "C1", "order_date": "2025-03-08", "total_amount": 10.0, "status": "Pending"}
    customer = {"customer_id": "C1", "name": "Ada", "email": "ada@example.com", "membership_level": "Gold", "region": "West"}
    item = {"line_item_id": "O1-1", "order_id": "O1", "product_name": "Tea Kettle", "quantity": 1, "unit_price": 10.0}
    yield build_landing([
        {"entity": "customers", "day": "2025-03-09", "ingested_at": first, "lines": [customer]},
        {"entity": "orders", "day": "2025-03-09", "ingested_at": first, "lines": [order, dict(order, order_id="O2", total_amount="7.5")]},
        {"entity": "orders", "day": "2025-03-10", "ingested_at": second, "lines": [dict(order, total_amount="12.5"), dict(order, order_id="O2")]},
        {"entity": "line_items", "day": "2025-03-09", "ingested_at": first, "lines": [item]},
    ])
    spark.conf.unset(ROOT_CONF)


def test_repair_needs_no_current_tables(spark, shop):
    def rows():
        return sorted(tuple(r)[1:] for r in stored.repair_rescued_rows(spark, shop).collect())

    path = "/landing/retail/orders/{0}/orders_daily_p000.json".format
    want = [(path("2025-03-09"), 2, "repaired", False), (path("2025-03-10"), 1, "repaired", True)]
    assert rows() == want
    assert StoredWarehouse(spark, shop).committed() == []
    StoredWarehouse(spark, shop).refresh()
    assert rows() == want


def loaded(spark, folder, part):
    """Entities of the landing files in a store, and whether the whole warehouse was left alone."""
    files = StoredWarehouse(spark, folder, name=part).loaded_files()
    return {r["entity"] for r in files.collect()}, StoredWarehouse(spark, folder).committed() == []


def test_activity_loads_no_line_items(spark, shop):
    active = {r["period"]: r["active_customers"] for r in stored.active_customers(spark, shop).collect() if r["region"] == "West"}
    assert active and set(active.values()) == {1}
    assert loaded(spark, shop, "keyed_customers_orders") == ({"customers", "orders"}, True)
