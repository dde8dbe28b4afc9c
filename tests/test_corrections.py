"""Withdrawn landing files leave no trace in any stored table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from emporium.streaming import jobs
from emporium.streaming.refresh import StoredWarehouse
from emporium.streaming.storage import ROOT_CONF
from tests.compare import normalised


@pytest.fixture()
def fresh_root(spark):
    spark.conf.set(ROOT_CONF, tempfile.mkdtemp(prefix="emporium-corrections-"))
    yield
    spark.conf.unset(ROOT_CONF)


def contents(store, name):
    df = store.read(name)
    return df.columns, normalised(tuple(r) for r in df.collect())


def made_up_files():
    """Invented deliveries of four days; the third day's are the wrong ones."""
    customer = lambda i, tier, **more: {"customer_id": i, "name": "N " + i, "email": i + "@example.com", "membership_level": tier, "region": "North"} | more
    order = lambda i, c, day, total, status: {"order_id": i, "customer_id": c, "order_date": day, "total_amount": total, "status": status}
    item = lambda i, o, n: {"line_item_id": i, "order_id": o, "product_name": "Tea Kettle", "quantity": n, "unit_price": 25.99}
    days = [
        ([customer("a", "Gold"), customer("b", "Silver")], [order("1", "a", "2025-04-01", 25.99, "Pending"), order("2", "b", "2025-04-01", 9.0, "Shipped")], [item("x", "1", 1)]),
        ([customer("a", "Silver", loyalty="7")], [order("1", "a", "2025-04-01", 25.99, "Shipped")], [item("y", "2", 1)]),
        ([customer("a", "Bronze", fax="1"), customer("c", "Gold", Channel=None), "no json"], [order("1", "a", "2025-04-09", 99.0, "Returned"), order("3", "c", "2025-04-03", 5.0, "Pending")], [item("x", "1", 9), item("z", "3", 2)]),
        ([customer("a", "Platinum", Channel=None)], [order("2", "b", "2025-04-01", 9.0, "Delivered")], [item("y", "2", 3)]),
    ]
    return [{"entity": e, "day": f"2025-04-0{d}", "ingested_at": dt.datetime(2025, 4, d, 5), "lines": lines}
            for d, day in enumerate(days, 1) for e, lines in zip(("customers", "orders", "line_items"), day, strict=True)]


def test_retracting_december_gives_what_is_current_without_it(spark, sf0001, fresh_root):
    found = {(r.entity, r.row_key): (r.outcome, r.current_since) for r in jobs.retract_landing_files(spark, sf0001).collect()}
    store = StoredWarehouse(spark, sf0001, name="without-december")
    december = (F.date_format("_ingested_at", "yyyy-MM") == "2025-12").alias("december")
    want = {}
    for entity, key in (("customers", "customer_id"), ("orders", "order_id"), ("line_items", "line_item_id")):
        versions = {}
        before = spark.read.parquet(f"{store.table_path(f'silver_{entity}')}/_batch=0")  # what the withdrawal replaced
        for r in before.select(key, "_ingested_at", "_source_file", "_line_number", december).collect():
            versions.setdefault(r[0], []).append(tuple(r)[1:])
        for k, rows in versions.items():
            if max(rows)[3]:
                left = [r[0] for r in rows if not r[3]]
                want[entity, k] = ("reverted", max(left)) if left else ("removed", None)
    assert found == want and {x for x, _ in found.values()} == {"removed", "reverted"}
    again = {(r.entity, r.row_key): (r.outcome, r.current_since) for r in jobs.retract_landing_files(spark, sf0001).collect()}
    assert again == found
    assert jobs.retract_landing_files(spark, sf0001, ["no such file"]).collect() == []
