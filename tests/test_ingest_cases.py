"""Hand-worked ingest and cleaning cases: rescue, schema drift, boundaries and repeats."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from emporium.sources import json_lines
from emporium.sources.entities import ENTITIES
from tests.landing_builder import build_landing

T1 = dt.datetime(2026, 3, 8, 2, 0)
T2 = dt.datetime(2026, 3, 9, 2, 0)

# Invented records for the test; names, emails and ids are made up.
CUSTOMERS = [
    {"customer_id": "C1", "name": "  Ada Park ", "email": " A@B.COM ", "membership_level": "Gold", "region": "West"},
    {"customer_id": "C2", "name": "Bo", "email": "nonsense", "membership_level": "Silver", "region": "West"},
    {"customer_id": "C3", "name": "Cy", "email": None, "membership_level": "Bronze", "region": "West"},
    {"customer_id": "C4", "name": "Di", "email": "d@x.io", "membership_level": "gold", "region": "West"},
    {"customer_id": "C5", "name": "Ed", "Email": "e@x.io", "membership_level": "Gold", "region": "West"},
    {"customer_id": "C6", "name": 7, "email": "f@x.io", "membership_level": "Gold", "region": "West"},
    '{"customer_id":"C7","name":"Gi',
    {"customer_id": "C8", "name": "Hu", "email": "h@x.io", "membership_level": "Gold", "region": "West",
     "loyalty_points": "1,234"},
]
ORDER = {"order_id": "O", "customer_id": "C1", "order_date": "2026-03-08", "total_amount": 10.0, "status": "Delivered"}


def order(i, **changes):
    row = dict(ORDER, order_id=f"O{i}")
    row.update(changes)
    return row


ORDERS = [
    order(1, order_date="nope"),
    order(2, order_date="2025-02-30"),
    order(3, order_date="03/15/2025"),
    order(4, total_amount="12.50"),
    order(5, total_amount=0),
    order(6, total_amount=-1),
    order(7, total_amount=1e11),
    order(8, total_amount=0.004),
    order(9, total_amount=49.995),
    order(10, total_amount=49.99),
    order(11, total_amount=50),
    order(12, total_amount=250),
    order(13, total_amount=1000),
    order(14, coupon="X"),
    order(14, coupon="X"),
    dict(order(15), Status="Shipped"),
    order(16, status="OnHold"),
    order(17, total_amount=None),
]
LINE = {"line_item_id": "O1-LI-01", "order_id": "O1", "product_name": "  Tea Kettle ", "quantity": 2, "unit_price": 25.0}
LINES = [
    dict(LINE, line_item_id="L1"),
    dict(LINE, line_item_id="L2", quantity="two"),
    dict(LINE, line_item_id="L3", quantity=2.5),
    dict(LINE, line_item_id="L4", unit_price="12.50"),
    dict(LINE, line_item_id="L5", Quantity=3),
    dict(LINE, line_item_id="L6", quantity=0),
    dict(LINE, line_item_id="L7", quantity=3, unit_price=33.335),
]


@pytest.fixture(scope="module")
def landing():
    return build_landing([
        {"entity": "customers", "day": "2026-03-08", "ingested_at": T1, "lines": CUSTOMERS},
        {"entity": "orders", "day": "2026-03-08", "ingested_at": T1, "lines": ORDERS},
        {"entity": "line_items", "day": "2026-03-09", "ingested_at": T2, "lines": LINES},
    ])


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_only_whole_single_objects_are_records(spark):
    """Lines made up for the test: records run together, or followed by other text, are corrupt."""
    good = ['{"order_id":"a"}', ' {"order_id":"a","x":[{"y":1}]} ']
    bad = ['{"order_id":"a"}{"order_id":"b"}', '{"order_id":"a"} junk', '{"order_id":"a"},{"order_id":"b"}', '{"order_id":"a"}] x', '{"order_id":"a"}} x', "[]", "", '{"order_id":']
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    found = rows.select("value", json_lines.object_map_expr().isNotNull().alias("ok")).collect()
    assert {r.value for r in found if r.ok} == set(good)


def test_new_keys_that_spark_cannot_tell_apart(spark):
    keys = ["utm.source", "channel", "Channel", "_ingested_at", "tick`s"]
    names = json_lines.column_names(ENTITIES["orders"], keys)
    assert names["channel"] == "channel" and names["utm.source"] == "utm.source"
    assert len({n.lower() for n in names.values()} | {"_ingested_at"}) == len(keys) + 1
    many = [f"key{i}" for i in range(1200)]
    line = json.dumps({k: k for k in keys + many})
    lines = spark.createDataFrame([(line, "f", 1, None, None, 1)], "value string, file_path string, line_number int, ingested_at timestamp, file_modified_at timestamp, file_size_bytes long")
    assert json_lines.discover_new_keys(lines, ENTITIES["orders"]) == sorted(keys + many)
    row = json_lines.parse_lines(lines, ENTITIES["orders"], keys).select(*map(json_lines.quoted, json_lines.bronze_columns(ENTITIES["orders"], keys))).first().asDict()
    assert all(row[names[k]] == k for k in keys)


def test_values_are_finished_before_the_generator(spark, capsys):
    """Generators run uncompiled, so conversions inside one are slow."""
    lines = spark.range(1).selectExpr(
        "'f' AS file_path", "1 AS line_number", """'{"order_id":"a","x":1}' AS value""", "current_timestamp() AS ingested_at",
        "current_timestamp() AS file_modified_at", "1L AS file_size_bytes")
    json_lines.parse_lines(lines.repartition(2), ENTITIES["orders"], ["x"]).explain()
    generators = [x for x in capsys.readouterr().out.splitlines() if "Generate inline" in x]
    assert generators and not any("variant" in x or "json" in x for x in generators)


def test_lines_are_read_plainly_only_if_nothing_can_be_wrong(spark):
    """Lines made up for the test: a lenient reader would take all of the second group for good ones."""
    line = '{"order_id":"O1","customer_id":"C 1","order_date":%s,"total_amount":%s,"status":%s}'
    day = '"2025-03-20"'
    plain = [line % (day, "9.5", '"Pending"'), (line % (day, "9.5", '"Pending"')).replace(":", ": ").replace(",", ", "),
             line % (day, "9.5", '"Pending","channel":"web"'), '{"order_id":"O1"}']
    odd = {line % ('" 2025-03-20"', "9.5", '"Pending"'): {"order_date": " 2025-03-20"}, line % ('"2025-02-29"', "9.5", '"Pending"'): {"order_date": "2025-02-29"},
           line % (r'"2025-03-20\n"', "9.5", '"Pending"'): {"order_date": "2025-03-20\n"},
           line % (day, '"NaN"', '"Pending"'): {"total_amount": "NaN"}, line % (day, "9.5", "5"): {"status": 5},
           line % (day, "9.5", '"Pending","Status":"x"'): {"Status": "x"}, line % (day, "9.5", '"Pending"') + " x": None}
    lines = spark.createDataFrame([(v, i) for i, v in enumerate([*plain, *odd])], "value string, line_number int").selectExpr(
        "*", "'f' AS file_path", "current_timestamp() AS ingested_at", "current_timestamp() AS file_modified_at", "1L AS file_size_bytes")
    values, is_plain, _ = json_lines.read_plainly(ENTITIES["orders"], ["channel"])
    read = lines.select("*", values.alias("_read")).select("*", F.to_json("_read").alias("_written"))
    assert {r.value for r in read.where(is_plain).collect()} == set(plain)
    rows = json_lines.parse_lines(lines, ENTITIES["orders"], ["channel"]).orderBy("_line_number").collect()
    assert [r.order_id for r in rows[:4]] == ["O1"] * 4 and rows[2].channel == "web" and rows[0].order_date == dt.date(2025, 3, 20)
    rescued = [r._rescued_data and json.loads(r._rescued_data) for r in rows]
    assert rescued == [None] * 4 + [x or {"_corrupt_record": v} for v, x in odd.items()]
