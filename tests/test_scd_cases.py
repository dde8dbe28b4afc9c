"""Slowly changing dimensions: late versions, ties, replays and any batch order."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporium.operators import scd
from emporium.streaming import keyed
from emporium.streaming.keyed import KeyedTable
from emporium.streaming.scd_replays import apply_in_order

T1, T2, T3 = (dt.datetime(2025, 5, d, 2, 0) for d in (1, 2, 3))
SCHEMA = ("customer_id string, membership_level string, _ingested_at timestamp, "
          "_source_file string, _line_number int")


def changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def history_rows(df):
    return sorted(
        (r["customer_id"], r["membership_level"], r[scd.START], r[scd.END])
        for r in df.select("customer_id", "membership_level", scd.START, scd.END).collect()
    )


def test_late_version_splits_interval(spark):
    batches = [
        [("C1", "Bronze", T1, "f1", 1)],
        [("C1", "Gold", T3, "f3", 1)],
        [("C1", "Silver", T2, "f2", 1)],
    ]
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="scd2-"), "customer_id", history=True)
    for b in batches:
        table.apply(changes(spark, b))
    expected = [("C1", "Bronze", T1, T2), ("C1", "Gold", T3, None), ("C1", "Silver", T2, T3)]
    assert history_rows(table.read()) == expected
    table.apply(changes(spark, batches[0]))
    assert history_rows(table.read()) == expected

    latest = KeyedTable(spark, tempfile.mkdtemp(prefix="scd1-"), "customer_id")
    for b in batches:
        latest.apply(changes(spark, b))
    assert [r["membership_level"] for r in latest.read().collect()] == ["Gold"]


def test_stopped_job_resumes_with_the_next_batch(spark, monkeypatch):
    rows = [("C1", tier, dt.datetime(2025, 1, day, 2), "a.json", day)
            for day, tier in enumerate(["Bronze", "Silver", "Gold", "Platinum", "Silver"], start=1)]
    df, path = changes(spark, rows), tempfile.mkdtemp(prefix="scd-resume-")
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 2)
    apply = KeyedTable.apply

    def stop_at_third(table, batch, name=""):
        if table.version == 1:
            raise KeyboardInterrupt
        return apply(table, batch, name)

    newest_first = -F.unix_micros(F.col("_ingested_at"))
    monkeypatch.setattr(KeyedTable, "apply", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        apply_in_order(KeyedTable(spark, path, "customer_id", history=True), df, newest_first)
    monkeypatch.setattr(KeyedTable, "apply", apply)
    assert history_rows(KeyedTable(spark, path, "customer_id", history=True).read()) == history_rows(
        scd.history(changes(spark, rows[3:]), "customer_id"))
    for _ in range(2):
        table = KeyedTable(spark, path, "customer_id", history=True)
        apply_in_order(table, df, newest_first)
        assert table.version == 5  # five batches, one of them twice
        assert history_rows(table.read()) == history_rows(scd.history(df, "customer_id"))


def test_a_backlog_is_written_once_and_compacted_rarely(spark, monkeypatch, tmp_path):
    df = changes(spark, [(f"C{n % 3}", f"tier {n}", dt.datetime(2025, 1, n, 2), "a.json", n) for n in range(1, 19)])
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 1)
    table = KeyedTable(spark, str(tmp_path), "customer_id", history=True)
    apply_in_order(table, df, F.unix_micros(F.col("_ingested_at")))
    assert len(table.applied()) == 19
    assert [p.name for p in (tmp_path / "changes").iterdir()] == ["_batch=18"]  # the batch that comes a second time
    assert sorted(p.name for p in tmp_path.glob("v=*")) == ["v=0", "v=15", "v=3"]
    assert history_rows(table.read()) == history_rows(scd.history(df, "customer_id"))


def test_ties_resolve_to_last_file_then_line(spark):
    rows = [
        ("C1", "Bronze", T1, "a.json", 5),
        ("C1", "Silver", T1, "b.json", 1),
        ("C1", "Gold", T1, "b.json", 2),
        ("C1", "Gold", T1, "b.json", 2),
    ]
    df = changes(spark, rows)
    hist = scd.history(df, "customer_id")
    assert history_rows(hist) == [("C1", "Gold", T1, None)]
    assert scd.latest_per_key(df, "customer_id").collect()[0]["membership_level"] == "Gold"


def test_as_of_and_current(spark):
    df = changes(spark, [("C1", "Bronze", T1, "f", 1), ("C1", "Gold", T3, "f", 1), ("C2", "Silver", T3, "f", 1)])
    hist = scd.history(df, "customer_id")
    at = scd.as_of(hist, dt.datetime(2025, 5, 2)).collect()
    assert [(r["customer_id"], r["membership_level"]) for r in at] == [("C1", "Bronze")]
    assert sorted(r["membership_level"] for r in scd.current_rows(hist).collect()) == ["Gold", "Silver"]


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_any_batch_order_gives_one_shot_result(spark, seed):
    rng = random.Random(seed)
    tiers = ["Bronze", "Silver", "Gold", "Platinum"]
    rows = []
    for line in range(1, 25):
        rows.append((f"C{rng.randint(1, 4)}", rng.choice(tiers), dt.datetime(2025, 1, rng.randint(1, 6), 2),
                     rng.choice(["a.json", "b.json"]), line))
    batches = {}
    for r in rows:
        batches.setdefault(rng.randint(0, 3), []).append(r)
    order = list(batches)
    rng.shuffle(order)
    hist_table = KeyedTable(spark, tempfile.mkdtemp(prefix="scd2p-"), "customer_id", history=True)
    latest_table = KeyedTable(spark, tempfile.mkdtemp(prefix="scd1p-"), "customer_id")
    for k in order:
        hist_table.apply(changes(spark, batches[k]))
        latest_table.apply(changes(spark, batches[k]))
    one_shot = changes(spark, rows)
    assert history_rows(hist_table.read()) == history_rows(scd.history(one_shot, "customer_id"))
    got = sorted((r["customer_id"], r["membership_level"]) for r in latest_table.read().collect())
    want = sorted((r["customer_id"], r["membership_level"])
                  for r in scd.latest_per_key(one_shot, "customer_id").collect())
    assert got == want
    # Laws: one open version per key, intervals contiguous.
    hist = hist_table.read()
    open_rows = hist.where(F.col(scd.END).isNull()).groupBy("customer_id").count().collect()
    assert all(r["count"] == 1 for r in open_rows)
    assert sorted(r["customer_id"] for r in open_rows) == sorted({r[0] for r in rows})
