"""The stored warehouse: run-by-run refreshes, restarts, redo after a crash, schema widening."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from emporium.operators.cleaning import SILVER_COLUMNS
from emporium.streaming import jobs as stored
from emporium.streaming.refresh import DATASETS, KEYED_CLUSTER, StoredWarehouse, distinct_cutoffs
from emporium.streaming.storage import ROOT_CONF
from tests.compare import normalised


@pytest.fixture()
def fresh_root(spark):
    root = tempfile.mkdtemp(prefix="emporium-store-")
    spark.conf.set(ROOT_CONF, root)
    yield root
    spark.conf.unset(ROOT_CONF)


def contents(store, name):
    df = store.read(name)
    cols = [c for c in df.columns if c not in ("_run", "_batch")]
    return normalised(tuple(r) for r in df.select(*cols).collect())


def test_pieces_with_restart_equal_one_refresh(spark, sf0001, fresh_root):
    cutoffs = distinct_cutoffs(spark, sf0001)
    first = StoredWarehouse(spark, sf0001, name="pieces")
    assert first.refresh(cutoffs[:40]) == list(range(0, 40))
    resumed = StoredWarehouse(spark, sf0001, name="pieces")
    runs = resumed.refresh(cutoffs[40:])
    assert runs[0] == 40
    assert resumed.refresh(cutoffs) == []
    whole = StoredWarehouse(spark, sf0001, name="whole")
    assert whole.refresh() == [0]
    for name in DATASETS:
        assert contents(resumed, name) == contents(whole, name), name


def test_a_day_of_changes_rewrites_no_keyed_table(spark, sf0001, fresh_root):
    cutoffs = distinct_cutoffs(spark, sf0001)
    store = StoredWarehouse(spark, sf0001, name="days")
    store.refresh(cutoffs[:-3])
    snapshots = {name: store.committed()[-1][1]["versions"][name] for name in KEYED_CLUSTER}
    for cutoff in cutoffs[-3:]:
        store.refresh(cutoff)
    state = store.committed()[-1][1]
    assert {name: state["versions"][name] for name in KEYED_CLUSTER} == snapshots
    assert all(len(state["recent"][name]) == 3 for name in KEYED_CLUSTER)
    whole = StoredWarehouse(spark, sf0001, name="at_once")
    whole.refresh()
    for name in DATASETS:
        assert contents(store, name) == contents(whole, name), name
