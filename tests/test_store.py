"""The cell store: staging, publishing, the latest load winning, history, changes and compaction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellpress.sinks.store import NothingStagedError, TooManyFilesError
from cellpress.workspace import new_store

SCHEMA = "cp string, rowkey string, family string, qualifier string, value string"


def _cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _state(df):
    return sorted((r.rowkey, r.qualifier, r.value) for r in df.collect())


def test_later_load_wins_each_cell_and_nothing_is_deleted(spark):
    store = new_store(spark, "t")
    assert store.create("Target")
    assert not store.create("target")
    store.stage("target", _cells(spark, [("p1", "k1", "f", "a", "1"), ("p1", "k1", "f", "b", "1"),
                                         ("p2", "k1", "f", "a", "2"), ("p2", "k2", "f", "a", "2")]))
    assert store.publish_many("target", ["p1", "p2"]) == [1, 2]
    assert _state(store.current_state("target")) == [("k1", "a", "2"), ("k1", "b", "1"), ("k2", "a", "2")]
    assert _state(store.state_as_of("target", 1)) == [("k1", "a", "1"), ("k1", "b", "1")]
    assert store.history("target").count() == 4
    store.stage("target", _cells(spark, [("p1", "k1", "f", "a", "1"), ("p1", "k2", "f", "a", "")]))
    assert store.publish("target", "p1") == 3
    assert _state(store.current_state("target")) == [("k1", "a", "1"), ("k1", "b", "1"), ("k2", "a", "")]
    changes = sorted(tuple(r) for r in store.changes("target", 3).collect())
    assert changes == [("k1", "f", "a", "2", "1"), ("k2", "f", "a", "2", "")]
    assert [x.origin for x in store.loads("target")] == ["p1", "p2", "p1"]


def test_restaging_replaces_only_that_partition(spark):
    store = new_store(spark, "t")
    store.create("t1")
    store.stage("t1", _cells(spark, [("p1", "k1", "f", "a", "old"), ("p1", "k9", "f", "a", "old"),
                                     ("p2", "k2", "f", "a", "keep")]))
    store.stage("t1", _cells(spark, [("p1", "k1", "f", "a", "new")]))
    got = sorted(tuple(r) for r in store.read_staging("t1").collect())
    assert got == [("p1", "k1", "f", "a", "new"), ("p2", "k2", "f", "a", "keep")]


def test_publishing_needs_staged_files_within_the_limit(spark):
    store = new_store(spark, "t")
    store.create("t2")
    with pytest.raises(NothingStagedError):
        store.publish("t2", "p1")
    rows = [("p1", f"k{i:03d}", "f", "a", "v") for i in range(30)]
    store.stage("t2", _cells(spark, rows), max_cells_per_file=5, num_partitions=1)
    assert len(store.staged_files("t2", "p1")) == 6
    with pytest.raises(TooManyFilesError):
        store.publish("t2", "p1", max_files=5)
    assert store.publish("t2", "p1", max_files=6) == 1
    with pytest.raises(NothingStagedError):
        store.publish("t2", "p1")


def test_staged_files_hold_one_ascending_run(spark):
    store = new_store(spark, "t")
    store.create("t3")
    rows = [("p1", k, "f", q, "v") for k in ["b", "a", "c", "B", "aa"] for q in ("y", "x")]
    store.stage("t3", _cells(spark, rows), max_cells_per_file=3)
    staged = store.read_staged("t3", "p1").orderBy("file_name", "row_index")
    got = [(r.rowkey, r.qualifier) for r in staged.collect()]
    assert got == sorted(got, key=lambda x: (x[0].encode(), x[1]))


def test_compaction_keeps_the_current_state(spark):
    store = new_store(spark, "t")
    store.create("t4")
    store.stage("t4", _cells(spark, [("p1", "k1", "f", "a", "1"), ("p2", "k1", "f", "a", "2"),
                                     ("p2", "k2", "f", "b", "2")]))
    store.publish_many("t4", ["p1", "p2"])
    before = _state(store.current_state("t4"))
    assert store.compact("t4") == 2
    assert _state(store.current_state("t4")) == before
    assert [x.seq for x in store.loads("t4")] == [2]
    store.stage("t4", _cells(spark, [("p3", "k1", "f", "a", "3")]))
    assert store.publish("t4", "p3") == 3
    assert ("k1", "a", "3") in _state(store.current_state("t4"))


def test_current_state_is_one_aggregation(spark):
    store = new_store(spark, "t")
    store.create("t5")
    store.stage("t5", _cells(spark, [("p1", "k1", "f", "a", "1")]))
    store.publish("t5", "p1")
    plan = store.current_state("t5")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    assert store.current_state("t5").where(F.col("rowkey") == "k1").count() == 1
