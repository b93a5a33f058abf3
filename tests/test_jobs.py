"""Load jobs against a brute-force replay in plain Python: on the odd tables (nulls, repeated rows, repeated keys)
and on small made-up deliveries where the order of loads decides the winner."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cellpress.datasets import lookup
from cellpress.plans import jobs
from cellpress.sources.tables import TableSource
from cellpress.workspace import new_store

AS_OF = 1712030400
FALLBACK = str(AS_OF + 622080000)
DELIVERY = ("cp", "load_time", "tablename")


def _first_valid(start, end):
    if start is None:
        return None
    if start != 0:
        return str(start)
    if end is None:
        return None
    return str(end) if end != 0 else FALLBACK


def _interval_key(a, b, start, end):
    fv = _first_valid(start, end)
    return f"{a[::-1]}_{b[::-1]}_{'null' if fv is None else fv}"


def _text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def replay(rows, key_of, cps=None):
    """The state after loading the partitions in ``cps`` order (default ascending): for each cell, the set of
    values it may hold, since which of several differing rows of one key survives is open."""
    by_part = defaultdict(lambda: defaultdict(list))
    for r in rows:
        by_part[r["cp"]][key_of(r)].append(r)
    state = {}
    for cp in (cps or sorted(by_part)):
        for key, candidates in by_part.get(cp, {}).items():
            cols = [c for c in candidates[0] if c not in DELIVERY]
            for c in cols:
                state[(key, c)] = {_text(r[c]) for r in candidates}
    return state


def _check(got, expected):
    cells = {(r.rowkey, r.qualifier): r.value for r in got.collect()}
    assert set(cells) == set(expected)
    bad = [k for k, v in cells.items() if v not in expected[k]]
    assert not bad, bad[:5]


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_call_records_of_the_odd_tables(spark, odd_root):
    rows = pq.read_table(os.path.join(odd_root, "call_record.parquet")).to_pylist()
    store = new_store(spark, "calls")
    statuses = jobs.load_dataset(spark, TableSource(odd_root), store, lookup("edge_groupcall_detail"), AS_OF)
    expected = replay(rows, lambda r: _interval_key(r["start_phone"], r["end_phone"], r["start_time"], r["end_time"]))
    _check(store.current_state(jobs.targets_of(statuses)[0]), expected)


def test_train_pairs_of_the_odd_tables(spark, odd_root):
    rows = pq.read_table(os.path.join(odd_root, "train_pair.parquet")).to_pylist()
    store = new_store(spark, "trains")
    statuses = jobs.load_dataset(spark, TableSource(odd_root), store, lookup("edge_person_train_detail"), AS_OF)
    expected = replay(rows, lambda r: f"{r['sfzh1'][::-1]}_{r['sfzh2'][::-1]}_"
                                      f"{'null' if r['fcrq'] is None else r['fcrq']}")
    _check(store.current_state(jobs.targets_of(statuses)[0]), expected)


# Made-up deliveries of one call table: the same call pair appears in three partitions with changing values.
def _calls_root(spark, tmp_path):
    t = dt.datetime(2024, 4, 1, 12)
    rows = [
        ("100", "200", 1711900000, 1711900100, "out", 10, "c1", None, False, "edge_groupcall_detail", "2024033100", t),
        ("100", "200", 1711900000, 1711900100, "out", 20, "c2", "i2", True, "edge_groupcall_detail", "2024040100", t),
        ("100", "200", 1711900000, 1711900100, "out", 30, "c3", "i3", None, "edge_groupcall_detail", "2024040200", t),
        ("300", "400", 0, 0, "in", None, "c4", None, False, "edge_groupcall_detail", "2024040100", t),
        ("300", "400", 0, 0, "in", None, "c4", None, False, "edge_groupcall_detail", "2024040100", t),
        ("500", "600", None, 1711900000, "in", 5, "c5", "", False, "edge_groupcall_detail", "2024040200", t),
    ]
    schema = ("start_phone string, end_phone string, start_time bigint, end_time bigint, call_type string, "
              "duration_s int, cell_id string, imei string, roaming boolean, tablename string, cp string, "
              "load_time timestamp")
    root = str(tmp_path / "deliveries")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/call_record.parquet")
    cols = [c.split()[0] for c in schema.split(", ")]
    return root, [dict(zip(cols, r)) for r in rows]


def _call_key(r):
    return _interval_key(r["start_phone"], r["end_phone"], r["start_time"], r["end_time"])


def test_backfill_loads_oldest_day_first(spark, tmp_path):
    root, rows = _calls_root(spark, tmp_path)
    store = new_store(spark, "backfill")
    statuses = jobs.load_backfill(spark, TableSource(root), store, ["edge_groupcall_detail"],
                                  "20240330", "20240403", AS_OF)
    assert [(s.cp, s.status) for s in statuses] == [
        ("2024033000", "skipped"), ("2024033100", "loaded"), ("2024040100", "loaded"), ("2024040200", "loaded")]
    _check(store.current_state("edge_groupcall_detail"), replay(rows, _call_key))


def test_partition_list_loads_in_the_order_given(spark, tmp_path):
    root, rows = _calls_root(spark, tmp_path)
    store = new_store(spark, "refresh")
    order = ["2024040200", "2024033100"]
    jobs.load_partitions(spark, TableSource(root), store, ["edge_groupcall_detail"], ",".join(order), AS_OF)
    got = {(r.rowkey, r.qualifier): r.value for r in store.current_state("edge_groupcall_detail").collect()}
    assert got[("001_002_1711900000", "duration_s")] == "10"
    _check(store.current_state("edge_groupcall_detail"), replay(rows, _call_key, order))


def test_daily_load_reads_yesterday_only(spark, tmp_path):
    root, rows = _calls_root(spark, tmp_path)
    store = new_store(spark, "daily")
    statuses = jobs.load_daily(spark, TableSource(root), store, AS_OF, ["edge_groupcall_detail"])
    assert [(s.cp, s.status) for s in statuses] == [("2024040100", "loaded")]
    _check(store.current_state("edge_groupcall_detail"), replay([r for r in rows if r["cp"] == "2024040100"],
                                                                _call_key))
