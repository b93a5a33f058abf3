"""The label job, a resumed backfill and the load reports, against expectations worked out in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cellpress.datasets import lookup
from cellpress.operators import reports
from cellpress.plans import jobs
from cellpress.sources.tables import TableSource
from cellpress.workspace import new_store

from test_jobs import AS_OF, _call_key, _calls_root, _check, replay

LABEL_SCHEMA = "nodenum string, date string, tag string, score double, source string, cp string, load_time timestamp"
CODES = {"person": "1536465911", "phone": "42815498", "imei": "868842"}


def _labels_root(spark, tmp_path):
    t = dt.datetime(2024, 4, 15, 20)
    tables = {
        "person_labels": [("110", "20240415", "vip", 0.5, "a", "2024041500", t),
                          ("110", "20240415", "vip", 0.5, "a", "2024041500", t),
                          ("120", None, "new", None, "b", "2024041600", t)],
        "phone_labels": [("139", "20240415", "spam", 1.0, "c", "2024041500", t),
                         ("139", "20240416", "spam", 2.0, "c", "2024041600", t)],
        "imei_labels": [("8600", "20240415", "dual", 0.25, "d", "2024041500", t)],
    }
    root = str(tmp_path / "labels")
    for name, rows in tables.items():
        spark.createDataFrame(rows, LABEL_SCHEMA).write.parquet(f"{root}/{name}.parquet")
    return root, tables


def test_labels_load_only_partitions_every_source_has(spark, tmp_path):
    root, tables = _labels_root(spark, tmp_path)
    store = new_store(spark, "labels")
    statuses = jobs.load_labels(spark, TableSource(root), store, AS_OF, None)
    assert {(s.dataset, s.cp, s.status) for s in statuses} == {
        (n, cp, st) for n in ("person_labels", "phone_labels", "imei_labels")
        for cp, st in (("2024041500", "loaded"), ("2024041600", "skipped"))}
    expected = {}
    for name, rows in tables.items():
        word = lookup(name).recipe.type_word
        for nodenum, date, tag, score, source, cp, _ in rows:
            if cp != "2024041500":
                continue
            key = f"{nodenum[::-1]}_{CODES[word]}_{date if date is not None else 'null'}"
            for q, v in (("nodenum", nodenum), ("date", date), ("tag", tag), ("score", score), ("source", source)):
                expected[(key, q)] = {"" if v is None else str(v)}
    _check(store.current_state("nodes_tags"), expected)


def test_resumed_backfill_ends_as_one_uninterrupted_run(spark, tmp_path):
    root, rows = _calls_root(spark, tmp_path)
    source, spec = TableSource(root), lookup("edge_groupcall_detail")
    store = new_store(spark, "resume")
    jobs.load_backfill(spark, source, store, [spec.name], "20240331", "20240401", AS_OF)
    # The stopped run left marked, half-written staged files for the next day.
    half = jobs.dataset_cells(spark, source, spec, ["2024040100"], AS_OF)
    store.stage(spec.target_table, half.withColumn("value", F.concat("value", F.lit("~partial"))))
    statuses = jobs.load_backfill(spark, source, store, [spec.name], "20240331", "20240403", AS_OF, resume=True)
    assert [(s.cp, s.load_seq) for s in statuses] == [("2024033100", None), ("2024040100", 2), ("2024040200", 3)]
    _check(store.current_state(spec.target_table), replay(rows, _call_key))
    assert [x.origin for x in store.loads(spec.target_table)] == ["2024033100", "2024040100", "2024040200"]


def test_top_identifiers_and_key_collisions(spark, tmp_path):
    root, rows = _calls_root(spark, tmp_path)
    source, spec = TableSource(root), lookup("edge_groupcall_detail")
    top = reports.top_identifiers(spark, source, [spec], 2).collect()
    for col in ("start_phone", "end_phone"):
        counts = Counter(r[col] for r in rows if r[col] is not None)
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        got = sorted((r["rank"], r["identifier"], r["rows"]) for r in top if r["column"] == col)
        assert got == [(i + 1, v, n) for i, (v, n) in enumerate(want)]
    collisions = reports.key_collision_report(spark, source, [spec], AS_OF).collect()
    # Only the repeated row pair shares a key, and its rows are identical: no collision.
    assert collisions == []
