"""Cell text, dedup, unpivot, sort and union operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellpress.datasets import KeyRecipe, DatasetSpec, PAIR_INTERVAL
from cellpress.functions.text import stringify
from cellpress.operators.cells import (ColumnClashError, cells_of_rows, dedup_by_key, drop_exact, project_keyed,
                                       sort_cells, union_sources, unpivot_cells)

SPEC = DatasetSpec("edge_test", "test", KeyRecipe(PAIR_INTERVAL, ("a", "b", "start_time", "end_time")))


def test_cell_text_of_every_type(spark):
    df = spark.createDataFrame(
        [(7, 0.25, 1.0, 3e-4, 12345678.0, True, bytearray(b"\x01\xab"), "  Ab ", dt.datetime(2024, 3, 1, 8, 0, 0),
          dt.date(2024, 3, 1))],
        "i int, d double, w double, s double, big double, b boolean, bin binary, t string, ts timestamp, day date")
    got = stringify(df).first().asDict()
    assert got == {"i": "7", "d": "0.25", "w": "1.0", "s": "3.0E-4", "big": "1.2345678E7", "b": "true",
                   "bin": "01AB", "t": "  Ab ", "ts": "2024-03-01 08:00:00.0", "day": "2024-03-01"}
    nulls = spark.createDataFrame([(None, None, None)], "i int, d double, t string")
    assert tuple(stringify(nulls).first()) == ("", "", "")


def test_dedup_keeps_one_whole_row_per_key(spark):
    rows = [("k1", "p1", 3, "x"), ("k1", "p1", 1, "z"), ("k1", "p1", 1, "y"), ("k1", "p2", 9, "w"),
            ("k2", "p1", None, "v"), ("k2", "p1", None, "v")]
    df = spark.createDataFrame(rows, "rowkey string, cp string, n int, s string")
    got = sorted(tuple(r) for r in dedup_by_key(df, ("cp", "rowkey"), count_as="rows").collect())
    assert got == [("k1", "p1", 1, "y", 3), ("k1", "p2", 9, "w", 1), ("k2", "p1", None, "v", 2)]
    ordered = dedup_by_key(df, ("cp", "rowkey"), order_by=("s",))
    assert sorted(tuple(r) for r in ordered.collect())[0] == ("k1", "p1", 3, "x")


def test_unpivot_gives_rows_times_columns_cells(spark):
    df = spark.createDataFrame([("r1", 1, None, True), ("r2", None, "b", None)], "rowkey string, n int, s string, f boolean")
    cells = unpivot_cells(df)
    assert cells.columns == ["rowkey", "family", "qualifier", "value"]
    got = sorted(tuple(r) for r in cells.collect())
    assert got == [("r1", "f", "f", "true"), ("r1", "f", "n", "1"), ("r1", "f", "s", ""),
                   ("r2", "f", "f", ""), ("r2", "f", "n", ""), ("r2", "f", "s", "b")]


def test_cells_of_rows_leave_out_delivery_and_tablename(spark):
    rows = [("1", "2", 10, 20, "edge", "2024030100", dt.datetime(2024, 3, 1))]
    df = spark.createDataFrame(rows, "a string, b string, start_time bigint, end_time bigint, tablename string, "
                                     "cp string, load_time timestamp")
    keyed = project_keyed(df, SPEC, 0)
    cells = cells_of_rows(keyed, SPEC, ids=("cp", "rowkey"))
    assert sorted(r.qualifier for r in cells.collect()) == ["a", "b", "end_time", "start_time"]
    assert {r.rowkey for r in cells.collect()} == {"1_2_10"}


def test_project_keyed_refuses_an_existing_rowkey(spark):
    df = spark.createDataFrame([("1", "2", 1, 2, "x")], "a string, b string, start_time bigint, end_time bigint, "
                                                        "rowkey string")
    try:
        project_keyed(df, SPEC, 0)
    except ColumnClashError:
        return
    raise AssertionError("a source rowkey column must be refused")


def test_drop_exact_matches_case(spark):
    lower = spark.createDataFrame([("a", "b")], "tablename string, x string")
    assert drop_exact(lower).columns == ["x"]
    mixed = spark.createDataFrame([("a", "b")], "TableName string, x string")
    assert drop_exact(mixed).columns == ["TableName", "x"]


def test_sort_cells_is_a_total_order_across_partitions(spark):
    keys = ["b", "a", "ab", "B", "é", "a_1", "", "z9", "9z"]
    rows = [(k, "f", q, "v") for k in keys for q in ("y", "x")]
    cells = spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string")
    ordered = sort_cells(cells, num_partitions=4).withColumn("part", F.spark_partition_id())
    collected = [(r.part, r.rowkey, r.qualifier) for r in ordered.collect()]
    in_order = [(k, q) for _, k, q in sorted(collected, key=lambda x: x[0])]
    assert in_order == sorted(((k, q) for k, _, q, _ in rows), key=lambda x: (x[0].encode(), x[1]))


def test_union_by_position_and_by_name(spark):
    a = spark.createDataFrame([("k1", "1")], "rowkey string, x string")
    b = spark.createDataFrame([("k2", "2")], "rowkey string, y string")
    assert sorted(tuple(r) for r in union_sources([a, b, a]).collect()) == [("k1", "1"), ("k1", "1"), ("k2", "2")]
    named = union_sources([a, b], by_name=True)
    assert named.columns == ["rowkey", "x", "y"]
    assert sorted(tuple(r) for r in named.collect()) == [("k1", "1", ""), ("k2", "", "2")]
