"""Row keys, the first valid time, recoding and their SQL forms, against plain Python."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellpress.functions import keys
from cellpress.functions.recode import id_to_token, token_to_id, token_to_id_literal
from cellpress.functions.sql import register_key_functions

AS_OF = 1712030400
FALLBACK = str(AS_OF + 622_080_000)


def test_key_single_reverses_by_code_points(spark):
    ids = ["110101199001011234", " 123", "abc ", "", "北京123", "x😀y"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r[0] for r in df.select(keys.key_single("id")).collect()]
    assert got == [i[::-1] for i in ids]


def test_null_identifier_fails_naming_the_column(spark):
    df = spark.createDataFrame([("a",), (None,)], "sfzh string")
    with pytest.raises(PySparkException, match="sfzh"):
        df.select(keys.key_single("sfzh")).collect()


def test_key_pair_period(spark):
    rows = [("a1", "b2", "20240301"), ("13800000000", "13900000000", None), ("x", "y", "")]
    df = spark.createDataFrame(rows, "a string, b string, p string")
    got = [r[0] for r in df.select(keys.key_pair_period("a", "b", "p")).collect()]
    expected = [f"{a[::-1]}_{b[::-1]}_{'null' if p is None else p}" for a, b, p in rows]
    assert got == expected


def _first_valid(start, end):
    s = None if start is None else str(start)
    e = None if end is None else str(end)
    if s is None or s not in ("0", ""):
        return s
    if e is None or e not in ("0", ""):
        return e
    return FALLBACK


@pytest.mark.parametrize("start,end", [
    (100, 200), (0, 200), (0, 0), (None, 5), (0, None), (None, None),
    (1712030400000, 0), (300, 100), (5, None),
])
def test_time_first_valid(spark, start, end):
    df = spark.createDataFrame([(start, end)], "s bigint, e bigint")
    got = df.select(keys.time_first_valid("s", "e", AS_OF)).first()[0]
    assert got == _first_valid(start, end)


def test_key_pair_interval_uses_the_first_valid_time(spark):
    rows = [("p1", "h1", 0, 0), ("p2", "h2", 0, 99), ("p3", "h3", 7, 9)]
    df = spark.createDataFrame(rows, "a string, b string, s bigint, e bigint")
    got = [r[0] for r in df.select(keys.key_pair_interval("a", "b", "s", "e", AS_OF)).collect()]
    assert got == [f"{a[::-1]}_{b[::-1]}_{_first_valid(s, e)}" for a, b, s, e in rows]


def test_key_label_uses_the_base36_code_of_the_type(spark):
    df = spark.createDataFrame([("13800000001", "20240301"), ("861234", None)], "n string, d string")
    got = [r[0] for r in df.select(keys.key_label("n", "phone", "d")).collect()]
    code = int("phone", 36)
    assert got == [f"10000000831_{code}_20240301", f"432168_{code}_null"]


def test_token_recoding_matches_python_base36(spark):
    tokens = ["person", "phone", "imei", "0", "", "00abc", "zzzzzzzzzzzz", "1y2p0ij32e8e7"]
    df = spark.createDataFrame([(t,) for t in tokens] + [(None,)], "t string")
    got = [r[0] for r in df.select(token_to_id("t")).collect()]
    assert got == [int(t, 36) if t else 0 for t in tokens] + [None]
    assert [token_to_id_literal(t) for t in tokens if t] == [int(t, 36) for t in tokens if t]


def test_token_recoding_rejects_bad_input(spark):
    with pytest.raises(PySparkException):
        spark.createDataFrame([("Person",)], "t string").select(token_to_id("t")).collect()
    with pytest.raises(PySparkException):
        spark.createDataFrame([("1y2p0ij32e8e8",)], "t string").select(token_to_id("t")).collect()
    with pytest.raises(ValueError):
        token_to_id_literal("a-b")


def test_id_to_token_inverts_token_to_id(spark):
    numbers = [0, 1, 35, 36, 2_147_483_648, 9_223_372_036_854_775_807]
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    back = df.select(id_to_token("n").alias("t")).select(token_to_id("t")).collect()
    assert [r[0] for r in back] == numbers
    assert df.select(id_to_token("n")).collect()[3][0] == "10"
    with pytest.raises(PySparkException):
        spark.createDataFrame([(-1,)], "n bigint").select(id_to_token("n")).collect()


def test_split_pair_key_round_trip(spark):
    df = spark.createDataFrame([("13800000000", "13911112222", "1709251200")], "a string, b string, p string")
    keyed = df.select(keys.key_pair_period("a", "b", "p").alias("k"))
    a, b, p = keys.split_pair_key("k")
    assert tuple(keyed.select(a, b, p).first()) == ("13800000000", "13911112222", "1709251200")


def test_sql_functions_equal_the_column_functions(spark):
    register_key_functions(spark, AS_OF)
    rows = [("a1", "b2", 0, 55, "20240301"), ("q ", "Z", 12, 0, None), ("7", "8", 0, 0, "")]
    spark.createDataFrame(rows, "a string, b string, s bigint, e bigint, d string").createOrReplaceTempView("key_rows")
    sql = spark.sql("SELECT reverse_string(a), format_rowkey(a, b, d), valid_timestamp(s, e), "
                    "format_label_rowkey(a, 'person', d) FROM key_rows")
    api = spark.table("key_rows").select(
        keys.key_single("a"), keys.key_pair_period("a", "b", "d"),
        keys.time_first_valid("s", "e", AS_OF), keys.key_label("a", "person", "d"))
    assert [tuple(r) for r in sql.collect()] == [tuple(r) for r in api.collect()]


def test_keys_stay_native_expressions(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("a"))
    plan = df.select(keys.key_pair_interval("a", "a", "a", "a", AS_OF))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
