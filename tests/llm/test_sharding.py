"""Shards hold all rows, in near equal bytes, and keep equal texts together."""

from __future__ import annotations

import zlib
from collections import defaultdict

from cellpress.llm import sharding


def check(rows, shards, largest):
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    total = sum(sizes.values())
    assert all(abs(sizes[i] - total / shards) <= largest for i in range(shards))


def test_equal_texts_share_a_shard_and_bytes_are_balanced(spark):
    texts = [None, "", "é" * 9] + ["copy " * 10] * 300 + [f"text {i} " * (i % 17) for i in range(3000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    rows = sharding.balanced_shards(df, 8, keep=["doc_id", "text"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.size == len((r.text or "").encode()) + 1 for r in rows)
    check(rows, 8, 1000)
    shards = defaultdict(set)
    for r in rows:
        shards[r.text or ""].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_a_group_larger_than_a_shard_is_cut(spark):
    df = spark.createDataFrame([(i, "same text" if i % 3 else f"{i} other") for i in range(900)], "doc_id long, text string")
    check(sharding.balanced_shards(df, 6).collect(), 6, 60)


def test_shards_are_stretches_of_a_given_order(spark):
    df = spark.createDataFrame([(i, "x" * (i % 40)) for i in range(500)], "doc_id long, text string")
    rows = sorted(sharding.balanced_shards(df, 5, order=["doc_id"]).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    check(rows, 5, 45)


def test_cuts_match_a_plain_running_total(spark):
    docs = [(i, "é" * (i * 7919 % 83) if i % 11 else None) for i in range(700)]
    for shards in (1, 3, 8):
        rows = sharding.balanced_shards(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), shards, order=["doc_id"]).collect()
        size = [len((t or "").encode()) + 1 for _, t in docs]
        expected, begun, slots = 0, {}, {}
        for i, n in enumerate(size):
            # A row belongs to the shard in which its middle byte lies.
            shard = sum(expected + n / 2 >= sum(size) * k / shards for k in range(1, shards))
            slots[i] = (shard, i - begun.setdefault(shard, i))
            expected += n
        assert {r.doc_id: (r.shard, r.slot) for r in rows} == slots


def test_columns_named_like_those_of_the_shards(spark):
    names = ["_kept", "_group", "_by0", "_id", "_part", "_number", "Slot", "a.b"]
    df = spark.createDataFrame([(i, f"text {i}", *names) for i in range(30)], ["doc_id", "text", *names])
    for order in (None, ["doc_id"]):
        rows = sharding.balanced_shards(df, 3, order=order)
        assert rows.columns == [c for c in df.columns if c != "Slot"] + ["size", "shard", "slot"]
        assert {tuple(r)[2:-3] for r in rows.collect()} == {tuple(n for n in names if n != "Slot")}


def test_few_rows_and_none(spark):
    schema = "doc_id long, text string"
    assert sharding.balanced_shards(spark.createDataFrame([], schema)).count() == 0
    rows = sharding.balanced_shards(spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], schema)).collect()
    assert len(rows) == 3 and all(0 <= r.shard < 8 for r in rows)


def test_listing_of_the_smallest_tables(spark, tables_root):
    rows = sharding.shard_listing(spark, tables_root).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_root}/documents.parquet").collect()}
    assert {r.doc_id: r.text_crc32 for r in rows} == {d: zlib.crc32(t.encode()) for d, t in texts.items()}
    check(rows, 8, max(r.size for r in rows))
