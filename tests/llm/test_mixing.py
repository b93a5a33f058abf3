"""The mixture keeps every row and stays within one block of each source's due."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import ceil, isclose

import pytest

from cellpress.llm import mixing


WEIGHTS = [[1], [5, 3, 2], [1] * 7, [0.9, 0.05, 0.03, 0.02], list(range(1, 30)), [0.5] + [0.5 / 99] * 99, [7000**0.8] + [700**0.8] * 19, [0.113, 0.2, 0.3, 0.1, 0.2, 0.087]]


@pytest.mark.parametrize("weights", WEIGHTS)
def test_every_prefix_is_less_than_a_block_off_the_given_weights(weights):
    blocks = [int(2000 * w / sum(weights)) + 1 for w in weights]
    whole = mixing.whole_weights(weights)
    assert sum(whole) == mixing.WHOLE and all(isclose(a / mixing.WHOLE, w / sum(weights), rel_tol=1e-14) for a, w in zip(whole, weights))
    turns = mixing.schedule(whole, blocks)
    assert all(len(t) >= n for t, n in zip(turns, blocks))
    order = {t: i for i, of in enumerate(turns) for t in of}
    assert sorted(order) == list(range(len(order)))
    given = [0] * len(weights)
    for t in range(len(order)):
        given[order[t]] += 1
        assert all(abs(g * mixing.WHOLE - (t + 1) * w) < mixing.WHOLE for g, w in zip(given, whole))


def plain_schedule(weights, blocks):
    """Turn by turn: of all blocks that are released, the one that is due first."""
    total, given, order = sum(weights), [0] * len(weights), []
    while any(g < n for g, n in zip(given, blocks)):
        released = [i for i, w in enumerate(weights) if Fraction(given[i] * total, w) < len(order) + 1]
        order.append(min(released, key=lambda i: (ceil(Fraction((given[i] + 1) * total, weights[i])), i)))
        given[order[-1]] += 1
    return order


@pytest.mark.parametrize("weights", [[5, 3, 2], [1] * 7, list(range(1, 30)), [1, 1000]])
def test_turns_match_a_plain_schedule(weights):
    blocks, weights = [3 * w for w in weights], mixing.whole_weights(weights)
    turns = mixing.schedule(weights, blocks)
    assert [i for _, i in sorted((t, i) for i, of in enumerate(turns) for t in of)] == plain_schedule(weights, blocks)


@pytest.mark.parametrize("blocks", [7, 60, 10_000])
def test_sources_are_less_than_a_block_off_in_rows_too(spark, blocks):
    names = {"a": 900, "b": 300, "c": 40, "d": 3, "e": 1, "f": 1}
    rows = [(i, s) for s, n in names.items() for i in range(n)]
    weights = {"a": 10.0, "b": 5.0, "c": 1.0, "d": 0.1, "e": 0.05, "f": 0.02}
    mixed = sorted(mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, blocks=blocks).collect(), key=lambda r: r.position)
    assert [r.position for r in mixed] == list(range(len(mixed)))
    assert Counter((r.doc_id, r.source) for r in mixed if r.epoch == 0) == Counter(rows)
    size, given = -(-len(mixed) // blocks) + 1, Counter()
    for r in mixed:
        given[r.source] += 1
        # Sources smaller than a block share a shorter one, which can put all others off by as much again.
        assert all(abs(given[s] - (r.position + 1) * w / sum(weights.values())) < (2 * size if blocks < 10_000 else 1) for s, w in weights.items())


def test_a_tiny_source_comes_no_more_often_than_its_weight_asks(spark):
    df = spark.range(20_001).selectExpr("id as doc_id", "if(id = 0, 'tiny', 'large') as source")
    rows = mixing.mix_sources(df, {"tiny": 1.0, "large": 9999.0}).collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    assert sum(r.source == "tiny" for r in rows) <= 4


def test_weights_have_to_be_positive():
    with pytest.raises(ValueError):
        mixing.whole_weights([1.0, 0.0])


def test_mixture_has_all_rows_and_meets_the_targets(spark):
    rows = [(i, "a" if i % 10 else None, 7) for i in range(900)] + [(i, "b.c", 7) for i in range(150)] + [(5, "b.c", 7)] * 2
    df = spark.createDataFrame(rows, "doc_id long, source string, epoch int")
    mixed = mixing.mix_sources(df, {"a": 1.0, "b.c": 1.0}).collect()
    assert sorted(r.position for r in mixed) == list(range(len(mixed)))
    assert Counter((r.doc_id, r.source) for r in mixed if r.epoch == 0) == Counter(r[:2] for r in rows)
    share = Counter(r.source for r in mixed)
    assert abs(share["a"] - share["b.c"]) <= 2
    for r in mixed:
        assert r.epoch == 0 or (r.source, r.epoch) != ("a", 1) or r.position > 800


def test_order_is_written_and_columns_stay(spark):
    df = spark.createDataFrame([(i, f"s{i % 3}", "x") for i in range(60)], "doc_id long, source string, position string")
    got = mixing.in_mixed_order(df)
    assert got.columns == df.columns
    assert {r.doc_id for r in got.collect()} == set(range(60))


def test_rows_are_numbered_without_gaps_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 2)
    monkeypatch.setattr(mixing, "STRETCH_BUCKETS", 3)
    df = spark.range(500).selectExpr("id as doc_id", "if(id % 7 = 0, 'small', 'large') as source")
    rows = mixing.mix_sources(df).collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    assert sorted(r.doc_id for r in rows if r.epoch == 0) == list(range(500))


def test_columns_named_like_those_of_the_mixture(spark):
    names = ["_all", "_source", "_row", "_start", "_n", "_rows", "_stream", "_block", "_part", "Epoch", "a.b"]
    df = spark.createDataFrame([(i, None if i % 3 else "s", *names) for i in range(30)], ["doc_id", "source", *names])
    rows = mixing.mix_sources(df)
    assert rows.columns == [c for c in df.columns if c != "Epoch"] + ["epoch", "position"]
    assert {tuple(r)[2:-2] for r in rows.collect()} == {tuple(n for n in names if n != "Epoch")}


@pytest.mark.parametrize("whole", [1000, 10])
def test_one_row_may_come_very_often(spark, monkeypatch, whole):
    monkeypatch.setattr(mixing, "WHOLE_REPEATS", whole)
    df = spark.range(3001).selectExpr("id as doc_id", "if(id = 0, 'one', 'others') as source")
    rows = mixing.mix_sources(df, {"one": 30.0, "others": 1.0}).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in rows} == {"one": 90_000, "others": 3000}


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0


def test_mixture_of_the_smallest_tables(spark, tables_root):
    got = mixing.mixture_order(spark, tables_root)
    assert got.select("doc_id").distinct().count() == spark.read.parquet(f"{tables_root}/documents.parquet").count()
