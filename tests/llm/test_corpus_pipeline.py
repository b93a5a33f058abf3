"""The pipeline's stages take effect on the smallest tables, and on odd rows made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from cellpress.llm import steps


def test_every_stage_takes_effect(spark, tables_root, tmp_path):
    benchmark = spark.read.parquet(f"{tables_root}/benchmark.parquet")
    quote = benchmark.first().text
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    odd = spark.createDataFrame([(9001, None, None, None, None), (9002, "", "en", "src0", 0), (9003, "12345 67", "en", "src0", 8), (9004, f"Start. {quote} End.", "en", "src1", 9)], docs.schema)
    rows, columns = docs.union(odd), docs.columns
    left = []
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        rows.write.parquet(path)
        rows = stage(spark, spark.read.parquet(path), tables_root)
        left.append({r.doc_id for r in rows.select("doc_id").collect()})
        assert rows.columns == columns + ["shard", "slot"] * (name == "shards")
    languages, duplicates, clean, mixed, sharded = left
    assert not languages & {9001, 9002, 9003} and 9004 in languages and len(languages) == docs.count() + 1
    assert duplicates < languages and clean < duplicates and 9004 not in clean
    assert clean == mixed == sharded


def test_run_gives_balanced_shards_in_training_order(spark, tables_root):
    rows = corpus_pipeline.run(spark, tables_root).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len(r.text.encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len(r.text.encode()) for r in rows) + 1
    assert all(abs(sizes[i] - sum(sizes.values()) / 8) <= largest for i in range(8))


def test_only_the_result_stays(spark, tables_root):
    before = set(steps._OWN)
    rows = corpus_pipeline.run(spark, tables_root)
    left = steps._OWN - before
    assert len(left) == 1 and left.pop().endswith("/shards") and rows.count() > 0
