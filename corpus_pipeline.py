"""Prepare the documents under a folder for training, from language to shards.

Each stage is a function of ``(spark, docs, root)``. Its result is written as
Parquet and read again as the next stage's documents, so that a lost executor
costs no more than the stage at hand. All stages but the last return the columns of
``documents``:

1. ``languages`` keeps texts in a language that the labelled documents teach.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``benchmark_passages`` drops documents that quote an item of ``benchmark``.
4. ``mixture`` puts the documents in training order. Small sources are lifted:
   they come round again until the large ones are used up, and nothing is left out.
5. ``shards`` cuts that order into eight stretches of equal bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpress.llm import decontamination, language, mixing, near_duplicates, sharding
from cellpress.llm.steps import discard, finished
from cellpress.workspace import run_root


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return language.keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def in_training_order(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.in_mixed_order(docs)


def in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return sharding.shards_of_files(docs)


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmark_passages", without_benchmark),
    ("mixture", in_training_order),
    ("shards", in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``: its columns with ``shard`` and ``slot``, the place in the shard.

    Only the last stage's files stay; those of the others go when the next one is written.
    """
    folder, docs, last = run_root(spark, "corpus")[0], spark.read.parquet(f"{root}/documents.parquet"), None
    for name, stage in STAGES:
        docs = finished(lambda stage=stage, docs=docs: stage(spark, docs, root), f"{folder}/{name}")
        if last:
            discard(spark, last)
        last = f"{folder}/{name}"
    return docs
