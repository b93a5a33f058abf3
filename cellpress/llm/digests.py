"""SHA-256 digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def joined_digests(pieces: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """``key, sha256``: the digest of each key's texts, joined by ``separator`` in the order of ``order``.

    Texts pass through one after another and are never held together, however many a key
    has. Keys must not be null; a struct may hold nulls.
    """
    rows = pieces.select(pieces[key].alias("key"), pieces[order].alias("order"), pieces[text].alias("text")).repartition("key").sortWithinPartitions("key", "order")
    between, out = separator.encode(), StructType([StructField("key", rows.schema["key"].dataType), StructField("sha256", StringType())])

    def digest(batches):
        last, sha = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != last:
                    if sha:
                        done.append((last, sha.hexdigest()))
                    last, sha = key, hashlib.sha256(text.encode())
                else:
                    sha.update(between)
                    sha.update(text.encode())
            if done:
                yield listed(done, batch)
        if sha:
            yield listed([(last, sha.hexdigest())], batch)

    def listed(done, batch):
        keys, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(digests)], ["key", "sha256"])

    return rows.select("key", "text").mapInArrow(digest, out).toDF(key, "sha256")
