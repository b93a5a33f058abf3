"""Fingerprint documents by content-defined chunks.

A gear hash runs over a text's bytes, and a chunk ends where the hash of the last
32 bytes has enough zero bits: more of them before the normal chunk size and fewer
after it, so that sizes stay close to it. An edit changes only the chunks
it touches, and text that moves keeps its chunks. The fingerprint is the set of
chunk digests with their lengths; the share of a text's bytes in chunks
that another text has too measures how far it is contained there.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress.llm.words import SLICE_BYTES, add_columns, as_texts, slices, span_hashes

#: Bytes of a chunk: at least, normally and at most. The hash covers 32 bytes, so it never looks beyond its own chunk.
LEAST, NORMAL, MOST = 32, 64, 256

#: Zero bits that end a chunk before and after its normal size.
_STRICT, _LOOSE = np.uint32((1 << 7) - 1 << 25), np.uint32((1 << 5) - 1 << 27)

_GEAR = np.random.default_rng(73).integers(0, 2**32, 256, dtype=np.uint32)


def _chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all chunks, and the number of chunks of each text."""
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        before = rolled[:-step].copy()
        rolled[step:] += before << np.uint32(step)
    loose = np.flatnonzero((rolled & _LOOSE) == 0) + 1
    strict = (loose[(rolled[loose - 1] & _STRICT) == 0]).tolist() + [len(data) + MOST]
    loose = loose.tolist() + [len(data) + MOST]
    ends, counts = [], []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        before = len(ends)
        while stop - start > LEAST:
            end = strict[bisect_left(strict, start + LEAST)]
            if end > start + NORMAL:
                end = min(loose[bisect_left(loose, start + NORMAL)], start + MOST)
            if end >= stop:
                break
            ends.append(end)
            start = end
        if stop > start:
            ends.append(stop)
        counts.append(len(ends) - before)
    return np.array(ends, dtype=np.int64), np.array(counts, dtype=np.int64)


def chunk_sets(column: pa.Array) -> list[dict[int, int]]:
    """For each text, its chunk digests and the bytes that each covers."""
    texts = as_texts(column)
    ends, counts = _chunk_ends(texts.data, texts.offsets)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    digests, sizes, at, out = (span_hashes(texts.data, starts, ends) >> np.uint64(16)).tolist(), (ends - starts).tolist(), 0, []
    for n in counts.tolist():
        found: dict[int, int] = {}
        for digest, size in zip(digests[at:at + n], sizes[at:at + n]):
            found[digest] = found.get(digest, 0) + size
        out.append(found)
        at += n
    return out


def to_text(chunks: dict[int, int]) -> str:
    """A fingerprint as text: each digest and its bytes in hexadecimal, in order."""
    return " ".join([f"{digest:012x}-{size:x}" for digest, size in sorted(chunks.items())])


def containment(chunks: dict[int, int], other: dict[int, int]) -> float:
    """The part of a text, by bytes, that lies in chunks of the other; texts without bytes lie in each other alone."""
    if not chunks:
        return float(not other)
    return sum(min(size, other[digest]) for digest, size in chunks.items() if digest in other) / sum(chunks.values())


def fingerprint(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint``. Null and empty texts have the empty one. An existing column of that name is replaced."""
    return add_columns(docs, text_col, "fingerprint string", lambda: lambda texts: [pa.array([to_text(c) for c in chunk_sets(texts)], pa.string())], keep)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, next_text`` by descending id; after the last comes the first. Nulls come last; equal ids are ordered by text.

    Texts are dealt into ranges of ids and read in order there. Each range also
    gets the first row of the one after it, so that no row needs a look elsewhere.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], max(10_000, 10 * ranges))).first()[0]
    cuts = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        return pd.Series(np.where(known, len(cuts) - np.searchsorted(cuts, ids.where(known, 0).astype("int64")), len(cuts) + 1))

    # Ids were doubles wherever a batch has nulls, so those are told apart before.
    placed = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(range_of(F.coalesce("doc_id", F.lit(0)))))
    heads = sorted(map(tuple, placed.groupBy("_range").agg(F.max("doc_id")).collect()))
    guests = docs.sparkSession.createDataFrame([(r, head, heads[i - 1][0]) for i, (r, head) in enumerate(heads)], "_range int, _head bigint, _host int")
    # One row for each range, so the number of ranges bounds what is broadcast.
    placed = placed.join(F.broadcast(guests), "_range")
    host = F.when(F.col("doc_id").eqNullSafe(F.col("_head")), F.col("_host")).otherwise(-1)
    seats = F.filter(F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")), F.struct(host.alias("at"), F.lit(True).alias("guest"))), lambda s: s["at"] >= 0)
    rows = (placed.withColumn("_seat", F.explode(seats)).select(F.col("_seat.at").alias("at"), F.col("_seat.guest").alias("guest"), "doc_id", "text")
            .repartitionByRange(ranges, "at").sortWithinPartitions("at", "guest", F.desc_nulls_last("doc_id"), "text"))
    kind = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("next_text", pa.string())])

    def pair(batches):
        last, out, size = None, [], 0
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                at, guest, doc_id, text = (x.as_py() for x in row)
                if last and last[0] == at:
                    out.append((last[1], last[2], text))
                    size += len(text)
                last = None if guest else (at, doc_id, text)
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), kind)], schema=kind)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), kind)], schema=kind)

    return rows.mapInArrow(pair, "doc_id bigint, text string, next_text string")


def edited_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how far it is contained in an edited copy of itself and in the next document.

    The edited copy has its last third replaced by the beginning of the next document.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                      ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def compare(batches):
        for batch in (b.slice(low, high - low) for b in batches for low, high in slices(b.column(1))):
            ids, texts, nexts = (batch.column(i).to_pylist() for i in range(3))
            edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, nexts)]
            own, changed, following = (chunk_sets(pa.array(x, pa.string())) for x in (texts, edited, nexts))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((
                ids, [len(t) for t in texts], [hashlib.sha256(e.encode()).hexdigest() for e in edited], [to_text(c) for c in own],
                [to_text(c) for c in changed], [containment(a, b) for a, b in zip(own, changed)], [containment(a, b) for a, b in zip(own, following)]), kind)], schema=kind)

    return with_next(spark.read.parquet(f"{root}/documents.parquet")).mapInArrow(compare, (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
