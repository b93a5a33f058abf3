"""Fingerprints depend on the text alone, and edits leave most of them as they were."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from cellpress.llm import fingerprints as fp


def text(seed, n):
    return "".join(random.Random(seed).choices("abcdefghij é\n", k=n))


def test_chunks_do_not_depend_on_neighbours():
    texts = [text(i, n) for i, n in enumerate([0, 1, 31, 32, 33, 64, 500, 20_000])]
    together = fp.chunk_sets(pa.array([None, *texts]))
    assert together[0] == {} and together[1:] == [fp.chunk_sets(pa.array([t]))[0] for t in texts]
    assert [sum(c.values()) for c in together[1:]] == [len(t.encode()) for t in texts]
    sizes = [s for c in together for s in c.values()]
    assert max(sizes) <= fp.MOST and 50 < sum(sizes) / len(sizes) < 150


def plain_chunks(data):
    """Chunks and the bytes that each covers, from a gear hash that reads byte by byte."""
    found, start, rolled = {}, 0, 0
    for end, byte in enumerate(data, 1):
        rolled = (rolled << 1) + int(fp._GEAR[byte]) & 0xFFFFFFFF
        size = end - start
        ends = size >= fp.LEAST and rolled & int(fp._STRICT if size < fp.NORMAL else fp._LOOSE) == 0
        if end == len(data) or ends or size == fp.MOST:
            chunk = data[start:end]
            found[chunk] = found.get(chunk, 0) + size
            start = end
    return found


def test_chunks_and_likeness_match_a_hash_byte_by_byte():
    texts = [text(i, n) for i, n in enumerate([1, 32, 33, 64, 300, 5000])] + ["ab" * 2000, text(5, 5000)[700:3000] + text(9, 900)]
    plain, found = [plain_chunks(t.encode()) for t in texts], fp.chunk_sets(pa.array(texts))
    assert [sorted(c.values()) for c in found] == [sorted(c.values()) for c in plain]
    for a, b in ((a, b) for a in range(len(texts)) for b in range(len(texts))):
        shared = sum(min(size, plain[b][chunk]) for chunk, size in plain[a].items() if chunk in plain[b])
        assert fp.containment(found[a], found[b]) == shared / len(texts[a].encode())


def test_shifted_and_contained_text_keeps_its_chunks():
    a, b = text(1, 9000), text(2, 9000)
    own, shifted, other = fp.chunk_sets(pa.array([a, "new start " + a[:4000] + "!" + a[4000:] + b, b]))
    assert fp.containment(own, shifted) > 0.95 > 0.05 > fp.containment(own, other)
    assert fp.containment({}, {}) == 1 and fp.containment({}, own) == 0 == fp.containment(own, {})


def neighbours(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, fp.with_next(df).collect()), key=str)


def expected(rows):
    rows = sorted(((d, t or "") for d, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    return sorted(((d, t, rows[(i + 1) % len(rows)][1]) for i, (d, t) in enumerate(rows)), key=str)


def test_next_texts(spark):
    rng = random.Random(8)
    big = 1 << 60
    for rows in ([], [(3, "one")], [(None, "b"), (None, "a")], [(1, None), (1, "x"), (1, "x"), (2, "y")],
                 [(rng.choice([None, big, big + 1, *range(-50, 300)]), f"t{i}") for i in range(400)]):
        assert neighbours(spark, rows) == expected(rows)


def test_documents_of_the_smallest_tables(spark, tables_root):
    docs = sorted(((r.doc_id, r.text) for r in spark.read.parquet(f"{tables_root}/documents.parquet").collect()), reverse=True)
    got = {r.doc_id: r for r in fp.edited_likeness(spark, tables_root).collect()}
    assert len(got) == len(docs)
    for i, (doc_id, own) in enumerate(docs):
        after, n = docs[(i + 1) % len(docs)][1], len(own) // 3
        assert got[doc_id].n_chars == len(own)
        assert got[doc_id].edited_sha256 == hashlib.sha256((own[:len(own) - n] + after[:n]).encode()).hexdigest()
    long = [r for r in got.values() if r.n_chars > 500]
    assert all(r.near_edited > 0.4 for r in long) and sum(r.near_edited > r.near_next for r in long) >= 0.95 * len(long)
    plain = {r.text: r.fingerprint for r in fp.fingerprint(spark.read.parquet(f"{tables_root}/documents.parquet")).collect()}
    assert all(got[d].fingerprint == plain[t] for d, t in docs)
