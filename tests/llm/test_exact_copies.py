"""Exact copies against a plain grouping of texts, on rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import duckdb
import pytest

from cellpress.llm import exact_copies


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def by_text(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[lowered(text)].append(doc_id)
    last = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, last[lowered(t)], len(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest()) for i, t in docs), key=str)


def made_up_documents():
    """Copies in many sizes: one group holds a third of all rows, and some differ in the case of letters alone."""
    hot = [(i, "The common PAGE" if i % 3 else "the common page") for i in range(0, 3000, 3)]
    others = [(i, f"Text {i % 700} É" + "x" * (i % 50)) for i in range(1, 3000, 3)]
    odd = [(None, "the common page"), (None, None), (None, ""), (5001, None), (5002, "É"), (5003, "é"), (5004, "y" * 200_000), (5005, "Y" * 200_000),
           (5006, "again"), (5006, "again"), (5006, "AGAIN"), (None, "unnamed"), (None, "unnamed")]
    return hot + others + odd


@pytest.mark.parametrize("owner_bytes", [1 << 30, 4000])
def test_groups_match_a_plain_grouping(spark, owner_bytes):
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as key", "1 as kept").repartition(5)
    got = exact_copies.mark_copies(df, owner_bytes=owner_bytes)
    assert got.columns == ["doc_id", "text", "key", "keep_id", "group_size", "kept", "text_sha256"]
    rows = got.collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=str) == by_text(docs)
    kept = [(lowered(r.text), r.doc_id) for r in rows if r.kept]
    assert len(kept) == len({t for t, _ in kept}) == len({lowered(t) for _, t in docs})
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_overfull_buckets_are_split_and_every_owner_has_a_range_of_keys(spark):
    # Half of the load lies in a sixteenth of the keys.
    loads = spark.range(4096).selectExpr("shiftleft(id, 52) as key", "if(id < 256, 15L, 1L) as load")
    slots, bits = exact_copies.directory(loads, 8, 600)
    rows = slots.orderBy("slot").collect()
    assert len(rows) == 1 << bits
    owners = [r.owner for r in rows]
    assert owners == sorted(owners) and set(owners) == set(range(8))
    load = [sum(15 if k < 256 else 1 for s, o in enumerate(owners) if o == owner for k in range(s * 4096 >> bits, (s + 1) * 4096 >> bits)) for owner in range(8)]
    assert sum(load) == 7680 and max(load) <= 960 + 600


def test_one_row_of_each_text_stays(spark):
    docs = [(1, "A b", "x"), (2, "a B", "y"), (2, "a b", "z"), (None, "a b", None), (None, None, "n"), (None, "", "m")]
    df = spark.createDataFrame(docs, "doc_id long, text string, digest string")
    kept = exact_copies.drop_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, lowered(r.text)) for r in kept.collect()) == [(0, ""), (2, "a b")]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.mark_copies(none).count() == 0 == exact_copies.drop_copies(none).count()


def test_documents_of_the_smallest_tables(spark, tables_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_root}/documents.parquet").collect()]
    got = exact_copies.copy_report(spark, tables_root).select("doc_id", "keep_id", "group_size", "text_sha256").collect()
    assert sorted(map(tuple, got), key=str) == by_text(docs)


def test_report_matches_its_sql(spark, tables_root):
    root = tables_root.replace("sf0.001", "sf0.01")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    assert sorted(map(tuple, exact_copies.copy_report(spark, root).collect())) == sorted(db.execute(exact_copies.COPY_REPORT_SQL).fetchall())
