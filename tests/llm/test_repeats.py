"""Removed words against a comparison of every window with all earlier ones."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cellpress.llm import repeats


def plain_removal(docs):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0, d[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def made_up_documents():
    """Texts that share passages of 15 to 60 words at random places."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randrange(1, 6)))
    passages = [[word() for _ in range(rng.randrange(15, 60))] for _ in range(12)]
    docs = [(900, None), (901, ""), (902, " \n "), (903, "a " * 500), (905, "x y " * 5000)]
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            at = rng.randrange(10)
            words += [word() for _ in range(rng.randrange(20))] + passage[at:at + rng.randrange(18, 60)]
        docs.append((i * 7 % 150, "\n".join([" ".join(words[:9]), " \t".join(words[9:])])))
    return docs


@pytest.mark.parametrize(("blocks", "direct"), [(1, 20_000), (7, 20_000), (7, 2)])
def test_removal_matches_a_comparison_of_all_windows(spark, monkeypatch, blocks, direct):
    monkeypatch.setattr("cellpress.llm.blocks.DIRECT_BLOCKS", direct)
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as block", "'x' as kept")
    got = sorted(map(tuple, repeats.drop_repeats(df, blocks=blocks).collect()), key=str)
    assert got == plain_removal(docs)


def test_rows_with_equal_ids_or_none(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text), (None, "z " + text)], "doc_id long, text string")
    rows = repeats.drop_repeats(df, blocks=5).collect()
    assert len(rows) == 5 and sorted(r.n_removed for r in rows) == [0, 30, 30, 30, 30]


def test_empty_table(spark):
    assert repeats.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_of_the_smallest_tables(spark, tables_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_root}/documents.parquet").collect()]
    expected = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in plain_removal(docs)]
    assert sorted(map(tuple, repeats.repeated_words(spark, tables_root).collect()), key=str) == sorted(expected, key=str)
