"""Benchmark passages against a brute-force search of every window in every text."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa

from cellpress.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(window, len(item))
        for i in range(len(item) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == item[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def made_up_rows():
    """Benchmark items and documents that quote them in whole, in part or changed."""
    rng = random.Random(5)
    vocabulary = ["Ab", "b", "c9", "dé", "e", "f"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [("i0", "b " * 30), ("i1", "b " * 12 + text(5)), ("i10", text(24)), ("i2", text(12)), ("i3", "one short item"), ("i4", ""), ("i5", None), ("i6", "..."), ("i7", "Zz")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "A one, SHORT item! zz"), (4, "one short"), (5, text(4000)), (5, "zz"), (6, "b " * 50), (7, "e" + " b" * 11)]
    for i in range(40):
        source = items[2 + i % 2][1].split()
        at = rng.randrange(len(source) - 8)
        quoted = source[at:at + rng.randrange(8, 14)]
        docs.append((10 + i, f"{text(rng.randrange(12))}; {'-'.join(quoted).upper()} {text(rng.randrange(9))}"))
    return docs, items


def report(found):
    rows = found.select("doc_id", "text", "n_words", decontamination.hit_words().alias("hit"), "items").collect()
    return sorted((r.doc_id, r.text or "", r.n_words, r.hit, sorted(r.items)) for r in rows)


def test_passages_match_brute_force_in_one_pass_and_in_many(spark):
    docs, items = made_up_rows()
    expected = sorted((d, t or "", *brute_force(t, items)) for d, t in docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as Passages", "'x' as _passages_0", "1 as `odd.name`")
    table = spark.createDataFrame(items, "item_id string, text string")
    assert report(decontamination.find_passages(df, table)) == expected
    assert report(decontamination.find_passages(df, table, pass_bytes=60)) == expected
    assert {r[0] for r in decontamination.find_passages(df, table).select("_passages_0").collect()} == {"x"}


def test_clean_rows_stay_as_they_are(spark):
    docs, items = made_up_rows()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id as n_words")
    kept = decontamination.remove_contaminated(df, spark.createDataFrame(items, "item_id string, text string"))
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted((d, t or "") for d, t in docs if not brute_force(t, items)[1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_passages(none, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontamination.remove_contaminated(one, items).count() == 1


def test_report_over_the_smallest_tables(spark, tables_root):
    rows = decontamination.contamination_report(spark, tables_root).collect()
    items = [tuple(r) for r in spark.read.parquet(f"{tables_root}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_root}/documents.parquet").collect()}
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in [r for r in rows if r.contaminated][:3] + [r for r in rows if not r.contaminated][:3]:
        n, hit, found = brute_force(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_items_without_an_id_are_searched_too(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so {passage} so"), (2, "nothing of the kind")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), ("i1", "of the kind")], "item_id string, text string")
    assert decontamination.remove_contaminated(docs, items).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in decontamination.contamination_report(spark, str(tmp_path)).collect()}
    assert [(rows[i].n_hit, rows[i].n_items, rows[i].contaminated) for i in (1, 2)] == [(11, 0, True), (3, 1, True)]


def test_repeated_words_take_memory_in_proportion_to_the_text():
    # One item and one text of a single word each, over and over.
    tracemalloc.start()
    tables = decontamination.pattern_tables(pa.array(["0 " * 100_000, "0 " * 20]), 10)
    words, hashes = decontamination._hashed_words(pa.array(["0 " * 1_000_000]))
    first, lists = tables[0].search(words, hashes)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(tables[0].starts) == 1 and tables[0].item_lists[0].tolist() == [0, 1]
    assert len(first) == 999_991 and set(lists.tolist()) == {0}
    assert peak < 500 << 20
