"""Components against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from cellpress.llm import components, hot_keys, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(docs):
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(docs, group) if h == g and d is not None), default=None) for g in group}
    return sorted(((d, len(s), least[g]) for (d, _), s, g in zip(docs, sets, group)), key=str)


def made_up_documents():
    """Families of texts with a few changed words each, which also share passages with other families."""
    rng = random.Random(23)
    word = lambda: "".join(rng.choices("abcdefgé", k=rng.randrange(2, 7)))
    passage = [word() for _ in range(30)]
    docs = [(900, None), (901, ""), (902, " "), (903, "one two"), (904, "One  two\\n".replace("\\n", "\n")), (905, "two one"), (906, "a " * 9000), (907, "a a a a a")]
    for family in range(9):
        text = [word() for _ in range(rng.choice([6, 40, 150, 300]))] + passage * (family % 3 == 0)
        for _ in range(rng.choice([1, 2, 12, 60])):
            copy = list(text)
            for _ in range(rng.randrange(max(2, len(text) // 25))):
                copy[rng.randrange(len(copy))] = word()
            docs.append((len(docs) * 37 % 800, " ".join(copy)))
    return docs


@pytest.mark.parametrize(("blocks", "leaf_size", "direct"), [(1, 512, 20_000), (5, 3, 2)])
def test_components_match_all_pairs(spark, monkeypatch, blocks, leaf_size, direct):
    monkeypatch.setattr("cellpress.llm.blocks.DIRECT_BLOCKS", direct)
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as node", "2 as component")
    rows = near_duplicates.find_components(df, blocks=blocks, leaf_size=leaf_size).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=str) == all_pairs(docs)


def test_one_of_each_component_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = [(3, text), (3, text), (5, text + " end"), (8, "other words"), (8, "yet another"), (None, text), (9, None), (10, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as text_hash")
    kept = near_duplicates.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [3, 8, 8, 9, 10]


def test_one_row_stays_whatever_ids_the_near_copies_have(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    docs = [(None, text("a")), (None, text("a")), (None, text("a") + " end"), (4, text("b")), (4, text("b") + " end"), (6, text("b")),
            (None, text("c")), (None, None), (None, None), (None, "")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:1]) for r in kept) == [(0, ""), (0, ""), (0, ""), (0, "a"), (0, "c"), (4, "b")]


@pytest.mark.parametrize("copies", [1, 2])
def test_templated_texts_need_lookups_in_proportion(spark, tmp_path, copies):
    # Notices that differ in their last word share most of their shingles, but too few to link.
    def count(n):
        docs = spark.range(n * copies).selectExpr("id as doc_id", f"concat('Dear reader the library is closed today because of ', id % {n}) as text")
        sets = near_duplicates.shared_sets(docs, "doc_id", "text", 80, 4).where("shared is not null")
        sets.write.parquet(str(tmp_path / f"sets-{n}"))
        points = near_duplicates._leaves(spark.read.parquet(str(tmp_path / f"sets-{n}")), 80, 64)
        points.write.parquet(str(tmp_path / f"points-{n}"))
        points = spark.read.parquet(str(tmp_path / f"points-{n}"))
        assert points.count() == n
        return sum(near_duplicates.lookups(points, points.select("node", "component"), 80, everywhere).count() for everywhere in (False, True))

    assert count(4000) <= 2 * count(2000) <= 2 * 2000


def test_very_frequent_keys_are_looked_up_like_others(spark):
    rows = spark.range(4000).selectExpr("id", "case when id % 3 = 0 then 0 when id % 3 = 1 then null else id end as key")
    found = rows.where("key is not null and key <> 2").groupBy("key").count()
    got = hot_keys.look_up(rows, found, "key", ["id"])
    assert got.columns == ["id", "key", "count"]
    assert sorted(map(tuple, got.collect())) == [(i, [0, None, i][i % 3], [1334, None, None if i == 2 else 1][i % 3]) for i in range(4000)]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.find_components(none).count() == 0 == near_duplicates.keep_one_of_each(none).count()


def test_long_chains_and_stars_are_components(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(500, i) for i in range(501, 560)] + [(7, 7), (-4, 559), (-4, 559)]
    got = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {i: -4 for i in range(500, 560)}


def test_documents_of_the_smallest_tables(spark, tables_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_root}/documents.parquet").collect()]
    assert sorted(map(tuple, near_duplicates.document_components(spark, tables_root).collect()), key=str) == all_pairs(docs)
