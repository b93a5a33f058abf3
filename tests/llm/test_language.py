"""Held-out accuracy of the language profiles, and texts that have none."""

from __future__ import annotations

import numpy as np

from cellpress.llm import language


def plain_vector(text, letters):
    """A text's vector, trigram by trigram."""
    symbols = [0]
    for c in text + " ":
        low = ord(c.lower()) if len(c.lower()) == 1 else ord(c)
        symbol = 0 if not c.isalpha() else low - 96 if 97 <= low <= 122 else 27 + low % 101
        symbols += [symbol] * (symbol > 0 or symbols[-1] > 0)
    total = np.zeros(letters.shape[1])
    for a, b, c in zip(symbols, symbols[1:], symbols[2:]):
        total += np.roll(letters[a], 2).astype(float) * np.roll(letters[b], 1) * letters[c]
    return total / (np.linalg.norm(total) or 1)


def test_vectors_and_scores_match_plain_ones(spark):
    profiler = language.Profiler(256)
    texts = ["The cat, the DOG", "a", " é  Straße\n\nİx ", "", "12", "Сегодня утром", "the the the the " * 300]
    plain = [plain_vector(t, profiler.places[2]) for t in texts]
    assert np.allclose(profiler.vectors(texts), plain, atol=1e-5)
    taught = [("the cat and the dog", "en"), ("that hat", "en"), ("der Hund und die Katze", "de")]
    prototypes = language.learn_prototypes(spark.createDataFrame(taught, "text string, lang string"), dimensions=256)
    sums = {lang: sum(plain_vector(t, profiler.places[2]) for t, of in taught if of == lang) for lang in ("de", "en")}
    assert all(np.allclose(prototypes[lang], v / np.linalg.norm(v), atol=1e-5) for lang, v in sums.items())
    rows = language.identify(spark.createDataFrame([(t,) for t in texts], "text string"), prototypes).collect()
    for row, vector in zip(rows, plain):
        cosines = {lang: float(vector @ v / np.linalg.norm(v)) for lang, v in sums.items()}
        assert not vector.any() or row.lang_pred == max(cosines, key=cosines.get) and abs(row.score - max(0, *cosines.values())) < 1e-4


def test_held_out_documents_of_the_small_tables(spark, tables_root):
    root = tables_root.replace("sf0.001", "sf0.01")
    found = language.document_languages(spark, root).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert len(found) == len(docs)
    test = [r for r in found if r.held_out and docs[r.doc_id].n_chars >= 100]
    assert len(test) > 200 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in test) >= 0.98 * len(test)


def test_odd_texts(spark):
    rows = [("the cat and the dog with the hat", "en"), ("der Hund und die Katze mit dem Hut", "de"), (None, "en"), ("", "de"), ("12 !?", "fr"), ("x", None)]
    df = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as score", "2 as `a.b`")
    prototypes = language.learn_prototypes(df)
    assert sorted(prototypes) == ["de", "en"]
    texts = ["with that hat", "mit der Katze und", None, "", "€ 12", "\U0001F600", "the dog and " * 30000]
    got = language.identify(spark.createDataFrame([(t, 1) for t in texts], "text string, score int").coalesce(1), prototypes).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und", "und", "en"]
    assert [r.score for r in got[2:6]] == [0] * 4
    kept = language.keep_known_languages(df)
    assert kept.columns == df.columns and sorted(r.text for r in kept.collect() if r.lang) == sorted(t for t, _ in rows[:2])


def test_languages_that_no_label_teaches_go_and_short_texts_stay(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root.replace('sf0.001', 'sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: unlabelled texts in Russian, Greek and Finnish, and keys hit at random.
    unknown = ["Сегодня утром мы пошли на рынок и купили свежий хлеб, молоко и яблоки, а потом долго гуляли у реки. ",
               "Σήμερα το πρωί πήγαμε στην αγορά και αγοράσαμε φρέσκο ψωμί, γάλα και μήλα, και μετά περπατήσαμε. ",
               "Tänä aamuna menimme torille ja ostimme tuoretta leipää, maitoa ja omenoita, ja sitten kävelimme pitkään. ",
               "asdf jklq werz xcvu iophj klfd savb nmty uigh jkws xcrf vbpl okmi jnuh bygv tfcr dxes zwaq "]
    short = ["the cat and the hat", "der Hund und die Katze", "les chats et les chiens", "para que las casas"]
    odd = spark.createDataFrame([(-1 - i, t * n, None) for i, (t, n) in enumerate([(t, n) for t in unknown for n in (1, 5)])]
                                + [(-101 - i, t, None) for i, t in enumerate(short)], docs.schema)
    kept = {r.doc_id for r in language.keep_known_languages(docs.union(odd)).select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-101, -102, -103, -104}
    labelled = docs.where("text rlike '[a-zA-Z]'").count()
    assert sum(i >= 0 for i in kept) >= 0.998 * labelled


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert language.learn_prototypes(none) == {}
    assert language.keep_known_languages(none).count() == 0
    assert [r.lang_pred for r in language.identify(spark.createDataFrame([("abc",)], "text string"), {}).collect()] == ["und"]
