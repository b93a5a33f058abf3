"""Scores against a plain walk over counted words and word pairs, and the gain on held-out text."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import isclose, log10
from zlib import crc32

import pytest

from cellpress.llm import language_model as lm


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain_scores(docs, priors):
    """Each text read word by word through an automaton that keeps the longest history seen twice."""
    counts = Counter()
    for _, text, trained in docs:
        if trained:
            own = ["", *tokens(text)]
            counts.update((w,) for w in own)
            counts.update(zip(own, own[1:]))
            counts.update(zip(own, own[1:], own[2:]))
    words = {h[0]: n for h, n in counts.items() if len(h) == 1 and h != ("",)}
    size, distinct = sum(words.values()), len(words)
    base = lambda w: (words.get(w, 0) + 0.5) / (size + 0.5 * (distinct + 1))

    def weight(state, w):
        if not state:
            return base(w)
        prior = priors[len(state) - 1]
        return (counts[*state, w] + prior * weight(state[1:], w)) / (counts[state] + prior)

    for doc_id, text, trained in docs:
        own, total, state = tokens(text), 0, ("",)
        for w in own:
            while state and counts[state] < 2:
                state = state[1:]
            total += log10(weight(state, w))
            state = (*state, w)[-2:] if state else (w,)
        yield (doc_id, bool(trained), len(own), sum(w in words for w in own), size, sum(log10(base(w)) for w in own), total)


@pytest.mark.parametrize(("blocks", "direct"), [(1, 20_000), (6, 20_000), (6, 2)])
def test_scores_match_a_plain_walk(spark, monkeypatch, blocks, direct):
    monkeypatch.setattr("cellpress.llm.blocks.DIRECT_BLOCKS", direct)
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["Der", "der", "é", "x", "y\tz", "Q"], k=rng.randrange(30))), i % 5 != 1) for i in range(80)]
    docs += [(100, None, True), (101, "", False), (102, "new words only", False), (103, "x " * 60_000, None), (104, "x", True), (104, "x", True)]
    df = spark.createDataFrame(docs, "doc_id long, text string, t boolean").selectExpr("*", "1 as score")
    got = sorted(map(tuple, lm.score_texts(df, df.t, priors=(3.0, 2.0), blocks=blocks).collect()))
    for a, b in zip(got, sorted(plain_scores(docs, (3.0, 2.0))), strict=True):
        assert a[:5] == b[:5] and isclose(a[5], b[5], rel_tol=1e-9) and isclose(a[6], b[6], rel_tol=1e-9)


def test_nothing_to_learn_from_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm.score_texts(df, lm.F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score == row.base_score == 0
    assert lm.score_texts(df.limit(0), lm.F.lit(True)).count() == 0


def test_held_out_documents_are_likelier_than_by_words_alone(spark, tables_root):
    rows = lm.document_scores(spark, tables_root.replace("sf0.001", "sf0.01")).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows)
    test = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and sum(r.score for r in test) > sum(r.base_score for r in test)
