"""Credentials found by patterns and by learned formats. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time

from cellpress.llm import secrets

PATTERNS = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]


def plain_search(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


TEXTS = [None, "", "é password='abc12' PassWD: \"secret=hunter-42\" token=tok:abcdefgh", "AKIAAKIA" + "Z9" * 9 + "a AKIASHORT",
         "0123456789abcdef" * 5000, "x" + "ab12" * 6 + "g" + "ab12" * 5, "apikey==== api_key = ...... Key token :  'abc/def=='"]


def test_pattern_finds_match_a_plain_search(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, secrets int")
    got = secrets.find_secrets(df, {}).orderBy("doc_id").collect()
    assert [[f"{s.kind}:{s.start}:{s.end}" for s in r.secrets] for r in got] == [plain_search(t) for t in TEXTS]


def test_formats_find_what_patterns_miss(spark):
    rng = random.Random(3)
    key = lambda: "zk-" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=28))
    page = lambda: f"page-{rng.randrange(99)}/" + "-".join(rng.choices(["news", "item", "list", "view"], k=4))
    rows = [(i, f"secret: {key()} and {page()}") for i in range(300)]
    formats = secrets.learn_formats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(formats["assign"].next) > 1
    stray, other = key(), page()
    found = secrets.find_secrets(spark.createDataFrame([(1, f"é {stray} {other}")], "doc_id long, text string"), formats).first().secrets
    assert [(s.kind, s.start, s.end) for s in found] == [("format", 2, 2 + len(stray))]


def test_a_short_credential_is_found_by_its_format(spark):
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("BCDFGHJKLMNPQRSTVWXZ") + rng.choice("23456789") for _ in range(5))
    word = lambda: "".join(rng.choice(["con", "ter", "mi", "na", "tion", "re", "Sta"]) for _ in range(4))
    formats = secrets.learn_formats(spark.createDataFrame([(i, f"password = {key()} {word()} {word()}") for i in range(400)], "doc_id long, text string"))
    text = " ".join([word(), key(), word(), "é" + key(), "K7", word().upper()])
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), formats).first().secrets
    assert [(s.kind, text[s.start:s.end]) for s in found] == [("format", text.split()[1])]


def test_scores_match_a_walk_through_the_examples():
    # Examples that share no continuation keep their own states, so scores are the smoothed shares of a prefix tree.
    examples = ["ab"] * 60 + ["cd"] * 40
    automaton = secrets.Automaton(examples)
    share = lambda n, total: math.log10((n + 0.5) / (total + 33))
    assert math.isclose(automaton.score("ab"), share(60, 100) + share(60, 60) + share(100, 100), abs_tol=0.02)
    assert automaton.score("ab") > automaton.score("cd") > automaton.score("ad") and automaton.least == 2


def test_spans_apart_from_finds_match_a_comparison_of_all():
    rng = random.Random(1)
    spans = lambda n: sorted((a, a + rng.randrange(1, 9)) for a in rng.sample(range(300), n))
    for _ in range(50):
        known = sorted((a, 0, b, "") for a, b in spans(20))
        tokens, end = [], 0
        for a, b in spans(60):
            if a >= end:
                tokens.append((a, b))
                end = b
        assert list(secrets.apart(tokens, known)) == [(a, b) for a, b in tokens if not any(s < b and a < e for s, _, e, _ in known)]


def test_time_grows_in_proportion_to_the_finds(spark):
    # A made-up log of 100,000 digests is one text.
    text = "\n".join(hashlib.md5(str(i).encode()).hexdigest() + " page-list-view-number" for i in range(100_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = secrets.find_secrets(df, {"hex": secrets.Automaton(["0a1b" * 8]), "ordinary": secrets.Automaton(["page-list-view"])})
    assert len(found.first().secrets) >= 100_000 and time.monotonic() - began < 60


def test_documents_of_the_small_tables(spark, tables_root):
    tables_root = tables_root.replace("sf0.001", "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_root}/documents.parquet").collect()}
    rows = secrets.document_secrets(spark, tables_root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        known = plain_search(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()
        assert set(known) <= set(r.spans.split(",")) | {""}
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k.startswith(kind) for k in known) for kind in secrets.KINDS]
    assert sum(r.n_assign for r in rows) > 10


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.learn_formats(none) == {}
    assert secrets.find_secrets(none, {}).count() == 0
