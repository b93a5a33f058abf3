"""Find credentials in texts, by known patterns and by the formats that known ones have in common.

Patterns find assignments such as ``token = "..."``, access keys and long hexadecimal
numbers. What they find teaches the formats: the credentials of a kind make a prefix
tree, and states that are followed by much the same characters are merged (Hoeffding's
bound tells how far frequencies may differ by chance). The result is a probabilistic
automaton for each kind, and one for ordinary words. They score all pattern finds and every
token that is no shorter than the examples and has only kinds of characters that occur in them. A token
that fits a credential format, and does so far better than the ordinary one, is a find of the kind ``format``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log, log10, sqrt
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpress.llm.words import add_columns

#: Kinds found by patterns, in the order in which finds at one place are listed.
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

#: Long runs of characters that credentials consist of.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Ordinary words: what credentials are told apart from.
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{6,}")

#: Characters that stand for one another in a credential; all others stand for themselves.
LETTERS_AND_DIGITS = ("a-z", "A-Z", "0-9")

#: Different tokens whose odds a task remembers.
REMEMBERED = 1 << 18

#: Each automaton is learned from at most so many different examples, those with the smallest hashes.
EXAMPLES = 2000

#: How many times likelier (as a power of ten) a credential format must be than the ordinary one.
LEAST_ODDS = 4.0

#: Significance of the test that keeps two states apart.
ALPHA = 0.05

_SYMBOLS, _END = 66, ""


class Automaton:
    """A probabilistic automaton learned from examples by merging compatible states of their prefix tree."""

    def __init__(self, examples: list[str]):
        self.least = min(map(len, examples))
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]
        for example in examples:
            state = 0
            for c in example:
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(defaultdict(int))
                state = self.next[state][c]
            self.count[state][_END] += 1
        settled, found = [0], {0}
        at = 0
        while at < len(settled):
            state = settled[at]
            open_edges = [c for c, to in self.next[state].items() if to not in found]
            if not open_edges:
                at += 1
                continue
            child = self.next[state][open_edges[0]]
            match = next((s for s in settled if self._alike(s, child)), None)
            if match is None:
                settled.append(child)
                found.add(child)
            else:
                self.next[state][open_edges[0]] = match
                self._fold(match, child)
                at = 0  # any settled state may have got new edges
        # Only settled states can be reached now.
        number = {state: i for i, state in enumerate(settled)}
        self.next = [{c: number[to] for c, to in self.next[state].items()} for state in settled]
        self.count = [dict(self.count[state]) for state in settled]
        self.total = [sum(c.values()) for c in self.count]
        # What all examples but the oddest hundredth reach for each character.
        self.usual = sorted(self.score(e) / (len(e) + 1) for e in examples)[len(examples) // 100]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            far = sqrt(0.5 * log(2 / ALPHA)) * (1 / sqrt(n) + 1 / sqrt(m))
            if far < 1 and any(abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > far for c in {**self.count[a], **self.count[b]}):
                return False
            pairs += [(self.next[a][c], to) for c, to in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for c, n in self.count[state].items():
                self.count[into][c] += n
            for c, to in self.next[state].items():
                if c in self.next[into]:
                    pairs.append((self.next[into][c], to))
                else:
                    self.next[into][c] = to

    def fits(self, token: str) -> bool:
        """Whether the token is about as likely as the examples are."""
        return self.score(token) / (len(token) + 1) >= self.usual

    def score(self, token: str) -> float:
        """log10 of the token's probability. An unseen character costs its smoothed share and leaves the state as it is."""
        state, total = 0, 0.0
        for c in [*token, _END]:
            total += log10((self.count[state].get(c, 0) + 0.5) / (self.total[state] + 0.5 * _SYMBOLS))
            state = self.next[state].get(c, state)
        return total


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, credential)`` of the pattern finds in a text, in listing order; positions are characters."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    # Both other kinds lie inside runs of token characters, which one quick search finds.
    for run in RUN.finditer(text):
        for kind, pattern, least in ((1, ACCESS, LEAST_ACCESS), (2, HEX, LEAST_HEX)):
            found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text, run.start(), run.end()) if m.end() - m.start() >= least]
    return sorted(found)


def apart(spans: Iterable[tuple[int, int]], known: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int]]:
    """Those of the ``spans`` that touch no pattern find. Both come in text order, so one walk along them is enough."""
    reach = at = 0
    for start, end in spans:
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][2])
            at += 1
        if reach <= start:
            yield start, end


def ordinary_word(text: str, known: list[tuple[int, int, int, str]]) -> str | None:
    """A text's ordinary word with the smallest hash, outside pattern finds."""
    return min((text[a:b] for a, b in apart((m.span() for m in ORDINARY.finditer(text)), known)), key=lambda w: (crc32(w.encode()), w), default=None)


def candidate_pattern(credentials: list[Automaton]) -> re.Pattern:
    """Tokens that may have one of the learned formats, by their least length and the kinds of their characters."""
    seen = set().union(*(c for a in credentials for c in a.count)) - {_END}
    kinds = [k for k in LETTERS_AND_DIGITS if any(re.fullmatch(f"[{k}]", c) for c in seen)]
    kinds += [re.escape(c) for c in sorted(seen) if not c.isalnum()]
    return re.compile(rf"(?<!\w)[{''.join(kinds)}]{{{min(a.least for a in credentials)},}}(?!\w)")


def learn_formats(docs: DataFrame, text_col: str = "text", examples: int = EXAMPLES) -> dict[str, Automaton]:
    """An automaton for each kind that the patterns find in ``docs``, and one for ``ordinary`` words.

    Patterns label all texts; only the number of examples taken from them is bounded.
    """
    def label(texts: pa.Array):
        out = []
        for text in texts.to_pylist():
            known = known_spans(text or "")
            out.append([{"kind": KINDS[kind], "token": token} for _, kind, _, token in known]
                       + [{"kind": "ordinary", "token": w} for w in [ordinary_word(text or "", known)] if w])
        return [pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("token", pa.string())])))]

    tokens = add_columns(docs, text_col, "found array<struct<kind:string,token:string>>", lambda: label, keep=[]).select(F.inline("found")).distinct().persist()
    chosen = {k: [r.token for r in tokens.where(F.col("kind") == k).orderBy(F.xxhash64("token"), "token").limit(examples).collect()]
              for k in (*KINDS, "ordinary")}
    tokens.unpersist()
    return {kind: Automaton(found) for kind, found in chosen.items() if found}


def find_secrets(docs: DataFrame, formats: dict[str, Automaton], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``kind, start, end, odds`` in text order; positions are characters, the end is exclusive.

    ``odds`` is how much likelier (as a power of ten) the best credential format
    is than the ordinary one. It decides on finds of the kind ``format``; pattern
    finds stay at any odds. Null and empty texts have none. Without automata for
    credentials and for ordinary words, patterns alone count and have null
    odds. A column named ``secrets`` is replaced.
    """
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("odds", pa.float64())]))
    ordinary, credential = formats.get("ordinary"), [a for k, a in formats.items() if k != "ordinary"]
    scored = bool(ordinary and credential)
    candidate = candidate_pattern(credential) if scored else None

    def make():
        # The same words come over and over.
        odds = lru_cache(REMEMBERED)(lambda token: max(a.score(token) for a in credential) - ordinary.score(token) if scored else None)

        def search(texts: pa.Array):
            out = []
            for text in texts.to_pylist():
                text = text or ""
                known = known_spans(text)
                found = [(start, kind, {"kind": KINDS[kind], "start": start, "end": end, "odds": odds(token)}) for start, kind, end, token in known]
                for start, end in apart((m.span() for m in candidate.finditer(text)), known) if scored else ():
                    if (likelier := odds(text[start:end])) >= LEAST_ODDS and any(a.fits(text[start:end]) for a in credential):
                        found.append((start, len(KINDS), {"kind": "format", "start": start, "end": end, "odds": likelier}))
                out.append([x for _, _, x in sorted(found, key=lambda f: f[:2])])
            return [pa.array(out, kind_of)]

        return search

    return add_columns(docs, text_col, "secrets array<struct<kind:string,start:int,end:int,odds:double>>", make, keep)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Each document's credentials: counts by pattern, a digest of the pattern finds, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn_formats(docs), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "format")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
